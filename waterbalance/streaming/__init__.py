"""Continuous ingest of station lines with Structured Streaming."""

__all__ = []
