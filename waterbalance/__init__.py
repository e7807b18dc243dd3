"""Irrigation-requirement analytics on Spark.

Daily weather-station summaries are ingested into typed, country-partitioned
observations; each measured day is joined to a half-month crop water-use
table to give a daily irrigation requirement; month-to-date means, monthly
reports, year-over-year trend lines and per-country exports are built on top.

Every step is a DataFrame -> DataFrame (or Column -> Column) function, so
Catalyst sees the whole plan and pushes filters and projections to the scan.
"""

from waterbalance.config import DEFAULT_COUNTRIES, MM_PER_INCH

__all__ = ["DEFAULT_COUNTRIES", "MM_PER_INCH"]
