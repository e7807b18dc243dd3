"""Operators that prepare large text collections for language-model training.

Every operator lives in its own module and works on plain DataFrames; the
jobs over a tables folder are in ``jobs``.
"""
