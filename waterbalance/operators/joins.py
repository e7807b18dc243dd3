"""Join helpers: broadcast only what is proven small."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waterbalance.config import BROADCAST_MAX_ROWS


def broadcast_if_bounded(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    The count stops at ``max_rows + 1``, so it is cheap for a small or
    materialized side.  Beyond the bound the side is left to a shuffle join,
    where adaptive execution splits skewed keys.
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def null_safe_condition(left_alias: str, right_alias: str,
                        keys: Sequence[str]) -> Column:
    """Equality on every key of two aliased sides, where two nulls match."""
    condition = F.lit(True)
    for key in keys:
        condition = condition & F.col(f"{left_alias}.{key}").eqNullSafe(
            F.col(f"{right_alias}.{key}"))
    return condition
