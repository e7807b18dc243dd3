"""The crop's half-month water-use table as a join lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waterbalance.functions import parse_decimal, period_start_label

# English three-letter month names, the form the half-month keys use.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

MATCHABLE_START = r"^(" + "|".join(MONTH_ABBREVIATIONS) + r") (1|16)$"


def from_demand_csv(df: DataFrame) -> DataFrame:
    """Rename the CSV's upper-case header columns to the table's names."""
    return df.select(F.col("DATE").alias("date"),
                     F.col("WATER_USE_ET_INCHES").alias("water_use_et_inches"))


def prepare_demand(water_use: DataFrame) -> DataFrame:
    """Half-month lookup: one row per input row, repeats kept.

    ``period_start`` is the label before its first hyphen, untrimmed, so only
    labels written like ``Jul 16-31`` can match an observation's key.
    """
    return water_use.select(
        F.col("date").alias("period"),
        parse_decimal("water_use_et_inches").alias("water_use_inches"),
        period_start_label("date").alias("period_start"),
    )


def period_start_labels(water_use: DataFrame) -> DataFrame:
    """Distinct non-null labels with their period start."""
    return (water_use.where(F.col("date").isNotNull())
            .select(F.col("date").alias("label")).distinct()
            .select("label", period_start_label("label").alias("period_start")))


def demand_label_audit(water_use: DataFrame) -> DataFrame:
    """Flag labels that can match no date, non-numeric values and repeats."""
    start = period_start_label("date")
    return (water_use.groupBy(F.col("date").alias("label"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.coalesce(F.bool_and(start.rlike(MATCHABLE_START)), F.lit(False))
                  .alias("matchable"),
                 F.bool_and(parse_decimal("water_use_et_inches").isNotNull())
                  .alias("valid_value"))
            .select("label", "rows", "matchable", "valid_value",
                    (F.col("rows") > 1).alias("repeated")))
