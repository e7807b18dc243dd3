"""Monthly report and its slices.

The report's country filter comes after the month-to-date mean: the mean
pools every country the requirement was computed for, so a slice keeps the
values of the full report.  Slicing before the mean would change them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waterbalance.config import ROLLING_DAYS
from waterbalance.operators.joins import broadcast_if_bounded, null_safe_condition
from waterbalance.operators.rolling import monthly_rolling_report, with_calendar
from waterbalance.session import materialize

REPORT_VALUE = "rolling_average_irrigation_requirement"
REPORT_ORDER = ("year", "month", "name")


def monthly_report(requirement: DataFrame, pool_keys: Sequence[str] = (),
                   group_keys: Sequence[str] = ("name", "country_code"),
                   value: str = "irrigation_requirement",
                   days: int = ROLLING_DAYS, ordered: bool = True) -> DataFrame:
    """Per year, month and station name: mean of the month-to-date mean.

    Stations that share a name merge into one row; a null name is its own
    group.  ``ordered`` sorts by year, month and name (a distributed range
    sort).
    """
    report = monthly_rolling_report(requirement, value=value, pool_keys=pool_keys,
                                    group_keys=group_keys, days=days)
    report = report.select("year", "month", *group_keys, REPORT_VALUE)
    return sort_report(report) if ordered else report


def sort_report(report: DataFrame) -> DataFrame:
    """Ascending by year, month and name (nulls first)."""
    return report.orderBy(*[F.col(c).asc_nulls_first() for c in REPORT_ORDER])


def with_position(df: DataFrame, order: Sequence[str] = REPORT_ORDER,
                  name: str = "position") -> DataFrame:
    """Add the 1-based place of each row in ascending ``order`` (nulls first).

    Distributed: rows are range-partitioned and numbered within their
    partition; the offset of each partition comes from a table with one row
    per partition.  No single task sees all rows.
    """
    sort_cols = [F.col(c).asc_nulls_first() for c in order]
    ranged = (df.repartitionByRange(*sort_cols)
              .withColumn("_part", F.spark_partition_id()))
    ranged = materialize(ranged)
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*sort_cols)))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    offsets = broadcast_if_bounded(materialize(offsets))
    numbered = local.join(offsets, "_part", "inner")
    return numbered.select(
        (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("long").alias(name),
        *df.columns)


def filter_country(report: DataFrame, country: str = "FR") -> DataFrame:
    return report.where(F.col("country_code") == country)


def filter_month(report: DataFrame, month: int = 7) -> DataFrame:
    return report.where(F.col("month") == month)


def filter_after_year(report: DataFrame, year: int = 1990) -> DataFrame:
    return report.where(F.col("year") > year)


def station_month_series(report: DataFrame, country: str = "FR", month: int = 7,
                         after_year: int = 1990) -> DataFrame:
    """Chart-ready yearly values per station name for one country and month."""
    sliced = filter_after_year(filter_month(filter_country(report, country), month), after_year)
    return sliced.select("year", REPORT_VALUE, "name")


def xy_series(report: DataFrame, country: str = "FR", month: int = 3) -> DataFrame:
    """x, y and series columns of a country-month scatter, not aggregated."""
    return filter_month(filter_country(report, country), month).select(
        F.col("year").alias("x"), F.col(REPORT_VALUE).alias("y"), F.col("name").alias("series"))


def coverage_weighted(report: DataFrame, requirement: DataFrame) -> DataFrame:
    """Per year, month and country: the mean of the report's values, each
    name's weighted by the distinct days for which it has a requirement."""
    keys = ("year", "month", "name", "country_code")
    days = (with_calendar(requirement).where(F.col("irrigation_requirement").isNotNull())
            .groupBy(*keys).agg(F.countDistinct("obs_date").alias("days")))
    joined = report.alias("r").join(days.alias("d"), null_safe_condition("r", "d", keys), "left")
    weight = F.coalesce("d.days", F.lit(0))
    total = F.sum(weight)
    return joined.groupBy("r.year", "r.month", "r.country_code").agg(
        F.when(total > 0, F.sum(weight * F.col(REPORT_VALUE)) / total).alias("weighted_requirement"),
        F.count_if(weight > 0).alias("names"), total.alias("name_days"))
