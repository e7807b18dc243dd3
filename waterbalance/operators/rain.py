"""Rain at stations over half-months, months and gaps in the record.

The inputs hold one observation per station and day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waterbalance.config import DEFAULT_COUNTRIES, MM_PER_INCH
from waterbalance.functions import half_month_key
from waterbalance.operators.joins import broadcast_if_bounded
from waterbalance.operators.requirement import filter_countries, filter_measured


def half_month_balance(days: DataFrame, demand: DataFrame, countries: Sequence[str] | None = DEFAULT_COUNTRIES,
                       mm_per_inch: float = MM_PER_INCH) -> DataFrame:
    """Per station and half-month: crop water use less all the rain of the
    half-month, never below zero, and the sum of that over the year so far.

    Half-months without a water-use value give no row; the mean of repeated
    values counts.  Days without a measurement add no rain.
    """
    use = broadcast_if_bounded(demand.where("water_use_inches is not null").groupBy("period_start").agg(
        F.avg("water_use_inches").alias("water_use_inches")))
    rain = filter_measured(filter_countries(days, countries)).groupBy(
        "station", F.year("obs_date").alias("year"), half_month_key("obs_date").alias("period_start")).agg(
        F.count("*").alias("measured_days"), (F.sum("precipitation") / mm_per_inch).alias("rain_inches"),
        F.min("obs_date").alias("first_day"))
    lacking = F.col("water_use_inches") - F.col("rain_inches")
    # Rounding must not turn an even balance into a tiny need.
    needed = rain.join(use, "period_start").withColumn(
        "irrigation_inches", F.when(lacking < 1e-9, 0.0).otherwise(lacking))
    so_far = Window.partitionBy("station", "year").orderBy("first_day").rowsBetween(Window.unboundedPreceding, 0)
    return needed.select("station", "year", "period_start", "measured_days", "rain_inches", "water_use_inches",
                         "irrigation_inches", F.sum("irrigation_inches").over(so_far).alias("season_to_date_inches"))


def rain_anomaly(days: DataFrame) -> DataFrame:
    """Rain of each country and month relative to what its stations normally
    get in that calendar month.

    A station's mean of a month is compared with its mean over all years that
    it reports that month; with a single such year it has no normal and is left
    out.  Every station counts equally.
    """
    monthly = filter_measured(days).groupBy(
        "station", "country_code", F.year("obs_date").alias("year"), F.month("obs_date").alias("month")).agg(
        F.avg("precipitation").alias("rain"))
    years = Window.partitionBy("station", "country_code", "month")
    known = monthly.withColumns({"normal": F.avg("rain").over(years), "years": F.count("*").over(years)}).where("years > 1")
    return known.groupBy("country_code", "year", "month").agg(
        F.count("*").alias("stations"), F.avg("rain").alias("rain_mm"), F.avg("normal").alias("normal_mm")).withColumn(
        "ratio", F.when(F.col("normal_mm") != 0, F.col("rain_mm") / F.col("normal_mm")))
