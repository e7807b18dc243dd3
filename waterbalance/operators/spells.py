"""Spells at single stations: days in need of irrigation, runs without rain.

The inputs hold one observation per station and day, so a window over a
station holds at most one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waterbalance.config import ROLLING_DAYS

ALERT_INCHES = 4.0


def trailing_deficit_alerts(deficits: DataFrame, threshold: float = ALERT_INCHES,
                            value: str = "deficit", days: int = ROLLING_DAYS) -> DataFrame:
    """Station-days whose mean daily deficit, from ``days`` days before up to
    the day, exceeds ``threshold``.  Days without a deficit are not counted
    and raise no alert."""
    daily = (deficits.where(F.col("station").isNotNull() & F.col("obs_date").isNotNull())
             .groupBy("station", "obs_date", "name", "country_code").agg(F.avg(value).alias("deficit"))
             .where(F.col("deficit").isNotNull()))
    frame = Window.partitionBy("station").orderBy(F.unix_date("obs_date")).rangeBetween(-days, 0)
    return (daily.withColumns({"trailing_deficit": F.avg("deficit").over(frame),
                               "days_used": F.count("deficit").over(frame)})
            # Summation order must not decide about a mean that equals the threshold.
            .where(F.col("trailing_deficit") > threshold + 1e-9))


def longest_dry_spells(observations: DataFrame) -> DataFrame:
    """Per station and year: the longest run of consecutive days without rain
    that begins in the year, the earliest among equals."""
    place = F.row_number().over(Window.partitionBy("station").orderBy("obs_date"))
    # Consecutive dates minus consecutive numbers stay the same within a run.
    runs = (observations.where(F.col("precipitation") == 0)
            .withColumn("run", F.unix_date("obs_date") - place)
            .groupBy("station", "run").agg(F.min("obs_date").alias("first_day"), F.max("obs_date").alias("last_day"),
                                           F.count("*").alias("days")))
    longest = F.max_by(F.struct("first_day", "last_day", "days"),
                       F.struct("days", -F.unix_date("first_day")))
    return runs.groupBy("station", F.year("first_day").alias("year")).agg(longest.alias("s")).select("station", "year", "s.*")
