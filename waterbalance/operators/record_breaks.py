"""Breaks in a station's rain record, seen against its neighbours.

A moved or changed gauge shifts a station's rain from one year on, while the
stations around it go on as before.  Such a shift looks like a trend.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waterbalance.operators.gaps import REACH_KM
from waterbalance.operators.nearby import latest_place, station_pairs
from waterbalance.session import stage

MIN_DAYS = 100     # measured days that a year's mean needs
MIN_YEARS = 10     # years that a station must be comparable in
MIN_PART = 3       # years on each side of a break


def relative_years(days: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Each station's mean daily rain per year as a share of its mean over all
    its years, with its latest position."""
    yearly = days.groupBy("station", F.year("obs_date").alias("year")).agg(
        F.avg("precipitation").alias("rain"), F.count("precipitation").alias("measured"), latest_place().alias("place"))
    yearly = yearly.withColumn("place", F.max("place").over(Window.partitionBy("station"))).where(F.col("measured") >= min_days)
    usual = F.avg("rain").over(Window.partitionBy("station"))
    return yearly.withColumn("usual", usual).where("usual > 0").select(
        "station", "year", (F.col("rain") / F.col("usual")).alias("relative"), "place.latitude", "place.longitude")


def rain_record_breaks(days: DataFrame, reach_km: float = REACH_KM, min_years: int = MIN_YEARS,
                       min_part: int = MIN_PART, **yearly) -> DataFrame:
    """The likeliest break of each station's record: the first year after it,
    how much of the spread it explains, and the shift.

    A year's value is the station's relative rain less the mean of its
    neighbours'; the break leaves the least squared deviation from the means
    before and after it, the earliest one among equals.  Stations with fewer
    than ``min_years`` such years, or with equal values throughout, give no row.
    """
    known = stage(relative_years(days, **yearly), "relative-years")
    places = known.select("station", "latitude", "longitude").distinct()
    around = (station_pairs(places, reach_km)
              .join(known.select(F.col("station").alias("other"), "year", F.col("relative").alias("theirs")), "other")
              .groupBy("station", "year").agg(F.avg("theirs").alias("theirs")))
    station = Window.partitionBy("station")
    apart = known.join(around, ["station", "year"]).select("station", "year", (F.col("relative") - F.col("theirs")).alias("d"))
    centred = apart.select("station", "year", (F.col("d") - F.avg("d").over(station)).alias("d"), F.count("*").over(station).alias("years"),
                           (F.max("d").over(station) - F.min("d").over(station)).alias("range"))
    before = station.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    # With the overall mean at zero, the sum before a break tells both means.
    split = (centred.where((F.col("years") >= min_years) & (F.col("range") > 0.001))
             .withColumns({"earlier": F.count("*").over(before), "sum": F.sum("d").over(before),
                           "spread": F.sum(F.col("d") * F.col("d")).over(station)})
             .withColumn("later", F.col("years") - F.col("earlier"))
             .where((F.col("earlier") >= min_part) & (F.col("later") >= min_part))
             .withColumn("shift", -F.col("sum") / F.col("earlier") - F.col("sum") / F.col("later"))
             .withColumn("left", F.col("spread") + F.col("sum") * F.col("shift")))
    best = split.withColumn("least", F.min("left").over(station)).where("left <= least + 1e-9")
    return best.groupBy("station").agg(F.min_by(F.struct("years", "year", "left", "spread", "shift"), "year").alias("b")).select(
        "station", "b.years", F.col("b.year").alias("break_year"), (1 - F.col("b.left") / F.col("b.spread")).alias("explained"), "b.shift")
