"""When to water an orchard, and how much water it needs anywhere on the map."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waterbalance.config import DEFAULT_COUNTRIES, MM_PER_INCH
from waterbalance.functions import half_month_days, half_month_key
from waterbalance.operators.gaps import EARTH_RADIUS_KM, REACH_KM, fill_rain_gaps
from waterbalance.operators.joins import broadcast_if_bounded
from waterbalance.operators.nearby import distance_km, latest_place
from waterbalance.operators.rain import half_month_balance
from waterbalance.operators.requirement import filter_countries

LIMIT_INCHES = 2.0   # deficit at which an orchard is watered
CELL_DEGREES = 0.5   # side of a map cell

_IRRIGATIONS = pa.schema([("station", pa.string()), ("irrigation_date", pa.date32()), ("irrigation_inches", pa.float64()),
                          ("year_total_inches", pa.float64()), ("unknown_days", pa.int64())])


def _water(limit: float):
    def water(table: pa.Table) -> pa.Table:
        """Irrigations of one station, from one row per day."""
        table = table.sort_by("obs_date")
        rows, deficit, unknown, total, total_year = [], 0.0, 0, 0.0, None
        for day, year, need, known in zip(*(table[c].to_pylist() for c in ("obs_date", "year", "need", "known"))):
            deficit = max(deficit + need, 0.0)
            unknown += not known
            if deficit >= limit - 1e-9:
                total = deficit + (total if year == total_year else 0.0)
                rows.append((day, deficit, total, unknown))
                deficit, unknown, total_year = 0.0, 0, year
        columns = list(zip(*rows)) or [()] * 4
        return pa.table([[table["station"][0].as_py()] * len(rows), *columns], schema=_IRRIGATIONS)

    return water


def irrigation_schedule(days: DataFrame, demand: DataFrame, countries: Sequence[str] | None = DEFAULT_COUNTRIES,
                        limit_inches: float = LIMIT_INCHES, mm_per_inch: float = MM_PER_INCH) -> DataFrame:
    """The days on which an orchard at each station is watered.

    Its deficit grows with the crop's water use, shrinks with rain, and never
    falls below zero; once it reaches ``limit_inches``, the whole deficit is
    given.  Gaps in the rain record are filled from neighbours; days still
    unknown count as dry and are reported as ``unknown_days`` since the last
    irrigation.  A station takes part if any of its days names one of
    ``countries``.
    """
    use = broadcast_if_bounded(demand.where("water_use_inches is not null").groupBy("period_start").agg(
        F.avg("water_use_inches").alias("water_use_inches")))
    rain = fill_rain_gaps(days).join(filter_countries(days, countries).select("station").distinct(), "station", "left_semi")
    need = (F.coalesce(F.col("water_use_inches") / half_month_days("obs_date"), F.lit(0.0))
            - F.coalesce(F.col("precipitation"), F.lit(0.0)) / mm_per_inch)
    daily = rain.withColumn("period_start", half_month_key("obs_date")).join(use, "period_start", "left").select(
        "station", "obs_date", F.year("obs_date").alias("year"), need.alias("need"), F.col("precipitation").isNotNull().alias("known"))
    # A station has one row per calendar day, so its whole record fits in a task.
    return daily.groupBy("station").applyInArrow(
        _water(limit_inches), "station string, irrigation_date date, irrigation_inches double, year_total_inches double, unknown_days bigint")


def _cells_in_reach(places: DataFrame, cell_degrees: float, reach_km: float) -> DataFrame:
    """Map cells whose centre is within reach of each station, with the weight
    that the distance gives the station there."""
    angle = (reach_km + 0.001) / EARTH_RADIUS_KM
    degrees, size = float(np.degrees(angle)), F.lit(float(cell_degrees))
    latitude, longitude = F.col("latitude"), F.col("longitude")
    rows = F.sequence(F.greatest(F.floor((latitude - degrees + 90) / size), F.lit(0)),
                      F.least(F.floor((latitude + degrees + 90) / size), F.lit(round(180 / cell_degrees) - 1)))
    # Degrees of longitude within reach; near a pole, all.
    shrink = F.cos(F.radians(latitude))
    width = F.when(shrink <= float(np.sin(angle)) + 1e-9, 180.0).otherwise(
        F.degrees(F.asin(F.least(F.lit(1.0), float(np.sin(angle)) / shrink))) + 1e-6)
    around = round(360 / cell_degrees)
    columns = F.array_distinct(F.transform(
        F.sequence(F.floor((longitude - width + 180) / size), F.floor((longitude + width + 180) / size)),
        lambda i: F.pmod(i, F.lit(around))))
    cells = (places.withColumn("row", F.explode(rows)).withColumn("column", F.explode(columns))
             .withColumns({"cell_latitude": (F.col("row") + 0.5) * size - 90, "cell_longitude": (F.col("column") + 0.5) * size - 180}))
    km = distance_km(latitude, longitude, F.col("cell_latitude"), F.col("cell_longitude"))
    return cells.withColumn("km", km).where(F.col("km") <= reach_km).select(
        "station", "cell_latitude", "cell_longitude", (1 / F.pow(F.greatest("km", F.lit(1.0)), 2)).alias("weight"))


def irrigation_map(days: DataFrame, demand: DataFrame, countries: Sequence[str] | None = DEFAULT_COUNTRIES,
                   cell_degrees: float = CELL_DEGREES, reach_km: float = REACH_KM) -> DataFrame:
    """Irrigation need of every half-month in each map cell with a measuring
    station at most ``reach_km`` from its centre.

    A cell's daily rain is the mean of those stations', weighted by measured
    days and by the inverse square of the distance (1 km at least).  ``latitude``
    and ``longitude`` are the cell's centre.  ``cell_degrees`` must divide 180.
    """
    balance = half_month_balance(days, demand, countries)
    places = days.groupBy("station").agg(latest_place().alias("place")).where("place is not null").select(
        "station", "place.latitude", "place.longitude")
    near = balance.join(_cells_in_reach(places, cell_degrees, reach_km), "station")
    daily = F.col("rain_inches") / F.col("measured_days")
    weight = F.col("weight") * F.col("measured_days")
    cells = near.groupBy("year", "period_start", "cell_latitude", "cell_longitude").agg(
        F.count("*").alias("stations"), (F.sum(daily * weight) / F.sum(weight)).alias("mean"),
        F.min(daily).alias("driest"), F.max(daily).alias("wettest"), F.first("water_use_inches").alias("water_use_inches"))
    start = F.to_date(F.concat_ws(" ", "year", "period_start"), "y MMM d")
    # Rounding must not move a mean outside the values it is made of.
    rain = F.greatest("driest", F.least("wettest", "mean")) * half_month_days(start)
    lacking = F.col("water_use_inches") - F.col("rain_inches")
    return cells.withColumn("rain_inches", rain).select(
        "year", "period_start", F.col("cell_latitude").alias("latitude"), F.col("cell_longitude").alias("longitude"), "stations",
        "rain_inches", F.when(lacking < 1e-9, 0.0).otherwise(lacking).alias("irrigation_inches"))
