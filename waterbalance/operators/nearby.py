"""Where stations are, and which lie near each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waterbalance.operators.gaps import EARTH_RADIUS_KM, REACH_KM, search_cells


def latest_place() -> Column:
    """Aggregate: the latest valid position, as a struct of ``obs_date``,
    ``latitude`` and ``longitude``; null if there is none."""
    valid = (F.abs("latitude") <= 90) & (F.abs("longitude") <= 180)
    return F.max(F.when(valid, F.struct("obs_date", "latitude", "longitude")))


def distance_km(latitude: Column, longitude: Column, latitude2: Column, longitude2: Column) -> Column:
    """Great-circle distance, rounded to metres."""
    half = (F.pow(F.sin(F.radians(latitude2 - latitude) / 2), 2)
            + F.cos(F.radians(latitude)) * F.cos(F.radians(latitude2))
            * F.pow(F.sin(F.radians(longitude2 - longitude) / 2), 2))
    return F.round(2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0)))), 3)


def station_pairs(places: DataFrame, reach_km: float = REACH_KM) -> DataFrame:
    """Every ``station`` with each ``other`` one at most ``reach_km`` away.

    ``places`` has one row per station with ``latitude`` and ``longitude``;
    stations without a position have no neighbours.  A station only meets those
    in the cells around it, so no two distant stations are compared.
    """
    own, within = search_cells(reach_km)
    located = places.where("latitude is not null and longitude is not null")
    here = located.select("station", "latitude", "longitude", F.explode(within).alias("cell"))
    there = located.select(F.col("station").alias("other"), F.col("latitude").alias("latitude2"),
                           F.col("longitude").alias("longitude2"), own.alias("cell"))
    km = distance_km(*(F.col(c) for c in ("latitude", "longitude", "latitude2", "longitude2")))
    return here.join(there, "cell").where((F.col("station") != F.col("other")) & (km <= reach_km)).select("station", "other")
