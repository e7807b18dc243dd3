"""Missing days of rain series, taken from the nearest station that measured.

A station's measured days are kept as one row per year.  The earth is cut into
cells about as wide as the search radius; every station-year is sent to the
cells that lie within the radius.  In each cell and year, the stations there
take their missing days from the others, nearest first, many days at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
REACH_KM = 200.0

_FILLED = "station string, obs_date date, precipitation double, filled_from string, distance_km double"


def distances(latitude: float, longitude: float, latitudes: np.ndarray, longitudes: np.ndarray) -> np.ndarray:
    """Great-circle distances in km, rounded to metres."""
    a, b, c = np.radians(latitude), np.radians(latitudes), np.radians(longitudes - longitude)
    half = np.sin((b - a) / 2) ** 2 + np.cos(a) * np.cos(b) * np.sin(c / 2) ** 2
    return np.round(2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(half, 1))), 3)


def search_cells(reach_km: float) -> tuple[Column, Column]:
    """The cell of a position, and all cells within reach of it: bands of
    latitude, each cut into columns."""
    angle = (reach_km + 0.001) / EARTH_RADIUS_KM
    height = float(np.degrees(angle)) * 1.001
    latitude, longitude = F.col("latitude"), F.col("longitude") + 180

    def columns(band: Column) -> Column:
        return F.greatest(F.lit(1), (F.cos(F.radians((band + 0.5) * height - 90)) * (360 / height)).cast("long"))

    def cell(band: Column, at: Column) -> Column:
        return band * 1_000_000 + F.pmod(F.floor(at * columns(band) / 360), columns(band))

    own = F.floor((latitude + 90) / height)
    # Degrees of longitude within reach; near a pole, all.
    round_pole = F.cos(F.radians(latitude)) <= float(np.sin(angle)) + 1e-9
    width = F.when(round_pole, 180.0).otherwise(
        F.degrees(F.asin(F.least(F.lit(1.0), float(np.sin(angle)) / F.cos(F.radians(latitude))))) + 1e-6)

    def in_band(band: Column) -> Column:
        at = [F.floor((longitude + side * width) * columns(band) / 360) for side in (-1, 1)]
        return F.transform(F.sequence(*at), lambda i: band * 1_000_000 + F.pmod(i, columns(band)))

    return cell(own, longitude), F.array_distinct(F.flatten(F.transform(F.sequence(own - 1, own + 1), in_band)))


def _fill(reach_km: float):
    def fill(table: pa.Table) -> pa.Table:
        first_day = np.datetime64(f"{table['year'][0].as_py():04d}-01-01")
        days, values = table["days"].combine_chunks(), table["rain"].combine_chunks()
        rain = np.full((len(table), 366), np.nan)
        rain[np.repeat(np.arange(len(table)), pc.list_value_length(days)), days.flatten()] = values.flatten()
        names = np.array(table["station"].to_pylist(), object)
        latitude, longitude, first, last, asks = (
            table[c].to_numpy() for c in ("latitude", "longitude", "first", "last", "asks"))
        gives = np.flatnonzero(~np.isnan(rain).all(1) & ~np.isnan(latitude))
        gives = gives[np.argsort(names[gives], kind="stable")]
        measured = ~np.isnan(rain[gives]).all(0)   # days that some station here can give
        out = []
        for i in np.flatnonzero(asks):
            start, end = first[i], last[i] + 1
            own, origin, away = rain[i].copy(), np.full(366, -1), np.full(366, np.nan)
            missing = np.isnan(own) & measured
            missing[:start], missing[end:] = False, False
            if missing.any() and not np.isnan(latitude[i]):
                km = distances(latitude[i], longitude[i], latitude[gives], longitude[gives])
                near = np.flatnonzero(km <= reach_km)
                for j in near[np.argsort(km[near], kind="stable")]:
                    if not missing.any():
                        break
                    if gives[j] == i:
                        continue
                    found = missing & ~np.isnan(rain[gives[j]])
                    own[found], origin[found], away[found] = rain[gives[j]][found], gives[j], km[j]
                    missing &= ~found
            span = slice(start, end)
            source = origin[span]
            out.append(pa.RecordBatch.from_arrays([
                pa.array([names[i]] * (end - start), pa.string()),
                pa.array(first_day + np.arange(start, end), pa.date32()),
                pa.array(own[span], pa.float64(), from_pandas=True),
                pa.array(np.where(source >= 0, names[source], None), pa.string()),
                pa.array(away[span], pa.float64(), from_pandas=True)],
                ["station", "obs_date", "precipitation", "filled_from", "distance_km"]))
        return pa.Table.from_batches(out, pa.schema([
            ("station", pa.string()), ("obs_date", pa.date32()), ("precipitation", pa.float64()),
            ("filled_from", pa.string()), ("distance_km", pa.float64())]))

    return fill


def fill_rain_gaps(days: DataFrame, reach_km: float = REACH_KM) -> DataFrame:
    """One row per station and calendar day from its first to its last day.

    ``days`` has one row per ``station`` and ``obs_date`` with
    ``precipitation``, ``latitude`` and ``longitude``.  A day without a value
    takes that of the nearest other station that measured it, at most
    ``reach_km`` away, ties to the first station id; ``filled_from`` and
    ``distance_km`` name it.  Filled values are not passed on.  A station is
    where its latest row with a valid position puts it; without one it neither
    gives nor takes.
    """
    valid = (F.abs("latitude") <= 90) & (F.abs("longitude") <= 180)
    measured = F.struct((F.dayofyear("obs_date") - 1).alias("day"), F.col("precipitation").alias("rain"))
    series = days.groupBy("station", F.year("obs_date").alias("year")).agg(
        F.collect_list(F.when(F.col("precipitation").isNotNull(), measured)).alias("measured"),
        F.min("obs_date").alias("first"), F.max("obs_date").alias("last"),
        F.max(F.when(valid, F.struct("obs_date", "latitude", "longitude"))).alias("place"))
    stations = series.groupBy("station").agg(F.min("first").alias("first"), F.max("last").alias("last"),
                                             F.max("place").alias("place"))
    start = F.make_date("year", F.lit(1), F.lit(1))
    yearly = stations.withColumn("year", F.explode(F.sequence(F.year("first"), F.year("last")))).select(
        "station", "year", "place.latitude", "place.longitude",
        F.greatest(F.date_diff("first", start), F.lit(0)).alias("first"),
        F.least(F.date_diff("last", start), F.dayofyear(F.make_date("year", F.lit(12), F.lit(31))) - 1).alias("last"))
    empty = F.array().cast(series.schema["measured"].dataType)
    known = yearly.join(series.select("station", "year", "measured"), ["station", "year"], "left").withColumn(
        "measured", F.coalesce("measured", empty))
    own, within = search_cells(reach_km)
    # Stations without a position only keep their own values, anywhere.
    alone = -1 - F.pmod(F.xxhash64("station"), F.lit(1_000))
    sent = (known.withColumn("own", F.when(F.col("latitude").isNull(), alone).otherwise(own))
            .withColumn("cell", F.explode(F.when(F.col("latitude").isNull(), F.array("own")).otherwise(within)))
            .withColumn("asks", F.col("cell") == F.col("own"))
            .where(F.col("asks") | (F.size("measured") > 0)))
    return sent.select("cell", "year", "station", "latitude", "longitude", "first", "last", "asks",
                       F.col("measured.day").alias("days"), F.col("measured.rain").alias("rain")
                       ).groupBy("cell", "year").applyInArrow(_fill(reach_km), _FILLED)
