"""Droughts as events in space and time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waterbalance.operators.components import connected_components
from waterbalance.operators.gaps import EARTH_RADIUS_KM, REACH_KM
from waterbalance.operators.nearby import latest_place, station_pairs
from waterbalance.session import stage

MIN_DAYS = 20      # measured days that a month's mean needs
DRY_SHARE = 0.5    # a month is dry below this share of what is normal


def dry_months(days: DataFrame, min_days: int = MIN_DAYS, dry_share: float = DRY_SHARE) -> DataFrame:
    """Months in which a station got less than ``dry_share`` of its normal rain,
    its mean over all years of that calendar month.

    ``month`` counts months from year 0; ``shortfall_mm`` is normal less
    actual mean daily rain.
    """
    monthly = days.groupBy("station", (F.year("obs_date") * 12 + F.month("obs_date") - 1).alias("month")).agg(
        F.avg("precipitation").alias("rain"), F.count("precipitation").alias("measured"), latest_place().alias("place"))
    monthly = monthly.withColumn("place", F.max("place").over(Window.partitionBy("station"))).where(F.col("measured") >= min_days)
    normal = F.avg("rain").over(Window.partitionBy("station", F.col("month") % 12))
    return (monthly.withColumn("normal", normal)
            # Summation order must not decide about a month right at the limit.
            .where(F.col("rain") < F.col("normal") * dry_share - 1e-9)
            .select("station", "month", "place.latitude", "place.longitude", (F.col("normal") - F.col("rain")).alias("shortfall_mm")))


def _patch(reach_km: float) -> Column:
    """A patch of the globe so small that all stations in it are within reach of
    each other: half the reach high, and at most as wide.  A station without a
    position is a patch of its own."""
    height = float(reach_km / 2 * 0.999 / EARTH_RADIUS_KM) * 180 / 3.141592653589793
    band = F.floor((F.col("latitude") + 90) / height)
    low, high = band * height - 90, (band + 1) * height - 90
    # Columns are widest where the band is nearest to the equator.
    nearest = F.when(low * high <= 0, 0.0).otherwise(F.least(F.abs(low), F.abs(high)))
    columns = F.ceil(F.cos(F.radians(nearest)) * 360 / height) + 1
    column = F.floor(F.pmod(F.col("longitude") + 180, F.lit(360.0)) * columns / 360)
    return F.when(F.col("latitude").isNull(), F.concat(F.lit("@"), "station")).otherwise(F.concat_ws("/", band, column))


def drought_events(days: DataFrame, reach_km: float = REACH_KM, **dry) -> DataFrame:
    """Dry months joined into events: those of stations at most ``reach_km``
    apart in the same month, and of one station in consecutive months, directly
    or through others.

    ``days`` has one row per station and day with ``precipitation``,
    ``latitude`` and ``longitude``; stations without a position have no
    neighbours.  One row per event with its first month and the lowest station
    id in it, its last month, its stations, station months and mean shortfall.

    Stations of one small patch always belong together, so the links are those
    between patches and months, not between all pairs of dry stations.
    """
    dry_ones = stage(dry_months(days, **dry).withColumn("patch", _patch(reach_km)), "dry-months")
    node = F.concat_ws(" ", "month", "patch")
    later = Window.partitionBy("station").orderBy("month")
    in_time = dry_ones.withColumn("next", F.lead("month").over(later)).where("next = month + 1").select(
        node.alias("a"), F.concat_ws(" ", "next", "patch").alias("b"))
    stations = dry_ones.groupBy("station", "patch", "latitude", "longitude").agg(F.collect_list("month").alias("months"))
    own = stations.select("station", "patch", "months")
    other = own.select(F.col("station").alias("other"), F.col("patch").alias("patch2"), F.col("months").alias("months2"))
    in_space = (station_pairs(stations, reach_km).where("station < other").join(own, "station").join(other, "other")
                .where("patch <> patch2")
                .select("patch", "patch2", F.explode(F.array_intersect("months", "months2")).alias("month")).distinct()
                .select(node.alias("a"), F.concat_ws(" ", "month", "patch2").alias("b")))
    events = connected_components(in_time.union(in_space))
    joined = dry_ones.withColumn("node", node).join(events, "node", "left").withColumn("event", F.coalesce("component", "node"))
    first = F.min(F.struct("month", "station"))
    found = joined.groupBy("event").agg(
        first.alias("first"), F.max("month").alias("last"), F.count_distinct("station").alias("stations"),
        F.count("*").alias("station_months"), F.avg("shortfall_mm").alias("shortfall_mm"))

    def first_day(month: Column) -> Column:
        return F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1))

    return found.select(first_day(F.col("first.month")).alias("first_month"), F.col("first.station").alias("first_station"),
                        first_day(F.col("last")).alias("last_month"), "stations", "station_months", "shortfall_mm")
