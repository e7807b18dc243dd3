"""Checks on raw lines, file listings and written partitions.

Checks by file, station or country aggregate before they shuffle, so one that
holds a large share of the rows is reduced inside each task.  Checks by line deal
the lines out first, since next to none collapse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waterbalance.config import KNOWN_OPTIONAL_HEADER_NAMES, NEEDED_HEADER_NAMES
from waterbalance.functions import (
    country_from_name, is_bad_date, is_bad_decimal, parse_decimal, parse_iso_date,
)
from waterbalance.operators.ingest import LINE_ID, dealt_by_line


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Source lines delivered more than once, with their number of copies."""
    return (dealt_by_line(lines.select(*LINE_ID)).groupBy(*LINE_ID).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def station_day_conflicts(lines: DataFrame) -> DataFrame:
    """Station days held by two or more distinct lines, and whether their
    rainfall disagrees (two values, or a value and a missing one)."""
    parsed = (lines.select("source_file", "line_no", "station",
                           parse_iso_date("date").alias("obs_date"),
                           parse_decimal("prcp").alias("precipitation"))
              .where(F.col("station").isNotNull() & F.col("obs_date").isNotNull()))
    # One shuffle: a station day has few distinct lines, collected map-side first.
    grouped = parsed.groupBy("station", "obs_date").agg(
        F.collect_set(F.struct("source_file", "line_no", "precipitation")).alias("found")).where(F.size("found") >= 2)
    rain = F.array_distinct(F.col("found.precipitation"))
    values = F.array_sort(F.array_compact(rain))
    return grouped.select(
        "station", "obs_date", F.size("found").cast("long").alias("lines"),
        F.size(F.array_compact(F.array_distinct(F.col("found.source_file")))).cast("long").alias("files"),
        values.alias("prcp_values"), (F.size(rain) > 1).alias("conflict"))


def station_catalog(obs: DataFrame) -> DataFrame:
    """One row per station: span, days reported, rows, and its name and
    country when they are unambiguous.

    Rows are first reduced to one per station, name and country, and to one per
    station and day; no row is copied for the distinct counts.
    """
    known = obs.where(F.col("station").isNotNull())
    named = known.groupBy("station", "name", "country_code").agg(
        F.min("obs_date").alias("first_date"), F.max("obs_date").alias("last_date"),
        F.count(F.lit(1)).alias("rows"))
    spans = named.groupBy("station").agg(
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
        F.sum("rows").alias("rows"), F.collect_set("name").alias("names"),
        F.collect_set("country_code").alias("codes"))
    days = known.select("station", "obs_date").distinct().groupBy("station").agg(F.count("obs_date").alias("days"))

    def only(values: str) -> Column:
        return F.when(F.size(values) == 1, F.get(values, F.lit(0)))

    return spans.join(days, "station").select(
        "station", only("names").alias("name"), only("codes").alias("country_code"),
        "first_date", "last_date", "days", "rows", F.size("names").cast("long").alias("names"))


def station_name_collisions(obs: DataFrame) -> DataFrame:
    """Names used by several stations; the monthly report merges them."""
    pairs = (obs.where(F.col("station").isNotNull() & F.col("name").isNotNull())
             .select("name", "station").distinct())
    grouped = pairs.groupBy("name").agg(
        F.count(F.lit(1)).alias("stations"),
        F.array_sort(F.collect_list("station")).alias("station_ids"))
    return grouped.where(F.col("stations") >= 2).select(
        "name", country_from_name("name").alias("country_code"), "stations", "station_ids")


def problem_reasons(lines: DataFrame) -> DataFrame:
    """Every line with the list of its problems (empty when clean)."""
    reasons = F.array_compact(F.array(
        F.when(F.col("station").isNull(), F.lit("no_station")),
        F.when(F.col("date").isNull(), F.lit("no_date")),
        F.when(is_bad_date("date"), F.lit("bad_date")),
        F.when(is_bad_decimal("prcp"), F.lit("bad_prcp")),
        F.when(country_from_name("name").isNull(), F.lit("no_country")),
    ))
    return lines.withColumn("reasons", reasons)


def split_clean(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean lines, quarantined lines with reasons)."""
    marked = problem_reasons(lines)
    problem = F.size("reasons") > 0
    return marked.where(~problem).drop("reasons"), marked.where(problem)


def _header_names(header_line):
    return F.transform(F.split(header_line, ","),
                       lambda name: F.regexp_replace(name, r'^"|"$', ""))


def file_header_audit(archive: DataFrame) -> DataFrame:
    """Per listed file: column count, PRCP position, missing needed columns
    and unexpected ones, in header order."""
    names = _header_names(F.col("header_line"))
    needed = F.array(*[F.lit(n) for n in NEEDED_HEADER_NAMES])
    known = F.array(*[F.lit(n) for n in (*NEEDED_HEADER_NAMES, *KNOWN_OPTIONAL_HEADER_NAMES)])
    present = F.coalesce(names, F.array().cast("array<string>"))
    position = F.array_position(present, "PRCP").cast("int")
    return archive.select(
        "path",
        F.size(present).cast("int").alias("columns"),
        F.when(position > 0, position).alias("prcp_position"),
        F.filter(needed, lambda n: ~F.array_contains(present, n)).alias("missing"),
        F.filter(present, lambda n: ~F.array_contains(known, n)).alias("extra"),
        F.col("header_line").isNull().alias("empty"))


def ingest_file_status(archive: DataFrame, lines: DataFrame) -> DataFrame:
    """Reconcile the file listing with the lines read from each file."""
    checked = lines.select(*LINE_ID, is_bad_date("date").alias("_bad_date"), is_bad_decimal("prcp").alias("_bad_prcp"))
    per_line = dealt_by_line(checked).groupBy(*LINE_ID).agg(
        F.count(F.lit(1)).alias("_copies"), F.max("_bad_date").alias("_bad_date"), F.max("_bad_prcp").alias("_bad_prcp"))
    per_file = per_line.groupBy("source_file").agg(
        F.sum("_copies").alias("lines"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.sum(F.col("_bad_date").cast("long")).alias("bad_dates"),
        F.sum(F.col("_bad_prcp").cast("long")).alias("bad_prcp"))
    joined = archive.join(per_file, archive["path"] == per_file["source_file"], "left")
    lines_count = F.coalesce(F.col("lines"), F.lit(0)).cast("long")
    return joined.select(
        "path", lines_count.alias("lines"),
        F.coalesce(F.col("distinct_lines"), F.lit(0)).cast("long").alias("distinct_lines"),
        F.coalesce(F.col("bad_dates"), F.lit(0)).cast("long").alias("bad_dates"),
        F.coalesce(F.col("bad_prcp"), F.lit(0)).cast("long").alias("bad_prcp"),
        F.when(F.col("header_line").isNull(), F.lit("empty"))
         .when(lines_count == 0, F.lit("header_only"))
         .otherwise(F.lit("ok")).alias("status"))


def country_partition_counts(obs: DataFrame) -> DataFrame:
    """Rows and distinct stations per country code, null as its own row."""
    return obs.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("station").alias("stations"))
