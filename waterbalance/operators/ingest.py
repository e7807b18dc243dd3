"""Raw station lines to typed observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waterbalance.config import RAW_COLUMNS
from waterbalance.functions import country_from_name, parse_decimal, parse_iso_date

LINE_ID = ("source_file", "line_no")
LINES_PER_TASK = 2_000_000


def project_columns(lines: DataFrame) -> DataFrame:
    """Keep the seven raw columns the ingest needs, text unchanged."""
    return lines.select(*RAW_COLUMNS)


def derive_columns(lines: DataFrame) -> DataFrame:
    """Typed and derived columns beside the raw ones (raw prcp kept)."""
    return lines.select(
        "station", "prcp",
        parse_decimal("prcp").alias("precipitation"),
        parse_iso_date("date").alias("obs_date"),
        country_from_name("name").alias("country_code"),
    )


def observation_columns(keep_line_id: bool = False) -> list:
    """Expressions turning a raw line into an observation row."""
    columns = [
        F.col("station"),
        parse_iso_date("date").alias("obs_date"),
        parse_decimal("latitude").alias("latitude"),
        parse_decimal("longitude").alias("longitude"),
        parse_decimal("elevation").alias("elevation"),
        F.col("name"),
        F.col("prcp"),
        parse_decimal("prcp").alias("precipitation"),
        country_from_name("name").alias("country_code"),
    ]
    if keep_line_id:
        columns = [F.col("source_file"), F.col("line_no"), *columns]
    return columns


def parse_observations(lines: DataFrame, keep_line_id: bool = False) -> DataFrame:
    """One typed observation per raw line, repeats kept.

    Numbers and dates that do not parse become null; the country code is the
    second ``', '`` piece of the name, kept exactly.
    """
    return lines.select(*observation_columns(keep_line_id))


def tasks_for(lines: DataFrame) -> int:
    """Number of tasks that leaves each a bounded number of the lines."""
    return lines.count() // LINES_PER_TASK + lines.sparkSession.sparkContext.defaultParallelism


def dealt_by_line(lines: DataFrame) -> DataFrame:
    """The lines, all copies of one in the same task, and a bounded number in each.

    Grouping them by line then needs no further shuffle.  Grouped where they are
    read, next to no lines would collapse, but each task would hold all it reads.
    """
    return lines.repartition(tasks_for(lines), *LINE_ID)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (source_file, line_no).

    Copies of a line are identical, so any one may stand for the line.
    """
    wanted = [*LINE_ID, *RAW_COLUMNS]
    return dealt_by_line(lines.select(*wanted)).dropDuplicates(list(LINE_ID))


def line_observations(lines: DataFrame) -> DataFrame:
    """Observations of distinct source lines, keeping the line identity."""
    return parse_observations(distinct_lines(lines), keep_line_id=True)
