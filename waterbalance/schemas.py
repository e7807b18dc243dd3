"""Declared schemas of every stored table; nothing is inferred at read time."""

from pyspark.sql.types import (
    BooleanType, DateType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampType,
)


def _struct(*fields):
    return StructType([StructField(name, kind, True) for name, kind in fields])


# One row per data line of a station CSV file, every field as text.
DAILY_SUMMARIES = _struct(
    ("source_file", StringType()), ("line_no", LongType()),
    ("station", StringType()), ("date", StringType()),
    ("latitude", StringType()), ("longitude", StringType()),
    ("elevation", StringType()), ("name", StringType()),
    ("prcp", StringType()), ("prcp_attributes", StringType()),
    ("awnd", StringType()), ("snow", StringType()), ("snwd", StringType()),
    ("tavg", StringType()), ("tmax", StringType()), ("tmin", StringType()),
    ("tmax_attributes", StringType()), ("tmin_attributes", StringType()),
)

# One row per file of an archive download.
ARCHIVE_FILES = _struct(
    ("path", StringType()), ("size_bytes", LongType()),
    ("modified_at", TimestampType()), ("header_line", StringType()),
)

# Log of prefix-batch ingest runs.
INGEST_RUNS = _struct(
    ("entry_id", LongType()), ("run_id", LongType()), ("batch", StringType()),
    ("path", StringType()), ("status", StringType()), ("message", StringType()),
    ("logged_at", TimestampType()),
)

# The crop's half-month water-use table, as text.
CROP_WATER_USE = _struct(("date", StringType()), ("water_use_et_inches", StringType()))

# The same table as its CSV file names the columns.
DEMAND_CSV = _struct(("DATE", StringType()), ("WATER_USE_ET_INCHES", StringType()))

TABLE_SCHEMAS = {
    "daily_summaries": DAILY_SUMMARIES,
    "archive_files": ARCHIVE_FILES,
    "ingest_runs": INGEST_RUNS,
    "crop_water_use": CROP_WATER_USE,
}

# Typed observations, partitioned by country_code when stored.
OBSERVATIONS = _struct(
    ("station", StringType()), ("obs_date", DateType()),
    ("latitude", DoubleType()), ("longitude", DoubleType()),
    ("elevation", DoubleType()), ("name", StringType()),
    ("prcp", StringType()), ("precipitation", DoubleType()),
    ("country_code", StringType()),
)

# Observations that keep the identity of their source line.
LINE_OBSERVATIONS = _struct(
    ("source_file", StringType()), ("line_no", LongType()),
    *[(f.name, f.dataType) for f in OBSERVATIONS.fields],
)

# Half-month demand lookup, partitioned by period_start when stored.
DEMAND = _struct(
    ("period", StringType()), ("water_use_inches", DoubleType()),
    ("period_start", StringType()),
)

# Daily irrigation requirement, partitioned by country_code when stored.
REQUIREMENT = _struct(
    ("station", StringType()), ("name", StringType()),
    ("country_code", StringType()), ("obs_date", DateType()),
    ("irrigation_requirement", DoubleType()),
)

# Monthly report rows, as stored and exported.
REPORT = _struct(
    ("year", IntegerType()), ("month", IntegerType()), ("name", StringType()),
    ("country_code", StringType()),
    ("rolling_average_irrigation_requirement", DoubleType()),
)

# Status row of one ingest batch.
BATCH_STATUS = _struct(
    ("batch", StringType()), ("files", LongType()), ("rows", LongType()),
    ("empty", BooleanType()), ("error", StringType()),
)

# Observations that keep the path of their file.
FILE_OBSERVATIONS = _struct(("source_file", StringType()), *[(f.name, f.dataType) for f in OBSERVATIONS.fields])

# Log of archive loads: each file of a load when it starts and when it ends.
ARCHIVE_LOADS = _struct(
    ("load", StringType()), ("batch", StringType()), ("path", StringType()),
    ("status", StringType()), ("message", StringType()), ("logged_at", TimestampType()),
)
