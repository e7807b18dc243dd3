"""Stored input tables, one Parquet dataset per table under a data folder."""

from pyspark.sql import DataFrame, SparkSession

from waterbalance.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema; no inference, columns pruned by
    Catalyst to those the query uses."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))

