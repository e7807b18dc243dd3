"""Directory-partitioned Parquet tables.

Writes rebalance by the partition key first, so each key is written by a few
tasks (few files per folder) while adaptive execution still splits a key that
holds a large share of the rows.  A null key is stored in Spark's default
partition folder and reads back as null; partition values are read back as
text exactly, case and blanks kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_partitioned(df: DataFrame, path: str, keys: str | Sequence[str],
                      mode: str = "append") -> None:
    """Write ``df`` as Parquet partitioned by ``keys``.

    ``mode`` is explicit: ``append`` adds rows (a rerun duplicates them),
    ``errorifexists`` refuses an existing target.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    (df.hint("rebalance", *keys)
       .write.mode(mode)
       .partitionBy(*keys)
       .parquet(path))


def read_partitioned(spark: SparkSession, path: str, schema: StructType,
                     where: Column | None = None) -> DataFrame:
    """Read a partitioned Parquet folder with its declared schema.

    Partition columns take their type from ``schema`` (strings stay strings),
    and a ``where`` on them prunes folders before any file is opened.
    """
    df = (spark.read.schema(schema)
          .option("basePath", path)
          .parquet(path))
    if where is not None:
        df = df.where(where)
    return df.select(*[F.col(f.name) for f in schema.fields])
