"""Headered CSV files: the crop water-use table and per-key report exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import StringType, StructField, StructType

from waterbalance.schemas import DEMAND_CSV, REPORT
from waterbalance.session import path_exists


def read_demand_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the crop water-use CSV with its header, every field as text.

    Empty fields read as null; blanks inside quoted fields are kept.
    """
    return (spark.read.schema(DEMAND_CSV)
            .option("header", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def write_csv_per_key(df: DataFrame, root: str, key: str,
                      order: Sequence[str], folder_column: str | None = None) -> None:
    """Write one headered CSV file per value of ``key``, sorted by ``order``.

    One job writes every key: rows are hash-partitioned by the key, so all
    rows of a key land in one task and one file, then sorted within the
    partition.  The files keep the key column; the folder level uses a copy
    of it (``folder_column``, default ``key``'s name without suffix).  A key
    without rows gets no folder.  The write fails, writing nothing, if
    ``root`` already exists.
    """
    if path_exists(df.sparkSession, root):
        raise FileExistsError(f"export target already exists: {root}")
    folder = folder_column or _folder_name(key)
    columns = [F.col(c) for c in df.columns]
    (df.select(*columns, F.col(key).alias(folder))
       .repartition(F.col(folder))
       .sortWithinPartitions(F.col(folder), *[F.col(c) for c in order])
       .write.mode("errorifexists")
       .partitionBy(folder)
       .option("header", True)
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .csv(root))


def _folder_name(key: str) -> str:
    return key.split("_")[0] if "_" in key else f"{key}_folder"


def read_report_csv(spark: SparkSession, root: str,
                    folder_column: str = "country",
                    where: Column | None = None) -> DataFrame:
    """Read exported report CSV folders back as typed rows.

    The header names the columns; ``where`` on the folder column prunes to
    the wanted folders before any file is read.
    """
    schema = StructType([*REPORT.fields, StructField(folder_column, StringType(), True)])
    df = (spark.read.schema(schema)
          .option("header", True)
          .option("basePath", root)
          .csv(root))
    if where is not None:
        df = df.where(where)
    return df.select(*[F.col(f.name) for f in REPORT.fields])
