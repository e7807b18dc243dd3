"""Readers and writers at the edges of the jobs."""

from waterbalance.sources.csv_files import (
    read_demand_csv, read_report_csv, write_csv_per_key,
)
from waterbalance.sources.parquet import read_partitioned, write_partitioned
from waterbalance.sources.tables import read_table, table_path

__all__ = [
    "read_demand_csv", "read_partitioned", "read_report_csv",
    "read_table", "table_path", "write_csv_per_key",
    "write_partitioned",
]
