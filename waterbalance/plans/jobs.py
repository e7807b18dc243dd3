"""Jobs that write tables: ingest, exports and incremental updates.

Tables are Parquet folders partitioned the way readers filter them:
observations and requirements by country code, the demand lookup by period
start.  Writes append unless stated otherwise, so a rerun of a plain append
duplicates rows; the rerun-safe and resume jobs exist to avoid that.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from waterbalance.config import DEFAULT_COUNTRIES, RAW_COLUMNS
from waterbalance.functions import parse_iso_date, prefix_batch, snapshot_date
from waterbalance.operators import ingest, merge, quality, report, requirement
from waterbalance.operators.demand import prepare_demand
from waterbalance.operators.joins import broadcast_if_bounded
from waterbalance.schemas import (
    BATCH_STATUS, DEMAND, INGEST_RUNS, LINE_OBSERVATIONS, OBSERVATIONS, REPORT, REQUIREMENT,
)
from waterbalance.session import materialize, new_work_dir, path_exists
from waterbalance.sources import (
    read_partitioned, read_report_csv, write_csv_per_key, write_partitioned,
)

LETTERS = tuple(string.ascii_uppercase)
# Names of source files that a broadcast may hold (tens of MB).
BROADCAST_FILES = 300_000


# Observations ---------------------------------------------------------------

def write_observations(obs: DataFrame, path: str, mode: str = "append") -> None:
    write_partitioned(obs.select(*OBSERVATIONS.fieldNames()), path, "country_code", mode)


def read_observations(spark: SparkSession, path: str,
                      countries: Sequence[str] | None = None) -> DataFrame:
    """Read observations back; ``countries`` prunes to those partition folders."""
    where = F.col("country_code").isin(list(countries)) if countries is not None else None
    return read_partitioned(spark, path, OBSERVATIONS, where)


def write_demand(demand: DataFrame, path: str, mode: str = "append") -> None:
    write_partitioned(demand.select(*DEMAND.fieldNames()), path, "period_start", mode)


def read_demand(spark: SparkSession, path: str) -> DataFrame:
    return read_partitioned(spark, path, DEMAND)


def write_requirement(req: DataFrame, path: str, mode: str = "append") -> None:
    write_partitioned(req.select(*REQUIREMENT.fieldNames()), path, "country_code", mode)


def read_requirement(spark: SparkSession, path: str) -> DataFrame:
    return read_partitioned(spark, path, REQUIREMENT)


def append_downloads(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Append each archive download as its own ingest batch, oldest first,
    and read the table back as one: rows of both, nothing merged.  Lines whose
    file names no download date form the first batch."""
    batches = _split_batches(lines, snapshot_date("source_file"))
    for row in batches.select("batch").distinct().orderBy(F.col("batch").asc_nulls_first()).collect():
        write_observations(ingest.parse_observations(_one_batch(batches, row["batch"])), path)
    return read_observations(spark, path)


def _split_batches(lines: DataFrame, batch: Column) -> DataFrame:
    """The columns that observations need, with their ``batch``, copied to a
    folder per batch: the lines are scanned once, however many batches read
    them.  They are dealt out by batch first, since a writing task sorts all it
    holds and leaves a file in each of its batches.

    If the copy fails, the lines themselves are returned, so each batch reads
    its own and only the one with the fault fails.
    """
    marked = lines.select(*RAW_COLUMNS, batch.alias("batch"))
    path = new_work_dir(lines.sparkSession, "batches")
    try:
        write_partitioned(marked, path, "batch")
    except Exception:
        return marked
    return lines.sparkSession.read.schema(marked.schema).parquet(path)


def _one_batch(batches: DataFrame, batch) -> DataFrame:
    return batches.where(F.col("batch").eqNullSafe(F.lit(batch)))


# Prefix batches ---------------------------------------------------------------

def ingest_prefix_batches(spark: SparkSession, archive: DataFrame, lines: DataFrame,
                          path: str, letters: Sequence[str] = LETTERS) -> DataFrame:
    """Ingest the archive in file-name prefix batches ``A*`` .. ``Z*``.

    Each batch's observations are appended to ``path``.  A batch that fails
    is recorded with its error and the next batch still runs; a batch
    without files is reported as empty.  Returns one status row per letter.
    """
    listing = archive.select("path", prefix_batch("path").alias("batch"))
    files = listing.groupBy("batch").agg(F.count(F.lit(1)).alias("files"))
    listed = lines.join(listing.select(F.col("path").alias("source_file")).distinct(), "source_file", "left_semi")
    batches = _split_batches(listed, prefix_batch("source_file"))
    rows = batches.groupBy("batch").agg(F.count(F.lit(1)).alias("rows"))
    counts = {r["batch"]: (r["files"], r["rows"]) for r in files.join(rows, "batch", "full_outer").collect()}
    status = []
    for letter in letters:
        batch = f"{letter}*"
        n_files, n_rows = counts.get(batch, (None, None))
        n_files, n_rows = n_files or 0, n_rows or 0
        error = None
        if n_files:
            try:
                write_observations(ingest.parse_observations(_one_batch(batches, batch)), path)
            except Exception as exc:
                error = f"{type(exc).__name__}: {exc}".splitlines()[0]
        status.append((batch, int(n_files), int(n_rows), n_files == 0, error))
    return spark.createDataFrame(status, BATCH_STATUS)


# Resume from the run log --------------------------------------------------------

# Message of a batch's started entry: the load, a folder of the table, that it writes.
LOAD = "load="
RESUME_COLUMNS = ("path", "batch", "rows", "previously_failed")


def files_to_load(archive: DataFrame, log: DataFrame, lines: DataFrame) -> DataFrame:
    """Listed files that no run has loaded, with their batch, line count and
    whether a run failed on them.  Twice-delivered log entries change nothing."""
    log = log.dropDuplicates(["entry_id"])
    loaded = log.where(F.col("status") == "loaded").select("path").distinct()
    failed = (log.where(F.col("status") == "failed").select("path").distinct()
              .withColumn("previously_failed", F.lit(True)))
    pending = archive.select("path").join(loaded, "path", "left_anti")
    counts = (lines.join(pending.select(F.col("path").alias("source_file")),
                         "source_file", "left_semi")
              .groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
              .withColumnRenamed("source_file", "path"))
    return (pending.join(counts, "path", "left").join(failed, "path", "left")
            .select("path", prefix_batch("path").alias("batch"),
                    F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                    F.coalesce("previously_failed", F.lit(False)).alias("previously_failed")))


def resume_ingest(spark: SparkSession, archive: DataFrame, log: DataFrame, lines: DataFrame,
                  target: str, log_path: str) -> DataFrame:
    """Load every listed file no earlier run loaded, batch by batch in letter
    order, adding observations to ``target`` and log entries under a new run
    id to ``log_path``: started for the batch and its files before the load,
    loaded or failed per file and finished after it.

    Every batch is written as a load, a folder of its own, which counts once
    Spark has marked it as complete; read them with ``read_loaded``.  If a run
    stops after that and before its last log entries, the next one logs the
    batch's files as loaded; if it stops earlier, even while files are moved into
    place, the batch is loaded anew and what was left is never read.  Returns the
    files this run loaded.
    """
    if path_exists(spark, log_path):
        _log_completed_load(spark, target, log_path)
    log_all = log.unionByName(read_log(spark, log_path)) if path_exists(spark, log_path) else log
    pending = materialize(report.with_position(
        files_to_load(archive, log_all, lines), order=("batch", "path")))
    run = log_all.agg(F.max("run_id").alias("r"), F.max("entry_id").alias("e")).first()
    run_id, first_entry = (run["r"] or 0) + 1, (-1 if run["e"] is None else run["e"]) + 1
    spans = pending.groupBy("batch").agg(F.min("position").alias("lo"),
                                         F.max("position").alias("hi")).collect()
    waiting = lines.join(pending.select(F.col("path").alias("source_file")), "source_file", "left_semi")
    batches = _split_batches(waiting, prefix_batch("source_file")) if spans else None
    for k, span in enumerate(sorted(spans, key=lambda r: r["batch"])):
        batch = span["batch"]
        batch_files = pending.where(F.col("batch") == batch).select("path", "position")
        # Entry ids: two for each file and two for the batch, in the order written.
        size = span["hi"] - span["lo"] + 1
        base = first_entry + 2 * (span["lo"] - 1 + k)
        place = F.col("position") - span["lo"]
        load = f"{LOAD}{uuid.uuid4().hex}"
        _write_log(spark, log_path, run_id, batch, [(base, None, "started", load)],
                   batch_files.select((place + base + 1).alias("entry_id"), "path",
                                      F.lit("started").alias("status"), F.lit(None).cast("string").alias("message")))
        try:
            write_observations(ingest.parse_observations(_one_batch(batches, batch)), f"{target}/{load}", "errorifexists")
            status, message = "loaded", None
        except Exception as exc:
            status, message = "failed", f"{type(exc).__name__}: {exc}".splitlines()[0]
        _write_log(spark, log_path, run_id, batch, [(base + 2 * size + 1, None, "finished", None)],
                   batch_files.select((place + base + size + 1).alias("entry_id"), "path",
                                      F.lit(status).alias("status"), F.lit(message).cast("string").alias("message")))
    return pending.select(*RESUME_COLUMNS)


def _write_log(spark: SparkSession, log_path: str, run_id: int, batch: str, entries: list[tuple],
               files: DataFrame) -> None:
    own = spark.createDataFrame(entries, "entry_id long, path string, status string, message string")
    (own.unionByName(files)
     .select(F.col("entry_id").cast("long").alias("entry_id"), F.lit(run_id).cast("long").alias("run_id"),
             F.lit(batch).alias("batch"), "path", "status", "message", F.current_timestamp().alias("logged_at"))
     .write.mode("append").parquet(log_path))


def _is_complete(spark: SparkSession, load: str) -> bool:
    return path_exists(spark, f"{load}/_SUCCESS")


def read_loaded(spark: SparkSession, target: str) -> DataFrame:
    """Observations of all complete loads."""
    loads = [f"{target}/{name}" for name in folder_names(spark, target) if name.startswith(LOAD)]
    loads = [load for load in loads if _is_complete(spark, load)]
    if not loads:
        return spark.createDataFrame([], OBSERVATIONS)
    return spark.read.schema(OBSERVATIONS).option("basePath", target).parquet(*loads).select(*OBSERVATIONS.fieldNames())


def _log_completed_load(spark: SparkSession, target: str, log_path: str) -> None:
    """Finish the log of a batch whose load was completed before a stop."""
    log = read_log(spark, log_path)
    finished = log.where("path is null and status = 'finished'").select("run_id", "batch")
    open_ = (log.where(F.col("path").isNull() & F.col("message").startswith(LOAD))
             .join(finished, ["run_id", "batch"], "left_anti")
             .orderBy(F.desc("entry_id")).select("run_id", "batch", "message").first())
    if open_ is None or not _is_complete(spark, f"{target}/{open_['message']}"):
        return
    last = log.agg(F.max("entry_id")).first()[0]
    files = materialize(log.where((F.col("run_id") == open_["run_id"]) & (F.col("batch") == open_["batch"])
                                  & F.col("path").isNotNull()))
    first = files.agg(F.min("entry_id")).first()[0]
    _write_log(spark, log_path, open_["run_id"], open_["batch"],
               [(last + files.count() + 1, None, "finished", None)],
               files.select((F.col("entry_id") - first + last + 1).alias("entry_id"), "path",
                            F.lit("loaded").alias("status"), F.lit(None).cast("string").alias("message")))


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    return spark.read.schema(INGEST_RUNS).parquet(log_path)


# Rerun-safe ingest ------------------------------------------------------------

def add_new_rows(rows: DataFrame, path: str) -> None:
    """Append the ``rows`` (one for each source file and line, at most) whose
    line the table at ``path`` doesn't hold yet.  A write that stopped halfway is
    completed by doing it again."""
    spark = rows.sparkSession
    if path_exists(spark, path):
        files = broadcast_if_bounded(materialize(rows.select("source_file").distinct()), BROADCAST_FILES)
        held = spark.read.schema(rows.schema).parquet(path).select(*ingest.LINE_ID).join(files, "source_file", "left_semi")
        # Stored lines compress so well that Spark would take millions for a small table and broadcast them.
        rows = rows.join(held.hint("merge"), list(ingest.LINE_ID), "left_anti")
    write_partitioned(rows, path, "country_code")


def ingest_new_lines(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Upsert lines into a line-keyed observations table at ``path``.

    Each (source_file, line_no) becomes exactly one row: copies collapse, and
    lines already in the table are skipped, so rerunning the job, or feeding
    a file twice, leaves the table unchanged.  Only stored lines of the incoming
    files are compared.
    """
    add_new_rows(ingest.line_observations(lines), path)
    return read_partitioned(spark, path, LINE_OBSERVATIONS)


# Quarantine -------------------------------------------------------------------------

QUARANTINE_COLUMNS = ("source_file", "line_no", "reasons")


def ingest_with_quarantine(spark: SparkSession, lines: DataFrame, observations_path: str,
                           quarantine_path: str) -> DataFrame:
    """Clean lines go on to observations; lines with an unusable station,
    date, rain value or country are written to a quarantine table with
    their reasons.  Returns the quarantine read back.

    The reasons are cheap expressions, so each side reads the lines itself
    (only the columns it needs) rather than sharing a written copy of them.
    """
    marked = quality.problem_reasons(lines)
    problem = F.size("reasons") > 0
    write_observations(ingest.parse_observations(marked.where(~problem)), observations_path)
    (marked.where(problem).select(*QUARANTINE_COLUMNS)
     .write.mode("append").parquet(quarantine_path))
    return spark.read.parquet(quarantine_path).select(*QUARANTINE_COLUMNS)


# Merged observations store ------------------------------------------------------------

def upsert_merged(spark: SparkSession, lines: DataFrame, store_root: str) -> DataFrame:
    """Merge lines into the station-day store: one row per station and day,
    the newest download (then the highest line) winning.

    Each run writes a version folder with the years its lines touch, made from
    those years' stored days and the lines; the other years stay where earlier
    versions put them.  The store keeps what each download said of a day, so
    merging in parts, or the same lines again, gives the rows of one merge.  A
    version whose write was stopped is passed over.  Replaced years stay on
    disk for readers that have them open.
    """
    incoming = merge.day_versions(merge.snapshot_lines(lines))
    stored = latest_years(spark, store_root)
    if stored:
        touched = lines.select(F.year(parse_iso_date("date")).alias("year")).distinct().collect()
        folders = [stored[r["year"]] for r in touched if r["year"] in stored]
        if folders:
            incoming = merge.combine_versions(
                incoming.unionByName(spark.read.schema(incoming.schema).parquet(*folders)))
    schema = incoming.schema
    target = f"{store_root}/v{max(versions(spark, store_root), default=0) + 1}"
    write_partitioned(incoming.withColumn("year", F.year("obs_date")), target, "year", mode="errorifexists")
    folders = list(latest_years(spark, store_root).values())
    days = spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
    return merge.merged_days(days)


def latest_years(spark: SparkSession, root: str) -> dict[int, str]:
    """Folder of each stored year in the latest complete version that has it."""
    found = {}
    for version in versions(spark, root):
        folder = f"{root}/v{version}"
        if path_exists(spark, f"{folder}/_SUCCESS"):
            for name in folder_names(spark, folder):
                if name.startswith("year="):
                    found[int(name.removeprefix("year="))] = f"{folder}/{name}"
    return found


def versions(spark: SparkSession, root: str) -> list[int]:
    return sorted(int(name[1:]) for name in folder_names(spark, root) if name.startswith("v") and name[1:].isdigit())


def folder_names(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders in a folder; none if it does not exist."""
    if not path_exists(spark, root):
        return []
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(path) if status.isDirectory()]


# Whole batch ---------------------------------------------------------------------

def raw_to_monthly_report(spark: SparkSession, lines: DataFrame, water_use: DataFrame,
                          root: str, countries: Sequence[str] = DEFAULT_COUNTRIES) -> DataFrame:
    """Raw lines and water-use rows to the monthly report, writing
    observations, demand and requirement on the way; the report is built
    from the written requirement read back."""
    obs_path, demand_path, req_path = (f"{root}/observations", f"{root}/demand",
                                       f"{root}/requirement")
    write_observations(ingest.parse_observations(lines), obs_path)
    write_demand(prepare_demand(water_use), demand_path)
    obs = read_observations(spark, obs_path, countries)
    req = requirement.irrigation_requirement(obs, read_demand(spark, demand_path), countries)
    write_requirement(req, req_path)
    return report.monthly_report(read_requirement(spark, req_path))


# Exports ---------------------------------------------------------------------------

def export_reports(report_rows: DataFrame, root: str,
                   countries: Sequence[str] | None = DEFAULT_COUNTRIES) -> None:
    """One headered CSV file per country under ``root``, sorted by year,
    month and name.  The country filter applies to the finished report, so
    values stay those of the full report."""
    rows = report_rows if countries is None else report_rows.where(
        F.col("country_code").isin(list(countries)))
    write_csv_per_key(rows.select(*REPORT.fieldNames()), root, "country_code",
                      report.REPORT_ORDER, folder_column="country")


def read_exported_reports(spark: SparkSession, root: str,
                          countries: Sequence[str] | None = None) -> DataFrame:
    where = F.col("country").isin(list(countries)) if countries is not None else None
    return read_report_csv(spark, root, "country", where)


# Incremental report ------------------------------------------------------------------

REPORT_PARTITIONS = ("year", "month")


def build_report_store(spark: SparkSession, req: DataFrame, root: str) -> None:
    """Store requirement rows (by year) and the report they give (by year
    and month), so later updates read and rewrite only their months.  A
    store already at ``root`` is replaced."""
    _write_requirement_months(req, f"{root}/requirement", "overwrite")
    rep = report.monthly_report(_read_requirement_months(spark, f"{root}/requirement"),
                                ordered=False)
    write_partitioned(rep, f"{root}/report", list(REPORT_PARTITIONS), mode="overwrite")


def update_report_store(spark: SparkSession, new_req: DataFrame, root: str) -> DataFrame:
    """Append new requirement rows and recompute only the year-months they touch.

    The touched months (a small table, one row per month) select the stored
    requirement partitions to read; the report partitions of those months
    are overwritten, all others stay exactly as they were.
    """
    new_req = materialize(new_req)
    touched = materialize(new_req.select(F.year("obs_date").alias("year"),
                                         F.month("obs_date").alias("month")).distinct())
    _write_requirement_months(new_req, f"{root}/requirement", "append")
    months = [(r["year"], r["month"]) for r in touched.collect()]
    if months:
        stored = _read_requirement_months(spark, f"{root}/requirement")
        wanted = F.lit(False)
        for year, month in months:
            wanted = wanted | ((F.col("year") == year) & (F.col("month") == month))
        # A condition on the partition column alone prunes the year folders.
        wanted = F.col("year").isin(sorted({year for year, _ in months})) & wanted
        rep = report.monthly_report(stored.where(wanted), ordered=False)
        (rep.hint("rebalance", *REPORT_PARTITIONS).write
         .option("partitionOverwriteMode", "dynamic").mode("overwrite")
         .partitionBy(*REPORT_PARTITIONS).parquet(f"{root}/report"))
    return read_report_store(spark, root)


def read_report_store(spark: SparkSession, root: str) -> DataFrame:
    schema = REPORT
    return (spark.read.schema(schema).option("basePath", f"{root}/report")
            .parquet(f"{root}/report").select(*REPORT.fieldNames()))


def _write_requirement_months(req: DataFrame, path: str, mode: str) -> None:
    # Requirement rows are only read back by month, never rewritten, so
    # yearly folders suffice: a month filter prunes the year folder and is
    # pushed into the Parquet scan for the month.
    write_partitioned(req.select(*REQUIREMENT.fieldNames(),
                                 F.month("obs_date").alias("month"),
                                 F.year("obs_date").alias("year")),
                      path, "year", mode)


def _read_requirement_months(spark: SparkSession, path: str) -> DataFrame:
    schema = StructType([*REQUIREMENT.fields, StructField("year", IntegerType()),
                         StructField("month", IntegerType())])
    return spark.read.schema(schema).option("basePath", path).parquet(path)


__all__ = [
    "add_new_rows", "append_downloads", "build_report_store", "export_reports", "files_to_load",
    "ingest_new_lines", "ingest_prefix_batches", "ingest_with_quarantine", "raw_to_monthly_report",
    "read_demand", "read_exported_reports", "read_loaded", "read_log", "read_observations",
    "read_report_store", "read_requirement", "resume_ingest", "update_report_store",
    "upsert_merged", "write_demand", "write_observations", "write_requirement",
]
