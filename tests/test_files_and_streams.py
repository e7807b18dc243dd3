"""Station CSV files with differing headers, and the continuous ingest.

The files and lines here are made up for the tests.
"""

import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from waterbalance.plans import jobs
from waterbalance.schemas import INGEST_RUNS
from waterbalance.sources import read_demand_csv
from waterbalance.operators.demand import from_demand_csv, prepare_demand

from tests.builders import golden_lines

STANDARD = ('"STATION","DATE","LATITUDE","LONGITUDE","ELEVATION","NAME","PRCP","TMAX"\n'
            '"FR01","2000-07-01","45.0","2.0","100","ALPHA, FR","0","21"\n'
            '"FR01","2000-07-02","45.0","2.0","100","ALPHA, FR","  2.5",""\n')
MOVED = ('"STATION","DATE","LATITUDE","LONGITUDE","ELEVATION","NAME","TMAX","PRCP","WESD"\n'
         '"HU01","2000-07-01","47.0","19.0","","BETA, HU","30","50.8","0"\n')
MISSING = ('"STATION","DATE","LATITUDE","LONGITUDE","ELEVATION","NAME","TMAX"\n'
           '"IT01","2000-07-01","41.0","12.0","20","GAMMA, IT","33"\n')
HEADER_ONLY = '"STATION","DATE","NAME","PRCP"\n'


def test_exported_names_keep_blanks_and_quotes(spark, tmp_path):
    rows = [(2000, 7, ' ALPHA, FR ', "FR", 1.5), (2000, 8, 'B "X", FR', "FR", 2.0)]
    table = spark.createDataFrame(rows, "year int, month int, name string, country_code string, "
                                        "rolling_average_irrigation_requirement double")
    jobs.export_reports(table, str(tmp_path / "out"))
    back = jobs.read_exported_reports(spark, str(tmp_path / "out"))
    assert sorted(tuple(r) for r in back.select(*table.columns).collect()) == rows


def test_resume_after_a_stop_between_write_and_log(spark, tmp_path, monkeypatch):
    lines = golden_lines(spark)
    archive = lines.select(F.col("source_file").alias("path")).distinct()
    log = spark.createDataFrame([], INGEST_RUNS)
    target, log_path = str(tmp_path / "obs"), str(tmp_path / "log")
    written = jobs._write_log

    def stop_before_the_end(spark, log_path, run_id, batch, entries, files):
        if entries[0][2] == "finished":
            raise KeyboardInterrupt
        written(spark, log_path, run_id, batch, entries, files)

    monkeypatch.setattr(jobs, "_write_log", stop_before_the_end)
    with pytest.raises(KeyboardInterrupt):
        jobs.resume_ingest(spark, archive, log, lines, target, log_path)
    monkeypatch.setattr(jobs, "_write_log", written)
    jobs.resume_ingest(spark, archive, log, lines, target, log_path)
    assert jobs.read_loaded(spark, target).count() == lines.count()
    assert jobs.resume_ingest(spark, archive, log, lines, target, log_path).count() == 0
    entries = jobs.read_log(spark, log_path)
    assert entries.count() == entries.select("entry_id").distinct().count()


def test_resume_after_a_stop_while_files_are_moved(spark, tmp_path, monkeypatch):
    lines = golden_lines(spark)
    archive = lines.select(F.col("source_file").alias("path")).distinct()
    log = spark.createDataFrame([], INGEST_RUNS)
    target, log_path = str(tmp_path / "obs"), str(tmp_path / "log")
    written = jobs.write_observations

    def stop_during_commit(obs, path, mode):
        # Some files are in place, but the load was never marked as complete.
        written(obs, path, mode)
        os.remove(f"{path}/_SUCCESS")
        raise KeyboardInterrupt

    monkeypatch.setattr(jobs, "write_observations", stop_during_commit)
    with pytest.raises(KeyboardInterrupt):
        jobs.resume_ingest(spark, archive, log, lines, target, log_path)
    monkeypatch.setattr(jobs, "write_observations", written)
    assert jobs.read_loaded(spark, target).count() == 0
    jobs.resume_ingest(spark, archive, log, lines, target, log_path)
    assert jobs.read_loaded(spark, target).count() == lines.count()
    assert jobs.resume_ingest(spark, archive, log, lines, target, log_path).count() == 0


def test_merge_passes_over_a_stopped_version(spark, tmp_path):
    lines, store = golden_lines(spark), str(tmp_path / "store")
    first = sorted(map(str, jobs.upsert_merged(spark, lines, store).collect()))
    (tmp_path / "store" / "v2").mkdir()
    assert sorted(map(str, jobs.upsert_merged(spark, lines, store).collect())) == first
    assert (tmp_path / "store" / "v3" / "_SUCCESS").exists()


def test_demand_csv_keeps_blanks_and_nulls(spark, tmp_path):
    # Made-up water-use file: a leading blank inside quotes, an empty value,
    # a repeated row and a note row without a label.
    (tmp_path / "demand.csv").write_text(
        'DATE,WATER_USE_ET_INCHES\n'
        '"Jul 1-15","5.12"\n'
        '" Oct 1-15","2.20"\n'
        '"Feb 16-28",\n'
        '"Jun 16-30","4.5"\n'
        '"Jun 16-30","4.5"\n'
        ',"values are inches per half month"\n')
    rows = [tuple(r) for r in read_demand_csv(spark, str(tmp_path)).collect()]
    assert sorted(rows, key=str) == sorted([
        ("Jul 1-15", "5.12"), (" Oct 1-15", "2.20"), ("Feb 16-28", None),
        ("Jun 16-30", "4.5"), ("Jun 16-30", "4.5"),
        (None, "values are inches per half month")], key=str)
    demand = {(r.period, r.period_start): r.water_use_inches
              for r in prepare_demand(from_demand_csv(read_demand_csv(spark, str(tmp_path)))).collect()}
    assert demand[(" Oct 1-15", " Oct 1")] == 2.2
    assert demand[("Feb 16-28", "Feb 16")] is None
