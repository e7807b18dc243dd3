"""Round trips of the table-writing jobs (values made up for the tests)."""

import csv
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from waterbalance import session
from waterbalance.operators import ingest, quality, report, requirement
from waterbalance.operators.demand import prepare_demand
from waterbalance.plans import catalog, jobs
from waterbalance.schemas import OBSERVATIONS

from tests.builders import GOLDEN_WATER_USE, golden_lines, lines_df, water_use_df
from tests.conftest import scale_dir


def _obs_rows(spark, codes):
    rows = [("S%d" % i, dt.date(2000, 7, 1), 1.0, 2.0, None, f"X, {c}" if c else "X", "1", 1.0, c)
            for i, c in enumerate(codes)]
    return spark.createDataFrame(rows, OBSERVATIONS)


def test_partition_values_round_trip(spark, tmp_path):
    codes = ["FR", "FR ", "fr", "KS US", None, " Oct 1"]
    path = str(tmp_path / "obs")
    jobs.write_observations(_obs_rows(spark, codes), path)
    back = [r.country_code for r in jobs.read_observations(spark, path).collect()]
    assert sorted(back, key=str) == sorted(codes, key=str)
    jobs.write_observations(_obs_rows(spark, codes), path)
    assert jobs.read_observations(spark, path).count() == 2 * len(codes)
    only = jobs.read_observations(spark, path, ["FR"]).collect()
    assert {r.country_code for r in only} == {"FR"} and len(only) == 2


def test_demand_partitions_keep_blanks(spark, tmp_path):
    rows = [("Dec 1 - 15", "0.35"), (" Oct 1-15", "2.20"), (None, "note"), ("Jul 1-15", "5")]
    path = str(tmp_path / "demand")
    jobs.write_demand(prepare_demand(water_use_df(spark, rows)), path)
    back = sorted((r.period_start for r in jobs.read_demand(spark, path).collect()), key=str)
    assert back == sorted(["Dec 1 ", " Oct 1", None, "Jul 1"], key=str)


def test_export_one_sorted_file_per_country(spark, tmp_path):
    obs = ingest.parse_observations(golden_lines(spark))
    demand = prepare_demand(water_use_df(spark, GOLDEN_WATER_USE))
    rep = report.monthly_report(requirement.irrigation_requirement(obs, demand), ordered=False)
    root = str(tmp_path / "csv")
    jobs.export_reports(rep, root, countries=["FR", "HU", "IT"])
    folders = sorted(f for f in os.listdir(root) if not f.startswith(("_", ".")))
    assert folders == ["country=FR", "country=HU"]
    for folder in folders:
        files = [f for f in os.listdir(os.path.join(root, folder)) if f.endswith(".csv")]
        assert len(files) == 1
        with open(os.path.join(root, folder, files[0]), newline="") as handle:
            records = list(csv.reader(handle))
        assert records[0] == ["year", "month", "name", "country_code",
                              "rolling_average_irrigation_requirement"]
        keys = [(int(r[0]), int(r[1]), r[2]) for r in records[1:]]
        assert keys == sorted(keys)
        assert {r[3] for r in records[1:]} == {folder.split("=", 1)[1]}
    back = jobs.read_exported_reports(spark, root)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in rep.collect())
    with pytest.raises(FileExistsError):
        jobs.export_reports(rep, root)


def test_rerun_safe_ingest_is_idempotent(spark, tmp_path):
    lines = golden_lines(spark)
    doubled = lines.unionByName(lines)
    path = str(tmp_path / "lines")
    first = jobs.ingest_new_lines(spark, doubled, path).count()
    assert first == lines.count()
    assert jobs.ingest_new_lines(spark, lines, path).count() == first


def test_resume_loads_each_file_once(spark, tmp_path):
    data_dir = scale_dir("sf0.001")
    archive = catalog.read_table(spark, data_dir, "archive_files")
    log = catalog.read_table(spark, data_dir, "ingest_runs")
    lines = catalog.lines_table(spark, data_dir)
    target, log_path = str(tmp_path / "obs"), str(tmp_path / "log")
    loaded = jobs.resume_ingest(spark, archive, log, lines, target, log_path)
    paths = {r.path for r in loaded.collect()}
    assert paths
    written = jobs.read_loaded(spark, target).count()
    assert written == lines.join(loaded.select(F.col("path").alias("source_file")),
                                 "source_file", "left_semi").count()
    entries = jobs.read_log(spark, log_path)
    assert entries.select("run_id").distinct().count() == 1
    assert entries.select("entry_id").distinct().count() == entries.count()
    statuses = {r.status for r in entries.collect()}
    assert {"started", "finished"} <= statuses and statuses & {"loaded", "failed"}
    again = jobs.resume_ingest(spark, archive, log, lines, target, log_path)
    assert again.count() == 0
    assert jobs.read_loaded(spark, target).count() == written


def test_prefix_batches_report_every_letter(spark, tmp_path):
    data_dir = scale_dir("sf0.001")
    status = jobs.ingest_prefix_batches(
        spark, catalog.read_table(spark, data_dir, "archive_files"),
        catalog.lines_table(spark, data_dir), str(tmp_path / "obs")).collect()
    assert [r.batch for r in status] == [f"{c}*" for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
    assert all(r.empty == (r.files == 0) and r.error is None for r in status)
    total = sum(r.rows for r in status)
    assert jobs.read_observations(spark, str(tmp_path / "obs")).count() == total


def test_incremental_report_keeps_untouched_months(spark, tmp_path):
    obs = ingest.parse_observations(golden_lines(spark))
    demand = prepare_demand(water_use_df(spark, GOLDEN_WATER_USE))
    req = requirement.irrigation_requirement(obs, demand)
    early = req.where(F.year("obs_date") < 2018)
    late = req.where(F.year("obs_date") >= 2018)
    root = str(tmp_path / "store")
    jobs.build_report_store(spark, early, root)
    before = {tuple(r)[:4]: r[4] for r in jobs.read_report_store(spark, root).collect()}
    after_df = jobs.update_report_store(spark, late, root)
    after = {tuple(r)[:4]: r[4] for r in after_df.collect()}
    full = {tuple(r)[:4]: r[4] for r in report.monthly_report(req).collect()}
    assert after.keys() == full.keys()
    for key, value in before.items():
        assert after[key] == value
    assert after[(2018, 10, "BETA, HU", "HU")] == pytest.approx(1.75)


def test_quarantine_split(spark):
    rows = [  # made-up lines with one problem each, and one clean line
        {"source_file": "f", "line_no": 2, "station": "A", "date": "2000-01-01", "name": "X, FR", "prcp": "1"},
        {"source_file": "f", "line_no": 3, "station": None, "date": "2000-01-01", "name": "X, FR", "prcp": "1"},
        {"source_file": "f", "line_no": 4, "station": "A", "date": "20000101", "name": "X, FR", "prcp": "T"},
        {"source_file": "f", "line_no": 5, "station": "A", "date": None, "name": "X,FR", "prcp": None},
    ]
    clean, bad = quality.split_clean(lines_df(spark, rows))
    assert [r.line_no for r in clean.collect()] == [2]
    reasons = {r.line_no: r.reasons for r in bad.collect()}
    assert reasons == {3: ["no_station"], 4: ["bad_date", "bad_prcp"], 5: ["no_date", "no_country"]}


def test_failed_prefix_batch_does_not_stop_later_ones(spark, tmp_path):
    data_dir = scale_dir("sf0.001")
    archive = catalog.read_table(spark, data_dir, "archive_files")
    lines = catalog.lines_table(spark, data_dir)
    # Made-up failure: every line of a C* file raises when it is read.
    in_c = F.regexp_extract("source_file", "/([^/]*)$", 1).startswith("C")
    failing = lines.withColumn(
        "station", F.when(in_c, F.raise_error(F.lit("made-up read failure")))
        .otherwise(F.col("station")))
    path = str(tmp_path / "obs")
    status = {r.batch: r for r in jobs.ingest_prefix_batches(spark, archive, failing, path).collect()}
    assert status["C*"].files > 0 and "made-up read failure" in status["C*"].error
    others = [r for b, r in status.items() if b != "C*"]
    assert all(r.error is None for r in others)
    written = jobs.read_observations(spark, path).count()
    assert written == sum(r.rows for r in others)
    assert written > 0


def test_merge_store_rerun_changes_nothing(spark, tmp_path):
    data_dir = scale_dir("sf0.001")
    lines = catalog.lines_table(spark, data_dir)
    store = str(tmp_path / "merged")
    first = sorted(tuple(r) for r in jobs.upsert_merged(spark, lines, store).collect())
    again = sorted(tuple(r) for r in jobs.upsert_merged(spark, lines, store).collect())
    assert first == again
    assert sorted(os.listdir(store)) == ["v1", "v2"]
    later = F.col("source_file").contains("snapshot=2019-11-18")
    stepwise = str(tmp_path / "stepwise")
    jobs.upsert_merged(spark, lines.where(~later), stepwise)
    newest = sorted(tuple(r) for r in jobs.upsert_merged(spark, lines.where(later), stepwise).collect())
    assert newest == first


def test_merge_in_parts_equals_one_merge(spark, tmp_path):
    # Made-up downloads: the later one arrives in two parts, and its second part
    # restores the rain value of the earlier one.
    def line(snapshot, line_no, date, prcp):
        return {"source_file": f"daily-summaries/snapshot={snapshot}/FR01.csv", "line_no": line_no,
                "station": "FR01", "date": date, "name": "ALPHA, FR", "prcp": prcp}

    parts = [[line("2019-01-01", 2, "2018-07-01", "5"), line("2019-01-01", 3, "2017-07-01", "1")],
             [line("2019-06-01", 2, "2018-07-01", "7")],
             [line("2019-06-01", 3, "2018-07-01", "5")]]
    store = str(tmp_path / "parts")
    for part in parts:
        merged = jobs.upsert_merged(spark, lines_df(spark, part), store)
    whole = jobs.upsert_merged(spark, lines_df(spark, sum(parts, [])), str(tmp_path / "whole"))
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, whole.collect()))
    assert [f for f in os.listdir(f"{store}/v3") if f.startswith("year=")] == ["year=2018"]


def test_downloads_without_a_date_are_appended(spark, tmp_path):
    lines = golden_lines(spark)
    undated = lines.withColumn("source_file", F.lit("FR01.csv"))  # made-up path
    assert jobs.append_downloads(spark, lines.unionByName(undated), str(tmp_path / "obs")).count() == 2 * lines.count()


def test_quality_checks_copy_no_rows(spark):
    lines = golden_lines(spark)
    obs = ingest.parse_observations(lines)

    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    assert "Expand" not in plan(quality.station_catalog(obs))
    assert plan(quality.station_day_conflicts(lines)).count("Exchange hashpartitioning") == 1


def test_release_deletes_own_work_folders_only(spark, tmp_path):
    kept = str(tmp_path / "kept")
    jobs.write_observations(ingest.parse_observations(golden_lines(spark)), kept)
    path = session.new_work_dir(spark, "released")
    spark.range(3).write.parquet(path)
    session.release_work(spark)
    assert not session.path_exists(spark, path) and session.path_exists(spark, kept)


def test_quarantine_job_routes_lines(spark, tmp_path):
    lines = golden_lines(spark)
    obs_path, bad_path = str(tmp_path / "obs"), str(tmp_path / "bad")
    bad = jobs.ingest_with_quarantine(spark, lines, obs_path, bad_path).collect()
    reasons = sorted((r.line_no, tuple(r.reasons)) for r in bad)
    assert reasons == [(14, ("bad_prcp",)), (15, ("bad_date",)), (19, ("no_country",))]
    assert jobs.read_observations(spark, obs_path).count() == lines.count() - 3


def test_checks_by_line_hold_a_bounded_number_of_lines(spark, monkeypatch):
    monkeypatch.setattr(ingest, "LINES_PER_TASK", 2)
    lines = lines_df(spark, [{"source_file": "a.csv", "line_no": i // 2} for i in range(40)])
    found = quality.duplicate_lines(lines)
    assert found.rdd.getNumPartitions() == 20 + spark.sparkContext.defaultParallelism
    assert sorted((r.line_no, r.copies) for r in found.collect()) == [(i, 2) for i in range(20)]


def test_distinct_lines_come_in_bounded_tasks(spark, monkeypatch):
    monkeypatch.setattr(ingest, "LINES_PER_TASK", 2)
    lines = lines_df(spark, [{"source_file": "a.csv", "line_no": i // 2, "name": f"N{i // 2}, FR"} for i in range(40)])
    found = ingest.line_observations(lines)
    assert found.rdd.getNumPartitions() == 20 + spark.sparkContext.defaultParallelism
    assert sorted((r.line_no, r.name) for r in found.collect()) == [(i, f"N{i}, FR") for i in range(20)]


def test_batches_are_copied_to_few_files(spark):
    lines = lines_df(spark, [{"source_file": f"{'AB'[i % 2]}.csv", "line_no": i, "station": str(i)} for i in range(40)])
    batches = jobs._split_batches(lines.repartition(8), F.substring("source_file", 1, 1))
    assert len(batches.inputFiles()) == 2
    assert sorted((r.batch, int(r.station)) for r in batches.collect()) == sorted(("AB"[i % 2], i) for i in range(40))
