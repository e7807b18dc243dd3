"""Properties: the planned forms equal the direct or brute-force ones."""

import datetime as dt
import os
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from waterbalance.operators import report, rolling, trend
from waterbalance.plans import catalog

from tests.conftest import scale_dir


@pytest.fixture(scope="module")
def requirement_small(spark):
    cached = catalog.requirement_rows(spark, scale_dir("sf0.001")).cache()
    yield cached
    cached.unpersist(blocking=True)


def test_rolling_equals_row_window(spark, requirement_small):
    req = requirement_small
    frame = (Window.partitionBy("year", "month").orderBy(F.unix_date("obs_date"))
             .rangeBetween(-30, 0))
    direct = (rolling.with_calendar(req)
              .withColumn("rolling_avg", F.avg("irrigation_requirement").over(frame)))
    planned = rolling.rolling_mean(req)
    key = ["station", "obs_date", "irrigation_requirement"]
    a = sorted((tuple(r[k] for k in key), r.rolling_avg) for r in direct.collect())
    b = sorted((tuple(r[k] for k in key), r.rolling_avg) for r in planned.collect())
    assert [x[0] for x in a] == [x[0] for x in b]
    assert any(x[1] is None for x in a)
    assert_close_lists([x[1] for x in a], [x[1] for x in b])


def test_report_ignores_partitioning_and_time_zone(spark):
    data_dir = scale_dir("sf0.001")
    baseline = sorted(tuple(r) for r in catalog.report_rows(spark, data_dir).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Budapest")
    try:
        other = sorted(tuple(r) for r in catalog.report_rows(spark, data_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r[:4] for r in baseline] == [r[:4] for r in other]
    assert_close_lists([r[4] for r in baseline], [r[4] for r in other])


def test_trailing_mean_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for station in ("S1", "S2", None):
        for _ in range(60):
            day = dt.date(2000, 12, 1) + dt.timedelta(days=rng.randrange(70))
            value = None if rng.random() < 0.1 else rng.random() * 5
            rows.append((station, day, value))
    rows += [rows[0], rows[1]]  # repeated rows count twice
    df = spark.createDataFrame(rows, "station string, obs_date date, irrigation_requirement double")
    got = {(r.station, r.obs_date): (r.trailing_mean, r.values_used)
           for r in rolling.trailing_mean(df).collect()}
    expected = {}
    for station, day, _ in rows:
        if station is None:
            continue
        values = [v for s, d, v in rows
                  if s == station and 0 <= (day - d).days <= 30 and v is not None]
        expected[(station, day)] = (sum(values) / len(values) if values else None, len(values))
    assert got.keys() == expected.keys()
    for key, (mean, used) in expected.items():
        assert got[key][1] == used
        assert got[key][0] == (pytest.approx(mean) if mean is not None else None)


def test_position_matches_row_number(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(1990, 2000), rng.randrange(1, 13), f"N{i}" if i % 17 else None)
            for i in range(500)]
    df = spark.createDataFrame(rows, "year int, month int, name string").repartition(7)
    got = report.with_position(df).collect()
    assert sorted(r.position for r in got) == list(range(1, len(rows) + 1))
    ordered = sorted(got, key=lambda r: r.position)
    keys = [(r.year, r.month, (r.name is not None, r.name or "")) for r in ordered]
    assert keys == sorted(keys)


def test_trend_matches_polyfit(spark):
    rng = np.random.default_rng(11)
    rows = []
    for country in ("FR", "HU"):
        for month in (3, 7):
            for year in range(1990, 2010):
                for _ in range(rng.integers(1, 4)):
                    rows.append((country, month, year, float(rng.normal(3 + 0.05 * (year - 1990), 1))))
    rows.append(("IT", 5, 2000, 1.0))
    rows.append(("IT", 5, 2000, 2.0))
    points = spark.createDataFrame(
        rows, "country_code string, month int, year int, rolling_average_irrigation_requirement double")
    fitted = {(r.country_code, r.month): r for r in trend.trend_with_residuals(points).collect()}
    for (country, month), line in fitted.items():
        xs = np.array([r[2] for r in rows if r[0] == country and r[1] == month], dtype=float)
        ys = np.array([r[3] for r in rows if r[0] == country and r[1] == month])
        if len(set(xs)) < 2:
            assert line.slope is None and line.rss is None and line.n == len(xs)
            continue
        (slope, intercept), resid, *_ = np.polyfit(xs, ys, 1, full=True)
        assert line.n == len(xs)
        assert line.slope == pytest.approx(slope, rel=1e-9)
        assert line.intercept == pytest.approx(intercept, rel=1e-9)
        assert line.rss == pytest.approx(resid[0], rel=1e-7)


def assert_close_lists(a, b, rel=1e-12):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        if x is None or y is None:
            assert x is None and y is None
        else:
            assert x == pytest.approx(y, rel=rel)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark):
    spark.catalog.clearCache()
    report_plan = _plan(catalog.report_rows(spark, scale_dir("sf0.001")))
    assert "BroadcastHashJoin" in report_plan
    plan = _plan(catalog.requirement_rows(spark, scale_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan
    for text in (plan, report_plan):
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    scans = [line for line in plan.splitlines() if "daily_summaries" in line]
    assert scans and all(
        "ReadSchema: struct<station:string,date:string,name:string,prcp:string>" in s
        for s in scans)


def test_partition_pruning(spark, tmp_path):
    from waterbalance.plans import jobs
    obs = catalog.observations(spark, scale_dir("sf0.001"))
    path = str(tmp_path / "obs")
    jobs.write_observations(obs, path)
    plan = _plan(jobs.read_observations(spark, path, ("FR", "HU")))
    partition_filters = plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "country_code" in partition_filters and "IN (FR,HU)" in partition_filters
    folders = sorted(os.listdir(path))
    assert "country_code=FR" in folders
