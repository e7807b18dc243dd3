"""The worked example: requirement, month-to-date mean, report and trend
computed by hand and checked end to end."""

import pytest

from waterbalance.operators import ingest, report, requirement, rolling, trend
from waterbalance.operators.demand import prepare_demand

from tests.builders import GOLDEN_WATER_USE, golden_lines, water_use_df


@pytest.fixture(scope="module")
def golden(spark):
    obs = ingest.parse_observations(golden_lines(spark))
    demand = prepare_demand(water_use_df(spark, GOLDEN_WATER_USE))
    return obs, demand


def test_requirement_rows(golden):
    obs, demand = golden
    req = requirement.irrigation_requirement(obs, demand)
    got = sorted((r.station, str(r.obs_date), round(r.irrigation_requirement, 9))
                 for r in req.collect())
    assert got == sorted([
        ("FR01", "2000-07-01", 4.0), ("HU01", "2000-07-01", 2.0),
        ("FR01", "2000-07-15", 3.0), ("FR01", "2000-07-16", 7.0),
        ("HU01", "2000-07-31", 4.0), ("FR01", "2000-08-01", 2.0),
        ("FR01", "2001-07-01", 3.0), ("FR02", "2001-07-02", 1.0),
        ("FR01", "2002-07-01", 2.0), ("HU01", "2018-10-01", 2.0),
        ("HU01", "2018-10-31", 1.0)])


def test_rolling_values(golden):
    obs, demand = golden
    req = requirement.irrigation_requirement(obs, demand)
    rolled = {(r.station, str(r.obs_date)): r.rolling_avg
              for r in rolling.rolling_mean(req).collect()}
    assert rolled[("FR01", "2000-07-01")] == pytest.approx(3.0)
    assert rolled[("HU01", "2000-07-01")] == pytest.approx(3.0)
    assert rolled[("FR01", "2000-07-16")] == pytest.approx(4.0)
    assert rolled[("HU01", "2000-07-31")] == pytest.approx(4.0)
    assert rolled[("FR01", "2000-08-01")] == pytest.approx(2.0)
    assert rolled[("FR02", "2001-07-02")] == pytest.approx(2.0)
    assert rolled[("HU01", "2018-10-31")] == pytest.approx(1.5)


def test_report_in_order(golden):
    obs, demand = golden
    rows = report.monthly_report(requirement.irrigation_requirement(obs, demand)).collect()
    expected = [
        (2000, 7, "ALPHA, FR", "FR", 10 / 3), (2000, 7, "BETA, HU", "HU", 3.5),
        (2000, 8, "ALPHA, FR", "FR", 2.0), (2001, 7, "ALPHA, FR", "FR", 2.5),
        (2002, 7, "ALPHA, FR", "FR", 2.0), (2018, 10, "BETA, HU", "HU", 1.75)]
    assert [tuple(r)[:4] for r in rows] == [e[:4] for e in expected]
    for row, exp in zip(rows, expected):
        assert row[4] == pytest.approx(exp[4], rel=1e-12)


def test_country_filter_after_the_mean(golden):
    obs, demand = golden
    full = report.monthly_report(requirement.irrigation_requirement(obs, demand))
    fr_slice = {(r.year, r.month): r[4] for r in report.filter_country(full, "FR").collect()}
    assert fr_slice[(2000, 7)] == pytest.approx(10 / 3)
    france_only = report.monthly_report(
        requirement.irrigation_requirement(obs, demand, countries=("FR",)))
    alone = {(r.year, r.month): r[4] for r in france_only.collect()}
    assert alone[(2000, 7)] == pytest.approx((4 + 3.5 + 14 / 3) / 3)


def test_trend(golden):
    obs, demand = golden
    points = report.monthly_report(requirement.irrigation_requirement(obs, demand), ordered=False)
    lines = {(r.country_code, r.month): r for r in trend.trend_with_residuals(points).collect()}
    fr_july = lines[("FR", 7)]
    assert fr_july.n == 3
    assert fr_july.slope == pytest.approx(-2 / 3)
    assert fr_july.intercept == pytest.approx(1336.611111, rel=1e-9)
    assert fr_july.rss == pytest.approx(0.018519, abs=1e-6)
    assert fr_july.label == "y=-0.67x+1336.61"
    for key in [("FR", 8), ("HU", 7), ("HU", 10)]:
        assert lines[key].slope is None and lines[key].label is None and lines[key].rss is None
    fitted = sorted(r.fitted for r in trend.predict(points, trend.fit_trend(points)).collect()
                    if r.country_code == "FR" and r.month == 7)
    assert fitted == pytest.approx([1.944444, 2.611111, 3.277778], abs=1e-6)


def test_repeated_demand_row_doubles_matches(spark, golden):
    obs, _ = golden
    doubled = prepare_demand(water_use_df(spark, GOLDEN_WATER_USE + [("Jul 1-15", "4.0")]))
    req = requirement.irrigation_requirement(obs, doubled)
    july_first_half = [r for r in req.collect()
                       if r.obs_date.month == 7 and r.obs_date.day <= 15]
    assert len(july_first_half) == 2 * 6


def test_misspelled_labels_match_nothing(spark, golden):
    obs, _ = golden
    odd = prepare_demand(water_use_df(spark, [("Jul 1 - 15", "4.0"), ("July 1-15", "4.0")]))
    assert requirement.irrigation_requirement(obs, odd).count() == 0
