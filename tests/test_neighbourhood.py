"""Links between stations and what is built on them, on rows made up for the tests."""

import random
from datetime import date, timedelta

import numpy as np

from waterbalance.operators import drought, gaps, irrigation, nearby, record_breaks
from waterbalance.operators.components import connected_components

DAYS = "station string, obs_date date, precipitation double, latitude double, longitude double, country_code string"


def test_components_match_a_plain_search(spark):
    draw = random.Random(3)
    chain = [(f"c{i:03}", f"c{i + 1:03}") for i in range(90)]          # one long path
    hub = [("h000", f"h{i:03}") for i in range(1, 60)]
    loose = [(f"r{draw.randrange(80):03}", f"r{draw.randrange(80):03}") for _ in range(60)]
    links = chain + hub + loose + [("c005", "c005"), ("c001", None)] + chain[:5]
    draw.shuffle(links)
    root = {n: n for link in links for n in link if n}
    for _ in root:
        for a, b in links:
            if b:
                root[a] = root[b] = min(root[a], root[b])
    linked = {n for a, b in links if b and a != b for n in (a, b)}
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a string, b string")).collect()}
    assert got == {n: root[n] for n in linked}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_pairs_and_map_cells_match_all_distances(spark):
    draw = random.Random(5)
    places = [(45 + draw.uniform(-3, 3), 5 + draw.uniform(-3, 3)) for _ in range(40)]
    places += [(10.0, 179.9), (10.2, -179.8), (89.5, 10.0), (89.2, -170.0), (90.0, 0.0), (-90.0, 0.0), (-89.9, 50.0), (45.0, 180.0)]
    table = spark.createDataFrame([(f"S{i:02}", *p) for i, p in enumerate(places)] + [("none", None, None)],
                                  "station string, latitude double, longitude double")
    latitude, longitude = np.array(places).T
    got = {(r.station, r.other) for r in nearby.station_pairs(table).collect()}
    assert got == {(f"S{i:02}", f"S{j:02}") for i, p in enumerate(places)
                   for j in np.flatnonzero(gaps.distances(*p, latitude, longitude) <= 200) if i != j}
    cells = [(r.station, r.cell_latitude, r.cell_longitude)
             for r in irrigation._cells_in_reach(table.dropna(), 0.5, 200.0).collect()]
    rows, columns = (a.ravel() for a in np.meshgrid(np.arange(-89.75, 90, 0.5), np.arange(-179.75, 180, 0.5)))
    near = {(f"S{i:02}", rows[j], columns[j]) for i, p in enumerate(places)
            for j in np.flatnonzero(gaps.distances(*p, rows, columns) <= 200)}
    assert len(cells) == len(set(cells)) and set(cells) == near


def _months(station, place, rain):
    """Twenty days of equal rain in each (year, month)."""
    return [(station, date(y, m, d), mm, *place, "FR") for (y, m), mm in rain.items() for d in range(1, 21)]


def test_drought_spreads_between_stations_and_over_new_year(spark):
    wet = {(y, m): 9.0 for y in (1990, 1991, 1992) for m in (1, 2, 12)}
    a = _months("A", (0.0, 179.5), wet | {(1990, 12): 0.0, (1991, 1): 0.0})
    b = _months("B", (0.0, -179.5), wet | {(1991, 1): 3.0, (1991, 2): 3.0})     # across the date line from A
    c = _months("C", (None, None), wet | {(1991, 1): 0.0})                       # no position: on its own
    few = _months("D", (0.0, 179.4), wet | {(1991, 1): 0.0})
    few = [r for r in few if r[1] != date(1991, 1, 20)]                          # 19 days are too few
    got = sorted(drought.drought_events(spark.createDataFrame(a + b + c + few, DAYS)).collect())
    assert [tuple(r)[:5] for r in got] == [(date(1990, 12, 1), "A", date(1991, 2, 1), 2, 4), (date(1991, 1, 1), "C", date(1991, 1, 1), 1, 1)]
    assert abs(got[0].shortfall_mm - (6 + 6 + 4 + 4) / 4) < 1e-9
    assert drought.drought_events(spark.createDataFrame([], DAYS)).count() == 0


def test_a_moved_gauge_is_found(spark):
    rows = []
    for n, station in enumerate("ABC"):
        for year in range(1980, 1996):
            mm = 4.0 + year % 3 + (2.0 if station == "B" and year >= 1987 else 0.0)
            rows += [(station, date(year, 1, 1) + timedelta(d), mm, 45.0 + n / 10, 5.0, "FR") for d in range(100)]
    found = {r.station: r for r in record_breaks.rain_record_breaks(spark.createDataFrame(rows, DAYS)).collect()}
    assert found["B"].break_year == 1987 and found["B"].years == 16 and found["B"].shift > 0.2 and found["B"].explained > 0.8
    assert found["A"].shift < 0


def test_schedule_waters_at_the_limit(spark):
    demand = spark.createDataFrame([("Jul 1", 7.5), ("Jul 1", 7.5), ("Jul 16", None)], "period_start string, water_use_inches double")
    rain = {1: 254.0, 2: 0.0, 3: None, 6: 0.0, 12: 12.7, 20: 0.0}                # half an inch a day is used up to the 15th
    rows = [("A", date(2001, 7, d), mm, 45.0, 5.0, "FR") for d, mm in rain.items()]
    rows += [("B", r[1], None, -45.0, 5.0, "GM") for r in rows]                  # not a chosen country
    got = [tuple(r) for r in irrigation.irrigation_schedule(spark.createDataFrame(rows, DAYS), demand).sort("irrigation_date").collect()]
    assert got == [("A", date(2001, 7, 5), 2.0, 2.0, 3), ("A", date(2001, 7, 9), 2.0, 4.0, 3), ("A", date(2001, 7, 14), 2.0, 6.0, 4)]
