"""Gap filling and rain balances on stations made up for the tests."""

import random
from datetime import date, timedelta

import numpy as np

from waterbalance.operators import gaps, rain

START = date(2003, 12, 20)


def test_gaps_match_search_over_all_stations(spark):
    draw = random.Random(4)
    # Around one place, across the date line, near both poles, and without a valid position.
    places = [(45 + draw.uniform(-2, 2), 5 + draw.uniform(-3, 3)) for _ in range(14)]
    places += [(10, 179.9), (10.2, -179.8), (9, -180.0), (89.5, 10), (89.2, -170), (90, 0), (-89.9, 50), (-90, 0)]
    places += [(45, 5), (45, 5), (45, 5), (None, 5), (95, 5), (-33, 151)]
    places = [(None if a is None else float(a), float(b)) for a, b in places]
    rows, own = [], {}
    for i, (latitude, longitude) in enumerate(places):
        last = 400 if i % 5 == 0 else 30
        for n in range(0, last + 1):
            if n in (0, last) or draw.random() < 0.3 and not 40 < n < 390:
                value = None if draw.random() < 0.2 else draw.random()
                rows.append((f"S{i:02}", START + timedelta(n), value, latitude, longitude))
                own[i, n] = value
    days = spark.createDataFrame(rows, "station string, obs_date date, precipitation double, latitude double, longitude double")
    got = {(int(r.station[1:]), (r.obs_date - START).days): r[2:] for r in gaps.fill_rain_gaps(days).collect()}
    assert len(got) == sum(401 if i % 5 == 0 else 31 for i in range(len(places)))
    located = [i for i, p in enumerate(places) if p[0] is not None and abs(p[0]) <= 90]
    km = {i: dict(zip(located, gaps.distances(*places[i], *np.array([places[j] for j in located], float).T))) for i in located}
    for (i, n), found in got.items():
        expected = (own.get((i, n)), None, None)
        if expected[0] is None and i in km:
            near = [(d, j) for j, d in km[i].items() if j != i and d <= 200 and own.get((j, n)) is not None]
            if near:
                expected = (own[min(near)[1], n], f"S{min(near)[1]:02}", min(near)[0])
        assert tuple(found) == expected
    assert any(r[1] for r in got.values())
    assert gaps.fill_rain_gaps(days.limit(0)).count() == 0


def test_half_month_balance(spark):
    days = spark.createDataFrame(
        [("A", date(2000, 7, 1), 25.4, "FR"), ("A", date(2000, 7, 15), 25.4, "FR"), ("A", date(2000, 7, 16), 254.0, "FR"),
         ("A", date(2000, 8, 1), None, "FR"), ("A", date(2000, 8, 2), 0.0, "FR"), ("B", date(2000, 7, 1), 0.0, "GM"),
         ("A", date(2001, 1, 1), 0.0, "FR")], "station string, obs_date date, precipitation double, country_code string")
    demand = spark.createDataFrame([("Jul 1", 4.0), ("Jul 1", 6.0), ("Jul 16", 5.0), ("Aug 1", 3.0), ("Jan 1", None)],
                                   "period_start string, water_use_inches double")
    got = sorted(tuple(r)[2:] for r in rain.half_month_balance(days, demand).collect())
    assert got == [("Aug 1", 1, 0.0, 3.0, 3.0, 6.0), ("Jul 1", 2, 2.0, 5.0, 3.0, 3.0), ("Jul 16", 1, 10.0, 5.0, 0.0, 3.0)]
