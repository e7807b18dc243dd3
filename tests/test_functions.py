"""Column functions on hand-written odd values (made up for the tests)."""

import datetime as dt

import pytest

from waterbalance import functions as W


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_parse_decimal(spark):
    cases = {"25.4": 25.4, "  25.4": 25.4, "0": 0.0, "-3.5": -3.5, ".5": 0.5, "7.": 7.0,
             "T": None, "2,5": None, "": None, "  ": None, "1e5": None, "NaN": None,
             "Infinity": None, None: None}
    df = one_column(spark, list(cases)).select("v", W.parse_decimal("v").alias("d"))
    assert {r.v: r.d for r in df.collect()} == cases


def test_parse_iso_date(spark):
    cases = {"2001-07-04": dt.date(2001, 7, 4), " 2001-07-04 ": dt.date(2001, 7, 4),
             "2001-02-30": None, "20010704": None, "2001-7-4": None, "2001": None,
             "2000-02-29": dt.date(2000, 2, 29), "1900-02-29": None, None: None}
    df = one_column(spark, list(cases)).select("v", W.parse_iso_date("v").alias("d"))
    assert {r.v: r.d for r in df.collect()} == cases


def test_bad_flags(spark):
    df = one_column(spark, ["1.0", "T", None]).select(
        "v", W.is_bad_decimal("v").alias("bad"))
    assert {r.v: r.bad for r in df.collect()} == {"1.0": False, "T": True, None: False}


def test_country_from_name(spark):
    cases = {"A, FR": "FR", "A, FR ": "FR ", "Ab, fr": "fr", "A, KS US": "KS US",
             "A, B, FR": "B", "A,FR": None, "MOUNT X": None, None: None, "A, ": ""}
    df = one_column(spark, list(cases)).select("v", W.country_from_name("v").alias("c"))
    assert {r.v: r.c for r in df.collect()} == cases


def test_period_start_label(spark):
    cases = {"Jul 16-31": "Jul 16", "Dec 1 - 15": "Dec 1 ", " Oct 1-15": " Oct 1",
             "Season total": "Season total", None: None}
    df = one_column(spark, list(cases)).select("v", W.period_start_label("v").alias("p"))
    assert {r.v: r.p for r in df.collect()} == cases


def test_half_month_keys(spark):
    dates = [dt.date(2000, 7, 1), dt.date(2000, 7, 15), dt.date(2000, 7, 16),
             dt.date(2001, 2, 28), dt.date(2000, 12, 31), None]
    df = one_column(spark, dates, "date").select(
        W.half_month_key("v").alias("k"), W.half_month_start("v").alias("s"),
        W.month_abbr("v").alias("m"))
    got = [tuple(r) for r in df.collect()]
    assert got == [("Jul 1", 1, "Jul"), ("Jul 1", 1, "Jul"), ("Jul 16", 16, "Jul"),
                   ("Feb 16", 16, "Feb"), ("Dec 16", 16, "Dec"), (None, None, None)]


@pytest.mark.parametrize("zone", ["UTC", "Europe/Budapest", "America/Los_Angeles"])
def test_epoch_ignores_time_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = one_column(spark, [dt.date(2018, 10, 1), dt.date(1970, 1, 2)], "date")
        got = [r[0] for r in df.select(W.epoch_seconds("v")).collect()]
        assert got == [1538352000, 86400]
        keys = [r[0] for r in df.select(W.half_month_key("v")).collect()]
        assert keys == ["Oct 1", "Jan 1"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_measures(spark):
    df = spark.createDataFrame([(4.0, 50.8), (1.0, 304.8), (None, 1.0), (2.0, None)],
                               "w double, r double")
    got = [tuple(r) for r in df.select(W.absolute_gap("w", "r"), W.deficit("w", "r")).collect()]
    assert got[0] == pytest.approx((2.0, 2.0))
    assert got[1] == pytest.approx((11.0, 0.0))
    assert got[2] == (None, None) and got[3] == (None, None)


def test_trend_label_format(spark):
    rows = [(2.675, 1.0), (-0.666667, 1336.611111), (0.004, -998.5), (-0.001, -0.0),
            (12345678.9, 0.1), (None, 1.0)]
    df = spark.createDataFrame(rows, "s double, i double")
    got = [r[0] for r in df.select(W.trend_label("s", "i")).collect()]
    assert got == ["y=2.68x+1.0", "y=-0.67x+1336.61", "y=0.0x+-998.5", "y=0.0x+0.0",
                   "y=12345678.9x+0.1", None]


def test_snapshot_and_batch(spark):
    df = one_column(spark, ["daily-summaries/snapshot=2019-11-18/ASZ00000028.csv", "x/y.csv"])
    got = [tuple(r) for r in df.select(W.snapshot_date("v"), W.prefix_batch("v")).collect()]
    assert got == [(dt.date(2019, 11, 18), "A*"), (None, "y*")]


def test_country_cut_equals_split_rule(spark):
    # Made-up names with empty pieces, doubled separators and blanks.
    names = ["A, , FR", "A,, FR", "A, FR, ", ", FR", "A, B,C, D", " , ", "A,  FR",
             "A, FR, FR", "", "X, Y, Z, W"]
    df = one_column(spark, names).select("v", W.country_from_name("v").alias("c"))
    for row in df.collect():
        pieces = row.v.split(", ")
        assert row.c == (pieces[1] if len(pieces) > 1 else None), row.v


def _plain_decimal(text):
    """The parsing rule stated directly: optional sign, digits with an
    optional fraction or a bare fraction, surrounding blanks ignored."""
    import re
    if text is None:
        return None
    stripped = text.strip(" ")
    if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", stripped):
        return float(stripped)
    return None


def test_parse_decimal_matches_rule_on_random_text(spark):
    import random
    rng = random.Random(5)
    alphabet = "0123456789..+- eE,T"
    texts = {"".join(rng.choice(alphabet) for _ in range(rng.randint(0, 6))) for _ in range(3000)}
    df = one_column(spark, sorted(texts)).select("v", W.parse_decimal("v").alias("d"))
    for row in df.collect():
        assert row.d == _plain_decimal(row.v), repr(row.v)


def test_parse_iso_date_matches_rule_on_random_text(spark):
    import random
    rng = random.Random(9)
    texts = set()
    for _ in range(3000):
        year, month, day = rng.randint(1890, 2030), rng.randint(0, 39), rng.randint(0, 39)
        form = rng.randrange(4)
        if form == 0:
            texts.add(f"{year}-{month:02d}-{day:02d}")
        elif form == 1:
            texts.add(f" {year}-{month:02d}-{day:02d} ")
        elif form == 2:
            texts.add(f"{year}{month:02d}{day:02d}")
        else:
            texts.add(f"{year}-{month}-{day}")
    df = one_column(spark, sorted(texts)).select("v", W.parse_iso_date("v").alias("d"))
    for row in df.collect():
        stripped = row.v.strip(" ")
        expected = None
        if len(stripped) == 10 and stripped[4] == "-" and stripped[7] == "-":
            try:
                expected = dt.date(int(stripped[:4]), int(stripped[5:7]), int(stripped[8:]))
            except ValueError:
                expected = None
        assert row.d == expected, repr(row.v)
