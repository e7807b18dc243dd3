"""Small tables built inside tests.  All values are made up for the tests."""

from __future__ import annotations

from waterbalance.schemas import CROP_WATER_USE, DAILY_SUMMARIES

LINE_FIELDS = [f.name for f in DAILY_SUMMARIES.fields]


def lines_df(spark, rows):
    """rows: dicts with any of the daily_summaries columns; others are null."""
    full = [tuple(row.get(name) for name in LINE_FIELDS) for row in rows]
    return spark.createDataFrame(full, DAILY_SUMMARIES)


def water_use_df(spark, rows):
    return spark.createDataFrame(rows, CROP_WATER_USE)


# Half-month crop water use of the worked example (inches).
GOLDEN_WATER_USE = [
    ("Jul 1-15", "4.0"), ("Jul 16-31", "5.0"), ("Aug 1-15", "3.0"),
    ("Oct 1-15", "2.0"), ("Oct 16-31", "1.0"),
]

# (station, date, name, prcp): the worked example's station lines.  The
# last seven are dropped on the way for the reason in their comment.
GOLDEN_LINES = [
    ("FR01", "2000-07-01", "ALPHA, FR", "0"),
    ("HU01", "2000-07-01", "BETA, HU", "50.8"),
    ("FR01", "2000-07-15", "ALPHA, FR", "25.4"),
    ("FR01", "2000-07-16", "ALPHA, FR", "304.8"),
    ("HU01", "2000-07-31", "BETA, HU", "  25.4"),
    ("FR01", "2000-08-01", "ALPHA, FR", "25.4"),
    ("FR01", "2001-07-01", "ALPHA, FR", "25.4"),
    ("FR02", "2001-07-02", "ALPHA, FR", "76.2"),
    ("FR01", "2002-07-01", "ALPHA, FR", "50.8"),
    ("HU01", "2018-10-01", "BETA, HU", "0"),
    ("HU01", "2018-10-31", "BETA, HU", "0"),
    ("FR01", "2000-07-20", "ALPHA, FR", None),     # no measurement
    ("FR01", "2000-07-21", "ALPHA, FR", "T"),      # trace, not a number
    ("FR01", "2000-02-30", "ALPHA, FR", "5"),      # impossible date
    ("FR01", "2000-01-10", "ALPHA, FR", "10"),     # out of season
    ("GM01", "2000-07-01", "GAMMA, GM", "0"),      # country not chosen
    ("US01", "2000-07-01", "DELTA, NY US", "0"),   # code is 'NY US'
    ("XX01", "2000-07-01", "EPSILON", "0"),        # no country code
]


def golden_lines(spark):
    rows = []
    for i, (station, date, name, prcp) in enumerate(GOLDEN_LINES):
        rows.append({"source_file": f"daily-summaries/snapshot=2019-05-06/{station}.csv",
                     "line_no": i + 2, "station": station, "date": date,
                     "latitude": "45.0", "longitude": "2.0", "elevation": "100",
                     "name": name, "prcp": prcp})
    return lines_df(spark, rows)
