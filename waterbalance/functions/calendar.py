"""Calendar keys of an observation date.

The crop water-use table is keyed by half-months written like ``Jul 1`` and
``Jul 16``; these functions build that key natively (no per-row Python) and
give a time-zone-free ordering value for date windows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from waterbalance.functions._util import as_column

SECONDS_PER_DAY = 86400


def month_abbr(date) -> Column:
    """English three-letter month name (Jan .. Dec), independent of locale."""
    return F.date_format(as_column(date), "MMM")


def half_month_start(date) -> Column:
    """1 for days 1 to 15, 16 for later days, null for a null date."""
    day = F.dayofmonth(as_column(date))
    return F.when(day <= 15, F.lit(1)).when(day > 15, F.lit(16))


def half_month_key(date) -> Column:
    """Half-month join key such as ``Jul 1`` or ``Jul 16``; null for a null date."""
    column = as_column(date)
    return F.concat(month_abbr(column), F.lit(" "), half_month_start(column).cast("string"))


def half_month_days(date) -> Column:
    """Number of days of the half-month that holds the date."""
    column = as_column(date)
    return F.when(F.dayofmonth(column) <= 15, 15).otherwise(F.dayofmonth(F.last_day(column)) - 15)


def calendar_year(date) -> Column:
    return F.year(as_column(date))


def calendar_month(date) -> Column:
    return F.month(as_column(date))


def epoch_seconds(date) -> Column:
    """Seconds from 1970-01-01 00:00 UTC to 00:00 UTC of the date.

    Computed from the day number, so it does not depend on any time zone.
    """
    return F.unix_date(as_column(date)).cast("long") * F.lit(SECONDS_PER_DAY)
