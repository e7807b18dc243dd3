"""Month-to-date and trailing means of the daily requirement.

The month-to-date mean of a row depends only on its pooling keys and date,
not on the row.  So instead of a window over every row of a month (which
would put a whole month of every station into one task), the rows are first
summed per pooling key and date (map-side partial aggregation), the range
window runs on that table (at most 31 rows per key and month), and the
result is joined back.  The per-date table is checkpointed and broadcast
only after its size is checked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waterbalance.config import BROADCAST_MAX_ROWS, ROLLING_DAYS
from waterbalance.operators.joins import broadcast_if_bounded, null_safe_condition
from waterbalance.session import materialize


def with_calendar(df: DataFrame, date: str = "obs_date") -> DataFrame:
    return df.withColumns({"year": F.year(date), "month": F.month(date)})


def month_to_date_table(rows: DataFrame, value: str = "irrigation_requirement",
                        date: str = "obs_date", pool_keys: Sequence[str] = (),
                        days: int = ROLLING_DAYS) -> DataFrame:
    """Per pooling key and date: the mean of ``value`` over the rows of the
    same key, year and month dated from ``days`` days before up to the date.

    Nulls are ignored; the mean is null when no value in range is non-null.
    """
    keys = [*pool_keys, "year", "month"]
    daily = (with_calendar(rows.where(F.col(date).isNotNull()), date)
             .groupBy(*keys, date)
             .agg(F.sum(value).alias("_sum"), F.count(value).alias("_count")))
    return month_to_date_of_sums(daily, date, pool_keys, days)


def month_to_date_of_sums(daily: DataFrame, date: str = "obs_date", pool_keys: Sequence[str] = (),
                          days: int = ROLLING_DAYS) -> DataFrame:
    """The same from the ``_sum`` and ``_count`` of the values of each pooling
    key and date."""
    keys = [*pool_keys, "year", "month"]
    frame = (Window.partitionBy(*keys)
             .orderBy(F.unix_date(F.col(date)))
             .rangeBetween(-days, 0))
    total = F.sum("_sum").over(frame)
    count = F.sum("_count").over(frame)
    return daily.select(*keys, date, F.when(count > 0, total / count).alias("rolling_avg"))


def _rolling_lookup(rows: DataFrame, value: str, date: str,
                    pool_keys: Sequence[str], days: int, max_rows: int) -> DataFrame:
    table = materialize(month_to_date_table(rows, value, date, pool_keys, days))
    return broadcast_if_bounded(table.select(*pool_keys, date, "rolling_avg"), max_rows)


def rolling_mean(rows: DataFrame, value: str = "irrigation_requirement",
                 date: str = "obs_date", pool_keys: Sequence[str] = (),
                 days: int = ROLLING_DAYS, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Every input row (repeats kept) plus year, month and ``rolling_avg``.

    By default the mean pools all stations and countries of the month;
    ``pool_keys`` narrows the pool (for example to ``country_code``).
    """
    lookup = _rolling_lookup(rows, value, date, pool_keys, days, max_rows)
    left = with_calendar(rows, date).alias("l")
    right = lookup.alias("r")
    condition = (F.col(f"l.{date}") == F.col(f"r.{date}")) & null_safe_condition(
        "l", "r", pool_keys)
    joined = left.join(right, condition, "left")
    return joined.select(*[F.col(f"l.{c}") for c in rows.columns],
                         F.col("l.year"), F.col("l.month"), F.col("r.rolling_avg"))


def monthly_mean(rolled: DataFrame,
                 group_keys: Sequence[str] = ("year", "month", "name", "country_code"),
                 value: str = "rolling_avg",
                 output: str = "rolling_average_irrigation_requirement") -> DataFrame:
    """Mean of the windowed value per group; null keys form their own groups."""
    return rolled.groupBy(*group_keys).agg(F.avg(value).alias(output))


def monthly_rolling_report(rows: DataFrame, value: str = "irrigation_requirement",
                           date: str = "obs_date", pool_keys: Sequence[str] = (),
                           group_keys: Sequence[str] = ("name", "country_code"),
                           days: int = ROLLING_DAYS,
                           max_rows: int = BROADCAST_MAX_ROWS,
                           output: str = "rolling_average_irrigation_requirement") -> DataFrame:
    """Per year, month and ``group_keys``: the mean over the group's rows of
    their month-to-date mean.

    Rows are joined to the small per-date table map-side and aggregated with
    partial aggregation, so only one row per group and task is shuffled.
    """
    lookup = _rolling_lookup(rows, value, date, pool_keys, days, max_rows)
    needed = list(dict.fromkeys([*group_keys, *pool_keys, date]))
    left = with_calendar(rows.select(*needed), date).alias("l")
    right = lookup.alias("r")
    condition = (F.col(f"l.{date}") == F.col(f"r.{date}")) & null_safe_condition(
        "l", "r", pool_keys)
    joined = left.join(right, condition, "left")
    return (joined.groupBy(F.col("l.year").alias("year"), F.col("l.month").alias("month"),
                           *[F.col(f"l.{k}").alias(k) for k in group_keys])
            .agg(F.avg(F.col("r.rolling_avg")).alias(output)))


def trailing_mean(rows: DataFrame, key: str = "station",
                  value: str = "irrigation_requirement", date: str = "obs_date",
                  days: int = ROLLING_DAYS) -> DataFrame:
    """Per key and distinct date: mean of ``value`` over the key's rows dated
    from ``days`` days before up to the date, across month and year ends.

    Rows are reduced to one per key and date before the window, so a key's
    window partition holds at most one row per calendar day however many
    rows the key has.
    """
    daily = (rows.where(F.col(key).isNotNull() & F.col(date).isNotNull())
             .groupBy(key, date)
             .agg(F.sum(value).alias("_sum"), F.count(value).alias("_count")))
    frame = Window.partitionBy(key).orderBy(F.unix_date(F.col(date))).rangeBetween(-days, 0)
    used = F.sum("_count").over(frame)
    return daily.select(
        key, date,
        F.when(used > 0, F.sum("_sum").over(frame) / used).alias("trailing_mean"),
        used.cast("long").alias("values_used"))
