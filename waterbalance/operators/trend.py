"""Year-over-year trend lines of the monthly report.

Every (country, month) group is fitted at once with Spark's regression
aggregates, which combine partial results, so a large group never has to
fit in one task.  Residuals take a second pass over the points joined to
their (small, size-checked) line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waterbalance.functions import trend_label
from waterbalance.operators.joins import broadcast_if_bounded
from waterbalance.operators.report import REPORT_VALUE
from waterbalance.session import materialize

TREND_KEYS = ("country_code", "month")


def fit_trend(points: DataFrame, x: str = "year", y: str = REPORT_VALUE,
              keys: Sequence[str] = TREND_KEYS) -> DataFrame:
    """Unweighted least-squares line of ``y`` on ``x`` per group.

    One row per group that has rows; ``n`` counts points with a non-null
    ``y``.  Slope and intercept are null below two distinct ``x`` values.
    """
    has_y = F.col(y).isNotNull()
    xs = F.when(has_y, F.col(x))
    fitted = points.groupBy(*keys).agg(
        F.count(y).alias("n"),
        F.regr_slope(F.col(y), F.col(x).cast("double")).alias("_slope"),
        F.regr_intercept(F.col(y), F.col(x).cast("double")).alias("_intercept"),
        F.min(xs).alias("_min_x"), F.max(xs).alias("_max_x"))
    spread = F.col("_min_x") < F.col("_max_x")
    return fitted.select(
        *keys, "n",
        F.when(spread, F.col("_slope")).alias("slope"),
        F.when(spread, F.col("_intercept")).alias("intercept"))


def _line_lookup(fit: DataFrame) -> DataFrame:
    return broadcast_if_bounded(materialize(fit))


def predict(points: DataFrame, fit: DataFrame, x: str = "year",
            keys: Sequence[str] = TREND_KEYS, name: str = "fitted") -> DataFrame:
    """Every point with ``slope * x + intercept`` of its group's line."""
    lines = _line_lookup(fit.select(*keys, "slope", "intercept"))
    joined = points.alias("p").join(
        lines.alias("f"),
        [F.col(f"p.{k}").eqNullSafe(F.col(f"f.{k}")) for k in keys], "left")
    return joined.select(
        *[F.col(f"p.{c}") for c in points.columns],
        (F.col("f.slope") * F.col(f"p.{x}") + F.col("f.intercept")).alias(name))


def trend_with_residuals(points: DataFrame, x: str = "year", y: str = REPORT_VALUE,
                         keys: Sequence[str] = TREND_KEYS) -> DataFrame:
    """Fit, residual sum of squares and equation label per group."""
    fit = materialize(fit_trend(points, x, y, keys))
    lines = broadcast_if_bounded(fit)
    joined = points.alias("p").join(
        lines.alias("f"),
        [F.col(f"p.{k}").eqNullSafe(F.col(f"f.{k}")) for k in keys], "inner")
    residual = F.col(f"p.{y}") - (F.col("f.slope") * F.col(f"p.{x}") + F.col("f.intercept"))
    rss = (joined.groupBy(*[F.col(f"f.{k}").alias(k) for k in keys])
           .agg(F.sum(residual * residual).alias("rss")))
    result = fit.alias("f").join(
        rss.alias("r"), [F.col(f"f.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys], "left")
    return result.select(
        *[F.col(f"f.{k}").alias(k) for k in keys],
        F.col("f.n").cast("long").alias("n"), F.col("f.slope"), F.col("f.intercept"),
        F.when(F.col("f.slope").isNotNull(), F.col("r.rss")).alias("rss"),
        trend_label(F.col("f.slope"), F.col("f.intercept")).alias("label"))


def dashboard_slice(points: DataFrame, trend: DataFrame, country: str = "FR",
                    month: int = 3, keys: Sequence[str] = TREND_KEYS) -> DataFrame:
    """Points, fitted value and label of one country and month.

    The selected group has at most one trend line, so the line side of the
    keyed join is a single row.
    """
    def selected(df):
        return df.where((F.col("country_code") == country) & (F.col("month") == month))

    line = selected(trend).select(*keys, "slope", "intercept", "label")
    joined = selected(points).alias("p").join(
        F.broadcast(line).alias("t"), [F.col(f"p.{k}") == F.col(f"t.{k}") for k in keys], "left")
    return joined.select(
        F.col("p.year").alias("year"), F.col("p.name").alias("name"), F.col(f"p.{REPORT_VALUE}"),
        (F.col("t.slope") * F.col("p.year") + F.col("t.intercept")).alias("fitted"),
        F.col("t.label").alias("label"))
