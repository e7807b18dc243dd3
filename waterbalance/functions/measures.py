"""Unit conversion, the requirement formulas and the trend label."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from waterbalance.config import MM_PER_INCH
from waterbalance.functions._util import as_column


def to_inches(millimetres, mm_per_inch: float = MM_PER_INCH) -> Column:
    return as_column(millimetres) / F.lit(float(mm_per_inch))


def absolute_gap(water_use_inches, rain_mm, mm_per_inch: float = MM_PER_INCH) -> Column:
    """|crop water use - rain|, both in inches; surplus rain counts as need too."""
    return F.abs(as_column(water_use_inches) - to_inches(rain_mm, mm_per_inch))


def deficit(water_use_inches, rain_mm, mm_per_inch: float = MM_PER_INCH) -> Column:
    """Shortfall only: max(crop water use - rain, 0); null if either input is null."""
    demand = as_column(water_use_inches)
    rain = as_column(rain_mm)
    return F.when(
        demand.isNotNull() & rain.isNotNull(),
        F.greatest(demand - to_inches(rain, mm_per_inch), F.lit(0.0)),
    )


def round_half_away(value, places: int = 2) -> Column:
    """Round to ``places`` decimals, halves away from zero, judged on the
    shortest decimal form of the double (2.675 gives 2.68); never -0.0."""
    return F.round(as_column(value), places) + F.lit(0.0)


def shortest_decimal_text(value, places: int = 2) -> Column:
    """A value already rounded to ``places`` decimals as its shortest plain
    decimal text with at least one fractional digit (2.0, -0.67, 1336.61)."""
    fixed = F.format_string(f"%.{places}f", as_column(value))
    # Drop trailing zeros of the fraction but keep one digit after the point.
    return F.regexp_replace(fixed, r"(\.[0-9]*?[0-9])0+$", "$1")


def trend_label(slope, intercept, places: int = 2) -> Column:
    """Legend text ``y=<slope>x+<intercept>``; a negative intercept gives ``x+-``."""
    return F.when(
        as_column(slope).isNotNull() & as_column(intercept).isNotNull(),
        F.concat(
            F.lit("y="), shortest_decimal_text(round_half_away(slope, places), places),
            F.lit("x+"), shortest_decimal_text(round_half_away(intercept, places), places),
        ),
    )
