"""Daily irrigation requirement: observations joined to half-month demand.

The join asks "which half-month holds this day" by turning the date into
the lookup's key (``Jul 1`` / ``Jul 16``), so it is a plain equi-join.  The
lookup is a small seasonal table; it is broadcast after its size is checked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waterbalance.config import DEFAULT_COUNTRIES, MM_PER_INCH
from waterbalance.functions import absolute_gap, deficit, half_month_key
from waterbalance.operators.joins import broadcast_if_bounded


def filter_countries(obs: DataFrame, countries: Sequence[str] | None = DEFAULT_COUNTRIES) -> DataFrame:
    """Keep rows whose country code equals one of ``countries`` exactly.

    ``None`` keeps every code, null included.  On a country-partitioned
    table the predicate prunes partition folders.
    """
    if countries is None:
        return obs
    return obs.where(F.col("country_code").isin(list(countries)))


def filter_measured(obs: DataFrame) -> DataFrame:
    """Keep rows with a precipitation value; dry days (zero) stay."""
    return obs.where(F.col("precipitation").isNotNull())


def attach_demand(obs: DataFrame, demand: DataFrame) -> DataFrame:
    """Inner join of each observation to the demand rows of its half-month.

    A null date has no key and drops out; a demand row given twice doubles
    its matches.  Adds ``water_use_inches`` and ``period_start``.
    """
    lookup = broadcast_if_bounded(demand.select("water_use_inches", "period_start"))
    keyed = obs.withColumn("_period_key", half_month_key("obs_date"))
    return (keyed.join(lookup, keyed["_period_key"] == lookup["period_start"], "inner")
            .drop("_period_key"))


def join_seasonal_demand(obs: DataFrame, demand: DataFrame) -> DataFrame:
    """Observations of every country with their half-month's crop water use."""
    return attach_demand(obs, demand).select(
        "obs_date", "name", "precipitation", "country_code",
        "water_use_inches", "period_start")


def irrigation_requirement(obs: DataFrame, demand: DataFrame,
                           countries: Sequence[str] | None = DEFAULT_COUNTRIES,
                           mm_per_inch: float = MM_PER_INCH, keep: Sequence[str] = ()) -> DataFrame:
    """Daily requirement |water use - rain in inches| of measured observations,
    after the columns named in ``keep``."""
    measured = filter_measured(filter_countries(obs, countries))
    return attach_demand(measured, demand).select(
        *keep, "station", "name", "country_code", "obs_date",
        absolute_gap("water_use_inches", "precipitation", mm_per_inch)
        .alias("irrigation_requirement"))


def deficit_requirement(obs: DataFrame, demand: DataFrame,
                        countries: Sequence[str] | None = DEFAULT_COUNTRIES,
                        mm_per_inch: float = MM_PER_INCH) -> DataFrame:
    """Daily shortfall max(water use - rain, 0): surplus rain counts as zero need."""
    measured = filter_measured(filter_countries(obs, countries))
    return attach_demand(measured, demand).select(
        "station", "name", "country_code", "obs_date",
        deficit("water_use_inches", "precipitation", mm_per_inch).alias("deficit"))


def unmatched_season_days(obs: DataFrame, demand: DataFrame,
                          countries: Sequence[str] | None = DEFAULT_COUNTRIES) -> DataFrame:
    """Measured observations whose half-month has no demand row, by country and key.

    These are the days the requirement silently drops (winter months, or
    labels the lookup misspells).  Null keys count as unmatched.
    """
    measured = filter_measured(filter_countries(obs, countries))
    keyed = measured.select("country_code", half_month_key("obs_date").alias("period_key"))
    starts = broadcast_if_bounded(demand.select("period_start").distinct())
    unmatched = keyed.join(starts, keyed["period_key"] == starts["period_start"], "left_anti")
    return (unmatched.groupBy("country_code", "period_key")
            .agg(F.count(F.lit(1)).alias("observations")))


def sql_over_views(joined: DataFrame, view_name: str = "seasonal_observations",
                   countries: Sequence[str] = DEFAULT_COUNTRIES,
                   mm_per_inch: float = MM_PER_INCH) -> DataFrame:
    """The daily requirement written as SQL over a named view of joined rows."""
    spark = joined.sparkSession
    joined.where(F.col("country_code").isin(list(countries))).createOrReplaceTempView(view_name)
    return spark.sql(
        f"SELECT name, country_code, obs_date AS date, "
        f"abs(water_use_inches - precipitation / :mm_per_inch) AS irrigation_requirement "
        f"FROM {view_name} WHERE precipitation IS NOT NULL",
        args={"mm_per_inch": float(mm_per_inch)})
