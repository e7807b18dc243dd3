"""Runnable jobs over a folder of input tables.

Each function takes the session and the folder holding the input tables
(``daily_summaries``, ``crop_water_use``, ``archive_files``,
``ingest_runs``, one Parquet dataset each) and returns a DataFrame.  Jobs
that write tables write them under a fresh folder in the session's shared
folder and return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waterbalance.config import DEFAULT_COUNTRIES
from waterbalance.functions import (
    calendar_month, calendar_year, country_from_name, epoch_seconds,
    half_month_key, half_month_start, month_abbr, parse_decimal,
    parse_iso_date, snapshot_date, to_inches, absolute_gap,
)
from waterbalance.operators import demand as demand_ops
from waterbalance.operators import (
    drought, gaps, ingest, irrigation, quality, rain, record_breaks, report, requirement, rolling, spells, trend,
)
from waterbalance.operators.merge import located_days, merge_snapshot_revisions as merge_revisions
from waterbalance.plans import jobs
from waterbalance.session import materialize, new_work_dir, stage
from waterbalance.sources import read_table

REPORT_VALUE = report.REPORT_VALUE


# Inputs -----------------------------------------------------------------

def lines_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw station lines table."""
    return read_table(spark, data_dir, "daily_summaries")


def water_use_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crop water-use table as text."""
    return read_table(spark, data_dir, "crop_water_use")


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed observations of every raw line, repeats kept."""
    return ingest.parse_observations(lines_table(spark, data_dir))


def demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """The half-month demand lookup built from the crop water-use table."""
    return demand_ops.prepare_demand(water_use_table(spark, data_dir))


def requirement_rows(spark: SparkSession, data_dir: str,
                     countries=DEFAULT_COUNTRIES) -> DataFrame:
    """Daily requirement of the given countries, computed from the raw lines."""
    return requirement.irrigation_requirement(
        observations(spark, data_dir), demand(spark, data_dir), countries)


def staged_requirement(spark: SparkSession, data_dir: str,
                       countries=DEFAULT_COUNTRIES) -> DataFrame:
    """Daily requirement written once to the shared folder and read back.

    The month-to-date mean reads the requirement twice (per-date sums, then
    the rows); reading the compact typed table is far cheaper than parsing
    the raw lines twice.
    """
    return stage(requirement_rows(spark, data_dir, countries), "requirement")


def report_rows(spark: SparkSession, data_dir: str, countries=DEFAULT_COUNTRIES,
                ordered: bool = False) -> DataFrame:
    """The monthly report of the given countries (unordered unless asked)."""
    return report.monthly_report(staged_requirement(spark, data_dir, countries), ordered=ordered)


def _distinct_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return (observations(spark, data_dir).select("obs_date")
            .where(F.col("obs_date").isNotNull()).distinct())


# Ingest and parsing -------------------------------------------------------

def ingest_observations(spark, data_dir):
    """Typed observations of every raw line, repeats kept, appended to a
    country-partitioned table and read back."""
    path = new_work_dir(spark, "observations")
    jobs.write_observations(observations(spark, data_dir), path)
    return jobs.read_observations(spark, path)


def project_columns(spark, data_dir):
    """The seven raw columns the ingest needs, text unchanged."""
    return ingest.project_columns(lines_table(spark, data_dir))


def derive_columns(spark, data_dir):
    """Typed precipitation, date and country code beside the raw station and rain text of every
    line."""
    return ingest.derive_columns(lines_table(spark, data_dir))


def parse_doubles(spark, data_dir):
    """Every distinct decimal text of the numeric columns with its value."""
    lines = lines_table(spark, data_dir)
    texts = lines.select(F.explode(F.array("latitude", "longitude", "elevation", "prcp"))
                         .alias("text"))
    distinct = texts.where(F.col("text").isNotNull()).distinct()
    return distinct.select("text", parse_decimal("text").alias("value"))


def parse_dates(spark, data_dir):
    """Every distinct date text with its calendar date, null when malformed."""
    distinct = (lines_table(spark, data_dir).select(F.col("date").alias("text"))
                .where(F.col("text").isNotNull()).distinct())
    return distinct.select("text", parse_iso_date("text").alias("obs_date"))


def name_countries(spark, data_dir):
    """Every distinct station name with the country code taken from it."""
    names = (lines_table(spark, data_dir).select("name")
             .where(F.col("name").isNotNull()).distinct())
    return names.select("name", country_from_name("name").alias("country_code"))


def calendar_parts(spark, data_dir):
    """Calendar year and month of every distinct observation date."""
    return _distinct_dates(spark, data_dir).select(
        "obs_date", calendar_year("obs_date").alias("year"),
        calendar_month("obs_date").alias("month"))


def date_to_epoch(spark, data_dir):
    """Epoch seconds at midnight UTC of every distinct observation date, the rolling window's
    ordering value."""
    return _distinct_dates(spark, data_dir).select(
        "obs_date", epoch_seconds("obs_date").alias("epoch_seconds"))


def month_name_and_day(spark, data_dir):
    """English month abbreviation and day of month of every distinct observation date."""
    return _distinct_dates(spark, data_dir).select(
        "obs_date", month_abbr("obs_date").alias("month_abbr"),
        F.dayofmonth("obs_date").alias("day"))


def half_month_starts(spark, data_dir):
    """First day (1 or 16) of the half-month of every distinct observation date."""
    return _distinct_dates(spark, data_dir).select(
        "obs_date", half_month_start("obs_date").alias("start_day"))


def half_month_bucket(spark, data_dir):
    """Half-month join key (such as 'Jul 16') of every distinct observation date."""
    return _distinct_dates(spark, data_dir).select(
        "obs_date", half_month_key("obs_date").alias("period_key"))


def mm_to_inches(spark, data_dir):
    """Every distinct precipitation value in millimetres and in inches."""
    values = (observations(spark, data_dir).select("precipitation")
              .where(F.col("precipitation").isNotNull()).distinct())
    return values.select("precipitation", to_inches("precipitation").alias("inches"))


def filter_countries(spark, data_dir):
    """Observations of the seven chosen countries, codes matched exactly."""
    return requirement.filter_countries(observations(spark, data_dir))


def filter_measured(spark, data_dir):
    """Observations that carry a precipitation value (dry days kept)."""
    return requirement.filter_measured(observations(spark, data_dir))


# Demand -------------------------------------------------------------------

def prepare_demand(spark, data_dir):
    """The demand lookup appended to a table partitioned by period start."""
    path = new_work_dir(spark, "demand")
    jobs.write_demand(demand(spark, data_dir), path)
    return jobs.read_demand(spark, path)


def period_start_labels(spark, data_dir):
    """Every distinct half-month label with the label of its first day."""
    return demand_ops.period_start_labels(water_use_table(spark, data_dir))


def demand_label_audit(spark, data_dir):
    """Water-use labels that can match no date, values that are not numbers, and labels given
    twice."""
    return demand_ops.demand_label_audit(water_use_table(spark, data_dir))


# Requirement ----------------------------------------------------------------

def join_seasonal_demand(spark, data_dir):
    """Observations of every country with their half-month's crop water use."""
    return requirement.join_seasonal_demand(observations(spark, data_dir), demand(spark, data_dir))


def requirement_gaps(spark, data_dir):
    """Every distinct (water use, rain) pair of joined observations with its absolute gap in
    inches."""
    joined = join_seasonal_demand(spark, data_dir)
    pairs = (joined.select("water_use_inches", "precipitation")
             .where(F.col("water_use_inches").isNotNull() & F.col("precipitation").isNotNull())
             .distinct())
    return pairs.select("water_use_inches", "precipitation",
                        absolute_gap("water_use_inches", "precipitation").alias("gap"))


def irrigation_requirement(spark, data_dir):
    """Daily requirement appended to a country-partitioned table and read back."""
    path = new_work_dir(spark, "requirement")
    jobs.write_requirement(requirement_rows(spark, data_dir), path)
    return jobs.read_requirement(spark, path)


def deficit_requirement(spark, data_dir):
    """Daily shortfall max(water use - rain, 0) of measured observations in the seven
    countries."""
    return requirement.deficit_requirement(observations(spark, data_dir), demand(spark, data_dir))


def unmatched_season_days(spark, data_dir):
    """Measured observations whose half-month has no water-use row, by country and key."""
    return requirement.unmatched_season_days(observations(spark, data_dir), demand(spark, data_dir))


def sql_over_views(spark, data_dir):
    """Daily requirement computed by SQL over a named view of the joined observations."""
    return requirement.sql_over_views(join_seasonal_demand(spark, data_dir))


# Rolling means and reports ----------------------------------------------------

def rolling_mean(spark, data_dir):
    """Every requirement row with its month-to-date mean pooled over all stations."""
    return rolling.rolling_mean(staged_requirement(spark, data_dir))


def monthly_mean(spark, data_dir):
    """Month-to-date means averaged per year, month, station name and country."""
    return rolling.monthly_mean(rolling.rolling_mean(staged_requirement(spark, data_dir)))


def monthly_report(spark, data_dir):
    """Flagship: per year, month and station name in the seven countries, the
    mean of the month-to-date mean daily requirement, ordered."""
    return report_rows(spark, data_dir, ordered=True)


def sort_report(spark, data_dir):
    """Report rows with their 1-based position in year, month, name order."""
    return report.with_position(report_rows(spark, data_dir))


def filter_country(spark, data_dir):
    """France's rows of the finished seven-country report."""
    return report.filter_country(report_rows(spark, data_dir), "FR")


def filter_month(spark, data_dir):
    """July rows of the report, every year and country."""
    return report.filter_month(report_rows(spark, data_dir), 7)


def filter_after_year(spark, data_dir):
    """Report rows after 1990."""
    return report.filter_after_year(report_rows(spark, data_dir), 1990)


def station_month_series(spark, data_dir):
    """Yearly values per station name for France in July after 1990, chart-ready."""
    return report.station_month_series(report_rows(spark, data_dir), "FR", 7, 1990)


def xy_series(spark, data_dir):
    """x, y and series columns of France in March, not aggregated."""
    return report.xy_series(report_rows(spark, data_dir), "FR", 3)


def report_single_country(spark, data_dir):
    """Monthly report with the requirement computed for France alone, so the month-to-date mean
    pools French rows only."""
    return report_rows(spark, data_dir, countries=("FR",))


def monthly_report_all_countries(spark, data_dir):
    """Monthly report over every country code, null included."""
    return report_rows(spark, data_dir, countries=None)


def monthly_report_by_station(spark, data_dir):
    """Monthly report per station id, so stations sharing a name stay apart."""
    return report.monthly_report(staged_requirement(spark, data_dir),
                                 group_keys=("station", "name", "country_code"), ordered=False)


def country_month_to_date_mean(spark, data_dir):
    """Monthly report whose month-to-date mean pools rows within each country instead of across
    countries."""
    return report.monthly_report(staged_requirement(spark, data_dir),
                                 pool_keys=("country_code",), ordered=False)


def monthly_deficit_report(spark, data_dir):
    """Monthly report built from the deficit-only requirement, surplus rain counting as zero
    need."""
    deficits = requirement.deficit_requirement(observations(spark, data_dir), demand(spark, data_dir))
    return report.monthly_report(stage(deficits, "deficit"), value="deficit", ordered=False)


def station_trailing_mean(spark, data_dir):
    """Per-station trailing 31-day mean of the daily requirement, crossing month ends."""
    return rolling.trailing_mean(requirement_rows(spark, data_dir))


def monthly_report_merged(spark, data_dir):
    """Monthly report over merged observations: one per station and day, the newest download's
    value."""
    merged = merge_revisions(lines_table(spark, data_dir))
    reqs = requirement.irrigation_requirement(merged, demand(spark, data_dir))
    return report.monthly_report(stage(reqs, "merged_requirement"), ordered=False)


def report_coverage_weighted(spark, data_dir):
    """Monthly requirement per country, names weighted by the days they report."""
    rows = staged_requirement(spark, data_dir)
    return report.coverage_weighted(report.monthly_report(rows, ordered=False), rows)


def trailing_deficit_alerts(spark, data_dir):
    """Station-days whose trailing 31-day mean deficit exceeds four inches: the days an orchard
    there would need irrigating."""
    merged = merge_revisions(lines_table(spark, data_dir))
    return spells.trailing_deficit_alerts(requirement.deficit_requirement(merged, demand(spark, data_dir)))


def longest_dry_spells(spark, data_dir):
    """Longest run of days without rain per station and year."""
    return spells.longest_dry_spells(merge_revisions(lines_table(spark, data_dir)))


def half_month_water_balance(spark, data_dir):
    """Irrigation plan: water each station lacked per half-month, all its rain set against the
    crop's water use, and in the season so far."""
    return rain.half_month_balance(merge_revisions(lines_table(spark, data_dir)), demand(spark, data_dir))


def country_rain_anomaly(spark, data_dir):
    """Monthly rain per country relative to what its stations normally get; below 1 is dry."""
    return rain.rain_anomaly(merge_revisions(lines_table(spark, data_dir)))


def fill_rain_gaps(spark, data_dir):
    """Every station's daily rain without gaps: missing days come from the nearest station within
    200 km that measured."""
    return gaps.fill_rain_gaps(located_days(lines_table(spark, data_dir)))


def drought_events(spark, data_dir):
    """Droughts followed through space and time: dry months of neighbouring stations joined into
    events, with start, end, extent and severity."""
    return drought.drought_events(located_days(lines_table(spark, data_dir)))


def rain_record_breaks(spark, data_dir):
    """Stations whose rain shifts against their neighbours' from some year on, as after a moved
    gauge: such breaks fake a trend."""
    return record_breaks.rain_record_breaks(located_days(lines_table(spark, data_dir)))


def irrigation_schedule(spark, data_dir):
    """Irrigation calendar: the days on which an orchard at each station is watered, and how much
    it gets."""
    days = stage(located_days(lines_table(spark, data_dir)), "located-days")
    return irrigation.irrigation_schedule(days, demand(spark, data_dir))


def irrigation_map(spark, data_dir):
    """Irrigation need per half-month on a half-degree map, interpolated between stations."""
    days = stage(located_days(lines_table(spark, data_dir)), "located-days")
    return irrigation.irrigation_map(days, demand(spark, data_dir))


# Trends -----------------------------------------------------------------------

def _report_points(spark, data_dir) -> DataFrame:
    return materialize(report_rows(spark, data_dir))


def country_month_trend(spark, data_dir):
    """Least-squares line of the report value on year for every country and month, with point
    count, residual sum of squares and legend label."""
    return trend.trend_with_residuals(_report_points(spark, data_dir))


def trend_fit(spark, data_dir):
    """Slope and intercept of every country-month trend line."""
    return trend.fit_trend(_report_points(spark, data_dir)).drop("n")


def trend_residuals(spark, data_dir):
    """Point count and residual sum of squares of every country-month trend line."""
    return country_month_trend(spark, data_dir).select("country_code", "month", "n", "rss")


def trend_labels(spark, data_dir):
    """Legend label of every country-month trend line."""
    return country_month_trend(spark, data_dir).select("country_code", "month", "label")


def trend_predict(spark, data_dir):
    """Every report row with its group's fitted trend value."""
    points = _report_points(spark, data_dir)
    return trend.predict(points, trend.fit_trend(points))


def dashboard_trend_slice(spark, data_dir):
    """Points, fitted values and label of France in March, the dashboard's default selection."""
    points = _report_points(spark, data_dir)
    return trend.dashboard_slice(points, trend.trend_with_residuals(points), "FR", 3)


# Data quality ---------------------------------------------------------------

def duplicate_lines(spark, data_dir):
    """Source lines delivered more than once, with their number of copies."""
    return quality.duplicate_lines(lines_table(spark, data_dir))


def station_day_conflicts(spark, data_dir):
    """Station days held by several distinct lines and whether their rain values disagree."""
    return quality.station_day_conflicts(lines_table(spark, data_dir))


def station_catalog(spark, data_dir):
    """One row per station: span, days and rows reported, and its name and country when
    unambiguous."""
    return quality.station_catalog(observations(spark, data_dir))


def station_name_collisions(spark, data_dir):
    """Station names used by several stations, which the report merges."""
    return quality.station_name_collisions(observations(spark, data_dir))


def quarantine_bad_rows(spark, data_dir):
    """Clean lines go on to observations; unusable ones are written with
    their reasons; returns the quarantine."""
    root = new_work_dir(spark, "quarantine")
    return jobs.ingest_with_quarantine(spark, lines_table(spark, data_dir),
                                       f"{root}/observations", f"{root}/quarantine")


def file_header_audit(spark, data_dir):
    """Per listed file: column count, PRCP position, missing needed columns and unexpected
    ones."""
    return quality.file_header_audit(read_table(spark, data_dir, "archive_files"))


def ingest_file_status(spark, data_dir):
    """Per listed file: lines read, distinct lines, unusable dates and rain values, and whether
    the file is empty or header-only."""
    return quality.ingest_file_status(read_table(spark, data_dir, "archive_files"),
                                      lines_table(spark, data_dir))


def country_partition_counts(spark, data_dir):
    """Rows and distinct stations in each country partition of the observations table, as
    written and read back (null as its own row)."""
    return quality.country_partition_counts(ingest_observations(spark, data_dir))


def merge_snapshot_revisions(spark, data_dir):
    """Upsert every line into a fresh station-day store and return it."""
    from waterbalance.operators.merge import MERGED_COLUMNS
    store = new_work_dir(spark, "merged")
    return jobs.upsert_merged(spark, lines_table(spark, data_dir), store).select(*MERGED_COLUMNS)


# Jobs that write tables ----------------------------------------------------------
# Each writes under a fresh folder in the session's shared folder and returns
# what it wrote, read back.

# The jobs that build these tables already write them.
sink_observations = ingest_observations
sink_demand = prepare_demand
sink_requirement = irrigation_requirement


def scan_partitioned_parquet(spark, data_dir):
    """Observations written by country, read back for the seven countries only
    (partition folders of other countries are never opened)."""
    path = new_work_dir(spark, "observations")
    jobs.write_observations(observations(spark, data_dir), path)
    return jobs.read_observations(spark, path, DEFAULT_COUNTRIES)


def append_union(spark, data_dir):
    """Each archive download appended as its own batch to one table, read back as one: every
    row of both, nothing merged."""
    return jobs.append_downloads(spark, lines_table(spark, data_dir),
                                 new_work_dir(spark, "observations"))


def ingest_prefix_batches(spark, data_dir):
    """Observations ingested in file-name prefix batches A* to Z*, each batch's failure
    recorded without stopping the next; one status row per batch."""
    return jobs.ingest_prefix_batches(
        spark, read_table(spark, data_dir, "archive_files"), lines_table(spark, data_dir),
        new_work_dir(spark, "observations"))


def resume_ingest_after_stop(spark, data_dir):
    """Files no earlier run loaded, ingested batch by batch with a new run's log entries."""
    root = new_work_dir(spark, "resume")
    return jobs.resume_ingest(
        spark, read_table(spark, data_dir, "archive_files"),
        read_table(spark, data_dir, "ingest_runs"), lines_table(spark, data_dir),
        f"{root}/observations", f"{root}/log")


def rerun_safe_ingest(spark, data_dir):
    """Observations keyed by source line, upserted so reruns and repeated lines add nothing."""
    return jobs.ingest_new_lines(spark, lines_table(spark, data_dir),
                                 new_work_dir(spark, "line_observations"))


def raw_to_monthly_report(spark, data_dir):
    """The whole batch from raw lines to the monthly report, writing observations, demand and
    requirement on the way."""
    return jobs.raw_to_monthly_report(spark, lines_table(spark, data_dir),
                                      water_use_table(spark, data_dir),
                                      new_work_dir(spark, "batch"))


def _exported(spark, data_dir) -> str:
    root = new_work_dir(spark, "reports_csv")
    jobs.export_reports(report_rows(spark, data_dir), root)
    return root


def export_reports(spark, data_dir):
    """Monthly report of the seven countries exported as one headered, sorted CSV file per
    country, read back."""
    return jobs.read_exported_reports(spark, _exported(spark, data_dir))


def export_chosen_countries(spark, data_dir, computed=("GM", "HU", "KS US", "UK"),
                            exported=("GM", "KS US", "UK", "XX")):
    """Monthly report over the ``computed`` countries, whose rows the month-to-date mean pools;
    those of the ``exported`` ones are written as one CSV file per country and read back."""
    root = new_work_dir(spark, "reports_csv")
    jobs.export_reports(report_rows(spark, data_dir, countries=computed), root, countries=exported)
    return jobs.read_exported_reports(spark, root)


def sink_csv_per_key(spark, data_dir):
    """Monthly report written as one headered, sorted CSV file per country code, read back."""
    root = new_work_dir(spark, "csv_per_key")
    jobs.export_reports(report_rows(spark, data_dir), root, countries=None)
    return jobs.read_exported_reports(spark, root)


def scan_report_csv(spark, data_dir):
    """France's exported report CSV folder read back as typed rows (only that folder is read)."""
    return jobs.read_exported_reports(spark, _exported(spark, data_dir), countries=("FR",))


def trend_from_exported_reports(spark, data_dir):
    """Country-month trend lines fitted from the exported per-country CSV files."""
    points = materialize(jobs.read_exported_reports(spark, _exported(spark, data_dir)))
    return trend.trend_with_residuals(points)


def incremental_monthly_report(spark, data_dir):
    """Report from the first download, then updated in place with the next
    downloads' requirement rows, recomputing only the months they touch."""
    root = new_work_dir(spark, "report_store")
    lines = lines_table(spark, data_dir)
    snapshot = snapshot_date("source_file")
    downloads = sorted(r[0] for r in lines.select(snapshot.alias("s")).distinct().collect()
                       if r[0] is not None)
    dem = demand(spark, data_dir)

    def requirement_of(batch):
        return requirement.irrigation_requirement(ingest.parse_observations(batch), dem)

    first = lines.where(snapshot == F.lit(downloads[0])) if downloads else lines
    later = lines.where(~snapshot.eqNullSafe(F.lit(downloads[0]))) if downloads else lines.limit(0)
    jobs.build_report_store(spark, requirement_of(first), root)
    return jobs.update_report_store(spark, requirement_of(later), root)


# Further views of the same data ------------------------------------------------------

# Growing season of the crop: the months the water-use table covers.
SEASON_MONTHS = tuple(range(3, 12))


def deficit_trend(spark, data_dir):
    """Year-over-year lines of the deficit-only monthly report, per country
    and month: whether shortfalls, not just gaps, are growing."""
    deficits = requirement.deficit_requirement(observations(spark, data_dir), demand(spark, data_dir))
    points = materialize(report.monthly_report(stage(deficits, "deficit"), value="deficit",
                                               ordered=False))
    return trend.trend_with_residuals(points)


def snapshot_revision_summary(spark, data_dir):
    """Per country, year and month: station-days after merging downloads and
    how many of them the later download revised."""
    merged = merge_revisions(lines_table(spark, data_dir))
    return (merged.groupBy("country_code", F.year("obs_date").alias("year"),
                           F.month("obs_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("station_days"),
                 F.count(F.when(F.col("revised"), 1)).alias("revised_days")))


def station_season_coverage(spark, data_dir):
    """Per station and year: days of the growing season (March to November)
    with a usable rain value, and their share of the season's days."""
    obs = observations(spark, data_dir).where(
        F.col("station").isNotNull() & F.col("precipitation").isNotNull()
        & F.month("obs_date").isin(list(SEASON_MONTHS)))
    season_days = F.datediff(F.make_date(F.col("year"), F.lit(12), F.lit(1)),
                             F.make_date(F.col("year"), F.lit(3), F.lit(1)))
    return (obs.groupBy("station", F.year("obs_date").alias("year"))
            .agg(F.count_distinct("obs_date").alias("days_measured"))
            .select("station", "year", "days_measured",
                    (F.col("days_measured") / season_days).alias("coverage")))
