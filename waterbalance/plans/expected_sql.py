"""Reference SQL (DuckDB dialect) stating what each job returns.

Each constant is a complete query over the input tables registered as views
under their own names (``daily_summaries``, ``crop_water_use``,
``archive_files``, ``ingest_runs``).  The tests run them in DuckDB and
compare with the Spark jobs.  They are written the direct way -- a
row-level window, plain joins -- not the way the Spark jobs plan the work.
"""

# A plain decimal number and a YYYY-MM-DD date, as full-match patterns.
_DECIMAL = r"'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'"
_ISO_DATE = r"'[0-9]{4}-[0-9]{2}-[0-9]{2}'"
_COUNTRIES = "('FR', 'HU', 'IT', 'NL', 'PL', 'PO', 'SP')"


def _num(col: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({col}), {_DECIMAL}) "
            f"THEN TRY_CAST(trim({col}) AS DOUBLE) END")


def _date(col: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({col}), {_ISO_DATE}) "
            f"THEN TRY_CAST(trim({col}) AS DATE) END")


def _rounded_text(col: str) -> str:
    """Round half away from zero on the shortest decimal text, then print it
    with at least one fractional digit."""
    return (f"regexp_replace(CAST(round(CAST(CAST({col} AS VARCHAR) AS DECIMAL(38, 10)), 2) "
            f"AS VARCHAR), '(\\.[0-9]*?[0-9])0+$', '\\1')")


def _label(slope: str, intercept: str) -> str:
    return (f"CASE WHEN {slope} IS NOT NULL THEN 'y=' || {_rounded_text(slope)} || 'x+' || "
            f"{_rounded_text(intercept)} END")


def _key(col: str) -> str:
    return (f"strftime({col}, '%b') || ' ' || "
            f"CASE WHEN day({col}) <= 15 THEN '1' ELSE '16' END")


_OBS = f"""obs AS (
  SELECT station, {_date('date')} AS obs_date,
         {_num('latitude')} AS latitude, {_num('longitude')} AS longitude,
         {_num('elevation')} AS elevation, name, prcp,
         {_num('prcp')} AS precipitation,
         string_split(name, ', ')[2] AS country_code
  FROM daily_summaries)"""

_DEMAND = f"""demand AS (
  SELECT date AS period, {_num('water_use_et_inches')} AS water_use_inches,
         CASE WHEN date IS NOT NULL THEN split_part(date, '-', 1) END AS period_start
  FROM crop_water_use)"""


def _requirement(countries: str | None = _COUNTRIES, formula: str | None = None,
                 source: str = "obs", name: str = "req") -> str:
    where = "o.precipitation IS NOT NULL"
    if countries:
        where += f" AND o.country_code IN {countries}"
    formula = formula or "abs(d.water_use_inches - o.precipitation / 25.4)"
    return f"""{name} AS (
  SELECT o.station, o.name, o.country_code, o.obs_date,
         {formula} AS irrigation_requirement
  FROM {source} o JOIN demand d ON d.period_start = {_key('o.obs_date')}
  WHERE {where})"""


def _rolled(partition: str = "", source: str = "req") -> str:
    extra = f"{partition}, " if partition else ""
    return f"""rolled AS (
  SELECT *, CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
         avg(irrigation_requirement) OVER (
           PARTITION BY {extra}year(obs_date), month(obs_date)
           ORDER BY (obs_date - DATE '1970-01-01')
           RANGE BETWEEN 30 PRECEDING AND CURRENT ROW) AS rolling_avg
  FROM {source})"""


_REPORT_SELECT = """SELECT year, month, name, country_code,
       avg(rolling_avg) AS rolling_average_irrigation_requirement
FROM rolled GROUP BY year, month, name, country_code"""

_DEFICIT_FORMULA = ("CASE WHEN d.water_use_inches IS NOT NULL "
                    "THEN greatest(d.water_use_inches - o.precipitation / 25.4, 0.0) END")


MONTHLY_REPORT = f"""WITH {_OBS},
{_DEMAND},
{_requirement()},
{_rolled()}
{_REPORT_SELECT}
ORDER BY year, month, name"""

INGEST_OBSERVATIONS = f"""WITH {_OBS}
SELECT station, obs_date, latitude, longitude, elevation, name, prcp, precipitation, country_code
FROM obs"""

IRRIGATION_REQUIREMENT = f"""WITH {_OBS},
{_DEMAND},
{_requirement()}
SELECT * FROM req"""

PREPARE_DEMAND = f"""WITH {_DEMAND}
SELECT period, water_use_inches, period_start FROM demand"""

JOIN_SEASONAL_DEMAND = f"""WITH {_OBS},
{_DEMAND}
SELECT o.obs_date, o.name, o.precipitation, o.country_code, d.water_use_inches, d.period_start
FROM obs o JOIN demand d ON d.period_start = {_key('o.obs_date')}"""

ROLLING_MEAN = f"""WITH {_OBS},
{_DEMAND},
{_requirement()},
{_rolled()}
SELECT station, name, country_code, obs_date, irrigation_requirement, year, month, rolling_avg
FROM rolled"""

REPORT_SINGLE_COUNTRY = f"""WITH {_OBS},
{_DEMAND},
{_requirement("('FR')")},
{_rolled()}
{_REPORT_SELECT}"""

MONTHLY_REPORT_ALL_COUNTRIES = f"""WITH {_OBS},
{_DEMAND},
{_requirement(None)},
{_rolled()}
{_REPORT_SELECT}"""

COUNTRY_MONTH_TO_DATE_MEAN = f"""WITH {_OBS},
{_DEMAND},
{_requirement()},
{_rolled('country_code')}
{_REPORT_SELECT}"""

MONTHLY_REPORT_BY_STATION = f"""WITH {_OBS},
{_DEMAND},
{_requirement()},
{_rolled()}
SELECT year, month, station, name, country_code,
       avg(rolling_avg) AS rolling_average_irrigation_requirement
FROM rolled GROUP BY year, month, station, name, country_code"""

MONTHLY_DEFICIT_REPORT = f"""WITH {_OBS},
{_DEMAND},
{_requirement(formula=_DEFICIT_FORMULA)},
{_rolled()}
{_REPORT_SELECT}"""

DEFICIT_REQUIREMENT = f"""WITH {_OBS},
{_DEMAND},
{_requirement(formula=_DEFICIT_FORMULA)}
SELECT station, name, country_code, obs_date, irrigation_requirement AS deficit FROM req"""

def _report_rows(formula: str | None = None) -> str:
    return f"""WITH {_OBS},
{_DEMAND},
{_requirement(formula=formula)},
{_rolled()},
report AS ({_REPORT_SELECT})"""


_REPORT_ROWS = _report_rows()

FILTER_COUNTRY = f"""{_REPORT_ROWS}
SELECT * FROM report WHERE country_code = 'FR'"""

FILTER_MONTH = f"""{_REPORT_ROWS}
SELECT * FROM report WHERE month = 7"""

FILTER_AFTER_YEAR = f"""{_REPORT_ROWS}
SELECT * FROM report WHERE year > 1990"""

MONTHLY_MEAN = f"""{_REPORT_ROWS}
SELECT * FROM report"""

SORT_REPORT = f"""{_REPORT_ROWS}
SELECT row_number() OVER (ORDER BY year, month, name NULLS FIRST) AS position, *
FROM report"""

STATION_MONTH_SERIES = f"""{_REPORT_ROWS}
SELECT year, rolling_average_irrigation_requirement, name FROM report
WHERE country_code = 'FR' AND month = 7 AND year > 1990"""

XY_SERIES = f"""{_REPORT_ROWS}
SELECT year AS x, rolling_average_irrigation_requirement AS y, name AS series FROM report
WHERE country_code = 'FR' AND month = 3"""

def _trend(rows: str) -> str:
    return f"""{rows},
fit AS (
  SELECT country_code, month,
         count(rolling_average_irrigation_requirement) AS n,
         CASE WHEN min(year) FILTER (WHERE rolling_average_irrigation_requirement IS NOT NULL)
                 < max(year) FILTER (WHERE rolling_average_irrigation_requirement IS NOT NULL)
              THEN regr_slope(rolling_average_irrigation_requirement, year) END AS slope,
         CASE WHEN min(year) FILTER (WHERE rolling_average_irrigation_requirement IS NOT NULL)
                 < max(year) FILTER (WHERE rolling_average_irrigation_requirement IS NOT NULL)
              THEN regr_intercept(rolling_average_irrigation_requirement, year) END AS intercept
  FROM report GROUP BY country_code, month),
resid AS (
  SELECT f.country_code, f.month,
         sum(power(r.rolling_average_irrigation_requirement - (f.slope * r.year + f.intercept), 2)) AS rss
  FROM report r JOIN fit f ON r.country_code = f.country_code AND r.month = f.month
  GROUP BY f.country_code, f.month)"""


_TREND = _trend(_REPORT_ROWS)

TREND_FIT = f"""{_TREND}
SELECT country_code, month, slope, intercept FROM fit"""

TREND_RESIDUALS = f"""{_TREND}
SELECT f.country_code, f.month, f.n, CASE WHEN f.slope IS NOT NULL THEN r.rss END AS rss
FROM fit f LEFT JOIN resid r USING (country_code, month)"""

TREND_PREDICT = f"""{_TREND}
SELECT r.*, f.slope * r.year + f.intercept AS fitted
FROM report r LEFT JOIN fit f USING (country_code, month)"""

DASHBOARD_TREND_SLICE = f"""{_TREND}
SELECT r.year, r.name, r.rolling_average_irrigation_requirement,
       f.slope * r.year + f.intercept AS fitted, {_label('f.slope', 'f.intercept')} AS label
FROM report r LEFT JOIN fit f USING (country_code, month)
WHERE r.country_code = 'FR' AND r.month = 3"""

COUNTRY_MONTH_TREND = f"""{_TREND}
SELECT f.country_code, f.month, f.n, f.slope, f.intercept,
       CASE WHEN f.slope IS NOT NULL THEN r.rss END AS rss,
       {_label('f.slope', 'f.intercept')} AS label
FROM fit f LEFT JOIN resid r USING (country_code, month)"""

TREND_LABEL = f"""{_TREND}
SELECT country_code, month, {_label('slope', 'intercept')} AS label FROM fit"""

SQL_OVER_VIEWS = f"""WITH {_OBS},
{_DEMAND},
{_requirement()}
SELECT name, country_code, obs_date AS date, irrigation_requirement FROM req"""

UNMATCHED_SEASON_DAYS = f"""WITH {_OBS},
{_DEMAND},
keyed AS (
  SELECT country_code, {_key('obs_date')} AS period_key FROM obs
  WHERE country_code IN {_COUNTRIES} AND precipitation IS NOT NULL)
SELECT country_code, period_key, count(*) AS observations FROM keyed k
WHERE NOT EXISTS (SELECT 1 FROM demand d WHERE d.period_start = k.period_key)
GROUP BY country_code, period_key"""

ABSOLUTE_GAP = f"""WITH {_OBS},
{_DEMAND},
pairs AS (
  SELECT DISTINCT d.water_use_inches, o.precipitation
  FROM obs o JOIN demand d ON d.period_start = {_key('o.obs_date')}
  WHERE d.water_use_inches IS NOT NULL AND o.precipitation IS NOT NULL)
SELECT water_use_inches, precipitation, abs(water_use_inches - precipitation / 25.4) AS gap
FROM pairs"""

PROJECT_COLUMNS = """SELECT station, date, latitude, longitude, elevation, name, prcp
FROM daily_summaries"""

DERIVE_COLUMNS = f"""WITH {_OBS}
SELECT station, prcp, precipitation, obs_date, country_code FROM obs"""

FILTER_COUNTRIES = f"""{INGEST_OBSERVATIONS}
WHERE country_code IN {_COUNTRIES}"""

FILTER_MEASURED = f"""{INGEST_OBSERVATIONS}
WHERE precipitation IS NOT NULL"""

PARSE_DOUBLES = f"""WITH texts AS (
  SELECT latitude AS text FROM daily_summaries UNION
  SELECT longitude FROM daily_summaries UNION
  SELECT elevation FROM daily_summaries UNION
  SELECT prcp FROM daily_summaries)
SELECT text, {_num('text')} AS value FROM texts WHERE text IS NOT NULL"""

PARSE_DATES = f"""SELECT DISTINCT date AS text, {_date('date')} AS obs_date
FROM daily_summaries WHERE date IS NOT NULL"""

COUNTRY_FROM_NAME = """SELECT DISTINCT name, string_split(name, ', ')[2] AS country_code
FROM daily_summaries WHERE name IS NOT NULL"""

_DATES = f"""WITH {_OBS},
dates AS (SELECT DISTINCT obs_date FROM obs WHERE obs_date IS NOT NULL)"""

CALENDAR_PARTS = f"""{_DATES}
SELECT obs_date, CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month
FROM dates"""

DATE_TO_EPOCH = f"""{_DATES}
SELECT obs_date, CAST(obs_date - DATE '1970-01-01' AS BIGINT) * 86400 AS epoch_seconds FROM dates"""

MONTH_NAME_AND_DAY = f"""{_DATES}
SELECT obs_date, strftime(obs_date, '%b') AS month_abbr, CAST(day(obs_date) AS INTEGER) AS day
FROM dates"""

HALF_MONTH_START = f"""{_DATES}
SELECT obs_date, CASE WHEN day(obs_date) <= 15 THEN 1 ELSE 16 END AS start_day FROM dates"""

HALF_MONTH_BUCKET = f"""{_DATES}
SELECT obs_date, {_key('obs_date')} AS period_key FROM dates"""

MM_TO_INCHES = f"""WITH {_OBS}
SELECT DISTINCT precipitation, precipitation / 25.4 AS inches FROM obs
WHERE precipitation IS NOT NULL"""

PERIOD_START_LABEL = """SELECT DISTINCT date AS label, split_part(date, '-', 1) AS period_start
FROM crop_water_use WHERE date IS NOT NULL"""

DEMAND_LABEL_AUDIT = f"""SELECT date AS label, count(*) AS rows,
       coalesce(bool_and(regexp_full_match(split_part(date, '-', 1),
         '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (1|16)')), false) AS matchable,
       bool_and(coalesce(regexp_full_match(trim(water_use_et_inches), {_DECIMAL}), false)) AS valid_value,
       count(*) > 1 AS repeated
FROM crop_water_use GROUP BY date"""

DUPLICATE_LINES = """SELECT source_file, line_no, count(*) AS copies FROM daily_summaries
GROUP BY source_file, line_no HAVING count(*) > 1"""

_DISTINCT_OBS = f"""WITH lines AS (
  SELECT DISTINCT ON (source_file, line_no) * FROM daily_summaries),
obs AS (
  SELECT source_file, line_no, station, {_date('date')} AS obs_date,
         {_num('prcp')} AS precipitation, name, string_split(name, ', ')[2] AS country_code,
         CAST(regexp_extract(source_file, 'snapshot=([0-9-]+)', 1) AS DATE) AS snapshot
  FROM lines)"""

STATION_DAY_CONFLICTS = f"""{_DISTINCT_OBS}
SELECT station, obs_date, count(*) AS lines, count(DISTINCT source_file) AS files,
       coalesce(list_sort(list_distinct(list(precipitation) FILTER (WHERE precipitation IS NOT NULL))),
                [])::DOUBLE[] AS prcp_values,
       count(DISTINCT precipitation) > 1
         OR (count(DISTINCT precipitation) >= 1 AND bool_or(precipitation IS NULL)) AS conflict
FROM obs WHERE station IS NOT NULL AND obs_date IS NOT NULL
GROUP BY station, obs_date HAVING count(*) >= 2"""

_RANKED = f"""{_DISTINCT_OBS},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station, obs_date
                               ORDER BY snapshot DESC, line_no DESC) AS rk
  FROM obs WHERE station IS NOT NULL AND obs_date IS NOT NULL)"""

_MERGED = f"""{_RANKED},
merged AS (
  SELECT w.station, w.obs_date, w.snapshot, w.precipitation, w.name, w.country_code,
         EXISTS (SELECT 1 FROM ranked o WHERE o.station = w.station AND o.obs_date = w.obs_date
                 AND o.snapshot < w.snapshot
                 AND o.precipitation IS DISTINCT FROM w.precipitation) AS revised
  FROM ranked w WHERE rk = 1)"""

MERGE_SNAPSHOT_REVISIONS = f"""{_MERGED}
SELECT * FROM merged"""

STATION_CATALOG = f"""WITH {_OBS}
SELECT station,
       CASE WHEN count(DISTINCT name) = 1 THEN min(name) END AS name,
       CASE WHEN count(DISTINCT country_code) = 1 THEN min(country_code) END AS country_code,
       min(obs_date) AS first_date, max(obs_date) AS last_date,
       count(DISTINCT obs_date) AS days, count(*) AS rows, count(DISTINCT name) AS names
FROM obs WHERE station IS NOT NULL GROUP BY station"""

STATION_NAME_COLLISIONS = """SELECT name, string_split(name, ', ')[2] AS country_code,
       count(DISTINCT station) AS stations, list_sort(list(DISTINCT station)) AS station_ids
FROM daily_summaries WHERE station IS NOT NULL AND name IS NOT NULL
GROUP BY name HAVING count(DISTINCT station) >= 2"""

QUARANTINE_BAD_ROWS = f"""WITH marked AS (
  SELECT source_file, line_no, list_filter([
    CASE WHEN station IS NULL THEN 'no_station' END,
    CASE WHEN date IS NULL THEN 'no_date' END,
    CASE WHEN date IS NOT NULL AND ({_date('date')}) IS NULL THEN 'bad_date' END,
    CASE WHEN prcp IS NOT NULL AND ({_num('prcp')}) IS NULL THEN 'bad_prcp' END,
    CASE WHEN string_split(name, ', ')[2] IS NULL THEN 'no_country' END], lambda x: x IS NOT NULL)
    AS reasons
  FROM daily_summaries)
SELECT * FROM marked WHERE len(reasons) > 0"""

COUNTRY_PARTITION_COUNTS = f"""WITH {_OBS}
SELECT country_code, count(*) AS rows, count(DISTINCT station) AS stations
FROM obs GROUP BY country_code"""

INGEST_FILE_STATUS = f"""WITH per_line AS (
  SELECT source_file, line_no, count(*) AS copies,
         bool_or(date IS NOT NULL AND ({_date('date')}) IS NULL) AS bad_date,
         bool_or(prcp IS NOT NULL AND ({_num('prcp')}) IS NULL) AS bad_prcp
  FROM daily_summaries GROUP BY source_file, line_no),
per_file AS (
  SELECT source_file, sum(copies) AS lines, count(*) AS distinct_lines,
         count(*) FILTER (WHERE bad_date) AS bad_dates, count(*) FILTER (WHERE bad_prcp) AS bad_prcp
  FROM per_line GROUP BY source_file)
SELECT a.path, CAST(coalesce(p.lines, 0) AS BIGINT) AS lines,
       coalesce(p.distinct_lines, 0) AS distinct_lines,
       coalesce(p.bad_dates, 0) AS bad_dates, coalesce(p.bad_prcp, 0) AS bad_prcp,
       CASE WHEN a.header_line IS NULL THEN 'empty'
            WHEN coalesce(p.lines, 0) = 0 THEN 'header_only' ELSE 'ok' END AS status
FROM archive_files a LEFT JOIN per_file p ON a.path = p.source_file"""

FILE_HEADER_AUDIT = """WITH names AS (
  SELECT path, header_line,
         coalesce(list_transform(string_split(header_line, ','),
                                 lambda x: regexp_replace(x, '^"|"$', '', 'g')), []) AS cols
  FROM archive_files)
SELECT path, CAST(len(cols) AS INTEGER) AS columns,
       CAST(nullif(list_position(cols, 'PRCP'), 0) AS INTEGER) AS prcp_position,
       list_filter(['STATION', 'DATE', 'LATITUDE', 'LONGITUDE', 'ELEVATION', 'NAME', 'PRCP'],
                   lambda x: NOT list_contains(cols, x)) AS missing,
       list_filter(cols, lambda x: NOT list_contains(['STATION', 'DATE', 'LATITUDE', 'LONGITUDE',
                   'ELEVATION', 'NAME', 'PRCP', 'PRCP_ATTRIBUTES', 'AWND', 'SNOW', 'SNWD',
                   'TAVG', 'TMAX', 'TMAX_ATTRIBUTES', 'TMIN', 'TMIN_ATTRIBUTES'], x)) AS extra,
       header_line IS NULL AS empty
FROM names"""

RERUN_SAFE_INGEST = f"""WITH lines AS (
  SELECT DISTINCT ON (source_file, line_no) * FROM daily_summaries),
{_OBS.replace('FROM daily_summaries', 'FROM lines').replace('SELECT station,', 'SELECT source_file, line_no, station,')}
SELECT source_file, line_no, station, obs_date, latitude, longitude, elevation, name, prcp,
       precipitation, country_code FROM obs"""

STATION_TRAILING_MEAN = f"""WITH {_OBS},
{_DEMAND},
{_requirement()}
SELECT DISTINCT station, obs_date,
       avg(irrigation_requirement) OVER w AS trailing_mean,
       count(irrigation_requirement) OVER w AS values_used
FROM req WHERE station IS NOT NULL
WINDOW w AS (PARTITION BY station ORDER BY (obs_date - DATE '1970-01-01')
             RANGE BETWEEN 30 PRECEDING AND CURRENT ROW)"""

MONTHLY_REPORT_MERGED = f"""{_RANKED},
merged AS (SELECT * FROM ranked WHERE rk = 1),
{_DEMAND},
{_requirement(source='merged')},
{_rolled()}
{_REPORT_SELECT}"""

# Tables written and read back equal the rows they were written from.
SINK_OBSERVATIONS = INGEST_OBSERVATIONS
APPEND_UNION = INGEST_OBSERVATIONS
SCAN_PARTITIONED_PARQUET = FILTER_COUNTRIES
SINK_DEMAND = PREPARE_DEMAND
SINK_REQUIREMENT = IRRIGATION_REQUIREMENT
RAW_TO_MONTHLY_REPORT = MONTHLY_REPORT
EXPORT_REPORTS = MONTHLY_REPORT
SINK_CSV_PER_KEY = MONTHLY_REPORT
INCREMENTAL_MONTHLY_REPORT = MONTHLY_REPORT
SCAN_REPORT_CSV = FILTER_COUNTRY
TREND_FROM_EXPORTED_REPORTS = COUNTRY_MONTH_TREND

INGEST_PREFIX_BATCHES = """WITH letters AS (SELECT chr(CAST(64 + i AS INTEGER)) AS l FROM range(1, 27) t(i)),
listing AS (SELECT path, left(regexp_extract(path, '[^/]*$'), 1) AS l FROM archive_files),
files AS (SELECT l, count(*) AS n FROM listing GROUP BY l),
line_counts AS (
  SELECT li.l, count(*) AS n FROM daily_summaries d JOIN listing li ON d.source_file = li.path
  GROUP BY li.l)
SELECT letters.l || '*' AS batch, coalesce(files.n, 0) AS files, coalesce(line_counts.n, 0) AS rows,
       coalesce(files.n, 0) = 0 AS empty, CAST(NULL AS VARCHAR) AS error
FROM letters LEFT JOIN files USING (l) LEFT JOIN line_counts USING (l)"""

RESUME_INGEST_AFTER_STOP = """WITH loaded AS (
  SELECT DISTINCT path FROM ingest_runs WHERE status = 'loaded' AND path IS NOT NULL),
failed AS (SELECT DISTINCT path FROM ingest_runs WHERE status = 'failed' AND path IS NOT NULL),
line_counts AS (SELECT source_file, count(*) AS n FROM daily_summaries GROUP BY source_file)
SELECT a.path, left(regexp_extract(a.path, '[^/]*$'), 1) || '*' AS batch,
       coalesce(c.n, 0) AS rows, a.path IN (SELECT path FROM failed) AS previously_failed
FROM archive_files a LEFT JOIN line_counts c ON c.source_file = a.path
WHERE a.path NOT IN (SELECT path FROM loaded)"""

DEFICIT_TREND = _trend(_report_rows(_DEFICIT_FORMULA)) + f"""
SELECT f.country_code, f.month, f.n, f.slope, f.intercept,
       CASE WHEN f.slope IS NOT NULL THEN r.rss END AS rss,
       {_label('f.slope', 'f.intercept')} AS label
FROM fit f LEFT JOIN resid r USING (country_code, month)"""

SNAPSHOT_REVISION_SUMMARY = f"""{_MERGED}
SELECT country_code, CAST(year(obs_date) AS INTEGER) AS year,
       CAST(month(obs_date) AS INTEGER) AS month,
       count(*) AS station_days, count(*) FILTER (WHERE revised) AS revised_days
FROM merged GROUP BY country_code, year(obs_date), month(obs_date)"""

STATION_SEASON_COVERAGE = f"""WITH {_OBS}
SELECT station, CAST(year(obs_date) AS INTEGER) AS year, count(DISTINCT obs_date) AS days_measured,
       count(DISTINCT obs_date) / (make_date(year(obs_date), 12, 1) - make_date(year(obs_date), 3, 1))
         AS coverage
FROM obs
WHERE station IS NOT NULL AND precipitation IS NOT NULL AND month(obs_date) BETWEEN 3 AND 11
GROUP BY station, year(obs_date)"""

REPORT_COVERAGE_WEIGHTED = f"""WITH {_OBS},
{_DEMAND},
{_requirement()},
{_rolled()},
report AS ({_REPORT_SELECT}),
days AS (SELECT year, month, name, country_code,
                count(DISTINCT obs_date) FILTER (WHERE irrigation_requirement IS NOT NULL) AS days
         FROM rolled GROUP BY year, month, name, country_code)
SELECT r.year, r.month, r.country_code,
       CASE WHEN sum(d.days) > 0
            THEN sum(d.days * r.rolling_average_irrigation_requirement) / sum(d.days) END AS weighted_requirement,
       count(*) FILTER (WHERE d.days > 0) AS names, CAST(sum(d.days) AS BIGINT) AS name_days
FROM report r JOIN days d ON r.year = d.year AND r.month = d.month
  AND r.name IS NOT DISTINCT FROM d.name AND r.country_code IS NOT DISTINCT FROM d.country_code
GROUP BY r.year, r.month, r.country_code"""

TRAILING_DEFICIT_ALERTS = f"""{_MERGED},
{_DEMAND},
{_requirement(formula=_DEFICIT_FORMULA, source='merged')},
daily AS (SELECT station, obs_date, name, country_code, avg(irrigation_requirement) AS deficit
          FROM req GROUP BY ALL HAVING avg(irrigation_requirement) IS NOT NULL)
SELECT a.station, a.obs_date, a.name, a.country_code, a.deficit,
       avg(b.deficit) AS trailing_deficit, count(*) AS days_used
FROM daily a JOIN daily b ON a.station = b.station AND b.obs_date BETWEEN a.obs_date - 30 AND a.obs_date
GROUP BY ALL HAVING avg(b.deficit) > 4 + 1e-9"""

LONGEST_DRY_SPELLS = f"""{_MERGED},
dry AS (SELECT station, obs_date FROM merged WHERE precipitation = 0),
firsts AS (SELECT * FROM dry d WHERE NOT EXISTS (
             SELECT 1 FROM dry p WHERE p.station = d.station AND p.obs_date = d.obs_date - 1)),
lasts AS (SELECT * FROM dry d WHERE NOT EXISTS (
            SELECT 1 FROM dry n WHERE n.station = d.station AND n.obs_date = d.obs_date + 1)),
spells AS (SELECT f.station, f.obs_date AS first_day, min(l.obs_date) AS last_day
           FROM firsts f JOIN lasts l ON l.station = f.station AND l.obs_date >= f.obs_date
           GROUP BY f.station, f.obs_date)
SELECT station, CAST(year(first_day) AS INTEGER) AS year, first_day, last_day,
       CAST(last_day - first_day + 1 AS BIGINT) AS days
FROM spells
QUALIFY row_number() OVER (PARTITION BY station, year(first_day) ORDER BY last_day - first_day DESC, first_day) = 1"""

HALF_MONTH_WATER_BALANCE = f"""{_MERGED},
{_DEMAND},
water AS (SELECT period_start, avg(water_use_inches) AS water_use_inches FROM demand
          WHERE water_use_inches IS NOT NULL GROUP BY period_start),
rain AS (SELECT station, CAST(year(obs_date) AS INTEGER) AS year, {_key('obs_date')} AS period_start,
                min(obs_date) AS first_day, count(*) AS measured_days, sum(precipitation) / 25.4 AS rain_inches
         FROM merged WHERE precipitation IS NOT NULL AND country_code IN {_COUNTRIES} GROUP BY ALL),
needed AS (SELECT *, CASE WHEN water_use_inches - rain_inches < 1e-9 THEN 0.0
                          ELSE water_use_inches - rain_inches END AS irrigation_inches
           FROM rain JOIN water USING (period_start))
SELECT station, year, period_start, measured_days, rain_inches, water_use_inches, irrigation_inches,
       (SELECT sum(e.irrigation_inches) FROM needed e
        WHERE e.station = n.station AND e.year = n.year AND e.first_day <= n.first_day) AS season_to_date_inches
FROM needed n"""

COUNTRY_RAIN_ANOMALY = f"""{_MERGED},
monthly AS (SELECT station, country_code, CAST(year(obs_date) AS INTEGER) AS year,
                   CAST(month(obs_date) AS INTEGER) AS month, avg(precipitation) AS rain
            FROM merged WHERE precipitation IS NOT NULL GROUP BY ALL),
normals AS (SELECT station, country_code, month, avg(rain) AS normal
            FROM monthly GROUP BY ALL HAVING count(DISTINCT year) > 1)
SELECT m.country_code, m.year, m.month, count(*) AS stations, avg(m.rain) AS rain_mm, avg(n.normal) AS normal_mm,
       CASE WHEN avg(n.normal) <> 0 THEN avg(m.rain) / avg(n.normal) END AS ratio
FROM monthly m JOIN normals n ON m.station = n.station AND m.month = n.month
  AND m.country_code IS NOT DISTINCT FROM n.country_code
GROUP BY m.country_code, m.year, m.month"""

_KM = """round(2 * 6371 * asin(sqrt(least(1,
                   sin(radians(b.lat - a.lat) / 2) ** 2
                   + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))), 3)"""

_LOCATED = f"""{_RANKED},
positions AS (SELECT source_file, line_no, {_num('latitude')} AS lat, {_num('longitude')} AS lon FROM lines),
days AS (SELECT r.station, r.obs_date, r.precipitation, r.country_code, p.lat, p.lon
         FROM ranked r JOIN positions p USING (source_file, line_no) WHERE r.rk = 1),
places AS (SELECT station, arg_max(lat, obs_date) AS lat, arg_max(lon, obs_date) AS lon FROM days
           WHERE abs(lat) <= 90 AND abs(lon) <= 180 GROUP BY station),
pairs AS (SELECT a.station, b.station AS other, {_KM} AS km
          FROM places a JOIN places b ON a.station <> b.station)"""

_FILLED = f"""{_LOCATED},
calendar AS (SELECT station, CAST(unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY)) AS DATE) AS obs_date
             FROM days GROUP BY station),
found AS (SELECT c.station, c.obs_date, first(o.precipitation ORDER BY p.km, o.station) AS precipitation,
                 first(o.station ORDER BY p.km, o.station) AS filled_from, min(p.km) AS distance_km
          FROM calendar c JOIN pairs p ON p.station = c.station AND p.km <= 200
          JOIN days o ON o.station = p.other AND o.obs_date = c.obs_date AND o.precipitation IS NOT NULL
          GROUP BY c.station, c.obs_date),
filled AS (
SELECT c.station, c.obs_date, coalesce(d.precipitation, f.precipitation) AS precipitation,
       CASE WHEN d.precipitation IS NULL THEN f.filled_from END AS filled_from,
       CASE WHEN d.precipitation IS NULL THEN f.distance_km END AS distance_km
FROM calendar c LEFT JOIN days d USING (station, obs_date) LEFT JOIN found f USING (station, obs_date))"""

FILL_RAIN_GAPS = f"""{_FILLED}
SELECT * FROM filled"""

RAIN_RECORD_BREAKS = f"""{_LOCATED},
yearly AS (SELECT station, CAST(year(obs_date) AS INTEGER) AS year, avg(precipitation) AS rain
           FROM days GROUP BY ALL HAVING count(precipitation) >= 100),
relative AS (SELECT y.station, y.year, y.rain / u.usual AS r
             FROM yearly y JOIN (SELECT station, avg(rain) AS usual FROM yearly GROUP BY station) u USING (station)
             WHERE u.usual > 0),
apart AS (SELECT a.station, a.year, any_value(a.r) - avg(o.r) AS d
          FROM relative a JOIN pairs p ON p.station = a.station AND p.km <= 200
          JOIN relative o ON o.station = p.other AND o.year = a.year GROUP BY a.station, a.year),
long AS (SELECT station, count(*) AS years, var_pop(d) * count(*) AS spread FROM apart GROUP BY station
         HAVING count(*) >= 10 AND max(d) - min(d) > 0.001),
split AS (SELECT l.station, l.years, l.spread, b.year AS break_year,
                 var_pop(d.d) FILTER (d.year < b.year) * count(*) FILTER (d.year < b.year)
                 + var_pop(d.d) FILTER (d.year >= b.year) * count(*) FILTER (d.year >= b.year) AS rest,
                 avg(d.d) FILTER (d.year >= b.year) - avg(d.d) FILTER (d.year < b.year) AS shift
          FROM long l JOIN apart b USING (station) JOIN apart d USING (station) GROUP BY ALL
          HAVING count(*) FILTER (d.year < b.year) >= 3 AND count(*) FILTER (d.year >= b.year) >= 3)
SELECT station, years, break_year, 1 - rest / spread AS explained, shift
FROM (SELECT *, min(rest) OVER (PARTITION BY station) AS least FROM split) WHERE rest <= least + 1e-9
QUALIFY row_number() OVER (PARTITION BY station ORDER BY break_year) = 1"""

DROUGHT_EVENTS = f"""{_LOCATED.replace("WITH ", "WITH RECURSIVE ", 1)},
monthly AS (SELECT station, CAST(date_trunc('month', obs_date) AS DATE) AS month, avg(precipitation) AS rain
            FROM days GROUP BY ALL HAVING count(precipitation) >= 20),
dry AS (SELECT station, month, normal - rain AS shortfall, row_number() OVER (ORDER BY month, station) AS id
        FROM (SELECT *, avg(rain) OVER (PARTITION BY station, month(month)) AS normal FROM monthly)
        WHERE rain < normal / 2 - 1e-9),
links AS MATERIALIZED (
  SELECT a.id AS a, b.id AS b FROM dry a JOIN pairs p ON p.station = a.station AND p.km <= 200
  JOIN dry b ON b.station = p.other AND b.month = a.month
  UNION ALL SELECT a.id, b.id FROM dry a JOIN dry b ON a.station = b.station
    AND (b.month = a.month + INTERVAL 1 MONTH OR a.month = b.month + INTERVAL 1 MONTH)),
event(id, root) USING KEY (id) AS (
  SELECT id, id FROM dry
  UNION SELECT l.b, min(e.root) FROM event e JOIN links l ON l.a = e.id
        JOIN recurring.event o ON o.id = l.b WHERE e.root < o.root GROUP BY l.b)
SELECT min(month) AS first_month, arg_min(station, id) AS first_station, max(month) AS last_month,
       count(DISTINCT station) AS stations, count(*) AS station_months, avg(shortfall) AS shortfall_mm
FROM event JOIN dry USING (id) GROUP BY root"""

_WATER = """water AS (SELECT period_start, avg(water_use_inches) AS water_use_inches FROM demand
          WHERE water_use_inches IS NOT NULL GROUP BY period_start)"""


def _half_month_days(col: str) -> str:
    return f"CASE WHEN day({col}) <= 15 THEN 15 ELSE day(last_day({col})) - 15 END"


# The state after each day: deficit before watering, what was given, and the running counts.
IRRIGATION_SCHEDULE = f"""{_FILLED},
{_DEMAND},
{_WATER},
daily AS (SELECT f.station, f.obs_date, CAST(year(f.obs_date) AS INTEGER) AS year, f.precipitation IS NULL AS unknown,
                 coalesce(w.water_use_inches, 0) / ({_half_month_days('f.obs_date')})
                 - coalesce(f.precipitation, 0) / 25.4 AS need
          FROM filled f LEFT JOIN water w ON w.period_start = {_key('f.obs_date')}
          WHERE f.station IN (SELECT station FROM days WHERE country_code IN {_COUNTRIES})),
series AS (SELECT station, list({{'day': obs_date, 'need': need, 'given': [0.0::DOUBLE][1:0],
                                  'on': [obs_date][1:0]}} ORDER BY obs_date) AS s FROM daily GROUP BY station),
watered AS (SELECT station, list_reduce(s, lambda x, y: {{
              'day': y.day,
              'need': CASE WHEN greatest(x.need + y.need, 0) >= 2 - 1e-9 THEN 0 ELSE greatest(x.need + y.need, 0) END,
              'given': CASE WHEN greatest(x.need + y.need, 0) >= 2 - 1e-9
                            THEN list_append(x.given, greatest(x.need + y.need, 0)) ELSE x.given END,
              'on': CASE WHEN greatest(x.need + y.need, 0) >= 2 - 1e-9 THEN list_append(x.on, y.day) ELSE x.on END}},
              {{'day': DATE '0001-01-01', 'need': 0.0::DOUBLE, 'given': [0.0::DOUBLE][1:0],
                'on': [DATE '0001-01-01'][1:0]}}) AS r FROM series),
given AS (SELECT station, unnest(r.on) AS irrigation_date, unnest(r.given) AS irrigation_inches FROM watered),
spans AS (SELECT *, lag(irrigation_date) OVER (PARTITION BY station ORDER BY irrigation_date) AS previous FROM given)
SELECT station, irrigation_date, irrigation_inches,
       sum(irrigation_inches) OVER (PARTITION BY station, year(irrigation_date) ORDER BY irrigation_date) AS year_total_inches,
       (SELECT count(*) FROM daily d WHERE d.station = s.station AND d.unknown AND d.obs_date <= s.irrigation_date
          AND d.obs_date > coalesce(s.previous, DATE '0001-01-01')) AS unknown_days
FROM spans s"""

IRRIGATION_MAP = f"""{_LOCATED},
{_DEMAND},
{_WATER},
rain AS (SELECT station, CAST(year(obs_date) AS INTEGER) AS year, {_key('obs_date')} AS period_start,
                any_value({_half_month_days('obs_date')}) AS calendar_days, count(*) AS measured,
                sum(precipitation) / 25.4 AS inches
         FROM days WHERE precipitation IS NOT NULL AND country_code IN {_COUNTRIES} GROUP BY ALL),
cells AS (SELECT y / 2 - 89.75 AS lat, x / 2 - 179.75 AS lon FROM range(360) r(y), range(720) c(x)),
near AS MATERIALIZED (SELECT a.station, b.lat, b.lon, {_KM} AS km FROM places a JOIN cells b
         ON abs(a.lat - b.lat) < 2 WHERE km <= 200)
SELECT year, period_start, lat AS latitude, lon AS longitude, count(*) AS stations,
       sum(inches / greatest(km, 1) ** 2) / sum(measured / greatest(km, 1) ** 2) * any_value(calendar_days) AS rain_inches,
       CASE WHEN any_value(water_use_inches) - rain_inches < 1e-9 THEN 0
            ELSE any_value(water_use_inches) - rain_inches END AS irrigation_inches
FROM rain JOIN water USING (period_start) JOIN near USING (station) GROUP BY year, period_start, lat, lon"""

EXPORT_CHOSEN_COUNTRIES = f"""WITH {_OBS},
{_DEMAND},
{_requirement("('GM', 'HU', 'KS US', 'UK')")},
{_rolled()}
{_REPORT_SELECT}
HAVING country_code IN ('GM', 'KS US', 'UK', 'XX')"""
