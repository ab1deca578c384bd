"""DuckDB reference SQL for the panel exploration queries."""

from epiloom.queries.common_sql import (
    MEASURE_LIST,
    PANEL,
    STATIC_LIST,
    TYPED,
    expand_template,
    qualify_latest,
)
from epiloom.schema import NUMERIC_COLUMNS, PANEL_COLUMNS

_CONTINENT_EXPR = "coalesce(continent, '__missing__')"
_DESCRIBE_COLUMN_NAMES = ("total_deaths", "population", "new_cases")
_RATE_COLUMNS = ("total_cases_per_million", "total_deaths_per_million")

EXPLORATION_REPORT = f"""WITH {PANEL}
SELECT 'continent_rows' AS section, {_CONTINENT_EXPR} AS item, count(*)::DOUBLE AS value FROM panel GROUP BY 2
UNION ALL SELECT 'location_rows', location, count(*) FROM panel GROUP BY 2
{expand_template("UNION ALL SELECT 'mean', '@', avg(@) FROM panel", _DESCRIBE_COLUMN_NAMES, " ")}
UNION ALL (SELECT 'top_gdp', location, max(gdp_per_capita) FROM panel GROUP BY 2 ORDER BY 3 DESC NULLS LAST, 2 LIMIT 15)
UNION ALL (SELECT 'top_cases', location, max(total_cases_per_million) FROM panel GROUP BY 2
           ORDER BY 3 DESC NULLS LAST, 2 LIMIT 10)
UNION ALL SELECT 'daily_deaths', date::VARCHAR, coalesce(sum(new_deaths), 0) FROM panel GROUP BY 2
UNION ALL SELECT 'continent_cases', {_CONTINENT_EXPR}, avg(total_cases_per_million) FROM panel GROUP BY 2
UNION ALL SELECT 'continent_deaths', {_CONTINENT_EXPR}, avg(total_deaths_per_million) FROM panel GROUP BY 2"""

JOIN_LOCATIONS_TO_FACTS = """
SELECT info_id, obs_id, location, continent, if(isfinite(population), population, NULL) AS population,
       date, total_cases, new_cases
FROM location_info LEFT JOIN observations USING (location)"""

JOIN_FACTS_TO_LOCATIONS = """
SELECT obs_id, info_id, location, date, new_cases, continent, if(isfinite(population), population, NULL) AS population,
       if(isfinite(gdp_per_capita), gdp_per_capita, NULL) AS gdp_per_capita
FROM observations LEFT JOIN location_info USING (location)"""

NULL_SAFE_LOCATION_MATCH = f"""WITH {TYPED}
SELECT record_id, record.location, count(obs_id) AS stored_rows, count(DISTINCT date) AS stored_dates,
       min(date) AS first_date, max(date) AS last_date
FROM raw_locations record LEFT JOIN typed ON record.location IS NOT DISTINCT FROM typed.location GROUP BY 1, 2"""

TYPED_PANEL = f"""WITH {PANEL}
SELECT obs_id, nullif({_CONTINENT_EXPR}, '') AS continent, location, date,
       coalesce(tests_units, '__missing__') AS tests_units, {MEASURE_LIST}, {STATIC_LIST}
FROM whole_panel"""

DATE_BOUNDS = f"""WITH {PANEL}
SELECT min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS dates, count(*) AS row_count
FROM whole_panel"""

COLUMN_PROFILE = f"""WITH {PANEL},
stored AS (
    SELECT * FROM observations JOIN (FROM location_info {qualify_latest("location", "info_id")}) USING (location)
    WHERE obs_id IN (SELECT obs_id FROM whole_panel)),
before AS (SELECT count(*) AS row_count, [{expand_template("count(@)", PANEL_COLUMNS)}] AS counts FROM stored),
after AS (SELECT [{expand_template("count(@)", PANEL_COLUMNS)}] AS counts FROM whole_panel),
profile AS (
    SELECT unnest([{expand_template("'@'", PANEL_COLUMNS)}]) AS column_name, row_count,
           unnest(before.counts) AS raw_non_null, unnest(after.counts) AS non_null
    FROM before, after)
SELECT column_name,
       CASE WHEN column_name = 'date' THEN 'date'
            WHEN column_name IN ('continent', 'location', 'tests_units') THEN 'string' ELSE 'double' END AS data_type,
       row_count, raw_non_null, non_null
FROM profile"""

DUPLICATE_ROW_COUNT = f"""WITH {PANEL}, compared AS (SELECT * EXCLUDE (obs_id, loaded_at) FROM whole_panel)
SELECT count(*) AS row_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (date) FROM compared)) AS duplicates,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM compared)) AS same_day_duplicates
FROM compared"""

CATEGORY_VALUE_COUNTS = f"""WITH {PANEL},
counts AS (
    SELECT 'continent' AS column_name, {_CONTINENT_EXPR} AS value, count(*) AS row_count FROM panel GROUP BY 2
    UNION ALL SELECT 'location', location, count(*) FROM panel GROUP BY 2)
SELECT *, (row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, value))::INTEGER AS rank FROM counts"""

_DESCRIBE_TEMPLATE = """SELECT '@' AS column_name, count(@) AS value_count, avg(@) AS mean, stddev_samp(@) AS std,
       min(@) AS minimum, quantile_cont(@, 0.25) AS q25, quantile_cont(@, 0.5) AS q50, quantile_cont(@, 0.75) AS q75,
       max(@) AS maximum
FROM panel"""

DESCRIBE_COLUMNS = f"WITH {PANEL} {expand_template(_DESCRIBE_TEMPLATE, _DESCRIBE_COLUMN_NAMES, ' UNION ALL ')}"

FIRST_AND_LAST_ROWS = f"""WITH {PANEL},
shown AS (SELECT obs_id, location, date, continent, total_cases, new_cases FROM whole_panel),
ends AS (
    (SELECT 'head' AS side, * FROM shown ORDER BY location, date, obs_id LIMIT 5)
    UNION ALL (SELECT 'tail', * FROM shown ORDER BY location DESC, date DESC, obs_id DESC LIMIT 7))
SELECT side, (row_number() OVER (PARTITION BY side ORDER BY location, date, obs_id))::INTEGER AS position,
       * EXCLUDE (side)
FROM ends"""

LOCATION_MAXIMA = f"WITH {PANEL} SELECT location, {expand_template('max(@) AS @', NUMERIC_COLUMNS)} FROM panel GROUP BY location"


def _top_locations_sql(count: int, metric_columns: list[str]) -> str:
    return f"""SELECT (row_number() OVER (ORDER BY {metric_columns[0]} DESC NULLS LAST, location))::INTEGER AS rank,
       location, {expand_template("@", metric_columns)}
FROM ({LOCATION_MAXIMA}) QUALIFY rank <= {count}"""


TOP_GDP_LOCATIONS = _top_locations_sql(15, ["gdp_per_capita"])

TOP_CASE_RATE_LOCATIONS = _top_locations_sql(
    10, [*_RATE_COLUMNS, "total_cases", "total_deaths", "population"]
)

SORTED_CASE_RATES = f"""WITH {PANEL}
SELECT row_number() OVER (ORDER BY total_cases_per_million DESC NULLS LAST, obs_id) AS position, obs_id, continent,
       {expand_template("@", _RATE_COLUMNS)}
FROM panel"""

DAILY_DEATH_TOTALS = f"""WITH {PANEL}
SELECT year(date)::INTEGER AS year, month(date)::INTEGER AS month, day(date)::INTEGER AS day,
       coalesce(sum(new_deaths), 0) AS new_deaths, count(*) AS reports, count(new_deaths) AS reported
FROM panel GROUP BY date"""

MONTHLY_MEAN_DAILY_DEATHS = f"""
SELECT year, month, count(*)::INTEGER AS days, avg(new_deaths) AS mean_daily_deaths,
       min(new_deaths) AS min_daily_deaths, max(new_deaths) AS max_daily_deaths
FROM ({DAILY_DEATH_TOTALS}) WHERE year IN (2020, 2021, 2022) GROUP BY year, month"""

_RATE_SUMMARY_TEMPLATE = f"""SELECT {_CONTINENT_EXPR} AS continent, '@' AS measure, count(@) AS value_count, avg(@) AS mean,
       stddev_samp(@) AS std
FROM panel GROUP BY 1"""

CONTINENT_MEAN_RATES = f"""WITH {PANEL}
SELECT *, mean - 1.96 * std / sqrt(value_count) AS ci_low, mean + 1.96 * std / sqrt(value_count) AS ci_high
FROM ({expand_template(_RATE_SUMMARY_TEMPLATE, _RATE_COLUMNS, " UNION ALL ")})"""

LOG_CASES_AND_DEATHS = f"""WITH {PANEL}
SELECT obs_id, location, date, log10(total_cases) AS log_cases, log10(total_deaths) AS log_deaths
FROM panel WHERE total_cases > 0 AND total_deaths > 0"""
