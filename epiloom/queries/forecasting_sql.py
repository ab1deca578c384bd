"""DuckDB reference SQL for the queries that apply and evaluate the saved model."""

from epiloom.queries.common_sql import (
    LOCATION_WINDOW,
    CASE_MEAN,
    FEED,
    LABELLED,
    LOCATIONS,
    REPORTS,
    expand_template,
    qualify_latest,
    number,
    with_score,
    walk,
    with_features,
)
from epiloom.schema import NUMERIC_COLUMNS, STATIC_COLUMNS

_SCORE_COLUMNS = "location, date, new_cases_avg_3g, continent_num, location_num, score"
_SCORING_RANGE = "date BETWEEN DATE '2022-04-01' AND DATE '2022-11-07'"

SCORABLE = f"""{REPORTS}, {LOCATIONS},
scorable AS (
    SELECT *, {CASE_MEAN} AS new_cases_avg_3g
    FROM reports JOIN locations USING (location) WHERE continent IS NOT NULL)"""

SCORE_DATE_RANGE = f"""WITH {SCORABLE}, chosen AS (FROM scorable WHERE {_SCORING_RANGE}),
features AS MATERIALIZED ({with_features("chosen", "chosen")})
SELECT obs_id, {_SCORE_COLUMNS} FROM {with_score("features", "obs_id")}"""

SCORE_SINGLE_DAY = f"""WITH {SCORABLE}, chosen AS (FROM scorable WHERE date = DATE '2022-11-07'),
features AS MATERIALIZED ({with_features("chosen", "location_info")})
SELECT obs_id, {_SCORE_COLUMNS} FROM {with_score("features", "obs_id")}"""

_RECORD_STATICS = expand_template(number("(record ->> '@')") + " AS @", STATIC_COLUMNS)

FEED_TO_SCORES = f"""WITH {FEED},
locations AS (
    SELECT location, continent, {_RECORD_STATICS} FROM records {qualify_latest("location", "fetched_at, file_id, member")}),
scorable AS (
    SELECT *, date || location AS row_key,
           avg(new_cases) OVER (PARTITION BY location ORDER BY date ROWS 2 PRECEDING) AS new_cases_avg_3g
    FROM feed_days JOIN locations USING (location) WHERE continent IS NOT NULL),
chosen AS (FROM scorable WHERE {_SCORING_RANGE}),
features AS MATERIALIZED ({with_features("chosen", "chosen")})
SELECT {_SCORE_COLUMNS} FROM {with_score("features", "row_key")}"""


def _r_squared_sql(relation: str, prediction_column: str) -> str:
    metrics_sql = f"""count(*) AS test_rows,
       CASE WHEN min(target) < max(target) THEN 1 - avg(pow(target - {prediction_column}, 2)) / var_pop(target) END AS r2"""
    return f"""SELECT 'all' AS scope, '' AS location, {metrics_sql} FROM {relation}
UNION ALL SELECT 'location', location, {metrics_sql} FROM {relation} GROUP BY location"""


BASELINE_R2 = f"""WITH {LABELLED},
test AS (FROM labelled WHERE date >= DATE '2022-04-01' AND new_cases_avg_3g IS NOT NULL)
{_r_squared_sql("test", "new_cases_avg_3g")}"""

STORED_MODEL_R2 = f"""WITH {LABELLED}, {LOCATIONS},
chosen AS (FROM labelled JOIN locations USING (location) WHERE continent IS NOT NULL AND date >= DATE '2022-04-01'),
features AS MATERIALIZED ({with_features("chosen", "location_info")}),
test AS MATERIALIZED {with_score("features", "obs_id")}
{_r_squared_sql("test", "score")}"""


def _forecast_step_sql(step: int) -> str:
    return f"""input{step} AS MATERIALIZED (
    SELECT * EXCLUDE (score) REPLACE (
        score AS new_cases, new_cases AS previous, list_avg([previous, new_cases, score]) AS new_cases_avg_3g)
    FROM step{step - 1}),
step{step} AS MATERIALIZED {with_score(f"input{step}", "obs_id")}"""


_FORECAST_ROWS_TEMPLATE = "SELECT location, @ AS step, date + @ AS forecast_date, new_cases_avg_3g, score FROM step@"

RECURSIVE_WEEK_FORECAST = f"""WITH {SCORABLE},
chosen AS (
    SELECT *, lag(new_cases) OVER ({LOCATION_WINDOW}) AS previous FROM scorable WHERE date < DATE '2022-11-01'
    {qualify_latest("location", "date, obs_id")}),
input1 AS MATERIALIZED ({with_features("chosen", "location_info")}),
step1 AS MATERIALIZED {with_score("input1", "obs_id")},
{", ".join(map(_forecast_step_sql, range(2, 8)))}
{expand_template(_FORECAST_ROWS_TEMPLATE, "1234567", " UNION ALL ")}"""

REFRESH_STALE_SCORES = f"""WITH {REPORTS}, {LOCATIONS},
runs AS (
    SELECT *, is_first || ':' || obs_id AS row_key, avg(new_cases) OVER recent AS new_cases_avg_3g,
           list(obs_id) OVER recent AS window_ids
    FROM reports JOIN locations USING (location), (VALUES (true), (false)) AS run (is_first)
    WHERE continent IS NOT NULL AND (NOT is_first OR loaded_at < TIMESTAMP '2022-11-01')
    WINDOW recent AS (PARTITION BY is_first, location ORDER BY date, obs_id ROWS 2 PRECEDING)),
features AS MATERIALIZED ({with_features("runs", "location_info")}),
scores AS MATERIALIZED {with_score("features", "row_key")}
SELECT later.obs_id, later.location, later.date,
       CASE WHEN earlier.obs_id IS NULL THEN 'inserted' WHEN earlier.window_ids = later.window_ids THEN 'kept'
            ELSE 'rescored' END AS action, earlier.score AS old_score, later.score
FROM scores later LEFT JOIN scores earlier ON earlier.obs_id = later.obs_id AND earlier.is_first
WHERE NOT later.is_first"""

POINT_IN_TIME_SCORES = f"""WITH {REPORTS}, {LOCATIONS},
known AS (
    SELECT run_date::DATE AS run_date, location, obs_id, new_cases,
           row_number() OVER (PARTITION BY run_date, location ORDER BY date DESC, obs_id DESC) AS age
    FROM reports, generate_series(DATE '2022-04-01', DATE '2022-11-07', INTERVAL 1 DAY) AS runs (run_date)
    WHERE date <= run_date AND loaded_at::DATE <= run_date QUALIFY age <= 3),
latest AS (
    SELECT run_date, arg_min(obs_id, age) AS obs_id, avg(new_cases) AS new_cases_avg_3g, run_date || location AS row_key
    FROM known GROUP BY run_date, location),
chosen AS (FROM latest JOIN reports USING (obs_id) JOIN locations USING (location) WHERE continent IS NOT NULL),
features AS MATERIALIZED ({with_features("chosen", "location_info")}),
days AS (FROM reports {qualify_latest("location, date", "loaded_at, obs_id")})
SELECT run_date, location, obs_id, date, new_cases_avg_3g, score, actual FROM {with_score("features", "row_key")}
LEFT JOIN (SELECT location, date - 1 AS date, new_cases AS actual FROM days) USING (location, date)"""

FEATURE_DRIFT_REPORT = f"""WITH {REPORTS}, {LOCATIONS},
cells AS MATERIALIZED (
    SELECT if(date < DATE '2022-04-01', NULL, date_trunc('month', date)::DATE) AS period,
           unnest([{expand_template("'@'", NUMERIC_COLUMNS)}]) AS column_name, unnest([{expand_template("@", NUMERIC_COLUMNS)}]) AS x
    FROM reports JOIN locations USING (location)
    WHERE continent <> '' AND date < DATE '2022-04-01' OR continent IS NOT NULL AND {_SCORING_RANGE}),
counts AS (
    SELECT month_start, column_name, x, count(*) - count(period) AS trained, count(period) AS scored
    FROM cells, (SELECT DISTINCT period AS month_start FROM cells WHERE period IS NOT NULL)
    WHERE period IS NULL OR period = month_start GROUP BY ALL),
shares AS (
    SELECT *, sum(if(x IS NULL, 0, trained)) OVER whole AS train_values,
           sum(if(x IS NULL, 0, scored)) OVER whole AS month_values,
           sum(trained) OVER upwards AS train_through, sum(scored) OVER upwards AS month_through,
           x NOT BETWEEN min(if(trained > 0, x, NULL)) OVER whole
                     AND max(if(trained > 0, x, NULL)) OVER whole AS outside
    FROM counts WINDOW whole AS (PARTITION BY month_start, column_name), upwards AS (whole ORDER BY x NULLS LAST))
SELECT month_start, column_name, sum(trained)::BIGINT AS train_rows, sum(scored)::BIGINT AS month_rows,
       train_values::BIGINT AS train_values, month_values::BIGINT AS month_values,
       if(train_values > 0, coalesce(sum(scored) FILTER (outside), 0), NULL)::BIGINT AS out_of_range,
       max(abs(train_through / nullif(train_values, 0) - month_through / nullif(month_values, 0)))
           FILTER (x IS NOT NULL) AS distance
FROM shares GROUP BY month_start, column_name, shares.train_values, shares.month_values"""

EXPLAIN_LOCATION_SCORES = f"""WITH RECURSIVE {SCORABLE}, chosen AS (FROM scorable WHERE {_SCORING_RANGE}),
features AS MATERIALIZED ({with_features("chosen", "location_info")}), {walk("features", "obs_id")},
paths AS MATERIALIZED (
    SELECT id, node_id, parent_id, sum(leaf_value) OVER (PARTITION BY id, tree_id) AS reached
    FROM walk JOIN model_nodes USING (node_id)),
levels AS (SELECT node_id, feature, avg(reached) AS level FROM paths JOIN model_nodes USING (node_id) GROUP BY ALL),
credits AS (
    SELECT id AS obs_id, parent.feature, sum(child.level - parent.level) AS credit
    FROM paths JOIN levels child USING (node_id) JOIN levels parent ON parent.node_id = paths.parent_id GROUP BY ALL)
SELECT location, feature, count(*) AS scored_rows, avg(coalesce(credit, 0)) AS mean_contribution,
       avg(abs(coalesce(credit, 0))) AS mean_abs_contribution
FROM (SELECT obs_id, location, feature FROM features, (SELECT DISTINCT feature FROM model_nodes WHERE NOT is_leaf))
LEFT JOIN credits USING (obs_id, feature) GROUP BY location, feature"""
