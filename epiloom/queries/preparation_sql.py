"""DuckDB SQL equivalents of the queries that prepare reports for model training."""

from epiloom.queries.common_sql import (
    LOCATION_WINDOW,
    CASE_MEAN,
    LABELLED,
    PANEL,
    RATIO_COLUMNS,
    REPORTS,
    TYPED,
    codes,
    expand_template,
    qualify_latest,
)
from epiloom.schema import NUMERIC_COLUMNS

_SPLIT_EXPR = "if(date < DATE '2022-04-01', 'train', 'test') AS split"

NEXT_ROW_TARGET = f"""WITH {REPORTS}
SELECT obs_id, location, date, new_cases, lead(new_cases) OVER ({LOCATION_WINDOW}) AS target,
       lead(date) OVER ({LOCATION_WINDOW}) AS target_date
FROM reports QUALIFY target IS NOT NULL"""

TWO_PASS_TARGET = f"""WITH {LABELLED}
SELECT obs_id, location, date, new_cases, first_target, lead(new_cases) OVER ({LOCATION_WINDOW}) AS target
FROM (SELECT * RENAME (target AS first_target) FROM labelled) QUALIFY target IS NOT NULL"""

NEXT_CALENDAR_DAY_TARGET = f"""WITH {REPORTS}, days AS (FROM reports {qualify_latest("location, date", "loaded_at, obs_id")})
SELECT today.location, today.date, today.obs_id, today.new_cases, tomorrow.obs_id IS NOT NULL AS has_next_day,
       tomorrow.new_cases AS target
FROM days today LEFT JOIN days tomorrow ON tomorrow.location = today.location AND tomorrow.date = today.date + 1"""

ROLLING_CASE_MEAN = f"""WITH {REPORTS}
SELECT obs_id, location, date, new_cases, (count(new_cases) OVER ({LOCATION_WINDOW} ROWS 2 PRECEDING))::INTEGER AS values_used,
       {CASE_MEAN} AS new_cases_avg_3g
FROM reports"""

RATIO_FEATURES = f"WITH {TYPED} SELECT obs_id, {RATIO_COLUMNS} FROM typed"

LABEL_CODES = f"""WITH {PANEL}
SELECT obs_id, continent, location, (dense_rank() OVER (ORDER BY continent) - 1)::INTEGER AS continent_num,
       (dense_rank() OVER (ORDER BY location) - 1)::INTEGER AS location_num
FROM named_panel"""

_ENCODED_COLUMNS = ("continent", "location", "units")

ENCODE_WITH_TRAINING_CODES = f"""WITH {PANEL},
usable AS (
    SELECT obs_id, location, date, continent, coalesce(tests_units, '__missing__') AS units
    FROM reports JOIN locations USING (location) WHERE continent IS NOT NULL),
training AS (FROM usable WHERE date < DATE '2022-04-01' AND continent <> '')
SELECT obs_id, location, date,
       {expand_template("coalesce(@_num, (SELECT count(DISTINCT @) FROM training))::INTEGER AS @_num", _ENCODED_COLUMNS)}
FROM usable {expand_template(f"LEFT JOIN {codes('@', 'training')} USING (@)", _ENCODED_COLUMNS, " ")}
WHERE date BETWEEN DATE '2022-04-01' AND DATE '2022-11-07'"""

ONE_HOT_TEST_UNITS = """
WITH units AS (SELECT obs_id, coalesce(tests_units, '__missing__') AS category FROM observations)
SELECT obs_id, category, [(listed = category)::INTEGER FOR listed IN categories] AS indicators
FROM units, (SELECT list_sort(list(DISTINCT category)) AS categories FROM units)"""

TIME_SPLIT = f"WITH {LABELLED} SELECT obs_id, location, date, target, {_SPLIT_EXPR} FROM labelled"

_TRAINING_STATS = f"""(
    SELECT {expand_template("min(@) AS lo_@, max(@) AS hi_@, coalesce(avg(@), 0) AS mean_@", NUMERIC_COLUMNS)}
    FROM named_panel WHERE date < DATE '2022-04-01')"""

MIN_MAX_SCALE = f"""WITH {PANEL}
SELECT obs_id, {_SPLIT_EXPR}, {expand_template("(@ - lo_@) / if(hi_@ = lo_@, 1, hi_@ - lo_@) AS @", NUMERIC_COLUMNS)}
FROM named_panel, {_TRAINING_STATS}"""

FILL_MISSING_FEATURES = f"""WITH {PANEL}
SELECT obs_id, {_SPLIT_EXPR}, {expand_template("coalesce(@, mean_@) AS @", NUMERIC_COLUMNS)},
       concat({expand_template("if(named_panel.@ IS NULL, '1', '0')", NUMERIC_COLUMNS)}) AS missing_flags
FROM named_panel, {_TRAINING_STATS}"""

CONTIGUOUS_FOLDS = f"""WITH {REPORTS}
SELECT obs_id, location, date, row_number() OVER everything AS position, (ntile(5) OVER everything - 1)::INTEGER AS fold
FROM reports WHERE date < DATE '2022-04-01' WINDOW everything AS (ORDER BY location, date, obs_id)"""
