"""DuckDB SQL equivalents of the target analysis queries."""

from epiloom.queries.common_sql import (
    LABELLED,
    MEASURE_LIST,
    PANEL,
    REPORTS,
    STATIC_LIST,
    expand_template,
)
from epiloom.schema import MEASURES, NUMERIC_COLUMNS

_LABELLED_PANEL = f"""{PANEL},
labelled_panel AS (SELECT * FROM labelled JOIN locations USING (location) WHERE continent IS DISTINCT FROM '')"""

_CORRELATION_EXPR = (
    "CASE WHEN min(x) < max(x) AND min(target) < max(target) THEN corr(x, target) END"
)

TARGET_CORRELATIONS = f"""WITH {_LABELLED_PANEL},
found AS (
    SELECT column_name, count(*) AS pairs, {_CORRELATION_EXPR} AS correlation
    FROM (UNPIVOT labelled_panel ON {MEASURE_LIST}, {STATIC_LIST} INTO NAME column_name VALUE x) GROUP BY column_name)
SELECT *, (row_number() OVER (ORDER BY round(correlation, 9) DESC, column_name))::INTEGER AS rank
FROM found WHERE correlation >= 0.29"""

LOCATION_TARGET_CORRELATIONS = f"""WITH {LABELLED}
SELECT location, column_name, count(*) AS pairs, {_CORRELATION_EXPR} AS correlation
FROM (UNPIVOT labelled ON {MEASURE_LIST} INTO NAME column_name VALUE x)
GROUP BY location, column_name HAVING correlation IS NOT NULL"""

TRANSPOSED_TARGET_CORRELATIONS = f"""
SELECT location, {expand_template("max(correlation) FILTER (column_name = '@') AS @", MEASURES)}
FROM ({LOCATION_TARGET_CORRELATIONS}) GROUP BY location"""

CORRELATION_MATRIX = f"""WITH {_LABELLED_PANEL},
names AS (SELECT unnest([{expand_template("'@'", NUMERIC_COLUMNS)}, 'target']) AS name),
cells AS (
    SELECT obs_id, name, x
    FROM (UNPIVOT labelled_panel ON {MEASURE_LIST}, {STATIC_LIST}, target INTO NAME name VALUE x)),
found AS (
    SELECT a.name AS column_a, b.name AS column_b, count(*) AS pairs,
           CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
    FROM cells a JOIN cells b ON a.obs_id = b.obs_id AND a.name < b.name GROUP BY 1, 2)
SELECT column_a, column_b, coalesce(pairs, 0) AS pairs, correlation
FROM (SELECT a.name AS column_a, b.name AS column_b FROM names a JOIN names b ON a.name < b.name)
LEFT JOIN found USING (column_a, column_b)"""

SINGLE_LOCATION_SERIES = f"""WITH {LABELLED}
SELECT date, count(*) AS reports, avg(target) AS mean_target, avg(total_cases) AS mean_total_cases
FROM labelled WHERE location = 'Quorvane' GROUP BY date"""


def _histograms_sql(bin_count_expr: str) -> str:
    return f"""WITH {LABELLED},
layout AS (SELECT location, min(target) AS lo, max(target) AS hi, {bin_count_expr} AS bins FROM labelled GROUP BY location),
binned AS (
    SELECT layout.*, CASE WHEN lo = hi THEN 1 WHEN target = hi THEN bins
                          ELSE floor((target - lo) * bins / (hi - lo)) + 1 END::INTEGER AS bin
    FROM labelled JOIN layout USING (location))
SELECT location, bin, lo + (bin - 1) * (hi - lo) / bins AS bin_low, lo + bin * (hi - lo) / bins AS bin_high,
       count(*) AS row_count
FROM binned GROUP BY location, bin, lo, hi, bins"""


TARGET_HISTOGRAMS = _histograms_sql("20")

AUTO_BINNED_TARGET_HISTOGRAMS = _histograms_sql(
    """least(count(*), ceil(greatest(
    log2(count(*)) + 1,
    (hi - lo) * cbrt(count(*))
        / nullif(2 * (quantile_cont(target, 0.75) - quantile_cont(target, 0.25)), 0)) - 1e-9))"""
)

TARGET_LINE_FITS = f"""WITH {LABELLED}
SELECT location, predictor, count(*) AS pairs,
       CASE WHEN min(x) < max(x) THEN if(min(target) = max(target), 0, regr_slope(target, x)) END AS slope,
       CASE WHEN min(x) < max(x) THEN regr_intercept(target, x) END AS intercept,
       pow({_CORRELATION_EXPR}, 2) AS r2
FROM (UNPIVOT labelled ON positive_rate, tests_per_case INTO NAME predictor VALUE x) GROUP BY location, predictor"""

LOCATION_BOX_STATS = f"""WITH {REPORTS},
cells AS (
    SELECT location, column_name, x FROM (UNPIVOT reports ON {MEASURE_LIST} INTO NAME column_name VALUE x)
    WHERE date < DATE '2022-11-01'),
boxes AS (
    SELECT location, column_name, count(*) AS value_count,
           quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75
    FROM cells GROUP BY ALL),
marked AS (
    SELECT *, greatest(q25 - 1.5 * (q75 - q25) - x, x - (q75 + 1.5 * (q75 - q25))) > 1e-9 * greatest(1, abs(x)) AS far
    FROM cells JOIN boxes USING (location, column_name))
SELECT location, column_name, value_count, q25, q50, q75, least(q25, min(x) FILTER (NOT far)) AS whisker_low,
       greatest(q75, max(x) FILTER (NOT far)) AS whisker_high, count(*) FILTER (far) AS outliers
FROM marked GROUP BY location, column_name, value_count, q25, q50, q75"""

LOCATION_STUDY_REPORT = f"""WITH {LABELLED},
own AS MATERIALIZED (FROM labelled WHERE location = 'Quorvane'),
cells AS (
    SELECT item, x, target FROM (UNPIVOT own ON {MEASURE_LIST} INTO NAME item VALUE x)
    UNION ALL SELECT 'target', target, target FROM own),
summary AS (
    SELECT item, count(*) AS n, min(x) AS lo, max(x) AS hi, {_CORRELATION_EXPR} AS pearson,
           quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
           if(lo < hi, regr_slope(target, x), NULL) AS slope, if(lo < hi, regr_intercept(target, x), NULL) AS intercept,
           ceil(greatest(log2(n) + 1, (hi - lo) * cbrt(n) / nullif(2 * (q75 - q25), 0))) AS bins
    FROM cells GROUP BY item),
marked AS (
    SELECT *, greatest(q25 - x, x - q75) > 1.5 * (q75 - q25) + 1e-9 * greatest(1, abs(x)) AS far,
           if(lo = hi, 1, least(bins, floor((x - lo) * bins / (hi - lo)) + 1))::BIGINT AS bin
    FROM cells JOIN summary USING (item)),
boxes AS (
    SELECT item, q25, q50, q75, (count(*) FILTER (far))::DOUBLE AS outliers,
           least(q25, min(x) FILTER (NOT far)) AS whisker_low, greatest(q75, max(x) FILTER (NOT far)) AS whisker_high
    FROM marked GROUP BY item, q25, q50, q75),
days AS (SELECT date::VARCHAR AS item, avg(target) AS target, avg(total_cases) AS total_cases FROM own GROUP BY date)
SELECT 'correlation' AS section, item, 'pearson' AS figure, pearson AS value FROM summary
WHERE item <> 'target' AND pearson IS NOT NULL
UNION ALL SELECT 'series', * FROM (UNPIVOT days ON target, total_cases)
UNION ALL SELECT 'histogram', bin::VARCHAR, 'rows', count(*) FROM marked WHERE item = 'target' GROUP BY bin
UNION ALL SELECT 'fit', item, name, value FROM (UNPIVOT summary ON slope, intercept)
WHERE item IN ('positive_rate', 'tests_per_case')
UNION ALL SELECT 'box', * FROM (UNPIVOT boxes ON q25, q50, q75, outliers, whisker_low, whisker_high)"""
