"""DuckDB SQL equivalents of the table maintenance queries."""

from epiloom.queries.common_sql import (
    DOCUMENTS,
    ENTRIES,
    ENTRY_DATE,
    FINITE_STATICS,
    LOCATIONS,
    MEASURE_LIST,
    REPORTS,
    day,
    expand_template,
    qualify_latest,
    number,
)
from epiloom.schema import DECLARED_COLUMNS, MEASURES, REPORTED_COLUMNS, STATIC_COLUMNS

QUARANTINE_BAD_VALUES = f"""
SELECT obs_id, 'date' AS column_name, date AS raw_value, if(date IS NULL, 'missing_date', 'bad_date') AS reason
FROM observations WHERE {day("date")} IS NULL
UNION ALL
SELECT obs_id, column_name, raw_value, if(trim(raw_value, ' ') = '', 'blank', 'bad_number')
FROM (UNPIVOT observations ON {MEASURE_LIST} INTO NAME column_name VALUE raw_value)
WHERE {number("raw_value")} IS NULL"""

COMPACT_FACT_STORE = f"""WITH {REPORTS},
counts AS (
    SELECT location, {day("date")} AS date, count(*) AS stored_rows,
           count(DISTINCT [{expand_template("@", DECLARED_COLUMNS)}]) AS versions
    FROM observations GROUP BY 1, 2)
SELECT location, date, obs_id, stored_rows, versions, tests_units, {MEASURE_LIST}
FROM reports JOIN counts USING (location, date) {qualify_latest("location, date", "loaded_at, obs_id")}"""


def _merged(
    join_keys: str, compare_columns: list[str], output_columns: list[str]
) -> str:
    unchanged_condition = expand_template(
        "stored.@ IS NOT DISTINCT FROM incoming.@", compare_columns, " AND "
    )
    return f"""SELECT {join_keys},
       CASE WHEN stored.location IS NULL THEN 'inserted' WHEN incoming.location IS NULL THEN 'kept'
            WHEN {unchanged_condition} THEN 'unchanged' ELSE 'updated' END AS action,
       {expand_template("if(incoming.location IS NULL, stored.@, incoming.@) AS @", output_columns)}
FROM stored FULL JOIN incoming USING ({join_keys})"""


_INCOMING_FACTS = f"incoming AS (SELECT * FROM entry_reports {qualify_latest('location, date', 'record_id, entry_no')})"
_OUTPUT_FACT_COLUMNS = [
    "total_cases",
    "new_cases",
    "total_deaths",
    "new_deaths",
    "tests_units",
]

UPSERT_REVISED_FACTS = f"""WITH {REPORTS}, {ENTRIES}, {_INCOMING_FACTS},
stored AS (SELECT * FROM reports {qualify_latest("location, date", "loaded_at, obs_id")})
{_merged("location, date", ["tests_units", *MEASURES], _OUTPUT_FACT_COLUMNS)}"""

UPSERT_LOCATION_INFO = f"""WITH {LOCATIONS}, stored AS (FROM locations),
incoming AS (
    SELECT location, continent, {FINITE_STATICS} FROM raw_locations WHERE location IS NOT NULL
    {qualify_latest("location", "record_id")})
{_merged("location", ["continent", *STATIC_COLUMNS], ["continent", *STATIC_COLUMNS])}"""

BACKFILL_MISSING_DAYS = f"""WITH {REPORTS}, {ENTRIES}, {_INCOMING_FACTS},
spans AS (SELECT location, min(date) AS first_date, max(date) AS last_date FROM reports GROUP BY location)
SELECT location, date,
       CASE WHEN first_date IS NULL THEN 'new_location' WHEN date < first_date THEN 'before'
            WHEN date > last_date THEN 'after' ELSE 'gap' END AS kind,
       total_cases, new_cases
FROM incoming ANTI JOIN reports USING (location, date) LEFT JOIN spans USING (location)"""

SCAN_DATE_RANGE = f"""
SELECT {expand_template("@", DECLARED_COLUMNS)} FROM observations WHERE date BETWEEN '2022-04-01' AND '2022-11-07'"""

ALIGN_DOCUMENTS = f"""WITH {DOCUMENTS} SELECT doc_id, {expand_template("entry['@'] AS @", DECLARED_COLUMNS)} FROM readable"""

SCHEMA_DRIFT_REPORT = f"""WITH {DOCUMENTS},
days AS (
    SELECT {ENTRY_DATE} AS date, count(*) AS documents, list_sort(list_distinct(flatten(list(map_keys(entry))))) AS seen
    FROM readable WHERE {ENTRY_DATE} IS NOT NULL GROUP BY 1),
expected AS (SELECT list(name ORDER BY line_no) AS names FROM declared)
SELECT date, documents,
       coalesce(array_to_string([name FOR name IN names IF NOT list_contains(seen, name)], ','), '') AS missing_columns,
       coalesce(array_to_string([name FOR name IN seen IF NOT list_contains(names, name)], ','), '') AS extra_keys
FROM days, expected"""

_SUBJECT_ROWS_TEMPLATE = "SELECT location, date, obs_id, '@' AS subject, new_@ AS daily, total_@ AS total FROM days"

AUDIT_REPORT_SERIES = f"""WITH {REPORTS},
days AS MATERIALIZED (FROM reports {qualify_latest("location, date", "loaded_at, obs_id")}),
subjects AS ({expand_template(_SUBJECT_ROWS_TEMPLATE, ("cases", "deaths", "tests", "vaccinations"), " UNION ALL ")}),
amounts AS (
    SELECT location, date, 'date' AS subject, 'gap' AS finding, obs_id,
           (date - lag(date) OVER (PARTITION BY location ORDER BY date) - 1)::DOUBLE AS amount FROM days
    UNION ALL SELECT location, date, subject, 'negative', obs_id, daily FROM subjects
    UNION ALL SELECT location, date, subject, 'fall', obs_id,
                     total - lag(total) OVER (PARTITION BY location, subject ORDER BY date)
    FROM subjects WHERE total IS NOT NULL
    UNION ALL SELECT a.location, a.date, a.subject, 'mismatch', a.obs_id, a.total - b.total - a.daily
    FROM subjects a JOIN subjects b ON (a.location, a.subject, a.date - 1) = (b.location, b.subject, b.date))
FROM amounts WHERE CASE finding WHEN 'gap' THEN amount > 0 WHEN 'mismatch' THEN abs(amount) > 0.5 ELSE amount < 0 END"""

_CHANGED_COLUMNS = expand_template(
    "if(@ IS DISTINCT FROM lag(@) OVER loads, '@', NULL)", sorted(REPORTED_COLUMNS)
)

FACT_REVISION_HISTORY = f"""WITH {REPORTS},
compared AS (
    SELECT location, date, obs_id, loaded_at, row_number() OVER loads AS place,
           if(row_number() OVER loads = 1, '', concat_ws(',', {_CHANGED_COLUMNS})) AS changed
    FROM reports WINDOW loads AS (PARTITION BY location, date ORDER BY loaded_at, obs_id)),
numbered AS (
    SELECT *, (1 + sum((changed <> '')::INTEGER) OVER (PARTITION BY location, date ORDER BY place))::INTEGER AS version
    FROM compared)
SELECT location, date, version, arg_min(obs_id, place) AS obs_id, min(loaded_at) AS valid_from,
       lead(min(loaded_at)) OVER (PARTITION BY location, date ORDER BY version) AS valid_to,
       count(*) AS stored_rows, max(changed) AS changed_columns
FROM numbered GROUP BY location, date, version"""
