"""DuckDB reference SQL for the feed ingestion queries."""

from epiloom.queries.common_sql import (
    ENTRIES,
    ENTRY_DATE,
    ENTRY_MEASURES,
    FEED,
    FINITE_STATICS,
    expand_template,
    qualify_latest,
    number,
)
from epiloom.schema import DECLARED_COLUMNS, STATIC_COLUMNS

INGEST_INITIAL_LOAD = f"""WITH {FEED}
SELECT location, entry['date'] AS date, entry['tests_units'] AS tests_units, {ENTRY_MEASURES},
       coalesce(len([pair FOR pair IN map_entries(entry)
                     IF pair.value IS NOT NULL AND pair.key NOT IN ({expand_template("'@'", DECLARED_COLUMNS)})]), 0)::INTEGER
           AS other_values
FROM feed_entries"""

INGEST_DAILY_LOAD = f"{INGEST_INITIAL_LOAD} WHERE entry['date'] = '2021-05-03'"

REPLAY_LOAD_RUNS = f"""WITH {ENTRIES},
runs AS (
    SELECT run_id, date_arg, CASE WHEN regexp_full_match(date_arg, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
                                  THEN try_cast(date_arg AS DATE) END AS run_date
    FROM run_requests)
SELECT run_id, CASE WHEN date_arg IS NULL THEN 'initial' WHEN run_date IS NULL THEN 'rejected' ELSE 'daily' END AS mode,
       run_date,
       (SELECT count(*) FROM entries WHERE date_arg IS NULL OR entry['date'] = run_date::VARCHAR) AS fact_rows,
       (SELECT count(location) FROM raw_locations WHERE date_arg IS NULL) AS location_rows
FROM runs"""

VALIDATE_FEED_FILES = f"""WITH {FEED}
SELECT file_id, verdict,
       CASE WHEN verdict = 'accepted' THEN count(member) END AS records,
       CASE WHEN verdict = 'accepted' THEN count(member) - count(location) END AS unnamed_records,
       CASE WHEN verdict = 'accepted' THEN coalesce(sum(len(data)), 0)::BIGINT END AS entries
FROM checked LEFT JOIN records USING (file_id) GROUP BY file_id, verdict"""

APPEND_LOADS = f"""WITH {ENTRIES}
SELECT coalesce(entry['date'], '__missing__') AS date, count(*) AS stored_rows, count(DISTINCT location) AS locations
FROM (FROM entries UNION ALL FROM entries WHERE entry['date'] = '2021-05-03') GROUP BY 1"""

APPEND_CHANGING_COLUMNS = f"""WITH {ENTRIES},
dated AS (SELECT year({ENTRY_DATE})::INTEGER AS load_year, entry FROM entries WHERE {ENTRY_DATE} IS NOT NULL),
names AS (SELECT DISTINCT unnest(map_keys(entry)) AS column_name FROM dated)
SELECT load_year, column_name, bool_or(map_contains(entry, column_name)) AS in_batch, count(*) AS batch_rows,
       count(entry[column_name]) AS non_null
FROM dated, names WHERE column_name NOT IN ('location', 'date') GROUP BY ALL"""

_RECORD_NUMERIC_TEMPLATE = number("(record ->> '@')")

EXTRACT_FEED_RECORDS = f"""WITH {FEED}
SELECT file_id, location, continent, try_cast(trunc({expand_template(_RECORD_NUMERIC_TEMPLATE, STATIC_COLUMNS[:1])}) AS BIGINT) AS population,
       {expand_template(_RECORD_NUMERIC_TEMPLATE + " AS @", STATIC_COLUMNS[1:])}, len(data)::INTEGER AS entries
FROM records"""

INFER_FEED_SCHEMA = f"""WITH {FEED},
objects AS (
    SELECT 'record' AS level, record AS object FROM records
    UNION ALL SELECT 'entry', unnest((record -> 'data')::JSON[]) FROM records),
fields AS (SELECT level, unnest(map_entries(object::MAP(VARCHAR, JSON))) AS pair FROM objects),
kinds AS (SELECT level, pair.key AS field, coalesce(json_type(pair.value), 'NULL') AS kind FROM fields)
SELECT level, field,
       count(*) FILTER (kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS numbers,
       count(*) FILTER (kind = 'VARCHAR') AS strings, count(*) FILTER (kind = 'NULL') AS "nulls",
       count(*) FILTER (kind = 'ARRAY') AS arrays, count(*) FILTER (kind IN ('OBJECT', 'BOOLEAN')) AS "others",
       CASE WHEN bool_and(kind = 'NULL') THEN 'null'
            WHEN bool_and(kind IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(kind IN ('NULL', 'ARRAY')) THEN 'array' ELSE 'string' END AS inferred_type
FROM kinds GROUP BY level, field"""

EXPLODE_OBSERVATIONS = f"""WITH {ENTRIES}
SELECT record_id, coalesce(entry_no, 0) AS entry_no, raw_locations.location, entry['date'] AS date,
       entry['new_cases'] AS new_cases, cardinality(entry)::INTEGER AS key_count
FROM raw_locations LEFT JOIN entries USING (record_id)"""

_TAGGED_PAIRS = f"""{ENTRIES},
own_pairs AS (
    SELECT record_id, entry_no, location, entry, unnest(map_keys(entry)) AS name, unnest(map_values(entry)) AS value
    FROM entries),
pairs AS (
    SELECT record_id, entry_no, name, value FROM own_pairs WHERE name <> 'location'
    UNION ALL SELECT record_id, entry_no, 'location', location FROM entries)"""

TAG_OBSERVATION_MAPS = f"""WITH {_TAGGED_PAIRS}
SELECT record_id, entry_no, list(name ORDER BY name) AS entry_keys, list(value ORDER BY name) AS entry_values
FROM pairs GROUP BY ALL"""

DISCOVER_OBSERVATION_KEYS = f"""WITH {_TAGGED_PAIRS}
SELECT name AS entry_key, count(*) AS entries, count(value) AS non_null, count(DISTINCT location) AS locations,
       min({ENTRY_DATE}) AS first_date, max({ENTRY_DATE}) AS last_date
FROM own_pairs GROUP BY name"""

WIDEN_DISCOVERED_KEYS = f"""WITH {_TAGGED_PAIRS}
SELECT record_id, entry_no, name AS column_name, value FROM pairs WHERE value IS NOT NULL"""

LOCATION_DIMENSION = f"""
SELECT record_id, location, continent, {FINITE_STATICS} FROM raw_locations WHERE location IS NOT NULL"""

PEAK_ROLLING_LOCATIONS = f"""WITH {ENTRIES},
means AS (
    SELECT location, date AS peak_date,
           avg(new_cases) OVER (PARTITION BY location ORDER BY date, record_id, entry_no ROWS 2 PRECEDING) AS peak
    FROM entry_reports),
peaks AS (
    SELECT * FROM means WHERE peak IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location ORDER BY peak DESC, peak_date) = 1),
continents AS (SELECT location, continent FROM raw_locations {qualify_latest("location", "record_id")})
SELECT (row_number() OVER (ORDER BY peak DESC, location))::INTEGER AS rank, location, continent, peak, peak_date
FROM peaks JOIN continents USING (location) WHERE continent <> '' QUALIFY rank <= 10"""


def _top_deaths_sql(ordering: str, sort_column: str) -> str:
    return f"""SELECT '{ordering}' AS ordering,
        (row_number() OVER (ORDER BY {sort_column} DESC NULLS LAST, record_id, entry_no))::INTEGER AS rank, *
    FROM deaths QUALIFY rank <= 10"""


TOP_DEATH_ROWS = f"""WITH {ENTRIES},
deaths AS (
    SELECT record_id, entry_no, location, entry['date'] AS date, entry['total_deaths'] AS total_deaths_text,
           {number("entry['total_deaths']")} AS total_deaths
    FROM entries)
{_top_deaths_sql("text", "total_deaths_text")} UNION ALL {_top_deaths_sql("number", "total_deaths")}"""
