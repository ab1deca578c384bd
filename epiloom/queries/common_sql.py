"""Shared DuckDB SQL fragments that define the expected query results.

The reference SQL favours readability over scalability.
"""

from collections.abc import Iterable

from epiloom.schema import MEASURES, RATIOS, STATIC_COLUMNS


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``@`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


def number(expr: str) -> str:
    """Return SQL that parses a string expression as a finite double, or NULL if invalid."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    value = f"try_cast(trim({expr}, ' ') AS DOUBLE)"
    return f"CASE WHEN regexp_full_match(trim({expr}, ' '), '{pattern}') AND isfinite({value}) THEN {value} END"


def day(expr: str) -> str:
    """Return SQL that parses a YYYY-MM-DD string expression as a date, or NULL if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({expr} AS DATE) END"


def qualify_latest(keys: str, order_by: str) -> str:
    """Return a QUALIFY clause that keeps the latest row per key by the comma-separated ``order_by`` columns."""
    return f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {expand_template('@ DESC', order_by.split(', '))}) = 1"


def ratio(numerator: str, denominator: str) -> str:
    """Return SQL for a ratio feature, rounded to five decimal places."""
    scaled = f"{numerator} / {denominator} * 100000"
    return (
        f"CASE WHEN {numerator} IS NULL OR {denominator} IS NULL OR ({numerator} = 0 AND {denominator} = 0) THEN NULL "
        f"WHEN {denominator} = 0 OR NOT isfinite({scaled}) THEN 0 ELSE round_even({scaled}, 0) / 100000 END"
    )


MEASURE_LIST = ", ".join(MEASURES)
STATIC_LIST = ", ".join(STATIC_COLUMNS)
TYPED_MEASURES = expand_template(f"{number('@')} AS @", MEASURES)
ENTRY_MEASURES = expand_template(number("entry['@']") + " AS @", MEASURES)
ENTRY_DATE = day("entry['date']")
FINITE_STATICS = expand_template(
    "CASE WHEN isfinite(@) THEN @ END AS @", STATIC_COLUMNS
)
RATIO_COLUMNS = ", ".join(
    f"{ratio(*operands)} AS {name}" for name, operands in RATIOS.items()
)

LOCATION_WINDOW = "PARTITION BY location ORDER BY date, obs_id"
CASE_MEAN = f"avg(new_cases) OVER ({LOCATION_WINDOW} ROWS 2 PRECEDING)"

TYPED = f"""typed AS (
    SELECT obs_id, loaded_at, location, {day("date")} AS date, tests_units, {TYPED_MEASURES} FROM observations)"""

REPORTS = f"""{TYPED},
reports AS (SELECT * FROM typed WHERE location IS NOT NULL AND date IS NOT NULL)"""

LABELLED = f"""{REPORTS},
labelled AS (
    SELECT *, lead(new_cases) OVER ({LOCATION_WINDOW}) AS target, {CASE_MEAN} AS new_cases_avg_3g
    FROM reports WHERE date < DATE '2022-11-01' QUALIFY target IS NOT NULL)"""

LOCATIONS = f"""locations AS (
    SELECT location, continent, {FINITE_STATICS} FROM location_info {qualify_latest("location", "info_id")})"""

# whole_panel includes all continents, panel excludes empty strings, and named_panel also excludes nulls.
PANEL = f"""{LABELLED}, {LOCATIONS},
whole_panel AS (SELECT * FROM reports JOIN locations USING (location) WHERE date < DATE '2022-11-01'),
panel AS (SELECT * FROM whole_panel WHERE continent IS DISTINCT FROM ''),
named_panel AS (SELECT * FROM panel WHERE continent IS NOT NULL)"""

ENTRIES = f"""entries AS (
    SELECT record_id, location, generate_subscripts(data, 1)::INTEGER AS entry_no, unnest(data) AS entry
    FROM raw_locations),
entry_reports AS (
    SELECT record_id, entry_no, location, {ENTRY_DATE} AS date, entry['tests_units'] AS tests_units, {ENTRY_MEASURES}
    FROM entries WHERE location IS NOT NULL AND {ENTRY_DATE} IS NOT NULL)"""

FEED = f"""checked AS (
    SELECT *, CASE WHEN status_code <> 200 THEN 'bad_status' WHEN body IS NULL OR body = '' THEN 'no_body'
                   WHEN NOT json_valid(body) THEN 'malformed' WHEN json_type(body) <> 'OBJECT' THEN 'not_object'
                   ELSE 'accepted' END AS verdict
    FROM feed_files),
members AS (
    SELECT file_id, fetched_at,
           unnest(map_entries(CASE WHEN verdict = 'accepted' THEN body::JSON::MAP(VARCHAR, JSON) END)) AS pair
    FROM checked),
records AS (
    SELECT file_id, fetched_at, pair.key AS member, pair.value AS record, pair.value ->> 'location' AS location,
           pair.value ->> 'continent' AS continent, (pair.value -> 'data')::MAP(VARCHAR, VARCHAR)[] AS data
    FROM members WHERE json_type(pair.value) = 'OBJECT'),
feed_entries AS (
    SELECT file_id, fetched_at, member, location, generate_subscripts(data, 1) AS entry_no, unnest(data) AS entry
    FROM records),
feed_days AS (
    SELECT location, {ENTRY_DATE} AS date, file_id, entry['tests_units'] AS tests_units, {ENTRY_MEASURES}
    FROM feed_entries WHERE location IS NOT NULL AND {ENTRY_DATE} IS NOT NULL
    {qualify_latest("location, entry['date']", "fetched_at, file_id, member, entry_no")})"""

DOCUMENTS = """declared AS (SELECT line_no, trim(line, ' ' || chr(9) || chr(13)) AS name FROM declared_columns),
parsed AS (
    SELECT doc_id, loaded_at,
           CASE WHEN json_valid(doc) THEN CASE WHEN json_type(doc) = 'OBJECT'
                THEN doc::JSON::MAP(VARCHAR, VARCHAR) END END AS entry
    FROM (SELECT DISTINCT * FROM fact_documents)),
readable AS (SELECT * FROM parsed WHERE entry IS NOT NULL)"""


def codes(column: str, source: str) -> str:
    """Return a subquery that encodes each distinct non-null value of ``column`` as its 0-based rank."""
    return (
        f"(SELECT {column}, (row_number() OVER (ORDER BY {column}) - 1)::INTEGER AS {column}_num "
        f"FROM (SELECT DISTINCT {column} FROM {source} WHERE {column} IS NOT NULL))"
    )


def with_features(source: str, encoding_source: str) -> str:
    """Return a query over ``source`` that adds ratio features and ordinal codes fitted on ``encoding_source``."""
    return (
        f"SELECT *, {RATIO_COLUMNS} FROM {source} JOIN {codes('continent', encoding_source)} USING (continent) "
        f"JOIN {codes('location', encoding_source)} USING (location)"
    )


def walk(source: str, key: str) -> str:
    """Return tree traversal CTEs ending in the recursive ``walk``, which lists each row's visited nodes and their parents."""
    features = [
        *MEASURES,
        *STATIC_COLUMNS,
        *RATIOS,
        "new_cases_avg_3g",
        "continent_num",
        "location_num",
    ]
    return f"""
    inputs AS MATERIALIZED (
        SELECT {key} AS id, unnest([{expand_template("'@'", features)}, 'tests_units=' || tests_units]) AS feature,
               unnest([{expand_template("@::DOUBLE", features)}, 1]) AS given
        FROM {source}),
    walk AS (
        SELECT {key} AS id, node_id, NULL::BIGINT AS parent_id FROM {source}, model_nodes WHERE node_depth = 0
        UNION ALL
        SELECT walk.id, CASE WHEN given IS NULL AND NOT starts_with(node.feature, 'tests_units=') THEN missing_id
                             WHEN coalesce(given, 0) < threshold THEN yes_id ELSE no_id END, node.node_id
        FROM walk JOIN model_nodes node USING (node_id)
        LEFT JOIN inputs ON inputs.id = walk.id AND inputs.feature = node.feature
        WHERE NOT is_leaf)"""


def with_score(source: str, key: str) -> str:
    """Return a subquery that adds the saved model's ``score`` to ``source``."""
    return f"""(WITH RECURSIVE {walk(source, key)}
    SELECT {source}.*, score FROM {source}
    JOIN (SELECT id, sum(leaf_value) AS score FROM walk JOIN model_nodes USING (node_id) GROUP BY id) ON id = {key})"""
