"""Batch DuckDB SQL equivalents of the streaming queries' final output tables."""

from epiloom.queries.common_sql import (
    LOCATION_WINDOW,
    CASE_MEAN,
    DOCUMENTS,
    ENTRY_DATE,
    ENTRY_MEASURES,
    FEED,
    LOCATIONS,
    REPORTS,
    qualify_latest,
    with_score,
    with_features,
)
from epiloom.queries.forecasting_sql import SCORABLE

STREAM_FEED_INGEST = f"WITH {FEED} SELECT * FROM feed_days"

STREAM_LATEST_FACTS = f"""WITH {REPORTS}
SELECT location, date, obs_id, total_cases, new_cases, total_deaths, new_deaths,
       count(*) OVER (PARTITION BY location, date) AS reports
FROM reports {qualify_latest("location, date", "loaded_at, obs_id")}"""

STREAM_DAILY_DEATH_TOTALS = f"""WITH {REPORTS}, {LOCATIONS}
SELECT coalesce(continent, '__missing__') AS continent, date, count(*) AS reports,
       coalesce(sum(new_deaths), 0) AS new_deaths
FROM reports JOIN locations USING (location) WHERE locations.continent IS DISTINCT FROM '' GROUP BY 1, 2"""

STREAM_ROLLING_CASE_MEAN = f"""WITH {REPORTS}
SELECT obs_id, location, date, {CASE_MEAN} AS new_cases_avg_3g, lead(new_cases) OVER ({LOCATION_WINDOW}) AS target FROM reports"""

STREAM_LATEST_SCORES = f"""WITH {SCORABLE}, chosen AS (FROM scorable {qualify_latest("location", "date, obs_id")}),
features AS MATERIALIZED ({with_features("chosen", "location_info")})
SELECT location, obs_id, date, new_cases_avg_3g, score FROM {with_score("features", "obs_id")}"""

STREAM_TYPED_DOCUMENTS = f"""WITH {DOCUMENTS}
SELECT doc_id, entry['location'] AS location, {ENTRY_DATE} AS date, entry['tests_units'] AS tests_units,
       {ENTRY_MEASURES}
FROM readable WHERE entry['location'] IS NOT NULL AND {ENTRY_DATE} IS NOT NULL"""

STREAM_KEY_DISCOVERY = f"""WITH {DOCUMENTS}
SELECT doc_key, doc_key IN (SELECT name FROM declared) AS declared, count(*) AS documents,
       first(doc_id ORDER BY loaded_at, doc_id) AS first_doc_id
FROM (SELECT doc_id, loaded_at, unnest(map_keys(entry)) AS doc_key FROM readable) GROUP BY doc_key"""
