"""DuckDB SQL equivalents of the queries in ``load``."""

from titlekit.plans.catalog.curate_sql import CURATION_STEPS
from titlekit.plans.ingest.fetch_sql import LEDGER_STEPS
from titlekit.plans.ingest.payloads_sql import validation_steps

LOAD_STEPS = f"""
{LEDGER_STEPS},
bodies AS (
    SELECT request_id AS doc_id, requested_at AS fetched_at,
           CASE WHEN needs_credits
                THEN to_json(map_concat(movie::MAP(TEXT, JSON), MAP {{'credits': credits}}))
                ELSE movie END AS doc
    FROM ledger WHERE outcome = 'fetched'
),
{validation_steps()},
ended AS (
    SELECT request_id, film_id, run_name, requested_at,
           CASE WHEN outcome <> 'fetched' THEN outcome
                WHEN request_id IN (SELECT doc_id FROM faults) THEN 'invalid'
                ELSE 'loaded' END AS ending
    FROM ledger
)
"""

LOADED_RECORDS = f"""
WITH RECURSIVE {LOAD_STEPS}
SELECT fetch_id AS request_id, * EXCLUDE (fetch_id, fetched_at) FROM records
"""

INGESTED_CATALOG = (
    f"WITH RECURSIVE {LOAD_STEPS}, {CURATION_STEPS} SELECT * FROM curated"
)

OUTCOMES_PER_RUN = f"""
WITH RECURSIVE {LOAD_STEPS}
SELECT run_name, count(*) AS requested, count(DISTINCT film_id) AS distinct_films,
       count(*) FILTER (ending = 'gave_up') AS gave_up_count,
       count(*) FILTER (ending = 'empty') AS empty_count,
       count(*) FILTER (ending = 'no_credits') AS no_credits_count,
       count(*) FILTER (ending = 'invalid') AS invalid_count,
       count(*) FILTER (ending = 'loaded') AS loaded_count
FROM ended GROUP BY run_name
"""

NEVER_LOADED_FILMS = f"""
WITH RECURSIVE {LOAD_STEPS},
unknown_films AS (
    SELECT r.film_id FROM film_requests r JOIN api_responses USING (request_id)
    WHERE endpoint = 'movie' GROUP BY r.film_id HAVING count(*) = count(*) FILTER (http_status = 404)
)
SELECT film_id, count(*) AS request_count, max(requested_at) AS last_requested_at,
       last(ending ORDER BY requested_at, request_id) AS last_outcome,
       film_id IN (SELECT film_id FROM unknown_films) AS not_found
FROM ended GROUP BY film_id HAVING NOT bool_or(ending = 'loaded')
"""
