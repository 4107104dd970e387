"""DuckDB SQL equivalents of the queries in ``fetch``."""

# CTEs that build ``ledger``: each request with its outcome and the first successful response per endpoint.
LEDGER_STEPS = """
answers AS (
    SELECT request_id, endpoint, attempt, try_cast(body AS JSON) AS answer,
           json_type(answer) = 'OBJECT' AND len(json_keys(answer)) > 0 AS has_keys
    FROM api_responses WHERE attempt BETWEEN 0 AND 4 AND http_status < 400 AND json_valid(body)
    QUALIFY row_number() OVER (PARTITION BY request_id, endpoint ORDER BY attempt) = 1
),
ledger AS (
    SELECT r.*, m.attempt AS movie_attempt, c.attempt AS credits_attempt, m.answer AS movie, c.answer AS credits,
           coalesce(m.has_keys AND json_type(m.answer, '$.credits') IS DISTINCT FROM 'OBJECT', false)
               AS needs_credits,
           CASE WHEN m.attempt IS NULL THEN 'gave_up'
                WHEN NOT m.has_keys THEN 'empty'
                WHEN needs_credits AND c.has_keys IS NOT TRUE THEN 'no_credits'
                ELSE 'fetched' END AS outcome
    FROM film_requests r
    LEFT JOIN answers m ON m.request_id = r.request_id AND m.endpoint = 'movie'
    LEFT JOIN answers c ON c.request_id = r.request_id AND c.endpoint = 'credits'
)
"""

REQUEST_OUTCOMES = f"""
WITH {LEDGER_STEPS}
SELECT request_id, film_id, outcome, coalesce(movie_attempt + 1, 5) AS movie_tries,
       CASE WHEN needs_credits THEN coalesce(credits_attempt + 1, 5) ELSE 0 END AS credits_tries
FROM ledger
"""

FAILED_ATTEMPTS = f"""
WITH {LEDGER_STEPS},
failures AS (
    SELECT request_id, 'movie' AS endpoint, unnest(range(coalesce(movie_attempt, 5)))::INT AS attempt FROM ledger
    UNION ALL
    SELECT request_id, 'credits', unnest(range(coalesce(credits_attempt, 5)))::INT FROM ledger WHERE needs_credits
)
SELECT DISTINCT request_id, endpoint, attempt,
       CASE WHEN http_status IS NULL THEN 'no_reply'
            WHEN http_status = 429 THEN 'throttled'
            WHEN http_status >= 400 THEN 'http_error'
            ELSE 'bad_body' END AS cause,
       CASE WHEN http_status = 429 AND regexp_full_match(retry_after, ' *[0-9]{{1,9}} *')
            THEN trim(retry_after)::BIGINT ELSE pow(2, attempt)::BIGINT END AS wait_seconds
FROM failures LEFT JOIN api_responses USING (request_id, endpoint, attempt)
"""

BACKOFF_PER_RUN = f"""
SELECT run_name, cause, count(*) AS failed_tries, sum(tries.wait_seconds)::BIGINT AS wait_seconds,
       coalesce(sum(tries.wait_seconds) FILTER (outcome <> 'fetched'), 0)::BIGINT AS futile_wait_seconds
FROM ({FAILED_ATTEMPTS}) tries JOIN ({REQUEST_OUTCOMES}) USING (request_id) JOIN film_requests USING (request_id)
GROUP BY run_name, cause
"""

PEAK_CALL_RATES = """
WITH calls AS (SELECT DISTINCT request_id, endpoint, attempt, received_at FROM api_responses),
loads AS (
    SELECT received_at,
           count(*) OVER (ORDER BY epoch_us(received_at) RANGE BETWEEN 999999 PRECEDING AND CURRENT ROW) AS in_second
    FROM calls
)
SELECT date_trunc('minute', received_at) AS minute_start, count(*) AS calls, max(in_second) AS peak_load,
       count(*) FILTER (in_second > 40) AS calls_over_limit
FROM loads GROUP BY 1
"""
