"""DuckDB SQL batch equivalents of the streaming jobs in ``fetches``."""

_CALLS = "(SELECT DISTINCT request_id, endpoint, attempt, http_status, received_at FROM api_responses)"

FETCH_QUEUE = (
    "SELECT DISTINCT film_id, requested_at::DATE AS request_date FROM film_requests"
)

HEALTH_WINDOWS = f"""
SELECT time_bucket(INTERVAL 5 MINUTES, received_at) AS window_start, endpoint, count(*) AS calls,
       count(*) FILTER (http_status < 400) AS ok_count,
       count(*) FILTER (http_status = 429) AS throttled_count,
       count(*) FILTER (http_status = 404) AS not_found_count,
       count(*) FILTER (http_status >= 400 AND http_status NOT IN (404, 429)) AS error_count,
       count(*) FILTER (http_status IS NULL) AS timeout_count
FROM {_CALLS} GROUP BY 1, 2
"""

REQUEST_LATENCIES = """
SELECT r.request_id, r.film_id, min(received_at) AS answered_at,
       (epoch_us(answered_at) - epoch_us(requested_at)) // 1000 AS latency_ms
FROM film_requests r LEFT JOIN api_responses a
  ON a.request_id = r.request_id AND endpoint = 'movie' AND http_status = 200
 AND received_at BETWEEN requested_at AND requested_at + INTERVAL 15 SECONDS
GROUP BY r.request_id, r.film_id, requested_at
"""

THROTTLE_EPISODES = f"""
WITH gaps AS (
    SELECT *, received_at - lag(received_at) OVER (PARTITION BY endpoint ORDER BY received_at) AS gap
    FROM {_CALLS} WHERE http_status = 429
),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 60 SECONDS) OVER (PARTITION BY endpoint ORDER BY received_at) AS episode
    FROM gaps
)
SELECT endpoint, min(received_at) AS started_at, max(received_at) AS ended_at, count(*) AS throttled_calls,
       count(DISTINCT request_id) AS request_count
FROM numbered GROUP BY endpoint, episode
"""
