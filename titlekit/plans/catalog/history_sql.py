"""DuckDB SQL equivalents of the queries in ``history``."""

FILM_VERSIONS = """
WITH fetches AS (
    SELECT DISTINCT id, fetched_at, fetch_id, title, status, budget, revenue,
           {'t': title, 's': status, 'b': budget, 'r': revenue} AS state
    FROM raw_films WHERE id IS NOT NULL
),
flagged AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY fetched_at, fetch_id) AS is_new
    FROM fetches
),
numbered AS (
    SELECT *, sum(is_new::INT) OVER (PARTITION BY id ORDER BY fetched_at, fetch_id)::INT AS version_no
    FROM flagged
)
SELECT id, version_no, title, status, budget, revenue, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY id ORDER BY version_no) AS valid_to, count(*) AS fetch_count
FROM numbered GROUP BY id, version_no, title, status, budget, revenue
"""

DAILY_POPULARITY_GAINS = """
WITH daily AS (
    SELECT id, fetched_at::DATE AS fetch_date, popularity::DOUBLE AS popularity
    FROM raw_films WHERE id IS NOT NULL AND popularity IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, fetch_date ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
gains AS (
    SELECT today.*, earlier.fetch_date AS previous_date, today.popularity - earlier.popularity AS gain
    FROM daily today ASOF JOIN daily earlier ON today.id = earlier.id AND today.fetch_date > earlier.fetch_date
)
SELECT fetch_date, row_number() OVER (PARTITION BY fetch_date ORDER BY gain DESC, id)::INT AS position,
       id, popularity, previous_date, gain
FROM gains WHERE gain > 0 QUALIFY position <= 10
"""
