"""DuckDB SQL reference queries for ``careers``."""

SEQUEL_STATS = """
SELECT id, belongs_to_collection, (row_number() OVER series)::INT AS installment,
       (release_date - lag(release_date) OVER series)::INT AS days_since_previous,
       CASE WHEN lag(revenue_musd) OVER series > 0 THEN revenue_musd / lag(revenue_musd) OVER series END
           AS revenue_ratio,
       sum(revenue_musd) OVER series AS running_revenue
FROM film_catalog WHERE belongs_to_collection IS NOT NULL AND release_date IS NOT NULL
WINDOW series AS (PARTITION BY belongs_to_collection ORDER BY release_date, id)
"""

TRACK_RECORDS = """
SELECT id, director, release_date, count(*) OVER earlier AS prior_count,
       avg(revenue_musd) OVER earlier AS prior_mean_revenue, max(revenue_musd) OVER earlier AS prior_best_revenue,
       avg(vote_average) OVER earlier AS prior_mean_rating
FROM film_catalog WHERE director IS NOT NULL AND release_date IS NOT NULL
WINDOW earlier AS (
    PARTITION BY director ORDER BY release_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
)
"""
