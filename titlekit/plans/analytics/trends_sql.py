"""DuckDB SQL equivalents of the exact (non-approximate) queries in ``trends``."""

from titlekit.functions.names_sql import FILM_GENRES

SEGMENT_MEANS = """
SELECT CASE WHEN belongs_to_collection IS NULL THEN 'Standalone' ELSE 'Franchise' END AS type,
       avg(revenue_musd) AS revenue, avg(vote_average) AS rating, avg(popularity) AS popularity
FROM film_catalog GROUP BY 1
"""

YEARLY_TREND = """
SELECT year(release_date)::INT AS year, avg(revenue_musd) AS avg_revenue, count(*) AS movie_count
FROM film_catalog GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

GENRE_TRENDS = f"""
WITH films AS (
    SELECT genre, year(release_date)::INT AS year, revenue_musd FROM {FILM_GENRES} WHERE release_date IS NOT NULL
),
yearly AS (SELECT genre, year, count(*) AS movie_count, sum(revenue_musd) AS total_revenue FROM films GROUP BY ALL)
SELECT genre, year, movie_count,
       movie_count / (SELECT count(*) FROM film_catalog WHERE year(release_date) = y.year) AS release_share,
       total_revenue,
       total_revenue / (SELECT b.total_revenue FROM yearly b
                        WHERE b.genre = y.genre AND b.year = y.year - 1 AND b.total_revenue > 0) AS revenue_growth,
       (SELECT avg(revenue_musd) FROM films f
        WHERE f.genre = y.genre AND f.year BETWEEN y.year - 4 AND y.year) AS mean_revenue_5y
FROM yearly y
"""

DASHBOARD_CUBE = """
WITH films AS (
    SELECT *, (year(release_date) // 10 * 10)::INT AS decade,
           (belongs_to_collection IS NOT NULL)::INT AS is_franchise
    FROM film_catalog
)
SELECT grouping(decade, original_language, is_franchise)::INT AS rolled_up, decade, original_language,
       is_franchise, count(*) AS movie_count, sum(budget_musd) AS total_budget, sum(revenue_musd) AS total_revenue,
       avg(vote_average) AS mean_rating, count(DISTINCT director) AS director_count
FROM films GROUP BY CUBE (decade, original_language, is_franchise) HAVING count(*) > 0
"""
