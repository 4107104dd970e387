"""DuckDB SQL equivalent of the query in ``year_folders``."""

YEAR_SUMMARIES = """
SELECT year(release_date)::INT AS release_year, count(*) AS movie_count, min(id) AS min_id, max(id) AS max_id,
       sum(revenue_musd) AS total_revenue
FROM film_catalog GROUP BY ALL
"""
