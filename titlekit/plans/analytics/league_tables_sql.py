"""DuckDB SQL equivalents of the queries in ``league_tables``."""

from titlekit.functions.names_sql import FILM_ACTORS, distinct_names


def franchise_totals_sql(catalog: str) -> str:
    """Build the SQL for franchise totals over the given catalog relation."""
    return f"""
    SELECT belongs_to_collection, count(*) AS movie_count, sum(budget_musd) AS total_budget,
           avg(budget_musd) AS mean_budget, sum(revenue_musd) AS total_revenue,
           avg(revenue_musd) AS mean_revenue, avg(vote_average) AS mean_rating
    FROM {catalog} WHERE belongs_to_collection IS NOT NULL
    GROUP BY belongs_to_collection ORDER BY total_revenue DESC NULLS LAST, belongs_to_collection
    """


FRANCHISE_TOTALS = franchise_totals_sql("film_catalog")

DIRECTOR_TOTALS = """
SELECT director, count(*) AS movie_count, sum(revenue_musd) AS total_revenue, avg(vote_average) AS mean_rating
FROM film_catalog WHERE director IS NOT NULL
GROUP BY director ORDER BY total_revenue DESC NULLS LAST, director
"""

ACTOR_TOTALS = f"""
SELECT actor, count(*) AS movie_count,
       count(*) FILTER (actor = split_part(ltrim(cast_names, '|'), '|', 1)) AS lead_count,
       sum(revenue_musd) AS total_revenue, avg(vote_average) AS mean_rating,
       min(year(release_date))::INT AS first_year, max(year(release_date))::INT AS last_year
FROM {FILM_ACTORS} GROUP BY actor
"""

COMPANY_TOTALS = f"""
SELECT company, count(*) AS movie_count, sum(revenue_musd) AS total_revenue,
       sum(revenue_musd) FILTER (budget_musd > 0)
           / sum(budget_musd) FILTER (budget_musd > 0 AND revenue_musd IS NOT NULL) AS pooled_roi,
       first(id ORDER BY revenue_musd DESC, id) FILTER (revenue_musd IS NOT NULL) AS top_film_id
FROM (SELECT *, unnest({distinct_names("production_companies")}) AS company FROM film_catalog)
GROUP BY company
"""

COUNTRY_TOTALS = """
WITH coded AS (
    SELECT id, revenue_musd, list_distinct(list_transform(production_countries, lambda c: c.iso_3166_1)) AS codes
    FROM film_catalog
),
shares AS (
    SELECT unnest(codes) AS country_code, len(codes) AS countries, revenue_musd FROM coded
    UNION ALL
    SELECT NULL, 1, revenue_musd FROM coded WHERE coalesce(len(codes), 0) = 0
)
SELECT country_code, count(*) AS movie_count, count(*) FILTER (countries > 1) AS coproduction_count,
       sum(revenue_musd / countries) AS shared_revenue
FROM shares GROUP BY country_code
"""
