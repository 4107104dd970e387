"""DuckDB SQL equivalents of the queries in ``quality``."""

from titlekit.functions.names_sql import FILM_ACTORS
from titlekit.plans.catalog.curate_sql import CATALOG_COLUMNS

COLUMN_PROFILE = "UNION ALL".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
           count(*) FILTER ({name}::TEXT = '{"[]" if name == "production_countries" else ""}') AS empty_count,
           count(DISTINCT {name}) AS distinct_count
    FROM film_catalog
    """ for name in CATALOG_COLUMNS.replace(",", " ").split())

DUPLICATE_LISTINGS = """
WITH titled AS (
    SELECT *, trim(regexp_replace(lower(title), ' +', ' ', 'g'), ' ') AS plain_title FROM film_catalog
)
SELECT id, title, min(id) OVER same_film AS main_id, count(*) OVER same_film AS listing_count
FROM titled
WHERE plain_title <> '' AND release_date IS NOT NULL AND director IS NOT NULL
WINDOW same_film AS (PARTITION BY plain_title, year(release_date), director)
QUALIFY listing_count > 1
"""

NAME_VARIANTS = f"""
WITH spellings AS (
    SELECT role, name, count(*) AS movie_count, regexp_replace(lower(trim(name, ' ')), ' +', ' ', 'g') AS plain_name
    FROM (SELECT 'director' AS role, director AS name FROM film_catalog
          UNION ALL
          SELECT 'actor', actor FROM {FILM_ACTORS})
    GROUP BY role, name
)
SELECT role, name, movie_count,
       first_value(name) OVER (PARTITION BY role, plain_name ORDER BY movie_count DESC, name) AS usual_name,
       count(*) OVER (PARTITION BY role, plain_name) AS spelling_count
FROM spellings WHERE plain_name <> '' QUALIFY spelling_count > 1
"""

SUSPECT_AMOUNTS = """
SELECT id, title, column_name, amount, CASE WHEN amount < 0 THEN 'negative' ELSE 'tiny' END AS problem,
       CASE WHEN budget_musd > 0 THEN revenue_musd / budget_musd END AS roi
FROM (SELECT *, 'budget_musd' AS column_name, budget_musd AS amount FROM film_catalog
      UNION ALL
      SELECT *, 'revenue_musd', revenue_musd FROM film_catalog)
WHERE amount < 0.001
"""
