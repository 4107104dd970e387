"""DuckDB SQL equivalents of the queries in ``merge``."""

from titlekit.plans.catalog.curate_sql import CATALOG_COLUMNS, RAW_CURATION_STEPS

_MERGE_STEPS = f"""
{RAW_CURATION_STEPS},
merged AS (
    SELECT * FROM film_catalog ANTI JOIN raw_films USING (id)
    UNION ALL
    SELECT * FROM curated
)
"""

_DIFFERENCES = ", ".join(
    f"CASE WHEN stored.{name} IS DISTINCT FROM merged.{name} THEN '{name}' END"
    for name in CATALOG_COLUMNS.replace(",", " ").split()
)

MERGED_CATALOG = f"WITH {_MERGE_STEPS} SELECT * FROM merged"

CHANGED_FILMS = f"""
WITH {_MERGE_STEPS},
compared AS (
    SELECT coalesce(stored.id, merged.id) AS id,
           CASE WHEN stored.id IS NULL THEN 'inserted'
                WHEN merged.id IS NULL THEN 'removed'
                ELSE 'updated' END AS change_type,
           concat_ws('|', {_DIFFERENCES}) AS differing
    FROM film_catalog stored FULL JOIN merged ON stored.id = merged.id
)
SELECT id, change_type, CASE WHEN change_type = 'updated' THEN differing END AS changed_columns
FROM compared WHERE differing <> ''
"""

MERGED_DIRECTOR_TOTALS = f"""
WITH {_MERGE_STEPS}
SELECT director, count(*) AS movie_count, sum(revenue_musd) AS total_revenue, avg(vote_average) AS mean_rating
FROM merged WHERE director IS NOT NULL GROUP BY director
"""
