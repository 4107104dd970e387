"""DuckDB SQL equivalents of the queries in ``curate``."""

from titlekit.plans.catalog.records_sql import CLEANING_STEP

CATALOG_COLUMNS = """id, title, tagline, release_date, genres, belongs_to_collection, original_language,
    budget_musd, revenue_musd, production_companies, production_countries, vote_count, vote_average, popularity,
    runtime, overview, spoken_languages, poster_path, cast_names, cast_size, director, crew_size"""

# CTEs that build ``audited`` and ``curated`` from a ``records`` table with the ``raw_films`` schema.
CURATION_STEPS = f"""
{CLEANING_STEP},
counted AS (
    SELECT *,
           list_count([id::TEXT, title, tagline, release_date::TEXT, belongs_to_collection, original_language,
                       production_countries::TEXT, vote_count::TEXT, vote_average::TEXT, popularity::TEXT,
                       runtime::TEXT, overview, spoken_languages, poster_path, cast_names, cast_size::TEXT,
                       director, crew_size::TEXT])
           + 2 * list_count([budget_musd::TEXT, revenue_musd::TEXT, genres, production_companies])
           + has_credits::INT AS filled_count,
           rank() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC) AS recency
    FROM (SELECT DISTINCT * FROM cleaned)
),
audited AS (
    SELECT *, CASE WHEN id IS NULL THEN 'no_id'
                   WHEN recency > 1 THEN 'superseded'
                   WHEN title IS NULL THEN 'no_title'
                   WHEN status IS DISTINCT FROM 'Released' THEN 'not_released'
                   WHEN filled_count < 10 THEN 'too_sparse'
                   ELSE 'kept' END AS fate
    FROM counted
),
curated AS (SELECT {CATALOG_COLUMNS} FROM audited WHERE fate = 'kept')
"""

RAW_CURATION_STEPS = f"records AS (FROM raw_films), {CURATION_STEPS}"

CURATED_CATALOG = f"WITH {RAW_CURATION_STEPS} SELECT * FROM curated"

QUALITY_CHECK_OUTCOMES = f"WITH {RAW_CURATION_STEPS} SELECT fetch_id, id, fate, filled_count::INT AS filled_count FROM audited"

LATEST_RECORDS = """
SELECT * FROM raw_films
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""
