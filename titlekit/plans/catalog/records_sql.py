"""DuckDB SQL equivalents of the queries in ``records``."""


def _join_names_sql(array_expr: str) -> str:
    names = f"list_filter(list_transform({array_expr}, lambda e: e.name), lambda n: n IS NOT NULL)"
    return f"CASE WHEN {array_expr} IS NOT NULL THEN coalesce(list_aggregate({names}, 'string_agg', '|'), '') END"


def _null_if_placeholder(column: str) -> str:
    placeholders = (
        "'', 'No Data', 'N/A', 'n/a', 'NA', 'None', 'null', 'NULL', 'Unknown'"
    )
    return f"CASE WHEN {column} NOT IN ({placeholders}) THEN {column} END"


_DATE = """CASE WHEN regexp_full_match(r.release_date, ' *[0-9]{4}(-[0-9]{2}){0,2} *')
                 AND trim(r.release_date) NOT LIKE '0000%'
                THEN try_cast(left(trim(r.release_date) || '-01-01', 10) AS DATE) END"""

# CTE that builds ``cleaned`` from a ``records`` table with the ``raw_films`` schema.
CLEANING_STEP = f"""
cleaned AS (
    SELECT fetch_id, fetched_at, status, r.credits IS NOT NULL AS has_credits,
           id, title, original_language, production_countries, vote_count, poster_path,
           {_null_if_placeholder("r.tagline")} AS tagline,
           {_null_if_placeholder("r.overview")} AS overview,
           {_DATE} AS release_date,
           {_join_names_sql("r.genres")} AS genres,
           {_join_names_sql("r.production_companies")} AS production_companies,
           {_join_names_sql("r.spoken_languages")} AS spoken_languages,
           r.belongs_to_collection.name AS belongs_to_collection,
           nullif(budget, 0)::DOUBLE / 1000000 AS budget_musd,
           nullif(revenue, 0)::DOUBLE / 1000000 AS revenue_musd,
           CASE WHEN vote_count <> 0 THEN r.vote_average END AS vote_average,
           r.popularity::DOUBLE AS popularity,
           nullif(r.runtime, 0) AS runtime,
           coalesce({_join_names_sql("r.credits['cast']")}, '') AS cast_names,
           len(r.credits['cast'])::INT AS cast_size,
           len(r.credits.crew)::INT AS crew_size,
           list_filter(r.credits.crew, lambda e: e.job = 'Director')[1].name AS director
    FROM records r
)
"""

_RAW_STEPS = f"records AS (FROM raw_films), {CLEANING_STEP}"

FLATTENED_NAMES = f"""
WITH {_RAW_STEPS}
SELECT fetch_id, id, genres, production_companies, spoken_languages, belongs_to_collection FROM cleaned
"""

CREDIT_SUMMARIES = f"""
WITH {_RAW_STEPS}
SELECT fetch_id, id, cast_names, cast_size, crew_size, director FROM cleaned
"""

CLEANED_VALUES = f"""
WITH {_RAW_STEPS}
SELECT fetch_id, id, budget_musd, revenue_musd, runtime, vote_average, tagline, overview FROM cleaned
"""

CAST_VALUES = f"""
SELECT fetch_id, id, try_cast(id AS INT) AS id_int, budget::DOUBLE AS budget, revenue::DOUBLE AS revenue,
       popularity::DOUBLE AS popularity, {_DATE} AS release_date,
       coalesce(r.release_date, '') <> '' AND {_DATE} IS NULL AS bad_date
FROM raw_films r
"""
