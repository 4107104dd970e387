"""DuckDB SQL equivalent of the query in ``dimensions``."""

from titlekit.plans.catalog.curate_sql import RAW_CURATION_STEPS


def _entries_sql(dimension: str, key: str, entries: str | None = None) -> str:
    entries = entries or dimension
    return f"""SELECT id, '{dimension}' AS dimension, (entry).{key}::TEXT AS member_key, position, (entry).name AS name
        FROM (SELECT id, unnest({entries}) AS entry, generate_subscripts({entries}, 1) - 1 AS position FROM kept)"""


NAMED_LINKS = f"""
WITH {RAW_CURATION_STEPS},
kept AS (SELECT DISTINCT * FROM raw_films WHERE fetch_id IN (SELECT fetch_id FROM audited WHERE fate = 'kept')),
entries AS (
    {_entries_sql("genres", "id")} UNION ALL
    {_entries_sql("production_companies", "id")} UNION ALL
    {_entries_sql("production_countries", "iso_3166_1")} UNION ALL
    {_entries_sql("spoken_languages", "iso_639_1")} UNION ALL
    {_entries_sql("belongs_to_collection", "id", "[belongs_to_collection]")}
),
named AS (
    SELECT dimension, member_key, name FROM entries WHERE name <> '' GROUP BY dimension, member_key, name
    QUALIFY row_number() OVER (PARTITION BY dimension, member_key ORDER BY count(*) DESC, name) = 1
)
SELECT id, dimension, member_key, min(position)::INT AS position, named.name
FROM entries LEFT JOIN named USING (dimension, member_key) WHERE member_key IS NOT NULL GROUP BY ALL
"""
