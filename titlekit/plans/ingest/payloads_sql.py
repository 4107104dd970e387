"""DuckDB SQL equivalents of ``payloads``, which recursively validate each document against a schema table."""

from titlekit.plans.catalog.curate_sql import CURATION_STEPS

# Field names, data types and nullability for each object type. A '[]' suffix denotes an array.
_MODEL = """
model AS (
    SELECT owner, unnest(string_split(keys, ' ')) AS key, kind, nullable
    FROM (VALUES
        ('film', 'id', 'int', false),
        ('film', 'title', 'str', false),
        ('film', 'adult video', 'bool', true),
        ('film', 'runtime vote_count budget revenue', 'int', true),
        ('film', 'popularity vote_average', 'float', true),
        ('film', 'backdrop_path homepage imdb_id original_language original_title', 'str', true),
        ('film', 'overview tagline status release_date poster_path', 'str', true),
        ('film', 'origin_country', 'str[]', true),
        ('film', 'genres', 'genre[]', true),
        ('film', 'production_companies', 'company[]', true),
        ('film', 'production_countries', 'country[]', true),
        ('film', 'spoken_languages', 'language[]', true),
        ('film', 'belongs_to_collection', 'collection', true),
        ('film', 'credits', 'credits', true),
        ('genre', 'id', 'int', false),
        ('genre', 'name', 'str', false),
        ('company', 'id', 'int', false),
        ('company', 'name', 'str', false),
        ('company', 'logo_path origin_country', 'str', true),
        ('country', 'iso_3166_1 name', 'str', false),
        ('language', 'english_name iso_639_1 name', 'str', false),
        ('collection', 'id', 'int', false),
        ('collection', 'name', 'str', false),
        ('collection', 'poster_path backdrop_path', 'str', true),
        ('credits', 'cast', 'actor[]', false),
        ('credits', 'crew', 'worker[]', false),
        ('actor', 'id', 'int', false),
        ('actor', 'name', 'str', false),
        ('actor', 'character profile_path', 'str', true),
        ('actor', 'gender order', 'int', true),
        ('actor', 'popularity', 'float', true),
        ('worker', 'id', 'int', false),
        ('worker', 'name', 'str', false),
        ('worker', 'job department profile_path', 'str', true),
        ('worker', 'gender', 'int', true),
        ('worker', 'popularity', 'float', true)
    ) declared(owner, keys, kind, nullable)
)
"""


def _integer_sql(json_expr: str, key: str) -> str:
    return f"replace(replace({json_expr} ->> '{key}', 'true', '1'), 'false', '0')::DECIMAL(38, 0)::BIGINT"


def _float_sql(json_expr: str, key: str) -> str:
    return f"replace(replace({json_expr} ->> '{key}', 'true', '1'), 'false', '0')::DOUBLE::FLOAT"


def _struct_sql(json_expr: str, keys: str) -> str:
    fields = [
        f"'{key}': "
        + (
            _integer_sql(json_expr, key)
            if key == "id"
            else f"({json_expr} ->> '{key}')"
        )
        for key in keys.split()
    ]
    return (
        f"CASE WHEN json_type({json_expr}) = 'OBJECT' THEN {{{', '.join(fields)}}} END"
    )


def _list_sql(path: str, keys: str) -> str:
    entries = f"list_transform(json_extract(doc, '$.{path}[*]'), lambda entry: {_struct_sql('entry', keys)})"
    return f"CASE WHEN json_type(doc, '$.{path}') = 'ARRAY' THEN {entries} END"


# CTEs that derive ``nodes`` and ``faults`` from ``bodies(doc_id, fetched_at, doc)``, where ``doc`` is JSON or null.
_VALIDATION_ERROR_STEPS = rf"""
{_MODEL},
nodes(doc_id, path, kind, nullable, value) AS (
    SELECT doc_id, NULL::TEXT, 'film', false, doc FROM bodies WHERE json_type(doc) = 'OBJECT'
    UNION ALL (
        SELECT doc_id, concat_ws('.', path, key), model.kind, model.nullable, json_extract(value, '$.' || key)
        FROM nodes JOIN model ON model.owner = nodes.kind
        WHERE json_type(value) = 'OBJECT'
        UNION ALL
        SELECT doc_id, path || '.' || unnest(range(json_array_length(value)::BIGINT)), rtrim(kind, '[]'), false,
               unnest(json_extract(value, '$[*]'))
        FROM nodes WHERE kind LIKE '%[]' AND json_type(value) = 'ARRAY'
    )
),
judged AS (
    SELECT doc_id, path, nullable, json_type(value) AS found, (value ->> '$') AS text,
           regexp_full_match(text, '[\s\d.eE+-]+') AND isfinite(try_cast(text AS DOUBLE)) AS is_number,
           CASE WHEN found IS NULL THEN 'missing'
                WHEN found = 'NULL' THEN CASE WHEN NOT nullable THEN 'null' END
                WHEN (CASE kind
                    WHEN 'str' THEN found = 'VARCHAR'
                    WHEN 'bool' THEN regexp_full_match(lower(text), 'true|false|t|f|yes|no|y|n|on|off|0|1')
                        OR (found = 'DOUBLE' AND try_cast(text AS DOUBLE) IN (0, 1))
                    WHEN 'float' THEN found = 'BOOLEAN' OR is_number
                    WHEN 'int' THEN found = 'BOOLEAN'
                        OR (is_number AND try_cast(text AS DOUBLE) % 1 = 0 AND try_cast(text AS BIGINT) IS NOT NULL)
                    ELSE found = CASE WHEN kind LIKE '%[]' THEN 'ARRAY' ELSE 'OBJECT' END
                END) IS NOT TRUE THEN 'wrong_type' END AS problem
    FROM nodes
),
faults AS (
    SELECT doc_id, path, problem, nullable FROM judged WHERE problem IS NOT NULL
    UNION ALL
    SELECT doc_id, '$', 'malformed', false FROM bodies WHERE json_type(doc) IS DISTINCT FROM 'OBJECT'
)
"""

_RECORD_STEP = f"""
records AS (
    SELECT doc_id AS fetch_id, fetched_at,
           {_integer_sql("doc", "id")} AS id,
           {_integer_sql("doc", "revenue")} AS revenue,
           {_integer_sql("doc", "budget")} AS budget,
           {_float_sql("doc", "popularity")} AS popularity,
           {_integer_sql("doc", "runtime")} AS runtime,
           doc ->> 'title' AS title,
           {_integer_sql("doc", "vote_count")} AS vote_count,
           doc ->> 'release_date' AS release_date,
           {_float_sql("doc", "vote_average")} AS vote_average,
           doc ->> 'tagline' AS tagline,
           doc ->> 'overview' AS overview,
           doc ->> 'poster_path' AS poster_path,
           doc ->> 'original_language' AS original_language,
           doc ->> 'status' AS status,
           {_list_sql("production_companies", "id name origin_country")} AS production_companies,
           {_list_sql("production_countries", "iso_3166_1 name")} AS production_countries,
           {_list_sql("spoken_languages", "english_name iso_639_1 name")} AS spoken_languages,
           {_struct_sql("json_extract(doc, '$.belongs_to_collection')", "id name poster_path backdrop_path")}
               AS belongs_to_collection,
           {_list_sql("genres", "id name")} AS genres,
           CASE WHEN json_type(doc, '$.credits') = 'OBJECT' THEN {{
               'cast': {_list_sql("credits.cast", "id name character")},
               'crew': {_list_sql("credits.crew", "id name job department")}
           }} END AS credits
    FROM valid_bodies
)
"""


def validation_steps(rejects: str = "true") -> str:
    """Build CTEs from ``bodies`` to ``faults`` and the typed ``records`` with no error matching ``rejects``."""
    valid_sql = (
        f"SELECT * FROM bodies ANTI JOIN (FROM faults WHERE {rejects}) USING (doc_id)"
    )
    return f"{_VALIDATION_ERROR_STEPS}, valid_bodies AS MATERIALIZED ({valid_sql}), {_RECORD_STEP}"


PAYLOAD_BODIES = """
bodies AS (SELECT DISTINCT payload_id AS doc_id, fetched_at, try_cast(body AS JSON) AS doc FROM film_payloads)
"""
_PAYLOAD_STEPS = f"{PAYLOAD_BODIES}, {validation_steps()}"

VALIDATION_RESULTS = f"""
WITH RECURSIVE {_PAYLOAD_STEPS}
SELECT payload_id, film_id,
       CASE WHEN payload_id IN (SELECT doc_id FROM faults WHERE problem = 'malformed') THEN 'malformed'
            WHEN payload_id IN (SELECT doc_id FROM faults) THEN 'invalid'
            ELSE 'valid' END AS verdict
FROM film_payloads
"""

VALIDATION_ERRORS = f"WITH RECURSIVE {_PAYLOAD_STEPS} SELECT doc_id AS payload_id, path, problem FROM faults"

TYPED_RECORDS = f"""
WITH RECURSIVE {_PAYLOAD_STEPS}
SELECT payload_id, records.* EXCLUDE (fetch_id) FROM film_payloads JOIN records ON payload_id = fetch_id
"""

UNDECLARED_KEYS = rf"""
WITH RECURSIVE {_PAYLOAD_STEPS},
sent AS (
    SELECT doc_id, regexp_replace(path, '\.\d+', '', 'g') AS parent, kind AS owner, unnest(json_keys(value)) AS key
    FROM nodes WHERE kind IN (SELECT owner FROM model) AND json_type(value) = 'OBJECT'
)
SELECT concat_ws('.', parent, key) AS path, count(DISTINCT doc_id) AS payload_count,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM sent ANTI JOIN model USING (owner, key) JOIN bodies USING (doc_id)
GROUP BY 1
"""

RULE_VIOLATIONS = rf"""
WITH RECURSIVE {_PAYLOAD_STEPS},
broken AS (SELECT DISTINCT doc_id, regexp_replace(path, '\.\d+', '', 'g') AS path, problem FROM faults)
SELECT path, problem, count(*) AS payload_count, count(*) FILTER (rules = 1) AS sole_cause_count,
       max(fetched_at) AS last_seen, dense_rank() OVER (ORDER BY count(*) DESC)::INT AS rank
FROM (SELECT *, count(*) OVER (PARTITION BY doc_id) AS rules FROM broken) JOIN bodies USING (doc_id)
GROUP BY path, problem ORDER BY rank, path, problem
"""

STALE_FILMS = f"""
SELECT film_id, fetched_at, payload_id, verdict,
       max(fetched_at) FILTER (verdict = 'valid') OVER (PARTITION BY film_id) AS last_valid_at
FROM ({VALIDATION_RESULTS}) JOIN (SELECT DISTINCT payload_id, fetched_at FROM film_payloads) USING (payload_id)
QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY fetched_at DESC, payload_id DESC) = 1 AND verdict <> 'valid'
"""

REDIRECTS = f"""
WITH RECURSIVE {_PAYLOAD_STEPS}
SELECT film_id, records.id AS document_id, records.fetched_at
FROM film_payloads JOIN records ON payload_id = fetch_id
QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY records.fetched_at DESC, payload_id DESC) = 1
    AND records.id <> film_id
"""

REBUILT_CATALOG = (
    f"WITH RECURSIVE {_PAYLOAD_STEPS}, {CURATION_STEPS} SELECT * FROM curated"
)

REBUILT_TOP_REVENUE = f"""
SELECT id, title, genres, revenue_musd, dense_rank() OVER (ORDER BY revenue_musd DESC NULLS LAST)::INT AS rank
FROM ({REBUILT_CATALOG}) ORDER BY revenue_musd DESC NULLS LAST, id LIMIT 10
"""
