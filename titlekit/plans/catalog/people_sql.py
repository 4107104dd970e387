"""DuckDB SQL equivalents of the queries in ``people``."""

from titlekit.plans.catalog.curate_sql import LATEST_RECORDS

CURRENT_CREDITS = f"""
WITH latest AS ({LATEST_RECORDS})
SELECT id, 'cast' AS kind, (place - 1)::INT AS position, entry.id AS person_id, entry.name AS name,
       entry['character'] AS credited_as, NULL::TEXT AS department
FROM (SELECT id, unnest(credits['cast']) AS entry, generate_subscripts(credits['cast'], 1) AS place FROM latest)
WHERE entry IS NOT NULL
UNION ALL
SELECT id, 'crew', (place - 1)::INT, entry.id, entry.name, entry.job, entry.department
FROM (SELECT id, unnest(credits.crew) AS entry, generate_subscripts(credits.crew, 1) AS place FROM latest)
WHERE entry IS NOT NULL
"""

PEOPLE = f"""
WITH entries AS (FROM ({CURRENT_CREDITS}) WHERE person_id IS NOT NULL),
usual_names AS (
    SELECT person_id, name FROM entries WHERE name <> '' GROUP BY person_id, name
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY count(*) DESC, name) = 1
),
films AS (
    SELECT person_id,
           count(DISTINCT id) FILTER (kind = 'cast') AS cast_films,
           count(DISTINCT id) FILTER (kind = 'crew') AS crew_films,
           count(DISTINCT id) FILTER (kind = 'crew' AND credited_as = 'Director') AS directed_films
    FROM entries GROUP BY person_id
)
SELECT person_id, name, cast_films, crew_films, directed_films,
       greatest(count(name) OVER (PARTITION BY name) - 1, 0) AS namesakes
FROM films LEFT JOIN usual_names USING (person_id)
"""

CREDITED_DIRECTOR_TOTALS = f"""
WITH directed AS (
    SELECT id, person_id, min(name) AS name, count(*) OVER (PARTITION BY id) AS directors
    FROM ({CURRENT_CREDITS})
    WHERE kind = 'crew' AND credited_as = 'Director' AND person_id IS NOT NULL
    GROUP BY id, person_id
)
SELECT person_id, min(name) AS name, count(*) AS movie_count, count(*) FILTER (directors > 1) AS shared_count,
       sum(nullif(revenue, 0)::DOUBLE / 1000000) AS total_revenue,
       avg(vote_average) FILTER (vote_count <> 0) AS mean_rating
FROM directed JOIN ({LATEST_RECORDS}) USING (id)
WHERE status = 'Released'
GROUP BY person_id
"""
