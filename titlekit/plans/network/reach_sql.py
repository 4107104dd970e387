"""DuckDB SQL equivalents of ``reach``."""

from titlekit.functions.names_sql import FILM_ACTORS

_ROLES = f"roles AS MATERIALIZED (SELECT id, actor FROM {FILM_ACTORS})"

DEGREES_OF_SEPARATION = f"""
WITH RECURSIVE {_ROLES},
reached(actor, distance) USING KEY (actor) AS (
    SELECT 'Dorvan Quellmarsh', 0
    UNION ALL
    SELECT DISTINCT costar.actor, reached.distance + 1
    FROM reached JOIN roles own USING (actor) JOIN roles costar USING (id)
    WHERE costar.actor NOT IN (SELECT actor FROM recurring.reached)
)
SELECT actor, distance FROM (SELECT DISTINCT actor FROM roles) LEFT JOIN reached USING (actor)
"""

CONNECTED_FILMS = f"""
WITH RECURSIVE {_ROLES},
lowest(id, component_id) USING KEY (id) AS (
    SELECT id, id FROM film_catalog
    UNION ALL
    SELECT roles.id, min(offers.component_id)
    FROM (SELECT actor, min(component_id) AS component_id FROM lowest JOIN roles USING (id) GROUP BY actor) offers
    JOIN roles USING (actor)
    JOIN recurring.lowest known ON known.id = roles.id AND offers.component_id < known.component_id
    GROUP BY roles.id
)
SELECT id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM lowest
"""

PAGERANK_SCORES = f"""
WITH RECURSIVE {_ROLES},
population AS (SELECT count(DISTINCT actor)::DOUBLE AS n FROM roles),
scores(step, actor, movie_count, score) AS (
    SELECT 0, actor, count(*), 1 / (SELECT n FROM population) FROM roles GROUP BY actor
    UNION ALL
    SELECT step + 1, actor, count(*), 0.15 / (SELECT n FROM population) + 0.85 * sum(received / actors)
    FROM (
        SELECT step, id, sum(score / movie_count) AS received, count(*) AS actors
        FROM scores JOIN roles USING (actor) WHERE step < 20 GROUP BY step, id
    ) JOIN roles USING (id)
    GROUP BY step, actor
)
SELECT actor, movie_count, score FROM scores WHERE step = 20
"""
