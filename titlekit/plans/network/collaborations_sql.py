"""Brute-force DuckDB SQL equivalents of ``collaborations``."""

from titlekit.functions.names_sql import FILM_ACTORS

RECURRING_COLLABORATIONS = f"""
SELECT director, actor, count(*) AS movie_count, sum(revenue_musd) AS total_revenue,
       avg(vote_average) AS mean_rating, avg(runtime) AS mean_runtime
FROM {FILM_ACTORS} WHERE director <> '' AND director <> actor
GROUP BY director, actor HAVING count(*) >= 2
"""

RECURRING_COSTARS = f"""
SELECT a.actor AS actor_a, b.actor AS actor_b, count(*) AS movie_count, sum(a.revenue_musd) AS total_revenue
FROM {FILM_ACTORS} a JOIN {FILM_ACTORS} b ON a.id = b.id AND a.actor < b.actor
GROUP BY a.actor, b.actor HAVING count(*) >= 2
"""

SIMILAR_CASTS = f"""
WITH roles AS (
    SELECT id, actor, belongs_to_collection, count(*) OVER (PARTITION BY id) AS actors
    FROM {FILM_ACTORS} QUALIFY actors >= 5
)
SELECT a.id AS id_a, b.id AS id_b, count(*)::INT AS shared_actors,
       count(*) / (max(a.actors + b.actors) - count(*)) AS similarity,
       coalesce(bool_and(a.belongs_to_collection = b.belongs_to_collection), false) AS same_collection
FROM roles a JOIN roles b ON a.actor = b.actor AND a.id < b.id
GROUP BY a.id, b.id HAVING 5 * count(*) >= 3 * (max(a.actors + b.actors) - count(*))
"""
