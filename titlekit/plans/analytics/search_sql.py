"""DuckDB SQL equivalents of the queries in ``search``."""

from titlekit.functions.names_sql import distinct_names

GENRES_AND_ACTOR_MATCHES = """
SELECT *, string_split(genres, '|') AS genres_array, string_split(cast_names, '|') AS cast_array
FROM film_catalog
WHERE list_has_all(genres_array, ['Science Fiction', 'Action']) AND list_contains(cast_array, 'Dorvan Quellmarsh')
ORDER BY vote_average DESC NULLS LAST, id
"""

DIRECTOR_AND_ACTOR_MATCHES = """
SELECT id, title, director, cast_names, runtime, vote_average
FROM film_catalog
WHERE director = 'Ombrecht Vallisk' AND list_contains(string_split(cast_names, '|'), 'Ysolene Tharwick')
ORDER BY runtime ASC NULLS FIRST, id
"""

SAVED_SEARCH_RESULTS = f"""
WITH films AS (
    SELECT id, title, vote_average, director, coalesce({distinct_names("genres")}, []) AS genre_list,
           {distinct_names("cast_names")} AS actors
    FROM film_catalog
)
SELECT search_id,
       row_number() OVER (PARTITION BY search_id ORDER BY vote_average DESC NULLS LAST, id)::INT AS position,
       id, title, vote_average, count(*) OVER (PARTITION BY search_id) AS match_count
FROM saved_searches s JOIN films f
  ON list_has_all(f.genre_list, coalesce(list_distinct(s.genres), []))
 AND (s.actor IS NULL OR list_contains(f.actors, s.actor))
 AND (s.director IS NULL OR s.director = f.director)
QUALIFY position <= 10
"""
