"""DuckDB SQL equivalent of the only exact query in ``sketches``."""

from titlekit.functions.names_sql import FILM_ACTORS

FREQUENT_ACTORS = f"""
SELECT actor, count(*) AS movie_estimate FROM {FILM_ACTORS}
GROUP BY actor HAVING count(*) * 200 >= (SELECT count(*) FROM film_catalog)
"""
