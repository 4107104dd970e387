"""Film search by genre, actor and director, using exact matches on full names."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, desc, expr, lit

from titlekit.functions.names import distinct_names, contains_name, split_names
from titlekit.operators.ranking import top_n_per_large_group, sort_few
from titlekit.operators.skew import lookup_join
from titlekit.settings import TOP_N
from titlekit.sources.scratch import stage_table
from titlekit.sources.tables import film_catalog, read_table

# Default criteria for the two standard searches.
FEATURED_GENRES = ("Science Fiction", "Action")
FEATURED_ACTOR = "Dorvan Quellmarsh"
FEATURED_DIRECTOR = "Ombrecht Vallisk"
FEATURED_COLLABORATOR = "Ysolene Tharwick"


def find_films(
    catalog: DataFrame,
    *,
    genres: Sequence[str] = (),
    actors: Sequence[str] = (),
    director: str | None = None,
) -> DataFrame:
    """Return films matching all given genres, all given actors and, if specified, the director."""
    conditions = [contains_name("genres", genre) for genre in genres]
    conditions += [contains_name("cast_names", actor) for actor in actors]
    if director is not None:
        conditions.append(col("director") == director)
    return catalog.filter(reduce(and_, conditions, lit(True)))


def find_by_genres_and_actor(
    catalog: DataFrame,
    genres: Sequence[str] = FEATURED_GENRES,
    actor: str = FEATURED_ACTOR,
) -> DataFrame:
    """Return matching films by rating descending, with all their columns plus genre and cast arrays."""
    return (
        find_films(catalog, genres=genres, actors=[actor])
        .withColumns(
            {
                "genres_array": split_names("genres"),
                "cast_array": split_names("cast_names"),
            }
        )
        .transform(sort_few, desc("vote_average"), "id")
    )


def find_by_director_and_actor(
    catalog: DataFrame, director: str, actor: str
) -> DataFrame:
    """Return films with the given director and actor, sorted by runtime ascending with nulls first."""
    return (
        find_films(catalog, actors=[actor], director=director)
        .select("id", "title", "director", "cast_names", "runtime", "vote_average")
        .transform(sort_few, "runtime", "id")
    )


def match_searches(catalog: DataFrame, searches: DataFrame) -> DataFrame:
    """Return one row per saved search and film that satisfies all of its predicates.

    Each search is keyed by its most selective predicate, and each film by all of its searchable terms. This
    allows an equi-join instead of a cross join of films and searches.
    """
    return (
        lookup_join(
            _index_film_terms(catalog),
            stage_table(_index_searches(searches)),
            ["kind", "term"],
            "id",
        )
        .filter(
            "kind != 'director' OR wanted_actor IS NULL OR array_contains(actors, wanted_actor)"
        )
        .filter(
            "size(wanted_genres) = 0 OR size(array_except(wanted_genres, genres)) = 0"
        )
        .select("search_id", "id", "title", "vote_average")
    )


def _index_searches(searches: DataFrame) -> DataFrame:
    """Assign each search one (``kind``, ``term``) join key, keeping its other criteria for post-join filtering."""
    return searches.withColumn(
        "genres", expr("coalesce(array_compact(genres), array())")
    ).selectExpr(
        "search_id",
        """CASE WHEN director IS NOT NULL THEN 'director'
                    WHEN actor IS NOT NULL THEN 'actor'
                    WHEN size(genres) > 0 THEN 'genre'
                    ELSE 'any' END AS kind""",
        "coalesce(director, actor, get(genres, 0), '') AS term",
        "actor AS wanted_actor",
        "if(kind = 'genre', array_remove(genres, term), genres) AS wanted_genres",
    )


def _index_film_terms(catalog: DataFrame) -> DataFrame:
    """Build an inverted index of films keyed by the 'any' wildcard, director, genre and actor.

    Only director rows include the cast, since only director-keyed searches need a post-join actor filter.
    """
    films = catalog.withColumns(
        {
            "genres": coalesce(distinct_names("genres"), array()),
            "actors": coalesce(distinct_names("cast_names"), array()),
        }
    )
    terms = films.selectExpr(
        "*", "posexplode(concat(array('', director), genres, actors)) AS (place, term)"
    )
    return terms.selectExpr(
        """CASE WHEN place = 0 THEN 'any'
                WHEN place = 1 THEN 'director'
                WHEN place < 2 + size(genres) THEN 'genre'
                ELSE 'actor' END AS kind""",
        "term",
        "id",
        "title",
        "vote_average",
        "genres",
        "if(kind = 'director', actors, NULL) AS actors",
    )


def get_top_search_results(
    catalog: DataFrame, searches: DataFrame, size: int = TOP_N
) -> DataFrame:
    """Return the top-rated matches per search, with their ``position`` and the search's total match count."""
    top_matches = top_n_per_large_group(
        match_searches(catalog, searches), "search_id", "vote_average", size
    )
    return top_matches.selectExpr(
        "search_id",
        "position",
        "id",
        "title",
        "vote_average",
        "group_size AS match_count",
    )


def search_genres_actor(
    spark: SparkSession,
    data_dir: str,
    genres: Sequence[str] = FEATURED_GENRES,
    actor: str = FEATURED_ACTOR,
) -> DataFrame:
    """Return all films in ``film_catalog`` with the given genres and actor, highest rated first."""
    return find_by_genres_and_actor(film_catalog(spark, data_dir), genres, actor)


def search_director_actor(
    spark: SparkSession,
    data_dir: str,
    director: str = FEATURED_DIRECTOR,
    actor: str = FEATURED_COLLABORATOR,
) -> DataFrame:
    """Return all films in ``film_catalog`` with the given director and actor, shortest first."""
    return find_by_director_and_actor(film_catalog(spark, data_dir), director, actor)


def saved_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all searches in ``saved_searches`` as one batch and return their top results."""
    return get_top_search_results(
        film_catalog(spark, data_dir), read_table(spark, data_dir, "saved_searches")
    )
