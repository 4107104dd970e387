"""Content-based film recommendations using cast, director, genre and overview similarity.

Each shared feature is weighted by its rarity in the catalogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, concat, lit, transform, when

from titlekit.functions.names import distinct_names
from titlekit.functions.text import distinct_words
from titlekit.operators.neighbours import find_nearest_neighbours
from titlekit.settings import TOP_N
from titlekit.sources.tables import film_catalog


def extract_film_traits(catalog: DataFrame) -> DataFrame:
    """Return each film's popularity and a ``traits`` array of its actors, director, genres and overview words."""

    def add_prefix(prefix: str, values: Column) -> Column:
        return transform(
            coalesce(values, array()), lambda value: concat(lit(f"{prefix} "), value)
        )

    traits = concat(
        add_prefix("actor", distinct_names("cast_names")),
        add_prefix("director", when(col("director") != "", array("director"))),
        add_prefix("genre", distinct_names("genres")),
        add_prefix("word", distinct_words("overview")),
    )
    return catalog.select("id", "popularity", traits.alias("traits"))


def recommend(catalog: DataFrame, size: int = TOP_N) -> DataFrame:
    """Return the top ``size`` recommendations per film, ranked by similarity with ties broken by higher popularity."""
    neighbours = find_nearest_neighbours(
        extract_film_traits(catalog), "popularity", size
    )
    return neighbours.withColumnRenamed("neighbour_id", "recommended_id")


def similar_film_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten recommendations for each film in ``film_catalog``."""
    return recommend(film_catalog(spark, data_dir))
