"""Recurring collaborations and films with overlapping casts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from titlekit.functions.metrics import totals
from titlekit.functions.names import distinct_names
from titlekit.operators.overlap import find_recurring_pairs, find_similar_sets
from titlekit.sources.tables import film_catalog

MIN_CAST_SIZE = 5
MIN_CAST_SIMILARITY = 0.6


def find_recurring_collaborations(catalog: DataFrame) -> DataFrame:
    """Aggregate film metrics for director-actor pairs with at least two shared films, excluding self-pairs."""
    return (
        catalog.filter("director != ''")
        .withColumn("actor", explode(distinct_names("cast_names")))
        .filter("actor != director")
        .groupBy("director", "actor")
        .agg(*totals("movie_count", "total_revenue", "mean_rating", "mean_runtime"))
        .filter("movie_count > 1")
    )


def find_recurring_costars(catalog: DataFrame) -> DataFrame:
    """Return actor pairs with at least two shared films and those films' total revenue. Casts are not truncated."""
    casts = catalog.select(
        "id", distinct_names("cast_names").alias("members"), "revenue_musd"
    )
    return find_recurring_pairs(casts, "revenue_musd").toDF(
        "actor_a", "actor_b", "movie_count", "total_revenue"
    )


def find_similar_casts(
    catalog: DataFrame,
    threshold: float = MIN_CAST_SIMILARITY,
    min_cast_size: int = MIN_CAST_SIZE,
) -> DataFrame:
    """Return all film pairs whose casts have a Jaccard similarity of at least ``threshold``."""
    casts = catalog.select(
        "id", distinct_names("cast_names").alias("members"), "belongs_to_collection"
    )
    return find_similar_sets(
        casts.filter(f"size(members) >= {min_cast_size}"), threshold
    ).selectExpr(
        "a.id AS id_a",
        "b.id AS id_b",
        "shared AS shared_actors",
        "similarity",
        "(a.belongs_to_collection = b.belongs_to_collection) IS TRUE AS same_collection",
    )


def director_actor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recurring director-actor collaborations in ``film_catalog``."""
    return find_recurring_collaborations(film_catalog(spark, data_dir))


def costar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recurring co-star pairs in ``film_catalog``."""
    return find_recurring_costars(film_catalog(spark, data_dir))


def similar_cast_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return film pairs in ``film_catalog`` with similar casts, which may indicate sequels missing from a franchise."""
    return find_similar_casts(film_catalog(spark, data_dir))
