"""Shortest paths, connected components and PageRank on the co-star graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from titlekit.functions.names import distinct_names
from titlekit.operators import graph
from titlekit.operators.skew import lookup_join
from titlekit.plans.analytics.search import FEATURED_ACTOR
from titlekit.sources.scratch import stage_table
from titlekit.sources.tables import film_catalog

PAGERANK_ITERATIONS = 20
PAGERANK_DAMPING = 0.85


def _get_cast_members(catalog: DataFrame) -> DataFrame:
    return catalog.select("id", distinct_names("cast_names").alias("members"))


def compute_degrees_of_separation(catalog: DataFrame, actor: str) -> DataFrame:
    """Return each actor's shortest-path distance from ``actor`` via shared films, or null if unreachable."""
    return graph.hop_distances(_get_cast_members(catalog), actor).withColumnRenamed(
        "member", "actor"
    )


def find_connected_films(catalog: DataFrame) -> DataFrame:
    """Return the smallest film id and size of each film's connected component, linking films by shared actors."""
    labels = stage_table(graph.find_connected_groups(_get_cast_members(catalog))).rows
    components = stage_table(
        labels.groupBy("label").agg(
            F.min("id").alias("smallest_id"), count("*").alias("films")
        )
    )
    return (
        catalog.select("id")
        .join(lookup_join(labels, components, ["label"], "id"), "id", "left")
        .selectExpr(
            "id",
            "coalesce(smallest_id, id) AS component_id",
            "coalesce(films, 1) AS component_size",
        )
    )


def compute_actor_pagerank(
    catalog: DataFrame,
    steps: int = PAGERANK_ITERATIONS,
    damping: float = PAGERANK_DAMPING,
) -> DataFrame:
    """Return each actor's film count and PageRank in the co-star graph. Scores sum to 1."""
    return graph.compute_pagerank(_get_cast_members(catalog), steps, damping).toDF(
        "actor", "movie_count", "score"
    )


def costar_distance(
    spark: SparkSession, data_dir: str, actor: str = FEATURED_ACTOR
) -> DataFrame:
    """Compute the degrees of separation between ``actor`` and every actor in ``film_catalog``."""
    return compute_degrees_of_separation(film_catalog(spark, data_dir), actor)


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split ``film_catalog`` into connected components to identify isolated films and groups of actors."""
    return find_connected_films(film_catalog(spark, data_dir))


def actor_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank centrality of each actor in ``film_catalog``."""
    return compute_actor_pagerank(film_catalog(spark, data_dir))
