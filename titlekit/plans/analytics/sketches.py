"""Aggregations based on mergeable sketches, for catalogs where full exact aggregation is too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_set,
    count,
    explode,
    expr,
    floor,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    spark_partition_id,
    try_divide,
)

from titlekit.functions import metrics
from titlekit.functions.metrics import totals
from titlekit.functions.names import distinct_names
from titlekit.operators.skew import coalesce_to_parallelism
from titlekit.sources.tables import film_catalog

QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4_000

# HyperLogLog with 2^14 registers has a standard error of 0.8%.
REGISTER_BITS = 14
_TASKS_PER_MERGE = 256

MIN_FREQUENT_SHARE = 0.005
_NUM_COUNTERS = 1 << 15


def estimate_roi_quantiles(
    catalog: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimate five ROI quantiles per genre in a single pass."""
    approx_quantiles = percentile_approx(
        metrics.roi(), list(QUANTILES.values()), accuracy
    )
    return (
        coalesce_to_parallelism(
            catalog.filter("revenue_musd IS NOT NULL AND budget_musd > 0")
        )
        .withColumn("genre", explode(distinct_names("genres")))
        .groupBy("genre")
        .agg(*totals("movie_count"), approx_quantiles.alias("quantiles"))
        .selectExpr(
            "genre",
            "movie_count",
            *[f"quantiles[{i}] AS {name}" for i, name in enumerate(QUANTILES)],
        )
    )


def estimate_distinct_actors(
    catalog: DataFrame, register_bits: int = REGISTER_BITS
) -> DataFrame:
    """Count films and estimate distinct actors per genre and decade, plus a per-genre rollup with a null decade.

    Each task builds one row per genre, holding a sketch per decade, because Spark falls back to sort-based
    aggregation beyond roughly a hundred groups. Sketches are merged in two stages, first within groups of tasks,
    and the rollup rows are the union of the per-decade sketches.
    """
    films = catalog.filter("release_date IS NOT NULL").withColumn(
        "decade", metrics.decade()
    )
    decades = sorted(films.select(collect_set("decade")).first()[0]) or [0]
    sketch_exprs = [
        f"""struct({decade} AS decade, count_if(decade = {decade} AND coalesce(billing, 0) = 0) AS movie_count,
            hll_sketch_agg(if(decade = {decade}, actor, NULL), {register_bits}) AS sketch)"""
        for decade in decades
    ]
    merge_group = floor(spark_partition_id() / _TASKS_PER_MERGE).alias("share")
    decade_sketches = (
        films.select(
            merge_group,
            "decade",
            distinct_names("cast_names").alias("actors"),
            "genres",
        )
        .withColumn("genre", explode(distinct_names("genres")))
        .selectExpr(
            "share", "genre", "decade", "posexplode_outer(actors) AS (billing, actor)"
        )
        .groupBy("genre", "share")
        .agg(expr(f"array({', '.join(sketch_exprs)}) AS decades"))
        .select("genre", inline("decades"))
        .filter("movie_count > 0")
    )
    return decade_sketches.groupingSets(
        [["genre", "decade"], ["genre"]], "genre", "decade"
    ).agg(
        F.sum("movie_count").alias("movie_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("actor_estimate"),
    )


def find_frequent_actors(
    catalog: DataFrame, min_share: float = MIN_FREQUENT_SHARE
) -> DataFrame:
    """Find actors who appear in at least ``min_share`` of all films, without shuffling the long tail of names.

    The first pass hashes names into a fixed number of buckets. A bucket's count is an upper bound for each name
    in it, so the second pass computes exact counts only for names in buckets that meet the threshold.
    """
    roles = catalog.select(explode(distinct_names("cast_names")).alias("actor"))
    roles = roles.withColumn("counter", expr(f"pmod(hash(actor), {_NUM_COUNTERS})"))
    is_frequent = try_divide("count", catalog.select(count("*")).scalar()) >= min_share
    frequent_buckets = roles.groupBy("counter").count().filter(is_frequent)
    candidate_counts = (
        roles.join(broadcast(frequent_buckets), "counter", "semi")
        .groupBy("actor")
        .count()
    )
    return candidate_counts.filter(is_frequent).withColumnRenamed(
        "count", "movie_estimate"
    )


def roi_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate ROI quantiles per genre in ``film_catalog``."""
    return estimate_roi_quantiles(film_catalog(spark, data_dir))


def distinct_actors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct actor counts per genre in ``film_catalog``, by decade and overall."""
    return estimate_distinct_actors(film_catalog(spark, data_dir))


def frequent_actors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actors who appear in at least 0.5% of the films in ``film_catalog``."""
    return find_frequent_actors(film_catalog(spark, data_dir))
