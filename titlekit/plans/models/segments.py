"""Market segmentation of films using k-means on budget, revenue, popularity and rating."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from titlekit.sources.scratch import stage_table
from titlekit.sources.tables import film_catalog

log = logging.getLogger(__name__)

SEGMENTS = 8

_CLUSTERING_FEATURES = {
    "log_budget": "ln(budget_musd)",
    "log_revenue": "ln(revenue_musd)",
    "log_popularity": "ln(popularity)",
    "rating": "double(vote_average)",
}


class Segment(NamedTuple):
    """A segment's film count and its centroid, expressed as a z-score per feature."""

    size: int
    centre: dict[str, float]


def segment_films(
    catalog: DataFrame, segments: int = SEGMENTS
) -> tuple[DataFrame, list[Segment]]:
    """Cluster films with all four features. Return their ``segment`` numbers and the segments ordered by number."""
    complete = catalog.filter(
        "budget_musd > 0 AND revenue_musd > 0 AND popularity > 0 AND vote_average IS NOT NULL"
    )
    films = stage_table(
        complete.selectExpr(
            "id", *[f"{sql} AS {name}" for name, sql in _CLUSTERING_FEATURES.items()]
        ),
        **{
            name: expr(f"array(avg({name}), stddev_pop({name}))")
            for name in _CLUSTERING_FEATURES
        },
    )
    if not any(stddev for _, stddev in films.metrics.values()):
        # K-means requires at least two distinct points.
        return films.rows.selectExpr("id", "0 AS segment"), [
            Segment(films.count, dict.fromkeys(_CLUSTERING_FEATURES, 0.0))
        ]

    standardised = {
        name: (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in films.metrics.items()
    }
    assembler = VectorAssembler(
        inputCols=list(_CLUSTERING_FEATURES), outputCol="features"
    )
    points = assembler.transform(films.rows.withColumns(standardised))
    model = KMeans(
        k=segments, predictionCol="segment", maxIter=50, tol=0.02, seed=0
    ).fit(points)
    clusters = [
        Segment(size, dict(zip(_CLUSTERING_FEATURES, centre.tolist())))
        for size, centre in zip(model.summary.clusterSizes, model.clusterCenters())
    ]
    return model.transform(points).select("id", "segment"), clusters


def film_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the films in ``film_catalog`` into eight market segments."""
    assignments, segments = segment_films(film_catalog(spark, data_dir))
    for segment_id, segment in enumerate(segments):
        centre = ", ".join(
            f"{name} {value:+.2f}" for name, value in segment.centre.items()
        )
        log.info("Segment %d: %d films around %s", segment_id, segment.size, centre)
    return assignments
