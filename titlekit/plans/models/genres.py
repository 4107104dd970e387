"""Genre classification from plot summaries.

Each word votes for its most strongly associated genre, and an overview is assigned the genre with the highest total
weight. The model is a table with one row per word, so neither the vocabulary nor the number of genres needs a cap.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    coalesce,
    col,
    explode,
    explode_outer,
    expr,
    lit,
    posexplode,
    when,
)

from titlekit.functions.names import distinct_names
from titlekit.functions.text import distinct_words
from titlekit.operators.skew import lookup_join
from titlekit.plans.models.holdout import IS_TEST, IS_TRAIN, subset
from titlekit.sources.scratch import StagedTable, stage_table
from titlekit.sources.tables import film_catalog

log = logging.getLogger(__name__)

# Pseudocount that smooths each word towards the overall genre distribution, so rare words carry little weight.
_PRIOR_FILM_COUNT = 3


def compute_genre_shares(examples: DataFrame) -> StagedTable:
    """Stage the ``share`` of labelled films per ``genre``, with the most frequent genre as the ``commonest`` metric."""
    labels = examples.select(
        posexplode(distinct_names("genres")).alias("place", "genre")
    )
    film_count = labels.selectExpr("count_if(place = 0)").scalar()
    shares = (
        labels.groupBy("genre")
        .count()
        .select("genre", (col("count") / film_count).alias("share"))
    )
    return stage_table(shares, commonest=expr("min_by(genre, struct(-share, genre))"))


def learn_keywords(examples: DataFrame, shares: StagedTable) -> DataFrame:
    """Map each ``word`` to the ``genre`` with the largest uplift in share. Its ``weight`` is the squared uplift."""
    counts = (
        examples.select("genres", distinct_words("overview").alias("words"))
        .select("words", posexplode(distinct_names("genres")).alias("place", "genre"))
        .select(explode_outer("words").alias("word"), "place", "genre")
        .groupBy("word", "genre")
        .agg(expr("count(*) AS films"), expr("count_if(place = 0) AS films_led"))
    )
    # Each film has exactly one genre at position 0, so this sum counts the films that contain the word.
    doc_frequency = F.sum("films_led").over(Window.partitionBy("word"))
    uplift = (col("films") - doc_frequency * col("share")) / (
        doc_frequency + _PRIOR_FILM_COUNT
    )
    return (
        lookup_join(counts, shares, ["genre"], "word")
        .withColumn("rise", uplift)
        .filter("word IS NOT NULL AND rise > 0")
        .groupBy("word")
        .agg(
            expr("min_by(genre, struct(-rise, genre)) AS genre"),
            expr("power(max(rise), 2) AS weight"),
        )
    )


def predict_genres_by_vote(films: DataFrame, keywords: StagedTable) -> DataFrame:
    """Return the ``id`` and ``voted_genre`` of each film whose overview contains at least one keyword."""
    words = films.select("id", explode(distinct_words("overview")).alias("word"))
    return (
        lookup_join(words, keywords, ["word"], "id")
        .groupBy("id", "genre")
        .agg(F.sum("weight").alias("votes"))
        .groupBy("id")
        .agg(expr("min_by(genre, struct(-votes, genre)) AS voted_genre"))
    )


def suggest_genres(catalog: DataFrame) -> tuple[DataFrame, dict[str, float | None]]:
    """Return a ``predicted_genre`` for each film with an overview, and the model and baseline test hit rates.

    An overview with no known keyword falls back to the most frequent genre, which the baseline always predicts.
    """
    films = catalog.filter("overview IS NOT NULL").withColumn(
        "labels", distinct_names("genres")
    )
    films = films.select(
        "id", "overview", "genres", "labels", subset("array_size(labels) > 0")
    )
    shares = compute_genre_shares(films.filter(IS_TRAIN))
    keywords = stage_table(learn_keywords(films.filter(IS_TRAIN), shares))

    baseline_genre = lit(shares.metrics["commonest"]).cast("string")
    predictions = films.join(
        predict_genres_by_vote(films, keywords), "id", "left"
    ).select(
        "id",
        "subset",
        "labels",
        coalesce("voted_genre", baseline_genre).alias("predicted_genre"),
    )
    hit_rates = {
        name: avg(when(expr(IS_TEST), array_contains("labels", pred).cast("int")))
        for name, pred in [
            ("hit_share", col("predicted_genre")),
            ("baseline_hit_share", baseline_genre),
        ]
    }
    scored = stage_table(predictions, **hit_rates)
    return scored.rows.drop("labels"), scored.metrics


def genre_from_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a genre for the films in ``film_catalog``, mainly to fill in missing genres."""
    suggestions, hit_rates = suggest_genres(film_catalog(spark, data_dir))
    log.info(
        "Hit share on the test films: %(hit_share)s; of the baseline: %(baseline_hit_share)s",
        hit_rates,
    )
    return suggestions
