"""Tests for the factorisation machine and the quality model built on it."""

import itertools

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.llm.texts import (
    make_docs_df,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from titlekit.llm.factorisation import FactorisationMachine, SparseRows, TrainingConfig
from titlekit.llm.quality import QualityModel


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, label int")


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(rng.normal(size=9), rng.normal(size=(4, 9)))
    features = np.array([0, 2, 3, 7, 8])
    values = rng.normal(size=5)
    pairs = itertools.combinations(zip(model.factors.T[features], values), 2)
    expected = model.weights[features] @ values + sum(
        a @ b * x * y for (a, x), (b, y) in pairs
    )
    assert model.margins(
        SparseRows(np.array([0, 5]), features, values)
    ) == pytest.approx([expected])


def test_learns_interaction_between_word_and_metadata_column(spark):
    rows = [(i, f"{['left', 'rite'][i % 2]} {random_text(i, 1)}") for i in range(600)]
    docs = make_docs_df(spark, rows).withColumn("flag", expr("doc_id div 2 % 2"))
    labels = docs.selectExpr("doc_id", "(doc_id + flag) % 2 AS label")
    model = QualityModel.fit(
        docs,
        labels.filter("doc_id < 400"),
        ["flag"],
        training=TrainingConfig(factor_learning_rate=0.2),
    )
    held_out = model.score(docs.join(labels, "doc_id").filter("doc_id >= 400"))
    assert held_out.filter("int(score > 0.5) != label").count() == 0


def test_fits_and_scores_edge_case_rows(spark):
    rows = [
        *edge_case_rows(random_text(1, 50)),
        (1, random_text(2, 200_000)),
        (2, f"{random_text(2, 200_000)}{' !!' * 200_000}"),
    ]
    docs = with_conflicting_columns(make_docs_df(spark, rows)).withColumn(
        "n_chars", expr("nullif(length(text), 0)")
    )
    labels = make_labels_df(
        spark,
        [
            (1, 1),
            (2, 0),
            (9001, 0),
            (9004, 1),
            (9004, 0),
            (9005, None),
            (None, 1),
            (77, 1),
        ],
    )
    scored = QualityModel.fit(
        docs, labels, ["n_chars"], training=TrainingConfig(steps=40, batch_rows=4)
    ).score(docs)
    assert scored.columns == docs.columns
    scores = scored.select("text", "score").collect()
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert len({(text or "", score) for text, score in scores}) == len(
        {text or "" for _, text in rows}
    )
    assert dict(scores)[rows[-1][1]] < 0.5 < dict(scores)[rows[-2][1]]


def test_empty_labels_and_empty_input(spark):
    docs = make_docs_df(spark, [(1, "some words")])
    model = QualityModel.fit(docs, make_labels_df(spark, []))
    assert model.score(docs).first().score == 0.5
    assert model.score(make_docs_df(spark, [])).count() == 0


def test_training_sample_is_independent_of_partitioning(spark):
    docs = make_docs_df(spark, [(i, random_text(i, 5 + i % 7)) for i in range(200)])
    labels = docs.selectExpr("doc_id", "doc_id % 2 AS label")
    first, second = (
        QualityModel.fit(docs.repartition(num_partitions), labels, sample_rows=30)
        for num_partitions in (1, 5)
    )
    assert np.array_equal(first.machine.factors, second.machine.factors)
