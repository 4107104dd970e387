"""Tests for source mixing: target sizes, sampling thresholds and upsampling."""

import random
from collections import Counter

import pytest

from tests.llm.texts import (
    to_multiset,
    make_docs_df,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from titlekit.llm.mixing import SourceMix, cycling_weights, fixed_weights


def make_corpus(spark, counts):
    rng = random.Random(0)
    sources = [source for source, count in counts.items() for _ in range(count)]
    return make_docs_df(
        spark,
        [
            (i, random_text(i, rng.randrange(20)), source)
            for i, source in enumerate(sources)
        ],
        "source",
    )


def totals_by_source(ledger):
    sampled_sizes = Counter()
    for row in ledger:
        sampled_sizes[row.source] += row.taken
    return {
        row.source: (row.source_size, row.target, sampled_sizes[row.source])
        for row in ledger
    }


def test_redistributes_excess_and_meets_targets_within_half_a_document(
    spark, either_join
):
    counts = {
        "": 900,
        "B": 20_000,
        "a": 10,
        "b": 3000,
        "é": 2000,
        "😀": 4000,
        None: 2400,
    }
    ledger = (
        SourceMix.plan(make_corpus(spark, counts), cycling_weights()).ledger().collect()
    )
    totals = totals_by_source(ledger)
    weights = dict(zip(counts, [1, 2, 3, 1, 2, 3, 1]))

    capped_sources = set()
    for _ in counts:
        budget = sum(row.size for row in ledger) - sum(
            3 * totals[source][0] for source in capped_sources
        )
        budget_per_weight = budget / sum(
            weights[source] for source in counts.keys() - capped_sources
        )
        capped_sources = {
            source
            for source in counts
            if budget_per_weight * weights[source] > 3 * totals[source][0]
        }
    assert capped_sources == {"", "a", "é"}
    for source, (size, target, sampled_size) in totals.items():
        assert target == pytest.approx(
            min(3 * size, budget_per_weight * weights[source])
        )
        assert abs(sampled_size - target) <= 10
    assert len(ledger) == sum(counts.values())
    assert all(row.taken == row.copies * row.size and row.copies <= 3 for row in ledger)


def test_samples_are_nested_across_budgets_and_independent_of_partitioning(spark):
    docs = make_corpus(spark, {"a": 400, "b": 300, "unlisted": 50})
    weight_fn = fixed_weights({"a": 1, "b": 4})
    mix = SourceMix.plan(docs, weight_fn, budgets=(0.2, 0.5, 1.2))
    small, medium, large = (
        to_multiset(mix.apply(docs, budget)) for budget in mix.budgets
    )
    assert small < medium < large
    assert {source for _, _, source in large} == {"a", "b"}
    assert to_multiset(
        SourceMix.plan(docs.repartition(7), weight_fn, budgets=[0.5]).ledger()
    ) == to_multiset(mix.ledger(0.5))


def test_output_matches_ledger_for_edge_case_rows(spark):
    rows = [(*row, None) for row in edge_case_rows("a b\x0bc d")] + [
        (1, random_text(1, 200_000), "long"),
        (2, "", "void"),
    ]
    docs = with_conflicting_columns(make_docs_df(spark, rows, "source"))
    mix = SourceMix.plan(docs, cycling_weights())
    ledger = mix.ledger().collect()
    mixed = mix.apply(docs)
    assert totals_by_source(ledger) == {
        None: (92, 276, 276),
        "long": (200_000, 199_816, 200_000),
        "void": (0, 0, 0),
    }
    assert mixed.columns == docs.columns
    assert to_multiset(mixed.select("doc_id", "key")) == to_multiset(
        (row.doc_id, "mine") for row in ledger for _ in range(row.copies)
    )


def test_empty_input(spark):
    docs = make_docs_df(spark, [], "source")
    mix = SourceMix.plan(docs, cycling_weights())
    assert mix.ledger().count() == mix.apply(docs).count() == 0
