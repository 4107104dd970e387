"""Tests for the Jaccard similarity join against a brute-force reference."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import (
    to_multiset,
    make_docs_df,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from titlekit.llm.common_grams import CommonGrams
from titlekit.llm.jaccard_space import JaccardSpace, Region
from titlekit.llm.regions import RegionJoin
from titlekit.llm.similarity import JaccardJoin


def shingles(text, width):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_components(rows, width, threshold):
    """Yield each row's id, shingle count, connected component id and link count by comparing all pairs."""
    shingle_sets = [shingles(text, width) for _, text in rows]
    min_similarity = Fraction(str(threshold))
    neighbours = [
        [
            index
            for index, b in enumerate(shingle_sets)
            if a and len(a & b) >= min_similarity * len(a | b)
        ]
        for a in shingle_sets
    ]
    for index, (doc_id, _) in enumerate(rows):
        visited, frontier = {index}, [index]
        while frontier:
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - visited
            visited |= frontier
        component_id = min(
            (rows[node][0] for node in visited if rows[node][0] is not None),
            default=None,
        )
        yield doc_id, len(shingle_sets[index]), component_id, max(
            len(neighbours[index]) - 1, 0
        )


def apply_random_edits(text, num_edits, rng):
    tokens = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(tokens))
        tokens[position : position + rng.randrange(2)] = [
            f"x{rng.randrange(30)}"
        ] * rng.randrange(2)
    return " ".join(tokens)


def generate_near_duplicates(seed):
    """Generate a large loose cluster, clusters with a shared prefix, an edit chain, and short and unrelated texts."""
    rng = random.Random(seed)
    texts = [
        apply_random_edits(random_text(0, 150), rng.randrange(7), rng)
        for _ in range(90)
    ]
    texts += [
        apply_random_edits(
            f"{random_text(1, 70)} {random_text(10 + n % 6, 12 * (n % 6))}", n % 4, rng
        )
        for n in range(90)
    ]
    for _ in range(30):
        texts.append(apply_random_edits(texts[-1], 2, rng))
    texts += [random_text(n, rng.randrange(1, 14), vocabulary=2) for n in range(60)]
    texts += [random_text(100 + n, 40) for n in range(20)] + [
        texts[0].upper(),
        texts[1].replace(" ", "\n\t"),
    ]
    return list(zip(rng.sample(range(5000), len(texts)), texts))


@pytest.mark.parametrize(
    ("width", "threshold", "region_size"), [(3, 0.9, 512), (3, 0.9, 12), (5, 0.8, 20)]
)
def test_components_and_link_counts_match_brute_force(
    spark, width, threshold, region_size
):
    rows = generate_near_duplicates(width) + edge_case_rows(random_text(7, 80))
    result = JaccardJoin(width, threshold, region_size).components(
        make_docs_df(spark, rows), count_links=True
    )
    assert to_multiset(result) == to_multiset(
        brute_force_components(rows, width, threshold)
    )


def test_components_match_brute_force_when_input_exceeds_one_task(spark, as_if_huge):
    rows = generate_near_duplicates(1)
    result = JaccardJoin(3, 0.9, region_size=12).components(make_docs_df(spark, rows))
    assert to_multiset(result) == to_multiset(
        row[:3] for row in brute_force_components(rows, 3, 0.9)
    )


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark, monkeypatch):
    def make_near_duplicate(doc_id):
        edited_positions = random.Random(doc_id).sample(range(200), doc_id % 7)
        return " ".join(
            f"x{doc_id}" if position in edited_positions else f"w{position}"
            for position in range(200)
        )

    original_tiled = RegionJoin._tiled
    tiled_row_counts = []
    monkeypatch.setattr(
        RegionJoin,
        "_tiled",
        lambda *args: tiled_row_counts.append(original_tiled(*args).count())
        or original_tiled(*args),
    )
    rows = [(doc_id, make_near_duplicate(doc_id)) for doc_id in range(400)]
    result = JaccardJoin(3, 0.9, region_size=20).components(make_docs_df(spark, rows))
    assert to_multiset(result) == to_multiset(
        row[:3] for row in brute_force_components(rows, 3, 0.9)
    )
    assert tiled_row_counts[0] < len(rows)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    tokens = [f"t{n}" for n in range(10)]
    long_text = random_text(5, 100_000)
    rows = [
        (1, " ".join(tokens)),
        (2, " ".join(tokens[:9])),
        (3, " ".join(tokens[2:])),
        (4, "É"),
        (5, "é"),
    ]
    rows += [
        (6, long_text),
        (7, f"{long_text} and more"),
        (8, f"{long_text} {random_text(6, 1000, 10**6)}"),
    ]
    result = (
        JaccardJoin(1, 0.9)
        .components(make_docs_df(spark, rows))
        .select("doc_id", "component_id")
    )
    assert dict(result.collect()) == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 6, 7: 6, 8: 8}


def test_deduplicate_keeps_one_unmodified_row_per_component(spark, either_join):
    text = random_text(7, 80)
    docs = with_conflicting_columns(
        make_docs_df(spark, [*edge_case_rows(text), (9100, f"{text} end")])
    )
    deduplicated = JaccardJoin().deduplicate(docs)
    assert deduplicated.columns == docs.columns
    assert to_multiset(deduplicated) == to_multiset(
        docs.filter(
            f"text IS NULL OR NOT startswith(text, '{text}') OR doc_id = 9004"
        ).distinct()
    )


def test_empty_input_returns_no_components(spark):
    assert JaccardJoin().components(make_docs_df(spark, [])).count() == 0


@pytest.mark.parametrize("threshold", ["1/2", "4/5", "9/10", "1"])
def test_sets_at_the_threshold_always_share_a_signature(threshold):
    space = JaccardSpace(1, Fraction(threshold))
    rng = np.random.default_rng(0)
    for union_size in [*range(1, 40)] * 60 + [*range(40, 400)]:
        hashes = rng.integers(0, 2**64, union_size, np.uint64)
        symmetric_diff_size = int(union_size * (1 - space.threshold))
        second_only_size = rng.integers(symmetric_diff_size + 1)
        first, second = np.sort(hashes[second_only_size:]), np.sort(
            hashes[: union_size - symmetric_diff_size + second_only_size]
        )
        assert np.intersect1d(
            *(
                space.signatures(shingle_set, CommonGrams(None))
                for shingle_set in (first, second)
            )
        ).size


@pytest.mark.parametrize("threshold", ["1/2", "2/3", "4/5"])
def test_difference_prefix_filter_finds_similar_pairs_not_linked_via_pivot(threshold):
    space = JaccardSpace(1, Fraction(threshold))
    pivot = set(range(6))
    subsets = [
        set(elements)
        for size in range(1, 10)
        for elements in combinations(range(9), size)
    ]
    differences = [
        space.differences(
            *(np.array(sorted(elements), np.uint64) for elements in (subset, pivot))
        )
        for subset in subsets
    ]

    def is_similar(a, b):
        return len(a & b) >= space.threshold * len(a | b)

    for (a, (diff_a, prefix_len_a)), (b, (diff_b, prefix_len_b)) in combinations(
        zip(subsets, differences), 2
    ):
        if is_similar(a, b) and not (is_similar(a, pivot) and is_similar(b, pivot)):
            assert set(diff_a[:prefix_len_a]) & set(diff_b) or set(
                diff_b[:prefix_len_b]
            ) & set(diff_a)


def test_voronoi_separates_clusters_and_puts_outliers_in_an_extra_cell():
    rng = random.Random(0)
    space = JaccardSpace(3, Fraction(9, 10))
    texts = [apply_random_edits(random_text(n % 3, 200), 2, rng) for n in range(60)] + [
        random_text(n, 50) for n in range(9, 19)
    ]
    region = Region(space, space.shingle_sets(pa.array(texts)))
    pivots, cell_ids, membership = region.voronoi(np.arange(70), np.arange(8))
    assert sorted(pivots % 3) == [0, 1, 2]
    assert (pivots[cell_ids[:60]] % 3).tolist() == [0, 1, 2] * 20 and cell_ids[
        60:
    ].tolist() == [3] * 10
    assert membership.sum() == 70
