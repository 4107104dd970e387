"""Tests for word- and byte-level substring deduplication against a brute-force index of all windows."""

import random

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
from titlekit.llm import arrays
from titlekit.llm.common_grams import CommonGrams, find_common_grams
from titlekit.llm.pieces import plan_partitions
from titlekit.llm.substrings import SuperKmers, remove_repeated_passages
from titlekit.llm.suffixes import PrefixFreeParse, remove_repeated_bytes


def removal_masks(rows, window):
    """Remove windows that also occur under a smaller ID; yield (ID, length, removed count, span count, kept units)."""
    min_id_by_window = {}
    for doc_id, units in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for start in range(len(units) - window + 1):
            min_id_by_window.setdefault(units[start : start + window], doc_id)
    for doc_id, units in rows:
        removed_mask = np.zeros(len(units), bool)
        for start in range(len(units) - window + 1 if doc_id is not None else 0):
            if min_id_by_window[units[start : start + window]] < doc_id:
                removed_mask[start : start + window] = True
        num_spans = int(np.sum(np.diff(removed_mask.astype(int), prepend=0) == 1))
        yield doc_id, len(units), int(removed_mask.sum()), num_spans, [
            unit for unit, is_removed in zip(units, removed_mask) if not is_removed
        ]


def check_passages(docs, rows, window=13, **options):
    word_rows = [
        (doc_id, tuple((text or "").encode().split())) for doc_id, text in rows
    ]
    expected = [
        (*row[:-1], b" ".join(row[-1]).decode())
        for row in removal_masks(word_rows, window)
    ]
    result = remove_repeated_passages(docs, window, **options)
    assert to_multiset(
        result.selectExpr("doc_id", "n_words", "n_removed", "size(spans)", "kept_text")
    ) == to_multiset(expected)
    return result


def check_bytes(docs, rows, window=50, **options):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (*row[:-1], bytes(row[-1]).hex().upper())
        for row in removal_masks(encoded, window)
    ]
    result = remove_repeated_bytes(docs, window, **options)
    assert to_multiset(
        result.selectExpr(
            "doc_id", "n_bytes", "n_removed", "size(spans)", "hex(kept_bytes)"
        )
    ) == to_multiset(expected)
    return result


parametrize_schemes = pytest.mark.parametrize("check", [check_passages, check_bytes])


def generate_overlapping_texts(seed, count=120):
    """Generate rows that mix random words, shared excerpts, repeated runs, unusual whitespace and multibyte characters."""
    rng = random.Random(seed)
    passages = [
        random_text(i, 60).replace("w1", "é\0").replace("w2", "語😀 ") for i in range(4)
    ]

    def random_fragment():
        start = rng.randrange(200)
        excerpt = rng.choice(passages)[start : start + rng.randrange(30, 200)]
        repeated_run = rng.choice(["la ", "a", "ab ba ", "\0"]) * rng.randrange(80)
        return rng.choice(
            [excerpt, excerpt, repeated_run, random_text(rng.random(), 20)]
        )

    ids = rng.sample(range(-50, 1000), count)
    return [
        (
            doc_id,
            rng.choice([" ", "\n", " \x0b\r"]).join(
                random_fragment() for _ in range(4)
            ),
        )
        for doc_id in ids
    ]


@parametrize_schemes
def test_overlapping_texts_and_edge_case_rows(spark, check, either_join):
    rows = generate_overlapping_texts(1) + edge_case_rows(random_text(7, 80))
    result = check(with_conflicting_columns(make_docs_df(spark, rows)), rows)
    assert to_multiset(result.select("key", "words", "raw", "`dotted.name`")) == {
        ("mine",) * 4: len(rows)
    }


@parametrize_schemes
@pytest.mark.parametrize("window", [1, 6])
def test_custom_window_sizes_with_small_buckets(spark, check, window):
    rows = generate_overlapping_texts(window, 40)
    check(make_docs_df(spark, rows), rows, window, bucket_bytes=1500)


@parametrize_schemes
def test_multiple_buckets_per_task(spark, check):
    rows = generate_overlapping_texts(2, 40)
    check(make_docs_df(spark, rows), rows, bucket_bytes=500)


@pytest.mark.parametrize("least_buckets", [0, 3.5, 170, 10_000, 20_000_000])
def test_partition_plan_bounds_task_count_and_distributes_buckets_evenly(least_buckets):
    tasks, buckets = plan_partitions(least_buckets, least_tasks=8)
    assert 8 <= tasks < 50_000 and buckets % tasks == 0
    assert max(least_buckets, 8) <= buckets <= max(1.1 * least_buckets, 8)


@parametrize_schemes
def test_handles_skew_from_duplicates_and_shared_lines(spark, check, as_if_huge):
    def make_variants(seed):
        return (
            random_text(0, 50),
            f"{random_text(seed, 15)}\n{random_text(1, 20)}\n{random_text(seed + 0.5, 9)}",
            random_text(seed, 30),
        )

    rows = [(i, make_variants(i)[i % 3]) for i in range(2, 600)]
    check(make_docs_df(spark, rows), rows, bucket_bytes=40_000)


@parametrize_schemes
def test_very_long_texts(spark, check):
    long_text = random_text(3, 120_000)
    rows = [
        (1, long_text),
        (2, f"{long_text[-500:]} {'a' * 300_000} {'a ' * 50_000}"),
        (3, f"{'a ' * 30}{'a' * 70_000}"),
    ]
    check(
        make_docs_df(spark, [*rows, (4, long_text[65_000:135_000])]),
        [*rows, (4, long_text[65_000:135_000])],
    )


@parametrize_schemes
def test_buckets_with_only_resolved_duplicates(spark, check):
    rows = [(i, random_text(0, 13)) for i in range(40)]
    check(make_docs_df(spark, rows), rows)


@parametrize_schemes
def test_empty_input(spark, check):
    check(make_docs_df(spark, []), [])


def test_matches_require_full_window_within_one_document(spark):
    text = "".join(map(chr, range(33, 133)))[:90]
    rows = [
        (1, text[:30]),
        (2, text[30:60]),
        (3, text[:60]),
        (4, text[10:59]),
        (5, text[10:60]),
    ]
    removed = remove_repeated_bytes(make_docs_df(spark, rows).coalesce(1)).select(
        "doc_id", "n_removed"
    )
    assert dict(removed.collect()) == {1: 0, 2: 0, 3: 0, 4: 0, 5: 50}


def test_prefix_free_parse_suffix_array_is_in_lexicographic_order():
    scheme = PrefixFreeParse(window=40, trigger=4, spacing=2)
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["abra", "cadabra", "simsala", "bim "], k=200))
        for _ in range(3)
    ]
    (batch,) = scheme.cut(pa.array(texts), CommonGrams(None))
    data, offsets = arrays.flatten_texts(batch.texts)
    windows = arrays.fixed_width_windows(data, "S40")
    piece_indices, positions, order = scheme.suffix_array(
        windows, offsets[:-1], offsets[1:], batch.anchors
    )
    expected = sorted(
        text[start : start + 40].encode()
        for text in texts
        for start in range(len(text) - 39)
    )
    assert windows[(offsets[piece_indices] + positions)[order]].tolist() == expected


@pytest.mark.parametrize("scheme", [SuperKmers(13, 4), PrefixFreeParse(50, 10, 48)])
def test_shuffle_size_is_bounded_and_boilerplate_causes_no_hot_keys(spark, scheme):
    texts = [
        f"{random_text(i, 200)} {random_text(-1, 8)} {random_text(i + 0.5, 200)}"
        for i in range(2, 202)
    ]
    common_grams = find_common_grams(
        make_docs_df(spark, list(enumerate(texts))),
        scheme.grams,
        documents=50,
        sightings=20,
    )

    def measure_max_group_and_bytes(known_grams):
        batches = list(scheme.cut(pa.array(texts), known_grams))
        distinct = {
            (key, piece)
            for batch in batches
            for key, piece in zip(batch.keys.tolist(), batch.texts.to_pylist())
        }
        return max(to_multiset((key,) for key, _ in distinct).values()), sum(
            len(piece) for _, piece in distinct
        )

    (baseline_max_group, _), (max_group, total_bytes) = measure_max_group_and_bytes(
        CommonGrams(None)
    ), measure_max_group_and_bytes(common_grams)
    assert max_group < 50 < 150 < baseline_max_group
    assert total_bytes < 1.2 * scheme.expansion() * sum(map(len, texts))
