"""Tests for nearest-neighbour search: parity with a pure Python reference, and shuffle volume."""

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import pyarrow as pa
import pytest

from tests.rows import create_data_dir, film, make_df, sorted_tuples
from tests.traffic import measure_shuffle_writes
from titlekit.operators import votes
from titlekit.operators.neighbours import find_nearest_neighbours
from titlekit.session import BROADCAST_BYTES_CONF


def random_rows():
    """Generate rows with rare and common traits, duplicate, large and empty trait sets, and tied or null ``fame``."""
    rng = random.Random(5)
    traits = [
        {f"t{int(600 ** rng.random())}" for _ in range(rng.randrange(12))}
        for _ in range(300)
    ]
    traits += [{"t1", "t9", "copy"}] * 15 + [
        {f"t{i}" for i in range(700)},
        set(),
        {"unique"},
    ]
    ids = rng.sample(range(-(10**12), 10**12), len(traits))
    return [
        (key, rng.choice([None, 1.0, 2.0, 3.5]), sorted(row_traits))
        for key, row_traits in zip(ids, traits)
    ]


def brute_force_neighbours(spark, rows, k, num_leaders, max_candidates):
    traits = {key: set(row_traits) for key, _, row_traits in rows}
    tiebreak = {key: (-(popularity or 0), key) for key, popularity, _ in rows}
    doc_freq = Counter(trait for row_traits in traits.values() for trait in row_traits)
    idf = {
        trait: round(2048 * math.log(len(rows) / count))
        for trait, count in doc_freq.items()
    }

    def sum_idf(trait_set):
        return sum(idf[trait] for trait in trait_set)

    hash_expr = "transform(sequence(1, 12), draw -> xxhash64(xxhash64(trait) & -65536 | weight, draw))"
    hashed = (
        make_df(spark, "trait string, weight bigint", list(idf.items()))
        .selectExpr("trait", hash_expr)
        .collect()
    )
    exp_samples = {
        trait: [-math.log(((h % 2**64 >> 11) + 1) / 2**53) / idf[trait] for h in hashes]
        for trait, hashes in hashed
    }

    buckets = {}
    members = defaultdict(list, {frozenset(): sorted(traits, key=tiebreak.get)})
    for key in sorted(traits, key=lambda key: (sum_idf(traits[key]), tiebreak[key])):
        shared_traits = [trait for trait in traits[key] if doc_freq[trait] > 1]
        signature = [
            min(zip(samples, shared_traits))[1]
            for samples in zip(*[exp_samples[trait] for trait in shared_traits])
        ]
        buckets[key] = {
            frozenset(subset)
            for subset in [(), *zip(shared_traits), *pairwise(signature)]
        }
        for bucket in buckets[key]:
            members[bucket].append(key)

    neighbours = []
    for key, row_traits in sorted(traits.items()):
        support = Counter()
        for bucket in buckets[key]:
            support.update(
                {
                    other: sum_idf(bucket)
                    for other in members[bucket][:num_leaders]
                    if other != key
                }
            )
        candidates = sorted(
            (-vote / math.sqrt(1 + sum_idf(traits[other])), *tiebreak[other])
            for other, vote in support.items()
        )
        scored = sorted(
            (
                -sum_idf(row_traits & traits[other])
                / (math.sqrt(sum_idf(row_traits) * sum_idf(traits[other])) or 1),
                *tiebreak[other],
            )
            for *_, other in candidates[:max_candidates]
        )
        neighbours += [
            (key, position, other, -score)
            for position, (score, _, other) in enumerate(scored[:k], 1)
        ]
    return neighbours


def assert_matches_brute_force(spark):
    rows = random_rows()
    neighbours_df = find_nearest_neighbours(
        make_df(spark, "id bigint, fame double, traits array<string>", rows),
        "fame",
        3,
        5,
        7,
    )
    assert sorted_tuples(neighbours_df) == brute_force_neighbours(spark, rows, 3, 5, 7)


def test_neighbours_match_brute_force(spark, either_join):
    assert_matches_brute_force(spark)


def test_neighbours_match_brute_force_with_partial_broadcast(spark, configure):
    configure(BROADCAST_BYTES_CONF, "1000")
    assert_matches_brute_force(spark)


def test_deduplicates_ids_and_drops_null_ids(spark):
    rows = [
        (1, 1, ["a"]),
        (1, 1, ["a"]),
        (2, 2, ["a", None]),
        (3, 3, None),
        (None, 9, ["a"]),
    ]
    neighbours_df = find_nearest_neighbours(
        make_df(spark, "id bigint, fame int, traits array<string>", rows), "fame", 1
    )
    assert sorted_tuples(neighbours_df) == [
        (1, 1, 2, pytest.approx(0.5**0.5)),
        (2, 1, 1, pytest.approx(0.5**0.5)),
        (3, 1, 2, 0.0),
    ]


@pytest.mark.parametrize("batch_rows", [1, 2, 5, 100])
def test_bucket_spanning_batches_emits_each_row_leader_pair_once(batch_rows):
    buckets = [7] * 2 + [8] + [9] * 6
    common_fields = {
        "total": 9,
        "tags": [5],
        "weight": 4,
        "rare_weight": 0,
        "partners": [3],
    }
    table = pa.Table.from_pylist(
        [
            {"file": bucket, "number": i, **common_fields}
            for i, bucket in enumerate(buckets)
        ]
    )
    vote_rows = pa.Table.from_batches(
        votes.cast(table.to_batches(batch_rows), leaders=3)
    ).to_pylist()
    pairs = sorted(
        (vote["number"], leader) for vote in vote_rows for leader in vote["leaders"]
    )
    assert pairs == [
        (0, 1),
        (1, 0),
        *[
            (row, leader)
            for row in range(3, 9)
            for leader in (3, 4, 5)
            if row != leader
        ],
    ]


def test_recommendations_shuffle_under_4kb_per_film(tmp_path):
    # The overviews and casts are synthetic.
    rng = random.Random(6)
    films = [
        film(
            film_id,
            popularity=rng.random(),
            overview=" ".join(f"w{rng.randrange(500)}" for _ in range(25)),
            cast_names="|".join(f"a{rng.randrange(4000)}" for _ in range(6)),
        )
        for film_id in range(2000)
    ]
    data_dir = create_data_dir(tmp_path, film_catalog=films)
    shuffle_metrics = measure_shuffle_writes(
        "similar_film_recommendations", data_dir, tmp_path / "log", {}
    )
    assert 0 < shuffle_metrics["Shuffle Bytes Written"] < 4000 * len(films)
