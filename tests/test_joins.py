"""Test salted joins, set overlap joins and nearest neighbour search against brute-force results."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.rows import make_df, sorted_tuples
from titlekit.operators import overlap
from titlekit.operators.neighbours import find_nearest_neighbours
from titlekit.operators.skew import Salt, lookup_join
from titlekit.sources.scratch import stage_table


def random_sets():
    """Generate sets with a hot key in a third of them, duplicates, near-duplicates, empty sets and two very large sets."""
    rng = random.Random(2)
    sets = [
        {f"m{rng.randrange(150)}" for _ in range(rng.randrange(9))} for _ in range(120)
    ]
    sets = [
        members | {"star"} if i % 3 == 0 else members for i, members in enumerate(sets)
    ]
    sets += [sets[3]] * 6 + [
        members | {f"m{rng.randrange(150)}"} for members in sets[:40]
    ]
    sets += [{f"m{i}" for i in range(560)}, {f"m{i}" for i in range(520, 1100)}]
    return dict(enumerate(sets))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_standard_join(spark, either_join, how):
    skewed_df = spark.range(300).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 5 > 0 THEN id % 50 END AS key"
    )
    lookup_df = spark.range(40).selectExpr("id AS key", "id * 2 AS doubled")
    assert sorted_tuples(
        lookup_join(skewed_df, stage_table(lookup_df), ["key"], "id", how)
    ) == sorted_tuples(skewed_df.join(lookup_df, "key", how))


def test_hot_key_is_distributed_across_partitions(spark, as_if_huge, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = spark.range(4000).selectExpr("id", "0L AS key")
    joined_df = lookup_join(
        skewed_df, stage_table(spark.range(1).toDF("key")), ["key"], "id"
    )
    partition_sizes = [
        row_count
        for _, row_count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 4000 / 3


def test_recurring_pairs_match_brute_force(spark, either_join):
    rows = [
        (set_id, sorted(members), set_id if set_id % 4 == 0 else None)
        for set_id, members in random_sets().items()
    ]
    amounts_by_pair = defaultdict(list)
    for _, members, amount in rows:
        for pair in combinations(members, 2):
            amounts_by_pair[pair].append(amount)

    def sum_non_null(amounts):
        non_null_amounts = [amount for amount in amounts if amount is not None]
        return sum(non_null_amounts) if non_null_amounts else None

    expected = sorted(
        (*pair, len(amounts), sum_non_null(amounts))
        for pair, amounts in amounts_by_pair.items()
        if len(amounts) > 1
    )
    pairs_df = overlap.find_recurring_pairs(
        make_df(spark, "id bigint, members array<string>, pay bigint", rows), "pay"
    )
    assert sorted_tuples(pairs_df) == expected


@pytest.mark.parametrize("threshold", [0.25, 0.6])
def test_similar_sets_match_brute_force(spark, either_join, threshold):
    sets = random_sets()
    expected = [
        (id_a, id_b, len(a & b), len(a & b) / len(a | b))
        for (id_a, a), (id_b, b) in combinations(sets.items(), 2)
        if a & b and len(a & b) / len(a | b) >= threshold
    ]
    sets_df = make_df(
        spark, "id bigint, members array<string>", zip(sets, map(list, sets.values()))
    )
    assert (
        sorted_tuples(
            overlap.find_similar_sets(sets_df, threshold),
            "a.id",
            "b.id",
            "shared",
            "similarity",
        )
        == expected
    )


def test_salting_splits_every_hot_key_when_there_are_thousands(spark):
    df = spark.range(60_000).selectExpr("id", "id % 3000 AS key")
    salt_counts_df = (
        Salt.find(df, ["key"], hot_rows=10)
        .scatter(df, "id")
        .drop("id")
        .distinct()
        .groupBy("key")
        .count()
    )
    assert salt_counts_df.filter("count > 1").count() == 3000


def test_nearest_neighbours_have_exact_similarities_and_high_recall(spark, either_join):
    rng = random.Random(3)
    feature_pools = [[f"t{rng.randrange(200)}" for _ in range(14)] for _ in range(12)]
    features = {
        item_id: {*rng.sample(feature_pools[item_id % 12], 9), rng.choice("abc")}
        for item_id in range(150)
    }
    features |= {150: set(), 151: {"unique"}}
    feature_counts = Counter(
        feature for item_features in features.values() for feature in item_features
    )

    def sum_idf(feature_set):
        return sum(
            math.log(len(features) / feature_counts[feature]) for feature in feature_set
        )

    def cosine_similarity(a, b):
        return sum_idf(features[a] & features[b]) / (
            math.sqrt(sum_idf(features[a]) * sum_idf(features[b])) or 1
        )

    items = [
        (item_id, item_id % 5, sorted(item_features))
        for item_id, item_features in features.items()
    ]
    items_df = make_df(spark, "id bigint, fame int, traits array<string>", items)
    actual = sorted_tuples(find_nearest_neighbours(items_df, "fame", 4))
    top_k_hits = 0
    for item_id, _, neighbour_id, score in actual:
        assert score == pytest.approx(
            cosine_similarity(item_id, neighbour_id), abs=1e-3
        )
        top_k_hits += (
            score
            >= sorted(
                cosine_similarity(item_id, other_id)
                for other_id in features
                if other_id != item_id
            )[-4]
            - 1e-3
        )
    assert len(actual) == 4 * len(features) and top_k_hits >= 0.9 * len(actual)


@pytest.mark.parametrize(
    "payload",
    [
        "repeat('x', 8 * n)",
        "array_repeat(struct(1, 2), n)",
        "named_struct('odd `name.', array(array_repeat('x', n), NULL))",
        "map('key', repeat('x', 8 * n))",
    ],
)
def test_broadcast_threshold_applies_to_uncompressed_size(spark, configure, payload):
    configure("spark.titlekit.broadcastBytes", "100000")

    def stage_payload_table(n):
        df = spark.range(200, numPartitions=1).selectExpr(
            "id", f"if(id > 0, {n}, NULL) AS n"
        )
        return stage_table(df.selectExpr("id", f"{payload} AS `pay.load`"))

    small_table = stage_payload_table(2)
    large_table = stage_payload_table(1000)
    assert large_table.folder.size() < 100_000
    assert small_table.fits_broadcast() and not large_table.fits_broadcast()
