"""Tests for top-k inner product search against a brute-force reference."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.texts import to_multiset
from titlekit.llm.search import quantise, tile_shape, top_inner_products


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries.items():
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates.items()
        ]
        top_k = sorted(entry for entry in scores if entry[1] != query_id)[:k]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, start=1)
        )


def make_vectors_df(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id bigint, vector array<bigint>")


@pytest.mark.parametrize(
    ("slices", "tile", "spread"),
    [(2, None, 30), (2, (1024, 8192), 30), (3, (7, 60), 2), (9, (50, 9), 2**28)],
)
def test_top_k_handles_ties_negative_scores_and_duplicate_vectors(
    spark, slices, tile, spread
):
    vectors = np.random.default_rng(slices).integers(-spread, spread + 1, (300, 8))
    vectors[::3], vectors[10] = vectors[0], 0
    candidates = dict(enumerate(vectors.tolist()))
    queries = {
        vec_id: vector for vec_id, vector in candidates.items() if vec_id % 10 == 0
    }
    result = top_inner_products(
        make_vectors_df(spark, queries.items()),
        make_vectors_df(spark, candidates.items()),
        12,
        slices,
        tile,
    )
    assert to_multiset(result) == to_multiset(
        brute_force_top_k(queries, candidates, 12)
    )


def test_top_k_handles_invalid_rows_and_fewer_than_k_candidates(spark, either_join):
    valid_vectors = {
        1: [1, 2],
        2: [-3, -4],
        3: [5],
        4: [],
        5: [9, 1, 1],
        8: [2**55 + 1, 0],
    }
    invalid_rows = [
        (1, [1, 2]),
        (5, [0, 0, 0]),
        (None, [1, 1]),
        (6, None),
        (7, [1, None]),
    ]
    vectors_df = make_vectors_df(
        spark, [*valid_vectors.items(), *invalid_rows]
    ).withColumns({name: lit("mine") for name in ("score", "cutoff")})
    assert to_multiset(top_inner_products(vectors_df, vectors_df)) == to_multiset(
        brute_force_top_k(valid_vectors, valid_vectors, 20)
    )


def test_scores_are_clamped_on_int64_overflow(spark):
    vectors_df = make_vectors_df(spark, [(1, [2**62]), (2, [2**40]), (3, [-(2**40)])])
    assert to_multiset(
        top_inner_products(vectors_df.filter("vec_id = 1"), vectors_df)
    ) == to_multiset([(1, 1, 2, 2**60), (1, 2, 3, -(2**60))])


@pytest.mark.parametrize("width", [8, 64, 4096])
@pytest.mark.parametrize("candidates", [10**5, 10**9])
def test_tile_shape_fits_task_memory_and_uses_all_cores_without_excess_tiles(
    candidates, width
):
    num_queries, num_cores = candidates // 20, 100
    queries_per_tile, candidates_per_tile = tile_shape(
        num_queries, candidates, width, 20, num_cores
    )
    num_tiles = num_queries / queries_per_tile * candidates / candidates_per_tile
    tile_bytes = 8 * (queries_per_tile * (width + 60) + candidates_per_tile * width)
    assert tile_bytes <= 32 << 20 and num_tiles >= num_cores
    assert tile_bytes > 31 << 20 or num_tiles < 1.1 * num_cores


def test_empty_queries_or_candidates_return_no_rows(spark):
    non_empty_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    assert (
        top_inner_products(non_empty_df, empty_df).count()
        == top_inner_products(empty_df, non_empty_df).count()
        == 0
    )


def test_quantise_floors_components_and_maps_invalid_values_to_null(spark):
    rows = [([0.99, -0.001, -0.0, float("nan"), float("-inf"), None, 1e30],)]
    quantised_df = spark.createDataFrame(rows, "embedding array<float>").select(
        quantise(col("embedding"), 64)
    )
    assert quantised_df.first()[0] == [63, -1, 0, None, None, None, 2**63 - 1]
