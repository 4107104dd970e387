"""Exact top-k inner product search using the three-phase uniform threshold (TPUT) algorithm.

The dimensions are split into ``m`` slices, each of which yields one list of partial scores per query (Cao and Wang,
"Efficient Top-K Query Calculation in Distributed Networks", 2004).

1. The top entries of each list are collected and fully scored. The k-th best score is a safe cutoff for the query.
2. The cutoff is sent to all lists. A candidate that reaches it scores at least ``cutoff / m`` in some list, so only
   entries that meet this uniform threshold are needed.
3. Candidates whose upper bound is below the cutoff are pruned, and the rest are scored exactly.

Queries and candidates are compared in tiles of bounded size. A tile holds all slices of its candidates, so the last
two phases run in the same task, and each tile emits at most k rows per query regardless of ties.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    transform,
    when,
)

from titlekit.llm import arrays
from titlekit.operators.ranking import top_n_per_group
from titlekit.operators.skew import size_aware_join
from titlekit.sources.scratch import StagedTable, stage_table

# Scores are clamped to this magnitude so that the bounds derived from them still fit in 64 bits.
_MAX_SCORE = 1 << 61
_MAX_EXACT_DOUBLE = 2.0**52
_NO_SCORE = -(1 << 62)
_SCORES_PER_BATCH = 1 << 20
_ELEMENTS_PER_TILE_SIDE = 1 << 21


def quantise(embedding: Column, scale: float) -> Column:
    """Quantise each component to ``floor(scale * x)``. Null and non-finite components become null."""

    def quantise_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < math.inf, floor(scaled))

    return transform(embedding, quantise_component)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    slices: int = 2,
    tile: tuple[int, int] | None = None,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and an integer array ``vector``; other columns are ignored. ``tile`` is the
    approximate number of queries and candidates per task, computed by ``tile_shape`` by default. Ties are broken by
    the smaller id, and a query never matches its own id.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the greatest vector.
    Shorter vectors are zero-padded. To avoid overflow, the score of each slice is clamped to a magnitude of
    2^61 divided by ``slices``.
    """
    queries, candidates = _stage_valid_vectors(queries), _stage_valid_vectors(
        candidates
    )
    num_dims = max(side.metrics["width"] or 1 for side in (queries, candidates))
    cores = queries.rows.sparkSession.sparkContext.defaultParallelism
    tile = tile or tile_shape(queries.count, candidates.count, num_dims, k, cores)
    row_blocks, col_blocks = (
        max(1, math.ceil(side.count / size))
        for side, size in zip((queries, candidates), tile)
    )
    scorer = _TileScorer(k, slices)

    def run_phase(
        query_df: DataFrame, phase: Callable[[pa.Table, pa.Table], pa.Table]
    ) -> DataFrame:
        left = _replicate_to_tiles(
            query_df, "tile_row", row_blocks, "tile_column", col_blocks
        )
        right = _replicate_to_tiles(
            candidates.rows, "tile_column", col_blocks, "tile_row", row_blocks
        )
        tiles = left.groupBy("tile_row", "tile_column").cogroup(
            right.groupBy("tile_row", "tile_column")
        )
        score_tile = arrays.pickle_by_value(
            lambda tile_queries, tile_candidates: phase(tile_queries, tile_candidates)
        )
        scored = tiles.applyInArrow(
            score_tile, "query_id bigint, vec_id bigint, score bigint"
        )
        return top_n_per_group(scored, ["query_id"], [desc("score"), "vec_id"], k)

    initial_top_k = run_phase(queries.rows, scorer.heads)
    cutoffs = stage_table(
        initial_top_k.filter(col("position") == k).selectExpr(
            "query_id AS vec_id", "score AS cutoff"
        )
    )
    top_k = run_phase(
        size_aware_join(queries.rows, cutoffs, "vec_id", "left"), scorer.resolve
    )
    return top_k.select("query_id", col("position").alias("rank"), "vec_id", "score")


def tile_shape(
    num_queries: int, num_candidates: int, num_dims: int, k: int, cores: int
) -> tuple[int, int]:
    """Return the largest query and candidate counts per tile that fit in a task and still give each core a tile.

    Each side is replicated once per block of the other, so shuffle volume is lowest when tiles are large and both
    sides hold the same number of elements. A query's size includes its results, at three elements each.
    """
    query_size = num_dims + 3 * k
    elements = min(
        _ELEMENTS_PER_TILE_SIDE,
        math.isqrt(num_queries * query_size * num_candidates * num_dims // cores),
    )
    return max(1, elements // query_size), max(1, elements // num_dims)


def _stage_valid_vectors(vectors: DataFrame) -> StagedTable:
    typed = vectors.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    valid = typed.filter(isnotnull("vec_id") & forall("vector", isnotnull))
    return stage_table(
        valid.groupBy("vec_id").agg(F.max("vector").alias("vector")),
        width=F.max(F.size("vector")),
    )


def _replicate_to_tiles(
    vectors: DataFrame,
    block_col: str,
    num_blocks: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Hash-partition vectors into blocks and replicate each vector once per block of the other side."""
    partitioned = vectors.withColumn(block_col, pmod(F.hash("vec_id"), lit(num_blocks)))
    return partitioned.withColumn(
        replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
    )


@dataclass(frozen=True)
class _TileScorer:
    """Runs the TPUT phases on a single tile."""

    k: int
    slices: int

    def heads(self, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        """Phase 1: score the top candidates of each partial score list."""

        def select_top(_: slice, partial_scores: np.ndarray) -> np.ndarray:
            depth = min(self.k + 1, partial_scores.shape[2])
            selected = np.zeros(partial_scores.shape[1:], bool)
            for slice_scores in partial_scores:
                np.put_along_axis(
                    selected,
                    np.argpartition(slice_scores, -depth)[:, -depth:],
                    True,
                    axis=1,
                )
            return selected

        return self._best_of(queries, candidates, select_top)

    def resolve(self, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        """Phases 2 and 3: score candidates that meet the uniform threshold in any slice and may reach the cutoff."""
        cutoffs = queries["cutoff"].fill_null(_NO_SCORE).to_numpy()[:, None]
        thresholds = -(-cutoffs // self.slices)

        def select_by_upper_bound(
            batch: slice, partial_scores: np.ndarray
        ) -> np.ndarray:
            meets_threshold = partial_scores >= thresholds[batch]
            upper_bounds = np.where(
                meets_threshold, partial_scores, thresholds[batch] - 1
            ).sum(axis=0)
            return meets_threshold.any(axis=0) & (upper_bounds >= cutoffs[batch])

        return self._best_of(queries, candidates, select_by_upper_bound, cutoffs[:, 0])

    def _best_of(
        self,
        queries: pa.Table,
        candidates: pa.Table,
        selector: Callable[[slice, np.ndarray], np.ndarray],
        cutoffs: np.ndarray | None = None,
    ) -> pa.Table:
        """Compute full scores for the selected candidates and keep the top ``k`` per query."""
        query_ids = queries["vec_id"].to_numpy()
        vec_ids = candidates["vec_id"].to_numpy()
        results = [np.zeros((3, 0), np.int64)]
        for batch, partial_scores in self._partial_scores(queries, candidates):
            rows, columns = np.nonzero(
                selector(batch, partial_scores) & (query_ids[batch, None] != vec_ids)
            )
            entries = np.stack(
                [
                    query_ids[batch][rows],
                    vec_ids[columns],
                    partial_scores[:, rows, columns].sum(axis=0),
                ]
            )
            if cutoffs is not None:
                entries = entries[:, entries[2] >= cutoffs[batch][rows]]
            entries = entries[:, np.lexsort([entries[1], -entries[2], entries[0]])]
            results.append(
                entries[
                    :,
                    np.arange(entries.shape[1])
                    - np.searchsorted(entries[0], entries[0])
                    < self.k,
                ]
            )
        return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])

    def _partial_scores(
        self, queries: pa.Table, candidates: pa.Table
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each batch of queries with its partial scores, indexed by slice, query and candidate."""
        if not candidates.num_rows:
            return
        vectors = _to_matrix(
            pa.concat_arrays([*queries["vector"].chunks, *candidates["vector"].chunks])
        )
        doubles = vectors.astype(np.float64)
        num_queries = queries.num_rows
        limit = _MAX_SCORE // self.slices
        doubles_are_exact = np.square(doubles).sum(axis=1).max() < _MAX_EXACT_DOUBLE

        def score_slice(
            batch: slice, ints: np.ndarray, floats: np.ndarray
        ) -> np.ndarray:
            approx = floats[batch] @ floats[num_queries:].T
            if doubles_are_exact:
                return approx.astype(np.int64)
            return np.select(
                [approx >= limit, approx <= -limit],
                [limit, -limit],
                ints[batch] @ ints[num_queries:].T,
            )

        dim_slices = list(
            zip(
                *(
                    np.array_split(matrix, self.slices, axis=1)
                    for matrix in (vectors, doubles)
                )
            )
        )
        batch_size = max(1, _SCORES_PER_BATCH // candidates.num_rows)
        for start in range(0, num_queries, batch_size):
            batch = slice(start, min(start + batch_size, num_queries))
            yield batch, np.stack(
                [score_slice(batch, *dim_slice) for dim_slice in dim_slices]
            )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
