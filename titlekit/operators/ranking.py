"""Dense ranking and top-N queries. Nulls sort last in descending order and first in ascending order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    get,
    isnull,
    lit,
    min_by,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
)

from titlekit.operators.skew import lookup_join
from titlekit.operators.split_window import DenseRank, SplitWindow
from titlekit.settings import TOP_N
from titlekit.sources.scratch import stage_table

_BUCKETS_PER_POSITION = 25


def sort_few(rows: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort the small result of a selective filter.

    A global sort reads its input twice, first to sample range boundaries. Shuffling beforehand avoids the second scan.
    """
    return rows.hint("rebalance").orderBy(*order_by)


def get_top_n(
    rows: DataFrame,
    metric_col: str,
    *,
    size: int = TOP_N,
    descending: bool = True,
    tiebreak_col: str = "id",
) -> DataFrame:
    """Return the top ``size`` rows ordered by ``metric_col``, with their dense ``rank``.

    The limit is applied before ranking. This leaves the ranks of the top rows unchanged, and each task only
    keeps a small heap.
    """
    sort_order = desc(metric_col) if descending else asc(metric_col)
    top_df = rows.orderBy(sort_order, tiebreak_col).limit(size)
    return top_df.withColumn("rank", dense_rank().over(Window.orderBy(sort_order)))


def with_dense_rank(
    rows: DataFrame,
    metric_col: str,
    *,
    partition_by: Sequence[str] = (),
    descending: bool = True,
    output_col: str = "rank",
    keep: Sequence[str] = (),
    spread_by: str = "id",
) -> DataFrame:
    """Add the dense rank by ``metric_col``, globally or within groups of any size.

    ``keep`` selects the output columns; empty means all. ``spread_by`` is used for salting and can be any column
    that varies among tied rows.
    """
    ranked_df = SplitWindow(rows, [metric_col], partition_by, spread_by).add(
        rows, _rank=DenseRank(metric_col, descending)
    )
    ranked_df = ranked_df.withColumn(output_col, col("_rank").cast("int")).drop("_rank")
    return ranked_df.select(*keep) if keep else ranked_df


def top_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    size: int = TOP_N,
) -> DataFrame:
    """Return the first ``size`` rows of each group, with their 1-based ``position``.

    For limits of up to 1,000 rows Spark also applies the limit before the shuffle, so even a very large group
    shuffles only ``size`` rows per task.
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return rows.withColumn("position", position).filter(f"position <= {size}")


def top_n_per_large_group(
    rows: DataFrame,
    group_col: str,
    score_col: str,
    size: int = TOP_N,
    tiebreak_col: str = "id",
) -> DataFrame:
    """Return the ``size`` highest-scoring rows of each non-null group, with their ``position`` and ``group_size``.

    The pass that counts a group also hashes its rows into buckets and records a lower bound on each bucket's best
    row. At least ``size`` rows meet the ``size``-th best bound, so rows below that threshold are pruned before sorting.
    """
    thresholds = stage_table(
        _compute_score_thresholds(rows, group_col, score_col, size, tiebreak_col)
    )
    above_threshold = -col(score_col) < col("_bar.negated_score")
    passes_tiebreak = (-col(score_col) == col("_bar.negated_score")) & (
        col(tiebreak_col) <= col("_bar.tie_break")
    )
    candidates = lookup_join(rows, thresholds, [group_col], tiebreak_col).filter(
        isnull("_bar") | above_threshold | passes_tiebreak
    )
    return top_n_per_group(
        candidates.drop("_bar"), [group_col], [desc(score_col), tiebreak_col], size
    )


def _compute_score_thresholds(
    rows: DataFrame, group_col: str, score_col: str, size: int, tiebreak_col: str
) -> DataFrame:
    """Compute each group's ``group_size`` and ``_bar``, its ``size``-th best bucket bound (null if it has too few)."""
    # When many rows tie for the top score, a bucket's first row by tiebreaker often has it, giving a tight bound.
    first_has_max_score = min_by(score_col, tiebreak_col) == F.max(score_col)
    tiebreak_bound = when(first_has_max_score, F.min(tiebreak_col)).otherwise(
        F.max(tiebreak_col)
    )
    bucket_bound = struct(
        (-F.max(score_col)).alias("negated_score"), tiebreak_bound.alias("tie_break")
    )
    return (
        rows.groupBy(
            group_col, pmod(F.hash(tiebreak_col), lit(_BUCKETS_PER_POSITION * size))
        )
        .agg(
            when(count(score_col) > 0, bucket_bound).alias("mark"),
            count("*").alias("lane_size"),
        )
        .groupBy(group_col)
        .agg(
            get(sort_array(collect_list("mark")), size - 1).alias("_bar"),
            F.sum("lane_size").alias("group_size"),
        )
    )
