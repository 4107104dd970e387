"""Correlation and linear regression for pairs of numeric columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    explode,
    expr,
    inline,
    lit,
    regr_slope,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from titlekit.operators.split_window import RankRange, SplitWindow


def correlate(
    df: DataFrame, pairs: Mapping[str, tuple[str, str]], spread_by: str
) -> DataFrame:
    """Compute ``row_count``, ``pearson``, ``spearman``, ``slope`` and ``intercept`` for each named (x, y) ``pair``.

    Rows where either value is null are skipped. ``spearman`` uses exact ranks, with ties assigned their average rank.
    A statistic is null if a constant column makes it undefined. All pairs are computed in the same three passes.
    """

    def build_point(name: str, x: str, y: str) -> Column:
        return struct(lit(name), x, y).cast(
            "struct<pair: string, x: double, y: double>"
        )

    stacked = inline(
        array(*[build_point(name, *columns) for name, columns in pairs.items()])
    )
    points_df = df.select(col(spread_by).alias("spread"), stacked).filter(
        "x IS NOT NULL AND y IS NOT NULL"
    )
    rank_ranges_df = SplitWindow.add_per_column(
        points_df,
        ["pair"],
        "spread",
        x_rank=("x", RankRange()),
        y_rank=("y", RankRange()),
    )
    ranked_df = rank_ranges_df.withColumns(
        {
            rank: expr(f"({rank}.first + {rank}.last) / 2")
            for rank in ("x_rank", "y_rank")
        }
    )
    pair_names_df = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(pairs))).alias("pair")
    )

    slope = when(_is_non_constant("x"), regr_slope("y", "x"))
    return (
        ranked_df.unionByName(pair_names_df, allowMissingColumns=True)
        .groupBy("pair")
        .agg(
            count("x").alias("row_count"),
            _safe_pearson("x", "y").alias("pearson"),
            _safe_pearson("x_rank", "y_rank").alias("spearman"),
            slope.alias("slope"),
            (avg("y") - slope * avg("x")).alias("intercept"),
        )
    )


def _is_non_constant(column: str) -> Column:
    return F.min(column) < F.max(column)


def _safe_pearson(x: str, y: str) -> Column:
    """Compute the Pearson correlation, returning null for a constant column where ``corr`` would fail."""
    return when(
        _is_non_constant(x) & _is_non_constant(y),
        try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)),
    )
