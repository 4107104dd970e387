"""Exact box plot statistics, computed without sorting or shuffling the raw values.

The first pass builds a log-scale histogram per group, which identifies the few bins that determine the result.
The second pass re-bins only their values at a million times the resolution. Refinement repeats until each of those
bins holds a single distinct value, which rarely takes a third pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, nanvl

from titlekit.operators.skew import lookup_join
from titlekit.sources.scratch import stage_table

_INITIAL_BIN_EXPR = "floor(signum(value) * log1p(abs(value)) * 512)"
_REFINED_BIN_EXPR = "floor((value - low) / (high - low) * 1048576)"
_QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# The (min, max) bounds of each Tukey fence, derived from the bounds on the quartiles.
_LOWER_FENCE = (
    "q1_low - 1.5 * (q3_high - q1_low)",
    "q1_high - 1.5 * (q3_low - q1_high)",
)
_UPPER_FENCE = (
    "q3_low + 1.5 * (q3_low - q1_high)",
    "q3_high + 1.5 * (q3_high - q1_low)",
)


def compute_box_plot_stats(
    df: DataFrame, group_col: str, value_col: str, spread_by: str
) -> DataFrame:
    """Compute ``value_count``, ``q1``, ``median``, ``q3``, both whiskers and ``outlier_count`` per non-null group.

    Outliers lie more than 1.5 * IQR below ``q1`` or above ``q3``. Whiskers extend to the most extreme non-outlier
    values and never end inside the box.
    """
    bins = _refine_bins(df, group_col, value_col, spread_by)
    is_inlier = f"low BETWEEN {_LOWER_FENCE[0]} AND {_UPPER_FENCE[0]}"
    return bins.groupBy(col("key").alias(group_col)).agg(
        F.sum("size").alias("value_count"),
        *[F.max(f"{quartile}_low").alias(quartile) for quartile in _QUARTILES],
        expr(f"min(least(if({is_inlier}, low, NULL), q1_low)) AS whisker_low"),
        expr(f"max(greatest(if({is_inlier}, high, NULL), q3_low)) AS whisker_high"),
        expr(f"sum(if({is_inlier}, 0, size)) AS outlier_count"),
    )


def _refine_bins(
    df: DataFrame, group_col: str, value_col: str, spread_by: str
) -> DataFrame:
    """Return bins (``low``, ``high``, ``size``), refined until all quartiles are exact and no bin spans a fence."""
    numeric_value = nanvl(col(value_col).cast("double"), lit(None)).alias("value")
    values = df.select(
        col(group_col).alias("key"), numeric_value, col(spread_by).alias("spread")
    )
    values = values.dropna(subset=["key", "value"]).selectExpr(
        "*", f"xxhash64(key, {_INITIAL_BIN_EXPR}) AS root"
    )

    def build_histogram(values_df: DataFrame, *sub_bin_exprs: str) -> DataFrame:
        grouped = values_df.groupBy("key", "root", *map(expr, sub_bin_exprs))
        bin_stats = grouped.agg(
            expr(
                "struct(min(value) AS low, max(value) AS high, count(*) AS size) AS cell"
            )
        )
        return bin_stats.select("key", "root", "cell.*")

    bins = build_histogram(values)
    while True:
        staged_bins = stage_table(_with_quartile_bounds(bins), open=count_if("is_open"))
        if not staged_bins.metrics["open"]:
            return staged_bins.rows
        bins_to_refine = staged_bins.narrowed(
            staged_bins.rows.filter("is_open").select("root", "low", "high")
        )
        values_to_rebin = lookup_join(
            values, bins_to_refine, ["root"], "spread"
        ).filter("value BETWEEN low AND high")
        bins = (
            staged_bins.rows.filter("NOT is_open")
            .select(bins.columns)
            .union(build_histogram(values_to_rebin, "low", _REFINED_BIN_EXPR))
        )


def _with_quartile_bounds(bins: DataFrame) -> DataFrame:
    """Add ``<name>_low`` and ``<name>_high`` bounds for each quartile, and flag bins to refine with ``is_open``."""
    preceding_count = "sum(size) OVER (PARTITION BY key ORDER BY low ROWS UNBOUNDED PRECEDING) - size AS before"
    cumulative_df = bins.selectExpr(
        "*", preceding_count, "sum(size) OVER (PARTITION BY key) AS total"
    )
    bounds = []
    refine_conditions = [
        f"high >= {fence_min} AND low <= {fence_max}"
        for fence_min, fence_max in (_LOWER_FENCE, _UPPER_FENCE)
    ]
    for name, quantile in _QUARTILES.items():
        index = f"(total - 1) * {quantile!r}D"
        contains_index = [
            f"{round_func}({index}) BETWEEN before AND before + size - 1"
            for round_func in ("floor", "ceil")
        ]
        refine_conditions += contains_index
        for edge in ("low", "high"):
            lower, upper = (
                f"max(if({condition}, {edge}, NULL)) OVER (PARTITION BY key)"
                for condition in contains_index
            )
            bounds.append(
                f"{lower} + ({upper} - {lower}) * ({index} % 1) AS {name}_{edge}"
            )
    return cumulative_df.selectExpr("*", *bounds).selectExpr(
        "*", f"low < high AND ({' OR '.join(refine_conditions)}) AS is_open"
    )
