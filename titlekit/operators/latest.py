"""Deduplication to the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` value for each key. Tied rows should be exact duplicates.

    Partial aggregation means each task shuffles at most one row per key, regardless of skew. In a streaming
    query, that one row per key is kept as state.
    """
    columns = [f"`{name}`" for name in rows.columns]
    latest = expr(
        f"max_by(struct({', '.join(columns)}), struct({', '.join(order_by)})) AS _latest"
    )
    output_exprs = [
        f"`{name}`" if name in keys else f"_latest.`{name}`" for name in rows.columns
    ]
    return rows.groupBy(*keys).agg(latest).selectExpr(*output_exprs)
