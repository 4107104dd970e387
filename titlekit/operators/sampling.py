"""Deterministic fixed-size sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr


def complete_case_sample(
    df: DataFrame,
    columns: Sequence[str],
    size: int,
    *,
    key: str = "id",
    seed: int = 0,
    eligible: int | None = None,
) -> DataFrame:
    """Return a uniform sample of ``size`` rows with no nulls in ``columns``, or all such rows if there are fewer.

    The rows with the lowest hash of ``key`` are selected, so the sample does not depend on row order. If the number
    of complete rows is already known, pass it as ``eligible`` to skip the counting pass.
    """
    complete_df = df.select(key, *columns).filter(
        " AND ".join(f"`{name}` IS NOT NULL" for name in columns)
    )
    normalized_hash = expr(
        f"shiftrightunsigned(xxhash64(`{key}`, {seed}), 11) / power(2, 53)"
    )

    # Without this filter, every input split would send ``size`` rows to the single task that merges them. It keeps
    # 2 * size + 500 rows on average; the probability of keeping too few is below 1e-100.
    prefilter = (
        normalized_hash
        * (complete_df.select(count("*")).scalar() if eligible is None else eligible)
        <= 2 * size + 500
    )
    return complete_df.filter(prefilter).orderBy(normalized_hash, key).limit(size)
