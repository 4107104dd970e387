"""Helpers that keep joins and aggregations balanced under data skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    log2,
    pmod,
    sequence,
    xxhash64,
)

from titlekit.session import HOT_KEY_ROWS_CONF, limit, shuffle_partitions
from titlekit.sources.scratch import StagedTable, stage_table

# Expected number of sampled rows for a key at the hot-key threshold. This determines the sampling fraction.
_HOT_KEY_SAMPLE_COUNT = 100

# Hash partitioning assigns shards to tasks unevenly, so use several shards for each task's worth of rows.
_SHARDS_PER_TASK = 4
_KEY_HASH, _SHARD = "_key_hash", "_shard"


@dataclass(frozen=True)
class Salt:
    """Key salting for a skewed table, backed by a staged table of hot-key hashes and their shard counts.

    Which keys are treated as hot affects only how the work is distributed, never the result of a join.
    """

    keys: Sequence[str]
    hot: StagedTable | None = None

    @classmethod
    def find(
        cls,
        source: DataFrame | StagedTable,
        keys: Sequence[str],
        hot_rows: int | None = None,
    ) -> Salt:
        """Detect keys with more than roughly ``hot_rows`` rows. More frequent keys get more shards."""
        df = source.rows if isinstance(source, StagedTable) else source
        hot_rows = hot_rows or limit(df.sparkSession, HOT_KEY_ROWS_CONF)
        if isinstance(source, StagedTable) and source.count <= hot_rows:
            return cls(keys)

        sample_threshold = min(hot_rows, _HOT_KEY_SAMPLE_COUNT)
        sample_df = df.select(xxhash64(*keys).alias(_KEY_HASH)).sample(
            sample_threshold / hot_rows, seed=0
        )
        hot_key_counts = (
            sample_df.groupBy(_KEY_HASH).count().filter(col("count") > sample_threshold)
        )
        tasks_needed = F.pow(2, ceil(log2(col("count") / sample_threshold)))
        num_shards = _SHARDS_PER_TASK * least(
            tasks_needed, lit(shuffle_partitions(df.sparkSession))
        )
        hot_keys = stage_table(
            hot_key_counts.select(_KEY_HASH, num_shards.cast("int").alias(_SHARD))
        )
        return cls(keys, hot_keys if hot_keys.count else None)

    def on(self, *keys: str) -> Salt:
        """Return a copy that applies the same hot-key values to different key columns."""
        return replace(self, keys=keys)

    @property
    def join_keys(self) -> list[str]:
        """The join key columns, including the shard column if there are hot keys."""
        return [*self.keys, _SHARD] if self.hot else list(self.keys)

    def scatter(self, df: DataFrame, spread_by: str) -> DataFrame:
        """Assign each row of a hot key to one shard by hashing ``spread_by``, which should vary within the key."""
        return self._with_shard(
            df, lambda num_shards: pmod(F.hash(spread_by), num_shards)
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row of a hot key to all of that key's shards."""
        return self._with_shard(
            df, lambda num_shards: explode(sequence(lit(0), num_shards - 1))
        )

    def join(
        self, skewed_df: DataFrame, other: DataFrame, spread_by: str, how: str = "inner"
    ) -> DataFrame:
        """Perform a salted inner, left, semi or anti join of ``skewed_df`` with ``other``."""
        return (
            self.scatter(skewed_df, spread_by)
            .join(self.replicate(other), self.join_keys, how)
            .drop(_SHARD)
        )

    def _with_shard(
        self, df: DataFrame, shard_func: Callable[[Column], Column]
    ) -> DataFrame:
        """Add the shard column by applying ``shard_func`` to the shard count of each row's key."""
        if not self.hot:
            return df
        joined_df = size_aware_join(
            df.withColumn(_KEY_HASH, xxhash64(*self.keys)), self.hot, _KEY_HASH, "left"
        )
        return joined_df.withColumn(_SHARD, shard_func(coalesce(_SHARD, lit(1)))).drop(
            _KEY_HASH
        )


def size_aware_join(
    df: DataFrame, other: StagedTable, on: str, how: str = "inner"
) -> DataFrame:
    """Join with a staged table, broadcasting it if its measured size allows.

    Otherwise both sides are shuffled and adaptive query execution splits the skewed partitions. Unlike salting, this
    needs no extra pass over ``df`` and also distributes fully duplicate rows.
    """
    return df.join(
        broadcast(other.rows) if other.fits_broadcast() else other.rows, on, how
    )


def lookup_join(
    df: DataFrame,
    lookup: StagedTable,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    salt: Salt | None = None,
) -> DataFrame:
    """Join a skewed ``df`` with a lookup table that has one row per key.

    The lookup table is broadcast if its measured size allows. Otherwise the hot keys of ``df`` are salted. Callers
    that join the same DataFrame repeatedly can pass a precomputed ``salt``.
    """
    if lookup.fits_broadcast():
        return df.join(broadcast(lookup.rows), list(keys), how)
    return (salt or Salt.find(df, keys)).join(df, lookup.rows, spread_by, how)


def coalesce_to_parallelism(df: DataFrame) -> DataFrame:
    """Coalesce to no more partitions than are needed to keep the cluster busy, without a shuffle.

    Use this before building sketches: each task sends one sketch per group to a single reducer, so one task per
    input split would produce too many for a very large table.
    """
    spark = df.sparkSession
    return df.coalesce(
        max(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    )
