"""Range bucketing of a sort key into numbered bands of roughly equal size.

Unlike a ``repartitionByRange`` partition, a band is a deterministic function of the key, so it is stable across
passes over the data and task retries.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from titlekit.session import shuffle_partitions, estimate_task_count

MAX_BOUNDARIES = 16384

# Hash partitioning distributes bands unevenly, so use several per task and scale that number with the row count.
_MIN_BOUNDARIES_PER_TASK = 4
_MAX_BOUNDARIES_PER_TASK = 32
_ROWS_PER_BOUNDARY = 4096

_SAMPLES_PER_BOUNDARY = 16
_INITIAL_SAMPLE_SIZE = 1024
_ROW_INDEX_MASK = (1 << 33) - 1

# The default JSON format truncates timestamps to milliseconds.
_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_JSON_TIMESTAMP_OPTIONS = f"map('timestampFormat', '{_TIMESTAMP_FORMAT}XXX', 'timestampNTZFormat', '{_TIMESTAMP_FORMAT}')"


@dataclass(frozen=True)
class RangeBoundaries:
    """Distinct struct keys in ascending order, stored as JSON that Spark folds into a single constant."""

    points: Sequence[str]
    key_fields: str

    @classmethod
    def sample(cls, df: DataFrame, key: Column) -> RangeBoundaries:
        """Estimate fewer than ``MAX_BOUNDARIES`` evenly spaced quantiles of ``key`` from a bounded, one-pass sample.

        No upfront count is needed. Each task lowers its sampling rate as it reads more rows and weights the sampled
        rows to compensate. These get exponentially distributed priorities with their weight as the rate. The lowest
        priorities form the final sample and give an estimate of the row count.
        """
        spark = df.sparkSession
        keys_df = df.select(key.alias("key"))
        weight_expr = f"greatest(1, (monotonically_increasing_id() & {_ROW_INDEX_MASK}) / {_INITIAL_SAMPLE_SIZE}) AS weight"
        downsampled_df = keys_df.selectExpr("key", weight_expr).filter(
            "rand(1000003) * weight < 1"
        )
        num_buckets = min(
            shuffle_partitions(spark), MAX_BOUNDARIES // _MAX_BOUNDARIES_PER_TASK
        )
        priorities_df = downsampled_df.selectExpr(
            "key", "-ln(1 - rand(20000003)) / weight AS lot"
        )
        rank_expr = f"row_number() OVER (PARTITION BY pmod(hash(lot), {num_buckets}) ORDER BY lot) AS place"
        sample_df = priorities_df.selectExpr("*", rank_expr).filter(
            f"place <= {_MAX_BOUNDARIES_PER_TASK * _SAMPLES_PER_BOUNDARY}"
        )

        min_bands = _MIN_BOUNDARIES_PER_TASK * estimate_task_count(spark, 0)
        max_bands = _MAX_BOUNDARIES_PER_TASK * num_buckets
        num_bands_expr = f"least(greatest(try_divide(count(*), 2 * avg(lot)) / {_ROWS_PER_BOUNDARY}, {min_bands}), {max_bands}) AS bands"
        quantiles_expr = "filter(sample, (_, place) -> place > 0 AND place % ceil(size(sample) / bands) = 0)"
        collected_df = sample_df.selectExpr(
            "sort_array(collect_list(key)) AS sample", num_bands_expr
        )
        boundaries_df = collected_df.selectExpr(
            f"transform(array_distinct({quantiles_expr}), cut -> to_json(cut, {_JSON_TIMESTAMP_OPTIONS}))"
        )
        return cls(boundaries_df.first()[0], keys_df.schema["key"].dataType.toDDL())

    def distinct_values(self, field: str) -> list:
        """Return the sorted distinct values of a key field across the boundaries. The field must not be null."""
        return sorted({json.loads(point)[field] for point in self.points})

    def with_band(self, df: DataFrame, key: str, band_col: str) -> DataFrame:
        """Add ``band_col``: twice the number of boundaries below ``key``, plus one if the key equals a boundary.

        The binary search is unrolled into one projection per bit, because Spark has no codegen for a loop in a lambda.
        """
        strides = [2**level for level in reversed(range(len(self.points).bit_length()))]
        comparisons = [
            (self.points[stride - 1 :: 2 * stride], "<") for stride in strides
        ] + [(self.points, "=")]
        df = df.withColumn(band_col, lit(0))
        for points, operator in comparisons:
            bit_expr = (
                f"if(get({self._constant(points)}, {band_col}) {operator} {key}, 1, 0)"
            )
            df = df.withColumn(band_col, expr(f"shiftleft({band_col}, 1) | {bit_expr}"))
        return df

    def _constant(self, points: Sequence[str]) -> str:
        """Build the SQL for a constant array of boundaries. A binary literal avoids escaping strings in the keys."""
        json_array = f"[{','.join(points)}]"
        return f"from_json(string(X'{json_array.encode().hex()}'), 'array<struct<{self.key_fields}>>', {_JSON_TIMESTAMP_OPTIONS})"
