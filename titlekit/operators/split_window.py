"""Window functions over groups that are too large for one task.

``Window.partitionBy`` sends each group to a single task. This module instead range-partitions the rows into
bands of roughly equal size using sampled boundaries, and evaluates the window within each band. A group that
spans a boundary also gets one partial aggregate per band, from which each band's carry (the contribution of
the other bands) is computed. The results are exact for any choice of boundaries.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    dense_rank,
    desc,
    expr,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    rank,
    row_number,
    struct,
    when,
    xxhash64,
)

from titlekit.operators.bands import RangeBoundaries
from titlekit.session import shuffle_partitions
from titlekit.sources.scratch import stage_table

VALUE = "_value"

# Number of salt buckets per task for rows that tie on a hot sort key.
_BUCKETS_PER_TASK = 16


class WindowFunction(ABC):
    """A window function split into three phases so that it can be computed per band."""

    @abstractmethod
    def summarise(self, sort_key: Column) -> Column:
        """Return the partial aggregate of one band that the other bands depend on."""

    @abstractmethod
    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        """Compute a band's carry from its group's partial aggregates, which ``summary_window`` orders by band."""

    @abstractmethod
    def evaluate(self, carry: Column, band_window: WindowSpec) -> Column:
        """Compute the result for each row. ``carry`` is null for a group that lies within a single band."""


class SplitWindow:
    """A window's partitioning and ordering, with range boundaries sampled from ``rows``.

    Nulls sort first. Ties in ``order_by`` are supported for :class:`DenseRank` and :class:`RankRange`. Set
    ``spread_by`` to a column that varies among tied rows to also salt a hot sort key across all tasks.
    """

    def __init__(
        self,
        rows: DataFrame,
        order_by: Sequence[str],
        partition_by: Sequence[str] = (),
        spread_by: str | None = None,
    ):
        self._order_by = list(order_by)
        self._partition_by = list(partition_by)
        self._key = struct(xxhash64(lit(0), *partition_by).alias("_group"), *order_by)
        self._cuts = RangeBoundaries.sample(rows, self._key)

        num_buckets = _BUCKETS_PER_TASK * shuffle_partitions(rows.sparkSession)
        salt_bucket = pmod(F.hash(spread_by), lit(num_buckets)) if spread_by else lit(0)
        self._lane = when(_in_tie_band(), salt_bucket).otherwise(0)

    def add(self, rows: DataFrame, **window_funcs: WindowFunction) -> DataFrame:
        """Add one column per window function to ``rows``, which need not be the DataFrame that was sampled."""
        banded_df = self._banded(rows)
        return self._evaluate(
            banded_df, self._carries(banded_df, window_funcs), window_funcs
        )

    @classmethod
    def add_per_column(
        cls,
        rows: DataFrame,
        partition_by: Sequence[str],
        spread_by: str,
        **window_funcs: tuple[str, WindowFunction],
    ) -> DataFrame:
        """Apply window functions that each order by their own numeric column, which they reference as ``VALUE``.

        The columns are unpivoted into groups of one window, so they share one sampling pass and one aggregation pass.
        """
        order_cols = [col(column).cast("double") for column, _ in window_funcs.values()]
        unpivoted_df = rows.select(
            *partition_by, posexplode(array(*order_cols)).alias("_column", VALUE)
        )
        window = cls(unpivoted_df, [VALUE], [*partition_by, "_column"], spread_by)
        carries = stage_table(
            window._carries(
                window._banded(unpivoted_df),
                {name: func for name, (_, func) in window_funcs.items()},
            )
        )
        for col_idx, (name, (_, window_func)) in enumerate(window_funcs.items()):
            banded_df = window._banded(
                rows.withColumns({"_column": lit(col_idx), VALUE: order_cols[col_idx]})
            )
            rows = window._evaluate(banded_df, carries.rows, {name: window_func})
        return rows.drop("_column", VALUE)

    def _evaluate(
        self,
        banded_df: DataFrame,
        carries: DataFrame,
        window_funcs: dict[str, WindowFunction],
    ) -> DataFrame:
        carry_cols = {name: col(f"_carried.{name}") for name in window_funcs}
        join_conditions = [
            col(name).eqNullSafe(col("_carried_to")[name])
            for name in (*self._partition_by, "_band")
        ]

        # Each boundary adds at most three bands to its group, so at most 3 * MAX_BOUNDARIES rows are broadcast.
        joined_df = banded_df.join(broadcast(carries), join_conditions, "left")

        # Presorting on one column uses a cheap radix sort and leaves little work for the window's slower sort.
        partition_cols = ["_band", "_lane", *self._partition_by]
        presorted_df = (
            joined_df.withColumn("_lane", self._lane)
            .repartition(*partition_cols)
            .sortWithinPartitions(self._order_by[0])
        )
        band_window = Window.partitionBy(*partition_cols).orderBy(*self._order_by)
        result_cols = {
            name: func.evaluate(carry_cols[name], band_window)
            for name, func in window_funcs.items()
        }
        return presorted_df.withColumns(result_cols).drop(
            "_key", "_band", "_lane", "_carried", "_carried_to"
        )

    def _banded(self, rows: DataFrame) -> DataFrame:
        return self._cuts.with_band(rows.withColumn("_key", self._key), "_key", "_band")

    def _carries(
        self, banded_df: DataFrame, window_funcs: dict[str, WindowFunction]
    ) -> DataFrame:
        """Return one row per band of each group split by a boundary, with the carry for every window function."""
        split_groups = (
            ", ".join(map(str, self._cuts.distinct_values("_group"))) or "NULL"
        )
        summaries = (
            banded_df.filter(f"_key._group IN ({split_groups})")
            .groupBy(*self._partition_by, "_band")
            .agg(
                *[
                    func.summarise(col("_key")).alias(f"_{name}")
                    for name, func in window_funcs.items()
                ]
            )
        )
        summary_window = Window.partitionBy(*self._partition_by).orderBy("_band")
        carry_cols = [
            func.carry(col(f"_{name}"), summary_window).alias(name)
            for name, func in window_funcs.items()
        ]
        return summaries.select(
            struct(*self._partition_by, "_band").alias("_carried_to"),
            struct(*carry_cols).alias("_carried"),
        )


def _in_tie_band() -> Column:
    """Check whether the row is in an odd-numbered band, where all rows equal a boundary and therefore tie."""
    return expr("_band % 2 = 1")


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


class _CountBasedFunction(WindowFunction):
    """Base class whose carry holds the group's counts for the preceding bands, the current band and all bands."""

    def summarise(self, sort_key: Column) -> Column:
        return count("*")

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        preceding_count = F.sum(summary).over(summary_window) - summary
        total_count = F.sum(summary).over(_unbounded_frame(summary_window))
        return struct(
            preceding_count.alias("before"),
            summary.alias("size"),
            total_count.alias("total"),
        )

    @staticmethod
    def _before(carry: Column) -> Column:
        return coalesce(carry["before"], lit(0))


class RowNumber(_CountBasedFunction):
    """The 1-based row number within the group."""

    def evaluate(self, carry: Column, band_window: WindowSpec) -> Column:
        return self._before(carry) + row_number().over(band_window)


class GroupSize(_CountBasedFunction):
    """The number of rows in the row's group."""

    def evaluate(self, carry: Column, band_window: WindowSpec) -> Column:
        return coalesce(carry["total"], count("*").over(_unbounded_frame(band_window)))


class RankRange(_CountBasedFunction):
    """The ``first`` and ``last`` 1-based positions that the row and its ties occupy within the group."""

    def evaluate(self, carry: Column, band_window: WindowSpec) -> Column:
        preceding_count = self._before(carry)
        cumulative_count = when(_in_tie_band(), carry["size"]).otherwise(
            count("*").over(band_window)
        )
        return struct(
            (preceding_count + rank().over(band_window)).alias("first"),
            (preceding_count + cumulative_count).alias("last"),
        )


@dataclass(frozen=True)
class DenseRank(_CountBasedFunction):
    """The 1-based dense rank by ``column``, the window's only sort column. ``descending`` puts nulls last."""

    column: str
    descending: bool = False

    def summarise(self, sort_key: Column) -> Column:
        return count_distinct(self.column) + F.max(isnull(self.column).cast("int"))

    def evaluate(self, carry: Column, band_window: WindowSpec) -> Column:
        if not self.descending:
            return self._before(carry) + dense_rank().over(band_window)
        following_count = coalesce(
            carry["total"] - carry["before"] - carry["size"], lit(0)
        )
        return following_count + dense_rank().over(
            band_window.orderBy(desc(self.column))
        )


@dataclass(frozen=True)
class RunningSum(WindowFunction):
    """The cumulative sum of ``column`` through the current row; null until the first non-null value."""

    column: str

    def summarise(self, sort_key: Column) -> Column:
        return F.sum(self.column)

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.sum(summary).over(_preceding_frame(summary_window))

    def evaluate(self, carry: Column, band_window: WindowSpec) -> Column:
        local_sum = F.sum(self.column).over(
            band_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return coalesce(carry + local_sum, carry, local_sum)


@dataclass(frozen=True)
class Lag(WindowFunction):
    """The value of ``column`` in the previous row; null for a group's first row."""

    column: str

    def summarise(self, sort_key: Column) -> Column:
        return max_by(self.column, sort_key)

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return lag(summary).over(summary_window)

    def evaluate(self, carry: Column, band_window: WindowSpec) -> Column:
        is_first_in_band = lag("_band").over(band_window).isNull()
        return when(is_first_in_band, carry).otherwise(
            lag(self.column).over(band_window)
        )


@dataclass(frozen=True)
class Lead(WindowFunction):
    """The value of ``column`` in the next row; null for a group's last row."""

    column: str

    def summarise(self, sort_key: Column) -> Column:
        return min_by(self.column, sort_key)

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return lead(summary).over(summary_window)

    def evaluate(self, carry: Column, band_window: WindowSpec) -> Column:
        is_last_in_band = lead("_band").over(band_window).isNull()
        return when(is_last_in_band, carry).otherwise(
            lead(self.column).over(band_window)
        )
