"""Mix sources to target weights using hash-based sampling thresholds.

Each document has a deterministic sampling hash (``draw``). A source contributes all of its documents for as many full
epochs as its target allows, plus one more copy of those whose hash is below the source's threshold. The threshold is
computed from a histogram of sizes by source and hash prefix, in which only the boundary bucket is refined further.
Documents are never sorted, and each task shuffles at most one histogram per source, regardless of the source's size.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    least,
    lit,
    posexplode,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)

from titlekit.llm.corpus import key_documents, restore_columns
from titlekit.llm.expressions import positions, split_words
from titlekit.operators.ranking import with_dense_rank
from titlekit.operators.skew import size_aware_join, lookup_join
from titlekit.sources.scratch import StagedTable, read_staged_tables, stage_table

_DRAW_BITS = 60
_BITS_PER_LEVEL = 12

# Takes one row per source, with ``source`` and ``source_size`` columns, and adds a ``weight`` column.
WeightFunction = Callable[[DataFrame], DataFrame]


def fixed_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a function that assigns weights by source name. The key None matches documents with a null source."""
    weight_cases = [
        when(col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", coalesce(*weight_cases, lit(float(default)))
    )


def cycling_weights(cycle: Sequence[float] = (1, 2, 3)) -> WeightFunction:
    """Return a function that assigns the ``cycle`` weights round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        sortable = sources.withColumn(
            "label", coalesce(concat(lit("0"), "source"), lit("1"))
        )
        ranked = with_dense_rank(sortable, "label", descending=False, spread_by="label")
        weight = array(*[lit(float(weight)) for weight in cycle])[
            (col("rank") - 1) % len(cycle)
        ]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


@dataclass(frozen=True)
class SourceMix:
    """Per-source sampling thresholds for one or more budgets. A smaller budget selects a subset of a larger one."""

    sizes: DataFrame
    quotas: StagedTable
    budgets: Sequence[float]
    seed: int

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weight_fn: WeightFunction,
        budgets: Sequence[float] = (1.0,),
        max_epochs: float = 3,
        size_fn: Callable[[Column], Column] = lambda text: size(split_words(text)),
        seed: int = 0,
    ) -> SourceMix:
        """Allocate each budget, given as a multiple of the corpus size, across the sources by weight.

        Targets are capped at ``max_epochs`` times the source size, and the excess is redistributed to the other
        sources by weight. Documents are never truncated, so a source misses its target by at most half a document.

        Documents with a null source are treated as a separate source. A null or empty text has size 0, and nothing is
        sampled from a source of size 0. Rows with the same id (including null) and text share a sampling hash: each
        counts towards the size, and they are sampled together as if they were one document. Other columns are ignored.
        """
        budgets = list(dict.fromkeys(map(float, budgets)))
        size_col = size_fn(col("text")).cast("bigint").alias("size")
        sizes = stage_table(
            _with_random_draw(docs, seed).select(
                "key.doc_id", "origin", "draw", size_col
            )
        ).rows
        totals = stage_table(
            sizes.groupBy("origin.source").agg(F.sum("size").alias("source_size")),
            all=F.sum("source_size"),
        )
        sources = stage_table(
            weight_fn(totals.rows).withColumn(
                "ceiling", col("source_size") * float(max_epochs)
            )
        ).rows

        sizes_per_weight = [
            lit(_solve_size_per_weight(sources, budget * (totals.metrics["all"] or 0)))
            for budget in budgets
        ]
        targets = sources.select(
            "*", posexplode(array(*sizes_per_weight)).alias("budget", "level")
        ).select(
            struct("source").alias("origin"),
            "budget",
            "source_size",
            least("ceiling", col("level") * col("weight")).alias("target"),
        )
        target_sql = "bigint(round(target))"
        remainders = targets.filter("source_size > 0").selectExpr(
            "origin", "budget", f"{target_sql} % source_size AS need"
        )
        quotas = targets.join(
            _find_sampling_thresholds(sizes, remainders), ["origin", "budget"], "left"
        ).fillna({"threshold": 0})
        epochs = expr(f"{target_sql} div greatest(source_size, 1)")
        return cls(
            sizes, stage_table(quotas.withColumn("epochs", epochs)), budgets, seed
        )

    def ledger(self, budget: float | None = None) -> DataFrame:
        """Return each document's copy count and sampled size for ``budget`` (default: the first budget)."""
        return self._with_copies(self.sizes, budget).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            expr("size * copies AS taken"),
            "origin.source",
            "copies",
        )

    def apply(self, docs: DataFrame, budget: float | None = None) -> DataFrame:
        """Return one row per sampled copy, with all input columns, for ``budget`` (default: the first budget)."""
        with_copies = self._with_copies(_with_random_draw(docs, self.seed), budget)
        return restore_columns(
            with_copies.select("row", explode(positions(col("copies"))))
        )

    def _with_copies(self, hashed_docs: DataFrame, budget: float | None) -> DataFrame:
        matches_budget = col("budget") == (
            0 if budget is None else self.budgets.index(budget)
        )
        copies = expr("int(epochs) + int(draw < threshold)")
        return (
            size_aware_join(hashed_docs, self.quotas, "origin")
            .filter(matches_budget)
            .withColumn("copies", copies)
        )


def _with_random_draw(docs: DataFrame, seed: int) -> DataFrame:
    """Key the documents, add the sampling hash ``draw``, and wrap the source in a struct for null-safe joins."""
    sampling_hash = shiftrightunsigned(xxhash64(lit(seed), "key"), 64 - _DRAW_BITS)
    return key_documents(docs).withColumns(
        {"origin": expr("struct(string(row.source) AS source)"), "draw": sampling_hash}
    )


def _solve_size_per_weight(sources: DataFrame, budget: float) -> float:
    """Solve for the size per unit of weight that exhausts the budget, with each source capped at its ``ceiling``."""
    size_per_weight = 0.0
    while True:
        is_capped = col("ceiling") <= size_per_weight * col("weight")
        capped_size = when(is_capped, col("ceiling"))
        uncapped_weight = when(~is_capped, col("weight"))
        allocated, remaining_weight = sources.agg(
            F.sum(capped_size), F.sum(uncapped_weight)
        ).first()
        next_estimate = (
            (budget - (allocated or 0.0)) / remaining_weight
            if remaining_weight
            else size_per_weight
        )
        if next_estimate <= size_per_weight:
            return size_per_weight
        size_per_weight = next_estimate


def _find_sampling_thresholds(sizes: DataFrame, remainders: DataFrame) -> DataFrame:
    """For each source and budget, find the hash ``threshold`` below which the total size is closest to ``need``."""
    preceding_rows = (
        Window.partitionBy("origin", "budget")
        .orderBy("prefix")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    pending = stage_table(remainders.withColumn("prefix", lit(0).cast("bigint")))
    levels = []
    for shift in range(_DRAW_BITS, 0, -_BITS_PER_LEVEL):
        prefixed = sizes.filter("size > 0").withColumn(
            "prefix", shiftright("draw", shift)
        )
        boundary_docs = lookup_join(prefixed, pending, ["origin", "prefix"], "draw")
        next_prefix = shiftright("draw", shift - _BITS_PER_LEVEL).alias("prefix")
        histogram = boundary_docs.groupBy("origin", "budget", "need", next_prefix).agg(
            F.sum("size").alias("size"),
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
        )
        remaining = histogram.withColumn(
            "need", col("need") - coalesce(F.sum("size").over(preceding_rows), lit(0))
        )
        levels.append(
            stage_table(
                remaining.filter("0 <= need AND need < size"),
                divisible=expr("count_if(low < high)"),
            )
        )
        if not levels[-1].metrics["divisible"]:
            break
        pending = stage_table(
            levels[-1].rows.filter("low < high").select(pending.rows.columns)
        )
    resolved = read_staged_tables(levels).filter("low = high")
    return resolved.selectExpr(
        "origin", "budget", "low + int(2 * need >= size) AS threshold"
    )
