"""Detect benchmark passages in training documents by winnowing, in pure Spark SQL.

In each sliding window, the word k-gram with the smallest hash is selected as a fingerprint (Schleimer et al.,
"Winnowing: Local Algorithms for Document Fingerprinting", 2003). Identical windows select the same k-gram, so no shared
window is missed, while a text has only about one fingerprint per five words. Document fingerprints are joined with
benchmark fingerprints, and each hit is expanded to the windows that selected it, which are verified by exact match.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from titlekit.llm.corpus import key_documents, restore_columns, join_results
from titlekit.llm.expressions import let, positions, array_slice, split_words
from titlekit.llm.screening import bloom_filter_join
from titlekit.sources.scratch import StagedTable, stage_table

# All non-alphanumeric ASCII characters. Java matches enumerated characters many times faster than ranges.
_SEPARATOR_PATTERN = (
    "["
    + "".join(rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)


def plain_words(text: Column) -> Column:
    """Tokenize text, lowercasing ASCII letters and dropping ASCII punctuation. Null yields an empty array."""
    return split_words(
        translate(text, string.ascii_uppercase, string.ascii_lowercase),
        _SEPARATOR_PATTERN,
    )


@dataclass(frozen=True)
class Decontaminator:
    """Matches documents against every ``window``-word passage of each benchmark item; shorter items match in full.

    A document is contaminated if matched passages cover at least one in ``words_per_hit`` of its words.
    ``gram`` is the fingerprint length in words; it does not affect the result.
    """

    window: int = 13
    gram: int = 5
    words_per_hit: int = 20

    def mark(self, docs_df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
        """Add ``n_words``, ``n_hit``, ``item_ids`` (sorted as strings) and ``contaminated`` to every row.

        These replace input columns with the same names. ``benchmark_df`` needs ``item_id`` and ``text`` columns. Null
        text is treated as empty on both sides, and texts are never truncated. A document's result depends only on its
        text, regardless of its id or any duplicates. Item ids are deduplicated; an item with a null id counts towards
        ``n_hit`` but is omitted from ``item_ids``.
        """
        joined_df = join_results(
            key_documents(docs_df), self._findings(docs_df, benchmark_df)
        )
        counts_df = joined_df.withColumn(
            "n_words", size(plain_words(col("text"))).cast("bigint")
        )
        return restore_columns(
            counts_df.fillna({"n_hit": 0}),
            n_words=col("n_words"),
            n_hit=col("n_hit"),
            item_ids=coalesce("item_ids", array()),
            contaminated=self._is_contaminated(col("n_hit"), col("n_words")),
        )

    def drop_contaminated(
        self, docs_df: DataFrame, benchmark_df: DataFrame
    ) -> DataFrame:
        """Return the rows that ``mark`` would not flag, unchanged. Item ids are neither required nor collected."""
        no_ids_df = benchmark_df.select(lit(None).alias("item_id"), "text")
        df = join_results(
            key_documents(docs_df), self._findings(docs_df, no_ids_df)
        ).fillna({"n_hit": 0})
        return restore_columns(
            df.filter(
                ~self._is_contaminated(col("n_hit"), size(plain_words(col("text"))))
            )
        )

    def fingerprints(self, words: Column, span: int) -> Column:
        """Return each ``fingerprint`` with the ``first`` and ``last`` start in its run of ``span``-word windows."""

        def run_length_encode(minima: Column) -> Column:
            def is_boundary(pos: Column) -> Column:
                return ~get(minima, pos - 1).eqNullSafe(get(minima, pos - 2))

            def make_run(bounds: Column, run_number: Column) -> Column:
                first = bounds[run_number - 1]
                last = bounds[run_number] - 1
                return struct(
                    minima[first - 1].alias("fingerprint"),
                    first.alias("first"),
                    last.alias("last"),
                )

            boundaries = F.filter(positions(size(minima) + 1), is_boundary)
            return let(
                boundaries,
                lambda bounds: transform(
                    positions(size(bounds) - 1), lambda i: make_run(bounds, i)
                ),
            )

        k = min(self.gram, span)
        hashes = _sliding_reduce(words, k, xxhash64)
        return let(
            _sliding_reduce(
                hashes, span - k + 1, lambda *xs: least(*xs) if xs[1:] else xs[0]
            ),
            run_length_encode,
        )

    def _is_contaminated(self, n_hit: Column, n_words: Column) -> Column:
        return when(n_hit > 0, self.words_per_hit * n_hit >= n_words).otherwise(False)

    def _passages(self, benchmark_df: DataFrame) -> StagedTable:
        """Stage each distinct ``passage`` with its ``length``, ``item_ids`` and winnowing window size, ``span``.

        Short items are winnowed on a prefix whose length is a power of two, so documents need only a few window sizes.
        """

        def sliding_windows(words: Column) -> Column:
            width = least(size(words), lit(self.window))
            return transform(
                positions(size(words) - width + 1),
                lambda start: _extract_passage(words, start, width),
            )

        passage = explode(
            let(plain_words(col("text").cast("string")), sliding_windows)
        ).alias("passage")
        exploded_df = benchmark_df.select(
            col("item_id").cast("string"), passage
        ).filter("passage != ''")
        length = size(split("passage", " "))
        span = when(length == self.window, length).otherwise(
            F.pow(2, F.length(F.bin(length)) - 1).cast("int")
        )
        distinct_df = exploded_df.groupBy("passage").agg(
            collect_set("item_id").alias("item_ids")
        )
        return stage_table(
            distinct_df.withColumns({"length": length, "span": span}),
            spans=collect_set("span"),
        )

    def _findings(self, docs_df: DataFrame, benchmark_df: DataFrame) -> StagedTable:
        """Compute ``n_hit`` and ``item_ids`` by key for the documents that contain a benchmark passage."""
        passages = self._passages(benchmark_df)
        texts_df = key_documents(docs_df).drop("row")
        spans = sorted(passages.metrics["spans"]) or [self.window]

        by_span = [
            when(col("span") == span, self.fingerprints(split("passage", " "), span)[0])
            for span in spans
        ]
        lookup = stage_table(
            passages.rows.select(
                coalesce(*by_span).fingerprint.alias("fingerprint"), "length"
            ).distinct()
        )
        doc_words = plain_words(col("text"))
        doc_fingerprints = let(
            doc_words,
            lambda words: concat(*[self.fingerprints(words, span) for span in spans]),
        )
        matched_df = bloom_filter_join(
            texts_df.select("key", inline(doc_fingerprints)), lookup, "fingerprint"
        )
        hits = stage_table(
            matched_df.groupBy("key").agg(
                collect_set(struct("first", "last", "length")).alias("hits")
            )
        )

        candidates = let(
            doc_words,
            lambda words: flatten(
                transform("hits", lambda hit: _candidate_passages(words, hit))
            ),
        )
        candidates_df = bloom_filter_join(texts_df, hits, "key").select(
            "key", inline(candidates)
        )
        matches_by_key = bloom_filter_join(candidates_df, passages, "passage").groupBy(
            "key"
        )
        ranges = sort_array(
            collect_set(struct("start", (col("start") + col("length")).alias("end")))
        )
        item_ids = sort_array(array_distinct(flatten(collect_set("item_ids"))))
        return stage_table(
            matches_by_key.agg(
                _union_size(ranges).alias("n_hit"), item_ids.alias("item_ids")
            )
        )


def _sliding_reduce(
    values: Column, width: int, reduce: Callable[..., Column]
) -> Column:
    """Apply ``reduce`` to each sliding window of ``width`` values."""

    def reduce_windows(arr: Column) -> Column:
        starts = positions(size(arr) - width + 1)
        return transform(
            starts,
            lambda start: reduce(
                *[arr[start + offset] for offset in range(-1, width - 1)]
            ),
        )

    return let(values, reduce_windows)


def _extract_passage(words: Column, start: Column, length: Column) -> Column:
    return array_join(array_slice(words, start, length), " ")


def _candidate_passages(words: Column, hit: Column) -> Column:
    """Expand a fingerprint match into its candidate passages, as structs of ``start`` and ``passage``."""

    def make_candidate(start: Column) -> Column:
        return struct(
            start.alias("start"),
            _extract_passage(words, start, hit["length"]).alias("passage"),
        )

    return transform(sequence(hit["first"], hit["last"]), make_candidate)


def _union_size(ranges: Column) -> Column:
    """Count the positions covered by the union of ``ranges``, which must be sorted by start."""

    def merge_range(acc: Column, interval: Column) -> Column:
        max_end = greatest(acc.reach, interval.end)
        newly_covered = max_end - greatest(acc.reach, interval.start)
        return struct(
            max_end.alias("reach"), (acc.total + newly_covered).alias("total")
        )

    return aggregate(ranges, expr("struct(0 AS reach, 0L AS total)"), merge_range).total
