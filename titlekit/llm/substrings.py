"""Word-level substring deduplication using super-k-mer partitioning.

The minimiser of a window is its word n-gram with the smallest hash. Consecutive windows usually share a minimiser,
so they are packed into one string (a super-k-mer) and shuffled to that minimiser's bucket. Each bucket unpacks and
sorts its windows, then compares candidate duplicates exactly (Li et al., "Memory Efficient Minimum Substring
Partitioning", 2013).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, flatten, size, transform

from titlekit.llm import arrays
from titlekit.llm.arrays import WordRanges
from titlekit.llm.common_grams import CommonGrams
from titlekit.llm.corpus import restore_columns
from titlekit.llm.expressions import array_slice, split_words
from titlekit.llm.pieces import (
    BUCKET_BYTES,
    PieceBatch,
    find_shared_hash_rows,
    total_span_length,
    gaps,
    with_repeated_spans,
)

_UINT64_MAX = np.iinfo(np.uint64).max
_WINDOWS_PER_SORT = 1 << 16


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    minimiser: int = 4,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the original input. Every
    row is returned with ``n_words``, ``n_removed``, the removed ``spans`` (zero-based word indices, end exclusive) and
    ``kept_text``, the remaining words joined by single spaces. These overwrite input columns of the same names.

    Null text is treated as empty, and long text is never truncated. Rows with the same id are not deduplicated
    against each other, so duplicate rows get identical results. Rows with a null id are excluded from matching.
    """
    spans_df = with_repeated_spans(
        docs, SuperKmers(window, min(minimiser, window)), bucket_bytes
    )
    words, spans = col("words"), col("spans")
    kept_segments = transform(
        gaps(spans, size(words)),
        lambda gap: array_slice(words, gap["first"], gap["count"]),
    )
    return restore_columns(
        spans_df.withColumn("words", split_words(col("text"))),
        n_words=size(words).cast("bigint"),
        n_removed=total_span_length(spans),
        spans=spans,
        kept_text=array_join(flatten(kept_segments), " "),
    )


@dataclass(frozen=True)
class SuperKmers:
    """Partitions word windows by minimiser, falling back to the full window hash if all of its n-grams are common."""

    window: int
    minimiser: int

    def expansion(self) -> float:
        return 1 + 2 * (self.window - 1) / (self.window - self.minimiser + 2)

    def grams(self, texts: pa.Array) -> Iterable[np.ndarray]:
        words = WordRanges.of(texts)
        rows, _, first_words = words.windows(self.minimiser)
        hashes = arrays.rolling_hashes(words.hashes(), self.minimiser)[first_words]
        return map(
            np.unique, np.split(hashes, np.flatnonzero(arrays.run_start_mask(rows)))
        )

    def cut(self, texts: pa.Array, common_grams: CommonGrams) -> Iterator[PieceBatch]:
        words = WordRanges.of(texts).single_spaced()
        word_hashes = words.hashes()
        gram_hashes = arrays.rolling_hashes(word_hashes, self.minimiser)
        gram_hashes[common_grams.holds(gram_hashes)] = _UINT64_MAX
        rows, positions, first_words = words.windows(self.window)
        keys = arrays.sliding_minima(gram_hashes, self.window - self.minimiser + 1)[
            first_words
        ]
        if _UINT64_MAX in keys:
            keys = np.where(
                keys == _UINT64_MAX,
                arrays.rolling_hashes(word_hashes, self.window)[first_words],
                keys,
            )

        run_starts = np.flatnonzero(arrays.run_start_mask(rows, keys))
        lengths = np.diff(run_starts, append=len(keys)) + self.window - 1
        for chunk in arrays.chunk_slices(
            arrays.lengths_to_offsets(lengths), arrays.SLICE_BYTES
        ):
            indices = run_starts[chunk]
            packed = arrays.copy_ranges(
                words.data, *_byte_ranges(words, first_words[indices], lengths[chunk])
            )
            yield PieceBatch(
                rows[indices],
                positions[indices],
                lengths[chunk],
                np.zeros_like(indices),
                keys[indices],
                packed,
            )

    def repeats(
        self, texts: pa.Array, anchors: np.ndarray, doc_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Find duplicate windows: sort by hash, then compare the bytes of those whose hash is in multiple documents."""
        data, offsets = arrays.flatten_texts(texts)
        rows, positions, starts, sizes, hashes = map(
            np.concatenate, zip(*self._unpacked(texts, offsets))
        )
        candidates = find_shared_hash_rows(hashes, doc_ids[rows])
        bounds = np.append(
            np.flatnonzero(arrays.run_start_mask(hashes[candidates])), len(candidates)
        )
        for runs in arrays.chunk_slices(bounds, _WINDOWS_PER_SORT):
            batch = candidates[bounds[runs.start] : bounds[runs.stop]]
            ranks = pc.rank(
                arrays.copy_ranges(data, starts[batch], sizes[batch]),
                tiebreaker="dense",
            ).to_numpy()
            order = np.argsort(ranks)
            is_duplicate = arrays.above_run_minimum(
                doc_ids[rows[batch[order]]], arrays.run_start_mask(ranks[order])
            )
            duplicates = np.sort(batch[order[is_duplicate]])
            yield rows[duplicates], positions[duplicates]

    def _unpacked(
        self, texts: pa.Array, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the piece index, word position, byte range and hash of every window, in batches."""
        for chunk in arrays.chunk_slices(offsets, arrays.SLICE_BYTES):
            words = WordRanges.of(texts[chunk])
            rows, positions, first_words = words.windows(self.window)
            starts, sizes = _byte_ranges(words, first_words, self.window)
            starts = (
                starts
                - words.starts[first_words - positions]
                + offsets[rows + chunk.start]
            )
            yield rows + chunk.start, positions, starts, sizes, arrays.rolling_hashes(
                words.hashes(), self.window
            )[first_words]


def _byte_ranges(
    words: WordRanges, first_words: np.ndarray, lengths: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    last_words = first_words + lengths - 1
    return (
        words.starts[first_words],
        words.starts[last_words] + words.sizes[last_words] - words.starts[first_words],
    )
