"""Byte-level substring deduplication using suffix arrays built by prefix-free parsing.

A trigger is a short string whose rolling hash is below a fixed threshold, and a phrase extends to the end of the
next trigger. Phrase suffixes are therefore prefix-free, so corpus suffixes can be ordered by the rank of their phrase
suffix in the dictionary's suffix array, with ties broken by the rank of the remaining parse in the parse's suffix
array (Boucher et al., "Prefix-Free Parsing for Building Big BWTs", 2019). Repetitive text has a small dictionary,
and its suffixes are sorted as integer pairs.

Finding fixed-length duplicates only requires sorting to that depth, which allows the work to be distributed:

* Suffixes that match to that depth have the same first trigger. Each phrase is bucketed by its closing trigger,
  along with as much of the following parse as the depth requires, and each bucket is sorted independently.
* If there is no trigger within that depth, the string with the smallest hash is used, which bounds phrase length.
* Phrases whose context occurs in only one document cannot contain a duplicate and are filtered out before sorting.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, octet_length, substring, transform

from titlekit.llm import arrays
from titlekit.llm.common_grams import CommonGrams
from titlekit.llm.corpus import restore_columns
from titlekit.llm.pieces import (
    BUCKET_BYTES,
    PieceBatch,
    find_shared_hash_rows,
    total_span_length,
    gaps,
    with_repeated_spans,
)

_POSITION_BITS = 20
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_EXCLUDED_HASH = np.iinfo(np.uint64).max >> _POSITION_BITS
_WINDOWS_PER_PARSE = 1 << 16
_SUFFIXES_PER_SORT = 1 << 17


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 50,
    trigger: int = 10,
    spacing: int = 48,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove every sequence of ``length`` UTF-8 bytes that also occurs in a document with a smaller id.

    Triggers are ``trigger`` bytes long and occur roughly every ``spacing`` bytes; neither setting affects the result.
    Sequences are matched against the original input and never cross document boundaries. Every row is returned with
    ``n_bytes``, ``n_removed``, the maximal removed ``spans`` (zero-based, end exclusive) and ``kept_bytes``, which is
    binary because a span may split a multi-byte character. These overwrite input columns of the same names.

    Null text is treated as empty, and long text is never truncated. Rows with the same id are not deduplicated
    against each other, so duplicate rows get identical results. Rows with a null id are excluded from matching.
    """
    spans_df = with_repeated_spans(
        docs, PrefixFreeParse(length, min(trigger, length), spacing), bucket_bytes
    )
    raw, spans = col("raw"), col("spans")

    def extract_segment(gap: Column) -> Column:
        return substring(raw, gap["first"], gap["count"]).cast("string")

    return restore_columns(
        spans_df.withColumn("raw", col("text").cast("binary")),
        n_bytes=octet_length(raw).cast("bigint"),
        n_removed=total_span_length(spans),
        spans=spans,
        kept_bytes=concat_ws(
            "", transform(gaps(spans, octet_length(raw)), extract_segment)
        ).cast("binary"),
    )


@dataclass(frozen=True)
class PrefixFreeParse:
    """Splits text into pieces, each holding a phrase and the start of the following parse.

    A piece's anchor is the offset of its closing trigger.
    """

    window: int
    trigger: int
    spacing: int

    def expansion(self) -> float:
        return 1 + (self.window - 1) * max(
            1 / self.spacing, 2 / (self.window - self.trigger + 2)
        )

    def grams(self, texts: pa.Array) -> Iterable[np.ndarray]:
        data, offsets = arrays.flatten_texts(texts)
        return (
            np.unique(arrays.rolling_hashes(text, self.trigger))
            for text in np.split(data, offsets[1:-1])
        )

    def cut(self, texts: pa.Array, common_grams: CommonGrams) -> Iterator[PieceBatch]:
        data, offsets = arrays.flatten_texts(texts)
        for chunk_start in range(0, len(data) - self.window + 1, _WINDOWS_PER_PARSE):
            chunk = data[
                chunk_start : chunk_start + _WINDOWS_PER_PARSE + self.window - 1
            ]
            starts, anchors, keys = self._parse(
                chunk, offsets - chunk_start, common_grams
            )
            rows = np.searchsorted(offsets, chunk_start + starts, "right") - 1
            ends = np.append(starts[1:] + self.window - 1, len(chunk))
            lengths = np.minimum(ends, offsets[rows + 1] - chunk_start) - starts
            has_window = lengths >= self.window
            rows = rows[has_window]
            starts = starts[has_window]
            lengths = lengths[has_window]
            packed = arrays.copy_ranges(chunk, starts, lengths)
            yield PieceBatch(
                rows,
                chunk_start + starts - offsets[rows],
                lengths,
                anchors[has_window],
                keys[has_window],
                packed,
            )

    def repeats(
        self, texts: pa.Array, anchors: np.ndarray, doc_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Find duplicate windows by scanning the suffix array, where they are adjacent, in batches of triggers."""
        data, offsets = arrays.flatten_texts(texts)
        windows = arrays.fixed_width_windows(data, f"S{self.window}")
        rows = np.flatnonzero(self._may_repeat(data, offsets, anchors, doc_ids))
        trigger_hashes = arrays.hash_ranges(
            data, offsets[rows] + anchors[rows], np.full(len(rows), self.trigger)
        )
        order = np.argsort(trigger_hashes)
        bounds = np.append(
            np.flatnonzero(arrays.run_start_mask(trigger_hashes[order])), len(rows)
        )
        suffix_offsets = arrays.lengths_to_offsets(
            np.diff(offsets)[rows[order]] - self.window + 1
        )
        for runs in arrays.chunk_slices(suffix_offsets[bounds], _SUFFIXES_PER_SORT):
            batch = rows[order[bounds[runs.start] : bounds[runs.stop]]]
            piece_ids, positions, suffix_order = self.suffix_array(
                windows, offsets[batch], offsets[batch + 1], anchors[batch]
            )
            piece_ids = batch[piece_ids]
            is_run_start = arrays.run_start_mask(
                windows[(offsets[piece_ids] + positions)[suffix_order]]
            )
            duplicates = np.sort(
                suffix_order[
                    arrays.above_run_minimum(
                        doc_ids[piece_ids[suffix_order]], is_run_start
                    )
                ]
            )
            yield piece_ids[duplicates], positions[duplicates]

    def suffix_array(
        self,
        windows: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        anchors: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the piece index and position of each suffix that starts a window, and the suffixes' sort order."""
        sizes = anchors + self.trigger
        entries, parse = _rank_strings(windows, starts, sizes)
        entry_ids, offsets = arrays.enumerate_segments(anchors[entries] + 1)
        _, dictionary_ranks = _rank_strings(
            windows,
            starts[entries][entry_ids] + offsets,
            sizes[entries][entry_ids] - offsets,
        )
        _, parse_ranks = _rank_strings(windows, starts + sizes, ends - starts - sizes)

        piece_ids, positions = arrays.enumerate_segments(
            ends - starts - self.window + 1
        )
        dictionary_indices = (
            arrays.lengths_to_offsets(anchors[entries] + 1)[parse[piece_ids]]
            + positions
        )
        return (
            piece_ids,
            positions,
            np.argsort(
                dictionary_ranks[dictionary_indices] * len(starts)
                + parse_ranks[piece_ids]
            ),
        )

    def _parse(
        self, data: np.ndarray, text_starts: np.ndarray, common_grams: CommonGrams
    ) -> tuple[np.ndarray, ...]:
        """Return the start, anchor and partition key of each phrase.

        A window containing only common n-grams becomes its own piece, keyed by the hash of the full window.
        """
        hashes = arrays.rolling_hashes(data, self.trigger)
        ranks = hashes >> _POSITION_BITS
        ranks[ranks < _EXCLUDED_HASH // self.spacing] = 0
        ranks[common_grams.holds(hashes)] = _EXCLUDED_HASH
        ranks_with_positions = ranks << _POSITION_BITS | np.arange(
            len(ranks), dtype=np.uint64
        )
        closing_triggers = arrays.sliding_minima(
            ranks_with_positions, self.window - self.trigger + 1
        )

        is_phrase_start = arrays.run_start_mask(closing_triggers)
        is_phrase_start[
            text_starts[(text_starts >= 0) & (text_starts < len(is_phrase_start))]
        ] = True
        starts = np.flatnonzero(is_phrase_start)
        trigger_positions = (closing_triggers[starts] & _POSITION_MASK).view(np.int64)
        keys = hashes[trigger_positions]
        is_excluded = ranks[trigger_positions] == _EXCLUDED_HASH
        keys[is_excluded] = arrays.hash_ranges(
            data, starts[is_excluded], np.full(is_excluded.sum(), self.window)
        )
        return starts, trigger_positions - starts, keys

    def _may_repeat(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        anchors: np.ndarray,
        doc_ids: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the pieces that may contain a duplicate window.

        Equal windows share their trigger and, on one side of it, at least half of their remaining bytes.
        """
        context_size = (self.window - self.trigger + 1) // 2
        is_candidate = np.zeros(len(anchors), bool)
        for starts in (offsets[:-1] + anchors - context_size, offsets[:-1] + anchors):
            rows = np.flatnonzero(
                (starts >= offsets[:-1])
                & (starts + context_size + self.trigger <= offsets[1:])
            )
            hashes = arrays.hash_ranges(
                data, starts[rows], np.full(len(rows), context_size + self.trigger)
            )
            is_candidate[rows[find_shared_hash_rows(hashes, doc_ids[rows])]] = True
        return is_candidate


def _rank_strings(
    windows: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct string in lexicographic order, and the dense rank of every string.

    Strings must not be longer than a window.
    """
    width = windows.itemsize
    padded = windows[starts].view(np.uint8).reshape(-1, width) * (
        np.arange(width) < sizes[:, None]
    )
    # Append the length to distinguish padding from actual zero bytes.
    keys = np.hstack([padded, sizes.astype(">u4").view(np.uint8).reshape(-1, 4)])
    return np.unique(
        keys.view(f"S{width + 4}").ravel(), return_index=True, return_inverse=True
    )[1:]
