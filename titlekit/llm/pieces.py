"""Co-locate identical text windows without shuffling each window individually.

A scheme splits texts into overlapping pieces, each a run of consecutive windows that share a partition key. The key
depends only on a window's content, so identical windows land in the same bucket, where they are compared exactly.

Three things keep buckets small. The bucket count scales with the corpus. Identical pieces are deduplicated before the
shuffle, so a group of duplicates costs about as much as one text. Strings common to many documents are not used as keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    lit,
    sort_array,
    struct,
    zip_with,
)

from titlekit.llm import arrays
from titlekit.llm.blocks import (
    BLOCK_SCHEMA,
    DOC_KEY_COLUMNS,
    PIECE_SCHEMA,
    TRAINING_SAMPLE_SIZE,
    BlockCodec,
)
from titlekit.llm.common_grams import CommonGrams, find_common_grams
from titlekit.llm.corpus import key_documents, make_key, join_results
from titlekit.llm.screening import bloom_filter_join
from titlekit.session import HOT_KEY_ROWS_CONF, limit, shuffle_partitions
from titlekit.sources.scratch import stage_table

BUCKET_BYTES = 16 << 20

_COMMON_GRAM_SAMPLE_HITS = 20
_SPAN_SCHEMA = "doc_id bigint, text_hash bigint, start int, length int"


@dataclass(frozen=True)
class PieceBatch:
    """Pieces of a batch of texts. ``rows`` holds the index of each piece's source text."""

    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray
    keys: np.ndarray
    texts: pa.Array


class DedupScheme(Protocol):
    """Strategy for grouping windows of ``window`` units into pieces and comparing them within a bucket."""

    window: int

    def expansion(self) -> float:
        """Estimate the bytes of pieces produced per byte of input text."""

    def grams(self, texts: pa.Array) -> Iterable[np.ndarray]:
        """Return, for each text, the distinct hashes of the n-grams that could serve as partition keys."""

    def cut(self, texts: pa.Array, common: CommonGrams) -> Iterator[PieceBatch]:
        """Split the texts into pieces that contain every window exactly once."""

    def repeats(
        self, texts: pa.Array, anchors: np.ndarray, doc_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the piece index and offset of each window that also occurs in a document with a smaller id."""


def with_repeated_spans(
    docs: DataFrame, scheme: DedupScheme, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Key the documents and add ``spans``: the maximal ranges covered by windows found in an earlier document."""
    keyed_docs = _with_compact_keys(docs)
    texts = keyed_docs.filter("NOT key.anonymous").select(
        "key.doc_id", "key.text_hash", col("text").cast("binary")
    )
    text_bytes, common, codec = _profile_corpus(texts, scheme)
    num_tasks, num_buckets = plan_partitions(
        text_bytes * scheme.expansion() / bucket_bytes,
        shuffle_partitions(docs.sparkSession),
    )

    # Map-side deduplication depends on row order. Sort so that a retried task produces the same blocks.
    encode_partition = arrays.pickle_by_value(
        partial(_encode_blocks, scheme, common, codec, num_buckets, bucket_bytes)
    )
    encoded = texts.sortWithinPartitions(*DOC_KEY_COLUMNS).mapInArrow(
        encode_partition, BLOCK_SCHEMA
    )
    blocks = encoded.repartitionById(num_tasks, "bucket").sortWithinPartitions("bucket")
    spans = stage_table(
        _merge_document_spans(
            blocks.mapInArrow(
                partial(_find_repeated_spans, scheme, codec, bucket_bytes), _SPAN_SCHEMA
            )
        )
    )
    return join_results(keyed_docs, spans).withColumn(
        "spans", coalesce("spans", array())
    )


def plan_partitions(min_buckets: float, least_tasks: int) -> tuple[int, int]:
    """Return the task and bucket counts. Tasks process buckets sequentially, so only one has to fit in memory.

    The task count grows with the square root of the bucket count: 100 TB needs tens of millions of buckets, but only
    tens of thousands of tasks.
    """
    num_tasks = max(
        least_tasks, math.ceil(min_buckets / (1 + math.sqrt(min_buckets) // 8))
    )
    return num_tasks, num_tasks * max(1, math.ceil(min_buckets / num_tasks))


def total_span_length(spans: Column) -> Column:
    """Return the total length of the disjoint spans."""
    return aggregate(
        spans, lit(0).cast("bigint"), lambda total, span: total + span.end - span.start
    )


def gaps(spans: Column, length: Column) -> Column:
    """Return the ranges of ``length`` units not covered by sorted, disjoint spans, as 1-based ``first`` and ``count``."""
    starts = array_prepend(spans.end, 0)
    ends = array_append(spans.start, length)
    return zip_with(
        starts,
        ends,
        lambda start, end: struct(
            (start + 1).alias("first"), (end - start).alias("count")
        ),
    )


def find_shared_hash_rows(hashes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return the indices of rows whose hash occurs under more than one document id, sorted by hash."""
    order = np.argsort(hashes)
    is_run_start = arrays.run_start_mask(hashes[order])
    has_multiple_ids = np.logical_or.reduceat(
        arrays.run_start_mask(doc_ids[order]) & ~is_run_start,
        np.flatnonzero(is_run_start),
    )
    return order[has_multiple_ids[np.cumsum(is_run_start) - 1]]


def _with_compact_keys(docs: DataFrame) -> DataFrame:
    """Key the documents, zeroing the text hash for unique ids. This saves space because every piece carries its key."""
    keyed_docs = key_documents(docs).withColumn("doc_id", col("key.doc_id"))
    duplicate_ids = stage_table(
        keyed_docs.groupBy("doc_id")
        .agg(expr("count(*) > 1 AS is_shared"))
        .filter("is_shared")
    )
    key = make_key(col("doc_id"), expr("if(is_shared, key.text_hash, 0)"))
    return bloom_filter_join(keyed_docs, duplicate_ids, "doc_id", "left").select(
        key.alias("key"), "text", "row"
    )


def _profile_corpus(
    texts: DataFrame, scheme: DedupScheme
) -> tuple[int, CommonGrams, BlockCodec]:
    """Compute the total bytes, the n-grams to exclude as keys and a compression codec in one pass over the texts."""
    observation = Observation()
    hot_key_rows = limit(texts.sparkSession, HOT_KEY_ROWS_CONF)
    fraction = min(
        1.0,
        max(
            _COMMON_GRAM_SAMPLE_HITS / hot_key_rows,
            TRAINING_SAMPLE_SIZE / max(texts.count(), 1),
        ),
    )
    observed = texts.select("text").observe(
        observation, expr("zeroifnull(sum(octet_length(text))) AS bytes")
    )
    sample = stage_table(observed.sample(fraction, seed=1))
    common = find_common_grams(
        sample.rows,
        scheme.grams,
        math.ceil(fraction * hot_key_rows),
        _COMMON_GRAM_SAMPLE_HITS,
    )
    codec = BlockCodec.train(sample.rows)
    sample.discard()
    return observation.get["bytes"], common, codec


def _merge_document_spans(spans: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("start")
    spans = spans.withColumn("end", col("start") + col("length"))
    is_run_start = col("start") > F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_run_ids = spans.withColumn("opens", is_run_start).withColumn(
        "run", count_if("opens").over(doc_window)
    )
    runs = with_run_ids.groupBy(*DOC_KEY_COLUMNS, "run").agg(
        expr("struct(min(start) AS start, max(end) AS end) AS span")
    )
    spans_by_doc = runs.groupBy(*DOC_KEY_COLUMNS).agg(
        sort_array(collect_list("span")).alias("spans")
    )
    return spans_by_doc.select(
        make_key(col("doc_id"), col("text_hash")).alias("key"), "spans"
    )


def _encode_blocks(
    scheme: DedupScheme,
    common: CommonGrams,
    codec: BlockCodec,
    buckets: int,
    hold_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split texts into pieces and encode one block per bucket for every ``hold_bytes`` of buffered pieces."""

    def generate_pieces() -> Iterator[pa.Table]:
        for batch in arrays.rebatch_by_text_size(batches):
            for piece_batch in scheme.cut(batch["text"], common):
                doc_keys = [
                    batch[name].to_numpy()[piece_batch.rows] for name in DOC_KEY_COLUMNS
                ]
                position_columns = [
                    piece_batch.starts,
                    piece_batch.lengths,
                    np.zeros_like(piece_batch.starts),
                    piece_batch.anchors,
                ]
                yield pa.table(
                    [
                        *doc_keys,
                        *position_columns,
                        arrays.mix64(piece_batch.keys) % buckets,
                        piece_batch.texts,
                    ],
                    PIECE_SCHEMA,
                )

    for pieces in _coalesce_tables(generate_pieces(), hold_bytes):
        pieces, duplicate_spans = _deduplicate_pieces(pieces, scheme.window)
        yield codec.pack(
            pa.concat_tables(
                [
                    pieces,
                    _replace(
                        duplicate_spans,
                        bucket=np.arange(len(duplicate_spans)) % buckets,
                    ),
                ]
            )
        )


def _find_repeated_spans(
    scheme: DedupScheme,
    codec: BlockCodec,
    hold_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated spans in each bucket, incrementally deduplicating identical pieces from different tasks."""

    def find_bucket_spans(bucket: Iterator[pa.Table]) -> Iterator[pa.Table]:
        buffered = PIECE_SCHEMA.empty_table()
        for pieces in _coalesce_tables(bucket, 2 * hold_bytes):
            is_span = pc.equal(pc.binary_length(pieces["text"]), 0)
            yield pieces.filter(is_span)
            pieces = pa.concat_tables(
                [buffered, pieces.filter(pc.invert(is_span))]
            ).combine_chunks()
            pieces, duplicate_spans = _deduplicate_pieces(pieces, scheme.window)
            buffered = pieces
            yield duplicate_spans
        if buffered.num_rows:
            for rows, offsets in scheme.repeats(
                buffered["text"].chunk(0), *_numpy_columns(buffered, "anchor", "doc_id")
            ):
                yield _to_document_spans(buffered, rows, offsets, scheme.window)

    for spans in chain.from_iterable(map(find_bucket_spans, codec.unpack(batches))):
        yield from spans.select([*DOC_KEY_COLUMNS, "start", "length"]).to_batches()


def _coalesce_tables(
    tables: Iterable[pa.Table], target_bytes: int
) -> Iterator[pa.Table]:
    """Coalesce tables into contiguous ones with about ``target_bytes`` of text, releasing the inputs immediately."""
    buffer, buffered_bytes = [], 0

    def flush() -> pa.Table:
        combined = pa.concat_tables(buffer).combine_chunks()
        buffer.clear()
        return combined

    for table in tables:
        buffer.append(table)
        buffered_bytes += table["text"].nbytes
        if buffered_bytes >= target_bytes:
            buffered_bytes = 0
            yield flush()
    if buffered_bytes:
        yield flush()


def _deduplicate_pieces(pieces: pa.Table, window: int) -> tuple[pa.Table, pa.Table]:
    """Return the pieces that still need comparing, and the spans of those that duplicate a piece with a smaller id."""
    codes = pieces["text"].combine_chunks().dictionary_encode().indices.to_numpy()
    doc_ids, text_hashes, starts, lengths, extensions = _numpy_columns(
        pieces, *DOC_KEY_COLUMNS, "start", "length", "stretch"
    )
    needs_comparison = np.bincount(codes)[codes] == 1
    rows = np.flatnonzero(~needs_comparison)
    rows = rows[
        np.lexsort([column[rows] for column in (starts, text_hashes, doc_ids, codes)])
    ]

    last_starts = starts[rows] + extensions[rows]
    is_run_start = arrays.run_start_mask(codes[rows], doc_ids[rows], text_hashes[rows])
    is_run_start[1:] |= starts[rows[1:]] - last_starts[:-1] > window
    run_start_rows = rows[is_run_start]
    extensions = extensions.copy()
    extensions[run_start_rows] = (
        np.maximum.reduceat(last_starts, np.flatnonzero(is_run_start))
        - starts[run_start_rows]
    )
    pieces = _replace(pieces, stretch=extensions)

    is_duplicate = arrays.above_run_minimum(
        doc_ids[run_start_rows], arrays.run_start_mask(codes[run_start_rows])
    )
    needs_comparison[run_start_rows[~is_duplicate]] = True
    duplicate_rows = np.sort(run_start_rows[is_duplicate])
    return pieces.filter(needs_comparison), _to_document_spans(
        pieces, duplicate_rows, 0, lengths[duplicate_rows]
    )


def _to_document_spans(
    pieces: pa.Table,
    rows: np.ndarray,
    offsets: np.ndarray | int,
    lengths: np.ndarray | int,
) -> pa.Table:
    """Convert ranges within pieces to document spans, stored as pieces with empty text. Adjacent spans are merged."""
    doc_ids, text_hashes, starts, extensions = (
        column[rows]
        for column in _numpy_columns(pieces, *DOC_KEY_COLUMNS, "start", "stretch")
    )
    starts = starts + offsets
    ends = starts + extensions + lengths
    is_run_start = arrays.run_start_mask(doc_ids, text_hashes)
    is_run_start[1:] |= (starts[1:] < starts[:-1]) | (starts[1:] > ends[:-1])
    lengths = (
        np.maximum.reduceat(ends, np.flatnonzero(is_run_start)) - starts[is_run_start]
    )
    zeros = np.zeros(len(lengths), np.int32)
    unused_columns = [zeros, zeros, zeros, arrays.binary_array(b"", zeros)]
    return pa.table(
        [
            doc_ids[is_run_start],
            text_hashes[is_run_start],
            starts[is_run_start],
            lengths,
            *unused_columns,
        ],
        PIECE_SCHEMA,
    )


def _numpy_columns(pieces: pa.Table, *names: str) -> list[np.ndarray]:
    return [pieces[name].to_numpy() for name in names]


def _replace(pieces: pa.Table, **columns: np.ndarray) -> pa.Table:
    return pa.table(
        [columns.get(name, pieces[name]) for name in PIECE_SCHEMA.names], PIECE_SCHEMA
    )
