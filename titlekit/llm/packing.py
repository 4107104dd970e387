"""Pack tokenised documents into fixed-length training sequences using best-fit decreasing.

Only documents longer than a sequence are split. Chunks are placed longest first, each in the sequence with the least
free capacity that fits it, which a segment tree finds in logarithmic time (Ding et al., "Fewer Truncations Improve
Language Modeling", 2024). A pool of a few thousand sequences already needs almost no padding, so each task packs its
own documents one pool at a time: there is no shuffle, and memory usage does not grow with the input.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import cycle, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from titlekit.llm import arrays
from titlekit.llm.corpus import key_documents
from titlekit.llm.tokens import Tokenizer

_SEQUENCE_SCHEMA = """n_tokens int, input_ids binary, position_ids binary, cu_seqlens array<int>, doc_ids array<bigint>,
    doc_offsets array<bigint>"""

# Each chunk counts as at least this many tokens towards the pool size, which also bounds the chunks per pool.
_MIN_COUNTED_TOKENS = 32


class _Piece(NamedTuple):
    doc_id: int | None
    offset: int
    tokens: np.ndarray


class CapacityTree:
    """Segment tree of open sequences, indexed by free capacity. Each node stores the maximum present in its subtree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._sequences: list[list[int]] = [[] for _ in range(self._leaves)]

    def add(self, sequence_idx: int, free_capacity: int) -> None:
        self._sequences[free_capacity].append(sequence_idx)
        self._update(free_capacity)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for ``size`` and return its index and free capacity, or None if none fits."""
        if self._largest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < size)
        free_capacity = node - self._leaves
        sequence_idx = self._sequences[free_capacity].pop()
        self._update(free_capacity)
        return sequence_idx, free_capacity

    def _update(self, free_capacity: int) -> None:
        node = self._leaves + free_capacity
        self._largest[node] = free_capacity if self._sequences[free_capacity] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Return each sequence's chunks as indices into ``sizes``. Sizes must be between 1 and ``capacity``."""
    tree, sequences = CapacityTree(capacity), []
    for chunk_idx in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        sequence_idx, free_capacity = tree.take_tightest(sizes[chunk_idx]) or (
            len(sequences),
            capacity,
        )
        if sequence_idx == len(sequences):
            sequences.append([])
        sequences[sequence_idx].append(chunk_idx)
        tree.add(sequence_idx, free_capacity - sizes[chunk_idx])
    return sequences


@dataclass(frozen=True)
class SequencePacker:
    """Packs documents into sequences of ``length`` tokens, in pools of about ``pool_tokens`` tokens.

    Consecutive rows with the same id are distributed round-robin across ``lanes`` pools, so that copies of an
    upsampled document end up in different sequences.
    """

    tokenizer: Tokenizer
    length: int = 2048
    pool_tokens: int = 1 << 22
    lanes: int = 3

    def pack(self, docs: DataFrame) -> DataFrame:
        """Return one row per packed sequence, with a unique ``sequence_id``.

        ``input_ids`` and ``position_ids`` are rows of little-endian matrices (see ``matrices``). The first
        ``n_tokens`` entries hold data; the rest are padded with the end token and position 0. Segment ``i`` spans
        ``cu_seqlens[i]`` to ``cu_seqlens[i + 1]``, restarts its positions at 0, and holds the tokens of document
        ``doc_ids[i]`` starting at ``doc_offsets[i]``.

        Every row is packed in full and terminated by the end token; a null or empty text yields only that token.
        Duplicate rows and null ids are preserved, and other columns are ignored. Chunks of equal length are placed in
        input order, so the output is deterministic for the same input files.
        """

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(self._sequences, self._pools(batches))

        packed = (
            key_documents(docs)
            .select("key.doc_id", "text")
            .mapInArrow(arrays.pickle_by_value(pack_partition), _SEQUENCE_SCHEMA)
        )
        return packed.select(monotonically_increasing_id().alias("sequence_id"), "*")

    def write(self, docs: DataFrame, path: str) -> DataFrame:
        """Write the packed sequences as Parquet to ``path``, which must not exist yet, and read them back."""
        packed = self.pack(docs)
        # Trainers read one row group at a time, and rows are unique, so dictionary encoding would not help.
        options = {"parquet.block.size": 16 << 20, "parquet.enable.dictionary": False}
        packed.write.options(**options).parquet(path)
        return docs.sparkSession.read.schema(packed.schema).parquet(path)

    def matrices(self, sequences: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Decode stored sequences into token id and position id matrices, each with one row per sequence."""

        def decode_matrix(column: str, dtype: np.dtype) -> np.ndarray:
            return (
                arrays.flatten_texts(sequences[column].combine_chunks())[0]
                .view(dtype)
                .reshape(-1, self.length)
            )

        return decode_matrix("input_ids", self.tokenizer.dtype), decode_matrix(
            "position_ids", self._position_type
        )

    @property
    def _position_type(self) -> np.dtype:
        return np.dtype("<u2" if self.length <= 1 << 16 else "<u4")

    def _encoded(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        for batch in arrays.rebatch_by_text_size(batches):
            for doc_id, text in zip(
                batch["doc_id"].to_pylist(),
                batch["text"].cast(pa.large_binary()).to_pylist(),
            ):
                yield doc_id, self.tokenizer.encode(text.decode(errors="replace"))

    def _pools(self, batches: Iterable[pa.RecordBatch]) -> Iterator[list[_Piece]]:
        pools = [[] for _ in range(self.lanes)]
        token_counts = [0] * self.lanes
        for doc_id, copies in groupby(self._encoded(batches), key=lambda row: row[0]):
            for (_, tokens), pool_idx in zip(copies, cycle(range(self.lanes))):
                for offset in range(0, len(tokens), self.length):
                    pools[pool_idx].append(
                        chunk := _Piece(
                            doc_id, offset, tokens[offset : offset + self.length]
                        )
                    )
                    token_counts[pool_idx] += max(
                        len(chunk.tokens), _MIN_COUNTED_TOKENS
                    )
                    if token_counts[pool_idx] >= self.pool_tokens:
                        yield pools[pool_idx]
                        pools[pool_idx], token_counts[pool_idx] = [], 0
        yield from filter(None, pools)

    def _sequences(self, pool: list[_Piece]) -> pa.RecordBatch:
        doc_ids, offsets, tokens = zip(*pool)
        sequences = best_fit_decreasing([len(chunk) for chunk in tokens], self.length)
        input_ids = np.full(
            (len(sequences), self.length), self.tokenizer.end_id, self.tokenizer.dtype
        )
        position_ids = np.zeros(input_ids.shape, self._position_type)
        position_range = np.arange(self.length)
        cu_seqlens = [[0] for _ in sequences]
        for row, sequence in enumerate(sequences):
            for chunk_idx in sequence:
                start = cu_seqlens[row][-1]
                end = cu_seqlens[row][-1] + len(tokens[chunk_idx])
                input_ids[row, start:end], position_ids[row, start:end] = (
                    tokens[chunk_idx],
                    position_range[: end - start],
                )
                cu_seqlens[row].append(end)

        def to_binary_rows(matrix: np.ndarray) -> pa.Array:
            return arrays.binary_array(
                matrix.ravel(), np.full(len(matrix), matrix[0].nbytes)
            ).cast(pa.binary())

        def group_by_sequence(values: Sequence[int | None]) -> pa.Array:
            return pa.array(
                [[values[idx] for idx in sequence] for sequence in sequences],
                pa.list_(pa.int64()),
            )

        return pa.record_batch(
            {
                "n_tokens": pa.array([ends[-1] for ends in cu_seqlens], pa.int32()),
                "input_ids": to_binary_rows(input_ids),
                "position_ids": to_binary_rows(position_ids),
                "cu_seqlens": pa.array(cu_seqlens, pa.list_(pa.int32())),
                "doc_ids": group_by_sequence(doc_ids),
                "doc_offsets": group_by_sequence(offsets),
            }
        )
