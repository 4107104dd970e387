"""Shuffle serialisation for text pieces, using one compressed block per bucket.

As the corpus grows, the bucket count rises and each block holds too few pieces to compress well on its own. All tasks
therefore share a Zstandard dictionary trained on a sample. The dictionary only affects block size, not results.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import substring

from titlekit.llm import arrays

BLOCK_SCHEMA = "bucket int, numbers binary, text binary"

# A piece spans ``length`` units from ``start``, with its key at offset ``anchor``. Repeats within a document that are
# at most one window apart are collapsed into one row, where ``stretch`` is the offset from the first to the last.
DOC_KEY_COLUMNS = ("doc_id", "text_hash")
_POSITION_COLUMNS = ("start", "length", "stretch", "anchor")
PIECE_SCHEMA = pa.schema(
    [
        *[(name, pa.int64()) for name in DOC_KEY_COLUMNS],
        *[(name, pa.int32()) for name in (*_POSITION_COLUMNS, "bucket")],
    ]
).append(pa.field("text", pa.large_binary()))
_METADATA_DTYPE = np.dtype(
    [
        *[(name, "<i8") for name in DOC_KEY_COLUMNS],
        *[(name, "<i4") for name in (*_POSITION_COLUMNS, "extra_bytes")],
    ]
)

TRAINING_SAMPLE_SIZE = 2000
_EXCERPT_BYTES = 2048
_DICTIONARY_BYTES = 1 << 18


@dataclass(frozen=True)
class BlockCodec:
    """Lossless codec that converts text pieces to and from compressed blocks."""

    dictionary: bytes = b""

    @classmethod
    def train(cls, sample_df: DataFrame) -> BlockCodec:
        """Train a compression dictionary on excerpts of up to ``TRAINING_SAMPLE_SIZE`` binary texts.

        Falls back to no dictionary if the sample is too small.
        """
        excerpts = sample_df.select(substring("text", 1, _EXCERPT_BYTES)).take(
            TRAINING_SAMPLE_SIZE
        )
        try:
            dictionary = zstandard.train_dictionary(
                _DICTIONARY_BYTES, [bytes(text) for (text,) in excerpts], k=256, d=8
            )
        except zstandard.ZstdError:
            return cls()
        return cls(dictionary.as_bytes())

    def pack(self, pieces: pa.Table) -> pa.RecordBatch:
        """Compress pieces into one row per bucket. Metadata is stored as byte planes, most of which are constant."""
        pieces = pieces.sort_by("bucket").combine_chunks()
        data, offsets = arrays.flatten_texts(pieces["text"].chunk(0))
        columns = [
            pieces[name].to_numpy() for name in (*DOC_KEY_COLUMNS, *_POSITION_COLUMNS)
        ]
        metadata = np.rec.fromarrays(
            [*columns, np.diff(offsets) - pieces["length"].to_numpy()], _METADATA_DTYPE
        )
        planes = (
            np.frombuffer(metadata, np.uint8).reshape(-1, _METADATA_DTYPE.itemsize).T
        )
        bounds = _bucket_bounds(pieces)
        dictionary = zstandard.ZstdCompressionDict(self.dictionary)
        metadata_compressor = zstandard.ZstdCompressor(1)
        text_compressor = zstandard.ZstdCompressor(3, dictionary, write_dict_id=False)
        return pa.record_batch(
            {
                "bucket": pieces["bucket"].to_numpy()[bounds[:-1]],
                "numbers": [
                    metadata_compressor.compress(planes[:, start:end].tobytes())
                    for start, end in pairwise(bounds)
                ],
                "text": [
                    text_compressor.compress(data[start:end])
                    for start, end in pairwise(offsets[bounds])
                ],
            }
        )

    def unpack(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Iterator[pa.Table]]:
        """Decompress blocks into one iterator of small piece tables per bucket. Input must be sorted by bucket."""
        metadata_decompressor = zstandard.ZstdDecompressor()
        text_decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self.dictionary)
        )

        def decode_blocks(blocks: pa.RecordBatch) -> pa.Table:
            planes = [
                np.frombuffer(metadata_decompressor.decompress(block), np.uint8)
                for block in blocks["numbers"].to_pylist()
            ]
            metadata = (
                np.hstack(
                    [
                        block_planes.reshape(_METADATA_DTYPE.itemsize, -1)
                        for block_planes in planes
                    ]
                )
                .T.ravel()
                .view(_METADATA_DTYPE)
            )
            data = b"".join(
                map(text_decompressor.decompress, blocks["text"].to_pylist())
            )
            texts = arrays.binary_array(
                data, metadata["length"] + metadata["extra_bytes"]
            )
            buckets = pa.repeat(blocks["bucket"][0], len(texts))
            return pa.table(
                [
                    *[
                        metadata[name]
                        for name in (*DOC_KEY_COLUMNS, *_POSITION_COLUMNS)
                    ],
                    buckets,
                    texts,
                ],
                PIECE_SCHEMA,
            )

        bucket_batches = (
            batch[start:end]
            for batch in arrays.rebatch_by_text_size(batches)
            for start, end in pairwise(_bucket_bounds(batch))
        )
        return (
            map(decode_blocks, group)
            for _, group in groupby(
                bucket_batches, key=lambda blocks: blocks["bucket"][0]
            )
        )


def _bucket_bounds(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return the start offset of each run of rows in the same bucket, followed by the final end offset."""
    return np.append(
        np.flatnonzero(arrays.run_start_mask(table["bucket"].to_numpy())),
        table.num_rows,
    )
