"""Tests for packing pieces into compressed blocks and unpacking them."""

import pyarrow as pa
import pytest

from tests.llm.texts import make_docs_df, random_text
from titlekit.llm.blocks import PIECE_SCHEMA, BlockCodec


def train_codec(spark, texts):
    return BlockCodec.train(
        make_docs_df(spark, list(enumerate(texts))).selectExpr("binary(text) AS text")
    )


def make_pieces_table(rows):
    return pa.Table.from_pylist(
        [dict(zip(PIECE_SCHEMA.names, row)) for row in rows], PIECE_SCHEMA
    )


@pytest.mark.parametrize(
    "sample",
    [[], [""] * 20, ["a" * 50] * 20, [random_text(seed, 200) for seed in range(200)]],
    ids=["nothing", "blanks", "copies", "prose"],
)
def test_pieces_round_trip_by_bucket_for_any_training_sample(spark, sample):
    rows = [
        (-(2**63), 2**63 - 1, 2**31 - 1, 50, 7, 40, 9, b"\0\xff" * 25),
        (5, 0, 0, 2**31 - 1, 0, 0, 2, b""),
        (5, -1, 3, 13, 0, 0, 9, "語😀 ".encode() * 300_000),
        (6, 0, 0, 1, 0, 0, 4, b"x"),
    ]
    codec = train_codec(spark, sample)
    blocks = pa.Table.from_batches(
        [codec.pack(make_pieces_table(rows)), codec.pack(make_pieces_table(rows[:1]))]
    ).sort_by("bucket")
    for batch_rows in (1, 3, 4):
        buckets = [
            pa.concat_tables(bucket)
            for bucket in codec.unpack(blocks.to_batches(batch_rows))
        ]
        assert buckets == [
            make_pieces_table([rows[1]]),
            make_pieces_table([rows[3]]),
            make_pieces_table([rows[0], rows[2], rows[0]]),
        ]


def test_dictionary_improves_compression_of_small_unseen_blocks(spark):
    codec = train_codec(
        spark, [random_text(seed, 400, vocabulary=200) for seed in range(1000, 1500)]
    )
    pieces = make_pieces_table(
        [
            (
                seed,
                0,
                0,
                18,
                0,
                0,
                seed // 2,
                random_text(seed, 18, vocabulary=200).encode(),
            )
            for seed in range(400)
        ]
    )
    assert (
        codec.pack(pieces)["text"].nbytes
        < 0.85 * BlockCodec().pack(pieces)["text"].nbytes
    )
