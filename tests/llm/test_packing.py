"""Tests for sequence packing against a naive best-fit reference, and for tokenisation and packing round trips."""

import random

import numpy as np
import pytest

from tests.llm.texts import (
    to_multiset,
    make_docs_df,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from titlekit.llm.packing import SequencePacker, best_fit_decreasing
from titlekit.llm.tokens import Tokenizer


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.load()


def unpack_segments(packer, sequences):
    """Yield ``(doc_id, offset, tokens)`` for each segment, validating position IDs and padding."""
    for row, ids, positions in zip(
        sequences.to_pylist(), *packer.matrices(sequences), strict=True
    ):
        bounds = row["cu_seqlens"]
        assert bounds[0] == 0 and bounds[-1] == row["n_tokens"]
        assert (ids[bounds[-1] :] == packer.tokenizer.end_id).all() and not positions[
            bounds[-1] :
        ].any()
        for doc_id, offset, start, end in zip(
            row["doc_ids"], row["doc_offsets"], bounds[:-1], bounds[1:], strict=True
        ):
            assert np.array_equal(positions[start:end], np.arange(end - start))
            yield doc_id, offset, tuple(ids[start:end].tolist())


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_best_fit_decreasing_matches_linear_scan(capacity):
    sizes = random.Random(capacity).choices(range(1, capacity + 1), k=400)
    loads = []
    for size in sorted(sizes, reverse=True):
        candidates = [load for load in loads if load + size <= capacity]
        loads.append(
            size + (loads.pop(loads.index(max(candidates))) if candidates else 0)
        )
    packed = best_fit_decreasing(sizes, capacity)
    assert sorted(
        sum(sizes[index] for index in sequence) for sequence in packed
    ) == sorted(loads)
    assert sorted(index for sequence in packed for index in sequence) == list(
        range(400)
    )


@pytest.mark.parametrize(
    "text",
    [
        "",
        "é語😀\0 <|endoftext|>\r\n",
        "a" * 90_000,
        " " * 1_200_000,
        random_text(1, 30_000),
    ],
    ids=len,
)
def test_encode_decode_round_trip(tokenizer, text):
    ids = tokenizer.encode(text)
    assert tokenizer.decode(ids) == text
    assert np.flatnonzero(ids == tokenizer.end_id).tolist() == [len(ids) - 1]


def test_long_text_encoding_matches_per_sentence_encoding(tokenizer):
    sentence = " It's  1999,\n and nothing's amiss."
    assert (
        tokenizer.encode(sentence * 3000)[:-1].tolist()
        == tokenizer.encode(sentence)[:-1].tolist() * 3000
    )
    assert tokenizer.encode("Hello world").tolist() == [15496, 995, 50256]


def test_write_preserves_all_rows_and_splits_only_long_documents(
    spark, tokenizer, tmp_path
):
    rows = [(i, random_text(i, i % 40)) for i in range(600)]
    rows += [*edge_case_rows("é 😀"), (700, random_text(0, 20_000))]
    packer = SequencePacker(tokenizer, length=128, pool_tokens=20_000)
    sequences = packer.write(
        with_conflicting_columns(make_docs_df(spark, rows)), str(tmp_path / "packed")
    ).toArrow()
    encoded = [(doc_id, tokenizer.encode(text or "").tolist()) for doc_id, text in rows]
    expected = [
        (doc_id, offset, tuple(ids[offset : offset + 128]))
        for doc_id, ids in encoded
        for offset in range(0, len(ids), 128)
    ]
    assert to_multiset(unpack_segments(packer, sequences)) == to_multiset(expected)
    assert len(sequences["sequence_id"].unique()) == len(sequences)
    assert sequences["n_tokens"].to_numpy().mean() > 0.98 * 128


def test_document_copies_are_packed_into_different_sequences(spark, tokenizer):
    repeated = make_docs_df(
        spark, [(i, random_text(i, 5)) for i in range(90)]
    ).selectExpr("*", "stack(3, 1, 2, 3)")
    assert all(
        len(set(row.doc_ids)) == len(row.doc_ids) > 1
        for row in SequencePacker(tokenizer).pack(repeated).collect()
    )


def test_empty_input(spark, tokenizer, tmp_path):
    assert (
        SequencePacker(tokenizer)
        .write(make_docs_df(spark, []), str(tmp_path / "packed"))
        .count()
        == 0
    )
