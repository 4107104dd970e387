"""Tests for winnowing-based decontamination against a brute-force search for every benchmark window."""

import random
import re

import pytest
from pyspark.sql.functions import col, size

from tests.llm.texts import (
    to_multiset,
    make_docs_df,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from titlekit.llm.decontamination import Decontaminator, plain_words


def normalized_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_contamination(rows, items, window):
    ids_by_passage = {}
    for item_id, text in items:
        words = normalized_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            ids_by_passage.setdefault(words[start : start + window], set()).add(item_id)
    for doc_id, text in rows:
        words = normalized_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in {len(passage) for passage in ids_by_passage}:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in ids_by_passage:
                    hit_positions |= set(range(start, start + length))
                    matched_ids |= ids_by_passage[words[start : start + length]]
        ids_csv = ",".join(sorted(map(str, matched_ids - {None})))
        yield doc_id, len(words), len(hit_positions), ids_csv, bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


def make_benchmark_df(spark, items):
    return make_docs_df(spark, items).withColumnRenamed("doc_id", "item_id")


def assert_matches_reference(spark, rows, items, window=13, ngram_size=5):
    docs = with_conflicting_columns(make_docs_df(spark, rows))
    benchmark = with_conflicting_columns(make_benchmark_df(spark, items))
    marked = Decontaminator(window, ngram_size).mark(docs, benchmark)
    result = marked.selectExpr(
        "doc_id", "n_words", "n_hit", "array_join(item_ids, ',')", "contaminated"
    )
    assert to_multiset(result) == to_multiset(
        reference_contamination(rows, items, window)
    )


def test_matches_reference_for_varied_item_lengths_and_edge_cases(spark, either_join):
    rng = random.Random(0)
    items = [(length, random_text(length, length, 40)) for length in range(30)]
    items += [
        (100, items[20][1]),
        (20, items[20][1]),
        (None, random_text(31, 15)),
        (101, None),
        (102, "?!"),
        (103, "É_É"),
    ]

    def random_fragment():
        words = (rng.choice(items)[1] or "").split()
        excerpt = rng.choice([" ", ",\n", " -- "]).join(
            words[rng.randrange(2) * rng.randrange(6) :]
        )
        return rng.choice(
            [excerpt, excerpt.upper(), excerpt.lower(), random_text(rng.random(), 150)]
        )

    rows = [(i, " ".join(random_fragment() for _ in range(i % 5))) for i in range(200)]
    assert_matches_reference(spark, rows + edge_case_rows(items[25][1]), items)


@pytest.mark.parametrize(("window", "gram"), [(13, 2), (6, 9)])
def test_handles_hash_ties_from_two_word_vocabulary(spark, window, gram):
    rows = [(i, random_text(i, 200, 2)) for i in range(40)] + [(40, "w0 " * 50)]
    items = [(i, random_text(100 + i, 9 + i, 2)) for i in range(9)] + [(9, "w0 " * 13)]
    assert_matches_reference(spark, rows, items, window, gram)


def test_detects_passage_at_end_of_long_document(spark):
    assert_matches_reference(
        spark,
        [(1, f"{random_text(1, 150_000)} {random_text(2, 13)}")],
        [(1, random_text(2, 40))],
    )


def test_empty_tables(spark):
    assert_matches_reference(spark, [], [(1, "a b")])
    assert_matches_reference(spark, [(1, "a b")], [])


def test_drops_documents_at_five_percent_threshold(spark):
    item = random_text(0, 13)
    rows = [
        (1, f"{item} {random_text(1, 247)}"),
        (2, f"{item} {random_text(1, 248)}"),
        (3, None),
        (3, item),
        (None, item),
    ]
    docs = with_conflicting_columns(make_docs_df(spark, rows))
    clean_docs = Decontaminator().drop_contaminated(
        docs, make_benchmark_df(spark, [(0, item)])
    )
    assert to_multiset(clean_docs) == to_multiset(
        docs.filter("doc_id = 2 OR text IS NULL")
    )


def test_fingerprint_density_is_about_one_fifth(spark):
    count = size(Decontaminator().fingerprints(plain_words(col("text")), 13))
    assert make_docs_df(spark, [(1, random_text(1, 5000))]).select(count).first()[
        0
    ] == pytest.approx(1000, rel=0.1)
