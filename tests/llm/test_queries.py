"""Integration tests for the corpus queries and pipeline on the sample tables."""

import hashlib
import os
import subprocess
import sys
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from tests.compare import assert_matches_sql
from tests.llm.test_decontamination import reference_contamination
from tests.llm.test_packing import unpack_segments
from tests.llm.test_personal_data import find_standard_spans
from tests.llm.test_repeats import removal_masks
from tests.llm.test_similarity import brute_force_components
from tests.llm.texts import (
    to_multiset,
    make_docs_df,
    edge_case_rows,
    with_conflicting_columns,
)
from titlekit.llm import queries, queries_sql
from titlekit.llm.corpus import read
from titlekit.llm.packing import SequencePacker
from titlekit.llm.tokens import Tokenizer


def collect_pairs(docs):
    return [tuple(row[:2]) for row in docs.collect()]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.repeated_passages, queries_sql.WORDS_LEFT_AFTER_DEDUP, id="passages"
        ),
        pytest.param(
            queries.nearest_vectors, queries_sql.TOP_INNER_PRODUCTS, id="vectors"
        ),
        pytest.param(
            queries.benchmark_overlap, queries_sql.BENCHMARK_HITS, id="benchmark"
        ),
        pytest.param(
            queries.similar_documents,
            queries_sql.SIMILARITY_COMPONENTS,
            id="similarity",
        ),
    ],
)
def test_query_matches_reference_sql(spark, small_tables, query, sql):
    assert_matches_sql(query(spark, small_tables), sql, small_tables)


def test_repeated_bytes(spark, tiny_tables):
    encoded = [
        (doc_id, text.encode())
        for doc_id, text in collect_pairs(read(spark, tiny_tables, "documents"))
    ]
    expected = [
        (*row[:-1], hashlib.sha256(bytes(row[-1])).hexdigest())
        for row in removal_masks(encoded, 50)
    ]
    assert to_multiset(queries.repeated_bytes(spark, tiny_tables)) == to_multiset(
        expected
    )


def test_pii_counts_and_hashes_match_reference_and_clean_documents_have_no_spans(
    spark, small_tables
):
    texts = dict(collect_pairs(read(spark, small_tables, "documents")))
    for row in queries.personal_data_spans(spark, small_tables).collect():
        text = texts.pop(row.doc_id)
        spans = find_standard_spans(text)
        span_strings = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            Counter(span[0] for span in spans)[kind]
            for kind in ("email", "ip", "card", "phone")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert set(span_strings) <= set(row.spans.split(","))
        assert spans or "+1 (" in text or not row.spans
    assert not texts


def test_source_mix_meets_targets_within_tolerance(spark, small_tables):
    sources = queries.source_mix(spark, small_tables).toPandas().groupby("source")
    assert sources.target.first().sum() == pytest.approx(sources["size"].sum().sum())
    assert (
        (sources.taken.sum() - sources.target.first()).abs()
        <= sources["size"].max() / 2 + 1
    ).all()


def test_quality_predictions_on_held_out_documents(spark, large_tables):
    scored = queries.quality_scores(spark, large_tables).where("held_out")
    rows = scored.join(read(spark, large_tables, "labels"), "doc_id").toPandas()
    assert (rows.predicted == rows.quality).groupby(rows.quality).mean().min() > 0.95


def test_detected_page_languages_match_urls(spark, small_tables):
    rows = queries.page_languages(spark, small_tables).collect()
    assert len(rows) == read(spark, small_tables, "pages").count()
    text_accuracy, combined_accuracy = (
        np.mean([f"/{row[name]}/" in row.url for row in rows])
        for name in ("text_language", "language")
    )
    assert combined_accuracy >= text_accuracy > 0.97


def test_each_pipeline_stage_consumes_previous_output(spark, tiny_tables, tmp_path):
    packed = corpus_pipeline.run(spark, tiny_tables, str(tmp_path)).toArrow()
    docs = read(spark, tiny_tables, "documents")
    identified, deduplicated, decontaminated, mixed = (
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:4]
    )
    assert all(
        stage.dtypes == docs.dtypes
        for stage in (identified, deduplicated, decontaminated, mixed)
    )

    assert to_multiset(identified) == to_multiset(docs)
    assert sorted(dict(collect_pairs(deduplicated))) == sorted(
        {row[2] for row in brute_force_components(collect_pairs(identified), 5, 0.8)}
    )
    contamination = reference_contamination(
        collect_pairs(deduplicated),
        collect_pairs(read(spark, tiny_tables, "benchmark")),
        13,
    )
    assert sorted(dict(collect_pairs(decontaminated))) == sorted(
        row[0] for row in contamination if not row[-1]
    )
    assert set(to_multiset(mixed)) < set(to_multiset(decontaminated)) and max(
        to_multiset(mixed).values()
    ) in (2, 3)

    packer = SequencePacker(Tokenizer.load())
    encoded = [
        (doc_id, packer.tokenizer.encode(text).tolist())
        for doc_id, text in collect_pairs(mixed)
    ]
    expected = [
        (doc_id, offset, tuple(ids[offset : offset + 2048]))
        for doc_id, ids in encoded
        for offset in range(0, len(ids), 2048)
    ]
    assert to_multiset(unpack_segments(packer, packed)) == to_multiset(expected)


@pytest.mark.parametrize(
    "rows", [edge_case_rows("words that are made up"), []], ids=["odd", "empty"]
)
def test_pipeline_handles_edge_case_rows_and_empty_input(spark, tmp_path, rows):
    docs = with_conflicting_columns(
        make_docs_df(
            spark, [(*row, row[0] and "en", None) for row in rows], "lang", "source"
        )
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    make_docs_df(spark, [(None, None)]).toDF("item_id", "text").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    packed = corpus_pipeline.run(spark, str(tmp_path)).selectExpr("explode(doc_ids)")
    assert to_multiset(packed) == to_multiset([(-1,), (9004,), (9005,)] if rows else [])


def test_queries_run_without_package_on_executors(tiny_tables, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
from titlekit.llm import queries
from titlekit.session import build_session

spark = build_session("bare-workers", {{"spark.master": "local[2]", "spark.sql.shuffle.partitions": "2"}})
for name in sys.argv[1:]:
    getattr(queries, name)(spark, {tiny_tables!r}).collect()
"""
    python_udf_queries = """repeated_passages repeated_bytes nearest_vectors quality_scores page_languages similar_documents
        packed_sequences"""
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    subprocess.run(
        [sys.executable, "-c", script, *python_udf_queries.split()],
        cwd=tmp_path,
        env=env,
        check=True,
    )
