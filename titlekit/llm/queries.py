"""Queries that run each corpus operator on a full table in a data directory and summarise the result for validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from titlekit.llm.corpus import read
from titlekit.llm.decontamination import Decontaminator
from titlekit.llm.language import LanguageIdentifier, TrigramModel, extract_html_text
from titlekit.llm.mixing import SourceMix, cycling_weights
from titlekit.llm.packing import SequencePacker
from titlekit.llm.personal_data import PiiDetector
from titlekit.llm.quality import QualityModel
from titlekit.llm.search import quantise, top_inner_products
from titlekit.llm.similarity import JaccardJoin
from titlekit.llm.span_candidates import PII_TYPES
from titlekit.llm.span_examples import synthetic_examples
from titlekit.llm.substrings import remove_repeated_passages
from titlekit.llm.suffixes import remove_repeated_bytes
from titlekit.llm.tokens import Tokenizer
from titlekit.sources.scratch import resolve_output_dir


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count for a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    return SourceMix.plan(
        read(spark, data_dir, "documents"), cycling_weights((1, 2, 3)), max_epochs=3
    ).ledger()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word sequences that occur in an earlier document and return per-document removal statistics."""
    deduplicated = remove_repeated_passages(
        read(spark, data_dir, "documents"), window=13
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 inner products of every 20th embedding with all others, after quantising to steps of 1/64."""
    vectors = read(spark, data_dir, "embeddings").select(
        "vec_id", quantise(col("embedding"), 64).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document and return per-document removal statistics."""
    deduplicated = remove_repeated_bytes(read(spark, data_dir, "documents"), length=50)
    summary_exprs = [
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    ]
    return deduplicated.selectExpr("doc_id", "n_bytes", "n_removed", *summary_exprs)


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score the quality of every document, holding out the labels of a fifth of them from training."""
    docs = read(spark, data_dir, "documents")
    is_holdout = crc32(col("doc_id").cast("string")) % 5 == 0
    labels = (
        read(spark, data_dir, "labels")
        .filter(~is_holdout)
        .selectExpr("doc_id", "quality AS label")
    )
    scored = QualityModel.fit(docs, labels, metadata=["n_chars"]).score(docs)
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted.alias("predicted")
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each web page's language from its text, markup and URL, using a model trained on the documents."""
    identifier = LanguageIdentifier(
        TrigramModel.fit(read(spark, data_dir, "documents")),
        address="url",
        declared="declared",
    )
    return identifier.identify(
        extract_html_text(read(spark, data_dir, "pages")),
        keep=["page_id", "url", "declared"],
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's ``certain`` PII spans, plus a list that adds model-selected spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(pii_type: str) -> Column:
        return (
            size(F.filter(certain_spans, lambda span: span.kind == pii_type))
            .cast("bigint")
            .alias(f"n_{pii_type}")
        )

    certain_spans = F.filter("spans", lambda span: span.certain)
    redacted = PiiDetector.fit(synthetic_examples(spark)).redact(
        read(spark, data_dir, "documents")
    )
    digest = sha2(format_spans(certain_spans), 256).alias("base_sha256")
    return redacted.select(
        "doc_id",
        *map(count_spans, PII_TYPES),
        digest,
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with benchmark passages and summarise the matching benchmark items."""
    marked = Decontaminator().mark(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    summary_exprs = [
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
    ]
    return marked.selectExpr(
        "doc_id", "n_words", "n_hit", *summary_exprs, "contaminated"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with Jaccard similarity >= 0.9 on 3-word shingles."""
    return JaccardJoin(width=3, threshold=0.9).components(
        read(spark, data_dir, "documents")
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    vocabulary: str | None = None,
) -> DataFrame:
    """Pack all documents into 2048-token training sequences, write them under ``output_dir`` and read them back."""
    path = f"{resolve_output_dir(spark, output_dir, 'packed')}/sequences"
    return SequencePacker(Tokenizer.load(vocabulary)).write(
        read(spark, data_dir, "documents"), path
    )
