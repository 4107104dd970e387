"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All but the last return
rows of ``documents`` with the schema unchanged; see each operator's docstring for how it handles edge cases.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data folder> <output folder>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from titlekit.llm.corpus import read
from titlekit.llm.decontamination import Decontaminator
from titlekit.llm.language import LanguageIdentifier, TrigramModel
from titlekit.llm.mixing import SourceMix, cycling_weights
from titlekit.llm.packing import SequencePacker
from titlekit.llm.similarity import JaccardJoin
from titlekit.llm.tokens import Tokenizer
from titlekit.session import build_session
from titlekit.sources.scratch import resolve_output_dir


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language is undetermined, using ``lang`` as the training label and ``source`` as the host.

    The confidence threshold is low enough to keep documents that mix a few known languages.
    """
    return LanguageIdentifier(
        TrigramModel.fit(docs), address="source", min_confidence=0.3
    ).keep_identified(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster connected by Jaccard similarity >= 0.8 on five-word shingles."""
    return JaccardJoin(width=5, threshold=0.8).deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in passages that match the benchmark."""
    return Decontaminator().drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample sources to weights that cycle through 1, 2 and 3, capped at three epochs."""
    return SourceMix.plan(docs, cycling_weights((1, 2, 3)), max_epochs=3).apply(docs)


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each document and pack the token IDs into sequences of length 2048."""
    return SequencePacker(Tokenizer.load()).pack(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages, writing each to a new Parquet table at ``output_dir/<stage name>``, and return the last table."""
    output_root = resolve_output_dir(spark, output_dir, "corpus")
    docs = read(spark, sf_dir, "documents")
    for name, transform in STAGES:
        result = transform(spark, docs, sf_dir)
        result.write.parquet(f"{output_root}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_root}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data_dir, arguments.output_dir)
