"""Tests for the Bloom filter join against a standard Spark join."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.llm.texts import to_multiset, make_docs_df, edge_case_rows
from titlekit.llm import screening
from titlekit.llm.corpus import key_documents
from titlekit.llm.screening import bloom_filter_join
from titlekit.sources.scratch import stage_table


@pytest.mark.parametrize("how", ["inner", "left", "anti"])
@pytest.mark.parametrize("chosen", ["false", "key.anonymous OR key.doc_id % 4 = 0"])
@pytest.mark.parametrize("most_words", [1, 1 << 20], ids=["overfull", "roomy"])
def test_matches_standard_join(
    spark, either_join, monkeypatch, how, chosen, most_words
):
    monkeypatch.setattr(screening, "_MOST_WORDS", most_words)
    left_df = key_documents(
        make_docs_df(spark, [(i, "text") for i in range(300)] + edge_case_rows("text"))
    ).drop("row")
    right_table = stage_table(
        left_df.filter(chosen).selectExpr("key", "explode(array(1, 2)) AS found")
    )
    assert to_multiset(
        bloom_filter_join(left_df, right_table, "key", how)
    ) == to_multiset(left_df.join(right_table.rows, "key", how))


def test_unmatched_rows_are_not_shuffled(spark, as_if_huge, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    left_df = spark.range(50_000, numPartitions=1)
    joined = bloom_filter_join(
        left_df, stage_table(left_df.filter("id % 50 = 0")), "id", "left"
    )
    assert max(to_multiset(joined.select(spark_partition_id())).values()) > 48_000
