"""Helpers for reading corpus tables and joining operator results back to their documents.

Operators work on narrow rows with a ``key`` derived from id and text, so ids may be duplicated or null.
The caller's columns are packed into one struct, ``row``, to avoid name collisions with intermediate columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from titlekit.llm.screening import bloom_filter_join
from titlekit.sources.scratch import StagedTable
from titlekit.sources.tables import get_table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory, with all the columns in its files."""
    return spark.read.parquet(get_table_path(data_dir, name))


def make_key(doc_id: Column, text_hash: Column) -> Column:
    """Build a document key. Keys sort by id with nulls last, and duplicate rows share the same key."""
    return struct(
        doc_id.isNull().alias("anonymous"),
        doc_id.alias("doc_id"),
        text_hash.alias("text_hash"),
    )


def key_documents(docs_df: DataFrame) -> DataFrame:
    """Return each document's ``key``, its ``text`` (empty if null) and the original ``row`` as a struct."""
    text = _text_or_empty(col("text"))
    key = make_key(col("doc_id").cast("bigint"), xxhash64(text))
    return docs_df.select(
        key.alias("key"), text.alias("text"), struct("*").alias("row")
    )


def join_results(keyed_df: DataFrame, results: StagedTable) -> DataFrame:
    """Left join keyed documents with ``results`` on ``key``. The text passes through the join only inside ``row``."""
    joined_df = bloom_filter_join(keyed_df.drop("text"), results, "key", "left")
    return joined_df.withColumn("text", _text_or_empty(col("row.text")))


def restore_columns(rows: DataFrame, **results: Column) -> DataFrame:
    """Unpack the ``row`` struct and append ``results``, which replace any columns with the same names."""
    passthrough_cols = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in results
    ]
    # Use two selects: in a single one, a lambda would confuse a restored column with an intermediate of the same name.
    computed_df = rows.select(
        "row", *[result.alias(name) for name, result in results.items()]
    )
    return computed_df.select(
        *[col("row")[name].alias(name) for name in passthrough_cols], *results
    )


def _text_or_empty(text: Column) -> Column:
    return coalesce(text.cast("string"), lit(""))
