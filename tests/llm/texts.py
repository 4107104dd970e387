"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "row",
        "spans",
        "words",
        "raw",
        "size",
        "draw",
        "origin",
        "copies",
        "budget",
        "score",
        "n_words",
        "n_hit",
    ),
    *(
        "node",
        "leader",
        "leads",
        "digest",
        "host",
        "own",
        "language",
        "identity",
        "_shard",
        "col",
        "dotted.name",
    ),
)


def make_docs_df(
    spark: SparkSession, rows: Sequence[tuple], *extra_columns: str
) -> DataFrame:
    """Build a three-partition DataFrame with ``doc_id``, ``text`` and any extra string columns."""
    schema = pa.schema(
        [
            ("doc_id", pa.int64()),
            *[(name, pa.string()) for name in ("text", *extra_columns)],
        ]
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *[lit("mine").alias(name) for name in CONFLICTING_COLUMNS])


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Return ``num_words`` random words, separated by spaces."""
    return " ".join(
        f"w{word_id}"
        for word_id in random.Random(seed).choices(range(vocabulary), k=num_words)
    )


def edge_case_rows(text: str) -> list[tuple]:
    """Build edge cases from ``text``: null and blank texts, a duplicate row, an id with two texts and null ids."""
    return [
        *[(9001, None), (9002, ""), (9003, " \t\n"), (None, None)],
        *[
            (9004, text),
            (9004, text),
            (9005, text),
            (9005, random_text(9005, 40)),
            (None, text),
            (-1, random_text(-1, 40)),
        ],
    ]


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count the occurrences of each row for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
