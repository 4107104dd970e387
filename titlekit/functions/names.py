"""Expressions for name lists, which the catalogue stores as pipe-delimited strings without escaping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_remove,
    col,
    split,
)

SEPARATOR = "|"


def split_names(column: str) -> Column:
    """Split on the separator, preserving order, duplicates and empty strings. Null input returns null."""
    return split(column, f"\\{SEPARATOR}")


def distinct_names(column: str) -> Column:
    """Return the distinct non-empty names in order of first appearance. Null input returns null."""
    return array_distinct(array_remove(split_names(column), ""))


def contains_name(column: str, name: str) -> Column:
    """Check whether the list contains an exact match for ``name``.

    The substring predicate is pushed down to the scan, so most rows are filtered out before the split.
    """
    return col(column).contains(name) & array_contains(split_names(column), name)
