"""Row-level column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    ceil,
    coalesce,
    get,
    lit,
    log2,
    sequence,
    size,
    split,
    transform,
    when,
)


def split_words(text: Column, separator_pattern: str = r"\s+") -> Column:
    """Split text into non-empty tokens, on ASCII whitespace by default. Null yields an empty array."""
    return array_remove(split(coalesce(text, lit("")), separator_pattern), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it for every element of an array."""
    return transform(array(value), lambda bound: body(bound))[0]


def positions(count: Column) -> Column:
    """Return the integers from 1 to ``count``, or an empty array if ``count`` is less than 1."""
    return when(count > 0, sequence(lit(1), count)).otherwise(
        array().cast("array<int>")
    )


def array_slice(values: Column, start: Column, length: Column) -> Column:
    """Return ``length`` values from the 1-based index ``start``, padded with nulls past the end.

    Avoids the built-in ``slice``, which copies the whole array when used inside a lambda.
    """
    return transform(positions(length), lambda pos: get(values, start + pos - 2))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of non-negative integers in O(log n) passes over the array."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step - 1).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    return let(
        values,
        lambda arr: aggregate(
            positions(ceil(log2(size(arr))).cast("int")), arr, scan_step
        ),
    )
