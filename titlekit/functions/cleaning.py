"""Expressions that flatten and clean raw record fields. Columns are passed by name.

These expressions never raise on malformed values. They also avoid lambdas, so Spark can prune unused nested
fields and include them in the scan's whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_size,
    col,
    get,
    nullifzero,
    when,
)

from titlekit.functions.names import SEPARATOR
from titlekit.settings import PLACEHOLDER_TEXTS

_DATE_PATTERN = r"\A *(?!0000)\d{4}(-\d{2}){0,2} *\z"


def concat_names(column: str) -> Column:
    """Concatenate the non-null names in an array of structs. Return null for a null array and '' for an empty one."""
    return array_join(f"{column}.name", SEPARATOR)


def entry_count(column: str) -> Column:
    """Return the size of an array of structs, or null for a null array. Only the ``name`` field is read."""
    return array_size(f"{column}.name")


def first_name_with_job(crew_column: str, job: str) -> Column:
    """Return the name of the first crew member whose job equals ``job``, or null if there is no match."""
    return get(
        f"{crew_column}.name", array_position(f"{crew_column}.job", job).cast("int") - 1
    )


def parse_date(column: str) -> Column:
    """Parse a yyyy, yyyy-MM or yyyy-MM-dd date, ignoring surrounding spaces. Return null for any other input."""
    raw_date = col(column)
    return when(raw_date.rlike(_DATE_PATTERN), raw_date.try_cast("date"))


def zero_as_null(column: str) -> Column:
    """Replace 0, the service's sentinel for an unknown amount or runtime, with null."""
    return nullifzero(column)


def to_millions(column: str) -> Column:
    """Convert a dollar amount to millions, treating 0 as null."""
    return zero_as_null(column) / 1e6


def rating_if_voted(rating_column: str, vote_count_column: str) -> Column:
    """Return the rating, or null if the vote count is 0 or null."""
    return when(col(vote_count_column) != 0, col(rating_column))


def placeholder_as_null(
    column: str, placeholders: Collection[str] = PLACEHOLDER_TEXTS
) -> Column:
    """Replace values that exactly match a placeholder with null."""
    value = col(column)
    return when(~value.isin(*placeholders), value)
