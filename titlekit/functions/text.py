"""Expressions for tokenising and normalising free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    collate,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    trim,
)

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def distinct_words(column: str) -> Column:
    """Return the distinct lowercase alphanumeric tokens, or an empty array for null input."""
    text = lower(coalesce(column, lit("")))
    return array_distinct(regexp_extract_all(text, lit(_WORD_PATTERN), 0))


def normalize_text(column: Column | str) -> Column:
    """Lowercase the text, trim it and collapse repeated spaces. Accents are preserved."""
    return regexp_replace(trim(lower(column)), "  +", " ")


def collation_key(column: str) -> Column:
    """Remove whitespace and hyphens, and apply a collation that ignores case, accents and character width."""
    return collate(regexp_replace(column, r"[\s\p{Z}\p{Pd}]+", ""), "UNICODE_CI_AI")
