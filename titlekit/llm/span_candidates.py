"""Generate candidate PII spans and the features used to classify them.

Regex quantifiers are possessive or bounded, so very long texts are matched in linear time without deep recursion.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    concat,
    flatten,
    forall,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

from titlekit.llm.expressions import let, prefix_scan

PII_TYPES = ("email", "ip", "card", "phone")

_CONTEXT_CHARACTERS = 28
_NOT_AFTER_DIGIT = "(?<![0-9])"
_NOT_BEFORE_DIGIT = "(?![0-9])"
_AT_PATTERN = r"(?: ?[\[({<] ?(?:at|@) ?[\])}>] ?| at | @ ?|@ ?)"
_DOT_PATTERN = r"(?: ?[\[({<] ?(?:dot|\.) ?[\])}>] ?| dot |\.)"


def extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn sum of a digit string modulo 10, which is 0 if its check digit is valid."""
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    reversed_digits = split(reverse(digits), "").cast("array<int>")
    terms = transform(
        reversed_digits,
        lambda digit, i: when(i % 2 == 1, doubled[digit]).otherwise(digit),
    )
    return aggregate(terms, lit(0), lambda total, term: total + term) % 10


def _is_card(value: Column) -> Column:
    digits = extract_digits(value)
    return when(length(digits).between(12, 19), luhn_remainder(digits) == 0).otherwise(
        False
    )


def _has_valid_octets(value: Column) -> Column:
    return forall(
        split(value, "[^0-9]+"),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _has_phone_length(value: Column) -> Column:
    return length(extract_digits(value)).between(9, 15)


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates the leftmost non-overlapping matches of ``pattern``. Those validated by ``proves`` are ``certain``."""

    kind: str
    pattern: str
    proves: Callable[[Column], Column] = lambda _: lit(False)


def _with_digit_boundaries(pattern: str) -> str:
    return f"{_NOT_AFTER_DIGIT}{pattern}{_NOT_BEFORE_DIGIT}"


# Generators, keyed by a cheap prefilter pattern that a text must contain for any of them to match.
_GENERATORS = {
    "@": [
        CandidateGenerator(
            "email",
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
            lambda _: lit(True),
        ),
    ],
    r"(?i)[@\[({<]| (?:dot |at [\w-]{1,63}+\.\w)": [
        CandidateGenerator(
            "email",
            rf"(?i)(?<![\w.%+-])[\w.%+-]{{1,64}}+{_AT_PATTERN}[\w-]++(?:{_DOT_PATTERN}[a-z][\w-]*+){{1,5}}",
        ),
    ],
    "[0-9]": [
        CandidateGenerator(
            "ip", _with_digit_boundaries(r"[0-9]++(?:\.[0-9]++){3}"), _has_valid_octets
        ),
        CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", _is_card),
        CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", _has_phone_length),
        CandidateGenerator(
            "ip",
            _with_digit_boundaries(rf"[0-9]{{1,3}}(?:{_DOT_PATTERN}[0-9]{{1,3}}){{3}}"),
        ),
        CandidateGenerator(
            "ip", r"(?i)(?<![\w:])(?:[0-9a-f]{0,4}+:){2,7}[0-9a-f]{1,4}+(?![\w:])"
        ),
        CandidateGenerator("card", _with_digit_boundaries("[0-9]{13,19}+")),
        CandidateGenerator(
            "card",
            _with_digit_boundaries(
                r"[0-9]{4}([ ./_-])[0-9]{4,6}+\1[0-9]{4,5}+(?:\1[0-9]{4})?"
            ),
        ),
        CandidateGenerator(
            "phone",
            _with_digit_boundaries(
                r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-]?)[0-9]{3}[ .-]?[0-9]{4}"
            ),
        ),
        CandidateGenerator(
            "phone",
            _with_digit_boundaries(
                r"(?:\+?[0-9]{1,5}+|\([0-9]{2,5}\))(?:[ ./-][0-9]{2,8}+){1,5}"
            ),
        ),
    ],
}


def candidates(text: Column) -> Column:
    """Return all candidate spans in a non-null text. Spans from different generators may overlap.

    Each has its ``start`` and exclusive ``end`` in code points, its ``kind`` as an index into ``PII_TYPES``, a
    ``certain`` flag, its ``value``, and the context ``before`` and ``after`` it.
    """
    candidate_arrays = [
        when(
            text.rlike(prefilter),
            concat(*[_find_candidates(text, generator) for generator in generators]),
        )
        for prefilter, generators in _GENERATORS.items()
    ]
    return flatten(array_compact(array(*candidate_arrays)))


def _find_candidates(text: Column, generator: CandidateGenerator) -> Column:
    """Return one generator's spans. Matches and gaps alternate, so a prefix sum of their lengths gives the offsets."""

    def locate_matches(parts: Column) -> Column:
        def build_candidate(end: Column, i: Column) -> Column:
            value = parts.found[i]
            return struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                lit(PII_TYPES.index(generator.kind)).alias("kind"),
                generator.proves(value).alias("certain"),
                value.alias("value"),
                right(parts.gaps[i], lit(_CONTEXT_CHARACTERS)).alias("before"),
                left(parts.gaps[i + 1], lit(_CONTEXT_CHARACTERS)).alias("after"),
            )

        lengths = transform(
            parts.found, lambda value, i: length(parts.gaps[i]) + length(value)
        )
        return transform(prefix_scan(lengths, lambda a, b: a + b), build_candidate)

    def with_gaps(matches: Column) -> Column:
        return struct(
            matches.alias("found"),
            when(size(matches) > 0, split(text, generator.pattern)).alias("gaps"),
        )

    return let(
        let(regexp_extract_all(text, lit(generator.pattern), 0), with_gaps),
        locate_matches,
    )


# Count features: digits, letters, digit groups, and each kind of separator.
_COUNT_PATTERNS = ("[0-9]", "[A-Za-z]", "[0-9]+", " ", "-", r"\.", ":", "/", r"[\[({<]")

# Format features: international prefix, trunk zero, card issuer, date, year, long digit run, common top-level domain.
_FORMAT_PATTERNS = (
    r"^\+",
    r"^\(?0",
    "^[3-6]",
    r"^(?:[0-9]{4}[./-][01][0-9][./-][0-3][0-9]|[0-3]?[0-9][./-][0-3]?[0-9][./-][0-9]{4})(?![0-9])",
    "^(?:19|20)[0-9]{2}(?![0-9])",
    "[0-9]{9}",
    r"(?i)\W(?:com|org|net|edu|gov|io|de|fr|es|uk)$",
    r"(?i)\bdot\b",
    "::",
)

# Left context features: PII keywords, keywords for non-PII numbers, then signs that the span is a partial match.
_LEFT_CONTEXT_PATTERNS = (
    r"(?i)\b(?:e?-?mail|contact|write|reach)\b",
    r"(?i)\b(?:ip|host|server|address|client|login)\b",
    r"(?i)\b(?:card|visa|mastercard|amex|credit|debit)\b",
    r"(?i)\b(?:(?:tele)?phone|tel|call|mobile|cell|fax)\b",
    r"(?i)\b(?:version|release|isbn|order|invoice|serial|ref|sku|tracking|section|id|total|mac)\b\W*$",
    r"[\w$#]$|\w[./:-]$",
    r"[0-9)] $",
)
_RIGHT_CONTEXT_PATTERNS = (
    r"^(?:[\w%]|[./:-]\w)",
    "^ [0-9]",
    r"(?i)^ (?:usd|eur|km|kg|units|people)\b",
)


def features(candidate: Column) -> Column:
    """Return a candidate's format and context features as an integer array."""
    value = candidate.value
    feature_cols = [
        *[candidate.kind == i for i in range(len(PII_TYPES))],
        length(value),
        _is_card(value),
        _has_valid_octets(value),
        *[regexp_count(value, lit(pattern)) for pattern in _COUNT_PATTERNS],
        *[value.rlike(pattern) for pattern in _FORMAT_PATTERNS],
        *[candidate.before.rlike(pattern) for pattern in _LEFT_CONTEXT_PATTERNS],
        *[candidate.after.rlike(pattern) for pattern in _RIGHT_CONTEXT_PATTERNS],
    ]
    return array(*[feature.cast("int") for feature in feature_cols])
