"""Generate labeled sentences from templates to train the PII detector when no annotated corpus is available.

All values are random. In a template, ``#`` is a digit, ``^`` a digit from 2 to 9, ``%`` a number up to 255, ``~`` a
hexadecimal digit, ``&`` a word, and a trailing ``!`` the Luhn check digit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    lower,
    pmod,
    replace,
    right,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from titlekit.llm.expressions import let
from titlekit.llm.span_candidates import extract_digits, luhn_remainder

# Each entry is (PII type, value formats, phrases that may precede the value). A type of None marks hard negatives.
_TEMPLATES = [
    (
        "email",
        "&.&@&.com|& at & dot com|& at & dot &|& [at] & [dot] org|&(at)&.de|&.& at & dot & dot net|& @ &.com"
        "|&## [at] &.&.fr|&{at}&{dot}es|& AT & DOT edu|&@& dot io|&.##@&#.&.org",
        "email |e-mail: |contact |write to |reach me: ",
    ),
    (
        "ip",
        "%.%.%.%|%[.]%[.]%[.]%|%.%.%[.]%|% dot % dot % dot %|%(.)%(.)%(.)%|2001:~~~:~~~~::~~~~"
        "|2~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~|fe80::~~~~:~~~~:~~~~:~~~~|2~~~:~~~::~",
        "ip |IP address: |host |login from |client=",
    ),
    (
        "card",
        "4##############!|5##############!|37############!|4### #### #### ###!|5###-####-####-###!|34## ###### ####!"
        "|4###.####.####.###!|6011/####/####/###!|5###_####_####_###!",
        "card |Visa: |credit card number |paid with debit ",
    ),
    (
        "phone",
        "+1 (^##) ^##-####|+1 (^##) ^##-####|(^##) ^##-####|^##-^##-####|^##.^##.####|+44 ^# #### ####|+1-^##-^##-####"
        "|0^ ## ## ## ##|0^## #######|(0^#) #### ####|0^#/########|0^### ######|+49 ^## #######",
        "phone |Tel.: |call |mobile: |fax ",
    ),
    (
        None,
        "^.##.^###.#|#.#.^^##.###|978-#-###-#####-#|978##########|##########|################|####-####-####"
        "|#### #### #### ####|###-#######-#######|#####-####|###-##|#.#.#|#.#|~~:~~:~~:~~:~~:~~|^^#.%.^^^.9##",
        "version |release |ISBN |order |invoice #|serial: |ref. |tracking |section |id=|MAC ",
    ),
    (
        None,
        "20##-0^-1#|1#.0^.19##|0^/1#/20##|20##-0^-2# 1#:3#|1#:2#:4#|19##-20##|19## 19## 20## 20##|^# ### ###"
        "|^.###.###.###|^#.######|^# ## ## ##|^##.## ^##.##|+^.##|+^# ###|^###|^#|1############"
        "|~~a##########f~~~|b~~~##############c~|~e################~a|##########d~~~~~~~",
        "on |at |total |between |about |key=",
    ),
    (
        None,
        "& at &.com|& at &.&|& at www.&.org|& at &.&.net|& @ ^.&",
        "look |see |hosted |more ",
    ),
]
_NEUTRAL_SEPARATORS = (" ", " ", " ", ", ", ". ", "\n", " (", ": ")
_ENDINGS = (" &", " & &", ". &", ", &", "\n&", ") &", ".", "")


def synthetic_examples(
    spark: SparkSession, count: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate texts with two values each, sometimes adjacent, and the ``spans`` of the values that are PII."""

    def random_int(bound: Column | int, *salt_parts: Column | str) -> Column:
        salts = [lit(part) for part in salt_parts]
        return pmod(xxhash64("id", lit(seed), *salts), lit(bound)).cast("int")

    def random_choice(choices: Column | Sequence[str], salt: str) -> Column:
        choices = choices if isinstance(choices, Column) else lit(list(choices))
        return choices[random_int(size(choices), salt)]

    def render_template(template: Column, salt: str) -> Column:
        tokens = transform(
            split(template, ""),
            lambda char, i: _fill_placeholder(char, random_int(1 << 30, salt, i)),
        )
        return let(array_join(tokens, ""), _with_check_digit)

    def build_slot(name: str, neutral_prefix: Column) -> Column:
        kind, formats, phrases = (
            lit(list(part))[random_int(len(_TEMPLATES), name)]
            for part in zip(*_TEMPLATES)
        )
        keyword_prefix = concat(
            lit(" & "), random_choice(split(phrases, r"\|"), f"{name} phrase")
        )
        prefix = when(random_int(3, name, "announced") == 0, keyword_prefix).otherwise(
            neutral_prefix
        )
        value = render_template(
            random_choice(split(formats, r"\|"), f"{name} form"), f"{name} value"
        )
        return struct(
            kind.alias("kind"),
            render_template(prefix, f"{name} lead").alias("lead"),
            value.alias("value"),
        )

    filler = concat(lit(" & & & & &"), random_choice(_NEUTRAL_SEPARATORS, "gap"))
    parts = spark.range(count).select(
        build_slot(
            "a", concat(lit("& &"), random_choice(_NEUTRAL_SEPARATORS, "opening"))
        ).alias("a"),
        build_slot(
            "b", when(random_int(3, "adjacent") == 0, " ").otherwise(filler)
        ).alias("b"),
        render_template(random_choice(_ENDINGS, "ending"), "last words").alias(
            "ending"
        ),
    )
    return parts.selectExpr(
        "concat(a.lead, a.value, b.lead, b.value, ending) AS text",
        """filter(array(
            struct(a.kind, length(a.lead) AS start, length(a.lead || a.value) AS end),
            struct(b.kind, length(text) - length(b.value || ending) AS start, length(text) - length(ending) AS end)
        ), span -> span.kind IS NOT NULL) AS spans""",
    )


def _fill_placeholder(char: Column, random: Column) -> Column:
    word = translate(
        right(F.hex(random), random % 5 + 3), "0123456789ABCDEF", "aeioulnrstmdhcgb"
    )
    replacements = {
        "#": random % 10,
        "^": random % 8 + 2,
        "%": random % 256,
        "~": lower(F.hex(random % 16)),
        "&": word,
    }
    return coalesce(
        *[
            when(char == symbol, value.cast("string"))
            for symbol, value in replacements.items()
        ],
        char,
    )


def _with_check_digit(value: Column) -> Column:
    check_digit = (10 - luhn_remainder(concat(extract_digits(value), lit("0")))) % 10
    return replace(value, lit("!"), check_digit.cast("string"))
