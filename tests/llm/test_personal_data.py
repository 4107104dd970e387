"""The personal data detector. Every address and number here is made up for the test."""

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.texts import (
    to_multiset,
    make_docs_df,
    edge_case_rows,
    with_conflicting_columns,
)
from titlekit.llm.boosting import BoostedTrees
from titlekit.llm.personal_data import PiiDetector
from titlekit.llm.span_examples import synthetic_examples


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    terms = [
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(extract_digits(value)))
    ]
    return 12 <= len(terms) <= 19 and sum(terms) % 10 == 0


STANDARD_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_standard_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in STANDARD_FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def detector(spark):
    return PiiDetector.fit(synthetic_examples(spark))


def test_certain_spans_match_regex_reference(spark, detector):
    rng = random.Random(0)
    fragments = [*"@..--  +()_aZé😀\n", "0", "7", "25", "256", "0000"]
    fragments += ["a@b.c", "1.2.3.4", "+49 30 1234", "4111111111111111"]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randrange(25)))) for i in range(1500)
    ]
    result = detector.redact(make_docs_df(spark, rows)).collect()
    assert {span.kind for row in result for span in row.spans if span.certain} == set(
        STANDARD_FORMATS
    )
    for row in result:
        assert [span[:3] for span in row.spans if span.certain] == find_standard_spans(
            row.text
        ), row.text


@pytest.mark.parametrize(
    "expected",
    [
        {
            "Write to jo.doe [at] example [dot] org soon.": "Write to [EMAIL] soon.",
            "😀 call (212) 555-0187 now": "😀 call [PHONE] now",
            "both +1 (269) 555-0196 4111111111111111 leaked": "both [PHONE] [CARD] leaked",
            "The host 2001:db8:85a3::7334 and 192.0.2[.]17 answered.": "The host [IP] and [IP] answered.",
            "a@example.com,+4111111111111111x": "[EMAIL],+[CARD]x",
        },
        {
            text: text
            for text in (
                "Released on 2021-03-14 10:30 as version 4.12.2001.7.",
                "See ISBN 978-3-161-48410-0, order 123-4567890-1234567 and the years 1990-2010.",
                "We met at noon. It cost 1 250 000 in all, under the License, Version 2.0.",
            )
        },
    ],
    ids=["personal", "harmless"],
)
def test_redaction(spark, detector, expected):
    redacted = detector.redact(make_docs_df(spark, list(enumerate(expected))))
    assert dict(redacted.select("text", "redacted").collect()) == expected


def test_precision_recall_and_calibration_on_unseen_examples(spark, detector):
    rows = (
        synthetic_examples(spark, 1500, seed=1)
        .withColumn("found", detector.spans(col("text")))
        .collect()
    )
    model_spans = [
        (span, row.spans) for row in rows for span in row.found if not span.certain
    ]
    predictions = [
        (span.probability, span[:3] in map(tuple, true_spans))
        for span, true_spans in model_spans
    ]
    detector_hits = [
        tuple(span) in [detected[:3] for detected in row.found]
        for row in rows
        for span in row.spans
    ]
    baseline_hits = [
        tuple(span) in find_standard_spans(row.text)
        for row in rows
        for span in row.spans
    ]
    confidence, precision = np.mean(predictions, axis=0)
    assert precision > 0.93 and abs(confidence - precision) < 0.04
    assert np.mean(detector_hits) > 0.88 > 0.45 > np.mean(baseline_hits)


def test_edge_case_rows_and_very_long_texts(spark, detector):
    long_text = f"{'a' * 300_000} {'1 ' * 50_000}x {'7' * 100_000} b@{'c.' * 50_000}d {'10.0.0.1, ' * 3000}"
    rows = [*edge_case_rows("from 10.0.0.1"), (1, long_text)]
    result = detector.redact(with_conflicting_columns(make_docs_df(spark, rows)))
    counts = result.selectExpr(
        "doc_id", "size(filter(spans, span -> span.certain))", "redacted IS NULL", "key"
    )
    expected = [
        (doc_id, len(re.findall("@|10.0.0.1", text or "")), text is None, "mine")
        for doc_id, text in rows
    ]
    assert to_multiset(counts) == to_multiset(expected)
    assert detector.redact(make_docs_df(spark, [])).count() == 0


def test_query_plan_has_no_python_udf_or_shuffle(spark, detector, capsys):
    detector.redact(spark.range(3).selectExpr("string(id) AS text")).explain()
    assert not re.search("Python|Pandas|Arrow|Exchange", capsys.readouterr().out)


def test_trees_learn_feature_interaction_and_sql_scores_match_numpy(spark):
    features = np.random.default_rng(0).integers(0, 9, (600, 3))
    labels = (features[:, 0] > 2) ^ (features[:, 2] > 5)
    trees = BoostedTrees.fit(features[:400], labels[:400], count=10).calibrated(
        features[400:], labels[400:]
    )
    assert ((trees.predict(features) > 0.5) == labels).all()
    features_df = spark.createDataFrame(
        [(row,) for row in features.tolist()], "features array<int>"
    )
    scored = features_df.select(trees.probability(col("features"))).collect()
    assert [row[0] for row in scored] == pytest.approx(trees.predict(features))
