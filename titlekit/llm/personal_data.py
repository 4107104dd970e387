"""Detect and redact PII (email addresses, IP addresses, card numbers and phone numbers) in pure Spark SQL.

High-recall generators produce overlapping candidate spans. Candidates that match a standard format and pass its
validation are marked ``certain``. The rest, such as spelled-out addresses, national phone numbers or card numbers
adjacent to other digits, are scored by boosted trees on format and context features, then filtered by a calibrated
threshold for their PII type.

Detection is a single row-level expression, so it needs no shuffle and also works on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    exists,
    explode_outer,
    get,
    greatest,
    lit,
    pmod,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
    xxhash64,
)

from titlekit.llm.boosting import BoostedTrees
from titlekit.llm.expressions import let, prefix_scan, array_slice
from titlekit.llm.span_candidates import PII_TYPES, candidates, features

_CALIBRATION_FOLDS = 4
_BASE_THRESHOLD = 0.5


@dataclass(frozen=True)
class PiiDetector:
    """Detects PII using calibrated boosted trees and a minimum probability for each of ``PII_TYPES``."""

    trees: BoostedTrees
    thresholds: Sequence[float]

    @classmethod
    def fit(
        cls, examples: DataFrame, precision: float = 0.97, sample_rows: int = 50_000
    ) -> PiiDetector:
        """Train on rows of ``text`` and ground-truth ``spans``, each span having ``kind``, ``start`` and ``end``.

        At most ``sample_rows`` candidates, sampled by hash, are collected to the driver. A quarter of the texts is
        held out to calibrate the scores and to find, per PII type, the lowest threshold of at least 0.5 that achieves
        ``precision``.
        """
        exploded = examples.select(
            "*", explode_outer(candidates(col("text"))).alias("candidate")
        )
        candidate = col("candidate")
        is_match = exists(
            "spans",
            lambda span: (span.kind == _kind_name(candidate.kind))
            & (span.start == candidate.start)
            & (span.end == candidate.end),
        )
        labelled = exploded.filter(candidate.isNotNull()).select(
            features(candidate).alias("features"),
            coalesce(is_match, lit(False)).alias("label"),
            candidate.kind,
            pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0,
            xxhash64("text", "candidate").alias("draw"),
        )
        sample = labelled.orderBy("draw").limit(sample_rows).collect()
        if not sample:
            raise ValueError("The examples hold no candidate span to learn from.")
        inputs, labels, type_ids, is_holdout, _ = map(np.array, zip(*sample))
        trees = BoostedTrees.fit(inputs[~is_holdout], labels[~is_holdout]).calibrated(
            inputs[is_holdout], labels[is_holdout]
        )
        holdout_masks = [
            is_holdout & (type_ids == type_id) for type_id in range(len(PII_TYPES))
        ]
        return cls(
            trees,
            [
                _threshold_for_precision(
                    trees.predict(inputs[mask]), labels[mask], precision
                )
                for mask in holdout_masks
            ],
        )

    def spans(self, text: Column) -> Column:
        """Return the PII spans in a text, sorted by start and then by ``PII_TYPES`` order. A null text has no spans.

        Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, a ``certain`` flag and a
        ``probability``. Spans marked ``certain`` are always kept; others are dropped if another selected span
        contains them.
        """

        def score_candidate(candidate: Column) -> Column:
            probability = when(candidate.certain, 1.0).otherwise(
                let(features(candidate), self.trees.probability)
            )
            return struct(
                candidate.start.alias("start"),
                (-candidate.end).alias("negated_end"),
                (~candidate.certain).alias("doubtful"),
                (1 - probability).alias("doubt"),
                candidate.kind.alias("kind"),
            )

        def drop_nested_spans(spans: Column) -> Column:
            def should_keep(max_ends: Column, span: Column, idx: Column) -> Column:
                return (
                    (idx == 0)
                    | ~span.doubtful
                    | (-span.negated_end > get(max_ends, idx - 1))
                )

            running_max_ends = prefix_scan(
                transform(spans, lambda span: -span.negated_end), greatest
            )
            return let(
                running_max_ends,
                lambda max_ends: F.filter(
                    spans, lambda span, idx: should_keep(max_ends, span, idx)
                ),
            )

        def to_sortable_output(span: Column) -> Column:
            fields = {
                "kind": _kind_name(span.kind),
                "start": span.start,
                "end": -span.negated_end,
            }
            fields |= {"certain": ~span.doubtful, "probability": 1 - span.doubt}
            output_span = struct(*[field.alias(name) for name, field in fields.items()])
            return struct(
                span.start.alias("start"),
                span.kind.alias("kind"),
                output_span.alias("span"),
            )

        thresholds = lit(list(self.thresholds))
        scored = transform(let(coalesce(text, lit("")), candidates), score_candidate)
        selected = F.filter(
            scored,
            lambda span: ~span.doubtful | (1 - span.doubt >= thresholds[span.kind]),
        )
        return sort_array(
            transform(let(sort_array(selected), drop_nested_spans), to_sortable_output)
        ).span

    def redact(self, docs: DataFrame) -> DataFrame:
        """Add ``spans`` and ``redacted``, the text with those spans replaced by placeholders such as ``[EMAIL]``.

        Existing columns with these names are overwritten. Each row's result depends only on its full text, not on
        other columns or duplicate rows. A null text has no spans and stays null.
        """
        text = col("text").cast("string")
        return docs.withColumn("spans", self.spans(text)).withColumn(
            "redacted", _redact_spans(text, col("spans"))
        )


def _kind_name(type_id: Column) -> Column:
    return lit(list(PII_TYPES))[type_id]


def _threshold_for_precision(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    for threshold in [
        _BASE_THRESHOLD,
        *np.unique(probabilities[probabilities > _BASE_THRESHOLD]),
    ]:
        selected = labels[probabilities >= threshold]
        if selected.sum() >= precision * len(selected):
            return float(threshold)
    return 1.0


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders. Overlapping spans share the first span's placeholder."""

    def replace_spans(chars: Column, max_ends: Column) -> Column:
        def render_segment(span: Column, idx: Column) -> Column:
            previous_end = coalesce(get(max_ends, idx - 1), lit(0))
            gap = array_join(
                array_slice(chars, previous_end + 1, span.start - previous_end), ""
            )
            return when(
                span.start >= previous_end,
                concat(gap, lit("["), upper(span.kind), lit("]")),
            )

        return concat(
            array_join(transform(spans, render_segment), ""),
            substr(text, array_max(max_ends) + 1),
        )

    running_max_ends = prefix_scan(spans.end, greatest)
    redacted = let(
        split(text, ""),
        lambda chars: let(
            running_max_ends, lambda max_ends: replace_spans(chars, max_ends)
        ),
    )
    return when(size(spans) > 0, redacted).otherwise(text)
