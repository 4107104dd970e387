"""Language identification that combines a document's text with metadata about its source.

    P(language | all) is proportional to P(text | language) * P(declared tag | language) * P(language | host)

The text is scored by naive Bayes over byte trigrams. The other two factors are estimated from the corpus itself, by
summing the text-only posteriors per group. Priors are smoothed hierarchically, from host to domain to domain suffix to
the whole corpus, so an unseen host backs off to the prior of its suffix. Each tag is weighted by its observed
reliability. Priors are leave-one-out: no text contributes to its own.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    exp,
    get,
    greatest,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from titlekit.llm import arrays
from titlekit.llm.corpus import key_documents, restore_columns
from titlekit.llm.expressions import let
from titlekit.llm.screening import bloom_filter_join
from titlekit.operators.skew import lookup_join
from titlekit.sources.scratch import stage_table

UNDETERMINED = "und"

_HASH_SLOTS = 1 << 16
_SMOOTHING = 0.1
# Naive Bayes assumes independent trigrams, but each byte is part of three, and texts quote other languages. So the
# effective count is a third of the trigrams, saturating at the limit below, which lets metadata decide evenly mixed texts.
_OVERLAP, _INDEPENDENT_TRIGRAMS = 3, 6
_SPACE = ord(" ")
_HASH_MULTIPLIER = 0x9E3779B1

_NON_CONTENT_PATTERN = r"(?is)<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"
_HTML_LANG_PATTERN = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
)
_HOST_PATTERN = r"^\s*(?:[^:/?#]++://|//)?(?:[^/?#@]*+@)?([^/?#:\s]*[^/?#:\s.])"


def extract_html_text(pages_df: DataFrame) -> DataFrame:
    """Extract the visible ``text`` (excluding navigation and footers) and the ``declared`` language from ``html``."""
    declared = nullif(regexp_extract("html", _HTML_LANG_PATTERN, 1), lit(""))
    return pages_df.withColumns(
        {
            "text": regexp_replace("html", _NON_CONTENT_PATTERN, " "),
            "declared": declared,
        }
    )


@dataclass(frozen=True)
class TrigramModel:
    """Per-language log-probabilities of hashed trigrams, and a mask of the byte bigrams seen in training."""

    languages: Sequence[str]
    log_probabilities: np.ndarray
    known_pairs: np.ndarray

    @classmethod
    def fit(
        cls, docs_df: DataFrame, label_col: str = "lang", texts_per_language: int = 5000
    ) -> TrigramModel:
        """Count trigrams in a hash-based sample of about ``texts_per_language`` full texts per label.

        Rows with no text are ignored, as are rows whose label is null, blank or ``UNDETERMINED``. Only one fixed-size
        table per language is collected to the driver.
        """
        labelled_df = key_documents(docs_df).select(
            "key", "text", lower(trim(col("row")[label_col])).alias("label")
        )
        labelled_df = labelled_df.filter(~col("label").isin("", UNDETERMINED))
        doc_counts = dict(labelled_df.groupBy("label").count().collect())
        languages = sorted(doc_counts)
        lang_idx = (
            array_position(lit(languages).cast("array<string>"), col("label")).cast(
                "int"
            )
            - 1
        )
        num_docs = lit([doc_counts[language] for language in languages]).cast(
            "array<bigint>"
        )[col("number")]
        sample_df = labelled_df.withColumn("number", lang_idx).filter(
            pmod(xxhash64("key"), num_docs) < texts_per_language
        )

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(len(languages) * 2 * _HASH_SLOTS, np.int64)
            for batch in arrays.rebatch_by_text_size(batches):
                bigrams, trigrams, offsets = _extract_ngrams(batch["text"])
                table_offsets = np.repeat(
                    batch["number"].to_numpy() * 2 * _HASH_SLOTS, np.diff(offsets)
                )
                np.add.at(
                    counts,
                    np.concatenate(
                        [
                            table_offsets + bigrams,
                            table_offsets + _HASH_SLOTS + trigrams,
                        ]
                    ),
                    1,
                )
            yield pa.record_batch(
                {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
            )

        df = sample_df.select("number", "text").mapInArrow(
            arrays.pickle_by_value(count_ngrams), "cell bigint, count bigint"
        )
        cells, totals = df.groupBy("cell").agg(F.sum("count")).toArrow().columns
        counts = np.bincount(
            cells.to_numpy(), totals.to_numpy(), len(languages) * 2 * _HASH_SLOTS
        ).reshape(-1, 2, _HASH_SLOTS)
        observed_idx = np.flatnonzero(counts.any(axis=(1, 2)))
        smoothed = counts[observed_idx, 1] + _SMOOTHING
        log_probabilities = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
        return cls(
            [languages[i] for i in observed_idx],
            log_probabilities,
            counts[:, 0].any(axis=0),
        )

    def evidence(self, text: Column) -> Column:
        """Return an array of the text's fraction of known byte bigrams, followed by its log-likelihood per language."""

        def score_texts(texts: pa.Array) -> pa.Array:
            scores = [
                self._weigh(batch["text"])
                for batch in arrays.rebatch_by_text_size(
                    [pa.record_batch({"text": texts})]
                )
            ]
            offsets = np.arange(len(texts) + 1) * (1 + len(self.languages))
            return pa.ListArray.from_arrays(
                offsets, np.concatenate([[], *scores], axis=None)
            )

        return arrow_udf(arrays.pickle_by_value(score_texts), "array<double>")(text)

    def _weigh(self, texts: pa.Array) -> np.ndarray:
        bigrams, trigrams, offsets = _extract_ngrams(texts)
        counts = np.diff(offsets)
        scores = np.zeros((len(texts), 1 + len(self.languages)))
        starts = offsets[:-1][counts > 0]
        scores[counts > 0, 0] = (
            np.add.reduceat(self.known_pairs[bigrams], starts, dtype=np.int64)
            / counts[counts > 0]
        )
        for column, log_probs in enumerate(self.log_probabilities, start=1):
            scores[counts > 0, column] = np.add.reduceat(log_probs[trigrams], starts)
        scores[:, 1:] /= _OVERLAP + counts[:, None] / _INDEPENDENT_TRIGRAMS
        return scores


def _extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bigram ending at each letter byte, the hashed trigram centred on it, and the per-text offsets."""
    data, offsets = arrays.flatten_padded_texts(texts)
    data = arrays.lower_ascii(data)
    is_letter = (data - ord("a") < 26) | (data >= 128)
    data = np.where(is_letter, data, _SPACE).astype(np.uint32)
    bigrams = data[:-2] << 8 | data[1:-1]
    letter_idx = np.flatnonzero(is_letter[1:-1])
    trigrams = (bigrams << 8 | data[2:]) * _HASH_MULTIPLIER >> 16
    return (
        bigrams[letter_idx].astype(np.intp),
        trigrams[letter_idx].astype(np.intp),
        np.searchsorted(letter_idx, offsets),
    )


@dataclass(frozen=True)
class LanguageIdentifier:
    """Combines the scores of ``model`` with the columns named by ``address`` (a URL or host) and ``declared``.

    ``smoothing`` is the number of texts a group needs to outweigh its parent group. A text is undetermined if it has
    no letters, if the fraction of its byte bigrams seen in training is below ``min_known`` (an unknown script), or if
    no language reaches ``min_confidence``.
    """

    model: TrigramModel
    address: str | None = None
    declared: str | None = None
    smoothing: float = 10.0
    min_known: float = 0.5
    min_confidence: float = 0.5

    def identify(
        self, docs_df: DataFrame, keep: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return the ``keep`` columns of every row, plus ``language``, ``confidence`` and ``text_language``.

        ``text_language`` is the text-only prediction. Texts are never truncated, null text is treated as empty, and a
        null address or tag adds no evidence. Ties go to the first language in sort order. Duplicate rows are each
        counted and get identical results.
        """
        predictions_df = self._fused(docs_df, struct(*keep).alias("row"))
        return restore_columns(
            predictions_df,
            **{name: col(name) for name in ("language", "confidence", "text_language")},
        )

    def keep_identified(
        self, df: DataFrame, languages: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the rows identified as one of ``languages`` (default: all the model's languages), unchanged.

        A model trained without labels cannot classify anything, so by default it keeps every row.
        """
        if languages is None and not self.model.languages:
            return df
        key_cols = [
            name for name in ("doc_id", "text", self.address, self.declared) if name
        ]
        join_key = array(*[xxhash64(name) for name in key_cols]).alias("identity")
        is_allowed = col("language").isin(
            *(self.model.languages if languages is None else languages)
        )
        rejected = stage_table(
            self._fused(df, join_key).filter(~is_allowed).select("identity").distinct()
        )
        return restore_columns(
            bloom_filter_join(
                df.select(join_key, struct("*").alias("row")),
                rejected,
                "identity",
                "anti",
            )
        )

    def _fused(self, docs_df: DataFrame, passthrough_col: Column) -> DataFrame:
        num_langs = len(self.model.languages)
        posterior_sums = array(*[F.sum(col("own")[i]) for i in range(num_langs)]).cast(
            "array<double>"
        )
        scored = stage_table(
            self._weighed(docs_df, passthrough_col), total=posterior_sums
        )

        df, corpus_sums = scored.rows, lit(
            [total or 0.0 for total in scored.metrics["total"]]
        ).cast("array<double>")
        df = df.withColumn(
            "base",
            self._smoothed(
                corpus_sums, array_repeat(lit(1 / max(num_langs, 1)), num_langs)
            ),
        )

        def add_group_prior(group_col: str, fallback: Column) -> DataFrame:
            sums = stage_table(
                scored.rows.filter(col(group_col) != "")
                .groupBy(group_col)
                .agg(posterior_sums.alias("sums"))
            )
            joined_df = lookup_join(df, sums, [group_col], "spread", "left")
            return joined_df.withColumn(
                f"by_{group_col}", self._smoothed(col("sums"), fallback)
            ).drop("sums")

        for group_col, parent_col in (
            ("suffix", "base"),
            ("domain", "by_suffix"),
            ("host", "by_domain"),
        ):
            df = add_group_prior(group_col, col(parent_col))
        # Without corpus evidence, assume that a tag is correct half of the time and uninformative otherwise.
        languages = lit(list(self.model.languages)).cast("array<string>")
        tag_weights = zip_with(
            "base",
            languages,
            lambda base, lang: base + (lang == col("tag")).cast("double"),
        )
        df = add_group_prior("tag", _normalize_weights(tag_weights))

        def compute_log_joint(log_likelihood: Column, i: Column) -> Column:
            return log_likelihood + log(
                col("by_host")[i] * col("by_tag")[i] / col("base")[i]
            )

        def predict_language(probs_col: str, min_prob: float) -> Column:
            max_prob = array_max(probs_col)
            language = get(
                languages, array_position(probs_col, max_prob).cast("int") - 1
            )
            return coalesce(
                when(col("readable") & (max_prob >= min_prob), language),
                lit(UNDETERMINED),
            )

        return df.withColumn(
            "posterior", _softmax(transform("likelihoods", compute_log_joint))
        ).withColumns(
            {
                "language": predict_language("posterior", self.min_confidence),
                "confidence": when(col("readable"), array_max("posterior")).otherwise(
                    0.0
                ),
                "text_language": predict_language("own", 0.0),
            }
        )

    def _weighed(self, docs_df: DataFrame, passthrough_col: Column) -> DataFrame:
        """Compute grouping keys ('' if unknown), ``likelihoods`` and the text-only posterior ``own`` (0 if unreadable)."""

        def extract_or_empty(col_name: str | None, pattern: str) -> Column:
            value = lower(col(col_name).cast("string")) if col_name else lit("")
            return coalesce(regexp_extract(value, pattern, 1), lit(""))

        df = docs_df.select(
            passthrough_col,
            extract_or_empty(self.address, _HOST_PATTERN).alias("host"),
            extract_or_empty(self.declared, r"^\s*([a-z]*)").alias("tag"),
            self.model.evidence(col("text").cast("string")).alias("evidence"),
        )
        df = df.withColumns(
            {
                "domain": extract_or_empty("host", r"(?<![^.])([^.]*+\.?[^.]*+)$"),
                "suffix": extract_or_empty("host", r"\.([^.]*+)$"),
                "readable": (col("evidence")[0] > 0)
                & (col("evidence")[0] >= self.min_known),
                "likelihoods": F.slice("evidence", 2, len(self.model.languages)),
                "spread": monotonically_increasing_id(),
            }
        )
        text_posterior = transform(
            _softmax(col("likelihoods")),
            lambda prob: prob * col("readable").cast("double"),
        )
        return df.withColumn("own", text_posterior).drop("evidence")

    def _smoothed(self, sums: Column, fallback: Column) -> Column:
        """Return a group's leave-one-out language distribution, with ``smoothing`` pseudo-counts from ``fallback``."""
        other_counts = zip_with(
            coalesce(sums, "own"),
            "own",
            lambda total, prob: greatest(total - prob, lit(0.0)),
        )
        return _normalize_weights(
            zip_with(
                other_counts,
                fallback,
                lambda count, prior: count + self.smoothing * prior,
            )
        )


def _normalize_weights(weights: Column) -> Column:
    def divide_by_sum(arr: Column) -> Column:
        return aggregate(
            arr,
            lit(0.0),
            lambda acc, x: acc + x,
            lambda total: transform(arr, lambda x: x / total),
        )

    return let(weights, divide_by_sum)


def _softmax(logits: Column) -> Column:
    return let(
        logits,
        lambda arr: _normalize_weights(
            transform(arr, lambda x: exp(x - array_max(arr)))
        ),
    )
