"""Score document quality with a factorisation machine over words, text statistics and metadata."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    expr,
    struct,
    xxhash64,
)

from titlekit.llm import arrays
from titlekit.llm.arrays import WordRanges
from titlekit.llm.factorisation import (
    FactorisationMachine,
    SparseRows,
    TrainingConfig,
    sigmoid,
)

# Byte classes whose frequencies are used as features: uppercase, digits, newlines, punctuation, symbols, non-ASCII.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b"\n",
    b".,;:?'\"()-",
    b"!#$%&*+/<=>@[\\]^_`{|}~",
    bytes(range(128, 256)),
)
_NUM_STATISTICS = 7 + len(_BYTE_CLASSES)
_MAX_Z_SCORE = 4


@dataclass(frozen=True)
class QualityModel:
    machine: FactorisationMachine
    metadata: Sequence[str]
    word_bits: int
    means: np.ndarray
    spreads: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[str] = (),
        sample_rows: int = 10_000,
        word_bits: int = 14,
        training: TrainingConfig = TrainingConfig(),
    ) -> QualityModel:
        """Train on the text and numeric ``metadata`` columns to predict ``labels.label`` (0 or 1, by ``doc_id``).

        At most ``sample_rows`` labelled ids are sampled by hash, and only their features are collected to the driver.
        Labels with a null id or value are ignored. For a duplicate id, the labels are averaged and the first text in
        sort order is used. With no training data, every score is 0.5.
        """
        mean_labels = (
            labels.selectExpr("bigint(doc_id)", "label")
            .dropna()
            .groupBy("doc_id")
            .agg(expr("avg(label) label"))
        )
        sampled_labels = mean_labels.orderBy(xxhash64("doc_id")).limit(sample_rows)
        input_struct = struct(
            col("text").cast("string").alias("text"),
            _metadata_features(metadata).alias("metadata"),
        )
        inputs = docs.select(col("doc_id").cast("bigint"), input_struct.alias("input"))
        examples = (
            inputs.join(broadcast(sampled_labels), "doc_id")
            .groupBy("doc_id", "label")
            .agg(expr("min(input) input"))
        )

        def featurise_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in arrays.rebatch_by_text_size(batches):
                passthrough = {name: batch[name] for name in ("doc_id", "label")}
                yield pa.record_batch(passthrough | _extract_features(batch, word_bits))

        schema = "doc_id bigint, label double, words array<int>, values array<float>, figures array<double>"
        features = examples.select("doc_id", "label", "input.*").mapInArrow(
            arrays.pickle_by_value(featurise_partition), schema
        )
        sample = features.toArrow().sort_by("doc_id")
        columns = {
            name: sample[name].combine_chunks()
            for name in ("words", "values", "figures")
        }
        numeric_features = (
            columns["figures"]
            .flatten()
            .to_numpy()
            .reshape(-1, _NUM_STATISTICS + len(metadata))
        )
        finite_features = np.ma.masked_invalid(numeric_features)
        means = np.ma.filled(finite_features.mean(axis=0), 0.0)
        stddevs = np.maximum(np.ma.filled(finite_features.std(axis=0), 1.0), 0.02)
        matrix = _build_feature_matrix(columns, means, stddevs)
        model = FactorisationMachine.fit(
            matrix, sample["label"].to_numpy(), 1 + len(means) + 2**word_bits, training
        )
        return cls(model, tuple(metadata), word_bits, means, stddevs)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1, overwriting any existing column with that name.

        The score depends only on the full text and metadata, so duplicate rows get the same score. A null text is
        treated as empty, and null or non-finite metadata is imputed with the mean. No shuffle is required.
        """

        def predict_probabilities(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            batches = arrays.rebatch_by_text_size(
                [pa.record_batch({"text": texts, "metadata": metadata})]
            )
            matrices = (
                _build_feature_matrix(
                    _extract_features(batch, self.word_bits), self.means, self.spreads
                )
                for batch in batches
            )
            return pa.array(
                sigmoid(np.concatenate([[], *map(self.machine.margins, matrices)]))
            )

        score_udf = arrow_udf(arrays.pickle_by_value(predict_probabilities), "double")
        return docs.withColumn(
            "score",
            score_udf(col("text").cast("string"), _metadata_features(self.metadata)),
        )


def _metadata_features(metadata: Sequence[str]) -> Column:
    return array(*[col(name).try_cast("double") for name in metadata]).cast(
        "array<double>"
    )


def _extract_features(batch: pa.RecordBatch, word_bits: int) -> dict[str, pa.Array]:
    """Extract each text's hashed ``words``, their L2-normalised ``values``, and ``figures`` (statistics and metadata)."""
    words = WordRanges.of(batch["text"])
    hashes = words.hashes()
    row_indices = np.repeat(np.arange(batch.num_rows), words.counts)
    row_word_keys, counts = np.unique(
        row_indices << word_bits | (hashes >> (64 - word_bits)).view(np.int64),
        return_counts=True,
    )
    term_freqs = counts / words.counts[row_word_keys >> word_bits]
    offsets = arrays.lengths_to_offsets(
        np.bincount(row_word_keys >> word_bits, minlength=batch.num_rows)
    )
    max_term_freq = np.zeros(batch.num_rows)
    np.maximum.at(max_term_freq, row_word_keys >> word_bits, term_freqs * (counts > 1))

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices, values, batch.num_rows) / np.maximum(
            words.counts, 1
        )

    data, byte_offsets = arrays.flatten_texts(batch["text"])
    histograms = np.stack(
        [
            np.bincount(text, minlength=256)
            for text in np.split(data, byte_offsets[1:-1])
        ]
    )
    numeric_features = np.column_stack(
        [
            np.log1p(np.diff(byte_offsets)),
            np.log1p(words.counts),
            np.log1p(mean_over_words(words.sizes)),
            mean_over_words(words.sizes == 1),
            mean_over_words(~arrays.run_start_mask(row_indices, hashes)),
            np.log1p(np.diff(offsets)) / np.log1p(np.maximum(words.counts, 1)),
            max_term_freq,
            *[
                histograms[:, list(byte_class)].sum(axis=1)
                / np.maximum(np.diff(byte_offsets), 1)
                for byte_class in _BYTE_CLASSES
            ],
            np.arcsinh(
                batch["metadata"].flatten().to_numpy(zero_copy_only=False)
            ).reshape(batch.num_rows, -1),
        ]
    )
    return {
        "words": pa.ListArray.from_arrays(
            offsets, (row_word_keys % 2**word_bits).astype(np.int32)
        ),
        "values": pa.ListArray.from_arrays(
            offsets, np.sqrt(term_freqs, dtype=np.float32)
        ),
        "figures": pa.ListArray.from_arrays(
            np.arange(batch.num_rows + 1) * numeric_features.shape[1],
            numeric_features.ravel(),
        ),
    }


def _build_feature_matrix(
    features: dict[str, pa.Array], means: np.ndarray, stddevs: np.ndarray
) -> SparseRows:
    """Build a sparse matrix whose rows hold a bias term, the standardised numeric features, then the hashed words."""
    numeric_features = features["figures"].flatten().to_numpy().reshape(-1, len(means))
    z_scores = np.where(
        np.isfinite(numeric_features), (numeric_features - means) / stddevs, 0
    ).clip(-_MAX_Z_SCORE, _MAX_Z_SCORE)
    dense = np.column_stack([np.ones(len(numeric_features)), z_scores])
    counts = features["words"].value_lengths().to_numpy() + dense.shape[1]
    _, indices = arrays.enumerate_segments(counts)
    is_word = indices >= dense.shape[1]
    values = np.empty(len(indices), np.float32)
    indices[is_word] = dense.shape[1] + features["words"].flatten().to_numpy()
    values[is_word], values[~is_word] = (
        features["values"].flatten().to_numpy(),
        dense.ravel(),
    )
    return SparseRows(arrays.lengths_to_offsets(counts), indices, values)
