"""A fixed-size bitmap filter of n-grams with a high document frequency.

Operators that partition by n-gram hash rank these n-grams last, so that boilerplate does not cause data skew.
The filter only affects partitioning: false positives and false negatives never change a result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod

from titlekit.llm.arrays import pickle_by_value, rebatch_by_text_size
from titlekit.sources.scratch import stage_table

# One bit for each value of a hash's low 26 bits: 8 MiB, regardless of corpus size.
_HASH_SLOTS = 1 << 26


@dataclass(frozen=True)
class CommonGrams:
    bits: Broadcast | None

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        if self.bits is None:
            return np.zeros(len(hashes), bool)
        slots = (hashes & (_HASH_SLOTS - 1)).view(np.int64)
        return (self.bits.value[slots >> 6] >> (slots & 63) & 1).astype(bool)


def find_common_grams(
    texts_df: DataFrame,
    hash_grams: Callable[[pa.Array], Iterable[np.ndarray]],
    documents: int,
    sightings: int,
) -> CommonGrams:
    """Build a filter of the hashes that occur in roughly ``documents`` or more texts.

    ``hash_grams`` returns the distinct hashes of each text. Frequencies are estimated from a single-pass sample, sized
    so that a hash at the threshold is expected to appear ``sightings`` times.
    """
    sightings = min(sightings, documents)

    def explode_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            yield pa.record_batch(
                {"gram": np.concatenate(list(hash_grams(batch["text"]))).view(np.int64)}
            )

    sample = stage_table(texts_df.select("text").sample(sightings / documents, seed=0))
    counts_df = (
        sample.rows.mapInArrow(pickle_by_value(explode_grams), "gram bigint")
        .groupBy("gram")
        .count()
    )
    slots_df = counts_df.filter(col("count") >= sightings).select(
        pmod("gram", lit(_HASH_SLOTS)).alias("slot")
    )
    mask = expr("bit_or(shiftleft(1L, slot % 64)) AS mask")
    bitmap_words = slots_df.groupBy(expr("slot div 64 AS word")).agg(mask).toArrow()
    sample.discard()
    if not bitmap_words.num_rows:
        return CommonGrams(None)
    bitmap = np.zeros(_HASH_SLOTS // 64, np.int64)
    bitmap[bitmap_words["word"].to_numpy()] = bitmap_words["mask"].to_numpy()
    return CommonGrams(texts_df.sparkSession.sparkContext.broadcast(bitmap))
