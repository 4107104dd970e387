"""Versioned Parquet tables that are updated in numbered, atomic steps.

Each step is written to a new directory (a segment), which becomes visible only once Spark commits it. A failed
write therefore leaves the table unchanged, and rewriting a step replaces its earlier attempt. This lets
merges, fetch sessions and streaming batches restart without losing or duplicating rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from titlekit.operators.latest import latest_per_key
from titlekit.schemas import BOOLEAN, LONG, record
from titlekit.sources.folders import Folder, TempFolder
from titlekit.sources.parquet import write_table

# Tiered compaction: every 8th step is merged with the previous 7, every 64th with the previous 63, and so on. Both the
# number of segments to read and the number of times a row is rewritten grow logarithmically with the step count.
_STEPS_PER_COMPACTION = 8


class _Segment(NamedTuple):
    """A committed directory containing steps ``first`` through ``last``."""

    last: int
    attempt: int
    first: int
    name: str


class VersionedTable:
    """A versioned table that supports a single writer and any number of readers.

    ``merge`` reduces the rows of several steps to the table's contents, for example the latest row per
    key or summed counts. Without it, the table is append-only. Passing the merge ``keys`` lets a large
    table with few changes be read without merging the unchanged rows.

    With ``bucket_by``, each step is hash-partitioned on that column into ``buckets`` directories, so that lookups
    of a few values can prune the other buckets. Neither setting may change once the table exists.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        keys: Sequence[str] = (),
        bucket_by: str | None = None,
        buckets: int = 1,
    ):
        self._spark = spark
        self._path = path.rstrip("/")
        self._schema = schema
        self._merge = merge
        self._keys = list(keys)
        self._bucket = pmod(xxhash64(bucket_by), lit(buckets)) if bucket_by else None
        self._written: list[TempFolder] = []

    def next_step(self) -> int:
        """Return the last committed step plus one, or 0 if the table has never been written."""
        return max((segment.last + 1 for segment in self._parts()), default=0)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot before the given step."""
        active_segments = _get_active_segments(self._parts(), before)
        if len(active_segments) <= 1:
            return self._scan(active_segments)
        if not self._keys:
            return self._merge(self._scan(active_segments))
        changes_df = self._scan(active_segments[:-1])
        base_df = self._scan(active_segments[-1:])
        matched_df, unmatched_df = (
            base_df.join(changes_df.select(self._keys), self._keys, how)
            for how in ("semi", "anti")
        )
        return unmatched_df.unionByName(self._merge(matched_df.unionByName(changes_df)))

    def read_unmerged(self, before: int | None = None) -> DataFrame:
        """Read the stored rows without merging, so that callers can filter by key first to reduce the merge cost."""
        return self._scan(_get_active_segments(self._parts(), before))

    def read_buckets_of(
        self, lookup_df: DataFrame, before: int | None = None
    ) -> DataFrame:
        """Read unmerged rows from the buckets that the rows of ``lookup_df`` hash to, pruning all other buckets."""
        bucket_ids = ",".join(
            map(str, lookup_df.select(collect_set(self._bucket)).first()[0])
        )
        return self._scan(
            _get_active_segments(self._parts(), before) if bucket_ids else [],
            f"{{{bucket_ids}}}",
        )

    def compact(self) -> list[str]:
        """Rewrite the last step as a full snapshot and return the paths of the superseded segments.

        Deleting them is left to the table's owner, who knows when all readers have finished with them.
        """
        if len(_get_active_segments(self._parts())) > 1:
            self.replace(self.read(), self.next_step() - 1)
        segments = self._parts()
        return [
            f"{self._path}/{segment.name}"
            for segment in sorted(set(segments) - set(_get_active_segments(segments)))
        ]

    def replace(self, rows: DataFrame, step: int) -> None:
        """Replace the entire contents of the table with ``rows``."""
        self._commit(rows, 0, step, self._parts())

    def append(self, rows: DataFrame, step: int) -> None:
        """Append one step's rows, which must already be merged within the step."""
        compaction_span = 1
        while (step + 1) % (compaction_span * _STEPS_PER_COMPACTION) == 0:
            compaction_span *= _STEPS_PER_COMPACTION
        segments = self._parts()
        to_compact = [
            segment
            for segment in _get_active_segments(segments, before=step)
            if segment.first > step - compaction_span
        ]
        rows = rows.select(self._schema.names)
        if to_compact:
            rows = self._merge(self._scan(to_compact).unionByName(rows))
        self._commit(
            rows,
            min((segment.first for segment in to_compact), default=step),
            step,
            segments,
        )

    def _commit(
        self,
        rows: DataFrame,
        first_step: int,
        last_step: int,
        segments: Sequence[_Segment],
    ) -> None:
        attempt = max(
            (segment.attempt + 1 for segment in segments if segment.last == last_step),
            default=0,
        )
        folder = TempFolder(
            self._spark, self._path, f"steps-{first_step:08d}-{last_step:08d}-{attempt}"
        )
        if self._bucket is None:
            write_table(rows, folder.path)
        else:
            bucketed_df = rows.withColumn("bucket", self._bucket).hint(
                "rebalance", "bucket"
            )
            write_table(bucketed_df, folder.path, partition_by=["bucket"])

        # Retain the previous snapshot for in-flight readers and for retries of this step.
        retained_names = {
            segment.name for segment in _get_active_segments(segments, before=last_step)
        }
        for stale_folder in [
            written for written in self._written if written.name not in retained_names
        ]:
            stale_folder.remove()
            self._written.remove(stale_folder)
        self._written.append(folder)

    def _parts(self) -> list[_Segment]:
        segments = []
        for name in Folder(self._spark, self._path).finished_children("steps-*"):
            first_step, last_step, attempt = map(int, name.split("-")[1:4])
            segments.append(_Segment(last_step, attempt, first_step, name))
        return segments

    def _scan(
        self, segments: Sequence[_Segment], buckets: str | None = None
    ) -> DataFrame:
        paths = [f"{self._path}/{segment.name}" for segment in segments]
        if buckets:
            paths = [
                pattern
                for path in paths
                if Folder(self._spark, pattern := f"{path}/bucket={buckets}").matches()
            ]
        return self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )


def _get_active_segments(
    segments: Sequence[_Segment], before: int | None = None
) -> list[_Segment]:
    """Return the latest segments that together cover every step below ``before`` exactly once."""
    active_segments = []
    for segment in sorted(segments, reverse=True):
        if before is None or segment.last < before:
            active_segments.append(segment)
            before = segment.first
    return active_segments


class KeyedTable:
    """A versioned table in which each step inserts, updates and deletes rows by key, writing only the changes."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        stored_schema = StructType([*schema, *record(step=LONG, deleted=BOOLEAN)])
        self._latest = partial(latest_per_key, keys=keys, order_by=["step"])
        self._changes = VersionedTable(spark, path, stored_schema, self._latest, keys)

    def next_step(self) -> int:
        return self._changes.next_step()

    def upsert(self, rows: DataFrame, step: int, delete_where: str = "false") -> None:
        """Upsert ``rows`` (one per key). Rows matching the SQL condition ``delete_where`` delete their key instead."""
        changes_df = rows.withColumns(
            {"step": lit(step).cast(LONG), "deleted": expr(delete_where)}
        )
        self._changes.append(changes_df, step)

    def read(
        self,
        before: int | None = None,
        only: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot before the given step.

        ``only`` filters the stored rows before merging. If it keeps a row, it must keep all later rows for that key.
        """
        latest_df = (
            self._latest(only(self._changes.read_unmerged(before)))
            if only
            else self._changes.read(before)
        )
        return latest_df.filter("NOT deleted").drop("step", "deleted")
