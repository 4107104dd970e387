"""Versioned storage for the incrementally updated catalog, shared by all of its writers and readers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from titlekit.operators.latest import latest_per_key
from titlekit.schemas import FILM_CATALOG, TIMESTAMP_NTZ, LONG, STRING, record
from titlekit.sources.versioned import VersionedTable

_VERSION_SCHEMA = record(fetched_at=TIMESTAMP_NTZ, payload_id=LONG, step=LONG)
_STORED_SCHEMA = StructType([*FILM_CATALOG, *_VERSION_SCHEMA, *record(fate=STRING)])


class CatalogStore:
    """A catalog stored as incremental steps, each containing only the changed films.

    A film's current version is the row from its latest document, with ties broken by the latest write. A removed film
    remains as a tombstone with the removal reason in ``fate``, so that an older document cannot restore it.
    """

    def __init__(self, spark: SparkSession, path: str):
        deduplicate = partial(
            latest_per_key, keys=["id"], order_by=_VERSION_SCHEMA.names
        )
        self._table = VersionedTable(
            spark, path, _STORED_SCHEMA, deduplicate, keys=["id"]
        )

    @classmethod
    def within(cls, spark: SparkSession, output_dir: str) -> CatalogStore:
        """Return the store inside the output directory of a job that also writes other tables."""
        return cls(spark, f"{output_dir.rstrip('/')}/films")

    @classmethod
    def find(cls, spark: SparkSession, path: str) -> CatalogStore | None:
        """Return the existing store at ``path`` or inside that job output directory, or None if there is none."""
        return next(
            (
                store
                for store in (cls(spark, path), cls.within(spark, path))
                if store.next_step()
            ),
            None,
        )

    def next_step(self) -> int:
        return self._table.next_step()

    def write(self, films_df: DataFrame, step: int) -> None:
        """Write one row per changed film, with its ``fate`` and its source document's fetch time and id, if any."""
        missing_cols = {
            field.name: lit(None).cast(field.dataType)
            for field in _VERSION_SCHEMA
            if field.name not in films_df.columns
        }
        self._table.append(
            films_df.withColumns(missing_cols | {"step": lit(step).cast(LONG)}), step
        )

    def read(self) -> DataFrame:
        """Read the current catalog, with one row per film."""
        return self.versions().filter("fate = 'kept'").select(FILM_CATALOG.names)

    def versions(self) -> DataFrame:
        """Return the current version of each film, including tombstones."""
        return self._table.read().fillna({"fate": "kept"})

    def compact(self) -> list[str]:
        """Compact the store into one directory and return the superseded paths, which new readers do not need."""
        return self._table.compact()
