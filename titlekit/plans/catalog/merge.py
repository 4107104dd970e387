"""Merge a new batch into the stored catalog and its derived tables.

A batch is the output of ``curate.get_current_films``: one cleaned row per fetched film, with its quality check
outcome in ``fate``. Films marked 'kept' are upserted; any other outcome deletes the stored film.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from titlekit.functions.names import SEPARATOR
from titlekit.operators.skew import lookup_join
from titlekit.plans.analytics.league_tables import director_totals
from titlekit.plans.catalog.curate import get_current_films
from titlekit.schemas import DOUBLE, FILM_CATALOG, FLOAT, LONG, STRING, record
from titlekit.sources.catalog_store import CatalogStore
from titlekit.sources.scratch import StagedTable, resolve_output_dir, stage_table
from titlekit.sources.tables import film_catalog, read_film_records, get_table_path
from titlekit.sources.versioned import KeyedTable

log = logging.getLogger(__name__)

DIRECTOR_TOTALS_SCHEMA = record(
    director=STRING, movie_count=LONG, total_revenue=DOUBLE, mean_rating=DOUBLE
)


def merge_load(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the catalog with the batch merged in, using the columns of ``stored``. The merge is idempotent."""
    unchanged = stored.join(batch.select("id"), "id", "anti")
    return unchanged.unionByName(batch.filter("fate = 'kept'").select(stored.columns))


def compare_with_stored(stored: DataFrame, batch: StagedTable) -> DataFrame:
    """Return each film in the batch with its ``old`` row, ``change_type`` (if any) and ``differing`` columns."""
    diff_exprs = ", ".join(
        f"if(old.{name} <=> {name}, NULL, '{name}')" for name in FILM_CATALOG.names
    )
    change_type = """CASE
        WHEN NOT was_stored THEN if(fate = 'kept', 'inserted', NULL)
        WHEN fate != 'kept' THEN 'removed'
        WHEN differing != '' THEN 'updated' END"""
    matched = stored.join(batch.rows.select("id"), "id", "semi").selectExpr(
        "id", "struct(*) AS old"
    )
    return (
        batch.rows.select(*FILM_CATALOG.names, "fate")
        .join(matched, "id", "left")
        .selectExpr(
            "*",
            "old.fate <=> 'kept' AS was_stored",
            f"concat_ws('{SEPARATOR}', {diff_exprs}) AS differing",
        )
        .withColumn("change_type", expr(change_type))
    )


def describe_changes(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Return one row per film changed by the batch, with its ``change_type`` and, for updates, the changed columns."""
    changed = compare_with_stored(_mark_as_kept(stored), stage_table(batch)).filter(
        "change_type IS NOT NULL"
    )
    return changed.selectExpr(
        "id",
        "change_type",
        "if(change_type = 'updated', differing, NULL) AS changed_columns",
    )


def _mark_as_kept(catalog: DataFrame) -> DataFrame:
    return catalog.withColumn("fate", lit("kept"))


class DirectorTable:
    """Per-director totals, stored alongside the per-film metrics they are computed from."""

    _FIGURES = record(id=LONG, director=STRING, revenue_musd=DOUBLE, vote_average=FLOAT)

    def __init__(self, spark: SparkSession, path: str):
        self.totals = KeyedTable(
            spark, f"{path}/totals", DIRECTOR_TOTALS_SCHEMA, ["director"]
        )
        self._figures = KeyedTable(spark, f"{path}/figures", self._FIGURES, ["id"])

    def start_from(self, catalog: DataFrame) -> None:
        """Initialize the table from a catalog, unless the table already exists."""
        if not self.totals.next_step():
            self._figures.upsert(catalog, 0)
            self.totals.upsert(director_totals(self._figures.read()), 0)

    def refresh(self, batch: DataFrame) -> None:
        """Update totals only for the previous and current directors of the films in the batch.

        Totals are recomputed rather than adjusted by deltas, so repeated refreshes do not double count and sums
        do not drift. A version of the film metrics is committed only once the totals reach the same version.
        """
        version = self.totals.next_step()
        stored = self._figures.read(before=version)
        changes = stage_table(batch.select(*self._FIGURES.names, "fate"))
        old_directors = stored.join(changes.rows, "id", "semi").select("director")
        new_directors = changes.rows.filter("fate = 'kept'").select("director")
        affected = stage_table(old_directors.union(new_directors).dropna().distinct())

        new_totals = director_totals(
            lookup_join(
                merge_load(stored, changes.rows), affected, ["director"], "id", "semi"
            )
        )
        self._figures.upsert(changes.rows, version, "fate != 'kept'")
        self.totals.upsert(
            affected.rows.join(new_totals, "director", "left"),
            version,
            "movie_count IS NULL",
        )
        affected.discard()
        changes.discard()


def upsert_catalog(
    store: CatalogStore, initial_catalog: DataFrame, records: DataFrame
) -> dict[str, int]:
    """Merge raw records into a stored catalog and return the inserted, replaced and removed film counts.

    The first merge starts from ``initial_catalog`` and writes the full catalog. Later merges write only changed
    films. Readers see the previous version until the new one is complete.
    """
    version = store.next_step()
    batch = stage_table(get_current_films(records))
    diff = compare_with_stored(
        store.versions() if version else _mark_as_kept(initial_catalog), batch
    )
    counts = diff.selectExpr(
        "count_if(fate = 'kept' AND NOT was_stored) AS inserted",
        "count_if(fate = 'kept' AND was_stored) AS replaced",
        "count_if(fate != 'kept' AND was_stored) AS removed",
    ).first()
    if version:
        # A merged row inherits fetched_at and payload_id from the row it replaces, so it takes precedence over it.
        rows = diff.select(
            *FILM_CATALOG.names,
            "fate",
            "old.fetched_at",
            "old.payload_id",
            "change_type",
        )
        store.write(rows.filter("change_type IS NOT NULL"), version)
    else:
        store.write(_mark_as_kept(merge_load(initial_catalog, batch.rows)), version)
    batch.discard()
    log.info("Inserted %d, replaced %d and removed %d films", *counts)
    return counts.asDict()


def _read_new_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``raw_films``, failing on missing columns because merging would overwrite stored values with nulls."""
    return read_film_records(spark, get_table_path(data_dir, "raw_films"))


def catalog_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge ``raw_films`` into ``film_catalog``, write the result to ``output_dir``, and return the written table.

    If ``output_dir`` already holds a merged catalog, it is used as the merge target instead.
    """
    store = CatalogStore(spark, resolve_output_dir(spark, output_dir, "merged-catalog"))
    upsert_catalog(
        store, film_catalog(spark, data_dir), _read_new_records(spark, data_dir)
    )
    return store.read()


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the per-film changes from merging ``raw_films`` into ``film_catalog``."""
    return describe_changes(
        film_catalog(spark, data_dir),
        get_current_films(_read_new_records(spark, data_dir)),
    )


def director_table_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the director table in ``output_dir`` from ``raw_films``, and return it.

    A missing table is first initialized from ``film_catalog``. Otherwise the batch is applied on top of earlier ones.
    """
    table = DirectorTable(spark, resolve_output_dir(spark, output_dir, "directors"))
    table.start_from(film_catalog(spark, data_dir))
    table.refresh(get_current_films(_read_new_records(spark, data_dir)))
    return table.totals.read()
