"""Readers for a data directory that stores each table as ``<name>.parquet``, either a file or a directory."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from titlekit.schemas import FILM_CATALOG, RAW_FILMS, TABLES
from titlekit.sources.catalog_store import CatalogStore
from titlekit.sources.folders import Folder


class InputError(ValueError):
    """Raised when a job's input is invalid, before anything is written."""


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a Spark job to infer it from Parquet footers."""
    return spark.read.schema(TABLES[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def read_film_records(
    spark: SparkSession, path: str, optional_cols: Collection[str] = ()
) -> DataFrame:
    """Read film records from ``path`` with the ``raw_films`` schema. Only ``optional_cols`` may be missing.

    If ``path`` is the loader's output, only the ``result=loaded`` partition is read.
    """
    if Folder(spark, f"{path}/result=loaded").exists():
        path = f"{path}/result=loaded"
    present_cols = set(spark.read.parquet(path).columns)
    missing_cols = [
        name
        for name in RAW_FILMS.names
        if name not in present_cols and name not in optional_cols
    ]
    if missing_cols:
        raise InputError(
            f"{path} holds no film records: it lacks the columns {', '.join(missing_cols)}."
        )
    return spark.read.schema(
        StructType([field for field in RAW_FILMS if field.name in present_cols])
    ).parquet(path)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalog from plain or year-partitioned Parquet, a catalog store, or a job directory containing one."""
    if store := CatalogStore.find(spark, path):
        return store.read()
    return spark.read.schema(FILM_CATALOG).parquet(path).select(FILM_CATALOG.names)


def read_id_list(spark: SparkSession, path: str) -> DataFrame:
    """Read film ids from a ``.txt`` or ``.csv`` file with one id per line, or a Parquet table with ``film_id``."""
    if path.endswith((".txt", ".csv")):
        return spark.read.csv(path, schema="film_id bigint", mode="FAILFAST")
    return spark.read.parquet(path).filter("film_id IS NOT NULL")


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Read a table as a file stream with its declared schema."""
    path = get_table_path(data_dir, table_name)
    if Folder(spark, path).is_file():
        # The file source requires a directory or a glob, so express a single file as a glob.
        path = get_table_path(data_dir, f"{{{table_name}}}")
    return (
        spark.readStream.schema(TABLES[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def film_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored catalog, with one flattened, cleaned row per film."""
    return read_table(spark, data_dir, "film_catalog")


def read_raw_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fetch log, with one typed, nested, uncleaned record per fetch."""
    return read_table(spark, data_dir, "raw_films")
