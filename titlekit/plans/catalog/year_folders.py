"""Store the catalogue partitioned by release year, so each year can be read or overwritten independently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import year

from titlekit.functions.metrics import totals
from titlekit.sources.parquet import write_table
from titlekit.sources.scratch import resolve_output_dir
from titlekit.sources.tables import film_catalog


def _partition_by_year(films: DataFrame) -> DataFrame:
    # Rebalancing keeps the file count per year low while splitting a skewed year across several tasks.
    return films.withColumn("release_year", year("release_date")).hint(
        "rebalance", "release_year"
    )


def write_partitioned_by_year(catalog: DataFrame, path: str) -> DataFrame:
    """Overwrite the whole table and return it. Films without a release date go to the null partition."""
    return write_table(_partition_by_year(catalog), path, partition_by=["release_year"])


def overwrite_year_partitions(films: DataFrame, path: str) -> DataFrame:
    """Overwrite only the year partitions present in ``films`` and return the full table."""
    return write_table(
        _partition_by_year(films),
        path,
        partition_by=["release_year"],
        keep_other_partitions=True,
    )


def catalog_year_folders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``film_catalog`` partitioned by year, refresh the latest year, and summarise each partition."""
    path = resolve_output_dir(spark, output_dir, "catalog-by-year")
    catalog = film_catalog(spark, data_dir)
    write_partitioned_by_year(catalog, path)
    latest_year = catalog.selectExpr("max(year(release_date))").scalar()
    partitioned_catalog = overwrite_year_partitions(
        catalog.filter(year("release_date") == latest_year), path
    )
    return partitioned_catalog.groupBy("release_year").agg(
        *totals("movie_count"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        *totals("total_revenue"),
    )
