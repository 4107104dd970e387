"""Data quality checks on the stored catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, year
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StructField,
    StructType,
)

from titlekit.functions.metrics import roi, totals
from titlekit.functions.names import distinct_names
from titlekit.functions.text import normalize_text
from titlekit.operators.skew import lookup_join
from titlekit.settings import MIN_PLAUSIBLE_MUSD
from titlekit.sources.scratch import stage_table
from titlekit.sources.tables import film_catalog


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return exact row, null, empty and distinct counts, with one row per column.

    All columns are profiled in a single scan: cells are unpivoted into rows and partially aggregated before
    the shuffle.
    """
    cell_exprs = ", ".join(
        _encode_cell(index, field) for index, field in enumerate(rows.schema)
    )
    is_null = "text IS NULL AND whole IS NULL AND fraction IS NULL"
    counts = (
        rows.selectExpr(
            f"inline(array({cell_exprs})) AS (number, text, whole, fraction, is_empty)"
        )
        .groupBy("number", "text", "whole", "fraction", "is_empty")
        .count()
        .groupBy("number")
        .agg(
            expr("sum(count) AS row_count"),
            expr(f"sum(if({is_null}, count, 0)) AS null_count"),
            expr("sum(if(is_empty, count, 0)) AS empty_count"),
            expr(f"count_if(NOT ({is_null})) AS distinct_count"),
        )
    )
    columns = rows.sparkSession.tvf.posexplode(lit(rows.columns)).toDF(
        "number", "column_name"
    )
    return columns.join(counts, "number", "left").fillna(0).drop("number")


def _encode_cell(number: int, field: StructField) -> str:
    """Build SQL that encodes a value of any type as a common struct type, preserving distinctness."""
    column = f"`{field.name}`"
    data_type = field.dataType
    string_expr = long_expr = double_expr = "NULL"
    is_empty = "false"
    if isinstance(data_type, IntegralType):
        long_expr = column
    elif isinstance(data_type, DateType):
        long_expr = f"unix_date({column})"
    elif isinstance(data_type, (FloatType, DoubleType)):
        double_expr = column
    elif isinstance(data_type, ArrayType):
        string_expr = f"to_json({column})"
        is_empty = f"array_size({column}) = 0"
    elif isinstance(data_type, (StructType, MapType)):
        string_expr = f"to_json({column})"
    else:
        string_expr = column
        is_empty = f"string({column}) = ''"
    return f"struct({number}, string({string_expr}), bigint({long_expr}), double({double_expr}), boolean({is_empty}))"


def find_duplicate_listings(catalog: DataFrame) -> DataFrame:
    """Find films with the same title, release year and director, ignoring case and spacing in titles.

    Each row includes its group's minimum id as ``main_id`` and the group size as ``listing_count``.
    """
    match_keys = ["plain_title", "year", "director"]
    listings = catalog.filter(
        "release_date IS NOT NULL AND director IS NOT NULL AND trim(title) != ''"
    ).select(
        "id",
        "title",
        normalize_text("title").alias("plain_title"),
        year("release_date").alias("year"),
        "director",
    )
    groups = listings.groupBy(*match_keys).agg(
        F.min("id").alias("main_id"), count("*").alias("listing_count")
    )
    duplicate_groups = stage_table(groups.filter("listing_count > 1"))
    return lookup_join(listings, duplicate_groups, match_keys, "id").select(
        "id", "title", "main_id", "listing_count"
    )


def find_name_variants(catalog: DataFrame) -> DataFrame:
    """Find director and actor names that differ only in case or spacing, which splits their aggregates.

    Returns one row per ``role`` and spelling, with its film count and ``usual_name``: the spelling with the
    most films, with ties broken by code point order.
    """
    directors = catalog.selectExpr("'director' AS role", "director AS name")
    actors = catalog.select(
        lit("actor").alias("role"), explode(distinct_names("cast_names")).alias("name")
    )
    spellings = stage_table(
        directors.union(actors)
        .filter("trim(name) != ''")
        .groupBy("role", "name")
        .agg(*totals("movie_count"))
        .withColumn("plain_name", normalize_text("name"))
    ).rows
    people = spellings.groupBy("role", "plain_name").agg(
        expr("min_by(name, struct(-movie_count, name)) AS usual_name"),
        expr("count(*) AS spelling_count"),
    )
    variants = lookup_join(
        spellings,
        stage_table(people.filter("spelling_count > 1")),
        ["role", "plain_name"],
        "name",
    )
    return variants.select(
        "role", "name", "movie_count", "usual_name", "spelling_count"
    )


def find_suspect_amounts(
    catalog: DataFrame, min_amount_musd: float = MIN_PLAUSIBLE_MUSD
) -> DataFrame:
    """Return one row per budget or revenue flagged as 'negative' or 'tiny', with the film's resulting ROI."""
    films = catalog.select(
        "id", "title", roi().alias("roi"), "budget_musd", "revenue_musd"
    )
    return (
        films.unpivot(
            ["id", "title", "roi"],
            ["budget_musd", "revenue_musd"],
            "column_name",
            "amount",
        )
        .filter(col("amount") < min_amount_musd)
        .selectExpr(
            "id",
            "title",
            "column_name",
            "amount",
            "if(amount < 0, 'negative', 'tiny') AS problem",
            "roi",
        )
    )


def catalog_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and cardinality of each column in ``film_catalog``."""
    return profile_columns(film_catalog(spark, data_dir))


def duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return films listed under multiple ids in ``film_catalog``, which aggregates double-count."""
    return find_duplicate_listings(film_catalog(spark, data_dir))


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return directors and actors listed under multiple spellings in ``film_catalog``."""
    return find_name_variants(film_catalog(spark, data_dir))


def suspect_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return implausible budgets and revenues in ``film_catalog``, which distort profit and ROI."""
    return find_suspect_amounts(film_catalog(spark, data_dir))
