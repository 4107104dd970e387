"""Transformations that convert raw, nested film records to the catalogue schema.

Each preserves all rows and unrelated columns, so they can be used alone or chained with ``transform``.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from titlekit.functions import cleaning
from titlekit.settings import DIRECTOR_JOB, PLACEHOLDER_TEXTS
from titlekit.sources.tables import read_raw_films

NAME_LIST_COLUMNS = ("genres", "production_companies", "spoken_languages")


def flatten_names(records: DataFrame) -> DataFrame:
    """Flatten the collection to its name, and the genre, company and language arrays to delimited names."""
    name_columns = {
        column: cleaning.concat_names(column) for column in NAME_LIST_COLUMNS
    }
    return records.withColumns(
        {**name_columns, "belongs_to_collection": col("belongs_to_collection.name")}
    )


def summarise_credits(records: DataFrame) -> DataFrame:
    """Add ``cast_names`` (never null), ``cast_size``, ``crew_size`` and the first ``director``."""
    return records.withColumns(
        {
            "cast_names": coalesce(cleaning.concat_names("credits.cast"), lit("")),
            "cast_size": cleaning.entry_count("credits.cast"),
            "crew_size": cleaning.entry_count("credits.crew"),
            "director": cleaning.first_name_with_job("credits.crew", DIRECTOR_JOB),
        }
    )


def apply_catalog_types(records: DataFrame) -> DataFrame:
    """Parse ``release_date`` as a date (null if invalid) and cast ``popularity`` to double."""
    return records.withColumns(
        {
            "release_date": cleaning.parse_date("release_date"),
            "popularity": col("popularity").cast("double"),
        }
    )


def null_unknown_figures(records: DataFrame) -> DataFrame:
    """Replace zeros and ratings without votes with null, and add ``budget_musd`` and ``revenue_musd``."""
    return records.withColumns(
        {
            "budget_musd": cleaning.to_millions("budget"),
            "revenue_musd": cleaning.to_millions("revenue"),
            "runtime": cleaning.zero_as_null("runtime"),
            "vote_average": cleaning.rating_if_voted("vote_average", "vote_count"),
        }
    )


def null_placeholders(
    records: DataFrame, placeholders: Collection[str] = PLACEHOLDER_TEXTS
) -> DataFrame:
    """Replace placeholder values in ``tagline`` and ``overview`` with null."""
    return records.withColumns(
        {
            column: cleaning.placeholder_as_null(column, placeholders)
            for column in ("tagline", "overview")
        }
    )


def flatten_nested_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened genre, company, language and collection names for each raw record."""
    return flatten_names(read_raw_films(spark, data_dir)).select(
        "fetch_id", "id", *NAME_LIST_COLUMNS, "belongs_to_collection"
    )


def extract_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cast names, cast and crew sizes, and first director for each raw record."""
    summarised = summarise_credits(read_raw_films(spark, data_dir))
    return summarised.select(
        "fetch_id", "id", "cast_names", "cast_size", "crew_size", "director"
    )


def clean_invalid_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw amounts to millions, and replace zeros, ratings without votes and placeholders with null."""
    cleaned = (
        read_raw_films(spark, data_dir)
        .transform(null_unknown_figures)
        .transform(null_placeholders)
    )
    return cleaned.select(
        "fetch_id",
        "id",
        "budget_musd",
        "revenue_musd",
        "runtime",
        "vote_average",
        "tagline",
        "overview",
    )


def cast_ids_and_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each raw record's id, amounts and date; ``id_int`` is null on overflow and invalid dates are flagged."""
    records = read_raw_films(spark, data_dir).withColumn(
        "date_text", col("release_date")
    )
    return apply_catalog_types(records).selectExpr(
        "fetch_id",
        "id",
        "try_cast(id AS int) AS id_int",
        "double(budget) AS budget",
        "double(revenue) AS revenue",
        "popularity",
        "release_date",
        "(date_text != '' AND release_date IS NULL) IS TRUE AS bad_date",
    )
