"""Box office trends by year and genre, and franchise versus standalone comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    explode,
    expr,
    percentile_approx,
    try_divide,
    year,
)

from titlekit.functions import metrics
from titlekit.functions.metrics import totals
from titlekit.functions.names import distinct_names
from titlekit.operators.skew import coalesce_to_parallelism
from titlekit.sources.tables import film_catalog

# The approximate median has a relative rank error of at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 20_000
TRAILING_YEARS = 5


def compare_franchises(
    catalog: DataFrame, accuracy: int = MEDIAN_ACCURACY
) -> DataFrame:
    """Compute mean metrics and approximate median ROI for franchise (1) and standalone (0) films."""
    segments = coalesce_to_parallelism(catalog).groupBy(
        metrics.is_franchise().alias("is_franchise")
    )
    return segments.agg(
        *totals("mean_revenue"),
        percentile_approx(metrics.roi(), 0.5, accuracy).alias("median_roi"),
        *totals("mean_budget", "mean_popularity", "mean_rating"),
    )


def means_by_segment(catalog: DataFrame) -> DataFrame:
    """Compute mean revenue, rating and popularity for the 'Franchise' and 'Standalone' segments."""
    return catalog.groupBy(
        metrics.segment_label(metrics.is_franchise()).alias("type")
    ).agg(
        avg("revenue_musd").alias("revenue"),
        avg("vote_average").alias("rating"),
        avg("popularity").alias("popularity"),
    )


def trend_by_year(catalog: DataFrame) -> DataFrame:
    """Compute mean revenue and film count per release year, sorted by year with nulls first."""
    return (
        catalog.groupBy(year("release_date").alias("year"))
        .agg(avg("revenue_musd").alias("avg_revenue"), *totals("movie_count"))
        .orderBy("year")
    )


def compute_genre_trends(catalog: DataFrame) -> DataFrame:
    """Compute film count, release share and revenue metrics per genre and year.

    The revenue metrics are the total, its ratio to the previous year, and a five-year rolling mean per film.
    """
    dated_films = catalog.filter("release_date IS NOT NULL").withColumn(
        "year", year("release_date")
    )
    release_counts = dated_films.groupBy("year").agg(count("*").alias("releases"))
    genre_totals = (
        dated_films.withColumn("genre", explode(distinct_names("genres")))
        .groupBy("genre", "year")
        .agg(
            *totals("movie_count", "total_revenue"),
            count("revenue_musd").alias("revenue_count"),
        )
    )

    # The broadcast table and each window partition stay small: at most one row per year.
    window = Window.partitionBy("genre").orderBy("year")
    trailing_window = window.rangeBetween(1 - TRAILING_YEARS, 0)
    prior_year_revenue = F.max(expr("if(total_revenue > 0, total_revenue, NULL)")).over(
        window.rangeBetween(-1, -1)
    )
    trailing_mean = try_divide(
        F.sum("total_revenue").over(trailing_window),
        F.sum("revenue_count").over(trailing_window),
    )
    return genre_totals.join(broadcast(release_counts), "year").select(
        "genre",
        "year",
        "movie_count",
        expr("movie_count / releases AS release_share"),
        "total_revenue",
        (col("total_revenue") / prior_year_revenue).alias("revenue_growth"),
        trailing_mean.alias("mean_revenue_5y"),
    )


def build_dashboard_cube(catalog: DataFrame) -> DataFrame:
    """Compute totals for every combination of decade, language and franchise flag.

    ``rolled_up`` is a bitmask of the rolled-up dimensions (4, 2 and 1 respectively). Films are pre-aggregated
    by all three dimensions and director to reduce the input to the cube's eightfold row expansion.
    """
    dimensions = [
        metrics.decade().alias("decade"),
        "original_language",
        metrics.is_franchise().alias("is_franchise"),
    ]
    pre_aggregated = catalog.groupBy(*dimensions, "director").agg(
        *totals("movie_count", "total_budget", "total_revenue"),
        F.sum("vote_average").alias("rating_sum"),
        count("vote_average").alias("rating_count"),
    )
    cube = pre_aggregated.cube("decade", "original_language", "is_franchise").agg(
        expr("int(grouping_id()) AS rolled_up"),
        *[
            F.sum(name).alias(name)
            for name in ("movie_count", "total_budget", "total_revenue")
        ],
        expr("try_divide(sum(rating_sum), sum(rating_count)) AS mean_rating"),
        count_distinct("director").alias("director_count"),
    )
    return cube.selectExpr("rolled_up", "* EXCEPT (rolled_up)")


def franchise_vs_standalone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the performance of franchise and standalone films in ``film_catalog``."""
    return compare_franchises(film_catalog(spark, data_dir))


def segment_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for the franchise versus standalone bar chart."""
    return means_by_segment(film_catalog(spark, data_dir))


def yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly box office trends for ``film_catalog``."""
    return trend_by_year(film_catalog(spark, data_dir))


def genre_year_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly trends for each genre in ``film_catalog``."""
    return compute_genre_trends(film_catalog(spark, data_dir))


def box_office_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard cube from ``film_catalog``."""
    return build_dashboard_cube(film_catalog(spark, data_dir))
