"""Datasets for the scatter charts and box plot, sampled or aggregated on the cluster to a plottable size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr

from titlekit.functions.metrics import log2_bin, totals
from titlekit.functions.names import split_names
from titlekit.operators.correlation import correlate
from titlekit.operators.quantiles import compute_box_plot_stats
from titlekit.operators.sampling import complete_case_sample
from titlekit.settings import SCATTER_POINTS
from titlekit.sources.tables import film_catalog

# Required non-null columns for each scatter chart, and the row filter for the box plot.
FINANCIAL_CHART_COLUMNS = ("budget_musd", "revenue_musd", "popularity", "vote_average")
AUDIENCE_CHART_COLUMNS = ("popularity", "vote_average", "vote_count")
HAS_GENRE_ROI = "genres IS NOT NULL AND revenue_musd IS NOT NULL AND budget_musd != 0"

_AXES = {
    "revenue_vs_budget": ("budget_musd", "revenue_musd"),
    "popularity_vs_rating": ("popularity", "vote_average"),
}


def money_points(
    catalog: DataFrame, size: int = SCATTER_POINTS, eligible: int | None = None
) -> DataFrame:
    """Return a uniform sample for the revenue vs. budget chart, with markers sized by popularity."""
    points = complete_case_sample(
        catalog, FINANCIAL_CHART_COLUMNS, size, eligible=eligible
    )
    return points.withColumn("marker_size", expr("popularity * 10"))


def audience_points(
    catalog: DataFrame, size: int = SCATTER_POINTS, eligible: int | None = None
) -> DataFrame:
    """Return a uniform sample for the rating vs. popularity chart, with markers sized by vote count."""
    points = complete_case_sample(
        catalog, AUDIENCE_CHART_COLUMNS, size, eligible=eligible
    )
    return points.withColumn("marker_size", expr("vote_count / 10"))


def explode_genre_roi(catalog: DataFrame) -> DataFrame:
    """Return one ROI row per film and genre entry, including empty and duplicate entries."""
    return catalog.filter(HAS_GENRE_ROI).select(
        "id",
        explode(split_names("genres")).alias("genre"),
        expr("revenue_musd / budget_musd AS roi"),
    )


def genre_return_boxes(catalog: DataFrame) -> DataFrame:
    """Compute exact ROI quartiles, whiskers and outlier counts per genre."""
    return compute_box_plot_stats(
        explode_genre_roi(catalog), "genre", "roi", "id"
    ).withColumnRenamed("median", "median_roi")


def bin_budget_and_revenue(catalog: DataFrame) -> DataFrame:
    """Aggregate films with a positive budget and revenue into log2 bins on both axes."""
    return (
        catalog.filter("budget_musd > 0 AND revenue_musd > 0")
        .groupBy(
            log2_bin("budget_musd").alias("budget_bin"),
            log2_bin("revenue_musd").alias("revenue_bin"),
        )
        .agg(*totals("movie_count", "mean_rating", "mean_popularity"))
    )


def compute_chart_correlations(catalog: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations and a regression line per scatter chart, without sampling."""
    return correlate(catalog, _AXES, spread_by="id").withColumnsRenamed(
        {"pair": "chart", "row_count": "movie_count"}
    )


def revenue_vs_budget_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 5000 films from ``film_catalog`` for the revenue vs. budget chart."""
    return money_points(film_catalog(spark, data_dir))


def popularity_vs_rating_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 5000 films from ``film_catalog`` for the rating vs. popularity chart."""
    return audience_points(film_catalog(spark, data_dir))


def roi_by_genre_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the long-format data for the box plot of ROI by genre."""
    return explode_genre_roi(film_catalog(spark, data_dir))


def roi_by_genre_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for ROI by genre."""
    return genre_return_boxes(film_catalog(spark, data_dir))


def revenue_budget_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 2D histogram of revenue vs. budget in ``film_catalog``, an unsampled alternative to a scatter chart."""
    return bin_budget_and_revenue(film_catalog(spark, data_dir))


def metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return correlation statistics for both scatter charts over all of ``film_catalog``."""
    return compute_chart_correlations(film_catalog(spark, data_dir))
