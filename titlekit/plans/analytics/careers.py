"""Per-film historical metrics for franchises and directors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, try_divide

from titlekit.operators.skew import lookup_join
from titlekit.operators.split_window import Lag, RowNumber, RunningSum, SplitWindow
from titlekit.sources.scratch import stage_table
from titlekit.sources.tables import film_catalog


def compute_sequel_stats(catalog: DataFrame) -> DataFrame:
    """Compute each dated franchise film's installment number, change from the previous film and cumulative revenue."""
    films = catalog.filter(
        "belongs_to_collection IS NOT NULL AND release_date IS NOT NULL"
    ).select("id", "belongs_to_collection", "release_date", "revenue_musd")
    windowed_df = SplitWindow(
        films, ["release_date", "id"], ["belongs_to_collection"]
    ).add(
        films,
        installment=RowNumber(),
        previous_date=Lag("release_date"),
        previous_revenue=Lag("revenue_musd"),
        running_revenue=RunningSum("revenue_musd"),
    )
    return windowed_df.selectExpr(
        "id",
        "belongs_to_collection",
        "int(installment) AS installment",
        "datediff(release_date, previous_date) AS days_since_previous",
        "if(previous_revenue > 0, revenue_musd / previous_revenue, NULL) AS revenue_ratio",
        "running_revenue",
    )


def compute_director_track_records(catalog: DataFrame) -> DataFrame:
    """For each dated film, aggregate its director's films with strictly earlier release dates.

    Films are pre-aggregated to one row per director and day, so the number of dates bounds each window partition.
    """
    films = catalog.filter("director IS NOT NULL AND release_date IS NOT NULL")
    key_cols = ["director", "release_date"]
    daily_stats = films.groupBy(*key_cols).agg(
        expr("count(*) AS films"),
        expr("sum(revenue_musd) AS revenue"),
        expr("count(revenue_musd) AS revenues"),
        expr("max(revenue_musd) AS best_revenue"),
        expr("sum(vote_average) AS rating"),
        expr("count(vote_average) AS ratings"),
    )
    prior_window = (
        Window.partitionBy("director")
        .orderBy("release_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_sums = {
        name: F.sum(name).over(prior_window)
        for name in ("films", "revenue", "revenues", "rating", "ratings")
    }
    prior_stats = daily_stats.select(
        *key_cols,
        coalesce(prior_sums["films"], lit(0)).alias("prior_count"),
        try_divide(prior_sums["revenue"], prior_sums["revenues"]).alias(
            "prior_mean_revenue"
        ),
        F.max("best_revenue").over(prior_window).alias("prior_best_revenue"),
        try_divide(prior_sums["rating"], prior_sums["ratings"]).alias(
            "prior_mean_rating"
        ),
    )
    return lookup_join(
        films.select("id", *key_cols), stage_table(prior_stats), key_cols, "id"
    ).select("id", *prior_stats.columns)


def franchise_sequel_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sequel statistics for every franchise in ``film_catalog``."""
    return compute_sequel_stats(film_catalog(spark, data_dir))


def director_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the director's track record before the release of each film in ``film_catalog``."""
    return compute_director_track_records(film_catalog(spark, data_dir))
