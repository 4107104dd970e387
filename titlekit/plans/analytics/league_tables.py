"""Totals per franchise, director, actor, company and country.

Each table is a single aggregation. Partial aggregation runs before the shuffle, so skewed grouping keys
add no extra cost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, explode, expr, posexplode

from titlekit.functions.metrics import totals
from titlekit.functions.names import distinct_names
from titlekit.sources.tables import film_catalog


def sort_by_total_revenue(df: DataFrame) -> DataFrame:
    """Sort by total revenue descending, breaking ties by the name in the first column."""
    return df.orderBy(desc("total_revenue"), df.columns[0])


def compute_franchise_totals(catalog: DataFrame) -> DataFrame:
    """Compute film count, total and mean budget and revenue, and mean rating per collection name."""
    return (
        catalog.filter("belongs_to_collection IS NOT NULL")
        .groupBy("belongs_to_collection")
        .agg(
            *totals(
                "movie_count",
                "total_budget",
                "mean_budget",
                "total_revenue",
                "mean_revenue",
                "mean_rating",
            )
        )
    )


def director_totals(catalog: DataFrame) -> DataFrame:
    """Compute film count, total revenue and mean rating, grouped by the name of each film's first director."""
    films_with_director = catalog.filter("director IS NOT NULL")
    return films_with_director.groupBy("director").agg(
        *totals("movie_count", "total_revenue", "mean_rating")
    )


def compute_actor_totals(catalog: DataFrame) -> DataFrame:
    """Compute film count, lead role count, total revenue, mean rating and career span per actor name."""
    return (
        catalog.select(
            "*", posexplode(distinct_names("cast_names")).alias("billing", "actor")
        )
        .groupBy("actor")
        .agg(
            *totals("movie_count"),
            expr("count_if(billing = 0) AS lead_count"),
            *totals("total_revenue", "mean_rating"),
            expr("year(min(release_date)) AS first_year"),
            expr("year(max(release_date)) AS last_year"),
        )
    )


def compute_company_totals(catalog: DataFrame) -> DataFrame:
    """Compute film count, total revenue, pooled ROI and the highest-grossing film per production company."""
    roi_filter = "FILTER (WHERE revenue_musd IS NOT NULL AND budget_musd > 0)"
    return (
        catalog.withColumn("company", explode(distinct_names("production_companies")))
        .groupBy("company")
        .agg(
            *totals("movie_count", "total_revenue"),
            expr(
                f"sum(revenue_musd) {roi_filter} / sum(budget_musd) {roi_filter} AS pooled_roi"
            ),
            expr(
                "min_by(id, struct(-revenue_musd, id)) FILTER (WHERE revenue_musd IS NOT NULL) AS top_film_id"
            ),
        )
    )


def compute_country_totals(catalog: DataFrame) -> DataFrame:
    """Compute film count, co-production count and revenue per country code, splitting each film's revenue equally.

    Films without a country are grouped under a null code, so revenue reconciles with the catalog total.
    """
    return (
        catalog.selectExpr(
            "revenue_musd",
            "array_distinct(array_compact(production_countries.iso_3166_1)) codes",
        )
        .selectExpr(
            "revenue_musd",
            "greatest(array_size(codes), 1) AS countries",
            "explode_outer(codes) country_code",
        )
        .groupBy("country_code")
        .agg(
            *totals("movie_count"),
            expr("count_if(countries > 1) AS coproduction_count"),
            expr("sum(revenue_musd / countries) AS shared_revenue"),
        )
    )


def top_franchises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for every franchise in ``film_catalog``, sorted by total revenue descending."""
    return sort_by_total_revenue(
        compute_franchise_totals(film_catalog(spark, data_dir))
    )


def top_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for every director in ``film_catalog``, sorted by total revenue descending."""
    return sort_by_total_revenue(director_totals(film_catalog(spark, data_dir)))


def top_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for every actor in ``film_catalog``."""
    return compute_actor_totals(film_catalog(spark, data_dir))


def top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for every production company in ``film_catalog``."""
    return compute_company_totals(film_catalog(spark, data_dir))


def country_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for every production country in ``film_catalog``."""
    return compute_country_totals(film_catalog(spark, data_dir))
