"""Analytics output jobs: the printed report and the chart feed export."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count_if, desc, expr, lit, row_number

from titlekit.functions.metrics import segment_label
from titlekit.plans.analytics import charts, league_tables, rankings, search, trends
from titlekit.session import run_concurrently
from titlekit.settings import REPORT_ROWS
from titlekit.sources.parquet import write_table
from titlekit.sources.scratch import resolve_output_dir, stage_table
from titlekit.sources.tables import film_catalog

# Text and array columns that can reach thousands of characters, too wide for a printed table.
_HIDDEN_COLUMNS = ("overview", "cast_names", "cast_array", "genres_array")


class Section(NamedTuple):
    """A report section: its DataFrame, the column that identifies each row, and the measure to sort by."""

    rows: DataFrame
    item: Column
    measure: str

    @property
    def order(self) -> list[Column]:
        return [desc(self.measure), self.item]


def build_report_sections(
    catalog: DataFrame,
    genres: Sequence[str] = search.FEATURED_GENRES,
    actor: str = search.FEATURED_ACTOR,
    size: int = REPORT_ROWS,
) -> dict[str, Section]:
    """Materialize the first ``size`` rows of two rankings, a search and three aggregates, computing each once."""
    standard_rankings = rankings.get_standard_rankings()
    film_id = col("id")
    franchise = col("belongs_to_collection")
    sections = {
        "highest_revenue": Section(
            standard_rankings["highest_revenue"].apply(catalog), film_id, "revenue_musd"
        ),
        "highest_roi": Section(
            standard_rankings["highest_roi"].apply(catalog), film_id, "roi"
        ),
        "search": Section(
            search.find_by_genres_and_actor(catalog, genres, actor),
            film_id,
            "vote_average",
        ),
        "segments": Section(
            trends.compare_franchises(catalog),
            segment_label(col("is_franchise")),
            "mean_revenue",
        ),
        "franchises": Section(
            league_tables.compute_franchise_totals(catalog), franchise, "total_revenue"
        ),
        "directors": Section(
            league_tables.director_totals(catalog), col("director"), "total_revenue"
        ),
    }

    def materialize_section(section: Section) -> Section:
        return section._replace(
            rows=stage_table(section.rows.orderBy(*section.order).limit(size)).rows
        )

    return dict(
        zip(
            sections,
            run_concurrently(
                catalog.sparkSession, materialize_section, sections.values()
            ),
        )
    )


def print_report(sections: Mapping[str, Section], size: int = REPORT_ROWS) -> None:
    """Print each section under its heading, without truncating values."""
    for name, section in sections.items():
        print(name.replace("_", " ").upper())
        section.rows.drop(*_HIDDEN_COLUMNS).orderBy(*section.order).show(
            size, truncate=False
        )


def summarise_report(sections: Mapping[str, Section]) -> DataFrame:
    """Union the sections into one DataFrame with columns ``section``, ``position``, ``item`` and ``value``."""
    summaries = [
        section.rows.select(
            lit(name).alias("section"),
            row_number().over(Window.orderBy(*section.order)).alias("position"),
            section.item.cast("string").alias("item"),
            col(section.measure).cast("double").alias("value"),
        )
        for name, section in sections.items()
    ]
    return reduce(DataFrame.union, summaries)


def _all_not_null(columns: Sequence[str]) -> str:
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)


# SQL predicate selecting the eligible films for each feed.
FEEDS = {
    "revenue_vs_budget_points": _all_not_null(charts.FINANCIAL_CHART_COLUMNS),
    "popularity_vs_rating_points": _all_not_null(charts.AUDIENCE_CHART_COLUMNS),
    "roi_by_genre_boxes": charts.HAS_GENRE_ROI,
    "yearly_trends": "true",
    "segment_means": "true",
}
_CHART_COLUMNS = (
    "id",
    "genres",
    "release_date",
    "belongs_to_collection",
    "vote_count",
    *charts.FINANCIAL_CHART_COLUMNS,
)


def export_feeds(catalog: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``<output_dir>/<feed>`` for every chart and return each feed's eligible film and output row counts.

    The catalog is scanned once to stage the chart columns and count the eligible films.
    """
    staged = stage_table(
        catalog.select(*_CHART_COLUMNS),
        **{name: count_if(expr(predicate)) for name, predicate in FEEDS.items()},
    )
    films, film_counts = staged.rows, staged.metrics
    builders = {
        "revenue_vs_budget_points": partial(
            charts.money_points, eligible=film_counts["revenue_vs_budget_points"]
        ),
        "popularity_vs_rating_points": partial(
            charts.audience_points, eligible=film_counts["popularity_vs_rating_points"]
        ),
        "roi_by_genre_boxes": charts.genre_return_boxes,
        "yearly_trends": trends.trend_by_year,
        "segment_means": trends.means_by_segment,
    }

    def export_feed(name: str) -> DataFrame:
        written = write_table(builders[name](films), f"{output_dir}/{name}")
        return written.selectExpr(
            f"'{name}' AS feed",
            f"{film_counts[name]}L AS film_count",
            "count(*) AS row_count",
        )

    feed_summaries = run_concurrently(catalog.sparkSession, export_feed, FEEDS)
    staged.discard()
    return reduce(DataFrame.union, feed_summaries)


def analytics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the report on ``film_catalog`` and return its summary."""
    sections = build_report_sections(film_catalog(spark, data_dir))
    print_report(sections)
    return summarise_report(sections)


def chart_feeds_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all five chart feeds from ``film_catalog``."""
    return export_feeds(
        film_catalog(spark, data_dir),
        resolve_output_dir(spark, output_dir, "chart-feeds"),
    )
