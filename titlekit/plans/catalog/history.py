"""Track changes to films across fetches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lag, struct

from titlekit.operators.latest import latest_per_key
from titlekit.operators.ranking import top_n_per_group
from titlekit.operators.split_window import Lead, GroupSize, Lag, RowNumber, SplitWindow
from titlekit.plans.catalog.curate import FETCH_ORDER
from titlekit.settings import TOP_N
from titlekit.sources.scratch import stage_table
from titlekit.sources.tables import read_raw_films

TRACKED_COLUMNS = ("title", "status", "budget", "revenue")


def versions(
    records: DataFrame, tracked_columns: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of a film's consecutive fetches with the same tracked values.

    A version is valid from its first fetch to the next version's first fetch. To handle skew, the fetches of a
    frequently fetched film are split by time range and processed in parallel.
    """
    fetches = records.filter("id IS NOT NULL").select(
        "id", *FETCH_ORDER, struct(*tracked_columns).alias("state")
    )
    window = SplitWindow(fetches, FETCH_ORDER, ["id"])
    numbered = window.add(
        fetches.distinct(),
        fetch_no=RowNumber(),
        fetches=GroupSize(),
        before=Lag("state"),
    )
    version_starts = stage_table(
        numbered.filter("state IS DISTINCT FROM before").drop("before")
    )
    version_ranges = window.add(
        version_starts.rows,
        version_no=RowNumber(),
        valid_to=Lead("fetched_at"),
        next_start=Lead("fetch_no"),
    )
    return version_ranges.selectExpr(
        "id",
        "int(version_no) AS version_no",
        "state.*",
        "fetched_at AS valid_from",
        "valid_to",
        "coalesce(next_start, fetches + 1) - fetch_no AS fetch_count",
    )


def top_daily_popularity_gains(records: DataFrame, size: int = TOP_N) -> DataFrame:
    """Return each day's top films by popularity gain since their previous observation date."""
    observations = records.filter(
        "id IS NOT NULL AND popularity IS NOT NULL"
    ).selectExpr(
        "id",
        "date(fetched_at) AS fetch_date",
        "double(popularity) AS popularity",
        *FETCH_ORDER,
    )
    # Deduplicate to one row per film and day so window partitions stay small however often a film is fetched.
    daily = latest_per_key(observations, ["id", "fetch_date"], FETCH_ORDER)
    window = Window.partitionBy("id").orderBy("fetch_date")
    gains = daily.withColumns(
        {
            "previous_date": lag("fetch_date").over(window),
            "gain": col("popularity") - lag("popularity").over(window),
        }
    )
    top_gains = top_n_per_group(
        gains.filter("gain > 0"), ["fetch_date"], [desc("gain"), "id"], size
    )
    return top_gains.select(
        "fetch_date", "position", "id", "popularity", "previous_date", "gain"
    )


def film_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title, status, budget and revenue history of each film in ``raw_films``, with validity periods."""
    return versions(read_raw_films(spark, data_dir))


def popularity_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest popularity gains per day in ``raw_films``."""
    return top_daily_popularity_gains(read_raw_films(spark, data_dir))
