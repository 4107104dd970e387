"""Film profit, ROI and rankings."""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    dense_rank,
    desc,
    explode,
    expr,
    lit,
    row_number,
    stack,
    when,
)

from titlekit.functions import metrics
from titlekit.functions.names import distinct_names
from titlekit.operators.ranking import top_n_per_large_group, get_top_n, with_dense_rank
from titlekit.operators.skew import lookup_join
from titlekit.operators.split_window import VALUE, DenseRank, SplitWindow
from titlekit.settings import MIN_BUDGET_MUSD, TOP_N, MIN_VOTE_COUNT
from titlekit.sources.scratch import stage_table
from titlekit.sources.tables import film_catalog


class Ranking(NamedTuple):
    """A top-N or bottom-N ranking, defined by a measure, a sort direction and a SQL eligibility predicate."""

    measure: str
    descending: bool = True
    eligible: str = "true"

    def known_only(self) -> Ranking:
        """Return a copy that excludes null measures, which would otherwise sort first in an ascending ranking."""
        return self._replace(
            eligible=f"({self.eligible}) AND {self.measure} IS NOT NULL"
        )

    def score(self) -> Column:
        """Return a descending sort key, which is +/-infinity for a null measure and null for an ineligible film."""
        signed_measure, null_score = (
            (self.measure, "-infinity")
            if self.descending
            else (f"-{self.measure}", "infinity")
        )
        return expr(
            f"if({self.eligible}, coalesce(double({signed_measure}), double('{null_score}')), NULL)"
        )

    def apply(self, catalog: DataFrame, size: int = TOP_N) -> DataFrame:
        """Return the first ``size`` films in this ranking, with id, title, genres, measure and dense rank."""
        eligible_films = (
            with_kpis(catalog)
            .filter(self.eligible)
            .select("id", "title", "genres", self.measure)
        )
        return get_top_n(
            eligible_films, self.measure, size=size, descending=self.descending
        )


def get_standard_rankings(
    budget_floor: float = MIN_BUDGET_MUSD, vote_floor: int = MIN_VOTE_COUNT
) -> dict[str, Ranking]:
    """Return the ten standard rankings by name. Budget and vote thresholds exclude noisy ROIs and ratings."""
    budget_filter = f"budget_musd >= double({budget_floor})"
    vote_filter = f"vote_count >= {vote_floor}"
    return {
        "highest_revenue": Ranking("revenue_musd"),
        "highest_budget": Ranking("budget_musd"),
        "highest_profit": Ranking("profit"),
        "lowest_profit": Ranking("profit", descending=False),
        "highest_roi": Ranking("roi", eligible=budget_filter),
        "lowest_roi": Ranking("roi", descending=False, eligible=budget_filter),
        "most_voted": Ranking("vote_count"),
        "highest_rated": Ranking("vote_average", eligible=vote_filter),
        "lowest_rated": Ranking("vote_average", descending=False, eligible=vote_filter),
        "most_popular": Ranking("popularity"),
    }


def with_kpis(catalog: DataFrame) -> DataFrame:
    """Add the ``profit`` and ``roi`` columns."""
    return catalog.withColumns({"profit": metrics.profit(), "roi": metrics.roi()})


def build_ranked_lists(
    catalog: DataFrame, rankings: Mapping[str, Ranking], size: int = TOP_N
) -> DataFrame:
    """Compute several rankings as one DataFrame, each identified by ``list_name`` with its measure in ``value``.

    All rankings are scored in one pass, so adding a ranking does not add a scan.
    """
    stack_args = [
        arg
        for i, ranking in enumerate(rankings.values())
        for arg in (lit(i), ranking.score())
    ]
    scores = stack(lit(len(rankings)), *stack_args).alias("list", "score")
    eligible_films = (
        with_kpis(catalog)
        .select("id", "title", "genres", scores)
        .filter("score IS NOT NULL")
    )

    list_index, score = col("list"), col("score")
    sign = lit([1 if ranking.descending else -1 for ranking in rankings.values()])[
        list_index
    ]
    return top_n_per_large_group(eligible_films, "list", "score", size).select(
        lit(list(rankings))[list_index].alias("list_name"),
        "id",
        "title",
        "genres",
        when(F.abs(score) < math.inf, sign * score).alias("value"),
        dense_rank()
        .over(Window.partitionBy(list_index).orderBy(score.desc()))
        .alias("rank"),
    )


def rank_by_weighted_rating(
    catalog: DataFrame, prior_votes: int = MIN_VOTE_COUNT, size: int = TOP_N
) -> DataFrame:
    """Return the top films by Bayesian average, using a prior of ``prior_votes`` votes at the global mean rating."""
    rated_films = catalog.filter("vote_average IS NOT NULL AND vote_count > 0")
    mean_rating = rated_films.select(avg("vote_average")).scalar()
    votes = col("vote_count").cast("double")
    weighted_rating = (votes * col("vote_average") + prior_votes * mean_rating) / (
        votes + prior_votes
    )
    scored = rated_films.select(
        "id",
        "title",
        "vote_count",
        "vote_average",
        weighted_rating.alias("weighted_rating"),
    )
    return get_top_n(scored, "weighted_rating", size=size)


def most_profitable_by_genre_decade(
    catalog: DataFrame, ranks: int = TOP_N
) -> DataFrame:
    """Return all films whose dense rank by profit is at most ``ranks`` within their genre and decade.

    Distinct profits are ranked and joined back to the films, so tied rows stay distributed across partitions.
    """
    film_profits = catalog.dropna(
        subset=["release_date", "budget_musd", "revenue_musd"]
    ).select(
        explode(distinct_names("genres")).alias("genre"),
        metrics.decade().alias("decade"),
        "id",
        "title",
        metrics.profit().alias("profit"),
    )
    join_keys = ["genre", "decade", "profit"]
    rank = row_number().over(
        Window.partitionBy("genre", "decade").orderBy(desc("profit"))
    )
    top_profits = stage_table(
        film_profits.select(*join_keys)
        .distinct()
        .withColumn("rank", rank)
        .filter(f"rank <= {ranks}")
    )
    return lookup_join(film_profits, top_profits, join_keys, "id").select(
        *film_profits.columns, "rank"
    )


def film_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profit and ROI of every film."""
    return with_kpis(
        film_catalog(spark, data_dir).select(
            "id", "title", "budget_musd", "revenue_musd"
        )
    )


def best_worst_films(
    spark: SparkSession,
    data_dir: str,
    budget_floor: float = MIN_BUDGET_MUSD,
    vote_floor: int = MIN_VOTE_COUNT,
) -> DataFrame:
    """Compute all ten standard rankings. Null measures sort first in the three bottom-N rankings."""
    return build_ranked_lists(
        film_catalog(spark, data_dir), get_standard_rankings(budget_floor, vote_floor)
    )


def worst_known_films(
    spark: SparkSession,
    data_dir: str,
    budget_floor: float = MIN_BUDGET_MUSD,
    vote_floor: int = MIN_VOTE_COUNT,
) -> DataFrame:
    """Compute the three bottom-N rankings, excluding films with a null measure."""
    rankings = get_standard_rankings(budget_floor, vote_floor)
    bottom_rankings = {
        name: ranking.known_only()
        for name, ranking in rankings.items()
        if not ranking.descending
    }
    return build_ranked_lists(film_catalog(spark, data_dir), bottom_rankings)


def rank_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each film's global dense ranks by revenue descending and by rating ascending."""
    films = film_catalog(spark, data_dir).select(
        "id", "title", "revenue_musd", "vote_average"
    )
    rank_specs = {
        "revenue_rank": ("revenue_musd", DenseRank(VALUE, descending=True)),
        "low_rating_rank": ("vote_average", DenseRank(VALUE)),
    }
    ranked = SplitWindow.add_per_column(films, [], "id", **rank_specs)
    return ranked.withColumns({name: col(name).cast("int") for name in rank_specs})


def rank_within_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each film's dense rank by popularity, partitioned by original language."""
    films = film_catalog(spark, data_dir).select(
        "id", "title", "original_language", "popularity"
    )
    return with_dense_rank(films, "popularity", partition_by=["original_language"])


def weighted_rating_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten films by weighted rating, adjusting for low vote counts instead of applying a threshold."""
    return rank_by_weighted_rating(film_catalog(spark, data_dir))


def top_films_by_genre_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most profitable films per genre and decade."""
    return most_profitable_by_genre_decade(film_catalog(spark, data_dir))
