"""Test sampling and approximate aggregations against exact values computed in Python."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from tests.rows import film, make_df, read_rows, sorted_tuples
from titlekit.plans.analytics import charts, sketches, trends
from titlekit.schemas import FILM_CATALOG
from titlekit.sources.tables import film_catalog


@pytest.fixture(scope="module")
def films(large_tables):
    return read_rows(large_tables, "film_catalog")


def names(text):
    return set((text or "").split("|")) - {""}


def sorted_roi_values(films):
    valid_films = [
        row
        for row in films
        if row["revenue_musd"] is not None and (row["budget_musd"] or 0) > 0
    ]
    return sorted(row["revenue_musd"] / row["budget_musd"] for row in valid_films)


def assert_near_quantile(value, sorted_values, quantile, accuracy):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    tolerance = len(sorted_values) / accuracy + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance
        <= quantile * len(sorted_values)
        <= max_rank + tolerance
    )


def test_franchise_means_are_exact_and_median_is_within_tolerance(
    spark, large_tables, films
):
    segments = trends.franchise_vs_standalone(spark, large_tables).collect()
    assert len(segments) == 2
    for segment in segments:
        segment_films = [
            row
            for row in films
            if (row["belongs_to_collection"] is not None) == segment.is_franchise
        ]
        assert_near_quantile(
            segment.median_roi, sorted_roi_values(segment_films), 0.5, 10_000
        )
        expected_means = pd.DataFrame(segment_films)[
            ["revenue_musd", "budget_musd", "popularity", "vote_average"]
        ].mean()
        actual_means = [
            segment.mean_revenue,
            segment.mean_budget,
            segment.mean_popularity,
            segment.mean_rating,
        ]
        assert actual_means == pytest.approx(list(expected_means))


def test_roi_quantiles_are_within_tolerance(spark, large_tables, films):
    genre_rows = sketches.roi_quantiles_approx(spark, large_tables).collect()
    assert {row.genre for row in genre_rows} == {
        name
        for row in films
        if sorted_roi_values([row])
        for name in names(row["genres"])
    }
    for genre_row in genre_rows:
        roi_values = sorted_roi_values(
            row for row in films if genre_row.genre in names(row["genres"])
        )
        assert genre_row.movie_count == len(roi_values)
        for column, quantile in sketches.QUANTILES.items():
            assert_near_quantile(genre_row[column], roi_values, quantile, 1000)


def test_distinct_actor_counts_are_within_tolerance(spark, large_tables, films):
    casts = defaultdict(list)
    for row in films:
        for genre in names(row["genres"]) if row["release_date"] else []:
            for decade in (row["release_date"].year // 10 * 10, None):
                casts[genre, decade].append(names(row["cast_names"]))

    actual = {
        row[:2]: row[2:]
        for row in sketches.distinct_actors_approx(spark, large_tables).collect()
    }
    assert actual == {
        key: (len(group), pytest.approx(len(set().union(*group)), rel=0.05, abs=2))
        for key, group in casts.items()
    }


def test_quantiles_are_exact_for_small_input_and_skip_invalid_budgets(spark):
    rows = [
        film(film_id, genres="A|A|", budget_musd=2.0, revenue_musd=2.0 * film_id)
        for film_id in range(-1, 4)
    ]
    rows += [
        film(10, genres="A", budget_musd=0.0, revenue_musd=9.0),
        film(11, budget_musd=-1.0, revenue_musd=9.0),
    ]
    catalog_df = make_df(
        spark, FILM_CATALOG, [*rows, film(12, belongs_to_collection="")]
    )
    assert sorted_tuples(sketches.estimate_roi_quantiles(catalog_df)) == [
        ("A", 5, -1.0, 0.0, 1.0, 2.0, 3.0)
    ]
    assert sorted_tuples(
        trends.compare_franchises(catalog_df), "is_franchise", "median_roi"
    ) == [(0, 1.0), (1, None)]


def test_sketches_handle_missing_cast_and_financials(spark):
    sparse_df = make_df(
        spark,
        FILM_CATALOG,
        [film(1, genres="A|A|", release_date=pd.Timestamp(1999, 1, 1)), film(2)],
    )
    assert sorted_tuples(sketches.estimate_distinct_actors(sparse_df)) == [
        ("A", None, 1, 0),
        ("A", 1990, 1, 0),
    ]
    assert (
        sorted_tuples(sketches.estimate_roi_quantiles(sparse_df))
        == sorted_tuples(sketches.find_frequent_actors(sparse_df))
        == []
    )
    assert sorted_tuples(trends.compare_franchises(sparse_df)) == [
        (0, None, None, None, None, None)
    ]


@pytest.mark.parametrize("sample", [charts.money_points, charts.audience_points])
def test_sample_is_representative_and_independent_of_row_order(
    spark, large_tables, films, sample
):
    catalog_df = film_catalog(spark, large_tables)
    sample_pdf = sample(catalog_df).drop("marker_size").toPandas()
    population_pdf = pd.DataFrame(films)[sample_pdf.columns].dropna()
    assert sample_pdf.id.nunique() == len(sample_pdf) == min(5000, len(population_pdf))
    assert (
        set(sample(catalog_df.repartition(7)).toPandas().id)
        == set(sample_pdf.id)
        <= set(population_pdf.id)
    )
    for column in sample_pdf.columns:
        population, sampled = np.sort(population_pdf[column]), np.sort(
            sample_pdf[column]
        )
        cdfs = [
            np.searchsorted(values, population, "right") / len(values)
            for values in (population, sampled)
        ]
        assert np.abs(cdfs[0] - cdfs[1]).max() <= 0.04


def test_sample_of_small_catalog_includes_all_complete_rows(spark):
    rows = [
        film(1, popularity=0.0, vote_average=5.0, vote_count=15),
        film(2, popularity=1.0, vote_count=3),
    ]
    assert sorted_tuples(
        charts.audience_points(make_df(spark, FILM_CATALOG, rows))
    ) == [(1, 0.0, 5.0, 15, 1.5)]
