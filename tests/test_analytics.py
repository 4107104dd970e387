"""Edge case tests for rankings, searches, aggregate tables and chart feeds."""

import math
from datetime import date

from tests.rows import create_data_dir, film, make_df, sorted_tuples
from titlekit.plans.analytics import (
    careers,
    charts,
    league_tables,
    rankings,
    reports,
    search,
    trends,
)
from titlekit.schemas import FILM_CATALOG, SAVED_SEARCHES


def catalog(spark, columns, *rows):
    """Build a catalogue DataFrame from rows of values for the space-separated ``columns``. Film ids start at 1."""
    films = [
        film(film_id, **dict(zip(columns.split(), row)))
        for film_id, row in enumerate(rows, 1)
    ]
    return make_df(spark, FILM_CATALOG, films)


def test_roi_requires_a_positive_budget(spark):
    films = catalog(
        spark,
        "budget_musd revenue_musd",
        (2.0, -1.0),
        (0.0, 1.0),
        (-2.0, 1.0),
        (2.0, None),
    )
    assert sorted_tuples(rankings.with_kpis(films), "id", "profit", "roi") == [
        (1, -3.0, -0.5),
        (2, 1.0, None),
        (3, 3.0, None),
        (4, None, None),
    ]


def test_nulls_rank_first_ascending_and_last_descending(spark):
    films = catalog(
        spark,
        "budget_musd revenue_musd",
        (5.0, 10.0),
        (10.0, 20.0),
        (5.0, None),
        (5.0, 5.0),
        (4.9, 99.0),
    )
    standard_rankings = rankings.get_standard_rankings(budget_floor=5)
    selected_rankings = {
        "high": standard_rankings["highest_roi"],
        "low": standard_rankings["lowest_roi"],
        "low known": standard_rankings["lowest_roi"].known_only(),
    }
    assert sorted_tuples(
        rankings.build_ranked_lists(films, selected_rankings, size=3),
        "list_name",
        "rank",
        "id",
        "value",
    ) == [
        ("high", 1, 1, 2.0),
        ("high", 1, 2, 2.0),
        ("high", 2, 4, 1.0),
        ("low", 1, 3, None),
        ("low", 2, 4, 1.0),
        ("low", 3, 1, 2.0),
        ("low known", 1, 4, 1.0),
        ("low known", 2, 1, 2.0),
        ("low known", 2, 2, 2.0),
    ]


def test_weighted_rating_ranks_many_votes_above_one_perfect_vote(spark):
    films = catalog(
        spark,
        "vote_count vote_average",
        (1, 10.0),
        (1000, 8.0),
        (50, 3.0),
        (0, 10.0),
        (9, None),
    )
    assert sorted_tuples(rankings.rank_by_weighted_rating(films), "rank", "id") == [
        (1, 2),
        (2, 1),
        (3, 3),
    ]


def test_profit_ranking_keeps_all_ties(spark):
    rows = [
        ("A|A|", date(1999, 1, 1), 1.0, revenue)
        for revenue in (9.0, 5.0, 5.0, 5.0, 4.0)
    ]
    films = catalog(spark, "genres release_date budget_musd revenue_musd", *rows)
    result = rankings.most_profitable_by_genre_decade(films, ranks=2)
    assert sorted_tuples(result, "decade", "id", "rank") == [
        (1990, 1, 1),
        (1990, 2, 2),
        (1990, 3, 2),
        (1990, 4, 2),
    ]


def test_search_requires_exact_name_matches(spark):
    rows = [
        ("Drama|Action", "Bo|Al"),
        ("Live Action", "Al"),
        ("action", "Al"),
        ("Action", "Al Jr."),
        (None, "Al"),
    ]
    result = search.find_films(
        catalog(spark, "genres cast_names", *rows), genres=["Action"], actors=["Al"]
    )
    assert sorted_tuples(result, "id") == [(1,)]


def test_saved_searches_handle_null_empty_and_duplicate_criteria(spark):
    films = catalog(
        spark,
        "genres cast_names director",
        ("A|B|A", "Al|Al|", "Di"),
        (None, "", ""),
        ("B|", "A", "Al"),
    )
    cases = [
        ((None, None, None), [1, 2, 3]),
        (([None], None, None), [1, 2, 3]),
        ((["B", "A", "B", None], None, None), [1]),
        (([""], None, None), []),
        (([], "", None), []),
        (([], None, ""), [2]),
        ((["B"], "Al", None), [1]),
        ((["A"], "Al", "Di"), [1]),
        (([], "A", "Di"), []),
    ]
    saved_searches = make_df(
        spark,
        SAVED_SEARCHES,
        [(search_id, *criteria) for search_id, (criteria, _) in enumerate(cases)],
    )
    expected = [
        (search_id, film_id)
        for search_id, (_, matches) in enumerate(cases)
        for film_id in matches
    ]
    assert (
        sorted_tuples(search.match_searches(films, saved_searches), "search_id", "id")
        == expected
    )


def test_totals_of_all_null_values_are_null_and_sort_last(spark):
    films = catalog(
        spark,
        "director revenue_musd",
        ("A", None),
        ("", -1.0),
        ("B|C", 2.0),
        ("B|C", None),
        (None, 9.0),
    )
    totals = league_tables.sort_by_total_revenue(league_tables.director_totals(films))
    assert totals.collect() == [
        ("B|C", 2, 2.0, None),
        ("", 1, -1.0, None),
        ("A", 1, None, None),
    ]


def test_lead_actor_is_the_first_non_empty_cast_name(spark):
    actors = league_tables.compute_actor_totals(
        catalog(spark, "cast_names", ("|Al|Bo|Al",), ("Bo|Al",), ("",))
    )
    assert sorted_tuples(actors, "actor", "movie_count", "lead_count") == [
        ("Al", 2, 1),
        ("Bo", 2, 1),
    ]


def test_pooled_roi_uses_only_films_with_budget_and_revenue(spark):
    rows = [("X", 2.0, 8.0), ("X|X", None, 8.0), ("X|Y", 6.0, None)]
    films = catalog(spark, "production_companies budget_musd revenue_musd", *rows)
    assert sorted_tuples(league_tables.compute_company_totals(films)) == [
        ("X", 3, 16.0, 4.0, 1),
        ("Y", 1, None, None, None),
    ]


def test_country_shares_sum_to_total_revenue(spark):
    us = {"iso_3166_1": "US"}
    fr = {"iso_3166_1": "FR"}
    films = catalog(
        spark,
        "production_countries revenue_musd",
        ([us, None, fr, us], 6.0),
        ([{}], 1.0),
        (None, 2.0),
    )
    assert sorted_tuples(league_tables.compute_country_totals(films)) == [
        (None, 2, 0, 3.0),
        ("FR", 1, 1, 3.0),
        ("US", 1, 1, 3.0),
    ]


def test_genre_trends_use_calendar_year_windows(spark):
    rows = [("A", 2000, 2.0), ("A", 2001, 6.0), ("", 2001, 1.0), ("A", 2005, 4.0)]
    films = catalog(
        spark,
        "genres release_date revenue_musd",
        *[(genre, date(year, 1, 1), revenue) for genre, year, revenue in rows],
    )
    assert sorted_tuples(
        trends.compute_genre_trends(films),
        "year",
        "release_share",
        "revenue_growth",
        "mean_revenue_5y",
    ) == [
        (2000, 1.0, None, 2.0),
        (2001, 0.5, 3.0, 4.0),
        (2005, 1.0, None, 5.0),
    ]


def test_cube_distinguishes_null_from_rolled_up_dimensions(spark):
    cube = trends.build_dashboard_cube(
        catalog(spark, "director", ("A",), ("A",), (None,))
    )
    assert sorted_tuples(
        cube, "rolled_up", "decade", "movie_count", "director_count"
    ) == [(n, None, 3, 1) for n in range(8)]


def test_director_track_record_excludes_same_day_releases(spark):
    rows = [
        ("D", date(2000, 1, day), revenue)
        for day, revenue in [(1, 2.0), (1, None), (2, 8.0)]
    ]
    track_records = careers.compute_director_track_records(
        catalog(spark, "director release_date revenue_musd", *rows)
    )
    assert sorted_tuples(track_records, "id", "prior_count", "prior_mean_revenue") == [
        (1, 0, None),
        (2, 0, None),
        (3, 2, 2.0),
    ]


def test_sequel_is_compared_with_the_previous_film(spark):
    rows = [
        ("Saga", date(2000, 1, day), revenue)
        for day, revenue in [(1, None), (1, 2.0), (4, 3.0)]
    ]
    sequels = careers.compute_sequel_stats(
        catalog(spark, "belongs_to_collection release_date revenue_musd", *rows)
    )
    assert sorted_tuples(sequels.drop("id", "belongs_to_collection")) == [
        (1, None, None, None),
        (2, 0, None, 2.0),
        (3, 3, 1.5, 5.0),
    ]


def test_log2_bins_are_exact_at_powers_of_two(spark):
    expected_bins = {
        0.3: -2,
        math.nextafter(8.0, 0): 2,
        8.0: 3,
        2.0**29: 29,
        2.0**-29: -29,
    }
    grid = charts.bin_budget_and_revenue(
        catalog(
            spark,
            "budget_musd revenue_musd",
            *[(budget, 1.0) for budget in expected_bins],
        )
    )
    assert sorted_tuples(grid, "budget_bin", "movie_count") == [
        (budget_bin, 1) for budget_bin in sorted(expected_bins.values())
    ]


def test_export_overwrites_previous_output_and_writes_empty_feeds(spark, tmp_path):
    complete_row = ("A|", 1.0, 2.0, 3.0, 4.0, 5)
    films = catalog(
        spark,
        "genres budget_musd revenue_musd popularity vote_average vote_count",
        complete_row,
    )
    assert ("roi_by_genre_boxes", 1, 2) in sorted_tuples(
        reports.export_feeds(films, f"{tmp_path}/feeds")
    )

    summary = reports.chart_feeds_export(
        spark, create_data_dir(tmp_path, film_catalog=[]), f"{tmp_path}/feeds"
    )
    assert sorted_tuples(summary) == [(feed, 0, 0) for feed in sorted(reports.FEEDS)]
    assert all(
        spark.read.parquet(f"{tmp_path}/feeds/{feed}").isEmpty()
        for feed in reports.FEEDS
    )
