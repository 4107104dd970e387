"""Properties of the physical plans that decide whether a job scales."""

import re

import pytest

from titlekit.plans.analytics import (
    careers,
    charts,
    league_tables,
    rankings,
    reports,
    search,
    sketches,
    trends,
)
from titlekit.plans.catalog import curate, history, records
from titlekit.plans.ingest import fetch, load, payloads
from titlekit.plans.network import collaborations
from titlekit.sources.tables import film_catalog


@pytest.fixture
def plan_of(spark, tiny_tables, capsys):
    def explain(job, mode="formatted"):
        job(spark, tiny_tables).explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        rankings.rank_within_language,
        careers.franchise_sequel_trend,
        history.film_version_history,
        fetch.request_rate_peaks,
        search.saved_search_results,
        collaborations.costar_pairs,
        load.load_report,
    ],
)
def test_no_single_task_no_cross_join_and_no_python(plan_of, job):
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoopJoin|Python|InArrow|InPandas",
        plan_of(job),
    )


def test_a_global_rank_gathers_nothing_but_one_summary_row_per_band(plan_of):
    plan = plan_of(rankings.rank_global, "simple")
    summaries = re.findall(
        r"Exchange SinglePartition.*\n.*HashAggregate\(keys=\[_band#\d+\]", plan
    )
    assert len(summaries) == plan.count("SinglePartition")
    assert not re.search("CartesianProduct|NestedLoopJoin|Python", plan)


def test_only_the_needed_columns_are_read(plan_of):
    assert "ReadSchema: struct<release_date:date,revenue_musd:double>" in plan_of(
        trends.yearly_trends
    )


def test_only_the_needed_nested_fields_are_read(plan_of):
    credits = "credits:struct<cast:array<struct<name:string>>,crew:array<struct<name:string,job:string>>>"
    assert credits in plan_of(records.extract_credits)


def test_search_conditions_reach_the_scan(plan_of):
    (pushed,) = re.findall("PushedFilters: .*", plan_of(search.search_director_actor))
    assert "EqualTo(director," in pushed and "StringContains(cast_names," in pushed


def test_a_top_list_keeps_a_heap_and_sorts_nothing(plan_of):
    plan = plan_of(
        lambda *folder: rankings.get_standard_rankings()["highest_roi"].apply(
            film_catalog(*folder)
        )
    )
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan
    assert "GreaterThanOrEqual(budget_musd,10.0)" in plan


@pytest.mark.parametrize(
    "job", [curate.dedup_latest, league_tables.top_actors, league_tables.top_companies]
)
def test_rows_are_combined_before_the_only_shuffle(plan_of, job):
    plan = plan_of(job)
    assert plan.count("hashpartitioning") == 1 and "partial_" in plan


def test_top_rows_per_group_are_cut_before_the_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit\n.*\n.*Partial", plan_of(history.popularity_movers)
    )


@pytest.mark.parametrize(
    "job", [payloads.parse_payloads, payloads.undeclared_keys, load.load_report]
)
def test_each_body_is_parsed_once(plan_of, job):
    assert plan_of(job).count("parseJson") == 1


@pytest.mark.parametrize(
    ("job", "passes"),
    [
        (rankings.rank_global, 3),
        (rankings.rank_within_language, 3),
        (charts.metric_correlations, 3),
        (charts.roi_by_genre_boxes, 2),
        (reports.chart_feeds_export, 1),
    ],
)
def test_the_catalogue_is_read_only_a_few_times(
    spark, small_tables, monkeypatch, job, passes
):
    catalog = film_catalog(spark, small_tables)
    rows_read = spark.sparkContext.accumulator(0)

    def counting(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(
        f"{job.__module__}.film_catalog",
        lambda *_: catalog.mapInArrow(counting, catalog.schema),
    )
    job(spark, small_tables).collect()
    assert 0 < rows_read.value <= passes * catalog.count()


def test_actors_are_sketched_per_genre_by_every_task_of_the_scan(plan_of):
    plan = plan_of(sketches.distinct_actors_approx, "simple")
    assert "Coalesce" not in plan and re.search(
        r"keys=\[genre#\d+, share#\d+L\], functions=\[partial_", plan
    )
