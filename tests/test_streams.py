"""Tests that streaming jobs match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_matches_sql
from tests.rows import (
    append_table_file,
    timestamp_at,
    document,
    make_payload,
    make_raw_record,
    make_response,
    request,
    read_rows,
    sorted_tuples,
)
from titlekit.sources.tables import read_catalog
from titlekit.streaming import fetches, fetches_sql, films, films_sql

SQL = {
    films.LiveCatalog: films_sql.CURRENT_CATALOG,
    films.LiveFranchises: films_sql.CURRENT_FRANCHISE_TOTALS,
    films.LiveMostPopular: films_sql.CURRENT_MOST_POPULAR,
    fetches.FetchQueue: fetches_sql.FETCH_QUEUE,
    fetches.FetchHealth: fetches_sql.HEALTH_WINDOWS,
    fetches.RequestLatency: fetches_sql.REQUEST_LATENCIES,
    fetches.ThrottleEpisodes: fetches_sql.THROTTLE_EPISODES,
}


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that appends a file to each given table, restarts the job and returns its result."""

    def run(job, options=None, **tables):
        for table, rows in tables.items():
            append_table_file(tmp_path, table, rows)
        return job(spark, f"{tmp_path}/out", **(options or {})).catch_up(str(tmp_path))

    return run


@pytest.mark.parametrize("job", SQL)
def test_stream_matches_batch_despite_reordering_duplicates_and_crash(
    spark, small_tables, tmp_path, job
):
    for table in job.inputs:
        rows = read_rows(small_tables, table)
        random.Random(table).shuffle(rows)
        for part in range(3):
            append_table_file(tmp_path, table, rows[part::3] + rows[:20])

    class CrashingJob(job):
        """Job that fails after writing its second micro-batch, before Spark commits it to the checkpoint."""

        def store(self, batch_df, step):
            super().store(batch_df, step)
            if step == 1:
                raise RuntimeError("lost the machine")

    with pytest.raises(StreamingQueryException, match="lost the machine"):
        CrashingJob(spark, f"{tmp_path}/out").catch_up(str(tmp_path), files_per_batch=1)
    result_df = job(spark, f"{tmp_path}/out").catch_up(str(tmp_path), files_per_batch=1)
    assert_matches_sql(result_df, SQL[job], small_tables)
    if job is films.LiveCatalog:
        assert_matches_sql(
            read_catalog(spark, f"{tmp_path}/out"), SQL[job], small_tables
        )


def test_running_stream_ingests_new_files_and_compacts_table(spark, tmp_path):
    append_table_file(tmp_path, "api_responses", [make_response(0, 0, 200)])
    job = fetches.FetchHealth(spark, f"{tmp_path}/out")
    query = job.start(str(tmp_path), files_per_batch=1, poll_every="100 milliseconds")
    try:
        for request_id in range(1, 9):
            append_table_file(
                tmp_path,
                "api_responses",
                [make_response(0, 0, 200), make_response(request_id, 0, 429)],
            )
        query.processAllAvailable()
        assert sorted_tuples(
            job.result(), "window_start", "calls", "ok_count", "throttled_count"
        ) == [(timestamp_at(), 9, 1, 8)]
    finally:
        query.stop()


def test_stale_document_does_not_restore_deleted_film(spark, tmp_path, arrive):
    invalid_payload = make_payload(9, document(title=None))
    assert sorted_tuples(
        arrive(
            films.LiveCatalog,
            film_payloads=[make_payload(2, document()), invalid_payload],
        ),
        "id",
    ) == [(1,)]
    assert arrive(
        films.LiveCatalog, film_payloads=[make_payload(3, document(status="Canceled"))]
    ).isEmpty()
    assert arrive(
        films.LiveCatalog, film_payloads=[make_payload(1, document()), invalid_payload]
    ).isEmpty()
    assert read_catalog(spark, f"{tmp_path}/out/films").isEmpty()
    quarantine_df = films.LiveCatalog(spark, f"{tmp_path}/out").quarantine.read()
    assert sorted_tuples(quarantine_df, "payload_id", "faults.path") == [(9, ["title"])]


def test_totals_update_when_film_changes_franchise(arrive):
    def get_totals_after(*rows):
        return sorted_tuples(
            arrive(films.LiveFranchises, raw_films=rows),
            "belongs_to_collection",
            "total_revenue",
        )

    old = {"belongs_to_collection": {"name": "Old"}}
    new = {"belongs_to_collection": {"name": "New"}}
    assert get_totals_after(
        make_raw_record(1, 1, **old), make_raw_record(2, 2, **old, revenue=0)
    ) == [("Old", 2.0)]
    assert get_totals_after(make_raw_record(4, 1, **new)) == [
        ("New", 2.0),
        ("Old", None),
    ]
    assert get_totals_after(
        make_raw_record(3, 1, **old), make_raw_record(5, 2, **old, status="Canceled")
    ) == [("New", 2.0)]
    assert get_totals_after(make_raw_record(6, 1, **old)) == [("Old", 2.0)]


def test_top_n_refills_from_outside_reserve_when_top_films_drop_out(arrive):
    def get_top_films_after(*rows):
        return sorted_tuples(
            arrive(films.LiveMostPopular, {"size": 2, "reserve": 1}, raw_films=rows),
            "rank",
            "id",
        )

    assert get_top_films_after(
        *[make_raw_record(i, i, popularity=i) for i in range(1, 7)]
    ) == [(1, 6), (2, 5)]
    assert get_top_films_after(make_raw_record(7, 6, popularity=0.5)) == [
        (1, 5),
        (2, 4),
    ]
    assert get_top_films_after(
        make_raw_record(8, 5, popularity=9.0, status="Canceled"),
        make_raw_record(0, 1, popularity=9.0),
    ) == [(1, 4), (2, 3)]


def test_late_call_merges_two_episodes_without_rewriting_others(
    spark, tmp_path, arrive
):
    def get_episodes_after(*calls):
        rows = [
            make_response(
                request_id, attempt, 429, received_at=timestamp_at(seconds=seconds)
            )
            for request_id, attempt, seconds in calls
        ]
        return sorted_tuples(
            arrive(fetches.ThrottleEpisodes, api_responses=rows).drop("endpoint")
        )

    unaffected_episode = (
        timestamp_at(seconds=180.000001),
        timestamp_at(seconds=180.000001),
        1,
        1,
    )
    assert len(get_episodes_after((1, 0, 0), (1, 1, 120), (3, 0, 180.000001))) == 3
    assert get_episodes_after((2, 0, 60), (1, 0, 0)) == [
        (timestamp_at(), timestamp_at(seconds=120), 3, 2),
        unaffected_episode,
    ]
    assert get_episodes_after((4, 0, -60)) == [
        (timestamp_at(seconds=-60), timestamp_at(seconds=120), 4, 3),
        unaffected_episode,
    ]
    written_df = spark.read.parquet(f"{tmp_path}/out/episodes/*").filter("step = 1")
    assert sorted_tuples(written_df, "started_at", "deleted") == [
        (timestamp_at(), False),
        (timestamp_at(seconds=120), True),
    ]


def test_latency_is_independent_of_arrival_order_and_session_time_zone(
    arrive, configure
):
    configure("spark.sql.session.timeZone", "America/New_York")
    sent_at = datetime(2025, 3, 9, 1, 59, 50)
    delays = [(1, -0.001), (1, 15), (2, 15.000001), (3, 0.0019), (3, 12)]
    responses = [
        make_response(
            request_id, attempt, 200, received_at=sent_at + timedelta(seconds=delay)
        )
        for attempt, (request_id, delay) in enumerate(delays)
    ]
    assert arrive(
        fetches.RequestLatency, film_requests=[], api_responses=responses
    ).isEmpty()
    latencies_df = arrive(
        fetches.RequestLatency,
        film_requests=[request(n, requested_at=sent_at) for n in (1, 2, 3)],
    )
    assert sorted_tuples(latencies_df, "request_id", "latency_ms") == [
        (1, 15_000),
        (2, None),
        (3, 1),
    ]
