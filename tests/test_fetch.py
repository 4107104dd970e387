"""Test the fetch retry policy and the loader using a synthetic API response log."""

import json
import logging
from dataclasses import dataclass, field

import pytest

from tests.rows import (
    timestamp_at,
    make_cast_entry,
    create_data_dir,
    document,
    make_df,
    make_response,
    request,
    sorted_tuples,
)
from titlekit.plans.ingest import fetch, load, resume
from titlekit.schemas import API_RESPONSES, FILM_RECORD, FILM_REQUESTS
from titlekit.sources.service import RecordedFilmService

CREDITS = json.dumps({"id": 4, "cast": [make_cast_entry(8)], "crew": []})

REQUESTS = [request(request_id) for request_id in range(1, 10)]
RESPONSES = [
    make_response(1, 0, 200, document(1)),
    make_response(1, 0, 200, document(1)),
    make_response(1, 1, 200, document(1, title="Never asked for")),
    make_response(1, 0, 200, CREDITS, endpoint="credits"),
    make_response(2, 0, 429, retry_after=" 30 "),
    make_response(2, 1, 429, retry_after="1.5"),
    make_response(2, 3, 200, "<html>"),
    make_response(2, 4, 200, document(2)),
    *[make_response(3, attempt, 404, retry_after="9") for attempt in range(5)],
    make_response(4, 0, 200, document(4, credits="none")),
    make_response(4, 0, None, endpoint="credits"),
    make_response(4, 1, 200, CREDITS, endpoint="credits"),
    make_response(5, 0, 200, document(5, without=["credits"])),
    make_response(5, 0, 200, " { } ", endpoint="credits"),
    make_response(6, 0, 200, "null"),
    make_response(7, 5, 200, document(7)),
    make_response(8, 0, 200, document(8, budget=2**63)),
    make_response(99, 0, 200, document(99)),
]


@pytest.fixture(scope="module")
def requests(spark):
    return make_df(spark, FILM_REQUESTS, REQUESTS)


@pytest.fixture(scope="module")
def replies(spark):
    return make_df(spark, API_RESPONSES, RESPONSES)


def test_resolves_outcome_and_attempt_counts_per_request(requests, replies):
    assert sorted_tuples(
        fetch.resolve_request_outcomes(requests, replies),
        "request_id",
        "outcome",
        "movie_tries",
        "credits_tries",
    ) == [
        (1, "fetched", 1, 0),
        (2, "fetched", 5, 0),
        (3, "gave_up", 5, 0),
        (4, "fetched", 1, 2),
        (5, "no_credits", 1, 1),
        (6, "empty", 1, 0),
        (7, "gave_up", 5, 0),
        (8, "fetched", 1, 0),
        (9, "gave_up", 5, 0),
    ]


def test_only_throttled_response_with_integer_retry_after_overrides_backoff(
    requests, replies
):
    failed_attempts_df = fetch.failed_tries(requests.filter("request_id <= 4"), replies)
    assert sorted_tuples(
        failed_attempts_df, "request_id", "endpoint", "attempt", "cause", "wait_seconds"
    ) == [
        (2, "movie", 0, "throttled", 30),
        (2, "movie", 1, "throttled", 2),
        (2, "movie", 2, "no_reply", 4),
        (2, "movie", 3, "bad_body", 8),
        *[(3, "movie", attempt, "http_error", 2**attempt) for attempt in range(5)],
        (4, "credits", 0, "no_reply", 1),
    ]
    assert sorted_tuples(
        fetch.summarise_backoff(failed_attempts_df).drop("run_name")
    ) == [
        ("bad_body", 1, 8, 0),
        ("http_error", 5, 31, 31),
        ("no_reply", 2, 5, 0),
        ("throttled", 2, 32, 0),
    ]


def test_one_second_sliding_window_spans_minutes_and_excludes_lower_bound(spark):
    seconds = [59.5, 59.5, 60.499999, 60.5, 120]
    calls = [
        make_response(request_id, 0, 200, received_at=timestamp_at(seconds=second))
        for request_id, second in enumerate(seconds)
    ]
    assert sorted_tuples(
        fetch.compute_peak_call_rates(make_df(spark, API_RESPONSES, calls * 2), limit=2)
    ) == [
        (timestamp_at(minutes=0), 2, 2, 0),
        (timestamp_at(minutes=1), 2, 3, 1),
        (timestamp_at(minutes=2), 1, 1, 0),
    ]


def test_loader_writes_failed_requests_with_reasons(
    spark, requests, replies, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "titlekit")
    records_df = load.load(requests, RecordedFilmService(replies), str(tmp_path))
    assert sorted_tuples(records_df, "title", "credits.cast.id") == [
        ("Film 1", [7]),
        ("Film 2", [7]),
        ("Film 4", [8]),
    ]
    assert sorted_tuples(
        spark.read.parquet(f"{tmp_path}/result=lost"),
        "request_id",
        "outcome",
        "faults.path",
    ) == [
        (3, "gave_up", None),
        (5, "no_credits", None),
        (6, "empty", None),
        (7, "gave_up", None),
        (8, "invalid", ["budget"]),
        (9, "gave_up", None),
    ]
    assert "Loaded 3 records out of 9 ids requested" in caplog.text


@pytest.mark.parametrize(
    ("film_ids", "loaded"), [([], [1, 2, 4]), ([2, 2, 3], [2]), ([3], [])]
)
def test_load_filters_by_film_ids_unless_list_is_empty(
    spark, tmp_path, film_ids, loaded
):
    data_dir = create_data_dir(
        tmp_path, film_requests=REQUESTS, api_responses=RESPONSES
    )
    records_df = load.load_raw_films(spark, data_dir, film_ids=film_ids)
    assert [film_id for (film_id,) in sorted_tuples(records_df, "id")] == loaded
    assert records_df.drop("request_id").schema == FILM_RECORD


def test_ingest_uses_latest_valid_document_and_is_idempotent(spark, tmp_path):
    bodies = [
        document(1, title="Old"),
        document(1, title="New"),
        document(1, title=None),
    ]
    bodies += [document(2), document(2, status="Canceled")]
    requests_df = make_df(
        spark,
        FILM_REQUESTS,
        [request(request_id, 50) for request_id in range(len(bodies))],
    )
    responses_df = make_df(
        spark,
        API_RESPONSES,
        [
            make_response(request_id, 0, 200, body)
            for request_id, body in enumerate(bodies)
        ],
    )
    for _ in range(2):
        assert sorted_tuples(
            load.ingest(requests_df, RecordedFilmService(responses_df), str(tmp_path)),
            "id",
            "title",
        ) == [(1, "New")]


def test_backlog_excludes_loaded_films_and_id_list_excludes_not_found(spark, tmp_path):
    data_dir = create_data_dir(
        tmp_path,
        film_requests=[*REQUESTS, request(10, 1), request(11, 3)],
        api_responses=RESPONSES,
    )
    backlog_df = load.refetch_backlog(spark, data_dir, f"{tmp_path}/out")
    assert sorted_tuples(
        backlog_df.filter("not_found"), "film_id", "request_count"
    ) == [(3, 2)]
    assert sorted_tuples(spark.read.parquet(f"{tmp_path}/out/ids")) == [
        (5,),
        (6,),
        (7,),
        (8,),
        (9,),
    ]


@dataclass(frozen=True)
class SpyService(RecordedFilmService):
    """Test spy that records each call's request IDs and raises ConnectionError after ``lifetime`` calls."""

    lifetime: int = 99
    calls: list[list[int]] = field(default_factory=list)

    def replies(self, requests):
        if len(self.calls) == self.lifetime:
            raise ConnectionError("stopped")
        self.calls.append(
            [request_id for (request_id,) in sorted_tuples(requests, "request_id")]
        )
        return super().replies(requests)


def test_resumed_fetch_sends_each_request_exactly_once(
    spark, requests, replies, tmp_path
):
    failing_service = SpyService(replies, lifetime=1)
    healthy_service = SpyService(replies)
    with pytest.raises(ConnectionError):
        resume.fetch_pending_requests(
            requests,
            failing_service,
            resume.open_ledger(spark, str(tmp_path)),
            commits=2,
        )

    ledger = resume.open_ledger(spark, str(tmp_path))
    resume.fetch_pending_requests(requests, healthy_service, ledger)
    assert resume.fetch_pending_requests(requests, healthy_service, ledger) == 0

    (initial_ids,), (resumed_ids,) = failing_service.calls, healthy_service.calls
    assert initial_ids and sorted(initial_ids + resumed_ids) == list(range(1, 10))
    assert dict(
        sorted_tuples(ledger.read(), "request_id", "session_no")
    ) == dict.fromkeys(initial_ids, 1) | dict.fromkeys(resumed_ids, 2)
    landed_payloads = dict(
        sorted_tuples(resume.get_landed_payloads(ledger), "payload_id", "body")
    )
    assert list(landed_payloads) == [1, 2, 4, 8]
    assert json.loads(landed_payloads[4]) == json.loads(
        document(4, credits=json.loads(CREDITS))
    )


def test_empty_first_session_still_increments_session_number(spark, tmp_path):
    data_dir = create_data_dir(
        tmp_path, film_requests=REQUESTS[:1], api_responses=RESPONSES
    )
    ledger_df = resume.resume_stopped_fetch(spark, data_dir, stopped_at="2000-01-01")
    assert sorted_tuples(ledger_df) == [(1, 1, "fetched", 2)]


def test_listed_id_without_request_is_counted_as_failed(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "titlekit")
    data_dir = create_data_dir(
        tmp_path, film_requests=REQUESTS, api_responses=RESPONSES
    )
    load.load_raw_films(spark, data_dir, f"{tmp_path}/out", film_ids=[1, 1, 999])
    assert sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out/result=lost"), "film_id", "outcome"
    ) == [(999, "gave_up")]
    assert "Loaded 1 records out of 2 ids requested" in caplog.text
