"""Tests for the HTTP client using stub connections. The URL and access key are dummy values."""

import sys
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql.pandas.types import to_arrow_schema

from tests.rows import document, sorted_tuples
from titlekit.plans.ingest.load import load
from titlekit.schemas import API_RESPONSES
from titlekit.sources.client import Client, open_connection
from titlekit.sources.service import LiveService, create_film_ids_df, build_requests

URL = "https://films.invalid/v3/movie/"
KEY = "made up&key"


class ScriptedConnection:
    """Stub connection that responds with the next scripted ``(status, body, header)`` or raises the next exception."""

    def __init__(self, *script):
        self.script = iter(script)
        self.targets = []
        self.closings = 0

    def request(self, method, target, headers):
        self.targets.append(target)

    def getresponse(self):
        outcome = next(self.script)
        if isinstance(outcome, Exception):
            raise outcome
        status, body, header = outcome
        return SimpleNamespace(
            status=status, read=body.encode, getheader=lambda name: header
        )

    def close(self):
        self.closings += 1


def run_fetch(connection, film_ids=(5,), calls_per_second=float("inf")):
    """Fetch ``film_ids`` and return the client's logged responses and its sleep durations in seconds."""
    sleeps = []
    client = Client(
        URL,
        KEY,
        calls_per_second=calls_per_second,
        connect=lambda *_: connection,
        sleep=sleeps.append,
    )
    request_batch = pa.record_batch(
        {"request_id": range(len(film_ids)), "film_id": film_ids}
    )
    response_batches = client.call_for(
        iter([request_batch]), to_arrow_schema(API_RESPONSES)
    )
    return [row for batch in response_batches for row in batch.to_pylist()], sleeps


def test_access_key_is_required_and_hidden_from_repr():
    with pytest.raises(ValueError, match="access key"):
        Client(URL, "")
    assert KEY not in repr(Client(URL, KEY))


def test_connections_time_out_after_fifteen_seconds():
    connection = open_connection(URL, Client(URL, KEY).timeout_seconds)
    assert (connection.host, connection.port, connection.timeout) == (
        "films.invalid",
        443,
        15,
    )


def test_makes_five_attempts_with_exponential_backoff():
    responses, sleeps = run_fetch(ScriptedConnection(*[(404, "{}", None)] * 5))
    assert [row["attempt"] for row in responses] == [0, 1, 2, 3, 4]
    assert sleeps == [1, 2, 4, 8, 16]


def test_retries_on_rate_limits_timeouts_and_invalid_json():
    script = [
        (429, "", " 7 "),
        (429, "", "-3"),
        TimeoutError(),
        (200, '{"a": NaN}', None),
        (200, document(), None),
    ]
    responses, sleeps = run_fetch(ScriptedConnection(*script))
    assert [row["http_status"] for row in responses] == [429, 429, None, 200, 200]
    assert sleeps == [7, 2, 4, 8]


def test_credits_are_requested_only_when_missing_from_the_film_response():
    bodies = [document(credits=None), '{"cast": []}', "{}", document()]
    connection = ScriptedConnection(*[(200, body, None) for body in bodies])
    run_fetch(connection, [5, 6, 7])
    assert connection.targets == [
        "/v3/movie/5?api_key=made+up%26key&append_to_response=credits",
        "/v3/movie/5/credits?api_key=made+up%26key",
        "/v3/movie/6?api_key=made+up%26key&append_to_response=credits",
        "/v3/movie/7?api_key=made+up%26key&append_to_response=credits",
    ]
    assert connection.closings == 1


def test_rate_limit_is_split_across_connections():
    _, sleeps = run_fetch(
        ScriptedConnection((200, document(), None)), calls_per_second=0.1
    )
    assert sleeps == [pytest.approx(40, abs=1)]


def test_executors_call_the_service_once_per_request(spark, tmp_path):
    call_count = spark.sparkContext.accumulator(0)
    body = document(3)

    class CountingConnection(ScriptedConnection):
        def request(self, method, target, headers):
            call_count.add(1)

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    client = Client(
        URL,
        KEY,
        connections=2,
        connect=lambda *_: CountingConnection(*[(200, body, None)] * 5),
    )
    records = load(
        build_requests(create_film_ids_df(spark, [1, 2, 3, 3, 3]), "test"),
        LiveService(client),
        str(tmp_path),
    )
    assert sorted_tuples(records, "id") == [(3,)] * 5
    assert call_count.value == 5


def test_redirects_are_followed_within_one_attempt_but_not_to_plain_http():
    redirect_chain = [
        (301, "", "../films/5?a=b"),
        (307, "", "https://mirror.invalid/5"),
        (200, document(), None),
    ]
    connection = ScriptedConnection(
        *redirect_chain, *[(302, "", "http://films.invalid/6")] * 5
    )
    responses, _ = run_fetch(connection, [5, 6])
    assert connection.targets[1:3] == ["/v3/films/5?a=b", "/5"]
    assert [row["http_status"] for row in responses] == [200] + [302] * 5
