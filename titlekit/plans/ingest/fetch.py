"""Apply the fetch and retry policy to a log of API responses.

An endpoint is retried until it succeeds: a status below 400 with a body that is a single JSON value. A request
fetches the film document, then fetches the credits separately if the document lacks them. Its outcome is

* 'gave_up' if there is no successful response for the film,
* 'empty' if that response is not a non-empty JSON object,
* 'no_credits' if credits were needed but were not returned as a non-empty JSON object,
* 'fetched' otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from titlekit.functions import documents
from titlekit.functions.times import truncate_to_minute, truncate_to_second
from titlekit.settings import CALLS_PER_SECOND, MAX_ATTEMPTS
from titlekit.sources.client import RETRY_AFTER_PATTERN, HTTP_TOO_MANY_REQUESTS
from titlekit.sources.tables import read_table

ENDPOINTS = ("movie", "credits")
CALL_KEY = ("request_id", "endpoint", "attempt")
LEDGER_COLUMNS = ("request_id", "film_id", "outcome", "movie_tries", "credits_tries")

# The parsed response body, for use in expressions passed to ``resolve_request_outcomes``.
RESPONSE_JSON = documents.JsonValue("answer")


def resolve_request_outcomes(
    requests: DataFrame,
    responses: DataFrame,
    max_attempts: int = MAX_ATTEMPTS,
    **exprs: str,
) -> DataFrame:
    """Add ``outcome``, ``needs_credits`` and the attempt count per endpoint to each request.

    ``<endpoint>_attempt`` is the first successful attempt. Each of ``exprs`` is a SQL expression over a response's
    ``endpoint``, ``body`` and ``answer`` (the parsed body); its value for that attempt is returned as
    ``<endpoint>_<name>``. Bodies are parsed once, before the shuffle, and only the expression results that the
    caller uses are shuffled.
    """
    exprs = {
        "attempt": "attempt",
        "has_keys": documents.has_keys("body"),
        "has_credits": RESPONSE_JSON.key("credits").is_object(),
        **exprs,
    }
    parsed_responses = (
        responses.filter(
            f"attempt BETWEEN 0 AND {max_attempts - 1} AND http_status < 400"
        )
        .withColumn("answer", expr(documents.parse("body")))
        .selectExpr(
            "request_id",
            "if(answer IS NULL, NULL, endpoint) AS answered",
            *[f"{sql} AS {name}" for name, sql in exprs.items()],
        )
    )
    first_successes = parsed_responses.groupBy("request_id").agg(
        *[
            expr(
                f"min_by({name}, attempt) FILTER (WHERE answered = '{endpoint}') AS {endpoint}_{name}"
            )
            for endpoint in ENDPOINTS
            for name in exprs
        ]
    )
    outcome = """CASE
        WHEN movie_attempt IS NULL THEN 'gave_up'
        WHEN NOT movie_has_keys THEN 'empty'
        WHEN needs_credits AND credits_has_keys IS NOT TRUE THEN 'no_credits'
        ELSE 'fetched' END"""
    return (
        requests.join(first_successes.hint("merge"), "request_id", "left")
        .withColumn(
            "needs_credits", expr("(movie_has_keys AND NOT movie_has_credits) IS TRUE")
        )
        .selectExpr(
            "*",
            f"{outcome} AS outcome",
            f"coalesce(movie_attempt + 1, {max_attempts}) AS movie_tries",
            f"if(needs_credits, coalesce(credits_attempt + 1, {max_attempts}), 0) AS credits_tries",
        )
    )


def get_fetched_documents(
    requests: DataFrame, responses: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return request outcomes with each fetched JSON ``document``, merging in any separately fetched credits."""
    body_with_credits = documents.with_key("movie_body", "credits", "credits_body")
    return resolve_request_outcomes(
        requests, responses, max_attempts, body="body"
    ).selectExpr(
        *LEDGER_COLUMNS,
        "requested_at",
        f"if(outcome = 'fetched', if(needs_credits, {body_with_credits}, movie_body), NULL) AS document",
    )


def failed_tries(
    requests: DataFrame, responses: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return each failed attempt under the retry policy, with its ``cause`` and back-off in ``wait_seconds``.

    The back-off doubles with each attempt, unless a throttled response has a valid Retry-After value.
    ``run_name`` and ``outcome`` come from the attempt's request.
    """
    failure_counts = f"""stack(2, 'movie', coalesce(movie_attempt, {max_attempts}),
                         'credits', if(needs_credits, coalesce(credits_attempt, {max_attempts}), 0))"""
    failures = (
        resolve_request_outcomes(requests, responses, max_attempts)
        .selectExpr(
            "request_id",
            "run_name",
            "outcome",
            f"{failure_counts} AS (endpoint, failures)",
        )
        .filter("failures > 0")
        .withColumn("attempt", expr("explode(sequence(0, failures - 1))"))
    )
    statuses = responses.select(*CALL_KEY, "http_status", "retry_after").distinct()
    cause = f"""CASE
        WHEN http_status IS NULL THEN 'no_reply'
        WHEN http_status = {HTTP_TOO_MANY_REQUESTS} THEN 'throttled'
        WHEN http_status >= 400 THEN 'http_error'
        ELSE 'bad_body' END"""
    has_retry_after = rf"http_status = {HTTP_TOO_MANY_REQUESTS} AND retry_after RLIKE r'\A{RETRY_AFTER_PATTERN}\z'"
    return failures.join(statuses, list(CALL_KEY), "left").selectExpr(
        *CALL_KEY,
        f"{cause} AS cause",
        f"if({has_retry_after}, try_cast(retry_after AS bigint), shiftleft(1L, attempt)) AS wait_seconds",
        "run_name",
        "outcome",
    )


def summarise_backoff(failed_attempts: DataFrame) -> DataFrame:
    """Aggregate failed attempts, total back-off and back-off spent on failed requests, per run and cause."""
    return failed_attempts.groupBy("run_name", "cause").agg(
        expr("count(*) AS failed_tries"),
        expr("sum(wait_seconds) AS wait_seconds"),
        expr("sum(if(outcome = 'fetched', 0, wait_seconds)) AS futile_wait_seconds"),
    )


def compute_peak_call_rates(
    responses: DataFrame, limit: int = CALLS_PER_SECOND
) -> DataFrame:
    """Return each minute's call count, peak load in a one-second sliding window, and calls over ``limit``.

    A call enters the window at its timestamp and exits one second later. The load at a timestamp is therefore
    the total exits in its clock second (the previous second's calls) plus the running sum of entries minus exits.
    Each clock second is an independent window partition with at most one row per microsecond.
    """
    calls = responses.select(*CALL_KEY, "received_at").distinct()
    events = (
        calls.selectExpr(
            "stack(2, received_at, 1, 0, received_at + INTERVAL 1 SECOND, 0, 1) AS (at, enters, leaves)"
        )
        .groupBy("at")
        .agg(F.sum("enters").alias("enters"), F.sum("leaves").alias("leaves"))
    )
    window = Window.partitionBy(truncate_to_second(col("at"))).orderBy("at")
    initial_load = F.sum("leaves").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        events.withColumn(
            "load", initial_load + F.sum(expr("enters - leaves")).over(window)
        )
        .filter("enters > 0")
        .groupBy(truncate_to_minute(col("at")).alias("minute_start"))
        .agg(
            expr("sum(enters) AS calls"),
            expr("max(load) AS peak_load"),
            expr(f"sum(if(load > {limit}, enters, 0)) AS calls_over_limit"),
        )
    )


def read_requests_and_responses(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read ``film_requests`` and ``api_responses``, with the latter partitioned for parallel parsing."""
    return read_table(spark, data_dir, "film_requests"), read_table(
        spark, data_dir, "api_responses"
    )


def fetch_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each request in ``film_requests``, based on ``api_responses``."""
    return resolve_request_outcomes(
        *read_requests_and_responses(spark, data_dir)
    ).select(*LEDGER_COLUMNS)


def fetch_retry_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed attempts for ``film_requests`` and their back-off, based on ``api_responses``."""
    return failed_tries(*read_requests_and_responses(spark, data_dir)).drop(
        "run_name", "outcome"
    )


def backoff_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise back-off time by cause for each run in ``film_requests``."""
    return summarise_backoff(
        failed_tries(*read_requests_and_responses(spark, data_dir))
    )


def request_rate_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each minute's peak call rate in ``api_responses`` and its calls over the service's rate limit."""
    return compute_peak_call_rates(read_table(spark, data_dir, "api_responses"))
