"""Streaming jobs over requests and API responses: the fetch queue and API monitoring metrics.

Rows for the same API call are exact duplicates and are counted once, however late a duplicate arrives.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    sequence,
)

from titlekit.functions.times import elapsed_millis, truncate_to_minute
from titlekit.operators.skew import lookup_join
from titlekit.plans.ingest.fetch import CALL_KEY
from titlekit.schemas import DATE, TIMESTAMP_NTZ, LONG, STRING, record
from titlekit.settings import TIMEOUT_SECONDS
from titlekit.sources.client import HTTP_TOO_MANY_REQUESTS
from titlekit.sources.scratch import stage_table
from titlekit.sources.versioned import KeyedTable, VersionedTable
from titlekit.streaming.runner import StreamingJob, deduplicate_stream


class FetchQueue(StreamingJob):
    """Queues each requested film once per calendar day."""

    name = "fetch-queue"
    inputs = ("film_requests",)
    reads_batch_once = True

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self.queue = VersionedTable(
            spark, f"{self.output_dir}/queue", record(film_id=LONG, request_date=DATE)
        )

    def changes(self, requests: DataFrame) -> DataFrame:
        return deduplicate_stream(
            requests.selectExpr("film_id", "date(requested_at) AS request_date")
        )

    def store(self, batch: DataFrame, step: int) -> None:
        self.queue.append(batch, step)

    def result(self) -> DataFrame:
        return self.queue.read()


class FetchHealth(StreamingJob):
    """Counts API calls by outcome, per endpoint and five-minute window."""

    name = "fetch-health"
    inputs = ("api_responses",)
    reads_batch_once = True

    _COUNTS = {
        "calls": "true",
        "ok_count": "http_status < 400",
        "throttled_count": f"http_status = {HTTP_TOO_MANY_REQUESTS}",
        "not_found_count": "http_status = 404",
        "error_count": f"http_status >= 400 AND http_status NOT IN (404, {HTTP_TOO_MANY_REQUESTS})",
        "timeout_count": "http_status IS NULL",
    }

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        schema = record(
            window_start=TIMESTAMP_NTZ,
            endpoint=STRING,
            **dict.fromkeys(self._COUNTS, LONG),
        )
        self.windows = VersionedTable(
            spark, f"{self.output_dir}/windows", schema, self._add_up
        )

    def changes(self, responses: DataFrame) -> DataFrame:
        return deduplicate_stream(
            responses.select(*CALL_KEY, "received_at", "http_status")
        )

    def store(self, batch: DataFrame, step: int) -> None:
        counts = batch.groupBy(
            F.window("received_at", "5 minutes").start.alias("window_start"), "endpoint"
        ).agg(
            *[
                expr(f"count_if({condition}) AS {name}")
                for name, condition in self._COUNTS.items()
            ]
        )
        self.windows.append(counts, step)

    def _add_up(self, counts: DataFrame) -> DataFrame:
        return counts.groupBy("window_start", "endpoint").agg(
            *[F.sum(name).alias(name) for name in self._COUNTS]
        )

    def result(self) -> DataFrame:
        return self.windows.read()


class RequestLatency(StreamingJob):
    """Matches each request to its earliest successful response within the timeout, regardless of arrival order.

    A stream-stream outer join requires a watermark, which would drop late rows. Instead, the streams are unioned
    and aggregated by request and minute, so each key's state holds only that minute's response timestamps.
    """

    name = "request-latency"
    inputs = ("film_requests", "api_responses")
    reads_batch_once = True

    _REQUESTS = record(
        request_id=LONG,
        film_id=LONG,
        requested_at=TIMESTAMP_NTZ,
        answered_at=TIMESTAMP_NTZ,
    )

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self.requests = VersionedTable(
            spark, f"{self.output_dir}/requests", self._REQUESTS, self._earliest
        )

    def changes(self, requests: DataFrame, responses: DataFrame) -> DataFrame:
        requested_at = col("requested_at")
        deadline = requested_at + expr(f"INTERVAL {TIMEOUT_SECONDS} SECONDS")
        minutes = array_distinct(
            array(truncate_to_minute(requested_at), truncate_to_minute(deadline))
        )
        requests_by_minute = requests.select(
            "request_id", "film_id", requested_at, explode(minutes).alias("minute")
        )
        successful_responses = responses.filter(
            "endpoint = 'movie' AND http_status = 200"
        ).select(
            "request_id",
            "received_at",
            truncate_to_minute(col("received_at")).alias("minute"),
        )
        times_within_timeout = F.filter(
            "replies", lambda received_at: received_at.between(requested_at, deadline)
        )
        return (
            requests_by_minute.unionByName(
                successful_responses, allowMissingColumns=True
            )
            .groupBy("request_id", "minute")
            .agg(
                F.max("film_id").alias("film_id"),
                F.max("requested_at").alias("requested_at"),
                collect_set("received_at").alias("replies"),
            )
            .filter(requested_at.isNotNull())
            .select(
                "request_id",
                "film_id",
                requested_at,
                array_min(times_within_timeout).alias("answered_at"),
            )
        )

    def store(self, batch: DataFrame, step: int) -> None:
        self.requests.append(self._earliest(batch), step)

    @staticmethod
    def _earliest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("request_id", "film_id", "requested_at").agg(
            F.min("answered_at").alias("answered_at")
        )

    def result(self) -> DataFrame:
        latency = elapsed_millis(col("requested_at"), col("answered_at"))
        return self.requests.read().select(
            "request_id", "film_id", "answered_at", latency.alias("latency_ms")
        )


class ThrottleEpisodes(StreamingJob):
    """Sessionizes each endpoint's throttled calls into episodes, split on gaps of more than one minute.

    ``session_window`` would shuffle all of an endpoint's calls to one task. Instead, calls are pre-aggregated into
    one span per clock minute, which is too short to contain a session gap, and the spans are merged with nearby
    stored episodes. Only changed episodes are recomputed and upserted.
    """

    name = "throttle-episodes"
    inputs = ("api_responses",)

    _CALLS = record(endpoint=STRING, day=DATE, minute=TIMESTAMP_NTZ, request_id=LONG)
    _EPISODES = record(
        endpoint=STRING,
        started_at=TIMESTAMP_NTZ,
        ended_at=TIMESTAMP_NTZ,
        throttled_calls=LONG,
        request_count=LONG,
    )

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self.calls = VersionedTable(spark, f"{self.output_dir}/calls", self._CALLS)
        self.episodes = KeyedTable(
            spark,
            f"{self.output_dir}/episodes",
            self._EPISODES,
            ["endpoint", "started_at"],
        )

    def changes(self, responses: DataFrame) -> DataFrame:
        throttled = deduplicate_stream(
            responses.filter(f"http_status = {HTTP_TOO_MANY_REQUESTS}").select(
                *CALL_KEY, "received_at"
            )
        )
        return throttled.withColumns(
            {
                "day": expr("date(received_at)"),
                "minute": truncate_to_minute(col("received_at")),
            }
        )

    def store(self, batch: DataFrame, step: int) -> None:
        self.calls.append(batch, step)
        spans = batch.groupBy("endpoint", "minute").agg(
            F.min("received_at").alias("started_at"),
            F.max("received_at").alias("ended_at"),
            count("*").alias("throttled_calls"),
        )
        nearby_episodes = self.episodes.read(
            before=step, only=partial(_find_nearby_episodes, spans)
        )
        merged = _merge_spans(
            nearby_episodes.unionByName(spans, allowMissingColumns=True)
        )
        changed = stage_table(
            merged,
            first_day=expr("date(min(started_at))"),
            last_day=expr("date(max(ended_at))"),
        )
        episode_cols = ["endpoint", "started_at", "ended_at", "throttled_calls"]

        minutes = sequence(
            truncate_to_minute(col("started_at")), "ended_at", expr("INTERVAL 1 MINUTE")
        )
        episode_minutes = stage_table(
            changed.rows.select(*episode_cols, explode(minutes).alias("minute"))
        )
        # This predicate is pushed down to the scan, which skips files outside the date range.
        calls = self.calls.read().filter(
            col("day").between(
                changed.metrics["first_day"], changed.metrics["last_day"]
            )
        )
        recomputed = (
            lookup_join(calls, episode_minutes, ["endpoint", "minute"], "request_id")
            .groupBy(*episode_cols)
            .agg(count_distinct("request_id").alias("request_count"))
        )
        tombstones = changed.rows.select("endpoint", inline("absorbed"))
        self.episodes.upsert(
            recomputed.unionByName(tombstones, allowMissingColumns=True),
            step,
            "request_count IS NULL",
        )
        episode_minutes.discard()
        changed.discard()

    def result(self) -> DataFrame:
        return self.episodes.read()


def _find_nearby_episodes(spans: DataFrame, episodes: DataFrame) -> DataFrame:
    """Return episodes within one minute of a clock hour containing a span. The result may have duplicates."""

    def hour_index_sql(timestamp_sql: str) -> str:
        return f"timestampdiff(HOUR, TIMESTAMP_NTZ '0001-01-01', {timestamp_sql})"

    hours_sql = f"sequence({hour_index_sql('started_at - INTERVAL 1 MINUTE')}, {hour_index_sql('ended_at + INTERVAL 1 MINUTE')})"
    span_hours = spans.selectExpr("endpoint", f"{hour_index_sql('minute')} AS hour")
    return (
        episodes.selectExpr("*", f"explode({hours_sql}) AS hour")
        .join(span_hours, span_hours.columns, "semi")
        .drop("hour")
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge new spans and stored episodes at most one minute apart, and return the new or changed episodes.

    ``absorbed`` lists the stored episodes that were merged into an episode with an earlier start.
    An endpoint has at most two spans per clock minute, so the window partition size is bounded by the number of
    hours the batch covers.
    """
    window = Window.partitionBy("endpoint").orderBy("started_at", "ended_at")
    merge_cutoff = F.max(expr("ended_at + INTERVAL 1 MINUTE")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens_episode", col("started_at") > merge_cutoff)
        .withColumn("episode", count_if("opens_episode").over(window))
        .groupBy("endpoint", "episode")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("throttled_calls").alias("throttled_calls"),
            expr(
                "collect_list(struct(started_at, ended_at)) FILTER (WHERE request_count > 0) AS stored"
            ),
            expr("bool_or(request_count IS NULL) AS is_changed"),
        )
        .filter("is_changed")
        .withColumn(
            "absorbed",
            F.filter("stored", lambda episode: episode.started_at != col("started_at")),
        )
    )


def stream_request_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream ``film_requests`` and return the deduplicated fetch queue."""
    return FetchQueue(spark, output_dir).catch_up(data_dir)


def stream_fetch_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream ``api_responses`` and return call counts by outcome, per endpoint and five-minute window."""
    return FetchHealth(spark, output_dir).catch_up(data_dir)


def stream_request_latency(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream ``film_requests`` and ``api_responses`` and return each request's latency."""
    return RequestLatency(spark, output_dir).catch_up(data_dir)


def stream_throttle_episodes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream ``api_responses`` and return the throttling episodes."""
    return ThrottleEpisodes(spark, output_dir).catch_up(data_dir)
