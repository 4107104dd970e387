"""The film API as a data source that takes requests and returns a log with one response per attempt.

Downstream code depends only on that log, so a recorded log and the live service are interchangeable.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema

from titlekit.schemas import API_RESPONSES, FILM_REQUESTS
from titlekit.settings import MAX_ATTEMPTS
from titlekit.sources import client as client_module
from titlekit.sources.client import Client
from titlekit.sources.scratch import stage_table


class Service(Protocol):
    """Interface for a source of responses to film requests."""

    @property
    def max_tries(self) -> int:
        """Maximum number of attempts per endpoint for one request."""

    def replies(self, requests_df: DataFrame) -> DataFrame:
        """Return a log in the ``api_responses`` schema that covers the requests. It may also contain other rows."""


@dataclass(frozen=True)
class RecordedFilmService:
    """Replays a stored response log, matched by request id."""

    log: DataFrame
    max_tries: int = MAX_ATTEMPTS

    def replies(self, requests_df: DataFrame) -> DataFrame:
        return self.log


@dataclass(frozen=True)
class LiveService:
    """Calls the film API from the executors."""

    client: Client

    @property
    def max_tries(self) -> int:
        return self.client.max_tries

    def replies(self, requests_df: DataFrame) -> DataFrame:
        """Fetch eagerly and stage the responses, so that later actions do not call the API again."""
        # Pickle the client module by value so that executors do not need the package installed.
        cloudpickle.register_pickle_by_value(client_module)
        partitioned_df = requests_df.select("request_id", "film_id").repartitionByRange(
            self.client.connections, "request_id"
        )
        fetch_partition = partial(
            self.client.call_for, schema=to_arrow_schema(API_RESPONSES)
        )
        responses_df = partitioned_df.sortWithinPartitions("request_id").mapInArrow(
            fetch_partition, API_RESPONSES
        )
        return stage_table(responses_df).rows


def create_film_ids_df(spark: SparkSession, film_ids: Sequence[int]) -> DataFrame:
    """Create a DataFrame of film ids, preserving duplicates."""
    return spark.createDataFrame([(film_id,) for film_id in film_ids], "film_id bigint")


def build_requests(film_ids_df: DataFrame, run_name: str) -> DataFrame:
    """Build one request per ``film_id`` row. If the input already has every request column, select those unchanged."""
    if set(FILM_REQUESTS.names) <= set(film_ids_df.columns):
        return film_ids_df.select(FILM_REQUESTS.names)
    requests_df = film_ids_df.select(
        monotonically_increasing_id().alias("request_id"),
        col("film_id").cast("bigint"),
        lit(run_name).alias("run_name"),
        expr("convert_timezone('UTC', localtimestamp()) AS requested_at"),
    )
    # Materialize because the request ids and timestamp would change on recomputation.
    return stage_table(requests_df).rows
