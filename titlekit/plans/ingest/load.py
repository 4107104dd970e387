"""Fetch and validate requested films, load them as typed records, and build the catalogue."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, max_by, struct, when
from pyspark.sql.types import StructType

from titlekit.functions import documents
from titlekit.operators.skew import lookup_join
from titlekit.plans.catalog.curate import (
    DEFAULT_RULES,
    CurationRules,
    curate,
    write_catalog,
)
from titlekit.plans.ingest.fetch import (
    RESPONSE_JSON,
    read_requests_and_responses,
    resolve_request_outcomes,
)
from titlekit.schemas import (
    CREDITS_DOCUMENT,
    CREDITS_RECORD,
    FILM_DOCUMENT,
    FILM_RECORD,
    FILM_REQUESTS,
    RAW_FILMS,
)
from titlekit.settings import MAX_ATTEMPTS
from titlekit.sources.parquet import write_split, write_table
from titlekit.sources.scratch import resolve_output_dir, stage_table
from titlekit.sources.service import (
    RecordedFilmService,
    Service,
    create_film_ids_df,
    build_requests,
)
from titlekit.sources.tables import read_table

log = logging.getLogger(__name__)

# Ordering columns for a film's requests; the highest value identifies the latest request.
REQUEST_ORDER = ("requested_at", "request_id")

OUTCOMES = ("gave_up", "empty", "no_credits", "invalid", "loaded")


def _without_credits(schema: StructType) -> StructType:
    return StructType([field for field in schema if field.name != "credits"])


def validate_requests(
    requests: DataFrame, responses: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return each request with its ``outcome``, validation errors (``faults``) and, if 'loaded', typed ``record``.

    A fetched request becomes 'loaded' or 'invalid'. The film and its credits are validated separately in whichever
    response contains them, and only the results are combined, so no body is parsed twice or shuffled.
    """
    credits = documents.JsonValue(
        RESPONSE_JSON.document,
        f"if(endpoint = 'movie', {RESPONSE_JSON.key('credits').pointer}, {RESPONSE_JSON.pointer})",
    )
    outcomes = resolve_request_outcomes(
        requests,
        responses,
        max_attempts,
        faults=f"if(endpoint = 'movie', {documents.faults(RESPONSE_JSON, _without_credits(FILM_DOCUMENT))}, NULL)",
        record=documents.cast_to_struct(RESPONSE_JSON, _without_credits(FILM_RECORD)),
        people_faults=documents.faults(credits, CREDITS_DOCUMENT, "credits"),
        people=documents.cast_to_struct(credits, CREDITS_RECORD),
    )
    all_errors = "concat(movie_faults, if(needs_credits, credits_people_faults, movie_people_faults))"
    record = col("movie_record").withField(
        "credits", expr("if(needs_credits, credits_people, movie_people)")
    )
    return (
        outcomes.withColumn(
            "faults", expr(f"if(outcome = 'fetched', {all_errors}, NULL)")
        )
        .withColumn(
            "outcome",
            expr(
                "if(outcome != 'fetched', outcome, if(size(faults) = 0, 'loaded', 'invalid'))"
            ),
        )
        .select(
            *FILM_REQUESTS.names,
            "outcome",
            "faults",
            when(expr("outcome = 'loaded'"), record).alias("record"),
        )
    )


def load(requests: DataFrame, service: Service, path: str) -> DataFrame:
    """Fetch and validate each request once, and return typed records with the ``raw_films`` schema.

    Overwrites ``path`` with two tables: ``result=loaded``, which is ready to curate or merge, and ``result=lost``,
    which holds failed and invalid requests with their failure reasons. Both include the request columns.
    """
    observation = Observation()
    is_loaded = col("outcome") == "loaded"
    validated = validate_requests(
        requests, service.replies(requests), service.max_tries
    )
    rows = validated.selectExpr(
        "request_id AS fetch_id",
        "requested_at AS fetched_at",
        "record.*",
        "* EXCEPT (record)",
    )
    observed = rows.observe(
        observation, count_if(is_loaded).alias("loaded"), count("*").alias("requested")
    )
    loaded, _ = write_split(observed, path, is_loaded, "loaded", "lost")
    log.info(
        "Loaded %(loaded)d records out of %(requested)d ids requested", observation.get
    )
    return loaded.select(RAW_FILMS.names)


def ingest(
    requests: DataFrame,
    service: Service,
    output_dir: str,
    rules: CurationRules = DEFAULT_RULES,
) -> DataFrame:
    """Load into ``<output_dir>/requests``, curate into ``<output_dir>/catalog``, and return the catalogue."""
    records = load(requests, service, f"{output_dir}/requests")
    return write_catalog(curate(records, rules=rules), f"{output_dir}/catalog")


def count_outcomes(validated: DataFrame) -> DataFrame:
    """Count total requests, distinct films and requests per outcome for each loader run."""
    per_film = validated.groupBy("run_name", "film_id").agg(
        expr("count(*) AS requested"),
        *[expr(f"count_if(outcome = '{name}') AS {name}") for name in OUTCOMES],
    )
    return per_film.groupBy("run_name").agg(
        expr("sum(requested) AS requested"),
        expr("count(*) AS distinct_films"),
        *[expr(f"sum({name}) AS {name}_count") for name in OUTCOMES],
    )


def find_never_loaded_films(validated: DataFrame, responses: DataFrame) -> DataFrame:
    """Find films with no loaded request; ``not_found`` is true if the movie endpoint only ever returned 404."""
    not_found_flags = (
        responses.filter("endpoint = 'movie'")
        .groupBy("request_id")
        .agg(expr("bool_and(http_status <=> 404) AS not_found"))
    )
    films = (
        validated.join(not_found_flags, "request_id", "left")
        .groupBy("film_id")
        .agg(
            expr("count(*) AS request_count"),
            expr("max(requested_at) AS last_requested_at"),
            max_by("outcome", struct(*REQUEST_ORDER)).alias("last_outcome"),
            expr("bool_and(not_found) IS TRUE AS not_found"),
            expr("bool_or(outcome = 'loaded') AS was_loaded"),
        )
    )
    return films.filter("NOT was_loaded").drop("was_loaded")


def load_recorded_service(spark: SparkSession, data_dir: str) -> RecordedFilmService:
    """Return a service that replays the responses recorded in ``api_responses``."""
    return RecordedFilmService(read_table(spark, data_dir, "api_responses"))


def read_recorded_requests(
    spark: SparkSession, data_dir: str, film_ids: DataFrame | Sequence[int] | None
) -> DataFrame:
    """Read ``film_requests`` filtered to ``film_ids``, or unfiltered if ``film_ids`` is None or empty.

    A film with no recorded request gets a new one, which matches no recorded response and so is marked as lost.
    """
    requests = read_table(spark, data_dir, "film_requests")
    if film_ids is None:
        return requests
    ids = (
        film_ids
        if isinstance(film_ids, DataFrame)
        else create_film_ids_df(spark, film_ids)
    )
    target_ids = stage_table(
        ids.selectExpr("bigint(film_id) AS film_id").dropna().distinct()
    )
    if not target_ids.count:
        return requests
    unrecorded = build_requests(
        target_ids.rows.join(requests.select("film_id").distinct(), "film_id", "anti"),
        "unrecorded",
    )
    used_ids = requests.select("request_id").union(
        read_table(spark, data_dir, "api_responses").select("request_id")
    )
    unused_request_id = used_ids.selectExpr("least(min(request_id), 0) - 1").first()[
        0
    ] - col("request_id")
    recorded = lookup_join(requests, target_ids, ["film_id"], "request_id", "semi")
    return unrecorded.withColumn("request_id", unused_request_id).unionByName(recorded)


def load_raw_films(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    film_ids: DataFrame | Sequence[int] | None = None,
) -> DataFrame:
    """Load one typed, uncleaned record per request that has a valid document in ``api_responses``."""
    requests = read_recorded_requests(spark, data_dir, film_ids)
    service = load_recorded_service(spark, data_dir)
    records = load(requests, service, resolve_output_dir(spark, output_dir, "load"))
    return records.withColumnRenamed("fetch_id", "request_id").drop("fetched_at")


def ingest_to_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    film_ids: DataFrame | Sequence[int] | None = None,
) -> DataFrame:
    """Run end-to-end ingestion from ``film_requests`` and ``api_responses``, and return the stored catalogue."""
    requests = read_recorded_requests(spark, data_dir, film_ids)
    service = load_recorded_service(spark, data_dir)
    return ingest(requests, service, resolve_output_dir(spark, output_dir, "ingest"))


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report loaded and failed request counts by outcome for each run in ``film_requests``."""
    return count_outcomes(
        validate_requests(*read_requests_and_responses(spark, data_dir))
    )


def refetch_backlog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return requested films that never loaded, and overwrite ``<output_dir>/ids`` with the retryable ids."""
    output_path = resolve_output_dir(spark, output_dir, "backlog")
    validated = validate_requests(*read_requests_and_responses(spark, data_dir))
    backlog = write_table(
        find_never_loaded_films(
            validated, read_table(spark, data_dir, "api_responses")
        ),
        f"{output_path}/films",
    )
    write_table(backlog.filter("NOT not_found").select("film_id"), f"{output_path}/ids")
    return backlog
