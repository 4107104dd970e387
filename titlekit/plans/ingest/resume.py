"""Resumable fetch sessions that checkpoint their progress to a ledger."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from titlekit.operators.skew import lookup_join
from titlekit.plans.ingest.fetch import get_fetched_documents
from titlekit.plans.ingest.load import load_recorded_service
from titlekit.schemas import TIMESTAMP_NTZ, INT, LONG, STRING, record
from titlekit.sources.scratch import resolve_output_dir, stage_table
from titlekit.sources.service import Service
from titlekit.sources.tables import read_table
from titlekit.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

# An outcome and its document share a row, so they are committed atomically.
LEDGER_SCHEMA = record(
    request_id=LONG,
    film_id=LONG,
    outcome=STRING,
    movie_tries=INT,
    credits_tries=INT,
    requested_at=TIMESTAMP_NTZ,
    document=STRING,
    session_no=INT,
)

FIRST_SESSION_END = "2025-03-31 00:00:00"


def open_ledger(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table of outcomes and documents from all fetch sessions."""
    return VersionedTable(spark, path, LEDGER_SCHEMA)


def fetch_pending_requests(
    requests: DataFrame, service: Service, ledger: VersionedTable, commits: int = 1
) -> int:
    """Fetch the requests that have no outcome in the ledger and return their count.

    Recorded failures are not retried. Results are committed in ``commits`` batches, so an interruption loses only
    the current batch. The first session initialises the ledger even if no requests are pending.
    """
    completed = ledger.read()
    is_first_session = ledger.next_step() == 0
    pending = stage_table(
        requests.join(completed.select("request_id"), "request_id", "anti")
    )
    if pending.count or is_first_session:
        session_no = (
            1
            if is_first_session
            else completed.selectExpr("coalesce(max(session_no), 1) + 1").first()[0]
        )
        for batch_index in range(commits):
            batch_filter = f"pmod(xxhash64(request_id), {commits}) = {batch_index}"
            batch = pending.rows.filter(batch_filter)
            responses = lookup_join(
                service.replies(batch).filter(batch_filter),
                pending,
                ["request_id"],
                "attempt",
                "semi",
            )
            results = get_fetched_documents(batch, responses, service.max_tries)
            ledger.append(
                results.withColumn("session_no", lit(session_no)), ledger.next_step()
            )
    pending.discard()
    log.info("Fetched %d unfinished requests", pending.count)
    return pending.count


def get_landed_payloads(ledger: VersionedTable) -> DataFrame:
    """Return the ledger's fetched documents in the ``film_payloads`` schema, ready for validation."""
    fetched = ledger.read().filter("outcome = 'fetched'")
    return fetched.selectExpr(
        "request_id AS payload_id",
        "film_id",
        "requested_at AS fetched_at",
        "document AS body",
    )


def resume_stopped_fetch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stopped_at: str = FIRST_SESSION_END,
) -> DataFrame:
    """Fetch the ``film_requests`` made before ``stopped_at``, then resume with all requests.

    The second session relies only on the state persisted by the first. Returns the ledger in ``output_dir``.
    """
    path = resolve_output_dir(spark, output_dir, "ledger")
    requests = read_table(spark, data_dir, "film_requests")
    service = load_recorded_service(spark, data_dir)
    first_session_requests = requests.filter(
        col("requested_at") < lit(stopped_at).cast(TIMESTAMP_NTZ)
    )
    for session_requests in (first_session_requests, requests):
        fetch_pending_requests(session_requests, service, open_ledger(spark, path))
    return (
        open_ledger(spark, path)
        .read()
        .select("request_id", "film_id", "outcome", "session_no")
    )
