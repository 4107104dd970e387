"""Recover quarantined documents whose only validation errors are missing nullable keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, forall

from titlekit.functions import documents
from titlekit.plans.catalog.curate import get_current_films
from titlekit.plans.ingest.payloads import (
    ARRIVAL_ORDER,
    check_payloads,
    open_quarantine,
    rejected_payloads,
    get_valid_records,
    drop_valid_bodies,
)
from titlekit.schemas import FILM_DOCUMENT, FILM_PAYLOADS
from titlekit.sources.catalog_store import CatalogStore
from titlekit.sources.scratch import resolve_output_dir, stage_table
from titlekit.sources.tables import read_table
from titlekit.sources.versioned import VersionedTable

_EFFECT = "if(fate = 'kept', if(was_listed, 'replaced', 'inserted'), if(was_listed, 'removed', 'gated'))"


def recover_quarantined_records(quarantined: DataFrame) -> DataFrame:
    """Fill missing nullable keys with null and return typed records for the payloads that then pass validation."""
    has_only_missing_keys = forall("faults", lambda error: error.problem == "missing")
    repairable = quarantined.filter(has_only_missing_keys).select(FILM_PAYLOADS.names)
    repaired = repairable.withColumn(
        "body", expr(documents.fill_missing_keys("body", FILM_DOCUMENT))
    )
    return get_valid_records(check_payloads(repaired))


def replay(store: CatalogStore, quarantine: VersionedTable) -> DataFrame:
    """Move recoverable payloads from the quarantine to the store and return each payload's ``id`` and ``outcome``.

    The outcome is 'still_rejected' if the payload remains invalid, or 'superseded' if its film has a later document.
    Otherwise the film is 'inserted' or 'replaced'; if it fails a quality gate, it is 'removed' when already in the
    catalogue and 'gated' when not. The quarantine is updated last, so an interrupted replay is safe to rerun.
    """
    quarantined = quarantine.read()
    recovered = stage_table(recover_quarantined_records(quarantined))
    arrival_key = f"struct({', '.join(ARRIVAL_ORDER)})"
    stored = store.versions().selectExpr(
        "id", f"{arrival_key} AS stored_arrival", "fate = 'kept' AS was_listed"
    )
    latest = get_current_films(recovered.rows, ARRIVAL_ORDER).join(stored, "id", "left")
    upserts = stage_table(
        latest.filter(f"stored_arrival IS NULL OR {arrival_key} >= stored_arrival")
    )
    outcomes = stage_table(
        quarantined.select("payload_id")
        .join(recovered.rows.select("payload_id", "id"), "payload_id", "left")
        .join(
            upserts.rows.selectExpr("payload_id", f"{_EFFECT} AS effect"),
            "payload_id",
            "left",
        )
        .selectExpr(
            "payload_id",
            "id",
            "coalesce(effect, if(id IS NULL, 'still_rejected', 'superseded')) AS outcome",
        )
    )
    if upserts.count:
        store.write(upserts.rows, store.next_step())
    if recovered.count:
        quarantine.replace(
            quarantined.join(recovered.rows, "payload_id", "anti"),
            quarantine.next_step(),
        )
    return outcomes.rows


def replay_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair rejected ``film_payloads`` where safe, merge them, and return the outcome of each rejected payload.

    If ``output_dir`` has no catalogue yet, the catalogue and quarantine are first built from ``film_payloads``.
    """
    output_path = resolve_output_dir(spark, output_dir, "replay")
    store = CatalogStore.within(spark, output_path)
    quarantine = open_quarantine(spark, output_path)
    if not store.next_step():
        validated = stage_table(
            drop_valid_bodies(
                check_payloads(read_table(spark, data_dir, "film_payloads"))
            )
        )
        quarantine.append(rejected_payloads(validated.rows), 0)
        store.write(
            get_current_films(get_valid_records(validated.rows), ARRIVAL_ORDER), 0
        )
        validated.discard()
    return replay(store, quarantine)
