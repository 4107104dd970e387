"""Validate landed JSON payloads, report rejections, parse valid ones into typed records and detect schema drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    dense_rank,
    desc,
    expr,
    inline,
    regexp_replace,
    size,
    struct,
    transform,
)

from titlekit.functions import documents
from titlekit.operators.latest import latest_per_key
from titlekit.plans.analytics.rankings import get_standard_rankings
from titlekit.plans.catalog.curate import curate, write_catalog
from titlekit.schemas import FILM_DOCUMENT, FILM_RECORD, QUARANTINE
from titlekit.sources.parquet import write_split, write_table
from titlekit.sources.scratch import resolve_output_dir, stage_table
from titlekit.sources.tables import read_table
from titlekit.sources.versioned import VersionedTable

# Ordering columns for a film's valid documents; the highest value identifies the current version.
ARRIVAL_ORDER = ("fetched_at", "payload_id")

_DOCUMENT = documents.JsonValue("document")


def _parse_payloads(payloads: DataFrame) -> DataFrame:
    return payloads.withColumn("document", expr(documents.parse("body")))


def check_payloads(payloads: DataFrame) -> DataFrame:
    """Return each payload with its validation errors (``faults``), ``verdict`` and, if valid, typed ``record``.

    The verdict is 'malformed' if the body is not a single JSON object, 'invalid' if it violates the film document
    schema, and 'valid' otherwise.
    """
    malformed_error = "array(struct('$' AS path, 'malformed' AS problem))"
    errors = f"if({_DOCUMENT.is_object()}, {documents.faults(_DOCUMENT, FILM_DOCUMENT)}, {malformed_error})"
    verdict = "CASE WHEN size(faults) = 0 THEN 'valid' WHEN faults[0].path = '$' THEN 'malformed' ELSE 'invalid' END"
    # The generator blocks predicate pushdown. With a plain projection, a pushed-down filter would parse
    # and validate the body again.
    checked = _parse_payloads(payloads).withColumn(
        "faults", expr(f"explode(array({errors}))")
    )
    record = f"if(size(faults) = 0, {documents.cast_to_struct(_DOCUMENT, FILM_RECORD)}, NULL)"
    return checked.selectExpr(
        *payloads.columns, f"{verdict} AS verdict", "faults", f"{record} AS record"
    )


def drop_valid_bodies(checked: DataFrame) -> DataFrame:
    """Set ``body`` to null for valid payloads before writing, as the typed record makes it redundant."""
    return checked.withColumn("body", expr("if(verdict = 'valid', NULL, body)"))


def get_valid_records(checked: DataFrame) -> DataFrame:
    """Return ``payload_id``, ``fetched_at`` and the typed record fields for each valid payload."""
    return checked.filter("verdict = 'valid'").select(
        "payload_id", "fetched_at", "record.*"
    )


def rejected_payloads(checked: DataFrame) -> DataFrame:
    """Return rejected payloads with their verdict and validation errors, deduplicated by ``payload_id``."""
    rejected = checked.filter("verdict != 'valid'").select(QUARANTINE.names)
    return rejected.dropDuplicates(["payload_id"])


def open_quarantine(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Open a job's cumulative quarantine table. Payloads rejected in multiple steps are deduplicated on read."""
    return VersionedTable(
        spark, f"{output_dir}/quarantine", QUARANTINE, rejected_payloads
    )


def rebuild_catalog(payloads: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``<output_dir>/quarantine`` and ``<output_dir>/catalog``, and return the stored catalogue."""
    staged = stage_table(drop_valid_bodies(check_payloads(payloads)))
    write_table(rejected_payloads(staged.rows), f"{output_dir}/quarantine")
    catalog = write_catalog(
        curate(get_valid_records(staged.rows), ARRIVAL_ORDER), f"{output_dir}/catalog"
    )
    staged.discard()
    return catalog


def detect_schema_drift(payloads: DataFrame) -> DataFrame:
    """Return each key path not declared in the schema, with its payload count and first and last seen times."""
    paths = documents.undeclared_paths(_DOCUMENT, FILM_DOCUMENT)
    return (
        _parse_payloads(payloads)
        .selectExpr("payload_id", "fetched_at", f"explode({paths}) AS path")
        .groupBy("path")
        .agg(
            count_distinct("payload_id").alias("payload_count"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def rank_validation_errors(checked: DataFrame) -> DataFrame:
    """Count rejected payloads per violated rule, identified by ``path`` (without array indices) and ``problem``.

    ``sole_cause_count`` counts payloads that violate no other rule and would pass if this one were relaxed.
    Results are ordered by dense ``rank`` on payload count. The schema has only a few hundred rules, so the
    unpartitioned window stays small.
    """

    def strip_array_indices(error: Column) -> Column:
        return error.withField("path", regexp_replace(error["path"], r"\.\d+", ""))

    rules = array_distinct(transform("faults", strip_array_indices))
    rejected = (
        checked.filter("verdict != 'valid'")
        .select("payload_id", "fetched_at", rules.alias("rules"))
        .distinct()
    )
    return (
        rejected.select(
            "fetched_at", size("rules").alias("rule_count"), inline("rules")
        )
        .groupBy("path", "problem")
        .agg(
            count("*").alias("payload_count"),
            count_if(col("rule_count") == 1).alias("sole_cause_count"),
            F.max("fetched_at").alias("last_seen"),
        )
        .withColumn("rank", dense_rank().over(Window.orderBy(desc("payload_count"))))
        .orderBy("rank", "path", "problem")
    )


def find_stale_films(checked: DataFrame) -> DataFrame:
    """Find each requested ``film_id`` whose latest payload was rejected, with its last valid fetch time.

    The catalogue reflects these films as of ``last_valid_at``, or omits them if that is null.
    """
    films = checked.groupBy("film_id").agg(
        F.max(struct(*ARRIVAL_ORDER, "verdict")).alias("latest"),
        expr("max(fetched_at) FILTER (WHERE verdict = 'valid') AS last_valid_at"),
    )
    return films.filter("latest.verdict != 'valid'").select(
        "film_id", "latest.*", "last_valid_at"
    )


def find_redirects(checked: DataFrame) -> DataFrame:
    """Find each requested ``film_id`` whose latest valid document has a different id, returned as ``document_id``.

    The catalogue is keyed by the document's id, so the requested id never appears in it.
    """
    valid = checked.filter("verdict = 'valid'").select(
        "film_id", *ARRIVAL_ORDER, expr("record.id AS document_id")
    )
    latest = latest_per_key(valid, ["film_id"], ARRIVAL_ORDER)
    return latest.filter("document_id != film_id").select(
        "film_id", "document_id", "fetched_at"
    )


def _read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "film_payloads")


def validate_payloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split ``film_payloads`` into the ``result=valid`` and ``result=rejected`` tables, and return all verdicts."""
    checked = check_payloads(_read_payloads(spark, data_dir)).drop("record")
    output_path = resolve_output_dir(spark, output_dir, "validated")
    valid, rejected = write_split(
        checked, output_path, col("verdict") == "valid", "valid", "rejected"
    )
    return valid.union(rejected).select("payload_id", "film_id", "verdict")


def reject_reasons(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite ``output_dir`` with the rejected ``film_payloads``, and return one row per validation error."""
    rejected = rejected_payloads(check_payloads(_read_payloads(spark, data_dir)))
    quarantine = write_table(
        rejected, resolve_output_dir(spark, output_dir, "quarantine")
    )
    return quarantine.select("payload_id", inline("faults"))


def parse_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid ``film_payloads`` into typed, nested records."""
    return get_valid_records(check_payloads(_read_payloads(spark, data_dir)))


def undeclared_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys in ``film_payloads`` that are not declared in the film schema."""
    return detect_schema_drift(_read_payloads(spark, data_dir))


def fault_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank schema rules by rejected ``film_payloads``, with how many would pass if each rule were relaxed."""
    return rank_validation_errors(check_payloads(_read_payloads(spark, data_dir)))


def held_back_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return films that are stale or missing because their latest ``film_payloads`` row failed validation."""
    return find_stale_films(check_payloads(_read_payloads(spark, data_dir)))


def redirected_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids in ``film_payloads`` that now redirect to another film, for correcting id lists."""
    return find_redirects(check_payloads(_read_payloads(spark, data_dir)))


def payloads_to_top_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the catalogue from ``film_payloads`` without fetching, and return its highest-grossing films."""
    catalog = rebuild_catalog(
        _read_payloads(spark, data_dir),
        resolve_output_dir(spark, output_dir, "rebuild"),
    )
    return get_standard_rankings()["highest_revenue"].apply(catalog)
