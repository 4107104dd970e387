"""Clean, deduplicate and validate typed film records to build the catalog."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, struct, when

from titlekit import settings
from titlekit.operators.latest import latest_per_key
from titlekit.plans.catalog import records as steps
from titlekit.schemas import DOUBLE, FILM_CATALOG, FILM_RECORD, FLOAT
from titlekit.sources.parquet import write_split, write_table
from titlekit.sources.scratch import resolve_output_dir
from titlekit.sources.tables import read_raw_films, read_film_records, get_table_path

log = logging.getLogger(__name__)

# Ordering columns that determine a film's latest fetch.
FETCH_ORDER = ("fetched_at", "fetch_id")

# These count twice toward filled_count: once for the raw value and once for the derived value.
_DOUBLE_COUNTED_COLUMNS = (
    "budget_musd",
    "revenue_musd",
    "genres",
    "production_companies",
)

# Pass-through columns that the catalog does not require.
OPTIONAL_COLUMNS = (
    "original_language",
    "production_countries",
    "vote_count",
    "popularity",
    "poster_path",
)


@dataclass(frozen=True)
class CurationRules:
    """Configurable cleaning and validation rules."""

    placeholders: Collection[str] = settings.PLACEHOLDER_TEXTS
    status: str = settings.RELEASED
    min_filled: int = settings.MIN_FILLED_VALUES


DEFAULT_RULES = CurationRules()


def clean_records(
    records: DataFrame, keep: Sequence[str] = (), rules: CurationRules = DEFAULT_RULES
) -> DataFrame:
    """Convert records to the catalog schema, plus the ``keep`` columns, ``filled_count`` and ``fate``.

    ``fate`` is the first quality check that the record fails ('no_id', 'no_title', 'not_released', 'too_sparse'),
    or 'kept' if it passes them all.
    """
    check_outcome = (
        when(isnull("id"), "no_id")
        .when(isnull("title"), "no_title")
        .when(~col("status").eqNullSafe(rules.status), "not_released")
        .when(col("filled_count") < rules.min_filled, "too_sparse")
        .otherwise("kept")
    )
    return (
        records.transform(steps.flatten_names)
        .transform(steps.summarise_credits)
        .transform(steps.apply_catalog_types)
        .transform(steps.null_unknown_figures)
        .transform(steps.null_placeholders, rules.placeholders)
        .withColumn("filled_count", _filled_count())
        .select(*FILM_CATALOG.names, *keep, "filled_count", check_outcome.alias("fate"))
    )


def _filled_count() -> Column:
    """Return a weighted count of catalog columns that are neither null nor NaN, plus one for non-null credits."""
    terms = ["int(credits IS NOT NULL)"]
    for column in FILM_CATALOG:
        value = (
            f"nanvl({column.name}, NULL)"
            if column.dataType in (FLOAT, DOUBLE)
            else column.name
        )
        terms.append(
            f"if({value} IS NULL, 0, {2 if column.name in _DOUBLE_COUNTED_COLUMNS else 1})"
        )
    return expr(" + ".join(terms))


def get_latest_fetches(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the id, ordering columns and given columns of each film's latest fetch."""
    return latest_per_key(
        records.filter("id IS NOT NULL").select("id", *FETCH_ORDER, *columns),
        ["id"],
        FETCH_ORDER,
    )


def get_current_films(
    records: DataFrame,
    order_by: Sequence[str] = FETCH_ORDER,
    rules: CurationRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the latest cleaned record for each film, with its quality check outcome in ``fate``.

    Cleaning runs before deduplication to reduce shuffle size. Filter on ``fate`` only after deduplication, so
    that a withdrawn film does not fall back to an older record.
    """
    cleaned = clean_records(records.filter("id IS NOT NULL"), order_by, rules).drop(
        "filled_count"
    )
    return latest_per_key(cleaned, ["id"], order_by)


def filter_valid_films(films: DataFrame) -> DataFrame:
    """Return the catalog columns of the cleaned films that pass all quality checks."""
    return films.filter("fate = 'kept'").select(FILM_CATALOG.names)


def curate(
    records: DataFrame,
    order_by: Sequence[str] = FETCH_ORDER,
    rules: CurationRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the catalog from the given records, omitting optional columns that are missing from the input."""
    missing_columns = [name for name in OPTIONAL_COLUMNS if name not in records.columns]
    if missing_columns:
        log.warning(
            "The records lack %s; the catalogue will too", ", ".join(missing_columns)
        )
        records = records.withColumns(
            {
                name: lit(None).cast(FILM_RECORD[name].dataType)
                for name in missing_columns
            }
        )
    return filter_valid_films(get_current_films(records, order_by, rules)).drop(
        *missing_columns
    )


def write_catalog(catalog: DataFrame, path: str) -> DataFrame:
    """Log the catalog's columns and schema, overwrite ``path`` with it, and return the written table."""
    log.info(
        "Catalogue columns: %s\n%s",
        ", ".join(catalog.columns),
        catalog.schema.treeString(),
    )
    return write_table(catalog, path)


def audit_quality_checks(
    records: DataFrame, rules: CurationRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per fetch with its ``fate``, ``filled_count`` and, if rejected, the raw ``record``.

    ``fate`` is 'superseded' if the film has a later fetch. The latest fetches are joined on ``fetch_id``, so a
    frequently fetched film does not create a hot key.
    """
    latest_fetches = get_latest_fetches(records).selectExpr(
        "fetch_id", "true AS is_current"
    )
    fetches = latest_per_key(records, ["fetch_id"], FETCH_ORDER).withColumn(
        "record", struct("*")
    )
    return (
        clean_records(fetches, ["fetch_id", "record"], rules)
        .join(latest_fetches, "fetch_id", "left")
        .withColumn("fate", expr("if(id IS NULL OR is_current, fate, 'superseded')"))
        .selectExpr(
            "fetch_id",
            "id",
            "fate",
            "filled_count",
            "if(fate = 'kept', NULL, record) AS record",
        )
    )


def curate_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: CurationRules = DEFAULT_RULES,
) -> DataFrame:
    """Curate ``raw_films``, overwrite ``output_dir`` with the catalog, and return the written table."""
    records = read_film_records(
        spark, get_table_path(data_dir, "raw_films"), OPTIONAL_COLUMNS
    )
    return write_catalog(
        curate(records, rules=rules), resolve_output_dir(spark, output_dir, "catalog")
    )


def row_gate_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report whether each record in ``raw_films`` is kept in the catalog or, if not, why it is rejected.

    Overwrites ``output_dir``. Rejected records are written to ``result=quarantine`` with their rejection reason.
    """
    audit = audit_quality_checks(read_raw_films(spark, data_dir))
    output_path = resolve_output_dir(spark, output_dir, "gate-audit")
    valid, quarantined = write_split(
        audit, output_path, col("fate") == "kept", "kept", "quarantine"
    )
    return valid.union(quarantined).drop("record")


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each film in ``raw_films``, with all columns unchanged."""
    return latest_per_key(
        read_raw_films(spark, data_dir).filter("id IS NOT NULL"), ["id"], FETCH_ORDER
    )
