"""Lookup and link tables for genres, companies, countries, languages and franchises.

The catalog concatenates their names into strings, which drops the keys and conflates members with the same name.
These tables preserve the keys and keep those members distinct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, inline

from titlekit.operators.latest import latest_per_key
from titlekit.operators.skew import lookup_join
from titlekit.plans.catalog.curate import FETCH_ORDER, clean_records
from titlekit.sources.parquet import write_table
from titlekit.sources.scratch import resolve_output_dir, stage_table
from titlekit.sources.tables import read_raw_films

# Maps each dimension to its array expression in a raw record and the key field of its entries.
DIMENSIONS = {
    "genres": ("genres", "id"),
    "production_companies": ("production_companies", "id"),
    "production_countries": ("production_countries", "iso_3166_1"),
    "spoken_languages": ("spoken_languages", "iso_639_1"),
    "belongs_to_collection": ("array(belongs_to_collection)", "id"),
}
_MEMBER_KEY_COLUMNS = ["dimension", "member_key"]


def extract_dimension_entries(records: DataFrame) -> DataFrame:
    """Explode the dimension entries of curated films, dropping entries with a null key.

    ``is_first`` marks the first occurrence of each key within a film's dimension.
    """
    array_exprs = [
        f"""transform({entries}, (entry, position) -> struct(
            '{dimension}' AS dimension, string(entry.{key}) AS member_key, position, entry.name,
            array_position({entries}.{key}, entry.{key}) = position + 1 AS is_first))"""
        for dimension, (entries, key) in DIMENSIONS.items()
    ]
    with_entries = records.withColumn(
        "entries", expr(f"flatten(array_compact(array({', '.join(array_exprs)})))")
    )
    cleaned = clean_records(
        with_entries.filter("id IS NOT NULL"), [*FETCH_ORDER, "entries"]
    )
    latest = latest_per_key(
        cleaned.select("id", *FETCH_ORDER, "fate", "entries"), ["id"], FETCH_ORDER
    )
    return (
        latest.filter("fate = 'kept'")
        .select("id", inline("entries"))
        .filter("member_key IS NOT NULL")
    )


def resolve_member_names(entries: DataFrame) -> DataFrame:
    """Return each member's most frequent non-empty ``name``, breaking ties by code point order."""
    name_counts = entries.groupBy(
        *_MEMBER_KEY_COLUMNS, expr("nullif(name, '') AS name")
    ).count()
    return name_counts.groupBy(*_MEMBER_KEY_COLUMNS).agg(
        expr("min_by(name, struct(name IS NULL, -count, name)) AS name")
    )


def film_dimension_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write member and link tables for the five dimensions of ``raw_films``; return the links with member names.

    Overwrites ``<output_dir>/members`` and ``<output_dir>/links``, both partitioned by dimension.
    """
    output_path = resolve_output_dir(spark, output_dir, "dimensions")
    entries = stage_table(extract_dimension_entries(read_raw_films(spark, data_dir)))
    unique_links = entries.rows.filter("is_first").select(
        "id", *_MEMBER_KEY_COLUMNS, "position"
    )
    members = write_table(
        resolve_member_names(entries.rows),
        f"{output_path}/members",
        partition_by=["dimension"],
    )
    links = write_table(
        unique_links, f"{output_path}/links", partition_by=["dimension"]
    )
    entries.discard()
    return lookup_join(links, stage_table(members), _MEMBER_KEY_COLUMNS, "id").select(
        *unique_links.columns, "name"
    )
