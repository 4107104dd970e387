"""Match manually entered credits to people in the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, create_map, explode, expr, length, lit

from titlekit.functions.names import distinct_names
from titlekit.functions.text import collation_key
from titlekit.operators.skew import lookup_join
from titlekit.sources.scratch import stage_table
from titlekit.sources.tables import film_catalog, read_table


def _explode_credits(films: DataFrame) -> DataFrame:
    """Explode each film's director and actors into (``id``, ``role``, ``name``) rows, dropping blank names."""
    names_by_role = create_map(
        lit("director"), array("director"), lit("actor"), distinct_names("cast_names")
    )
    roles = films.select("id", explode(names_by_role).alias("role", "names"))
    return roles.select("id", "role", explode("names").alias("name")).filter(
        length(collation_key("name")) > 0
    )


def resolve_names(manual_credits: DataFrame, catalog: DataFrame) -> DataFrame:
    """Resolve each manual credit to a ``catalog_name`` and a ``match`` type.

    A match is 'exact' if the name is in the catalog. Otherwise it is 'variant' if exactly one catalog name differs
    only in case, accents, character width, spaces or hyphens; 'ambiguous' if several do (the most credited is
    returned); or 'unknown'. Only distinct spellings are compared, so frequently credited people add no matching cost.
    """
    credits = _explode_credits(manual_credits)
    name_counts = stage_table(_explode_credits(catalog).groupBy("name").count()).rows
    canonical_names = name_counts.groupBy(collation_key("name").alias("loose")).agg(
        expr("min_by(name, struct(-count, name)) AS usual_name"),
        count("*").alias("spellings"),
    )
    input_names = credits.select("name").distinct().join(name_counts, "name", "left")
    matches = (
        input_names.withColumn("loose", collation_key("name"))
        .join(canonical_names, "loose", "left")
        .selectExpr(
            "name",
            "if(count > 0, name, usual_name) AS catalog_name",
            """CASE WHEN count > 0 THEN 'exact' WHEN spellings = 1 THEN 'variant' WHEN spellings > 1 THEN 'ambiguous'
            ELSE 'unknown' END AS match""",
        )
    )
    return lookup_join(credits, stage_table(matches), ["name"], "id").select(
        *credits.columns, "catalog_name", "match"
    )


def resolve_manual_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve names in ``manual_credits`` to their ``film_catalog`` spelling so films are attributed correctly."""
    return resolve_names(
        read_table(spark, data_dir, "manual_credits"), film_catalog(spark, data_dir)
    )
