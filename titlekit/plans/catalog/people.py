"""Extract people by id from nested credits. The catalog stores only names, conflating people who share one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    inline,
    lit,
    struct,
    transform,
    when,
)

from titlekit.functions.metrics import totals
from titlekit.operators.skew import lookup_join
from titlekit.plans.catalog.curate import get_latest_fetches
from titlekit.plans.catalog.records import null_unknown_figures
from titlekit.settings import DIRECTOR_JOB, RELEASED
from titlekit.sources.parquet import write_table
from titlekit.sources.scratch import resolve_output_dir, stage_table
from titlekit.sources.tables import read_raw_films


def get_current_credits(records: DataFrame) -> DataFrame:
    """Return one row per cast or crew entry in each film's latest record, with its zero-based ``position``."""

    def build_credit_array(kind: str) -> Column:
        def to_credit_struct(entry: Column, position: Column) -> Column:
            credit = struct(
                lit(kind).alias("kind"),
                position.alias("position"),
                entry["id"].alias("person_id"),
                entry["name"].alias("name"),
                entry["job" if kind == "crew" else "character"].alias("credited_as"),
                (entry["department"] if kind == "crew" else lit(None)).alias(
                    "department"
                ),
            )
            return when(entry.isNotNull(), credit)

        return coalesce(transform(f"credits.{kind}", to_credit_struct), array())

    credits = get_latest_fetches(records, "credits").select(
        "id", inline(concat(build_credit_array("cast"), build_credit_array("crew")))
    )
    return credits.filter("kind IS NOT NULL")


def build_people_directory(credits: DataFrame) -> DataFrame:
    """Return each person id with its most frequent name, film counts by role, and number of others with that name."""
    valid_credits = credits.filter("person_id IS NOT NULL")
    canonical_names = (
        valid_credits.filter("name != ''")
        .groupBy("person_id", "name")
        .count()
        .groupBy("person_id")
        .agg(expr("min(struct(-count, name)).name AS name"))
    )
    role_conditions = {
        "cast_films": "kind = 'cast'",
        "crew_films": "kind = 'crew'",
        "directed_films": f"kind = 'crew' AND credited_as = '{DIRECTOR_JOB}'",
    }
    film_counts = (
        valid_credits.groupBy("person_id", "id")
        .agg(
            *[
                expr(f"bool_or({condition}) AS {role}")
                for role, condition in role_conditions.items()
            ]
        )
        .groupBy("person_id")
        .agg(*[expr(f"count_if({role}) AS {role}") for role in role_conditions])
    )
    people = stage_table(film_counts.join(canonical_names, "person_id", "left")).rows
    shared_names = stage_table(
        people.filter("name IS NOT NULL").groupBy("name").count().filter("count > 1")
    )
    return lookup_join(people, shared_names, ["name"], "person_id", "left").selectExpr(
        "person_id", "name", *role_conditions, "coalesce(count - 1, 0) AS namesakes"
    )


def compute_credited_director_totals(records: DataFrame) -> DataFrame:
    """Aggregate released films by director id, attributing each film's full metrics to every co-director."""
    crew = arrays_zip("credits.crew.id", "credits.crew.name", "credits.crew.job")
    directors = F.filter(
        crew, lambda entry: (entry["job"] == DIRECTOR_JOB) & entry["id"].isNotNull()
    )
    films = null_unknown_figures(records).withColumn("directors", directors)
    return (
        get_latest_fetches(films, "status", "directors", "revenue_musd", "vote_average")
        .filter(col("status") == RELEASED)
        .withColumn("is_shared", expr("size(array_distinct(directors.id)) > 1"))
        .withColumn("person_id", expr("explode(array_distinct(directors.id))"))
        .groupBy("person_id")
        .agg(
            expr(
                "min(array_min(filter(directors, entry -> entry.id = person_id).name)) AS name"
            ),
            *totals("movie_count"),
            count_if("is_shared").alias("shared_count"),
            *totals("total_revenue", "mean_rating"),
        )
    )


def credits_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite ``output_dir`` with the current credits of ``raw_films`` as a flat table, and return it."""
    return write_table(
        get_current_credits(read_raw_films(spark, data_dir)),
        resolve_output_dir(spark, output_dir, "credits"),
    )


def people_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return everyone credited in ``raw_films``, with film counts and the number of others with the same name."""
    return build_people_directory(get_current_credits(read_raw_films(spark, data_dir)))


def all_credited_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return director totals from ``raw_films`` by person id, including co-directors."""
    return compute_credited_director_totals(read_raw_films(spark, data_dir))
