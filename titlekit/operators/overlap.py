"""Exact set overlap joins that use prefix filtering to avoid generating most pairs.

Both operators take rows with a unique ``id`` and an array ``members`` of distinct values.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
)

from titlekit.operators.skew import Salt, lookup_join
from titlekit.session import HOT_KEY_ROWS_CONF, limit
from titlekit.sources.scratch import StagedTable, stage_table

_TILE_SIDE = 512


def find_recurring_pairs(sets: DataFrame, amount_col: str) -> DataFrame:
    """Return pairs ``member_a < member_b`` that co-occur in at least two sets, with ``count`` and summed ``total``.

    Such a pair still shares a set after each member's largest set is excluded. Pairs are therefore generated
    only from the remaining memberships, which prunes members that occur once and most of every very large set.
    Only the smaller of the two excluded sets can contain both members, and a single lookup checks for that.
    """
    sets = stage_table(sets.select("id", "members", amount_col)).rows
    memberships = sets.select(
        "id",
        F.size("members").alias("size"),
        col(amount_col).alias("amount"),
        explode("members").alias("member"),
    )
    member_stats = memberships.groupBy("member").agg(
        expr("max(struct(size, id)) AS largest"), expr("count(*) AS uses")
    )
    recurring_members = stage_table(member_stats.filter("uses > 1").drop("uses"))
    remaining = stage_table(
        lookup_join(memberships, recurring_members, ["member"], "id").filter(
            "id != largest.id"
        )
    )
    recurring_members.discard()

    pair_counts = (
        _generate_pairs(remaining.rows)
        .groupBy(
            expr("a.member AS partner"),
            expr("a.largest.id AS id"),
            expr("b.member AS member"),
        )
        .agg(expr("count(*) AS count"), expr("sum(amount) AS total"))
    )
    return (
        pair_counts.join(memberships.hint("merge"), ["id", "member"], "left")
        .selectExpr(
            "least(partner, member) AS member_a",
            "greatest(partner, member) AS member_b",
            "count + int(size IS NOT NULL) AS count",
            "coalesce(total + amount, total, amount) AS total",
        )
        .filter("count > 1")
    )


def _generate_pairs(memberships: DataFrame) -> DataFrame:
    """Generate the member pairs within each set, where ``a`` is the member with the smaller excluded set.

    The self-join is partitioned into square tiles of bounded size to distribute a large set across tasks.
    """
    tiles_per_side = ceil(col("size") / _TILE_SIDE).cast("int")
    tile_index = pmod(F.hash("member"), tiles_per_side)
    all_indices = explode(sequence(lit(0), tiles_per_side - 1))
    entry = struct("largest", "member")
    left_df = memberships.select(
        "id",
        tile_index.alias("row"),
        all_indices.alias("column"),
        entry.alias("a"),
        "amount",
    )
    right_df = memberships.select(
        "id", all_indices.alias("row"), tile_index.alias("column"), entry.alias("b")
    )
    return left_df.join(right_df.hint("merge"), ["id", "row", "column"]).filter("a < b")


def find_similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Return every pair of rows whose sets have a Jaccard ``similarity`` of at least ``threshold``.

    Structs ``a`` and ``b`` hold each row's columns other than ``members``, with ``a.id < b.id``. ``shared`` is the
    intersection size. Identical sets are deduplicated before comparison.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"A similarity threshold must be above 0 and at most 1, not {threshold}."
        )
    row_struct = struct(*[name for name in sets.columns if name != "members"]).alias(
        "row"
    )
    sets = sets.withColumn("members", sort_array("members"))
    distinct_sets = stage_table(
        sets.groupBy("members").agg(
            F.min("id").alias("set_id"), count("*").alias("copies")
        )
    )
    rows_by_set = stage_table(
        lookup_join(sets, distinct_sets, ["members"], "id").select(
            "set_id", "id", row_struct
        )
    )

    exact_matches = distinct_sets.rows.filter(
        "copies > 1 AND size(members) > 0"
    ).selectExpr(
        "set_id AS set_a",
        "set_id AS set_b",
        "size(members) AS shared",
        "1D AS similarity",
    )
    exact_threshold = Fraction(str(threshold))
    pairs = _verify_candidates(
        stage_table(_generate_candidates(distinct_sets.rows, exact_threshold)),
        distinct_sets.rows,
        exact_threshold,
    ).union(exact_matches)

    salt = _salt_for_self_join(rows_by_set, "set_id")
    for side in ("a", "b"):
        pairs = salt.on(f"set_{side}").join(
            rows_by_set.rows.toDF(f"set_{side}", f"id_{side}", side),
            pairs,
            f"id_{side}",
        )
    return pairs.filter("set_a != set_b OR id_a < id_b").selectExpr(
        "if(id_a < id_b, a, b) AS a",
        "if(id_a < id_b, b, a) AS b",
        "shared",
        "similarity",
    )


def _is_similar(
    overlap: Column, size_a: Column, size_b: Column, threshold: Fraction
) -> Column:
    """Check whether the given set sizes and overlap meet the Jaccard threshold, using exact integer arithmetic."""
    union_size = size_a + size_b - overlap
    return (
        overlap.cast("bigint") * threshold.denominator
        >= union_size.cast("bigint") * threshold.numerator
    )


def _generate_candidates(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate candidate pairs with PPJoin (Xiao et al., 2008): similar sets must share one of their rarest members.

    Given the rarest member that two sets share, every other shared member must be at least as frequent.
    ``at_most`` is the resulting upper bound on the overlap, and matches whose bound is too low are pruned.
    """
    memberships = sets.select(
        "set_id", F.size("members").alias("size"), explode("members").alias("member")
    )
    shared_members = stage_table(
        memberships.groupBy("member").count().filter("count > 1")
    )
    frequency_window = Window.partitionBy("set_id").orderBy(desc("count"), "member")
    max_overlap = col("at_most")
    size = col("size")

    # Best case for the prefix filters: a smaller match has only these members, and a larger one has this set's size.
    prefixes = stage_table(
        lookup_join(memberships, shared_members, ["member"], "set_id")
        .select(
            "member",
            "set_id",
            "size",
            row_number().over(frequency_window).alias("at_most"),
        )
        .filter(_is_similar(max_overlap, size, max_overlap, threshold))
    )
    shared_members.discard()
    larger_df = prefixes.rows.toDF("member", "set_b", "size_b", "at_most_b")
    smaller_df = prefixes.rows.filter(_is_similar(max_overlap, size, size, threshold))

    return (
        _salt_for_self_join(prefixes, "member")
        .join(
            larger_df,
            smaller_df.toDF("member", "set_a", "size_a", "at_most_a"),
            "set_b",
        )
        .filter("size_a < size_b OR (size_a = size_b AND set_a < set_b)")
        .filter(
            _is_similar(
                least("at_most_a", "at_most_b"), col("size_a"), col("size_b"), threshold
            )
        )
        .select("set_a", "set_b")
        .distinct()
    )


def _verify_candidates(
    candidates: StagedTable, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the candidates whose full sets meet the threshold, with their ``shared`` count and ``similarity``."""
    pairs = candidates.rows
    for side, other_side in ("ab", "ba"):
        members = sets.select("set_id", "members").toDF(f"set_{side}", side)
        pairs = Salt.find(candidates, [f"set_{side}"]).join(
            pairs, members, f"set_{other_side}"
        )
    return (
        pairs.withColumn("shared", F.size(array_intersect("a", "b")))
        .filter(_is_similar(col("shared"), F.size("a"), F.size("b"), threshold))
        .selectExpr(
            "set_a",
            "set_b",
            "shared",
            "shared / (size(a) + size(b) - shared) AS similarity",
        )
    )


def _salt_for_self_join(table: StagedTable, key: str) -> Salt:
    """Detect hot keys using the square root of the usual row limit, since self-join output is quadratic per key."""
    return Salt.find(
        table, [key], math.isqrt(limit(table.rows.sparkSession, HOT_KEY_ROWS_CONF))
    )
