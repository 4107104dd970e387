"""Approximate nearest neighbour search over shared traits, in time linear in the number of rows.

Traits are weighted by inverse document frequency, ln(all rows / rows with the trait). The similarity of two rows is
the summed weight of their shared traits divided by the geometric mean of their total weights, so a row with many
traits is not similar to everything.

Similarities are exact, but the search is approximate: only a set of candidates is scored. Each row is added to a
posting list (``file``) for each of its traits, and for trait pairs sampled by weighted MinHash, which similar rows
tend to share. Each posting list is pruned to its top k rows (``leaders``): those with the lowest total weight, where
the key contributes most. A row's candidates are the top rows that receive the most votes from its posting lists.
Posting lists are never self-joined, whatever their size.

Each row receives about a thousand votes, so votes are never exploded into rows. The top rows of the largest posting
lists are broadcast. Every other posting list is shuffled and sends each of its rows one batch of votes (``ballots``)
with everything needed for scoring. A trait is rare if its entire posting list fits in the top k, so the votes already
identify the rows that share it. Only the remaining, common traits need comparing, and they are encoded as short tags.
"""

from __future__ import annotations

import math

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode_outer,
    expr,
    first,
    isnotnull,
    isnull,
    min_by,
    transform,
    xxhash64,
)

from titlekit.operators import votes
from titlekit.operators.ranking import top_n_per_group
from titlekit.operators.skew import size_aware_join
from titlekit.operators.votes import WEIGHT_MASK
from titlekit.session import (
    BROADCAST_BYTES_CONF,
    BROADCAST_ROWS_CONF,
    limit,
    estimate_task_count,
)
from titlekit.sources.scratch import StagedTable, stage_table

# A trait's code is its hash with the low 16 bits replaced by its weight, quantized to steps of 1/2048.
_STEPS = 2048
_NUM_SAMPLES = 12

# Posting keys for a row's common traits and its sampled pairs of common traits.
_COMMON_POSTING_KEYS = f"concat(transform(tags, tag -> struct(bigint(tag) AS file, int(tag & {WEIGHT_MASK}) AS weight)), pairs)"


def find_nearest_neighbours(
    df: DataFrame,
    prominence_col: str,
    num_neighbours: int,
    top_k: int = 32,
    num_candidates: int = 100,
) -> DataFrame:
    """Return ``num_neighbours`` neighbours per ``id`` as ``position``, ``neighbour_id`` and ``similarity``, best first.

    ``traits`` is an array of distinct strings. Increasing ``top_k`` (rows kept per posting list) or ``num_candidates``
    improves recall at a higher cost. Ties are broken by higher ``prominence_col``, then by smaller id.
    """
    cloudpickle.register_pickle_by_value(votes)
    spark, top_k, num_candidates = (
        df.sparkSession,
        max(top_k, num_neighbours + 1),
        max(num_candidates, num_neighbours),
    )
    trait_hashes = transform(
        array_compact("traits"), lambda trait: xxhash64(trait)
    ).alias("traits")
    items = stage_table(
        df.select("id", col(prominence_col).alias("prominence"), trait_hashes)
    )
    ids = _assign_row_numbers(items)
    profiles = _build_profiles(items, ids, top_k)
    items.discard()
    hot_postings = _leaders_of_largest_postings(profiles, top_k)
    postings_broadcast = spark.sparkContext.broadcast(
        hot_postings.rows.toArrow().sort_by("file")
    )

    # Rows fan out heavily within each task, so small partitions must not be coalesced here.
    num_partitions = estimate_task_count(spark, profiles.count)
    grouped_votes = (
        _build_candidate_votes(profiles, hot_postings, top_k)
        .repartition(num_partitions, "number")
        .groupBy("number")
    )
    votes_df = grouped_votes.agg(
        expr(
            "collect_list(struct(rare_weight, leaders, totals, votes, shared)) AS ballots"
        )
    )
    joined_df = (
        profiles.rows.drop("rare")
        .repartition(num_partitions, "number")
        .join(votes_df, "number", "left")
    )
    posting_keys_expr = f"array_append({_COMMON_POSTING_KEYS}, struct(0L AS file, 0 AS weight)) AS files"
    queries_df = joined_df.selectExpr(
        "id", "number", "total", "tags", posting_keys_expr, "ballots"
    )

    schema = "id {id}, position int, number {number}, similarity double".format_map(
        dict(queries_df.dtypes)
    )
    nearest_df = queries_df.mapInArrow(
        lambda batches: votes.count(
            batches, postings_broadcast.value, top_k, num_candidates, num_neighbours
        ),
        schema,
    )
    neighbours_df = size_aware_join(
        nearest_df,
        ids.narrowed(ids.rows.withColumnRenamed("id", "neighbour_id")),
        "number",
    )
    return neighbours_df.select("id", "position", "neighbour_id", "similarity")


def _leaders_of_largest_postings(profiles: StagedTable, top_k: int) -> StagedTable:
    """Return the top rows of the largest posting lists, up to the broadcast limit.

    Posting list 0 covers all rows, as a fallback so that every neighbour list can be filled. The choice of lists to
    broadcast affects only where their votes are computed, never the result.
    """
    spark = profiles.rows.sparkSession
    postings_df = profiles.rows.selectExpr(
        "number", "total", "size(tags) AS length", f"inline({_COMMON_POSTING_KEYS})"
    )
    oversized_df = postings_df.groupBy("file").count().filter(f"count > {top_k}")
    hot_keys = stage_table(_most_frequent_keys(oversized_df, "file", top_k))
    top_rows_df = top_n_per_group(
        postings_df.join(broadcast(hot_keys.rows), "file"),
        ["file"],
        ["total", "number"],
        top_k,
    )
    cumulative_bytes = F.sum(expr("20 + 4 * length")).over(
        Window.orderBy(desc("count"), "file")
    )
    within_limit_df = top_rows_df.withColumn("bytes", cumulative_bytes).filter(
        col("bytes") <= 2 * limit(spark, BROADCAST_BYTES_CONF)
    )
    selected_df = within_limit_df.select("file", "number").union(
        spark.range(top_k).selectExpr("0L", "int(id)")
    )
    hot_postings = stage_table(
        profiles.rows.join(broadcast(selected_df), "number").select(
            "file", "number", "total", "tags"
        )
    )
    hot_keys.discard()
    return hot_postings


def _build_candidate_votes(
    profiles: StagedTable, hot_postings: StagedTable, top_k: int
) -> DataFrame:
    """Compute candidate votes from the posting lists that are not broadcast in ``hot_postings``.

    Votes for a pair containing a rare trait are computed within that trait's posting list.
    """
    weight_expr = f"int(code & {WEIGHT_MASK})"
    empty_array = "CAST(array() AS array<bigint>)"
    profile_cols = ["number", "total", "tags"]
    common_df = profiles.rows.selectExpr(
        *profile_cols,
        f"inline({_COMMON_POSTING_KEYS})",
        "0 AS rare_weight",
        f"{empty_array} AS partners",
    )
    non_broadcast_df = common_df.join(
        broadcast(hot_postings.rows.select("file").distinct()), "file", "anti"
    )
    rare_df = profiles.rows.selectExpr(*profile_cols, "inline(rare)")
    rare_df = rare_df.selectExpr(
        *profile_cols,
        "code AS file",
        f"{weight_expr} AS weight",
        f"{weight_expr} AS rare_weight",
        "partners",
    )
    postings_df = non_broadcast_df.unionByName(rare_df).repartition(
        estimate_task_count(rare_df.sparkSession, profiles.count), "file"
    )

    array_fields = "leaders array<{number}>, totals array<{total}>, votes array<int>, shared array<{total}>"
    schema = ("number {number}, rare_weight int, " + array_fields).format_map(
        dict(postings_df.dtypes)
    )
    sorted_df = postings_df.sortWithinPartitions("file", "total", "number")
    return sorted_df.mapInArrow(lambda batches: votes.cast(batches, top_k), schema)


def _assign_row_numbers(items: StagedTable) -> StagedTable:
    """Assign each ``id`` a consecutive, zero-based ``number`` in tie-break order."""
    ids_df = (
        items.rows.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(F.max("prominence").alias("prominence"))
    )
    position_exprs = (
        "spark_partition_id() AS part",
        "monotonically_increasing_id() AS place",
    )
    sorted_ids = stage_table(
        ids_df.orderBy(desc("prominence"), "id").selectExpr("id", *position_exprs)
    )
    partition_stats_df = sorted_ids.rows.groupBy("part").agg(
        F.min("place").alias("first"), count("*").alias("length")
    )
    offsets_df = partition_stats_df.selectExpr(
        "part", "sum(length) OVER (ORDER BY part) - length - first AS shift"
    )
    row_number = (
        (col("place") + col("shift"))
        .cast(_integer_type(sorted_ids.count))
        .alias("number")
    )
    numbered_ids = stage_table(
        sorted_ids.rows.join(broadcast(offsets_df), "part").select("id", row_number)
    )
    sorted_ids.discard()
    return numbered_ids


def _build_profiles(items: StagedTable, ids: StagedTable, top_k: int) -> StagedTable:
    """Compute each row's ``total`` weight, ``tags`` and sampled ``pairs`` of common traits, and ``rare`` traits.

    Each rare trait holds its ``code`` and, in ``partners``, the codes of the traits it was paired with.
    """
    max_common_weight = math.ceil(_STEPS * math.log(max(items.count, 1) / (top_k + 1)))
    traits_df = items.rows.select("id", explode_outer("traits").alias("trait"))
    weight_expr = f"if(trait IS NULL, 0, bigint(round({_STEPS} * ln({items.count} / coalesce(count, 1))))) AS weight"
    trait_counts = stage_table(
        traits_df.filter("trait IS NOT NULL")
        .groupBy("trait")
        .count()
        .filter("count > 1")
    )

    # A tag only has to distinguish traits of the same weight, so it needs far fewer bits than a hash.
    weights_df = trait_counts.rows.selectExpr("*", weight_expr)
    is_common = col("weight").between(1, max_common_weight)
    tag_expr = "shiftleft(bigint(row_number() OVER (PARTITION BY weight ORDER BY trait)), 16) | weight AS tag"
    tagged_df = (
        weights_df.filter(is_common)
        .selectExpr("*", tag_expr)
        .unionByName(weights_df.filter(~is_common), True)
    )
    vocabulary = stage_table(tagged_df.drop("weight"), largest=F.max("tag"))
    trait_counts.discard()

    # A few traits account for most occurrences, so broadcast them to avoid a shuffle.
    frequent_traits = stage_table(
        _most_frequent_keys(vocabulary.rows.filter("tag IS NOT NULL"), "trait", top_k)
    )
    joined_df = traits_df.join(broadcast(frequent_traits.rows), "trait", "left")
    is_resolved = isnotnull("count") | isnull("trait")
    infrequent_df = size_aware_join(
        joined_df.filter(~is_resolved).select(traits_df.columns),
        vocabulary,
        "trait",
        "left",
    )
    code_expr = (
        f"if(count > 1 AND weight > 0, trait & ~{WEIGHT_MASK}L | weight, NULL) AS code"
    )
    weighted_df = (
        joined_df.filter(is_resolved)
        .unionByName(infrequent_df)
        .selectExpr("id", "tag", weight_expr, code_expr)
    )
    tags = collect_list(
        col("tag").cast(_integer_type(vocabulary.metrics["largest"]))
    ).alias("tags")
    per_item_df = weighted_df.groupBy("id").agg(
        F.sum("weight").alias("total"), collect_list("code").alias("codes"), tags
    )

    profiles = stage_table(
        _build_trait_pairs(_with_sampled_traits(per_item_df), max_common_weight).join(
            ids.rows, "id"
        ),
        largest=F.max("total"),
    )
    vocabulary.discard()
    frequent_traits.discard()
    total = col("total").cast(_integer_type(profiles.metrics["largest"]))
    return profiles.narrowed(profiles.rows.withColumn("total", total))


def _with_sampled_traits(df: DataFrame) -> DataFrame:
    """Add ``draws``, the weighted MinHash samples of each row's ``codes``.

    Uses explode and aggregate because Spark generates code for aggregates but interprets higher-order array functions.
    """
    # Each sample picks the trait with the lowest exponentially distributed priority, using its weight as the rate.
    priority_template = f"-ln((shiftrightunsigned(xxhash64(code, {{}}), 11) + 1) / power(2, 53)) / (code & {WEIGHT_MASK})"
    samples = array(
        *[
            min_by("code", expr(priority_template.format(seed)))
            for seed in range(1, _NUM_SAMPLES + 1)
        ]
    ).alias("draws")
    first_row_arrays = [
        f"if(pos > 0, NULL, array_distinct({name})) AS {name}"
        for name in ("codes", "tags")
    ]
    passthrough_aggs = [
        first(name, ignorenulls=True).alias(name) for name in ("total", "codes", "tags")
    ]
    exploded_df = df.selectExpr(
        "*", "posexplode_outer(codes) AS (pos, code)"
    ).selectExpr("id", "total", "code", *first_row_arrays)
    return exploded_df.groupBy("id").agg(*passthrough_aggs, samples)


def _build_trait_pairs(df: DataFrame, max_common_weight: int) -> DataFrame:
    """Replace each row's ``codes`` and ``draws`` with its ``pairs`` and ``rare`` traits."""

    def is_rare(code: str) -> str:
        return f"(({code} & {WEIGHT_MASK}) > {max_common_weight})"

    is_ordered = f"if({is_rare('a')} = {is_rare('b')}, a < b, {is_rare('a')})"
    pair_expr = f"if(a != b, if({is_ordered}, array(a, b), array(b, a)), NULL)"
    sampled_pairs_expr = f"array_distinct(array_compact(zip_with(draws, slice(draws, 2, {_NUM_SAMPLES}), (a, b) -> {pair_expr}))) AS drawn"

    posting_expr = f"struct(xxhash64(two[0], two[1]) AS file, int((two[0] & {WEIGHT_MASK}) + (two[1] & {WEIGHT_MASK})) AS weight)"
    common_pairs_expr = f"transform(filter(drawn, two -> NOT {is_rare('two[0]')}), two -> {posting_expr}) AS pairs"
    partners_expr = (
        "transform(filter(drawn, two -> two[0] = code), two -> two[1]) AS partners"
    )
    rare_expr = f"transform(filter(codes, code -> {is_rare('code')}), code -> struct(code AS code, {partners_expr})) AS rare"
    return df.selectExpr("*", sampled_pairs_expr).selectExpr(
        "id", "total", "tags", common_pairs_expr, rare_expr
    )


def _most_frequent_keys(counts_df: DataFrame, key: str, top_k: int) -> DataFrame:
    """Return the keys with the highest ``count`` that fit the broadcast row limit at ``top_k`` rows per key."""
    return counts_df.orderBy(desc("count"), key).limit(
        max(limit(counts_df.sparkSession, BROADCAST_ROWS_CONF) // top_k, 1)
    )


def _integer_type(max_value: int | None) -> str:
    return "int" if (max_value or 0) < 1 << 31 else "bigint"
