"""Iterative algorithms on a bipartite graph of groups and their members.

The input has one row per group: a unique ``id`` and an array of distinct ``members``. The algorithms traverse
group-member edges and never materialize the member pairs within a group. A member may belong to any number of
groups; hot keys are salted. Intermediate results are staged to shared storage, so executor loss is cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
)

from titlekit.operators.skew import Salt, lookup_join
from titlekit.session import estimate_task_count
from titlekit.sources.scratch import StagedTable, read_staged_tables, stage_table

_WALK_STEPS_PER_WRITE = 2


def _membership_edges(groups: DataFrame, *extra_cols: str) -> DataFrame:
    return groups.select("id", explode("members").alias("member"), *extra_cols)


def hop_distances(groups: DataFrame, source: str) -> DataFrame:
    """Return each ``member`` with its shortest ``distance`` from ``source`` in group hops, or null if unreachable.

    Uses breadth-first search. The edges are staged once, and each level stages only the newly reached members.
    """
    edges = stage_table(_membership_edges(groups))
    return (
        edges.rows.select("member")
        .distinct()
        .join(read_staged_tables(_bfs_levels(edges, source)), "member", "left")
    )


def _bfs_levels(edges: StagedTable, source: str) -> list[StagedTable]:
    """Return the members at each BFS level. The edges are partitioned once per direction and never reshuffled.

    Each group is visited by at most two levels, so the total shuffle volume is a small multiple of the edge count.
    The graph is undirected, so only the last two levels need to be checked for already visited members.
    """
    salt = Salt.find(edges, ["member"])
    num_partitions = estimate_task_count(edges.rows.sparkSession, edges.count)

    def repartition_and_sort(df: DataFrame, *keys: str) -> DataFrame:
        return df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)

    by_member = repartition_and_sort(
        salt.scatter(edges.rows, "id"), *salt.join_keys
    ).persist()
    by_group = repartition_and_sort(edges.rows, "id").persist()
    levels = []
    new_members = edges.rows.filter(col("member") == source).select("member").distinct()
    try:
        # Materialize the caches first; until then Spark ignores their partitioning and sort order.
        by_member.count()
        by_group.count()
        while True:
            levels.append(
                frontier := stage_table(
                    new_members.withColumn("distance", lit(len(levels)))
                )
            )
            if not frontier.count:
                return levels
            salted_frontier = repartition_and_sort(
                salt.replicate(frontier.rows.select("member")), *salt.join_keys
            )
            group_ids = by_member.join(
                salted_frontier.hint("merge"), salt.join_keys, "semi"
            ).select("id")
            neighbours = (
                by_group.join(
                    repartition_and_sort(group_ids, "id").hint("merge"), "id", "semi"
                )
                .select("member")
                .distinct()
            )
            new_members = neighbours.join(
                read_staged_tables(levels[-2:]), "member", "anti"
            )
    finally:
        by_member.unpersist()
        by_group.unpersist()


def find_connected_groups(groups: DataFrame) -> DataFrame:
    """Return a connected component ``label`` for each group that shares a member with another group.

    For each shared member, the groups containing it are linked to the one with the smallest id.
    """
    memberships = _membership_edges(groups)
    shared_members = stage_table(
        memberships.groupBy("member")
        .agg(F.min("id").alias("other"), count("*").alias("uses"))
        .filter("uses > 1")
    )
    edges = stage_table(
        _symmetrize_edges(lookup_join(memberships, shared_members, ["member"], "id"))
    )
    shared_members.discard()
    return _contract_graph(edges)


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return a component ``label`` for each ``id`` connected to another vertex by an (``id``, ``other``) edge."""
    return _contract_graph(stage_table(_symmetrize_edges(edges)))


def _contract_graph(edges: StagedTable) -> DataFrame:
    """Label components by repeatedly merging each vertex into the vertex with the lowest hash within two hops.

    The graph shrinks by a constant factor per iteration, so even a long chain converges in O(log n) iterations.
    """
    label_maps: list[StagedTable] = []
    while edges.count:
        salt = Salt.find(edges, ["other"])
        label_map = stage_table(
            _min_label_within_two_hops(edges.rows, salt, seed=len(label_maps))
        )
        label_maps.append(label_map)
        contracted = stage_table(
            _symmetrize_edges(_relabel_edges(edges.rows, label_map.rows, salt))
        )
        edges.discard()
        edges = contracted
    return (
        _resolve_final_labels(label_maps)
        if label_maps
        else edges.rows.toDF("id", "label")
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("id != other")
        .selectExpr("stack(2, id, other, other, id) AS (id, other)")
        .distinct()
    )


def _min_label_within_two_hops(edges: DataFrame, salt: Salt, seed: int) -> DataFrame:
    """Map each vertex to its merge target, ``label``: the vertex with the lowest hash within two hops."""
    min_endpoint = expr(
        f"if(xxhash64(id, {seed}) < xxhash64(other, {seed}), id, other)"
    )
    min_label = expr(f"min_by(label, xxhash64(label, {seed})) AS label")
    one_hop_labels = (
        edges.withColumn("label", min_endpoint).groupBy("other").agg(min_label)
    )
    return salt.join(edges, one_hop_labels, "id").groupBy("id").agg(min_label)


def _relabel_edges(edges: DataFrame, label_map: DataFrame, salt: Salt) -> DataFrame:
    """Return each undirected edge once, with its endpoints replaced by their labels.

    The input edges are symmetric, so the same salt works for both join keys.
    """
    partly_labelled = salt.join(
        edges.filter("id < other"), label_map.toDF("other", "other_label"), "id"
    )
    return (
        salt.on("id")
        .join(partly_labelled, label_map, "other")
        .selectExpr("label AS id", "other_label AS other")
    )


def _resolve_final_labels(label_maps: Sequence[StagedTable]) -> DataFrame:
    """Resolve the final label of each vertex in the first mapping by applying all subsequent mappings."""
    first, *rest = label_maps
    if not rest:
        return first.rows
    final_labels = stage_table(_resolve_final_labels(rest).toDF("label", "final_label"))
    joined_df = lookup_join(first.rows, final_labels, ["label"], "id", "left")
    return joined_df.selectExpr("id", "coalesce(final_label, label) AS label")


def compute_pagerank(
    groups: DataFrame, num_iterations: int, damping: float
) -> DataFrame:
    """Return each ``member`` with its ``degree`` and PageRank ``score`` after exactly ``num_iterations`` iterations.

    In each iteration, members split their score across their groups, and groups redistribute it to their members.
    Members are first mapped to numeric ids to keep names out of the repeated shuffles. The scores sum to 1.
    """
    degrees = (
        _membership_edges(groups).groupBy("member").agg(count("*").alias("degree"))
    )
    members = stage_table(degrees.withColumn("number", monotonically_increasing_id()))
    edges = stage_table(
        lookup_join(_membership_edges(groups), members, ["member"], "id").select(
            "id", "number"
        )
    )
    scores = _iterate_pagerank(
        edges,
        members.rows.selectExpr("number", "degree", "1D AS score"),
        num_iterations,
        damping,
    )
    edges.discard()
    member_scores = members.rows.join(scores.drop("degree"), "number")
    return member_scores.select(
        "member", "degree", (col("score") / max(members.count, 1)).alias("score")
    )


def _iterate_pagerank(
    edges: StagedTable, scores: DataFrame, num_iterations: int, damping: float
) -> DataFrame:
    """Run PageRank on scores with a mean of 1. The edges are partitioned once per direction and never reshuffled."""
    salt = Salt.find(edges, ["number"])
    num_partitions = estimate_task_count(scores.sparkSession, edges.count)
    by_member = (
        salt.scatter(edges.rows, "id")
        .repartition(num_partitions, *salt.join_keys)
        .persist()
    )
    by_group = edges.rows.repartition(num_partitions, "id").persist()

    def update_scores(previous_scores: DataFrame) -> DataFrame:
        contribs = salt.replicate(
            previous_scores.selectExpr("number", "score / degree AS offer")
        )
        edge_contribs = by_member.join(
            contribs.repartition(num_partitions, *salt.join_keys).hint("shuffle_hash"),
            salt.join_keys,
        )
        group_contribs = (
            edge_contribs.repartition(num_partitions, "id")
            .groupBy("id")
            .agg(avg("offer").alias("share"))
        )
        incoming = by_group.join(group_contribs.hint("shuffle_hash"), "id").groupBy(
            "number"
        )
        return incoming.agg(
            count("*").alias("degree"),
            (1 - damping + damping * F.sum("share")).alias("score"),
        )

    checkpoints: list[StagedTable] = []
    try:
        for remaining in reversed(range(num_iterations)):
            scores = update_scores(scores)
            if remaining % _WALK_STEPS_PER_WRITE == 0:
                checkpoints.append(stage_table(scores))
                scores = checkpoints[-1].rows
                if len(checkpoints) > 1:
                    checkpoints.pop(0).discard()
    finally:
        by_member.unpersist()
        by_group.unpersist()
    return scores
