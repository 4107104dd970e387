"""Partition and join the regions of the similarity join while bounding the load of each task.

An *assignment* maps a shingle set (``node``) and its text to a ``region``; ``tied`` says whether the set is linked to
the region's ``pivot``. Two assignments are compared unless their ``mask`` values share a bit: both are replicas from
other cells, both are linked to the same pivot and so already connected, or both are on the same side of a tile pair.

Oversized regions are split into Voronoi cells for as long as that shrinks them. A cell that remains oversized is a
dense cluster around its pivot, and is split by set differences from the pivot. Any remaining ones are tiled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from titlekit.llm import arrays
from titlekit.llm.jaccard_space import (
    NUM_PIVOTS,
    JaccardSpace,
    Region,
    component_labels,
    intersection_sizes,
)
from titlekit.operators.ranking import top_n_per_group
from titlekit.operators.skew import lookup_join
from titlekit.sources.scratch import stage_table

# A set's weight is one unit, plus one unit per this many shingles.
_SHINGLES_PER_UNIT = 1000

# A region is split again only if the last split shrank it to at most this fraction. The mask uses two bits per level.
_PROGRESS_RATIO = 0.75
_MAX_LEVELS = 30


@dataclass(frozen=True)
class RegionJoin:
    """Similarity join by region. With ``count_links``, no set is marked ``tied`` and each link is found exactly once."""

    space: JaccardSpace
    capacity: int
    count_links: bool

    def links(self, points: DataFrame) -> DataFrame:
        """Return edges from a ``node`` to an ``other`` in its component, with partial counts of linked ``documents``.

        ``points`` has each ``node`` with its ``text``, ``n_shingles``, ``copies`` and initial ``regions``.
        """
        weight_expr = f"1 + n_shingles / {_SHINGLES_PER_UNIT} AS weight"
        initial_exprs = [
            "0L AS mask",
            "bigint(NULL) AS pivot",
            "false AS tied",
            "double('inf') AS outer_load",
        ]
        earlier_expr = "filter(regions, other -> other < region) AS earlier"
        exploded = points.withColumn("region", explode("regions"))
        assignments = exploded.selectExpr(
            "node",
            "text",
            "copies",
            weight_expr,
            earlier_expr,
            "region",
            *initial_exprs,
        )
        finalized, pivot_edges = [], []
        for level in range(1, _MAX_LEVELS + 1):
            oversized, remaining = self._crowded(
                assignments, f"sum(weight) <= {_PROGRESS_RATIO} * min(outer_load)"
            )
            if oversized is None:
                break
            assignments = stage_table(self._voronoi_cells(oversized, level)).rows
            finalized.append(remaining)
            pivot_edges.append(
                assignments.filter("tied").selectExpr("node", "pivot", "0L")
            )
        assignments = reduce(DataFrame.union, finalized, assignments)
        if pivot_edges and not self.count_links:
            dense, assignments = self._crowded(
                assignments, "bool_or(pivot IS NOT NULL AND NOT tied)"
            )
            assignments = (
                assignments
                if dense is None
                else assignments.union(stage_table(self._by_differences(dense)).rows)
            )

        groups = self._tiled(assignments).groupBy("region", "low", "high")
        edges = _apply_per_group(
            groups,
            partial(_join_region, self.space),
            "node bigint, other bigint, documents bigint",
        )
        return reduce(DataFrame.union, pivot_edges, edges)

    def _crowded(
        self, assignments: DataFrame, condition: str
    ) -> tuple[DataFrame | None, DataFrame]:
        """Return the rows of oversized regions meeting ``condition`` with their ``load`` (or None), and the rest."""
        loads = assignments.groupBy("region").agg(
            F.sum("weight").alias("load"), expr(condition).alias("meets")
        )
        oversized = stage_table(
            loads.filter(f"load > {self.capacity} AND meets").drop("meets")
        )
        if not oversized.count:
            return None, assignments
        with_load = lookup_join(
            assignments, oversized, ["region"], "node", "left"
        ).select(*assignments.columns, "load")
        return with_load.filter("load IS NOT NULL"), with_load.filter(
            "load IS NULL"
        ).drop("load")

    def _in_shares(
        self, members: DataFrame, pivots: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        """Apply ``func`` to bounded shards of each region. Every shard gets the region's pivots (``position`` > 0)."""
        num_shards = ceil(col("load") / self.capacity)
        shard_ids = explode(sequence(lit(0), num_shards - 1))
        replicated_pivots = pivots.select(
            *members.columns, "position", shard_ids.alias("share")
        )
        sharded = replicated_pivots.union(
            members.select("*", lit(0), pmod(xxhash64("node"), num_shards))
        )
        return _apply_per_group(
            sharded.groupBy("region", "share"),
            lambda rows: func(rows.sort_by("position")),
            schema,
        )

    def _voronoi_cells(self, members: DataFrame, level: int) -> DataFrame:
        """Split regions into Voronoi cells. Sets with many duplicates tend to be originals, so are preferred pivots."""
        pivot_order = [desc("copies"), xxhash64("node", lit(level))]
        sampled = top_n_per_group(members, ["region"], pivot_order, NUM_PIVOTS)
        # Pivots are replicated to every shard, so cap their total weight at about one shard's capacity.
        cumulative = sampled.selectExpr(
            "*",
            "sum(weight) OVER (PARTITION BY region ORDER BY position) - weight AS before",
        )
        pivots = cumulative.filter(col("before") < self.capacity)
        assign_cells = partial(_assign_regions, self.space, level, not self.count_links)
        return self._in_shares(
            members, pivots, assign_cells, members.drop("load").schema.simpleString()
        )

    def _by_differences(self, members: DataFrame) -> DataFrame:
        """Split regions into subregions of sets that share a discriminating difference from the pivot."""
        pivots = members.filter("node = pivot").withColumn("position", lit(1))
        schema = "region bigint, node bigint, difference bigint, is_telling boolean"
        diffs = stage_table(
            self._in_shares(
                members, pivots, partial(_list_differences, self.space), schema
            )
        ).rows
        min_nodes = stage_table(
            diffs.filter("is_telling")
            .groupBy("region", "difference")
            .agg(F.min("node").alias("host"))
        )
        matches = lookup_join(
            diffs, min_nodes, ["region", "difference"], "node"
        ).filter("node != host")
        memberships = matches.selectExpr(
            "region", "explode(array(node, host)) AS node", "host"
        ).distinct()
        reassigned = members.join(memberships, ["region", "node"]).withColumn(
            "region", xxhash64("region", "host")
        )
        return reassigned.select(members.drop("load").columns)

    def _tiled(self, assignments: DataFrame) -> DataFrame:
        """Add the task keys ``low`` and ``high`` to each assignment: one task per region, or one per tile pair.

        Tiles of pivot-linked sets are numbered last and are never paired with each other.
        """

        def count_tiles(condition: Column) -> Column:
            return ceil(
                F.sum(when(condition, col("weight")).otherwise(0)) / self.capacity
            )

        linked_tiles = when(
            F.sum("weight") > self.capacity, count_tiles(col("tied"))
        ).otherwise(0)
        counts = assignments.groupBy("region").agg(
            count_tiles(~col("tied")).alias("loose"), linked_tiles.alias("extra")
        )
        overrides = stage_table(counts.filter("loose != 1 OR extra > 0"))
        tiled = lookup_join(assignments, overrides, ["region"], "node", "left").fillna(
            {"loose": 1, "extra": 0}
        )
        tile_expr = "if(tied AND extra > 0, loose + pmod(hash(node), extra), pmod(hash(node), loose)) AS own"
        paired_tile_expr = "explode(sequence(0, loose + if(tied, 0, extra) - 1)) AS met"
        return (
            tiled.filter("loose > 0")
            .selectExpr("*", tile_expr, paired_tile_expr)
            .withColumn(
                "mask",
                expr(
                    "mask | CASE WHEN own < met THEN 1 WHEN own > met THEN 2 ELSE 0 END"
                ),
            )
            .withColumns({"low": least("own", "met"), "high": greatest("own", "met")})
            .select(
                "node", "text", "copies", "earlier", "mask", "region", "low", "high"
            )
        )


def _apply_per_group(
    groups: GroupedData, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    return groups.applyInArrow(arrays.pickle_by_value(lambda rows: func(rows)), schema)


def _shingle_sets(space: JaccardSpace, rows: pa.Table) -> list[np.ndarray]:
    batches = arrays.rebatch_by_text_size(rows.select(["text"]).to_batches())
    return [
        shingles for batch in batches for shingles in space.shingle_sets(batch["text"])
    ]


def _assign_regions(
    space: JaccardSpace, level: int, tie: bool, rows: pa.Table
) -> pa.Table:
    region = Region(space, _shingle_sets(space, rows))
    is_pivot_candidate = rows["position"].to_numpy() > 0
    members = np.flatnonzero(~is_pivot_candidate)
    pivots, primary_cells, membership = region.voronoi(
        members, np.flatnonzero(is_pivot_candidate)
    )
    pivot_linked = np.zeros_like(membership)
    if tie:
        pivot_linked[:, :-1] = region.compare(members, pivots)[1]
    member_indices, cells = np.nonzero(membership)
    assigned = rows.take(members[member_indices])
    pivot_linked = pivot_linked[member_indices, cells]
    parent_hash = arrays.mix64(~assigned["region"].to_numpy().view(np.uint64))
    updates = {
        "region": arrays.mix64(parent_hash + cells.view(np.uint64)).view(np.int64),
        "mask": assigned["mask"].to_numpy()
        | ((cells != primary_cells[member_indices]) + 2 * pivot_linked) << 2 * level,
        "pivot": rows["node"].take(
            pa.array(np.append(pivots, 0)[cells], mask=cells == len(pivots))
        ),
        "tied": pivot_linked,
        "outer_load": assigned["load"],
    }
    return pa.table(
        {
            name: assigned[name]
            for name in ("node", "text", "copies", "weight", "earlier")
        }
        | updates
    )


def _list_differences(space: JaccardSpace, rows: pa.Table) -> pa.Table:
    sets = _shingle_sets(space, rows)
    differences, prefix_lengths = zip(
        *[space.differences(shingles, pivot=sets[-1]) for shingles in sets]
    )
    row_indices, positions = arrays.enumerate_segments(
        np.array([len(diff) for diff in differences])
    )
    exploded = rows.select(["region", "node"]).take(row_indices)
    exploded = exploded.append_column(
        "difference", [np.concatenate(differences).view(np.int64)]
    )
    return exploded.append_column(
        "is_telling", [positions < np.array(prefix_lengths)[row_indices]]
    )


def _join_region(space: JaccardSpace, rows: pa.Table) -> pa.Table:
    nodes = rows["node"].to_numpy()
    masks = rows["mask"].to_numpy()
    eligible = (masks[:, None] & masks == 0) & (nodes[:, None] != nodes)
    # A pair that shares several initial regions is compared only in the first one.
    earlier_regions = rows["earlier"].to_numpy()
    eligible &= intersection_sizes(earlier_regions, earlier_regions) == 0
    adjacency = (
        Region(space, _shingle_sets(space, rows)).links(np.arange(len(nodes)), eligible)
        if eligible.any()
        else eligible
    )
    roots = nodes[component_labels(adjacency)]
    doc_counts = adjacency @ rows["copies"].to_numpy()
    return pa.table({"node": nodes, "other": roots, "documents": doc_counts}).filter(
        adjacency.any(axis=1)
    )
