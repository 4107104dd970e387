"""Exact self-join of documents on the Jaccard similarity of their word shingles, implemented as a metric-space join.

1. Documents with identical shingle sets collapse into one point, so duplicates cost no more than one document.
2. Unrelated texts are all at distance 1 from any pivot, so random pivots cannot separate them. Initial regions
   therefore come from signatures that every linked pair shares: each point is assigned to the region of the first
   point that has one of its signatures. A point that shares none has no links, and its text is never shuffled.
3. An oversized region is split into the Voronoi cells of pivots sampled from it. Points within the triangle-inequality
   window of a later cell are replicated there, and cells are split recursively, across tasks and then within them.
4. Tasks emit a spanning forest of their links instead of pairs, and the forests are merged into connected components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, monotonically_increasing_id

from titlekit.llm import arrays
from titlekit.llm.common_grams import CommonGrams, find_common_grams
from titlekit.llm.corpus import key_documents, restore_columns, join_results
from titlekit.llm.jaccard_space import FIRST_COMMON_SIGNATURE, JaccardSpace
from titlekit.llm.regions import RegionJoin
from titlekit.llm.screening import bloom_filter_join
from titlekit.operators.graph import find_connected_components
from titlekit.operators.skew import lookup_join
from titlekit.sources.scratch import StagedTable, stage_table

_COMMON_GRAM_SAMPLE_HITS = 4


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Text is tokenized on ASCII whitespace, with A to Z lowercased. A text under ``width`` words is one shingle, and
    long texts are never truncated. A null or blank text has an empty set and no links. Duplicate rows are linked to
    each other, and rows that share only their id are distinct documents. Rows with a null id are included and sort
    last. ``region_size`` is the approximate number of documents compared per task; it does not affect the result.
    """

    width: int = 5
    threshold: float = 0.8
    region_size: int = 512

    def components(self, docs: DataFrame, count_links: bool = False) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its component.

        ``count_links`` adds ``n_links``, the number of other rows directly linked to it. This is expensive for large
        near-duplicate clusters, because members linked to the same pivot are otherwise not compared with each other.
        """
        members = self._members(docs, count_links)
        count_cols = ["n_links"] if count_links else []
        return members.selectExpr(
            "key.doc_id",
            "n_shingles",
            "coalesce(leader, key).doc_id AS component_id",
            *count_cols,
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return the row with the smallest id in each connected component, unchanged.

        Ties are broken by the hash of the text and then by the remaining columns.
        """
        clustered = self._members(docs, count_links=False).filter("leader IS NOT NULL")
        leader_flags = stage_table(
            clustered.selectExpr("key", "key = leader AS leads").distinct()
        )
        flagged = join_results(key_documents(docs), leader_flags)
        leaders = (
            flagged.filter("leads")
            .groupBy("key")
            .agg(expr("min_by(row, string(row)) AS row"))
        )
        return restore_columns(
            flagged.filter("leads IS NULL").select("row").union(leaders.select("row"))
        )

    def _members(self, docs: DataFrame, count_links: bool) -> DataFrame:
        """Return each row's ``key``, ``n_shingles``, ``n_links`` and, if linked, the smallest key in its component."""
        space = JaccardSpace(self.width, Fraction(self.threshold).limit_denominator())
        texts = key_documents(docs).drop("row")
        common = find_common_grams(
            texts,
            space.shingle_sets,
            self.region_size // 2 + 1,
            _COMMON_GRAM_SAMPLE_HITS,
        )
        schema = (
            texts.drop("text").schema.toDDL()
            + ", n_shingles bigint, digest binary, signatures array<bigint>"
        )
        profiled = texts.mapInArrow(
            arrays.pickle_by_value(partial(_profile_documents, space, common)), schema
        )
        profiles = stage_table(
            profiled.withColumn("number", monotonically_increasing_id())
        ).rows

        first_doc = expr("min(struct(key, number)) AS first")
        groups = (
            profiles.filter("n_shingles > 0")
            .groupBy("digest", "n_shingles")
            .agg(first_doc, expr("count(*) copies"))
        )
        sets = stage_table(
            groups.selectExpr(
                "digest", "n_shingles", "copies", "first.key", "first.number AS node"
            )
        ).rows
        signatures = _representative_signatures(profiles, sets)
        initial_regions = stage_table(
            _initial_regions(signatures).join(sets.drop("digest"), "node")
        )
        points = stage_table(
            bloom_filter_join(texts, initial_regions, "key")
            .drop("key")
            .dropDuplicates(["node"])
        )
        links = stage_table(
            RegionJoin(space, self.region_size, count_links).links(points.rows)
        ).rows
        points.discard()

        summaries = _summarize_components(sets, links)
        rows = profiles.select("key", "n_shingles", "digest", "number")
        return lookup_join(rows, summaries, ["digest"], "number", "left").fillna(
            {"n_links": 0}
        )


def _profile_documents(
    space: JaccardSpace, common: CommonGrams, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_text_size(batches):
        sets = space.shingle_sets(batch["text"])
        signatures = [space.signatures(shingles, common) for shingles in sets]
        offsets = arrays.lengths_to_offsets(
            np.array([len(doc_signatures) for doc_signatures in signatures])
        )
        yield pa.record_batch(
            {
                "key": batch["key"],
                "n_shingles": [len(shingles) for shingles in sets],
                "digest": [
                    hashlib.blake2b(shingles, digest_size=16).digest()
                    for shingles in sets
                ],
                "signatures": pa.ListArray.from_arrays(
                    offsets, np.concatenate(signatures)
                ),
            }
        )


def _representative_signatures(profiles: DataFrame, sets: DataFrame) -> DataFrame:
    """Return one row per ``node`` and ``signature``, keeping only one representative of each distinct shingle set."""
    duplicates = stage_table(sets.filter("copies > 1").select("digest", "node"))
    distinct = lookup_join(profiles, duplicates, ["digest"], "number", "left").filter(
        "node IS NULL OR node = number"
    )
    return distinct.selectExpr("number AS node", "explode(signatures) AS signature")


def _initial_regions(signatures: DataFrame) -> DataFrame:
    """Return each ``node`` that shares a signature, with its ``regions``: the smallest node per shared signature.

    Signatures with a rare shingle occur in few sets, so one shuffle groups them. The other signatures can be hot keys.
    A region whose smallest node is in an earlier region is merged into it, so most near-duplicates are compared once.
    """
    is_common = col("signature") >= FIRST_COMMON_SIGNATURE
    rare = signatures.filter(~is_common).withColumn(
        "region", F.min("node").over(Window.partitionBy("signature"))
    )
    counts = (
        signatures.filter(is_common)
        .groupBy("signature")
        .agg(expr("min(node) region"), expr("count(*) holders"))
    )
    shared = stage_table(counts.filter("holders > 1").drop("holders"))
    assignments = rare.unionByName(
        lookup_join(signatures.filter(is_common), shared, ["signature"], "node")
    )
    edges = stage_table(
        assignments.filter("node != region").select("node", "region").distinct()
    ).rows
    parent_regions = stage_table(
        edges.groupBy("node").agg(F.min("region")).toDF("region", "host")
    )
    merged = lookup_join(edges, parent_regions, ["region"], "node", "left")
    endpoints = merged.selectExpr(
        "explode(array(node, region)) AS node", "coalesce(host, region) AS region"
    )
    return (
        endpoints.distinct()
        .groupBy("node")
        .agg(collect_list("region").alias("regions"))
    )


def _summarize_components(sets: DataFrame, links: DataFrame) -> StagedTable:
    """Return the ``leader`` and per-document ``n_links`` for each shingle set that has duplicates or links."""
    labels = find_connected_components(links.selectExpr("node AS id", "other")).toDF(
        "node", "label"
    )
    counts = links.groupBy("node").agg(F.sum("documents").alias("documents"))
    joined = (
        sets.join(labels, "node", "left")
        .filter("copies > 1 OR label IS NOT NULL")
        .join(counts, "node", "left")
    )
    n_links_expr = "copies - 1 + coalesce(documents, 0) AS n_links"
    labeled = stage_table(
        joined.selectExpr(
            "digest", "key", "coalesce(label, node) AS label", n_links_expr
        )
    ).rows
    leaders = stage_table(labeled.groupBy("label").agg(F.min("key").alias("leader")))
    return stage_table(
        lookup_join(labeled, leaders, ["label"], "digest").select(
            "digest", "leader", "n_links"
        )
    )
