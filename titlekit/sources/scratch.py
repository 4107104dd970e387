"""Intermediate tables staged in the cluster's shared checkpoint directory.

Staging a result truncates its lineage in a way that survives executor loss, and measures its actual size,
which determines whether it can be broadcast.
"""

from __future__ import annotations

import tempfile
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from titlekit.functions.sizes import estimate_row_bytes
from titlekit.session import BROADCAST_BYTES_CONF, BROADCAST_ROWS_CONF, is_local, limit
from titlekit.sources.folders import TempFolder

# Parquet compresses repeated values heavily, so also cap in-memory size at this multiple of the broadcast byte limit.
_MAX_EXPANSION_FACTOR = 8


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="titlekit-"))
    return sc.getCheckpointDir()


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a new path for the job under the scratch root."""
    return (
        output_dir.rstrip("/")
        if output_dir
        else TempFolder(spark, get_scratch_root(spark), job_name).path
    )


@dataclass(frozen=True)
class StagedTable:
    """A materialized intermediate table and the metrics collected while writing it."""

    rows: DataFrame
    count: int
    memory_bytes: int
    metrics: dict[str, Any]
    folder: TempFolder

    def fits_broadcast(self) -> bool:
        max_rows, max_bytes = (
            limit(self.rows.sparkSession, conf_key)
            for conf_key in (BROADCAST_ROWS_CONF, BROADCAST_BYTES_CONF)
        )
        return (
            self.count <= max_rows
            and self.memory_bytes <= _MAX_EXPANSION_FACTOR * max_bytes
            and self.folder.size() <= max_bytes
        )

    def narrowed(self, rows: DataFrame) -> StagedTable:
        """Return a copy with a subset of this table's rows or columns, keeping the measured size as an upper bound."""
        return replace(self, rows=rows)

    def discard(self) -> None:
        """Delete the staged files before the application exits. ``rows`` must not be read afterwards."""
        self.folder.remove()


def stage_table(rows: DataFrame, **metrics: Column) -> StagedTable:
    """Materialize ``rows`` under the scratch root, collecting the aggregates in ``metrics`` in the same pass.

    The table is deleted when the application exits.
    """
    spark = rows.sparkSession
    folder = TempFolder(spark, get_scratch_root(spark), "staged")
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    size_cols = expr("count(*) AS row_count"), expr(
        f"zeroifnull(sum({estimate_row_bytes(rows.schema)})) AS memory_bytes"
    )
    rows.observe(observation, *size_cols, *metric_cols).write.parquet(folder.path)
    folder.remove_at_exit()
    observed = observation.get
    staged_df = spark.read.schema(rows.schema).parquet(folder.path)
    return StagedTable(
        staged_df,
        observed.pop("row_count"),
        observed.pop("memory_bytes"),
        observed,
        folder,
    )


def read_staged_tables(tables: Sequence[StagedTable]) -> DataFrame:
    """Read several staged tables with the same schema in a single scan."""
    first_df = tables[0].rows
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *[table.folder.path for table in tables]
    )
