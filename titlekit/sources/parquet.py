"""The Parquet sink used for all stored results."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when

from titlekit.sources.folders import Folder

log = logging.getLogger(__name__)


class WriteError(RuntimeError):
    """Raised when a table cannot be written. The message includes the path and the cause."""


def write_table(
    df: DataFrame,
    path: str,
    *,
    partition_by: Sequence[str] = (),
    keep_other_partitions: bool = False,
) -> DataFrame:
    """Overwrite ``path`` with gzip Parquet and return a DataFrame that reads the written table.

    ``keep_other_partitions`` enables dynamic partition overwrite, which replaces only the partitions present in ``df``.
    """
    options = {
        "compression": "gzip",
        "partitionOverwriteMode": "dynamic" if keep_other_partitions else "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    try:
        df.write.options(**options).parquet(
            path, mode="overwrite", partitionBy=list(partition_by) or None
        )
    except Exception as exc:
        log.exception("Could not write %s", path)
        raise WriteError(f"Could not write {path}: {exc}") from exc
    log.info("Wrote %s", path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_split(
    df: DataFrame, path: str, condition: Column, pass_label: str, fail_label: str
) -> tuple[DataFrame, DataFrame]:
    """Overwrite ``path`` with ``df`` split by ``condition`` into ``result=<pass_label>`` and ``result=<fail_label>``.

    ``df`` is computed once. Both partitions are created, even if empty, and are read back and returned.
    """
    spark = df.sparkSession
    labeled_df = df.withColumn(
        "result", when(condition, pass_label).otherwise(fail_label)
    )
    written_df = write_table(labeled_df, path, partition_by=["result"])

    def read_or_create_partition(label: str) -> DataFrame:
        partition_path = f"{path}/result={label}"
        if Folder(spark, partition_path).exists():
            return spark.read.schema(df.schema).parquet(partition_path)
        return write_table(written_df.drop("result").limit(0), partition_path)

    return read_or_create_partition(pass_label), read_or_create_partition(fail_label)
