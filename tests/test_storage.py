"""Tests for the Parquet sink, staged tables and versioned tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.rows import make_df, sorted_tuples
from titlekit.schemas import LONG, STRING, record
from titlekit.session import BROADCAST_BYTES_CONF
from titlekit.sources.parquet import WriteError, write_split, write_table
from titlekit.sources.scratch import get_scratch_root, stage_table
from titlekit.sources.versioned import KeyedTable, VersionedTable

ID_SCHEMA = record(id=LONG)


def ids(df):
    return [row_id for (row_id,) in sorted_tuples(df, "id")]


def make_failing_df(spark):
    return spark.range(0, 4, numPartitions=2).selectExpr(
        "if(id < 3, id, raise_error('disk full')) AS id"
    )


def test_failed_write_is_logged_and_reports_path_and_cause(spark, tmp_path, caplog):
    with pytest.raises(WriteError, match=f"(?s){tmp_path}/out.*disk full"):
        write_table(make_failing_df(spark), f"{tmp_path}/out")
    assert f"Could not write {tmp_path}/out" in caplog.text


def test_write_split_overwrites_both_tables_even_if_one_is_empty(spark, tmp_path):
    write_split(spark.range(4), str(tmp_path), col("id") < 2, "low", "high")
    write_split(spark.range(1), str(tmp_path), col("id") < 2, "low", "high")
    assert [
        ids(spark.read.parquet(f"{tmp_path}/result={name}")) for name in ("low", "high")
    ] == [[0], []]


def test_staging_writes_to_scratch_root_and_collects_metrics(spark, configure):
    staged = stage_table(spark.range(100), total=F.sum("id"))
    assert staged.folder.path.startswith(get_scratch_root(spark))
    assert (staged.count, staged.metrics, staged.fits_broadcast()) == (
        100,
        {"total": 4950},
        True,
    )
    configure(BROADCAST_BYTES_CONF, "10")
    assert not staged.fits_broadcast()
    staged.discard()
    assert not staged.folder.exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_scratch_root(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "/shared"}, sparkContext=cluster_context
            )
        )
        == "/shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=cluster_context))


def test_failed_or_partial_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ID_SCHEMA)
    table.replace(spark.range(1), 0)
    with pytest.raises(WriteError):
        table.replace(make_failing_df(spark), 1)
    assert ids(table.read()) == [0]

    # Simulate a killed writer, which leaves data files but no _SUCCESS marker.
    table.replace(spark.range(5), 1)
    (marker,) = tmp_path.glob("steps-*-00000001-*/_SUCCESS")
    marker.unlink()
    assert (ids(table.read()), table.next_step()) == ([0], 1)


def test_append_is_idempotent_per_step_even_with_compaction(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ID_SCHEMA)
    for step in [0, 0, 1, 2, 3, 4, 5, 6, 7, 7, 8, 9]:
        table.append(spark.range(step, step + 1, numPartitions=1), step)
    assert ids(table.read()) == list(range(10))
    assert ids(table.read(before=9)) == list(range(9))
    assert len(list(tmp_path.glob("steps-*"))) == 3


def test_writer_preserves_files_from_previous_runs(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), ID_SCHEMA).replace(spark.range(1), 0)
    previous_dirs = list(tmp_path.glob("steps-*"))
    reopened_table = VersionedTable(spark, str(tmp_path), ID_SCHEMA)
    for step in (1, 2, 3):
        reopened_table.replace(spark.range(step), step)
    assert previous_dirs and all(map(Path.exists, previous_dirs))


def test_upsert_inserts_updates_and_deletes(spark, tmp_path):
    schema = record(id=LONG, name=STRING)
    table = KeyedTable(spark, str(tmp_path), schema, ["id"])
    table.upsert(make_df(spark, schema, [(1, "kept"), (2, "old"), (3, "doomed")]), 0)
    table.upsert(
        make_df(spark, schema, [(2, "new"), (3, None), (4, "added")]),
        1,
        delete_where="name IS NULL",
    )
    assert sorted_tuples(table.read()) == [(1, "kept"), (2, "new"), (4, "added")]


def test_bucketed_read_prunes_unneeded_buckets(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ID_SCHEMA, bucket_by="id", buckets=8)
    table.append(spark.range(400), 0)
    table.append(spark.range(0), 1)
    table.append(spark.range(400, 401), 2)
    ids_in_bucket = ids(table.read_buckets_of(spark.range(7, 8)))
    assert 7 in ids_in_bucket and len(ids_in_bucket) < 100
    assert ids(table.read_buckets_of(spark.range(0))) == []
    assert ids(table.read()) == list(range(401))
