"""Tests for scratch storage and for incremental tables with exactly-once batch writes."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from kerbside.cluster import scratch, storage
from kerbside.cluster.concurrency import run_concurrently
from kerbside.schemas import INT, to_struct_type
from kerbside.sources.incremental import MONTH_COLUMN, AppendTable, MergeTable
from kerbside.sources.tables import create_small_df
from tests.comparison import assert_same_rows

SCHEMA = to_struct_type({"n": INT, MONTH_COLUMN: INT})


def make_cluster_session(conf: dict):
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_cluster_requires_checkpoint_dir():
    assert (
        scratch.shared_folder(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(make_cluster_session({}))


def test_pin_writes_to_shared_folder_and_includes_nested_values_in_size(spark):
    checkpoint = scratch.pin(
        spark.range(10).selectExpr(
            "array(struct(repeat('x', 1000) AS text), NULL) AS texts"
        ),
        "test",
    )
    assert checkpoint.rows == 10 and 10_000 < checkpoint.size_bytes < 12_000
    assert all(
        scratch.shared_folder(spark).removeprefix("file:") in file
        for file in checkpoint.frame.inputFiles()
    )


def test_releasing_pins_deletes_only_checkpoints_created_in_scope(spark):
    def create_checkpoint_file() -> str:
        return scratch.pin(spark.range(1), "test").frame.inputFiles()[0]

    existing_file = create_checkpoint_file()
    with scratch.releasing_pins(spark):
        scoped_files = [
            create_checkpoint_file(),
            *run_concurrently(spark, [create_checkpoint_file]),
        ]
    assert [
        storage.exists(spark, file)
        for file in (existing_file, *scoped_files, create_checkpoint_file())
    ] == [True, False, False, True]


def test_append_table_overwrites_replayed_batches_and_skips_uncommitted_batches(
    spark, tmp_path
):
    table = AppendTable(spark, str(tmp_path), SCHEMA, [MONTH_COLUMN])
    assert table.read().isEmpty()
    table.write(0, create_small_df(spark, [(1, 201301)], SCHEMA))
    assert table.write(
        0, create_small_df(spark, [(2, 201303), (3, 201302)], SCHEMA)
    ) == (2, [201302, 201303])
    table.write(1, create_small_df(spark, [], SCHEMA))
    table.write(2, create_small_df(spark, [(4, 201301)], SCHEMA))
    Path(tmp_path, "batch=2", "_SUCCESS").unlink()
    assert_same_rows(table.read(), [(2, 201303), (3, 201302)])


def increment(rows):
    return rows.withColumn("n", F.col("n") + 1)


@pytest.fixture
def merged(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path / "table"), SCHEMA)
    table.apply(
        0, lambda _: create_small_df(spark, [(10, 201301), (20, 201302)], SCHEMA)
    )
    return table


def test_merge_is_idempotent_and_rewrites_only_target_partitions(merged):
    untouched_files = list(Path(merged.path, f"{MONTH_COLUMN}=201302").iterdir())
    merged.apply(1, increment, [201301])
    merged.apply(1, increment, [201301])
    assert_same_rows(merged.read(), [(11, 201301), (20, 201302)])
    assert (
        list(Path(merged.path, f"{MONTH_COLUMN}=201302").iterdir()) == untouched_files
    )


def test_merge_clears_partition_when_all_rows_move_out(merged):
    merged.apply(1, lambda rows: rows.withColumn(MONTH_COLUMN, F.lit(201303)), [201301])
    assert_same_rows(merged.read(), [(10, 201303), (20, 201302)])


def test_staging_failure_leaves_table_unchanged(merged):
    with pytest.raises(Exception, match="lost"):
        merged.apply(
            1, lambda rows: rows.withColumn("n", F.raise_error("lost").cast("int"))
        )
    assert_same_rows(merged.read(), [(10, 201301), (20, 201302)])
    merged.apply(1, increment)
    assert_same_rows(merged.read(), [(11, 201301), (21, 201302)])


def test_interrupted_publish_is_recovered_before_next_merge(merged, monkeypatch):
    def corrupt_file_and_fail(*args):
        next(Path(merged.path).rglob("part-*")).write_bytes(b"")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "touch", corrupt_file_and_fail)
        merged.apply(1, increment)
    merged.apply(2, increment, [201302])
    merged.apply(1, increment)
    assert_same_rows(merged.read(), [(11, 201301), (22, 201302)])
