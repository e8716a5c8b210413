"""Stored tables expose only committed writes, and intermediate data goes to the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from gaugebook import scratch
from gaugebook.sources import stored
from tests.support import assert_same_rows, make_df


def test_replace_overwrites_rows_and_can_read_from_same_table(spark, target):
    table = target.table("numbers")
    table.append(spark.range(2))
    table.append(spark.range(1))
    assert_same_rows(table.read(), [(0,), (0,), (1,)])
    table.replace(table.read().selectExpr("max(id) + 5 AS id"))
    table.append(spark.range(1))
    assert_same_rows(table.read(), [(6,), (0,)])


@pytest.mark.parametrize("mode", ["append", "replace"])
def test_uncommitted_write_is_not_visible(spark, target, mode):
    table = target.table("numbers")
    table.append(spark.range(1))
    with pytest.raises(KeyboardInterrupt), table.new_batch(mode, "lost") as batch:
        spark.range(5, 9).write.parquet(batch.folder)
        raise KeyboardInterrupt
    assert not table.has_label("lost")
    assert_same_rows(table.read(), [(0,)])
    table.append(spark.range(1, 2), label="lost")
    assert table.has_label("lost")
    assert_same_rows(table.read(), [(0,), (1,)])


def test_missing_collection_is_empty_but_missing_table_raises(target):
    assert target.collection("averages").read().isEmpty()
    with pytest.raises(ValueError, match="no stored table"):
        target.table("misspelt").read()


def test_keyed_table_keeps_latest_rows_after_compaction(spark, target, monkeypatch):
    monkeypatch.setattr(stored, "MAX_UNCOMPACTED_BATCHES", 2)
    table = target.keyed_table("values", ["key"])
    changes = [
        [("a", 1), ("b", 1), (None, 1)],
        [("a", 0), (None, 2)],
        [("c", 3)],
        [("a", 4), ("b", 0)],
    ]
    for i, rows in enumerate(changes):
        table.upsert(
            make_df(spark, "key string, value int", rows),
            delete_where="value = 0",
            label=f"change{i}",
        )
    assert len(table.changes.current_batches()) == 2
    assert table.has_label("change2")
    assert_same_rows(
        target.keyed_table("values", ["key"]).read(), [("a", 4), ("c", 3), (None, 2)]
    )


def test_small_batches_are_compacted_without_rewriting_large_batch(
    spark, target, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_UNCOMPACTED_BATCHES", 3)
    table = target.keyed_table("values", ["key"])
    table.upsert(spark.range(20_000).selectExpr("id AS key", "xxhash64(id) AS value"))
    (large_batch,) = table.changes.current_batches()
    for key in range(9):
        table.upsert(
            make_df(spark, "key bigint, value bigint", [(key, key % 2)]),
            delete_where="value = 0",
        )
    batches = table.changes.current_batches()
    assert batches[0] == large_batch and len(batches) <= 3
    assert len(table.changes.superseded_batches()) + len(batches) == len(
        list(Path(table.changes.path).glob("batch=*"))
    )
    df = target.keyed_table("values", ["key"]).read()
    assert_same_rows(df.where("key < 9"), [(1, 1), (3, 1), (5, 1), (7, 1)])
    assert df.count() == 20_000 - 5


def test_published_table_keeps_latest_version_after_failed_write(spark, target):
    table = target.published("numbers")
    table.replace(spark.range(3))
    table.replace(table.read().selectExpr("max(id) AS id"))
    with pytest.raises(Exception, match="bad input"):
        table.replace(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('bad input')) AS id")
        )
    assert_same_rows(spark.read.parquet(table.path), [(2,)])
    assert_same_rows(
        spark.read.parquet(f"{table.history}/*/replaced"), [(0,), (1,), (2,)]
    )


def test_checkpoint_writes_files_and_collects_metrics(spark):
    df, metrics = scratch.checkpoint_and_measure(
        spark.range(4), n="count(*)", top="max(id)"
    )
    assert (metrics.n, metrics.top, df.count()) == (4, 3, 4)
    assert list(
        Path(scratch.get_scratch_root(spark).removeprefix("file:")).rglob(
            "rdd-*/part-*"
        )
    )


def mock_cluster_session(
    conf: dict[str, str], checkpoint_dirs: list[str]
) -> SimpleNamespace:
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_uses_configured_checkpoint_dir():
    checkpoint_dirs = []
    path = scratch.new_scratch_path(
        mock_cluster_session(
            {"spark.checkpoint.dir": "hdfs:///shared"}, checkpoint_dirs
        )
    )
    assert path.startswith("hdfs:///shared/")
    assert checkpoint_dirs == ["hdfs:///shared"]


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(mock_cluster_session({}, []))


def test_partitioned_write_skips_sort_and_restores_session_config(spark, target):
    df = spark.range(1000, numPartitions=2).selectExpr(
        "id", "if(id % 3 = 0, 'few', 'many') AS part"
    )
    stored_df = target.table("divided").replace(df, partition_by=["part"])
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "WriteFiles" in plan and "Sort" not in plan
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None
    assert_same_rows(stored_df, df.collect())
