from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from playtally.storage.batches import BatchTable
from playtally.storage.scratch import new_workspace_path, get_checkpoint_dir
from playtally.storage.versioned import VersionedTable
from tests.compare import assert_same_rows

TABLE_SCHEMA = "day date, key string, value int"
MONDAY = date(2025, 3, 17)
TUESDAY = date(2025, 3, 18)


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), TABLE_SCHEMA)


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "table"), TABLE_SCHEMA, split_by="day")


@pytest.mark.parametrize("split_by", [None, "day"])
def test_batch_append_is_idempotent(spark, tmp_path, rows, split_by):
    table = BatchTable(str(tmp_path / "table"), split_by)
    first_batch = [(MONDAY, "a", 1), (None, "b", 2)]
    second_batch = [(MONDAY, "a", 1)]
    assert table.read(spark, rows().schema).isEmpty()
    for batch_id, batch in [
        (0, first_batch),
        (0, first_batch),
        (1, second_batch),
        (2, []),
    ]:
        table.append(rows(*batch), batch_id)
    assert_same_rows(
        table.read(spark, rows().schema).drop("batch"), first_batch + second_batch
    )
    assert not list(tmp_path.rglob("_draft*"))


def test_retry_completes_partially_published_batch(spark, tmp_path, rows):
    table = BatchTable(str(tmp_path), "day")
    batch = [(MONDAY, "a", 1), (TUESDAY, "b", 2)]
    table.append(rows(batch[0]), 7)
    table.append(rows(*batch), 7)
    assert_same_rows(table.read(spark, rows().schema).drop("batch"), batch)


def test_upsert_rewrites_only_affected_partitions(table, rows):
    keys = ["day", "key"]
    initial_rows = [
        (MONDAY, "a", 1),
        (TUESDAY, None, 1),
        (TUESDAY, "b", 1),
        (None, "c", 1),
    ]
    table.upsert(rows(*initial_rows), keys, 0)
    monday_files = {name for name in table.read().inputFiles() if str(MONDAY) in name}
    changes = [(TUESDAY, None, 2), (None, "c", 2), (date(1, 1, 1), "d", 2)]
    table.upsert(rows(*changes), keys, 1)

    assert_same_rows(table.read(), [(MONDAY, "a", 1), (TUESDAY, "b", 1), *changes])
    assert monday_files and monday_files < set(table.read().inputFiles())
    superseded_paths = table.superseded_paths()
    assert len(superseded_paths) == 2 and all(
        Path(path).exists() for path in superseded_paths
    )
    assert not any(
        path in name for path in superseded_paths for name in table.read().inputFiles()
    )


def test_committed_merge_is_not_reapplied_after_reopening(spark, tmp_path, table, rows):
    for progress in range(5):
        table.merge(
            rows((MONDAY, "a", progress)), lambda old, new: old.union(new), progress
        )
    reopened = VersionedTable(
        spark, str(tmp_path / "table"), TABLE_SCHEMA, split_by="day"
    )
    reopened.merge(rows((MONDAY, "a", 4)), lambda old, new: old.union(new), 4)
    assert reopened.progress == 4
    assert sorted(row.value for row in reopened.read().collect()) == [0, 1, 2, 3, 4]


def test_failed_write_leaves_table_unchanged(table, rows):
    table.replace_partitions(rows((MONDAY, "a", 1)), 0)
    failing_df = rows((MONDAY, "a", 0)).withColumn(
        "value", (1 / col("value")).cast("int")
    )
    with pytest.raises(PySparkException):
        table.replace_partitions(failing_df, 1)
    assert table.progress == 0
    assert_same_rows(table.read(), [(MONDAY, "a", 1)])


def test_workspace_paths_are_unique_under_checkpoint_dir(spark):
    paths = {new_workspace_path(spark, "job") for _ in range(2)}
    assert len(paths) == 2
    assert {str(Path(path).parent) for path in paths} == {
        spark.conf.get("spark.checkpoint.dir")
    }


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
