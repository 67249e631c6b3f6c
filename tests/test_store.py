from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from reelkin import Table
from reelkin.sources import store
from reelkin.sources.scratch import shared_folder
from tests.comparing import assert_same_rows, create_df


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"))


@pytest.fixture
def rows(spark):
    return lambda *records: create_df(spark, list(records), "name string, id bigint")


def test_replace_preserves_unrelated_files(table, rows):
    table.replace(rows(("a", 1)))
    unrelated_file = Path(table.path, "note.txt")
    unrelated_file.write_text("kept")
    table.replace(rows(("b", 2)))
    assert_same_rows(table.read(), [("b", 2)])
    assert unrelated_file.read_text() == "kept"


def test_failed_write_leaves_table_unchanged(table, rows):
    table.replace(rows(("a", 1)))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            table.spark.range(4).withColumn(
                "name", F.raise_error("stopped").cast("string")
            ),
            "retry",
        )
    assert_same_rows(table.read(), [("a", 1)])
    assert_same_rows(table.replace(rows(("b", 2)), "retry"), [("b", 2)])


def test_merge_inserts_updates_and_deletes(table, rows):
    table.replace(rows(("a", 1), ("b", 2), ("c", 3)))
    table.merge(
        rows(("B", 2), ("d", 4), (None, 1)).withColumn(store.REMOVED, F.isnull("name")),
        ["id"],
    )
    table.merge(rows(("D", 4)), ["id"])
    assert_same_rows(
        Table(table.spark, table.path).read(), [("B", 2), ("c", 3), ("D", 4)]
    )


def test_append_is_idempotent_per_label(table, rows):
    assert table.read_before("batch-0") is None
    for label, row in [
        ("batch-0", ("a", 1)),
        ("batch-1", ("b", 2)),
        ("batch-1", ("b", 2)),
    ]:
        table.append(rows(row), label)
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])
    assert_same_rows(table.read_before("batch-1"), [("a", 1)])
    with pytest.raises(ValueError, match="label"):
        table.append(rows(("c", 3)), "../elsewhere")


def test_compaction_preserves_rows_and_versions_needed_for_replay(
    table, rows, monkeypatch
):
    monkeypatch.setattr(store, "_MERGES_BEFORE_COMPACTION", 2)
    for batch_id in range(3):
        table.merge(
            rows((str(batch_id), 0), ("new", batch_id + 1)), ["id"], f"batch-{batch_id}"
        )
    assert table.superseded() == []
    assert_same_rows(table.read_before("batch-2"), [("1", 0), ("new", 1), ("new", 2)])
    for batch_id in (3, 4):
        table.merge(rows((str(batch_id), 0)), ["id"], f"batch-{batch_id}")
    assert [path.rpartition("batch-")[2] for path in table.superseded()] == [
        "0",
        "1",
        "2",
    ]
    assert_same_rows(table.read(), [("4", 0), ("new", 1), ("new", 2), ("new", 3)])


def test_small_merges_are_compacted_without_rewriting_large_table(
    table, rows, monkeypatch
):
    monkeypatch.setattr(store, "_MERGES_BEFORE_COMPACTION", 2)
    table.replace(
        table.spark.range(20_000).select(F.col("id").cast("string").alias("name"), "id")
    )
    [base_dir] = table.folders()
    for batch_id, change in enumerate([("a", 1), (None, 2), ("b", 1)]):
        table.merge(
            rows(change).withColumn(store.REMOVED, F.isnull("name")),
            ["id"],
            f"batch-{batch_id}",
        )
    assert (
        len(table.folders()) == 2
        and base_dir in table.folders()
        and base_dir not in table.superseded()
    )
    assert_same_rows(table.read().filter("id < 4"), [("0", 0), ("b", 1), ("3", 3)])
    assert_same_rows(
        table.read_before("batch-2").filter("id < 4"), [("0", 0), ("a", 1), ("3", 3)]
    )


def test_reading_unwritten_table_requires_schema(table):
    with pytest.raises(FileNotFoundError):
        table.read()
    assert Table(table.spark, table.path, "id bigint").read().dtypes == [
        ("id", "bigint")
    ]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
