"""Tests that table writes are atomic and never modify existing files."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from obsflow.warehouse.table import Table
from tests.support import column, make_df

SCHEMA = "day string, value bigint"


@pytest.fixture
def table(spark, tmp_path):
    month = F.coalesce(F.substring("day", 1, 2), F.lit("undated"))
    return Table(spark, str(tmp_path / "a table"), SCHEMA, month)


def rows(table, values_by_day):
    return make_df(
        table.spark,
        SCHEMA,
        [{"day": day, "value": n} for day, n in values_by_day.items()],
    )


def test_append_is_idempotent_by_load_name_and_read_returns_snapshot(table):
    snapshot_df = table.read()
    table.append(rows(table, {"01-01": 1}), "first", {"last_id": 1})
    table.append(rows(table, {"01-01": 9}), "first")
    table.append(rows(table, {}), "nothing")
    assert column(table.read(), "value") == [1] and snapshot_df.isEmpty()
    assert (table.loads(), table.note("first")) == (
        ["first", "nothing"],
        {"last_id": 1},
    )


def test_partition_overwrite_preserves_files_in_other_partitions(table):
    table.append(rows(table, {"01-01": 1, "02-01": 2}), "first")
    january_files = table.read(["01"]).inputFiles()
    table.replace(rows(table, {"02-09": 3}), "second", ["02"])
    assert column(table.read(), "value") == [1, 3]
    assert table.read(["01"]).inputFiles() == january_files


def test_merge_matches_null_keys(table):
    table.append(rows(table, {"01-01": 1, "01-02": 2, None: 3}), "first")
    table.merge(rows(table, {"01-02": 20, None: 30, "03-01": 40}), ["day"], "changes")
    assert column(table.read(), "value") == [1, 20, 30, 40]


def test_failed_replace_preserves_data_and_can_be_retried(table):
    table.append(rows(table, {"01-01": 1}), "first")
    failing_df = table.read().withColumn("value", F.raise_error("lost").cast("bigint"))
    with pytest.raises(PySparkException):
        table.replace(failing_df, "second")
    assert column(table.read(), "value") == [1]
    table.replace(table.read().withColumn("value", F.col("value") + 1), "second")
    assert column(table.read(), "value") == [2]


def test_concurrent_write_is_detected(table, monkeypatch):
    original_write_files = Table._write_files

    def write_after_concurrent_commit(*args):
        monkeypatch.undo()
        table.append(rows(table, {"01-01": 1}), "other")
        return original_write_files(*args)

    monkeypatch.setattr(Table, "_write_files", write_after_concurrent_commit)
    with pytest.raises(RuntimeError, match="Another writer"):
        table.append(rows(table, {"01-01": 2}), "mine")
    assert column(table.read(), "value") == [1]


def test_compaction_preserves_rows_and_metadata_without_deleting_files(table):
    for i in range(3):
        table.append(rows(table, {"01-01": i}), f"day-{i}", {"last_id": i})
    table.compact()
    assert column(table.read(), "value") == [0, 1, 2] and table.note() == {"last_id": 2}
    assert len(table.read().inputFiles()) == 1
    assert [Path(folder).is_dir() for folder in table.obsolete_folders()] == [True] * 3


def test_append_rejects_path_traversal_in_load_name(table):
    with pytest.raises(ValueError, match="name"):
        table.append(rows(table, {}), "../elsewhere")
