"""Tests for stored tables and the shared scratch directory."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from starloom.session import run_concurrently
from starloom.storage.scratch import materialize, get_shared_folder, short_lived_scratch
from starloom.storage.sorted_table import SortedTable
from starloom.storage.table import StoredTable
from tests.support import collect_sorted


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"), partition_by="part")


def create_range_df(spark, start: int, end: int):
    return spark.range(start, end).selectExpr("id", "int(id div 10) AS part")


def test_read_raises_for_missing_table(table):
    assert not table.exists() and table.notes == {}
    with pytest.raises(FileNotFoundError):
        table.read()


def test_failed_write_preserves_existing_rows_and_metadata(spark, table):
    table.replace(create_range_df(spark, 0, 20), progress=1)
    with pytest.raises(PySparkException):
        table.replace(
            create_range_df(spark, 0, 40).filter("assert_true(id < 35) IS NULL"),
            progress=2,
        )
    assert (table.read().count(), table.notes) == (20, {"progress": 1})


def test_replace_supports_self_overwrite_and_empty_input(spark, table):
    table.replace(create_range_df(spark, 0, 20))
    table.replace(table.read().filter("id < 3"))
    assert table.read().count() == 3
    table.replace(table.read().filter("id < 0"))
    assert (table.read().columns, table.read().count(), table.read(1).count()) == (
        ["id", "part"],
        0,
        20,
    )


def test_replace_partitions_preserves_files_in_other_partitions(spark, table):
    table.replace(create_range_df(spark, 0, 30))
    unaffected_files = {file for file in table.read().inputFiles() if "part=0" in file}
    table.replace_partitions(create_range_df(spark, 15, 16), [1, 2])
    assert [key for key, _ in collect_sorted(table.read())] == [*range(10), 15]
    assert unaffected_files < set(table.read().inputFiles())
    assert collect_sorted(table.added_since(1)) == [(15, 1)]


def test_append_new_is_idempotent(spark, table):
    for start, end in [(0, 5), (3, 8), (3, 8)]:
        table.append_new(
            create_range_df(spark, start, end).union(
                create_range_df(spark, start, end)
            ),
            "id",
        )
    assert [key for key, _ in collect_sorted(table.read())] == list(range(8))


def test_repeated_appends_trigger_compaction(spark, table, monkeypatch):
    monkeypatch.setattr("starloom.storage.table.MERGED_AT_ONCE", 3)
    versions = []
    for _ in range(20):
        versions.append(table.version)
        table.append(create_range_df(spark, 0, 2))
        assert len(table.manifest().parts) <= 7
    assert (table.read().count(), table.added_since(versions[5]).count()) == (40, 30)


def test_sorted_table_upsert_reads_and_rewrites_only_affected_files(spark, tmp_path):
    table = SortedTable(
        spark, str(tmp_path), "id", totals={"parts": "sum(part)"}, rows_per_file=10
    )
    table.replace(create_range_df(spark, -50, 50))
    files = table.manifest().parts
    keys_df = spark.range(1).selectExpr("explode(array(-43L, 17L, 500L)) AS id")
    affected_files = {
        name
        for name, file in files.items()
        if any(file["low"] <= key <= file["high"] for key in (-43, 17))
    }
    original_contents = {
        name: (tmp_path / "data" / name).read_bytes()
        for name in files.keys() - affected_files
    }
    for name in original_contents:
        (tmp_path / "data" / name).write_bytes(b"unreadable on purpose")
    table.upsert(keys_df.filter("id > 0").selectExpr("id", "100 AS part"), keys_df)
    assert (
        len(affected_files) == 2
        and files.keys() - table.manifest().parts.keys() == affected_files
    )
    for name, content in original_contents.items():
        (tmp_path / "data" / name).write_bytes(content)
    assert (
        collect_sorted(table.read(), "count(*)", "sum(part)")
        == [(100, 198)]
        == [tuple(table.totals().values())]
    )


def test_short_lived_scratch_removes_only_files_created_in_scope(spark):
    def get_first_input_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(materialize(spark.range(3)))
    with short_lived_scratch(spark):
        (scoped_file,) = run_concurrently(
            spark, lambda: get_first_input_file(materialize(spark.range(3)))
        )
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()
    assert unscoped_file.is_relative_to(urlparse(get_shared_folder(spark)).path)


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
