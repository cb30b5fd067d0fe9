"""Tests for versioned tables, file operations, scratch tables and checkpointing."""

import json
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import duckdb
import pytest
from pyspark.errors import PySparkException

from kumopost.sources.files import Files
from kumopost.sources.store import ConcurrentWriteError, StoredTable, Versions
from kumopost.sources.workspace import materialize, scratch_tables, get_shared_dir
from tests.support.tables import assert_same_rows


@pytest.fixture
def table(spark, tmp_path):
    table = StoredTable(spark, tmp_path / "numbers", "id bigint", "id DIV 10")
    table.replace_all(spark.range(30))
    return table


def union(stored, changes):
    return stored.union(changes).distinct()


def test_merge_rewrites_only_affected_partitions(spark, table):
    partitions_before = table.versions.current()
    assert_same_rows(table.merge(spark.range(25, 35), union), spark.range(35))
    assert {
        name
        for name, path in table.versions.current().items()
        if partitions_before.get(name) != path
    } == {"2", "3"}


def test_replace_clears_specified_partition_with_no_new_rows(spark, table):
    table.replace(spark.range(5), ["0", "1"])
    assert_same_rows(table.read(), spark.range(5).union(spark.range(20, 30)))


def test_reads_have_snapshot_isolation(spark, table):
    snapshot_df = table.read()
    table.replace_all(spark.range(1))
    assert (snapshot_df.count(), table.read().count()) == (30, 1)


def test_directory_is_unused_after_all_its_partitions_are_replaced(spark, table):
    original_dir = table.versions.current_path("0").removesuffix("/part=0")
    table.replace(spark.range(20))
    assert table.versions.unused_paths() == []
    table.replace(spark.range(20, 30))
    assert table.versions.unused_paths() == [original_dir]


def test_failed_write_leaves_table_unchanged(spark, table):
    with pytest.raises(PySparkException, match="stopped"):
        table.replace_all(
            spark.range(40).selectExpr("IF(id < 39, id, raise_error('stopped')) AS id")
        )
    assert_same_rows(table.read(), spark.range(30))


def test_failure_before_commit_leaves_table_unchanged(spark, table, monkeypatch):
    def fail_publish(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Versions, "publish", fail_publish)
        table.merge(spark.range(40), union)
    assert_same_rows(table.read(), spark.range(30))
    assert_same_rows(table.merge(spark.range(40), union), spark.range(40))


def test_merge_preserves_concurrent_write_and_fails_on_conflict(spark, table):
    def union_with_concurrent_write(stored, changes):
        table.replace(spark.range(1))
        return union(stored, changes)

    table.merge(spark.range(30, 31), union_with_concurrent_write)
    with pytest.raises(ConcurrentWriteError):
        table.merge(spark.range(5), union_with_concurrent_write)
    assert_same_rows(table.read(), spark.range(1).union(spark.range(10, 31)))


def test_version_log_returns_latest_version(spark, tmp_path):
    version_log = Versions(spark, tmp_path)
    for version in range(1, 20):
        version_log.publish({"name": str(version)})
        assert version_log.latest() == (version, {"name": str(version)})


def test_duckdb_can_read_table_after_partition_overwrite(spark, table, tmp_path):
    table.replace(spark.range(5))
    partition_paths = json.loads(
        max(tmp_path.glob("numbers/_versions/*.json")).read_text()
    ).values()
    relation = duckdb.read_parquet(
        [f"{tmp_path}/numbers/{path}/*.parquet" for path in partition_paths]
    )
    assert_same_rows(relation.select("id").fetchall(), table.read())


def test_scratch_tables_are_cleaned_up_on_error(spark):
    with pytest.raises(InterruptedError), scratch_tables(spark) as write_scratch_table:
        scratch_df = write_scratch_table(spark.range(3))
        files = scratch_df.inputFiles()
        materialized_df = materialize(scratch_df)
        raise InterruptedError
    assert materialized_df.count() == 3
    assert files and not any(Path(urlparse(file).path).exists() for file in files)


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    files = Files(spark, tmp_path)
    files.create_text("a/b.json", "하나")
    with pytest.raises(FileExistsError):
        files.create_text("a/b.json", "둘")
    assert files.read_text("a/b.json") == "하나"


@pytest.mark.parametrize(
    "overwriting_rename", ["org.apache.hadoop.fs.local.LocalFs", ""]
)
def test_move_in_replaces_file_when_plain_rename_cannot_overwrite(
    spark, tmp_path, monkeypatch, overwriting_rename
):
    monkeypatch.setattr("kumopost.sources.files._RENAME_REPLACES", ())
    files = Files(spark, tmp_path / "final")
    files._conf.set("fs.AbstractFileSystem.file.impl", overwriting_rename)
    for text in ("old", "new"):
        spark.sql(f"SELECT 'a.txt' AS name, '{text}'").write.partitionBy("name").text(
            f"{tmp_path}/{text}"
        )
        files.move_in(f"{tmp_path}/{text}")
        assert (tmp_path / "final" / "a.txt").read_text() == f"{text}\n"


def test_path_with_glob_characters_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="glob"):
        Files(spark, tmp_path / "run[1]")


def test_materialize_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert materialize(spark.range(3)).count() == 3
    assert get_shared_dir(spark) == checkpoint_dir
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_session_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
