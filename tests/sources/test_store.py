import shutil
from pathlib import Path

import pytest

from tests.support import rows, values, write_lines
from voltmart.sources.store import TableStore


def test_replace_overwrites_table_and_preserves_earlier_snapshots(spark, store):
    snapshot_df = store.replace("numbers", spark.range(3))
    store.replace("numbers", spark.range(10, 12))
    assert values(TableStore(spark, store.root).read("numbers"), "id") == [10, 11]
    assert values(snapshot_df, "id") == [0, 1, 2]


def test_failed_update_commits_no_writes(spark, store):
    store.replace("first", spark.range(1))
    with pytest.raises(InterruptedError), store.update() as txn:
        txn.replace_all({"first": spark.range(5), "second": spark.range(5)})
        txn.set_note("done", True)
        raise InterruptedError
    snapshot = store.current()
    assert (snapshot.names(), snapshot.row_count("first"), snapshot.note("done")) == (
        ["first"],
        1,
        None,
    )
    assert len(store.stale_folders()) == 2 and not set(store.stale_folders()) & set(
        snapshot.folders("first")
    )


def test_append_conforms_rows_to_table_schema(spark, store):
    with store.update() as txn:
        txn.append("pairs", spark.sql("SELECT 1L AS id, 'a' AS name"))
        appended_df = txn.append(
            "pairs", spark.sql("SELECT 'b' AS name, true AS unused, 2 AS id")
        )
        txn.append("pairs", appended_df.where("false"))
    assert rows(appended_df) == [(2, "b")]
    assert rows(store.read("pairs")) == [(1, "a"), (2, "b")]
    assert store.current().folder_row_counts("pairs") == [1, 1]


def test_external_table_files_are_not_modified(spark, store, tmp_path):
    external_path = str(tmp_path / "outside")
    spark.range(2).write.parquet(external_path)
    with store.update() as txn:
        txn.adopt("numbers", external_path)
        txn.append("numbers", spark.range(5, 6))
    assert values(store.read("numbers"), "id") == [0, 1, 5]
    store.replace("numbers", spark.range(0))
    assert values(spark.read.parquet(external_path), "id") == [0, 1]


def test_conflicting_concurrent_commit_fails(spark, store):
    with pytest.raises(FileExistsError), store.update() as slow_txn:
        slow_txn.set_note("winner", "slower")
        with TableStore(spark, store.root).update() as fast_txn:
            fast_txn.set_note("winner", "faster")
    assert store.current().note("winner") == "faster"


def test_copied_store_reads_its_own_files(spark, store, tmp_path):
    store.replace("numbers", spark.range(2))
    copied_store = TableStore(spark, shutil.copytree(store.root, tmp_path / "copy"))
    assert all("/copy/" in file for file in copied_store.read("numbers").inputFiles())


def test_stale_folders_excludes_unmanaged_files(spark, store):
    store.replace("numbers", spark.range(1))
    write_lines(Path(store.root) / "notes.txt", "keep")
    write_lines(Path(store.root) / "results" / "report.csv", "keep")
    assert store.stale_folders() == []


def test_store_loads_latest_manifest_when_earlier_manifests_are_missing(
    spark, store, tmp_path
):
    for number in range(12):
        with store.update() as txn:
            txn.set_note("number", number)
    copied_root = shutil.copytree(
        store.root,
        tmp_path / "a [copy] {1,2}",
        ignore=shutil.ignore_patterns("*0?.json"),
    )
    assert TableStore(spark, copied_root).current().note("number") == 11


def test_missing_table_error_includes_table_name(store):
    with pytest.raises(LookupError, match="no table 'fact'"):
        store.read("fact")
