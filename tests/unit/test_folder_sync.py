"""Tests for incremental folder-to-table sync and failure recovery, using synthetic files."""

import os
from pathlib import Path

import pytest

from tests.support.data import assert_same_rows, count_shuffled_rows
from tests.support.raw_files import write_file
from tests.support.stores import to_viewfs_path, paged_store
from traitlens.operators.joins import selective_anti_join
from traitlens.runtime.storage import materialize, rename
from traitlens.sources import folder_sync, outputs, text_folder
from traitlens.sources.folder_sync import sync_folder


class SyncedFolder:
    """A source folder of 40 files and the target table it syncs to."""

    def __init__(self, spark, top: Path, is_remote: bool):
        self.spark = spark
        self.folder = top / "texts"
        self.table = top / "table"
        for i in range(40):
            self.write(f"{i % 3}/V{i}.txt", f"text {i}\r\n" * i)
        self.root = (
            to_viewfs_path(spark, self.folder) if is_remote else str(self.folder)
        )

    def write(self, name: str, text: str) -> None:
        write_file(self.folder / name, text)

    def sync(self) -> dict[str, str]:
        report = sync_folder(self.spark, self.root, str(self.table))
        return dict(
            report.filter("change != 'unchanged'")
            .select("file_path", "change")
            .collect()
        )

    def stored(self) -> list[tuple[str, str]]:
        rows = (
            self.spark.read.parquet(str(self.table))
            .select("file_path", "text")
            .collect()
        )
        return sorted(map(tuple, rows))

    def on_disk(self) -> list[tuple[str, str]]:
        files = filter(Path.is_file, self.folder.rglob("*"))
        return sorted(
            (str(f.relative_to(self.folder)), f.read_bytes().decode()) for f in files
        )

    def parts(self) -> set[Path]:
        return set(self.table.glob("part-*"))


@pytest.fixture(params=["mounted", "remote"])
def synced(request, spark, cluster_like, tmp_path) -> SyncedFolder:
    synced = SyncedFolder(spark, tmp_path, request.param == "remote")
    assert list(synced.sync().values()) == ["added"] * 40
    return synced


def test_appends_new_files_without_rereading_existing_files(synced):
    initial_rows = synced.stored()
    initial_parts = synced.parts()
    existing_file = synced.folder / "1/V1.txt"
    file_stat = existing_file.stat()
    existing_file.write_bytes(existing_file.read_bytes().upper())
    os.utime(existing_file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    synced.write("_new/.V é+%41.txt", "")

    assert synced.sync() == {"_new/.V é+%41.txt": "added"}
    assert synced.stored() == [*initial_rows, ("_new/.V é+%41.txt", "")]
    assert initial_parts < (parts_after_append := synced.parts())
    assert synced.sync() == {}
    assert synced.parts() == parts_after_append


def test_syncs_changed_and_removed_files(synced):
    synced.write("1/V1.txt", "another size")
    synced.write("2/V2.txt", "TEXT 2\r\n" * 2)
    os.utime(synced.folder / "2/V2.txt", (0, 86_400))
    (synced.folder / "0/V3.txt").rename(synced.folder / "V3.txt")

    changes = {"1/V1.txt": "changed", "2/V2.txt": "changed", "0/V3.txt": "removed"}
    assert synced.sync() == changes | {"V3.txt": "added"}
    assert synced.stored() == synced.on_disk()
    updated_df = synced.spark.read.parquet(str(synced.table)).filter("vlog_id = 'V2'")
    assert_same_rows(
        updated_df.selectExpr("unix_seconds(modified_at)", "n_bytes"), [(86_400, 16)]
    )


def test_unreadable_files_keep_existing_rows_and_are_retried(synced, monkeypatch):
    initial_rows = synced.stored()
    changes = {"1/V1.txt": "changed", "new.txt": "added"}

    def list_then_delete_files(*args):
        listing_df = materialize(text_folder.list_files(*args))
        for name in changes:
            (synced.folder / name).unlink()
        return listing_df

    for name in changes:
        synced.write(name, "here today")
    with monkeypatch.context() as patch:
        patch.setattr(folder_sync, "list_files", list_then_delete_files)
        assert synced.sync() == dict.fromkeys(changes, "unreadable")
    assert synced.stored() == initial_rows

    for name in changes:
        synced.write(name, "back again")
    assert synced.sync() == changes
    assert synced.stored() == synced.on_disk()


@pytest.mark.parametrize(
    "first_name", ["new.txt", "1/V1.txt"], ids=["extending", "rewriting"]
)
def test_sync_recovers_from_interruption_between_renames(
    spark, tmp_path, monkeypatch, first_name
):
    synced = SyncedFolder(spark, tmp_path, is_remote=False)
    completed_renames = []
    synced.sync()
    for name in [first_name, *(f"late/{i}" for i in range(50))]:
        synced.write(name, f"late {name}")

    def rename_once_then_fail(*args):
        if completed_renames:
            raise InterruptedError
        completed_renames.append(rename(*args))

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(outputs, "rename", rename_once_then_fail)
        synced.sync()

    assert len(synced.sync()) < 51
    assert synced.stored() == synced.on_disk()


def test_ingests_all_files_from_paginated_remote_listing(spark, tmp_path):
    paged_store(spark)

    report = sync_folder(spark, "paged://store/3500", f"{tmp_path}/table")

    assert_same_rows(report.groupBy("change").count(), [("added", 3_500)])
    assert (
        spark.read.parquet(f"{tmp_path}/table").filter("text = file_path").count()
        == 3_500
    )


def test_handles_empty_folder_symlink_cycles_and_non_utf8_file_name(spark, tmp_path):
    root = tmp_path / "texts"
    table_path = f"{tmp_path}/table"
    root.mkdir()
    assert sync_folder(spark, str(root), table_path).isEmpty()
    for path in ("texts/a/x", "elsewhere/y", os.fsdecode(b"texts/caf\xe9")):
        write_file(tmp_path / path, "text")
    symlinks = {
        "texts/a/up": ".",
        "texts/a/out": "elsewhere",
        "elsewhere/back": "texts/a",
    }
    for link, target in symlinks.items():
        (tmp_path / link).symlink_to(tmp_path / target)

    report = sync_folder(spark, str(root), table_path).select("file_path", "change")

    assert_same_rows(
        report, [("a/x", "added"), ("a/out/y", "added"), ("caf\ufffd", "unreadable")]
    )


def test_selective_anti_join_shuffles_few_retained_rows(spark, cluster_like):
    df = materialize(spark.range(5_000).selectExpr("id", "string(id) AS text"))

    retained_df = selective_anti_join(df, materialize(spark.range(10)), "id")

    assert count_shuffled_rows(retained_df, "text") < 50
    assert_same_rows(retained_df, [(i, str(i)) for i in range(10, 5_000)])
