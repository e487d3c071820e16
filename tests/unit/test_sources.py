"""Tests for readers and writers. All test data is synthetic, and some is deliberately malformed."""

from functools import partial
from itertools import accumulate, pairwise
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from tests.support.data import assert_same_rows, assert_submission
from tests.support.raw_files import write_file
from tests.support.stores import to_viewfs_path, paged_store
from traitlens.operators.reshape import sum_by
from traitlens.runtime import storage
from traitlens.runtime.literals import create_small_dataframe
from traitlens.schema import GENDER_FILE, SCORE_FILE, measurement_file_columns
from traitlens.sources import batch_tables, deliveries, outputs, text_folder
from traitlens.sources.batch_tables import MergedTable
from traitlens.sources.delimited import read_delimited
from traitlens.sources.outputs import read_table, replace_table
from traitlens.sources.submission import read_submission, write_submission
from traitlens.sources.text_folder import read_corpus, read_files


def test_reads_all_local_files_recursively(spark, tmp_path):
    root = tmp_path / "é root%20+"
    names = [
        "top.txt",
        "_a/.b/_c.txt",
        "1/2/3/4/5/6/deep.txt",
        "x:[y]*.gz",
        "k=v/%41+ é._COPYING_",
    ]
    for name in names:
        write_file(root / name, f"﻿{name}\x00")
    write_file(root / "empty", "")
    (root / "no files").mkdir()
    (root / "latin").write_bytes("café".encode("latin-1"))

    expected = [(name, f"﻿{name}\x00") for name in names]
    assert_same_rows(
        read_files(spark, str(root)), [*expected, ("empty", ""), ("latin", "caf�")]
    )


def test_lists_and_reads_flat_mounted_directory_in_bounded_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(text_folder, "_BATCH_NAMES", 7)
    files = [(f"{'_.v'[i % 3]}{i}.txt", "x" * (i % 5)) for i in range(100)]
    for name, body in files:
        write_file(tmp_path / name, body)

    root_batches = [pa.record_batch({"file_path": [""]})]
    pages = text_folder._open(spark, str(tmp_path)).list_batches(root_batches)

    assert [len(page) for page in pages] == [7] * 14 + [2]
    assert_same_rows(read_files(spark, str(tmp_path)), files)


def test_reads_all_remote_files_recursively(spark, tmp_path):
    root = tmp_path / "é root%20+"
    names = [
        "top.txt",
        "_a/.b/_c.txt",
        "1/2/3/deep.txt",
        "[y]*{a,b}.gz",
        "k=v/%41+ é?#._COPYING_",
    ]
    files = [(name, f"\ufeff{name}\x00") for name in [*names, "two\nlines"]]
    files += [(f"flat/{'_.v'[i % 3]}{i}", "x" * (i % 5)) for i in range(200)]
    for name, body in files:
        write_file(root / name, body)
    (root / "no files").mkdir()
    (root / "latin").write_bytes("café".encode("latin-1"))

    files_df = read_files(spark, f"{to_viewfs_path(spark, tmp_path)}/{root.name}")

    assert_same_rows(files_df, [*files, ("latin", "caf\ufffd")])


def test_reads_all_files_from_paginated_remote_listing(spark, monkeypatch):
    monkeypatch.setattr(text_folder, "_TASK_FILES", 1_000)
    store = paged_store(spark)
    pages_before = store.pagesServed()

    files_df = read_files(spark, "paged://store/25500").selectExpr(
        "*", "spark_partition_id() AS task"
    )

    rows = files_df.collect()
    names = sorted(f"{i}.txt" for i in range(25_500))
    assert sorted((row.file_path, row.body) for row in rows) == list(
        zip(names, names, strict=True)
    )
    assert store.pagesServed() - pages_before == 26
    assert len({row.task for row in rows}) >= 25


def test_remote_listing_fetches_pages_lazily(spark):
    store = paged_store(spark)
    pages_before = store.pagesServed()
    huge_dir = text_folder._open(spark, f"paged://store/{10**15}")

    first_entries = huge_dir.entries(spark.sql("SELECT '' AS file_path")).take(2_500)

    assert len(first_entries) == 2_500
    assert store.pagesServed() - pages_before == 3


def test_read_fails_if_remote_file_is_deleted_after_listing(spark, tmp_path):
    write_file(tmp_path / "V1.txt", "here today")
    files_df = read_files(spark, to_viewfs_path(spark, tmp_path))
    (tmp_path / "V1.txt").unlink()

    with pytest.raises(Py4JJavaError, match="V1.txt"):
        files_df.collect()


def test_joins_lines_with_custom_separator(spark, tmp_path):
    write_file(tmp_path / "V1.txt", "my dog.\r\nYou\n")

    corpus_df = read_corpus(spark, str(tmp_path), line_separator="\\n")

    assert_same_rows(corpus_df, [("V1.txt", "V1", "my dog.\\nYou", 2)])


def test_missing_directory_raises_file_not_found(spark, tmp_path):
    for parent in (tmp_path, to_viewfs_path(spark, tmp_path)):
        with pytest.raises(FileNotFoundError):
            read_files(spark, f"{parent}/absent")


def test_resolves_columns_by_header_name(spark, tmp_path):
    path = write_file(
        tmp_path / "g.csv", '"gender" age vlogId\n"Not stated" 30 V1\nNA 40 V2\n'
    )
    assert_same_rows(
        read_delimited(spark, path, GENDER_FILE), [("V1", "Not stated"), ("V2", None)]
    )


def test_infers_schema_when_columns_are_not_specified(spark, tmp_path):
    path = write_file(
        tmp_path / "a.csv", "vlogId time.speaking n\nV1 NA 1\nV2 5e-1 2\n"
    )

    df = read_delimited(spark, path)

    assert df.dtypes == [
        ("vlogId", "string"),
        ("time_speaking", "double"),
        ("n", "int"),
    ]
    assert_same_rows(df, [("V1", None, 1), ("V2", 0.5, 2)])


@pytest.mark.parametrize(
    "other_file", ["vlogId a b\nV2 1,5 2\n", "vlogId b a\nV2 1 2\n"]
)
def test_read_fails_on_malformed_value_or_header_mismatch(spark, tmp_path, other_file):
    write_file(tmp_path / "1.csv", "vlogId a b\nV1 1 2\n")
    write_file(tmp_path / "2.csv", other_file)

    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        read_delimited(
            spark, str(tmp_path), measurement_file_columns(("a", "b"))
        ).collect()


def test_reports_rejection_reason_for_each_invalid_line(spark):
    reasons = {
        "vlogId Extr\nV1 1": None,
        "vlogId Extr note\nV1 NA text": None,
        'vlogId Ex"tr\nV1 1': "stray quote in header",
        'vlogId Extr "Extr"\nV1 1 1': "repeated column name",
        "vlogid Extr\nV1 1": "no id column",
        'vlogId Extr\nV1 "1': "stray quote",
        "vlogId Extr\nV1 1 ": "wrong number of fields",
        'vlogId Extr\n"" 1': "missing id",
        "vlogId Extr Agr\nV1 1 1e": "not a number in column Agr",
    }
    files_df = create_small_dataframe(
        spark, zip(reasons, reasons), "file_path string, body string"
    )

    lines_df = deliveries.validate_numeric_fields(
        deliveries.validate_lines(files_df), SCORE_FILE
    )

    assert dict(lines_df.select("file_path", "reason").collect()) == reasons


def test_parses_files_by_position_without_header(spark, tmp_path):
    write_file(
        tmp_path / "gender.csv", 'vlogId gender\nV1 Male\nV2 "Male "\r\n\nNA x\nV3\n'
    )

    df = deliveries.parse_positional_records(
        read_files(spark, str(tmp_path)), ["id", "g"], skip=2
    )

    assert_same_rows(
        df, [("gender.csv", 3, "V2", "Male "), ("gender.csv", 5, None, "x")]
    )


@pytest.mark.parametrize("parts", [1, 4])
def test_submissions_are_ordered_by_vlogger_then_trait(spark, tmp_path, parts):
    rows = [
        (" V, 1", "Agr", float("nan")),
        ("V1", "Agr", 1 / 3),
        ("V1", "Open", -1e-7),
        ("V10", "Agr", float("inf")),
        ("V2", "Agr", 2e7),
    ]
    scores_df = spark.createDataFrame(
        rows[::-1], "vlog_id string, trait string, expected double"
    )

    write_submission(scores_df, f"{tmp_path}/predictions.csv", parts=parts)

    lines = [(f"{vlog_id}_{trait}", score) for vlog_id, trait, score in rows]
    assert_submission(tmp_path, "Expected", lines)
    assert len([path for path in tmp_path.rglob("*.csv") if path.is_file()]) == parts
    assert (tmp_path / "predictions.csv").is_file() == (parts == 1)
    numbered_df = read_submission(spark, f"{tmp_path}/predictions.csv", numbered=True)
    assert_same_rows(
        numbered_df, [(*line, row_num) for row_num, line in enumerate(lines, 1)], 0, 0
    )


def test_failed_write_preserves_previous_table_version(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        read_table(spark, path)
    replace_table(spark.range(2), path)

    with pytest.raises(Exception, match="lost on purpose"):
        replace_table(
            spark.range(9).filter("assert_true(id < 8, 'lost on purpose') IS NULL"),
            path,
        )

    assert_same_rows(read_table(spark, path), [(0,), (1,)])
    replace_table(read_table(spark, path).selectExpr("id + 5 AS id"), path)
    assert_same_rows(read_table(spark, path), [(5,), (6,)])


def test_readers_see_only_latest_version_and_older_versions_are_retained(
    spark, tmp_path
):
    for start in (0, 10):
        replace_table(spark.range(start, start + 2), f"{tmp_path}/table")

    assert_same_rows(pq.read_table(tmp_path / "table"), [(10,), (11,)])
    recursive_df = spark.read.parquet(f"{tmp_path}/table", recursiveFileLookup=True)
    assert_same_rows(recursive_df, [(10,), (11,)])
    assert_same_rows(
        pq.read_table(tmp_path / "_versions/table/v000001-replaced"), [(0,), (1,)]
    )


def test_interrupted_table_swap_does_not_lose_data(spark, tmp_path, monkeypatch):
    path = f"{tmp_path}/table"
    replace_table(spark.range(1), path)

    def fail_on_final_rename(spark, source, target):
        if target == path:
            raise InterruptedError
        storage.rename(spark, source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(outputs, "rename", fail_on_final_rename)
        replace_table(spark.range(1, 2), path)

    assert_same_rows(read_table(spark, path), [(1,)])
    replace_table(spark.range(2, 3), path)
    assert_same_rows(spark.read.parquet(path), [(2,)])


def test_merged_table_apply_is_idempotent_across_compaction(spark, tmp_path):
    schema = "key string, n bigint"
    merge_fn = partial(sum_by, keys=["key"])
    table = MergedTable(spark, str(tmp_path), schema, "key", merge_fn, compact_after=2)
    assert table.read().isEmpty()

    for batch_id, is_new in zip(
        "abacdb", [True, True, False, True, True, False], strict=True
    ):
        batch_df = create_small_dataframe(
            spark, [("all", 1), (batch_id, 1), (batch_id, 1)], schema
        )
        assert table.apply(batch_df, batch_id) == is_new

    assert_same_rows(
        table.read(), [("all", 4), *((batch_id, 2) for batch_id in "abcd")]
    )
    assert (
        table.read()._jdf.queryExecution().executedPlan().toString().count("FileScan")
        == 1
    )
    assert_same_rows(table.read_changed_by("d"), [("all", 4), ("d", 2)])
    input_dirs = {path.split("/")[-2] for path in table.read().inputFiles()}
    assert input_dirs == {"v000004-compacted", "v000005-batch-d"}
    with pytest.raises(ValueError, match="a label holds only"):
        table.apply(batch_df, "../elsewhere")


def count_rows_on_disk(table_dir) -> int:
    return sum(pq.read_metadata(part).num_rows for part in table_dir.rglob("*.parquet"))


def count_input_dirs(table: MergedTable) -> int:
    return len({path.split("/")[-2] for path in table.read().inputFiles()})


def merge_ranges(
    spark, table_dir, batch_sizes: list[int], compact_after: int
) -> MergedTable:
    """Build a table of consecutive IDs and their digests by merging batches of the given sizes."""
    table_args = "id bigint, digest string", "id", lambda df: df, compact_after
    table = MergedTable(spark, str(table_dir), *table_args)
    for start, stop in pairwise([0, *accumulate(batch_sizes)]):
        batch_df = spark.range(start, stop, numPartitions=1)
        table.apply(
            batch_df.selectExpr("id", "sha2(string(id), 256) AS digest"), str(start)
        )
    return MergedTable(spark, str(table_dir), *table_args)


def test_space_amplification_is_bounded_across_many_batches(spark, tmp_path):
    table = merge_ranges(spark, tmp_path, [100] * 64, compact_after=2)

    assert_same_rows(table.read().select("id"), list(zip(range(6_400))))
    assert 6_400 < count_rows_on_disk(tmp_path) <= 3 * 6_400
    assert count_input_dirs(table) < 32


def test_compacts_small_batches_without_rewriting_large_base_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_tables, "_PARTIAL_GROWTH", 8)

    table = merge_ranges(spark, tmp_path, [5_000] + [1] * 12, compact_after=9)

    assert_same_rows(table.read().select("id"), list(zip(range(5_012))))
    assert count_rows_on_disk(tmp_path) == 5_012 + 10
    assert count_input_dirs(table) == 4


def test_materialize_writes_to_shared_folder(spark):
    (path,) = storage.materialize(spark.range(1).coalesce(1)).inputFiles()
    assert storage.get_shared_folder(spark).removeprefix("file:") in path


def test_staging_table_deletes_only_requested_partitions(spark):
    staging = storage.PartitionedStagingTable(spark, "id bigint, step string", "step")
    staging.append(spark.range(2).selectExpr("id", "'first' AS step"))
    staging.append(
        staging.read(["first"]).selectExpr("id + 5 AS id", "'second' AS step")
    )

    staging.free(["first", "absent", "first/../step=second"])

    assert_same_rows(staging.read(["first", "second"]), [(5, "second"), (6, "second")])


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        storage.get_shared_folder(make_session({"spark.checkpoint.dir": "hdfs:/x/"}))
        == "hdfs:/x"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(make_session({}))
