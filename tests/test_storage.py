"""Tests for data layers, batch tables, the catalog and external databases."""

from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tallyhouse.errors import (
    BatchOrderError,
    JobError,
    LoadMismatchError,
    MissingInputError,
)
from tallyhouse.sources import scratch
from tallyhouse.sources.batches import AppendTable, UpsertTable, is_new_batch
from tallyhouse.sources.commits import CommitLog
from tallyhouse.sources.layers import read_layer, overwrite_layer, verify_row_count
from tallyhouse.sources.tables import read_table
from tests.support import assert_rows_equal, make_df, collect_rows

WRITE_FAILURES = (Py4JJavaError, PySparkException)


def make_failing_df(spark):
    """Return a DataFrame whose last task fails, to simulate a partial write."""
    return spark.range(4, numPartitions=4).selectExpr(
        "if(id < 3, id, raise_error('made to fail')) AS id"
    )


def test_reading_missing_or_partially_written_input_raises(spark, tmp_path):
    with pytest.raises(MissingInputError):
        read_table(spark, str(tmp_path), "invoice_lines")
    overwrite_layer(spark.range(2), str(tmp_path))
    with pytest.raises(WRITE_FAILURES):
        overwrite_layer(make_failing_df(spark), str(tmp_path))
    with pytest.raises(MissingInputError):
        read_layer(spark, str(tmp_path))


def test_overwrite_layer_rejects_path_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(JobError, match="will not be replaced"):
            overwrite_layer(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_materialize_writes_to_session_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3))
    assert all(
        scratch.get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    assert_rows_equal(materialized_df, [(0,), (1,), (2,)])


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(JobError, match=r"spark\.checkpoint\.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_append_is_idempotent_and_atomic(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), partition_by="parity")
    table.append(0, spark.range(0).selectExpr("id", "id % 2 AS parity"))
    assert table.read().isEmpty()
    for _ in range(2):
        table.append(1, spark.range(2).selectExpr("id", "id % 2 AS parity"))
    with pytest.raises(WRITE_FAILURES):
        table.append(2, make_failing_df(spark).selectExpr("id", "id % 2 AS parity"))
    assert table.batches() == [0, 1]
    assert_rows_equal(
        table.read().select("id", "parity", "batch"), [(0, 0, 1), (1, 1, 1)]
    )


def test_upsert_replaces_all_rows_for_key_across_snapshots(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], max_changes=3)
    batches = [
        [(1, "a"), (2, "b")],
        [(1, "c"), (1, "d")],
        [(1, "e"), (3, "f")],
        [(2, "g")],
        [],
        [(4, "h")],
    ]
    expected = []
    for batch_id, rows in enumerate(batches):
        table.upsert(batch_id, make_df(spark, rows, "key int, value string"))
        previous, expected = (
            expected,
            [row for row in expected if row[0] not in dict(rows)] + rows,
        )
        assert_rows_equal(table.read(), expected)
    assert_rows_equal(table.read(before=5), previous)
    assert (tmp_path / "snapshot=3").is_dir()


def test_is_new_batch_enforces_batch_order():
    assert is_new_batch(7, [0, 5])
    assert not is_new_batch(0, [0, 5])
    with pytest.raises(BatchOrderError):
        is_new_batch(3, [0, 5])


def test_row_count_mismatch_raises():
    with pytest.raises(LoadMismatchError):
        verify_row_count("a table", expected=2, actual=4)


def test_directory_count_stays_bounded_across_many_batches(spark, tmp_path):
    append_table = AppendTable(spark, f"{tmp_path}/appended", max_small_files=3)
    upsert_table = UpsertTable(spark, f"{tmp_path}/upserted", ["key"], max_changes=3)
    for batch_id in range(16):
        batch_df = spark.range(batch_id, batch_id + 1, numPartitions=1).selectExpr(
            "id % 2 AS key", "id"
        )
        assert collect_rows(append_table.append(batch_id, batch_df)) == [
            (batch_id % 2, batch_id)
        ]
        upsert_table.upsert(batch_id, batch_df)
    assert_rows_equal(
        append_table.read().select("id", "batch"), [(i, i) for i in range(16)]
    )
    assert_rows_equal(upsert_table.read(), [(0, 14), (1, 15)])
    assert append_table.batches() == upsert_table.batches() == list(range(16))
    for table_dir in tmp_path.iterdir():
        assert (
            len(list(table_dir.glob("*=*"))) <= 8
            and len(list(table_dir.glob("_commits/*.json"))) <= 8
        )


@pytest.mark.parametrize("hint", ["", "1", "99"])
def test_finds_latest_commit_with_stale_or_invalid_hint(spark, tmp_path, hint):
    log = CommitLog(spark, str(tmp_path))
    for number in range(3):
        log.commit({"number": number})
    (tmp_path / "latest").write_text(hint)
    assert log.latest() == {"number": 2}


def test_scratch_scope_cleans_up_intermediate_tables(spark):
    with scratch.scratch_scope() as retained_dfs:
        intermediate_df = scratch.materialize(spark.range(3))
        retained_dfs.append(scratch.materialize(intermediate_df.filter("id > 0")))
    assert retained_dfs[0].count() == 2
    with pytest.raises(WRITE_FAILURES):
        intermediate_df.count()


def test_compaction_neither_shuffles_nor_sorts(screened, recorder, tmp_path):
    table = AppendTable(screened, str(tmp_path), partition_by="shelf")
    rows = [
        (batch_id, partition, batch_id)
        for batch_id in range(3)
        for partition in ("a/b", "c", None)
    ]
    table.append_backlog(
        [0, 1, 2], make_df(screened, rows, "value int, shelf string, batch bigint")
    )
    plans = recorder.watch(screened)
    table.compact()
    assert plans and not any("Exchange" in plan or "Sort" in plan for plan in plans)
    assert [file_count for file_count, _ in table.file_sizes().values()] == [1, 1, 1]
    assert_rows_equal(table.read().select("value", "shelf", "batch"), rows)
