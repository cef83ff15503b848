"""Tests that streams produce the same tables regardless of arrival order, batch boundaries and restarts."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime
from functools import partial
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.cli import main
from tallyhouse.retail.bronze import filter_accepted_records
from tallyhouse.retail.inputs import read_lines_with_duplicates
from tallyhouse.retail.marts import dim_product
from tallyhouse.retail.sql import BRONZE_INGEST
from tallyhouse.schemas import TABLE_SCHEMAS
from tallyhouse.sources.batches import AppendTable
from tallyhouse.sources.layers import overwrite_layer
from tallyhouse.streaming import layers, marts, monitors, sql
from tallyhouse.streaming.runtime import read_stream
from tests import odd_data
from tests.support import make_arrow_table, assert_rows_equal, collect_rows, run_sql

REFERENCE_SQL_BY_STREAM = {
    layers.silver_stream: sql.STREAM_SILVER_CLEAN,
    marts.daily_metrics_stream: sql.STREAM_DAILY_METRICS,
    marts.customer_activity_stream: sql.STREAM_CUSTOMER_ACTIVITY,
    marts.country_windows_stream: sql.STREAM_COUNTRY_WINDOWS,
    monitors.quality_stream: sql.STREAM_QUALITY_MONITOR,
    monitors.late_lines_stream: sql.STREAM_LATE_LINES,
    monitors.price_alerts_stream: sql.STREAM_PRICE_ALERTS,
}


def run_with_a_crash(spark, folder, table: str, build):
    """Stream a table's rows in random order as three batches, failing after the second is written but before Spark commits it."""
    rows = odd_data.tables()[table]
    Random(12).shuffle(rows)
    source_dir = folder / "inbox"
    source_dir.mkdir()

    def write_input_file(file_index: int) -> None:
        pq.write_table(
            make_arrow_table(rows[file_index::3], TABLE_SCHEMAS[table]),
            source_dir / f"{file_index}.parquet",
        )

    def create_job():
        return build(
            read_stream(
                spark, str(source_dir), TABLE_SCHEMAS[table], files_per_batch=1
            ),
            str(folder / "table"),
        )

    write_input_file(0)
    write_input_file(1)
    initial_job = create_job()

    def store_then_crash(batch_df, batch_id):
        initial_job.store_batch(batch_df, batch_id)
        if batch_id == 1:
            raise OSError("made to fail")

    with pytest.raises(StreamingQueryException, match="made to fail"):
        replace(initial_job, store_batch=store_then_crash).drain()
    write_input_file(2)
    result_df = create_job().drain()
    assert initial_job.table.batches() == [0, 1, 2]
    assert not list(folder.rglob("_checkpoint/state"))
    return result_df


def assert_table_matches_sql(stored, query: str, data_dir: str) -> None:
    columns, expected_rows = run_sql(query, data_dir)
    assert_rows_equal(collect_rows(stored, *dict(columns)), expected_rows)


@pytest.fixture(scope="module")
def crashed_streams(strained, odd_dir, tmp_path_factory):
    """Run all delivery streams concurrently through a crash and restart, yielding futures keyed by stream."""
    products_path = str(tmp_path_factory.mktemp("products"))
    overwrite_layer(
        dim_product(read_lines_with_duplicates(strained, odd_dir)), products_path
    )

    def submit_stream(pool, stream):
        build = (
            partial(stream, products=products_path)
            if stream is monitors.price_alerts_stream
            else stream
        )
        return pool.submit(
            run_with_a_crash,
            strained,
            tmp_path_factory.mktemp("stream"),
            "invoice_deliveries",
            build,
        )

    with ThreadPoolExecutor(len(REFERENCE_SQL_BY_STREAM)) as pool:
        yield {
            stream: submit_stream(pool, stream) for stream in REFERENCE_SQL_BY_STREAM
        }


@pytest.mark.parametrize("stream", REFERENCE_SQL_BY_STREAM)
def test_delivery_streams_recover_from_crash(crashed_streams, odd_dir, stream):
    assert_table_matches_sql(
        crashed_streams[stream].result(), REFERENCE_SQL_BY_STREAM[stream], odd_dir
    )


def test_file_ingestion_recovers_from_crash_and_preserves_session_config(
    spark, odd_dir, tmp_path
):
    session = spark.newSession()
    original_conf = session.conf.getAll
    load_log_df = run_with_a_crash(
        session, tmp_path, "invoice_files", layers.bronze_stream
    )
    assert_table_matches_sql(load_log_df, sql.STREAM_BRONZE_INGEST, odd_dir)
    assert_table_matches_sql(
        filter_accepted_records(
            layers.get_bronze_table(spark, f"{tmp_path}/table").read()
        ),
        BRONZE_INGEST,
        odd_dir,
    )
    assert session.conf.getAll == original_conf


def test_monitor_scans_only_month_partitions_in_batch(spark, tmp_path):
    source_dir = tmp_path / "inbox"
    output_dir = tmp_path / "findings"
    schema = TABLE_SCHEMAS["invoice_deliveries"]
    source_dir.mkdir()

    def ingest_records(name: str, *records: tuple[int, int]) -> None:
        undated_rows = [
            (record_id, *[None] * 8, datetime(2024, month, 1), "depot.csv")
            for record_id, month in records
        ]
        pq.write_table(
            make_arrow_table(undated_rows, schema), source_dir / f"{name}.parquet"
        )
        monitors.late_lines_stream(
            read_stream(spark, str(source_dir), schema), str(output_dir)
        ).drain()

    ingest_records("first", (1, 2), (2, 3))
    # Corrupt the February partition so that any attempt to read it fails.
    (february_file,) = output_dir.glob("segment=*/shelf=2024-02/part-*")
    february_file.write_bytes(b"no Parquet")
    ingest_records("second", (2, 3), (3, 3), (3, 3))
    march_df = (
        AppendTable(spark, str(output_dir), "shelf").read().filter("shelf = '2024-03'")
    )
    assert_rows_equal(
        collect_rows(march_df, "record_id", "status"), [(2, "undated"), (3, "undated")]
    )


def test_file_stream_ingests_each_file_once(spark, tmp_path):
    source_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "bronze")
    source_dir.mkdir()
    for name, record in [("first one.csv", "1,A,mug,2"), ("second.csv", "1,A,mug,two")]:
        (source_dir / name).write_text(f"{odd_data.INVOICE_HEADER}\n{record}\n")
        assert (
            main(
                [
                    "stream",
                    "bronze",
                    "--source",
                    str(source_dir),
                    "--output",
                    output_dir,
                ]
            )
            == 0
        )
    load_log_df = (
        AppendTable(spark, f"{output_dir}/load_log").read().drop("file_id", "batch")
    )
    assert_rows_equal(
        load_log_df, [("first one.csv", 1, 0, 2), ("second.csv", 0, 1, 0)]
    )


def test_file_stream_splits_large_file_across_partitions(spark, tmp_path):
    records = [
        f"{line_no},A,mug,{'two' if line_no % 100 == 0 else 1}"
        for line_no in range(2, 1000)
    ]
    (tmp_path / "inbox/depot").mkdir(parents=True)
    (tmp_path / "inbox/depot/large.csv").write_text(
        "\n".join([odd_data.INVOICE_HEADER, *records, "x," * 21_000])
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    job = layers.bronze_stream(
        layers.read_text_stream(session, f"{tmp_path}/inbox"), f"{tmp_path}/bronze"
    )
    partition_counts = []

    def store_batch(batch_df, batch_id):
        partition_counts.append(
            batch_df.selectExpr("spark_partition_id()").distinct().count()
        )
        job.store_batch(batch_df, batch_id)

    assert_rows_equal(
        replace(job, store_batch=store_batch).drain().drop("file_id"),
        [("large.csv", 989, 10, 989)],
    )
    rejected_df = (
        layers.get_bronze_table(spark, f"{tmp_path}/bronze")
        .read()
        .filter("status = 'rejected'")
    )
    assert_rows_equal(collect_rows(rejected_df, "line_no"), zip(range(100, 1001, 100)))
    assert partition_counts[0] >= 3
