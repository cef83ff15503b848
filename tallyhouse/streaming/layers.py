"""Streaming ingestion into the bronze and silver layers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import total
from tallyhouse.incremental.silver import SilverStore
from tallyhouse.retail import bronze, silver
from tallyhouse.sources.batches import AppendTable
from tallyhouse.sources.text_lines import (
    FOLDER_OPTIONS,
    number_lines,
    read_lines,
    require_nothing_hidden,
    split_lines,
)
from tallyhouse.streaming.runtime import StreamJob, read_stream


def read_text_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from files arriving in a directory or its subdirectories, reading by input split.

    Hidden data files are rejected at startup. Any that appear later are assumed to be in-progress writes.
    """
    require_nothing_hidden(spark, path)
    options = {
        "files_per_batch": files_per_batch,
        "file_format": "text",
        **FOLDER_OPTIONS,
    }
    return split_lines(
        read_stream(spark, path, "value string", **options), bronze.ENCODING
    )


def get_bronze_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the records table that `bronze_stream` writes under `path`, with rejected records in their own partition."""
    return AppendTable(spark, f"{path}/records", partition_by="status")


def bronze_stream(files: DataFrame, path: str) -> StreamJob:
    """Build a job that appends each file's records to bronze exactly once, with ingestion metadata.

    `files` is a stream of received files or the output of `read_text_stream`. The job's output table is the load log.
    """
    spark = files.sparkSession
    bronze_table = get_bronze_table(spark, path)
    log_table = AppendTable(spark, f"{path}/load_log")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines_df = (
            read_lines(spark, batch_df, bronze.ENCODING)
            if "content" in batch_df.columns
            else number_lines(batch_df)
        )
        log_table.append(
            batch_id,
            load_log(
                bronze_table.append(
                    batch_id, bronze.with_ingestion_metadata(lines_df, datetime.now())
                )
            ),
        )

    return StreamJob(files, log_table, write_batch)


def load_log(records_df: DataFrame) -> DataFrame:
    """Aggregate accepted records, rejected records and accepted units per file. Empty files appear via their header row."""
    is_accepted = F.expr("status = 'accepted'")
    return records_df.groupBy("file_id", F.col("source_file").alias("file_name")).agg(
        F.count_if(is_accepted).alias("accepted"),
        F.count_if(F.expr("status = 'rejected'")).alias("rejected"),
        total("quantity", is_accepted).alias("units"),
    )


def select_priced_lines(deliveries: DataFrame) -> DataFrame:
    """Select the deduplication columns of lines with a valid price, without dropping duplicates."""
    return silver.read_dates(silver.filter_valid_prices(deliveries))


def silver_stream(deliveries: DataFrame, path: str) -> StreamJob:
    """Build a job that merges each micro-batch into silver, deduplicating against existing rows for the same months."""
    silver_store = SilverStore(deliveries.sparkSession, path)
    return StreamJob(
        deliveries,
        silver_store.table,
        lambda batch_df, batch_id: silver_store.merge(batch_id, batch_df),
    )
