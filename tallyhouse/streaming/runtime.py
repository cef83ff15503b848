"""Streaming read, deduplication and write utilities with exactly-once semantics across restarts.

On restart, Spark replays the in-flight micro-batch with the same rows and batch ID. Each table commits a given
batch ID only once, so replays are idempotent. Job state is also stored in these tables, which avoids unbounded
state on the executors.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.incremental.history import append_new_rows
from tallyhouse.operators.frames import explode_labelled_rows
from tallyhouse.sources.batches import AppendTable, UpsertTable
from tallyhouse.sources.filesystem import SharedPath
from tallyhouse.sources.scratch import materialize, scratch_scope

MAX_BATCH_BYTES = 64 * 1024**3


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    *,
    files_per_batch: int | None = None,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Stream files as they arrive in a directory, processing any backlog in bounded micro-batches."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    )
    if SharedPath(spark, path).is_file():
        # The file source requires a directory or glob, so convert the path to a glob that matches only this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.load(path, file_format, schema, **rate_limit, **options)


def unpivot_facts(
    stream_df: DataFrame, kinds: Mapping[str, tuple[Sequence[str], Column]]
) -> DataFrame:
    """Unpivot each row into one fact per `kind`, setting the columns that kind does not use to null.

    Each kind maps to its columns and a partition expression (`shelf`) derived from them. Counting the first-seen
    facts of a kind gives an exact distinct count that is additive across batches.
    """
    null_columns = {
        name: F.lit(None).cast(stream_df.schema[name].dataType)
        for names, _ in kinds.values()
        for name in names
    }
    projections = {
        kind: {
            **null_columns,
            **{name: F.col(name) for name in names},
            "shelf": partition_expr.cast("string"),
        }
        for kind, (names, partition_expr) in kinds.items()
    }
    return stream_df.select(explode_labelled_rows("kind", projections))


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its target table and the function that writes each micro-batch to that table."""

    rows: DataFrame
    table: AppendTable | UpsertTable
    store_batch: Callable[[DataFrame, int], object]

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint, triggering every `interval` (e.g. "1 minute") or with `availableNow` if unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.store_batch(batch_df, batch_id)

        writer = self.rows.writeStream.foreachBatch(process_batch).trigger(**trigger)
        return writer.start(checkpointLocation=f"{self.table.path}/_checkpoint")

    def drain(self) -> DataFrame:
        """Process all available input and return the contents of the target table."""
        query = self.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.table.read().drop("batch", "shelf")


def build_append_job(
    stream_df: DataFrame, path: str, dedup_keys: list[str]
) -> StreamJob:
    """Build a job that appends each row exactly once, no matter how late a duplicate arrives.

    Duplicates are equal in all columns and matched on `dedup_keys`. Each batch scans only its own `shelf` partitions.
    """
    table = AppendTable(stream_df.sparkSession, path, partition_by="shelf")
    return StreamJob(
        stream_df,
        table,
        lambda batch_df, batch_id: append_new_rows(
            table, batch_id, batch_df.distinct(), dedup_keys
        ),
    )


def build_aggregation_job(
    facts_df: DataFrame,
    table: UpsertTable,
    aggregate: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
) -> StreamJob:
    """Build a job that aggregates each fact into running totals exactly once and upserts only the changed keys.

    Processed facts are tracked in a table on shared storage instead of the state store, and each batch scans only its
    own partitions. `aggregate` computes partial totals from new facts, and `merge` combines them with the stored totals.
    """
    seen_facts = AppendTable(table.spark, f"{table.path}/counted", partition_by="shelf")

    def store_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_df = aggregate(
            append_new_rows(seen_facts, batch_id, batch_df.distinct())
        )
        if table.batches(before=batch_id):
            partial_df = materialize(totals_df)
            existing_df = table.read(before=batch_id).join(
                partial_df, list(table.keys), "left_semi"
            )
            totals_df = existing_df.select(partial_df.columns).unionByName(partial_df)
        table.upsert(batch_id, merge(totals_df))

    return StreamJob(facts_df, table, store_batch)
