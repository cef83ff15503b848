"""Silver layer loaded incrementally from delivery batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_key, month_start
from tallyhouse.functions.numbers import total
from tallyhouse.incremental.history import append_new_rows, build_partition_filter
from tallyhouse.operators.joins import filter_new_records
from tallyhouse.operators.repeats import deduplicate
from tallyhouse.retail.silver import (
    DEDUP_COLUMNS,
    FINGERPRINT_COLUMNS,
    VALID_PRICE_FILTER,
    read_dates,
    standardise,
    unique_lines,
    filter_valid_prices,
)
from tallyhouse.sources.batches import NULL_PARTITION, AppendTable, is_new_batch
from tallyhouse.sources.layers import overwrite_layer
from tallyhouse.sources.scratch import materialize, make_scratch_path

# Batch ID of the full export, which is the initial load for every table.
EXPORT_BATCH = 0
UNDATED = "undated"

# Up to this row count, shuffling the initial batch by month costs less than the small files it avoids.
GATHER_UP_TO_ROWS = 1_000_000

# Maps each column modified by cleaning to the column that stores its raw value.
_ORIGINALS = {
    name: f"original_{name}" for name in ("description", "customer_id", "country")
}
_STORED_IDENTITY = [_ORIGINALS.get(name, name) for name in DEDUP_COLUMNS]


def _with_identity_columns(deduplicated: DataFrame) -> DataFrame:
    """Rename the deduplication key columns to their stored names and add sale_month."""
    return deduplicated.withColumnsRenamed(_ORIGINALS).withColumn(
        "sale_month", month_start("invoice_ts")
    )


def _to_storage_schema(identified: DataFrame) -> DataFrame:
    key_columns = [
        F.col(stored_name).alias(name)
        for name, stored_name in zip(DEDUP_COLUMNS, _STORED_IDENTITY, strict=True)
    ]
    other_columns = [name for name in identified.columns if name not in DEDUP_COLUMNS]
    return standardise(identified.select(*key_columns, *other_columns))


def _get_first_batch_per_line(dated: DataFrame) -> DataFrame:
    return dated.groupBy(DEDUP_COLUMNS).agg(F.min("batch").alias("batch"))


class SilverStore:
    """Cleaned invoice lines, partitioned by sale month and tagged with their batch ID.

    Raw values are stored alongside the cleaned ones because deduplication compares the raw values.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = AppendTable(spark, path, partition_by="sale_month")

    def batches(self) -> list[int]:
        return self.table.batches()

    def merge(self, batch_id: int, raw_lines: DataFrame) -> None:
        """Insert new lines, however late they arrive, scanning only their month partitions for duplicates.

        A large initial batch is written without repartitioning, and the table compacts any month with too many
        files. Parquet compresses the lines so well that even this rewrite is smaller than a shuffle would be.
        """
        committed_ids = self.batches()
        if not is_new_batch(batch_id, committed_ids):
            return
        lines = _with_identity_columns(unique_lines(raw_lines))
        if committed_ids or raw_lines.count() <= GATHER_UP_TO_ROWS:
            append_new_rows(
                self.table, batch_id, lines, _STORED_IDENTITY, _to_storage_schema
            )
        else:
            self.table.append(batch_id, _to_storage_schema(lines))

    def merge_backlog(self, raw_lines: DataFrame) -> None:
        """Merge multiple batches, identified by the `batch` column, in one job. Each line keeps its earliest batch."""
        committed_ids = self.batches()
        batch_rows = raw_lines.select("batch").distinct().collect()
        new_ids = sorted(
            batch_id
            for (batch_id,) in batch_rows
            if is_new_batch(batch_id, committed_ids)
        )
        valid_lines = filter_valid_prices(
            raw_lines.filter(F.col("batch").isin(new_ids))
        )
        batched = valid_lines.withColumn("batch", F.col("batch").cast("bigint"))
        deduplicated = deduplicate(
            batched,
            FINGERPRINT_COLUMNS,
            lambda df: read_dates(df, "batch"),
            _get_first_batch_per_line,
        )
        lines = _with_identity_columns(deduplicated)
        if committed_ids:
            lines = materialize(lines)
            lines = filter_new_records(
                lines,
                self.table.read().filter(build_partition_filter(lines, "sale_month")),
                _STORED_IDENTITY,
            )
        self.table.append_backlog(new_ids, lines, _to_storage_schema)

    def compact(self) -> list[str]:
        """Compact small files in each month partition and delete superseded files written by this run.

        The new files become visible atomically after a row count check. Returns the superseded directories from
        earlier runs, which are no longer read and are left to a retention job.
        """
        self.table.compact()
        return self.table.remove_superseded()

    def files_per_month(self) -> DataFrame:
        """Return the current data file count (`files`) and total size (`bytes`) per year_month."""
        file_stats = self.table.file_sizes()
        rows = [
            (UNDATED if month == NULL_PARTITION else month[:7], *stats)
            for month, stats in file_stats.items()
        ]
        return self.table.spark.createDataFrame(
            rows, "year_month string, files bigint, bytes bigint"
        )

    def totals_per_month(self) -> DataFrame:
        """Return the distinct batch count (`loads`), line_count and revenue per year_month."""
        return (
            self.lines()
            .groupBy(
                F.coalesce(month_key("sale_month"), F.lit(UNDATED)).alias("year_month")
            )
            .agg(
                F.count_distinct("batch").alias("loads"),
                F.count("*").alias("line_count"),
                total("line_total").alias("revenue"),
            )
        )

    def lines(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the cleaned lines for the given batches (all by default), including sale_month and batch."""
        return self.table.read(batch_ids).drop(*_ORIGINALS.values())

    def growth(self) -> DataFrame:
        """Return the inserted row count per batch, with cumulative total_rows and total_revenue."""
        batch_totals = (
            self.lines()
            .groupBy("batch")
            .agg(F.count("*").alias("rows"), F.sum("line_total").alias("revenue"))
        )
        batches = self.table.spark.tvf.explode(F.lit(self.batches())).toDF("batch")
        cumulative_window = Window.orderBy("batch")
        return batches.join(batch_totals, "batch", "left").select(
            "batch",
            F.zeroifnull("rows").alias("inserted"),
            F.zeroifnull(F.sum("rows").over(cumulative_window)).alias("total_rows"),
            F.zeroifnull(F.sum("revenue").over(cumulative_window)).alias(
                "total_revenue"
            ),
        )


def merge_by_arrival_month(silver: SilverStore, deliveries: DataFrame) -> DataFrame:
    """Merge a backlog as one batch per ingested_at month (batch ID yyyyMM) and return per-batch metrics.

    Every delivered row is counted in exactly one of `bad_price`, `repeats` (duplicates) or `inserted`.
    """
    month = month_key("ingested_at")
    batched = deliveries.withColumns(
        {"batch_month": month, "batch": F.translate(month, "-", "").cast("bigint")}
    )
    # Stage the deliveries partitioned by batch so the source is scanned once, not once per batch.
    staged = overwrite_layer(
        batched, make_scratch_path(deliveries.sparkSession, "landing"), ["batch"]
    )
    for (batch_id,) in sorted(staged.select("batch").distinct().collect()):
        silver.merge(batch_id, staged.filter(F.col("batch") == batch_id))

    batch_counts = staged.groupBy("batch", "batch_month").agg(
        F.count("*").alias("delivered"),
        F.count_if(F.expr(VALID_PRICE_FILTER)).alias("priced"),
    )
    return batch_counts.join(silver.growth(), "batch").selectExpr(
        "batch_month",
        "delivered",
        "delivered - priced AS bad_price",
        "priced - inserted AS repeats",
        "inserted",
        "total_rows",
        "total_revenue",
    )
