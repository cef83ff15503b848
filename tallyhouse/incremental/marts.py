"""Marts updated incrementally from unprocessed silver batches."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import total
from tallyhouse.incremental.history import (
    append_new_rows,
    invoice_bucket,
    build_partition_filter,
)
from tallyhouse.incremental.silver import SilverStore
from tallyhouse.retail import marts, rfm
from tallyhouse.sources.batches import AppendTable, UpsertTable
from tallyhouse.sources.scratch import materialize


def _get_processed_and_pending_batches(
    table: UpsertTable, silver: SilverStore
) -> tuple[list[int], list[int]]:
    """Split the silver batch IDs into those the mart has processed and those still pending."""
    last_batch_id = max(table.batches(), default=-1)
    batch_ids = silver.batches()
    return [batch_id for batch_id in batch_ids if batch_id <= last_batch_id], [
        batch_id for batch_id in batch_ids if batch_id > last_batch_id
    ]


class MonthlyMart:
    """Monthly metrics mart. Distinct counts are not additive, so any month with new lines is fully recomputed."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = UpsertTable(spark, path, ["year_month"])

    def catch_up(self, silver: SilverStore) -> None:
        """Recompute and upsert the months affected by pending batches, reading only those partitions."""
        processed, pending = _get_processed_and_pending_batches(self.table, silver)
        if not pending:
            return
        lines = silver.lines(processed + pending)
        if processed:
            lines = lines.filter(
                build_partition_filter(silver.lines(pending), "sale_month")
            )
        self.table.upsert(pending[-1], marts.monthly_metrics(lines))

    def restatement(self, batch_id: int) -> DataFrame:
        """Return the mart as of a batch, with each month's previous_revenue and status: new, restated or unchanged."""
        previous = self.table.read(before=batch_id).selectExpr(
            "year_month", "revenue AS previous_revenue"
        )
        upserted_keys = self.table.changes(batch_id).selectExpr(
            "year_month", "true AS touched"
        )
        status = (
            F.when(F.isnull("previous_revenue"), "new")
            .when(F.col("touched"), "restated")
            .otherwise("unchanged")
        )
        joined = self.table.read(before=batch_id + 1).join(
            previous, "year_month", "left"
        )
        return (
            joined.join(upserted_keys, "year_month", "left")
            .withColumn("status", status)
            .drop("touched")
        )


class CustomerMart:
    """Customer RFM mart. Measures are updated incrementally; scores are relative, so all are recomputed.

    Invoices already counted are tracked in a separate table, bucketed by invoice number, to avoid rereading old lines.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = UpsertTable(spark, f"{path}/scores", ["customer_id"])
        self._invoices = AppendTable(spark, f"{path}/invoices", partition_by="shelf")

    def catch_up(self, silver: SilverStore) -> None:
        """Process pending batches and overwrite the mart with recomputed scores."""
        processed, pending = _get_processed_and_pending_batches(self.table, silver)
        if not pending:
            return
        activity_dfs = [
            self._new_activity(batch_id, silver.lines([batch_id]))
            for batch_id in pending
        ]
        if processed:
            activity_dfs.append(self.table.read().select(rfm.ACTIVITY_COLUMNS))
        activity = rfm.combine_activity(reduce(DataFrame.unionByName, activity_dfs))
        self.table.replace(
            pending[-1], rfm.score_customers(rfm.with_recency(materialize(activity)))
        )

    def with_previous_total(self, batch_id: int) -> DataFrame:
        """Return the mart as of a batch, with each customer's prior rfm_total as previous_total."""
        previous = self.table.read(before=batch_id).selectExpr(
            "customer_id", "rfm_total AS previous_total"
        )
        return self.table.read(before=batch_id + 1).join(
            previous, "customer_id", "left"
        )

    def _new_activity(self, batch_id: int, lines: DataFrame) -> DataFrame:
        """Compute a batch's RFM deltas. An invoice counts towards frequency only in the first batch it appears in."""
        invoice_keys = ["customer_id", "invoice_no"]
        aggregations = [
            F.max("invoice_ts").alias("last_purchase"),
            total("line_total").alias("monetary"),
        ]
        invoices = materialize(lines.groupBy(invoice_keys).agg(*aggregations))
        bucketed = invoices.filter("invoice_no IS NOT NULL").select(
            *invoice_keys, invoice_bucket().alias("shelf")
        )
        new_invoices = append_new_rows(self._invoices, batch_id, bucketed).selectExpr(
            "customer_id", "1L AS frequency"
        )
        return invoices.drop("invoice_no").unionByName(
            new_invoices, allowMissingColumns=True
        )
