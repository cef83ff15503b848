"""Dimension tables upserted from delivery batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.incremental.silver import EXPORT_BATCH
from tallyhouse.operators.timelines import build_validity_periods
from tallyhouse.retail.silver import (
    filter_known_customers,
    standardise,
    filter_valid_prices,
)
from tallyhouse.schemas import PRICE_TYPE
from tallyhouse.sources.batches import AppendTable, UpsertTable, is_new_batch
from tallyhouse.sources.scratch import materialize_with_metrics


class ProductDimension:
    """Product dimension with each stock code's initial description and price, plus its latest delivered price.

    The ingestion time and record ID are stored with latest_price so that a resent older delivery cannot overwrite it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = UpsertTable(spark, path, ["stock_code"])

    def start(self, dim_product: DataFrame) -> None:
        """Initialise the dimension from the full export, unless it is already initialised."""
        column_types = {
            "latest_price": PRICE_TYPE,
            "latest_ingested_at": "timestamp_ntz",
            "latest_record_id": "bigint",
        }
        null_columns = {
            name: F.lit(None).cast(data_type)
            for name, data_type in column_types.items()
        }
        if not self.table.batches():
            self.table.replace(EXPORT_BATCH, dim_product.withColumns(null_columns))

    def merge(self, batch_id: int, deliveries: DataFrame) -> None:
        """Insert new products from their earliest record and update latest_price for all products in the batch."""
        if not is_new_batch(batch_id, self.table.batches()):
            return
        incoming = (
            standardise(
                filter_valid_prices(deliveries).filter("stock_code IS NOT NULL")
            )
            .groupBy("stock_code")
            .agg(
                F.min(
                    F.struct("ingested_at", "record_id", "unit_price", "description")
                ).alias("earliest"),
                F.max(F.struct("ingested_at", "record_id", "unit_price")).alias(
                    "latest"
                ),
            )
        )
        previous_expr = "struct(latest_ingested_at AS ingested_at, latest_record_id AS record_id, latest_price AS unit_price)"
        existing = self.table.read().selectExpr(
            "stock_code",
            "struct(description, unit_price) AS known",
            f"{previous_expr} AS was",
        )
        merged = incoming.join(existing, "stock_code", "left").withColumn(
            "latest", F.greatest("latest", "was")
        )
        changes = merged.selectExpr(
            "stock_code",
            "if(known IS NULL, earliest.description, known.description) AS description",
            "if(known IS NULL, earliest.unit_price, known.unit_price) AS unit_price",
            "latest.unit_price AS latest_price",
            "latest.ingested_at AS latest_ingested_at",
            "latest.record_id AS latest_record_id",
        )
        self.table.upsert(batch_id, changes)

    def with_actions(self, batch_id: int) -> DataFrame:
        """Return the dimension as of a batch, with each product's merge action: inserted, updated or kept."""
        existing_keys = self.table.read(before=batch_id).selectExpr(
            "stock_code", "true AS was_known"
        )
        upserted_keys = self.table.changes(batch_id).selectExpr(
            "stock_code", "true AS touched"
        )
        action = (
            F.when(F.isnull("was_known"), "inserted")
            .when(F.col("touched"), "updated")
            .otherwise("kept")
        )
        snapshot = self.table.read(before=batch_id + 1)
        joined = snapshot.join(existing_keys, "stock_code", "left").join(
            upserted_keys, "stock_code", "left"
        )
        return joined.select(
            "stock_code",
            "description",
            "unit_price",
            "latest_price",
            action.alias("action"),
        )


class CountryHistory:
    """SCD Type 2 history of each known customer's country.

    The underlying observations are also stored, partitioned by month. When a late-arriving line with a different
    country splits a validity period, they are needed to determine when the previous country applies again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = UpsertTable(spark, f"{path}/periods", ["customer_id"])
        self._sightings = AppendTable(spark, f"{path}/sightings", partition_by="month")

    def merge(self, batch_id: int, lines: DataFrame) -> None:
        """Merge cleaned lines, closing or splitting validity periods. Duplicate lines do not affect the result."""
        if not is_new_batch(batch_id, self.table.batches()):
            return
        valid_lines = filter_known_customers(lines).filter(
            "invoice_ts IS NOT NULL AND country IS NOT NULL"
        )
        incoming = valid_lines.select(
            "customer_id",
            "invoice_ts",
            "country",
            month_start("invoice_ts").alias("month"),
        )
        observations = self._sightings.append(
            batch_id, incoming.distinct().hint("rebalance", "month")
        ).drop("month")
        if self.table.batches():
            observations = self._with_history(observations)
        periods = build_validity_periods(
            observations, ["customer_id"], "invoice_ts", "country"
        )
        self.table.upsert(
            batch_id, periods.withColumn("is_current", F.isnull("valid_to"))
        )

    def _with_history(self, new_observations: DataFrame) -> DataFrame:
        """Return observations since each customer's earliest new one, plus period starts to cover older history."""
        cutoffs = new_observations.groupBy("customer_id").agg(
            F.min("invoice_ts").alias("since")
        )
        cutoffs, metrics = materialize_with_metrics(
            cutoffs, month=F.min(month_start("since")).cast("string")
        )
        period_starts = (
            self.table.read()
            .withColumnRenamed("valid_from", "invoice_ts")
            .join(cutoffs, "customer_id")
        )
        recent = self._sightings.read().filter(
            F.col("month") >= F.lit(metrics["month"]).cast("date")
        )
        recent = recent.join(cutoffs, "customer_id").filter("invoice_ts >= since")
        return period_starts.select(new_observations.columns).unionByName(
            recent.select(new_observations.columns)
        )
