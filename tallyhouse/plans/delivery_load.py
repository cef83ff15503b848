"""Nightly load that atomically merges a batch of deliveries into all incremental tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import MissingInputError, RunStoppedError
from tallyhouse.functions.numbers import total
from tallyhouse.incremental.dimensions import CountryHistory, ProductDimension
from tallyhouse.incremental.marts import CustomerMart, MonthlyMart
from tallyhouse.incremental.silver import EXPORT_BATCH, SilverStore
from tallyhouse.plans.runs import exclusive_run
from tallyhouse.retail.marts import dim_product
from tallyhouse.session import run_concurrently
from tallyhouse.sources.batches import is_new_batch
from tallyhouse.sources.commits import CommitLog
from tallyhouse.sources.layers import read_layer, overwrite_layer


class DeliveryLoad:
    """Incremental load of the silver table, two marts and two dimensions under one root path.

    Each batch is written to the landing area, merged into each table, and then marked complete in the commit log.
    `tables` reads only completed batches, so a batch is visible in all five tables or in none. `should_stop` is
    checked after the silver merge and before the downstream updates; if it returns True, the load raises
    `RunStoppedError`. To recover from any failure, call `resume` or merge the next batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        should_stop: Callable[[], bool] | None = None,
    ):
        self._spark = spark
        self._root = root
        self._should_stop = should_stop
        self._progress = CommitLog(spark, f"{root}/_commits")
        self.silver = SilverStore(spark, f"{root}/clean_lines")
        self.months = MonthlyMart(spark, f"{root}/monthly_metrics")
        self.customers = CustomerMart(spark, f"{root}/customer_rfm")
        self.products = ProductDimension(spark, f"{root}/dim_product")
        self.countries = CountryHistory(spark, f"{root}/country_history")

    def start(self, raw_lines: DataFrame) -> None:
        """Initialize all tables from the full export, unless the initial load is already complete."""
        with exclusive_run(self._spark, self._root):
            if not self._progress.latest():
                self.silver.merge(EXPORT_BATCH, raw_lines)
                self._follow_silver(
                    EXPORT_BATCH,
                    lambda: self.products.start(dim_product(self.silver.lines())),
                )

    def merge(self, batch_id: int, deliveries: DataFrame) -> None:
        """Merge one batch. A new `batch_id` must exceed all previous ones; replaying a known id is a no-op."""
        with exclusive_run(self._spark, self._root):
            self._finish_landed_batch()
            last_complete_id = self._last_complete()
            if is_new_batch(batch_id, self.silver.batches()):
                overwrite_layer(deliveries, f"{self._root}/landing")
                self._progress.commit(
                    {"complete": last_complete_id, "landed": batch_id}
                )
                self._finish_landed_batch()

    def resume(self) -> None:
        """Resume the interrupted batch, if any, from its copy in the landing area."""
        with exclusive_run(self._spark, self._root):
            self._finish_landed_batch()

    def compact(self) -> list[str]:
        """Compact the silver table while no load is running; see `SilverStore.compact`."""
        with exclusive_run(self._spark, self._root):
            return self.silver.compact()

    def tables(self) -> dict[str, DataFrame]:
        """Return all five tables as of the last completed batch."""
        before_batch_id = self._last_complete() + 1
        return {
            "clean_lines": self.silver.lines(
                self.silver.table.batches(before_batch_id)
            ),
            "monthly_metrics": self.months.table.read(before_batch_id),
            "customer_rfm": self.customers.table.read(before_batch_id),
            "dim_product": self.products.table.read(before_batch_id),
            "country_history": self.countries.table.read(before_batch_id),
        }

    def control_totals(self) -> DataFrame:
        """Return one row of counts and sums over the five tables as of the last completed batch."""
        tables = self.tables()
        measures = {
            "line_count": ("clean_lines", F.count("*")),
            "customers": ("customer_rfm", F.count("*")),
            "products": ("dim_product", F.count("*")),
            "periods": ("country_history", F.count("*")),
            "revenue": ("monthly_metrics", total("revenue")),
            "orders": ("monthly_metrics", total("orders")),
            "rfm_total": ("customer_rfm", total("rfm_total")),
            "latest_price": ("dim_product", total("latest_price")),
        }
        columns = [
            tables[table].agg(measure).scalar().alias(name)
            for name, (table, measure) in measures.items()
        ]
        return self._spark.range(1, numPartitions=1).select(columns)

    def _last_complete(self) -> int:
        if not (progress := self._progress.latest()):
            raise MissingInputError(f"Load the full export into {self._root} first")
        return progress["complete"]

    def _finish_landed_batch(self) -> None:
        if (batch_id := self._progress.latest().get("landed")) is not None:
            deliveries = read_layer(self._spark, f"{self._root}/landing")
            self.silver.merge(batch_id, deliveries)
            self._follow_silver(
                batch_id, lambda: self.products.merge(batch_id, deliveries)
            )

    def _follow_silver(
        self, batch_id: int, update_products: Callable[[], None]
    ) -> None:
        if self._should_stop and self._should_stop():
            raise RunStoppedError(
                f"The load of batch {batch_id} was stopped; resume it to finish"
            )
        updates = [
            update_products,
            lambda: self.countries.merge(batch_id, self.silver.lines([batch_id])),
            lambda: self.months.catch_up(self.silver),
            lambda: self.customers.catch_up(self.silver),
        ]
        run_concurrently(self._spark, lambda update: update(), updates)
        self._progress.commit({"complete": batch_id})
