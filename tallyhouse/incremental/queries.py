"""Incremental jobs that load the full export from a data directory and then merge its deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_of
from tallyhouse.incremental.dimensions import CountryHistory, ProductDimension
from tallyhouse.incremental.marts import CustomerMart, MonthlyMart
from tallyhouse.incremental.silver import (
    EXPORT_BATCH,
    SilverStore,
    merge_by_arrival_month,
)
from tallyhouse.operators.frames import cast_decimals_to_double
from tallyhouse.retail.inputs import read_lines_with_duplicates, read_raw_lines
from tallyhouse.retail.marts import dim_product
from tallyhouse.retail.silver import clean_lines_with_duplicates
from tallyhouse.sources.scratch import make_scratch_path
from tallyhouse.sources.tables import read_table

DELIVERY_BATCH = EXPORT_BATCH + 1


def _read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_deliveries")


def _build_initial_silver(spark: SparkSession, data_dir: str) -> SilverStore:
    silver = SilverStore(spark, make_scratch_path(spark, "silver"))
    silver.merge(EXPORT_BATCH, read_raw_lines(spark, data_dir))
    return silver


def _build_then_update(
    mart: MonthlyMart | CustomerMart, spark: SparkSession, data_dir: str
) -> None:
    silver = _build_initial_silver(spark, data_dir)
    mart.catch_up(silver)
    silver.merge(DELIVERY_BATCH, _read_deliveries(spark, data_dir))
    mart.catch_up(silver)


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge deliveries into silver by ingestion month and reconcile the row counts of each batch."""
    return cast_decimals_to_double(
        merge_by_arrival_month(
            _build_initial_silver(spark, data_dir), _read_deliveries(spark, data_dir)
        )
    )


def monthly_metrics_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the monthly mart and flag previously reported months that were restated."""
    mart = MonthlyMart(spark, make_scratch_path(spark, "monthly_metrics"))
    _build_then_update(mart, spark, data_dir)
    return cast_decimals_to_double(mart.restatement(DELIVERY_BATCH))


def customer_rfm_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the customer mart and return each customer's current and previous total RFM score."""
    mart = CustomerMart(spark, make_scratch_path(spark, "customer_rfm"))
    _build_then_update(mart, spark, data_dir)
    return cast_decimals_to_double(mart.with_previous_total(DELIVERY_BATCH))


def dim_product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert deliveries into the product dimension and return the merge action for each stock code."""
    dimension = ProductDimension(spark, make_scratch_path(spark, "dim_product"))
    dimension.start(dim_product(read_lines_with_duplicates(spark, data_dir)))
    dimension.merge(DELIVERY_BATCH, _read_deliveries(spark, data_dir))
    return cast_decimals_to_double(dimension.with_actions(DELIVERY_BATCH))


def customer_country_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's SCD Type 2 country history, corrected for late-arriving lines."""
    history = CountryHistory(spark, make_scratch_path(spark, "country_history"))
    history.merge(EXPORT_BATCH, read_lines_with_duplicates(spark, data_dir))
    history.merge(
        DELIVERY_BATCH, clean_lines_with_duplicates(_read_deliveries(spark, data_dir))
    )
    return history.table.read()


def silver_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate nightly loads into silver and report file counts per month before and after compaction."""
    export = read_raw_lines(spark, data_dir)
    nightly_batch_id = (
        F.translate(date_of("ingested_at").cast("string"), "-", "")
        .cast("bigint")
        .alias("batch")
    )
    deliveries = _read_deliveries(spark, data_dir).select(
        *export.columns, nightly_batch_id
    )
    silver = SilverStore(spark, make_scratch_path(spark, "silver"))
    silver.merge_backlog(
        export.withColumn("batch", F.lit(EXPORT_BATCH)).unionByName(deliveries)
    )
    files_before = silver.files_per_month().selectExpr(
        "year_month", "files AS files_before"
    )
    silver.compact()
    files_after = silver.files_per_month().toDF(
        "year_month", "files_after", "bytes_after"
    )
    return cast_decimals_to_double(
        silver.totals_per_month()
        .join(files_before, "year_month")
        .join(files_after, "year_month")
    )
