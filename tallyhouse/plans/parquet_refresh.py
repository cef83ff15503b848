"""Lightweight retail refresh that writes Parquet marts and applies fewer transformations to the source.

Differences from the full refresh: deduplication compares raw date strings, only plain spaces are trimmed from
descriptions, countries are not normalized, null keys form their own group, sums over no values are null,
averages are not rounded, recency is measured in calendar days, and RFM scores are not computed.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse.functions.dates import calendar_days, date_of, month_key
from tallyhouse.functions.numbers import ratio
from tallyhouse.operators.repeats import deduplicate
from tallyhouse.plans.layout import Lake
from tallyhouse.plans.runs import Journal, run_stages
from tallyhouse.retail import bronze, gold, marts, rfm, silver
from tallyhouse.schemas import INVOICE_LINES_SCHEMA
from tallyhouse.session import run_concurrently
from tallyhouse.sources.layers import (
    read_layer,
    overwrite_layer,
    require_non_empty,
    write_metrics,
)
from tallyhouse.sources.scratch import materialize


def _aggregate_sales(lines: DataFrame, key_name: str, key_expr: Column) -> DataFrame:
    orders = marts.aggregate_by_order(lines.withColumn(key_name, key_expr), [key_name])
    return orders.groupBy(key_name).agg(*marts.sales_measures(F.sum))


def _aggregate_sales_by_period(
    lines: DataFrame, key_name: str, period: Column
) -> DataFrame:
    return _aggregate_sales(lines, key_name, period).withColumn(
        "avg_order_value", ratio("revenue", "orders")
    )


def _product_performance(lines: DataFrame) -> DataFrame:
    return marts.aggregate_by_product(lines, F.sum, stored=True)


MARTS = {
    "daily_metrics": lambda lines: _aggregate_sales_by_period(
        lines, "sale_date", date_of("invoice_ts")
    ),
    "monthly_metrics": lambda lines: _aggregate_sales_by_period(
        lines, "year_month", month_key("invoice_ts")
    ),
    "country_metrics": lambda lines: _aggregate_sales(
        lines, "country", F.col("country")
    ),
    "product_performance": _product_performance,
    "customer_rfm": lambda lines: rfm.with_recency(
        materialize(rfm.customer_activity(lines, F.sum)), calendar_days
    ),
    "product_returns": lambda lines: marts.rename_return_measures(
        _product_performance(lines.filter("is_return"))
    ),
}


def _clean(unique_lines: DataFrame) -> DataFrame:
    filled = silver.fill_missing(
        silver.read_dates(silver.filter_valid_prices(unique_lines))
    )
    return silver.add_measures(
        filled.withColumn("description", F.upper(F.trim("description")))
    )


def _build_silver(lake: Lake, source_name: str, run_at: datetime) -> None:
    """Write the cleaned lines to silver, and the duplicate and null counts to the cleaning report."""
    raw_lines = require_non_empty(
        bronze.read_bronze(lake.spark, lake.bronze), lake.bronze
    ).select(INVOICE_LINES_SCHEMA.names)
    observation = Observation()
    null_counts = [
        F.count_if(F.isnull(name)).alias(f"{name}_nulls")
        for name in INVOICE_LINES_SCHEMA.names
    ]
    unique_lines = deduplicate(raw_lines, silver.FINGERPRINT_COLUMNS).observe(
        observation, F.count("*").alias("unique_lines"), *null_counts
    )
    overwrite_layer(
        silver.add_run_metadata(_clean(unique_lines), source_name, run_at), lake.silver
    )

    metrics = {
        "repeats_removed": raw_lines.count() - observation.get["unique_lines"],
        **observation.get,
    }
    write_metrics(lake.spark, lake.cleaning_report, metrics)


def _build_gold(lake: Lake) -> None:
    inputs = gold.prepare_mart_inputs(read_layer(lake.spark, lake.silver), MARTS)
    run_concurrently(
        lake.spark,
        lambda name: overwrite_layer(MARTS[name](inputs[name]), f"{lake.gold}/{name}"),
        MARTS,
    )


def refresh_parquet_layers(
    lake: Lake,
    source: str | DataFrame,
    source_name: str = "invoices",
    run_at: datetime | None = None,
    *,
    resume: bool = False,
) -> Journal:
    """Replace the bronze and silver layers, the cleaning report and the six marts in a single commit."""

    def build_bronze(run: Journal) -> None:
        bronze.build_bronze(
            lake.spark, source, lake.for_run(run).bronze, source_name, run.run_at
        )

    stages = {
        "bronze": build_bronze,
        "silver": lambda run: _build_silver(lake.for_run(run), source_name, run.run_at),
        "gold": lambda run: _build_gold(lake.for_run(run)),
        "commit": lambda run: lake.for_run(run).warehouse.register({}),
    }
    return run_stages(lake.spark, lake.root, stages, run_at, resume=resume)
