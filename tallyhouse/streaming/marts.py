"""Marts updated incrementally from the delivery stream, with exact counts and monetary amounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_of, month_key
from tallyhouse.functions.numbers import total
from tallyhouse.incremental.history import invoice_bucket
from tallyhouse.operators.frames import sum_by_key
from tallyhouse.retail.marts import with_avg_order_value
from tallyhouse.retail.reports import gross_and_return_measures
from tallyhouse.retail.rfm import combine_activity
from tallyhouse.retail.silver import (
    DEDUP_COLUMNS,
    UNKNOWN_CUSTOMER_ID,
    add_measures,
    standardise,
)
from tallyhouse.sources.batches import UpsertTable
from tallyhouse.streaming.layers import select_priced_lines
from tallyhouse.streaming.runtime import StreamJob, build_aggregation_job, unpivot_facts

WINDOW_DAYS = 7


def _select_lines_with_customer_id(deliveries: DataFrame) -> DataFrame:
    """Select priced lines and add the null-filled customer ID as `account`, keeping the original for deduplication."""
    return select_priced_lines(deliveries).withColumn(
        "account", F.coalesce("customer_id", F.lit(UNKNOWN_CUSTOMER_ID))
    )


def _count_new_orders() -> Column:
    return F.count_if(F.expr("kind = 'order' AND invoice_no IS NOT NULL"))


def daily_metrics_stream(deliveries: DataFrame, path: str) -> StreamJob:
    """Build a job that maintains orders, revenue, customers and average order value per sale_date."""
    lines_df = _select_lines_with_customer_id(deliveries).withColumn(
        "sale_date", date_of("invoice_ts")
    )
    month = month_key("sale_date")
    fact_specs = {
        "line": (["sale_date", *DEDUP_COLUMNS], month),
        "order": (["sale_date", "invoice_no"], month),
        "customer": (["sale_date", "account"], month),
    }

    def aggregate_batch(new_facts_df: DataFrame) -> DataFrame:
        return (
            add_measures(new_facts_df)
            .groupBy("sale_date")
            .agg(
                _count_new_orders().alias("orders"),
                total("line_total").alias("revenue"),
                F.count_if(F.expr("kind = 'customer'")).alias("customers"),
            )
        )

    facts_df = unpivot_facts(lines_df.filter("sale_date IS NOT NULL"), fact_specs)
    table = UpsertTable(deliveries.sparkSession, path, ["sale_date"])
    return build_aggregation_job(
        facts_df,
        table,
        aggregate_batch,
        lambda days: with_avg_order_value(sum_by_key(days, table.keys)),
    )


def customer_activity_stream(deliveries: DataFrame, path: str) -> StreamJob:
    """Build a job that maintains last_purchase, frequency and monetary per customer."""
    fact_specs = {
        "line": (["account", *DEDUP_COLUMNS], month_key("invoice_ts")),
        "order": (["account", "invoice_no"], invoice_bucket()),
    }

    def aggregate_batch(new_facts_df: DataFrame) -> DataFrame:
        return (
            add_measures(new_facts_df)
            .groupBy(F.col("account").alias("customer_id"))
            .agg(
                F.max("invoice_ts").alias("last_purchase"),
                _count_new_orders().alias("frequency"),
                total("line_total").alias("monetary"),
            )
        )

    facts_df = unpivot_facts(_select_lines_with_customer_id(deliveries), fact_specs)
    return build_aggregation_job(
        facts_df,
        UpsertTable(deliveries.sparkSession, path, ["customer_id"]),
        aggregate_batch,
        combine_activity,
    )


def country_windows_stream(
    deliveries: DataFrame, path: str, days: int = WINDOW_DAYS
) -> StreamJob:
    """Build a job that maintains line count, gross revenue and returned value per country over sliding windows.

    A new window starts every midnight.
    """
    table = UpsertTable(deliveries.sparkSession, path, ["window_start", "country"])

    def aggregate_batch(new_lines_df: DataFrame) -> DataFrame:
        # Pre-aggregate so that only one row per day and country is exploded into windows, rather than every line.
        daily_df = (
            standardise(new_lines_df)
            .groupBy(date_of("invoice_ts").alias("day"), "country")
            .agg(F.count("*").alias("line_count"), *gross_and_return_measures())
        )
        window_starts = F.explode(F.sequence(F.date_sub("day", days - 1), "day"))
        return (
            daily_df.filter("country IS NOT NULL")
            .withColumn("window_start", window_starts)
            .drop("day")
        )

    lines_df = (
        select_priced_lines(deliveries)
        .filter("invoice_ts IS NOT NULL")
        .withColumn("shelf", month_key("invoice_ts"))
    )
    return build_aggregation_job(
        lines_df,
        table,
        aggregate_batch,
        lambda windows_df: sum_by_key(windows_df, table.keys),
    )
