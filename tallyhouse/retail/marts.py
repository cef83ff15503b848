"""Marts and dimensions built from cleaned invoice lines.

Amounts are net of returns and remain exact decimals. Lines with a null grouping key are excluded.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_of, month_key, month_start
from tallyhouse.functions.numbers import rounded_ratio, total
from tallyhouse.operators.frames import sum_by_key
from tallyhouse.operators.ordering import first_per_key
from tallyhouse.operators.repeats import deduplicate

PRODUCT_KEYS = ["stock_code", "description"]
PRODUCT_SHARDS = 16


def aggregate_by_order(
    lines: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Sum line_total by `keys`, invoice and customer.

    Two distinct counts make Spark expand its input threefold, so they are computed on orders rather than lines.
    Including the invoice in the grouping key also spreads a skewed group across all tasks.
    """
    return lines.groupBy(*keys, "invoice_no", "customer_id").agg(
        F.sum("line_total").alias("line_total"), *extra_aggs
    )


def sales_measures(sum_fn: Callable[[str], Column] = total) -> list[Column]:
    """Return aggregate expressions for orders, revenue and customers."""
    return [
        F.count_distinct("invoice_no").alias("orders"),
        sum_fn("line_total").alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
    ]


def product_measures(sum_fn: Callable[[str], Column] = total) -> list[Column]:
    """Return aggregate expressions for units, revenue and orders."""
    return [
        sum_fn("quantity").alias("units"),
        sum_fn("line_total").alias("revenue"),
        F.count_distinct("invoice_no").alias("orders"),
    ]


def aggregate_by_product(
    lines: DataFrame, sum_fn: Callable[[str], Column] = total, *, stored: bool = False
) -> DataFrame:
    """Compute `product_measures` per stock code and description, keeping null keys as groups.

    Lines rarely share a product and invoice, so map-side aggregation is skipped. Each product is salted into a few
    shards by invoice hash, which spreads hot keys and leaves only a few rows per product for the final aggregation.

    Set `stored` for persisted lines, which are cheap to rescan and avoid that shuffle. The few lines that share a
    product and invoice are merged first. Each row then counts as one order, which allows map-side aggregation.
    """
    if stored:
        sale_keys = [*PRODUCT_KEYS, "invoice_no"]
        amounts = lines.select(*sale_keys, "quantity", "line_total")
        sales = deduplicate(
            amounts,
            ["stock_code", "invoice_no"],
            merge=lambda df: sum_by_key(df, sale_keys),
        )
        sum_exprs = [
            sum_fn("quantity").alias("units"),
            sum_fn("line_total").alias("revenue"),
        ]
        return sales.groupBy(PRODUCT_KEYS).agg(
            *sum_exprs, F.count("invoice_no").alias("orders")
        )
    salt = F.pmod(F.xxhash64("invoice_no"), F.lit(PRODUCT_SHARDS)).alias("shard")
    salted = lines.select(
        *PRODUCT_KEYS, "invoice_no", "quantity", "line_total", salt
    ).repartition(*PRODUCT_KEYS, "shard")
    partial_aggs = salted.groupBy(*PRODUCT_KEYS, "shard").agg(*product_measures(F.sum))
    return partial_aggs.groupBy(PRODUCT_KEYS).agg(
        *[sum_fn(name).alias(name) for name in ("units", "revenue", "orders")]
    )


def _aggregate_sales(lines: DataFrame, key: str) -> DataFrame:
    return (
        aggregate_by_order(lines.filter(F.isnotnull(key)), [key])
        .groupBy(key)
        .agg(*sales_measures())
    )


def with_avg_order_value(metrics: DataFrame) -> DataFrame:
    """Add avg_order_value: revenue per order, rounded half-even to two decimal places."""
    return metrics.withColumn(
        "avg_order_value", rounded_ratio("revenue", "orders", half_even=True)
    )


def daily_metrics(lines: DataFrame) -> DataFrame:
    """Compute orders, revenue, customers and average order value per sale_date."""
    return with_avg_order_value(
        _aggregate_sales(
            lines.withColumn("sale_date", date_of("invoice_ts")), "sale_date"
        )
    )


def monthly_metrics(lines: DataFrame) -> DataFrame:
    """Compute orders, revenue, customers and average order value per year_month."""
    monthly_sales = _aggregate_sales(
        lines.withColumn("year_month", month_start("invoice_ts")), "year_month"
    )
    return with_avg_order_value(
        monthly_sales.withColumn("year_month", month_key("year_month"))
    )


def country_metrics(lines: DataFrame) -> DataFrame:
    """Compute orders, revenue and customers per country."""
    return _aggregate_sales(lines, "country")


def filter_product_lines(lines: DataFrame) -> DataFrame:
    """Keep lines with a non-null stock code and description."""
    return lines.filter("stock_code IS NOT NULL AND description IS NOT NULL")


def product_performance(lines: DataFrame, *, stored: bool = False) -> DataFrame:
    """Compute units, revenue and orders per stock code and description; a code with two descriptions has two rows."""
    return aggregate_by_product(filter_product_lines(lines), stored=stored)


def rename_return_measures(performance: DataFrame) -> DataFrame:
    """Rename the product measures to their return-specific column names."""
    renames = {
        "units": "returned_units",
        "revenue": "returned_value",
        "orders": "return_orders",
    }
    return performance.withColumnsRenamed(renames)


def product_returns(lines: DataFrame) -> DataFrame:
    """Compute returned units and value (both negative) and return orders per stock code and description."""
    return rename_return_measures(product_performance(lines.filter("is_return")))


def dim_customer(lines: DataFrame) -> DataFrame:
    """Build the customer dimension, taking the country from each customer's earliest line."""
    return first_per_key(
        lines, ["customer_id"], ["invoice_ts", "invoice_no"], ["country"]
    )


def dim_product(lines: DataFrame) -> DataFrame:
    """Build the product dimension, taking the description and unit price from each stock code's earliest line."""
    with_stock_code = lines.filter("stock_code IS NOT NULL")
    return first_per_key(
        with_stock_code,
        ["stock_code"],
        ["invoice_ts", "invoice_no"],
        ["description", "unit_price"],
    )
