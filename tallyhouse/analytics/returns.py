"""Return analytics: return rates and matching of returns to their original sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import elapsed_days, month_key, month_start
from tallyhouse.functions.numbers import total
from tallyhouse.operators.timelines import asof_join
from tallyhouse.retail.reports import gross_and_return_measures, return_rate_pct
from tallyhouse.retail.silver import filter_known_customers

# A return can only match a sale of the same product to the same customer.
CUSTOMER_PRODUCT_KEY = ["customer_id", "stock_code"]


def product_return_rates(lines: DataFrame) -> DataFrame:
    """Compute units and value sold and returned, and the return rate by value, per product code."""
    is_return = F.col("is_return")
    product_totals = (
        lines.filter("stock_code IS NOT NULL")
        .groupBy("stock_code")
        .agg(
            total("quantity", ~is_return).alias("sold_units"),
            F.abs(total("quantity", is_return)).alias("returned_units"),
            *gross_and_return_measures(),
        )
    )
    return product_totals.select(
        "stock_code",
        "sold_units",
        "gross_revenue",
        "returned_units",
        "returned_value",
        return_rate_pct(),
    )


def match_returns(lines: DataFrame, sales: DataFrame | None = None) -> DataFrame:
    """As-of join each return to the customer's latest purchase of that product at or before it, if any.

    Purchases come from `sales`, which defaults to `lines`. Duplicates in `sales` do not affect the result.
    """
    returns = lines.filter("is_return").select(
        "invoice_no", "stock_code", "customer_id", "invoice_ts", "quantity"
    )
    purchases = filter_known_customers(lines if sales is None else sales).filter(
        "quantity > 0"
    )
    matched = asof_join(
        returns,
        purchases,
        CUSTOMER_PRODUCT_KEY,
        "invoice_ts",
        ["invoice_no", "unit_price"],
        into="sale",
    )
    return matched.select(
        *returns.columns,
        F.col("sale.invoice_no").alias("sale_invoice_no"),
        F.col("sale.invoice_ts").alias("sale_ts"),
        F.col("sale.unit_price").alias("sale_price"),
        elapsed_days("sale.invoice_ts", "invoice_ts").alias("days_to_return"),
    )


def returns_by_sale_month(lines: DataFrame) -> DataFrame:
    """Compute units sold and returned per product code and sale month, allocating returns in FIFO order."""
    transactions = (
        filter_known_customers(lines)
        .filter("stock_code IS NOT NULL AND invoice_ts IS NOT NULL AND quantity != 0")
        .select(
            *CUSTOMER_PRODUCT_KEY,
            "invoice_ts",
            month_start("invoice_ts").alias("month"),
            "quantity",
        )
    )
    return (
        _allocate_returned_units(transactions)
        .groupBy("stock_code", "month")
        .agg(
            F.sum("sold").alias("sold_units"),
            F.sum("taken_back").alias("returned_units"),
        )
        .select(
            "stock_code",
            month_key("month").alias("sale_month"),
            "sold_units",
            "returned_units",
        )
    )


def _allocate_returned_units(transactions: DataFrame) -> DataFrame:
    """Allocate returned units to sale months in FIFO order for each customer and product.

    No queue is needed: the number of returned units with no earlier sale equals the largest deficit in the
    running balance, and all other returns consume the oldest units. The minimum balance is computed per month
    first, so windows over a full customer-product history have only one row per month.
    """
    timestamp_totals = transactions.groupBy(
        *CUSTOMER_PRODUCT_KEY, "month", "invoice_ts"
    ).agg(
        F.sum("quantity").alias("net"),
        total("quantity", F.col("quantity") > 0).alias("sold"),
    )
    balance_in_month = F.sum("net").over(
        Window.partitionBy(*CUSTOMER_PRODUCT_KEY, "month").orderBy("invoice_ts")
    )
    monthly_totals = (
        timestamp_totals.withColumn("balance", balance_in_month)
        .groupBy(*CUSTOMER_PRODUCT_KEY, "month")
        .agg(
            F.sum("net").alias("net"),
            F.sum("sold").alias("sold"),
            F.min("balance").alias("low_in_month"),
        )
    )
    key_window = Window.partitionBy(CUSTOMER_PRODUCT_KEY)
    prior_months_window = key_window.orderBy("month").rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_totals = monthly_totals.withColumns(
        {
            "low": F.zeroifnull(F.sum("net").over(prior_months_window))
            + F.col("low_in_month"),
            "sold_before": F.zeroifnull(F.sum("sold").over(prior_months_window)),
        }
    )
    matched_units = F.sum(F.expr("sold - net")).over(key_window) + F.least(
        F.min("low").over(key_window), F.lit(0)
    )
    allocated_units = F.least(
        "sold", F.greatest(matched_units - F.col("sold_before"), F.lit(0))
    )
    return running_totals.select(
        "stock_code", "month", "sold", allocated_units.alias("taken_back")
    ).filter("sold > 0")
