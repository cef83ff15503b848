"""The ten standard reports. Each reads one published table and rounds monetary amounts to two decimal places."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tallyhouse.functions.dates import weekday_number
from tallyhouse.functions.labels import map_labels
from tallyhouse.functions.numbers import round_money, rounded_ratio, total
from tallyhouse.operators.frames import (
    columns_of_type,
    cast_decimals_to_double,
    union_with_label,
)
from tallyhouse.operators.ordering import number_rows, previous_value, top_k
from tallyhouse.retail.gold import LINES_TABLE
from tallyhouse.retail.marts import PRODUCT_KEYS, aggregate_by_order
from tallyhouse.retail.rfm import assign_value_segment
from tallyhouse.sources.catalog import Warehouse
from tallyhouse.sources.jdbc import Database
from tallyhouse.sources.scratch import materialize

TOP_N = 10

# Weekday names, starting with Sunday.
WEEKDAYS = ("Domingo", "Segunda", "Terca", "Quarta", "Quinta", "Sexta", "Sabado")


def _round_money_column(name: str) -> Column:
    return round_money(name).alias(name)


def sales_overview(lines: DataFrame) -> DataFrame:
    """Compute customer and order counts, revenue and average line value, excluding returns."""
    orders = aggregate_by_order(
        lines.filter("NOT is_return"), [], F.count("line_total").alias("valued_lines")
    )
    return orders.agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("invoice_no").alias("orders"),
        round_money(F.sum("line_total")).alias("revenue"),
        rounded_ratio(F.sum("line_total"), F.sum("valued_lines")).alias(
            "avg_line_value"
        ),
    )


def top_products(performance: DataFrame, k: int = TOP_N) -> DataFrame:
    """Return the top `k` products by net revenue."""
    ranked = top_k(performance, [F.desc("revenue"), *PRODUCT_KEYS], k)
    return ranked.select(
        "position", *PRODUCT_KEYS, _round_money_column("revenue"), "units"
    )


def top_countries(countries: DataFrame, k: int = TOP_N) -> DataFrame:
    """Return the top `k` countries by net revenue."""
    ranked = top_k(countries, [F.desc("revenue"), "country"], k)
    return ranked.select(
        "position", "country", _round_money_column("revenue"), "orders", "customers"
    )


def monthly_sales(months: DataFrame) -> DataFrame:
    """Return net revenue, orders and customers by month."""
    return months.select(
        "year_month", _round_money_column("revenue"), "orders", "customers"
    ).orderBy("year_month")


def top_customers(customers: DataFrame, k: int = TOP_N) -> DataFrame:
    """Return the top `k` customers by net spend."""
    ranked = top_k(customers, [F.desc("monetary"), "customer_id"], k)
    return ranked.select(
        "position",
        "customer_id",
        _round_money_column("monetary"),
        "frequency",
        "recency_days",
    )


def rfm_segments(customers: DataFrame) -> DataFrame:
    """Return customer count, revenue and average spend per value segment, in descending order of revenue."""
    segments = customers.groupBy(assign_value_segment().alias("segment")).agg(
        F.count("*").alias("customers"),
        round_money(F.sum("monetary")).alias("revenue"),
        rounded_ratio(F.sum("monetary"), F.count("*")).alias("avg_customer_value"),
    )
    return segments.orderBy(F.desc("revenue"), "segment")


def gross_and_return_measures() -> list[Column]:
    """Build aggregate expressions for gross_revenue and returned_value, the latter as a positive amount."""
    is_return = F.col("is_return")
    return [
        total("line_total", ~is_return).alias("gross_revenue"),
        F.abs(total("line_total", is_return)).alias("returned_value"),
    ]


def return_rate_pct() -> Column:
    """Compute returned_value as a percentage of gross_revenue, or null if gross_revenue is zero."""
    return rounded_ratio(F.col("returned_value") * 100, "gross_revenue").alias(
        "return_rate_pct"
    )


def return_rate(lines: DataFrame) -> DataFrame:
    """Compute gross revenue, returned value and the return rate as a percentage of gross revenue."""
    return lines.agg(*gross_and_return_measures()).select(
        _round_money_column("gross_revenue"),
        _round_money_column("returned_value"),
        return_rate_pct(),
    )


def top_returned_products(returns: DataFrame, k: int = TOP_N) -> DataFrame:
    """Return the top `k` products by returned value, with value and units as positive amounts."""
    abs_returns = returns.withColumns(
        {name: F.abs(name) for name in ("returned_value", "returned_units")}
    )
    ranked = top_k(abs_returns, [F.desc("returned_value"), *PRODUCT_KEYS], k)
    return ranked.select(
        "position",
        *PRODUCT_KEYS,
        _round_money_column("returned_value"),
        "returned_units",
    )


def weekday_sales(lines: DataFrame) -> DataFrame:
    """Aggregate orders and revenue by day of the week (Sunday first), excluding returns."""
    weekday_totals = (
        lines.filter("NOT is_return AND invoice_ts IS NOT NULL")
        .groupBy(weekday_number("invoice_ts").alias("weekday_number"))
        .agg(
            F.count_distinct("invoice_no").alias("orders"),
            F.sum("line_total").alias("revenue"),
        )
    )
    weekday_name = map_labels("weekday_number", dict(enumerate(WEEKDAYS))).alias(
        "weekday"
    )
    return weekday_totals.select(
        "weekday_number", weekday_name, "orders", _round_money_column("revenue")
    ).orderBy("weekday_number")


def monthly_growth(months: DataFrame) -> DataFrame:
    """Compute the percentage change in net revenue from the previous month that had transactions."""
    lagged = months.withColumn("previous", previous_value("revenue", "year_month"))
    growth = rounded_ratio(F.expr("(revenue - previous) * 100"), "previous")
    return lagged.select(
        "year_month", _round_money_column("revenue"), growth.alias("growth_pct")
    ).orderBy("year_month")


@dataclass(frozen=True)
class Report:
    """A report's source table and builder, with SQL expressions for its sort order and summary label and amount."""

    table: str
    build: Callable[[DataFrame], DataFrame]
    order: tuple[str, ...]
    label: str
    amount: str


REPORTS = {
    "sales_overview": Report(
        LINES_TABLE, sales_overview, ("revenue",), "NULL", "revenue"
    ),
    "top_products": Report(
        "product_performance", top_products, ("position",), "stock_code", "revenue"
    ),
    "top_countries": Report(
        "country_metrics", top_countries, ("position",), "country", "revenue"
    ),
    "monthly_sales": Report(
        "monthly_metrics", monthly_sales, ("year_month",), "year_month", "revenue"
    ),
    "top_customers": Report(
        "customer_rfm", top_customers, ("position",), "customer_id", "monetary"
    ),
    "rfm_segments": Report(
        "customer_rfm", rfm_segments, ("-revenue", "segment"), "segment", "revenue"
    ),
    "return_rate": Report(
        LINES_TABLE, return_rate, ("gross_revenue",), "NULL", "return_rate_pct"
    ),
    "top_returned_products": Report(
        "product_returns",
        top_returned_products,
        ("position",),
        "stock_code",
        "returned_value",
    ),
    "weekday_sales": Report(
        LINES_TABLE, weekday_sales, ("weekday_number",), "weekday", "revenue"
    ),
    "monthly_growth": Report(
        "monthly_metrics", monthly_growth, ("year_month",), "year_month", "growth_pct"
    ),
}


def run_report(warehouse: Warehouse, name: str) -> DataFrame:
    """Run the named report against its published table and return the full result."""
    report = REPORTS[name]
    return report.build(warehouse.table(report.table))


def report_pack(warehouse: Warehouse) -> DataFrame:
    """Union the summaries of all reports into one DataFrame with columns report, position, label and amount."""

    def summarize_report(name: str, report: Report) -> DataFrame:
        summary = run_report(warehouse, name).selectExpr(
            f"struct({', '.join(report.order)}) AS place",
            f"string({report.label}) AS label",
            f"{report.amount} AS amount",
        )
        return number_rows(summary, ["place"]).drop("place")

    return union_with_label(
        {name: summarize_report(name, report) for name, report in REPORTS.items()},
        "report",
    )


def database_line_reports(spark: SparkSession, database: Database) -> DataFrame:
    """Return the three invoice line reports and load totals from a database as (report, label, measure, value) rows.

    The table is read once, using a partitioned JDBC read pruned to the columns that the reports use.
    """
    table = database.read_table(spark, LINES_TABLE, split_by="invoice_ts")
    lines = materialize(
        table.select(
            "invoice_no", "customer_id", "invoice_ts", "is_return", "line_total"
        )
    )
    results = {
        name: report.build(lines)
        for name, report in REPORTS.items()
        if report.table == LINES_TABLE
    }
    results["load"] = database.totals(
        spark, LINES_TABLE, "line_total"
    ).withColumnRenamed("amount", "line_total")

    def unpivot_measures(df: DataFrame) -> DataFrame:
        label = F.col("weekday") if "weekday" in df.columns else F.lit("ALL")
        labelled = (
            cast_decimals_to_double(df)
            .drop("weekday_number")
            .withColumn("label", label)
        )
        return labelled.unpivot(
            "label", columns_of_type(labelled, NumericType), "measure", "value"
        )

    return union_with_label(
        {name: unpivot_measures(df) for name, df in results.items()}, "report"
    )
