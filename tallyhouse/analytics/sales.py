"""Sales analytics by invoice, period and line value."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_of, month_key, month_start
from tallyhouse.functions.labels import first_matching_label, map_labels
from tallyhouse.functions.numbers import total
from tallyhouse.functions.sketches import distinct_sketch
from tallyhouse.operators.binning import fit_cuts, histogram
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.quantiles import rank_values
from tallyhouse.retail.marts import aggregate_by_order, sales_measures
from tallyhouse.retail.silver import UNKNOWN_CUSTOMER_ID, purchases

# Placeholder for a rolled-up dimension in subtotal rows.
ROLLUP_LABEL = "ALL"

LINE_PERCENTILES = (25, 50, 75, 99)
_PERCENTILE_ACCURACY = 2000


def invoice_customer() -> Column:
    """Return an aggregate expression for an invoice's minimum known customer_id, or UNKNOWN_CUSTOMER_ID if none."""
    unknown_id = F.lit(UNKNOWN_CUSTOMER_ID)
    return F.coalesce(F.min(F.nullif("customer_id", unknown_id)), unknown_id).alias(
        "customer_id"
    )


def invoice_totals(lines: DataFrame) -> DataFrame:
    """Return one row per invoice with its timestamp, customer, counts, total and kind (sale, return or mixed)."""
    kind = (
        F.when(F.bool_and("is_return"), "return")
        .when(F.bool_or("is_return"), "mixed")
        .otherwise("sale")
    )
    return (
        lines.filter("invoice_no IS NOT NULL")
        .groupBy("invoice_no")
        .agg(
            F.min("invoice_ts").alias("first_ts"),
            invoice_customer(),
            F.count("*").alias("line_count"),
            F.count_distinct("stock_code").alias("products"),
            total("quantity").alias("units"),
            total("line_total").alias("total"),
            kind.alias("kind"),
        )
    )


def sales_cube(lines: DataFrame) -> DataFrame:
    """Build a month and country cube of revenue and exact order and customer counts."""
    valid_lines = lines.filter("invoice_ts IS NOT NULL AND country IS NOT NULL")
    orders = aggregate_by_order(
        valid_lines.withColumn("month", month_start("invoice_ts")), ["month", "country"]
    )
    cube = orders.cube("month", "country").agg(
        F.grouping_id().cast("int").alias("level"), *sales_measures()
    )
    return cube.select(
        map_labels(
            "level", dict(enumerate(["month_country", "month", "country", "total"]))
        ).alias("grain"),
        F.coalesce(month_key("month"), F.lit(ROLLUP_LABEL)).alias("year_month"),
        F.coalesce("country", F.lit(ROLLUP_LABEL)).alias("country"),
        "orders",
        "revenue",
        "customers",
    )


def rolling_daily_metrics(
    lines: DataFrame, revenue_days: int = 7, customer_days: int = 28
) -> DataFrame:
    """Build a gap-filled daily series of revenue, trailing and cumulative revenue, and rolling active customers.

    To avoid a distinct count per window, each visit emits +1 on its day and -1 when it leaves the window or
    the customer visits again, whichever is first. The running sum of these deltas is the exact customer count.
    """
    visits = (
        lines.filter("invoice_ts IS NOT NULL")
        .groupBy("customer_id", date_of("invoice_ts").alias("day"))
        .agg(F.sum("line_total").alias("spent"))
    )
    next_visit = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    daily_deltas = (
        visits.withColumn(
            "expiry", F.least(next_visit, F.date_add("day", customer_days))
        )
        .selectExpr("stack(2, day, 1, spent, expiry, -1, NULL) AS (day, change, spent)")
        .groupBy("day")
        .agg(
            F.sum("change").alias("change"),
            total("spent").alias("spent"),
            F.expr("bool_or(change > 0) AS traded"),
        )
    )
    # At most one row per calendar day remains, which is small enough for unpartitioned windows.
    day_window = Window.orderBy("day")
    daily_metrics = daily_deltas.withColumns(
        {
            "customers": F.sum("change").over(day_window),
            "until": F.coalesce(F.date_sub(F.lead("day").over(day_window), 1), "day"),
            "last_day": F.max(F.expr("if(traded, day, NULL)")).over(
                Window.partitionBy()
            ),
        }
    )
    filled_series = (
        daily_metrics.withColumn("sale_date", F.explode(F.sequence("day", "until")))
        .filter("sale_date <= last_day")
        .withColumn("revenue", F.expr("if(sale_date = day, spent, 0)"))
    )
    sale_date_window = Window.orderBy("sale_date")
    return filled_series.select(
        "sale_date",
        "revenue",
        F.sum("revenue")
        .over(sale_date_window.rowsBetween(1 - revenue_days, 0))
        .alias(f"revenue_{revenue_days}d"),
        F.sum("revenue").over(sale_date_window).alias("revenue_to_date"),
        F.col("customers").alias(f"customers_{customer_days}d"),
    )


def price_effect(
    lines: DataFrame, dim_customer: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Compare actual revenue with revenue at each product's first price, per home country and month."""
    home_countries = dim_customer.filter("country IS NOT NULL").selectExpr(
        "customer_id", "country AS home_country"
    )
    first_prices = dim_product.filter("unit_price > 0").selectExpr(
        "stock_code", "unit_price AS first_price"
    )
    product_sales = (
        lookup(purchases(lines), home_countries, ["customer_id"])
        .groupBy("home_country", month_start("invoice_ts").alias("month"), "stock_code")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            F.sum("line_total").alias("revenue"),
        )
    )
    return (
        lookup(product_sales, first_prices, ["stock_code"])
        .groupBy("home_country", month_key("month").alias("year_month"))
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("revenue").alias("revenue"),
            F.expr("sum(units * first_price) AS first_price_revenue"),
        )
        .withColumn("price_effect", F.expr("revenue - first_price_revenue"))
    )


def line_value_bins(lines: DataFrame) -> DataFrame:
    """Compute sale line count and revenue per line value bin, using both quantile and equal-width binning."""
    methods = ["quantile", "equal_width"]
    ranked = rank_values(lines.filter("NOT is_return"), "line_total")
    cuts = fit_cuts(ranked).unpivot([], methods, "method", "cut")
    measures = {"line_count": F.col("copies"), "revenue": F.expr("value * copies")}
    return histogram(
        ranked.withColumn("method", F.explode(F.lit(methods))),
        cuts,
        ["method"],
        measures,
    ).drop("rule")


def approximate_line_quantiles(lines: DataFrame) -> DataFrame:
    """Compute the exact sale line count and approximate line value percentiles per country."""
    probabilities = [percentile / 100 for percentile in LINE_PERCENTILES]
    estimates = F.percentile_approx(
        F.col("line_total").cast("double"), probabilities, _PERCENTILE_ACCURACY
    )
    country_stats = (
        lines.filter("NOT is_return AND country IS NOT NULL AND line_total IS NOT NULL")
        .groupBy("country")
        .agg(
            F.count("*").alias("line_count"),
            F.map_from_arrays(F.lit(list(LINE_PERCENTILES)), estimates).alias("at"),
        )
    )
    exploded = country_stats.select(
        "*", F.explode("at").alias("percentile", "estimate")
    )
    return exploded.select("country", "percentile", "line_count", "estimate")


def daily_sketches(lines: DataFrame) -> DataFrame:
    """Compute the line count and mergeable HLL sketches of orders and customers per sale_date."""
    return (
        lines.filter("invoice_ts IS NOT NULL")
        .groupBy(date_of("invoice_ts").alias("sale_date"))
        .agg(
            F.count("*").alias("line_count"),
            distinct_sketch("invoice_no").alias("orders"),
            distinct_sketch("customer_id").alias("customers"),
        )
    )


def estimate_period_counts(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into line counts and estimated orders and customers per day, per month and overall."""
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(col_name)).alias(col_name)
        for col_name in ("orders", "customers")
    ]
    period_counts = (
        sketches.withColumns(
            {"month": month_key("sale_date"), "day": F.col("sale_date").cast("string")}
        )
        .rollup("month", "day")
        .agg(F.sum("line_count").alias("line_count"), *estimates)
    )
    return period_counts.select(
        first_matching_label(
            {
                "day": F.isnotnull("day"),
                "month": F.isnotnull("month"),
                "total": F.lit(True),
            }
        ).alias("grain"),
        F.coalesce("day", "month", F.lit(ROLLUP_LABEL)).alias("period"),
        "line_count",
        "orders",
        "customers",
    )
