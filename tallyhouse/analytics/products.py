"""Product analytics: rankings, ABC classes, price tiers and families of renamed or recoded products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_key, month_start
from tallyhouse.functions.labels import first_matching_label
from tallyhouse.functions.numbers import percentage, total
from tallyhouse.operators.binning import assign_bins
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordering import running_totals, top_k_per_group
from tallyhouse.retail.marts import PRODUCT_KEYS, filter_product_lines
from tallyhouse.retail.reports import TOP_N
from tallyhouse.retail.silver import DEFAULT_DESCRIPTION
from tallyhouse.sources.scratch import materialize

# Cumulative revenue thresholds, in percent. A product gets the first class whose threshold exceeds the
# combined revenue share of all higher-ranked products.
ABC_SHARES = {"A": 80, "B": 95, "C": 100}

PRICE_TIERS = ("budget", "low", "middle", "high", "premium")


def top_products_by_country_month(lines: DataFrame, k: int = TOP_N) -> DataFrame:
    """Return the top `k` products by net revenue for each country and month."""
    product_sales = (
        filter_product_lines(
            lines.filter("country IS NOT NULL AND invoice_ts IS NOT NULL")
        )
        .groupBy("country", month_start("invoice_ts").alias("month"), *PRODUCT_KEYS)
        .agg(total("line_total").alias("revenue"), total("quantity").alias("units"))
    )
    top_products = top_k_per_group(
        product_sales, ["country", "month"], [F.desc("revenue"), *PRODUCT_KEYS], k
    )
    return top_products.select(
        "country",
        month_key("month").alias("year_month"),
        "position",
        *PRODUCT_KEYS,
        "revenue",
        "units",
    )


def assign_abc_classes(performance: DataFrame) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by cumulative revenue share."""
    product_revenue = performance.filter("revenue > 0").select(*PRODUCT_KEYS, "revenue")
    ranked = running_totals(
        product_revenue,
        [],
        [F.desc("revenue"), *PRODUCT_KEYS],
        {"rows": F.lit(1), "revenue": "revenue"},
    )
    class_conditions = {
        label: F.expr(f"revenue_before * 100 < revenue_total * {share}")
        for label, share in ABC_SHARES.items()
    }
    return ranked.select(
        *PRODUCT_KEYS,
        F.expr("rows_before + 1 AS position"),
        "revenue",
        percentage(F.expr("revenue_before + revenue"), "revenue_total").alias(
            "cumulative_pct"
        ),
        first_matching_label(class_conditions).alias("abc_class"),
    )


def assign_price_tiers(prices: DataFrame) -> DataFrame:
    """Bin products by median_price into price tiers of roughly equal size."""
    return assign_bins(
        materialize(prices), "median_price", PRICE_TIERS, into="price_tier"
    )


def find_product_families(lines: DataFrame) -> DataFrame:
    """Assign each product code to a family, with the family's size and revenue.

    A family is a connected component of codes linked by shared descriptions. Descriptions on zero-price lines
    are ignored because they hold inventory notes, which would link unrelated products.
    """
    product_name = F.when(
        F.col("unit_price") > 0, F.nullif("description", F.lit(DEFAULT_DESCRIPTION))
    )
    product_lines = lines.filter("stock_code IS NOT NULL").withColumn(
        "name", product_name
    )
    code_name_revenue = materialize(
        product_lines.groupBy("stock_code", "name").agg(
            total("line_total").alias("revenue")
        )
    )
    named_codes = code_name_revenue.filter("name IS NOT NULL")
    # Linking each code to the minimum code with the same name gives the same components as linking all pairs.
    edges = lookup(
        named_codes,
        named_codes.groupBy("name").agg(F.min("stock_code").alias("b")),
        ["name"],
    )
    components = connected_components(edges.selectExpr("stock_code AS a", "b"))
    codes_with_family = (
        code_name_revenue.groupBy("stock_code")
        .agg(F.sum("revenue").alias("revenue"))
        .join(components.withColumnRenamed("node", "stock_code"), "stock_code", "left")
        .withColumn("family", F.coalesce("component", "stock_code"))
    )
    family_totals = codes_with_family.groupBy("family").agg(
        F.count("*").alias("family_size"), F.sum("revenue").alias("family_revenue")
    )
    return lookup(codes_with_family, family_totals, ["family"]).select(
        "stock_code", "family", "family_size", "family_revenue"
    )
