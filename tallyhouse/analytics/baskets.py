"""Market basket analysis. A basket is the set of product codes sold on one invoice."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.graphs import pagerank
from tallyhouse.operators.itemsets import frequent_itemsets, frequent_pairs
from tallyhouse.operators.joins import attach_global_aggregates
from tallyhouse.sources.scratch import materialize

MIN_BASKETS = 10
MAX_BUNDLE_SIZE = 4

# A bundle must also have a support of at least 1 / BUNDLE_SUPPORT_DIVISOR.
BUNDLE_SUPPORT_DIVISOR = 1000


def get_basket_items(lines: DataFrame) -> DataFrame:
    """Materialize the distinct pairs of invoice (`basket`) and product code (`item`) from the sale lines."""
    sale_lines = lines.filter(
        "quantity > 0 AND invoice_no IS NOT NULL AND stock_code IS NOT NULL"
    )
    return materialize(
        sale_lines.selectExpr("invoice_no AS basket", "stock_code AS item").distinct()
    )


def _count_baskets(basket_items: DataFrame) -> DataFrame:
    return basket_items.agg(F.count_distinct("basket").alias("all_baskets"))


def find_basket_pairs(lines: DataFrame, min_baskets: int = MIN_BASKETS) -> DataFrame:
    """Return product pairs found in at least `min_baskets` baskets, with lift and confidence in both directions."""
    basket_items = get_basket_items(lines)
    item_structs = [
        F.expr(f"struct({role} AS code, {role}_baskets AS baskets)")
        for role in ("anchor", "partner")
    ]
    pairs = frequent_pairs(basket_items, min_baskets).select(
        F.least(*item_structs).alias("a"),
        F.greatest(*item_structs).alias("b"),
        "baskets",
    )
    return attach_global_aggregates(pairs, _count_baskets(basket_items)).selectExpr(
        "a.code AS code_a",
        "b.code AS code_b",
        "baskets",
        "baskets / a.baskets AS confidence_ab",
        "baskets / b.baskets AS confidence_ba",
        "double(baskets) * all_baskets / (double(a.baskets) * b.baskets) AS lift",
    )


def compute_copurchase_pagerank(pairs: DataFrame) -> DataFrame:
    """Compute each product's PageRank and degree in the co-purchase graph."""
    ranks = pagerank(
        pairs.selectExpr("code_a AS a", "code_b AS b", "baskets AS weight")
    )
    return ranks.withColumnRenamed("node", "stock_code")


def bundles(
    lines: DataFrame, min_baskets: int = MIN_BASKETS, max_size: int = MAX_BUNDLE_SIZE
) -> DataFrame:
    """Return frequent itemsets of two to `max_size` product codes, with their support."""
    basket_items = get_basket_items(lines)
    total_baskets = _count_baskets(basket_items).first().all_baskets
    min_support_count = max(min_baskets, ceil(total_baskets / BUNDLE_SUPPORT_DIVISOR))
    return frequent_itemsets(basket_items, min_support_count, max_size).select(
        F.array_join("items", "|").alias("stock_codes"),
        F.size("items").alias("item_count"),
        "baskets",
        F.try_divide("baskets", F.lit(total_baskets)).alias("support"),
    )
