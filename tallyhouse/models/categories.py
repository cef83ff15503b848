"""Infer product categories, which the source data lacks, from product names and basket co-occurrence.

Each word in a product name defines a candidate category: the products that share the word. Candidates are
scored by co-occurrence. Products from a real product range appear in the same basket far more often than
expected by chance, while those sharing only a colour or size do not. The number of categories is therefore
data-driven, each has a readable label, and no pairwise product comparison is needed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics.baskets import get_basket_items
from tallyhouse.operators.joins import attach_global_aggregates, lookup
from tallyhouse.operators.ordering import mode_per_key, top_k_per_group
from tallyhouse.quality.audits import most_common_descriptions
from tallyhouse.sources.scratch import materialize

UNCATEGORISED = "(uncategorised)"

# A word qualifies as a category if its products co-occur in at least this many baskets, with at least this lift.
MIN_JOINT_BASKETS = 3
MIN_COHESION = 1.5

# A product with no qualifying word gets the category that dominates at least this count and share of its baskets.
MIN_VOTES = 2
MIN_VOTE_SHARE = 0.3


def compute_word_cohesion(item_words: DataFrame, basket_items: DataFrame) -> DataFrame:
    """Compute each word's cohesion: the lift in probability that another item in the same basket shares the word.

    Purchases are weighted equally regardless of basket size, so a few very large orders cannot dominate.
    """
    basket_sizes = materialize(
        basket_items.groupBy("basket")
        .agg(F.count("*").alias("size"))
        .filter("size > 1")
    )
    # Explode the words after repartitioning by basket, so each purchase is shuffled only once.
    word_lists = item_words.groupBy("item").agg(F.collect_list("word").alias("words"))
    purchase_words = (
        lookup(basket_items, word_lists, ["item"])
        .select("basket", "words")
        .repartition("basket")
    )
    occurrences = purchase_words.join(basket_sizes, "basket").withColumn(
        "word", F.explode("words")
    )
    per_basket = occurrences.groupBy("word", "basket", "size").agg(
        F.count("*").alias("n")
    )
    per_word = per_basket.groupBy("word").agg(
        F.sum("n").alias("purchases"),
        F.expr("sum(CAST(n * (n - 1) / (size - 1) AS decimal(18,6))) AS like_mates"),
        F.count_if(F.col("n") > 1).alias("joint_baskets"),
    )
    return attach_global_aggregates(
        per_word, basket_sizes.selectExpr("sum(size) AS all_purchases")
    ).selectExpr(
        "word",
        "joint_baskets",
        "(double(like_mates) / purchases) / (purchases / all_purchases) AS cohesion",
    )


def product_categories(lines: DataFrame) -> DataFrame:
    """Return each stock_code with its description, category, evidence and category_size.

    `evidence` is "name" if the category comes from the product name, "baskets" if from co-purchased items, or "none".
    `lines` is read three times.
    """
    basket_items = get_basket_items(lines)
    stock_codes = lines.filter("stock_code IS NOT NULL").select("stock_code").distinct()
    descriptions = most_common_descriptions(lines.filter("unit_price > 0"))
    products = materialize(
        stock_codes.join(descriptions, "stock_code", "left").selectExpr(
            "stock_code AS item", "description"
        )
    )

    by_name = materialize(_categorise_by_name(products, basket_items))
    by_baskets = _categorise_by_baskets(by_name, basket_items)
    assignments = by_name.withColumn("evidence", F.lit("name")).union(
        by_baskets.withColumn("evidence", F.lit("baskets"))
    )
    categorised = materialize(
        products.join(assignments, "item", "left").fillna(
            {"category": UNCATEGORISED, "evidence": "none"}
        )
    )
    category_sizes = categorised.groupBy("category").agg(
        F.count("*").alias("category_size")
    )
    return lookup(categorised, category_sizes, ["category"]).selectExpr(
        "item AS stock_code", "description", "category", "evidence", "category_size"
    )


def _categorise_by_name(products: DataFrame, basket_items: DataFrame) -> DataFrame:
    """Categorise each product by the most cohesive word in its name, if any meets the thresholds."""
    tokens = F.array_distinct(
        F.regexp_extract_all("description", F.lit(r"\p{L}{3,}"), 0)
    )
    item_words = products.select("item", F.explode(tokens).alias("word"))
    cohesive_words = compute_word_cohesion(item_words, basket_items).filter(
        f"joint_baskets >= {MIN_JOINT_BASKETS} AND cohesion >= {MIN_COHESION}"
    )
    top_words = top_k_per_group(
        lookup(item_words, cohesive_words, ["word"]),
        ["item"],
        [F.desc("cohesion"), "word"],
        1,
    )
    return top_words.selectExpr("item", "word AS category")


def _categorise_by_baskets(
    known_categories: DataFrame, basket_items: DataFrame
) -> DataFrame:
    """Assign each remaining product the category that most often dominates its baskets, given enough votes."""
    categorised = (
        basket_items.join(known_categories, "item")
        .select("basket", "category")
        .repartition("basket")
    )
    basket_modes = mode_per_key(categorised, ["basket"], "category")
    uncategorised = basket_items.join(known_categories, "item", "left_anti")
    votes = lookup(
        uncategorised,
        basket_modes.selectExpr("basket", "commonest AS category"),
        ["basket"],
    )
    item_modes = mode_per_key(votes, ["item"], "category")
    supported_modes = item_modes.filter(
        f"support >= {MIN_VOTES} AND support >= {MIN_VOTE_SHARE} * row_count"
    )
    return supported_modes.selectExpr("item", "commonest AS category")
