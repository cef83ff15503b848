"""Recommend products by a customer's affinity for a product group times the product's popularity within it.

Groups are learned from baskets, and all purchases contribute to groups, affinities and popularity. There are no
product pairs and no customer-catalogue cross join, so the cost scales with the number of purchases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import explode_range
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordering import running_totals, top_k_per_group
from tallyhouse.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_result,
    release,
)

LABEL_PROPAGATION_STEPS = 4
POPULARITY_HALF_LIFE_DAYS = 90

# Pseudo-count that smooths scores towards overall popularity for customers with few purchases.
PRIOR_PURCHASES = 10

_CUSTOMER_PRODUCT_KEYS = ["customer_id", "stock_code"]
# Decimal sums are order-independent, which keeps ties and therefore rankings deterministic.
_EXACT_DECIMAL_TYPE = "decimal(24,12)"


def cluster_products(
    history: DataFrame, num_iterations: int = LABEL_PROPAGATION_STEPS
) -> DataFrame:
    """Assign each stock_code a `group` using label propagation between products and baskets.

    Every product starts in its own group. In each iteration, a basket takes the group most over-represented among
    its products, and a product takes the group most over-represented among its baskets, both relative to chance.
    A product that was only ever bought alone stays in its own group.
    """
    baskets = history.select(
        F.xxhash64("customer_id", "invoice_no").alias("basket"), "stock_code"
    ).distinct()
    baskets, metrics = materialize_with_metrics(baskets, purchases=F.count("*"))
    product_shares = baskets.groupBy("stock_code").agg(
        (F.count("*") / metrics["purchases"]).cast(_EXACT_DECIMAL_TYPE).alias("share")
    )
    products = materialize(product_shares.selectExpr("*", "stock_code AS group"))
    basket_sizes = (
        baskets.groupBy("basket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    multi_item_baskets = materialize(lookup(baskets, basket_sizes, ["basket"]))
    for _ in range(num_iterations):
        previous_products = products
        products = materialize_result(_propagate_labels, products, multi_item_baskets)
        release(previous_products)
    release(baskets, multi_item_baskets)
    return products.select("stock_code", "group")


def recommend(history: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` products in `history` that each customer has not bought, with position and score.

    `history` must have an `age` column in days. If a customer bought n products in a ranking, their top `k`
    unpurchased ones are within its first n + k. Candidates are therefore limited to those, taken from the ranking
    of each group the customer bought from and from the overall ranking.
    """
    history = history.filter("stock_code IS NOT NULL")
    latest_purchases = history.groupBy(_CUSTOMER_PRODUCT_KEYS).agg(
        F.min("age").alias("age")
    )
    purchased = materialize(
        latest_purchases.join(cluster_products(history), "stock_code")
    )
    decay_weight = F.pow(0.5, F.col("age") / POPULARITY_HALF_LIFE_DAYS).cast(
        _EXACT_DECIMAL_TYPE
    )
    products = purchased.groupBy("stock_code", "group").agg(
        F.sum(decay_weight).alias("popularity")
    )
    rankings = materialize(
        _with_popularity_rank(
            _with_popularity_rank(products, [], "overall"), ["group"], "in_group"
        )
    )

    group_ranks = explode_range(
        purchased.groupBy("customer_id", "group").count(),
        f"count + {k}",
        "in_group_place",
    )
    group_candidates = group_ranks.join(rankings, ["group", "in_group_place"])
    overall_ranks = explode_range(
        purchased.groupBy("customer_id").count(), f"count + {k}", "overall_place"
    )
    overall_candidates = overall_ranks.withColumn("count", F.lit(0)).join(
        rankings, "overall_place"
    )
    score = F.max(
        F.col("count") * F.col("in_group_share")
        + PRIOR_PURCHASES * F.col("overall_share")
    )
    candidates = (
        group_candidates.unionByName(overall_candidates)
        .groupBy(_CUSTOMER_PRODUCT_KEYS)
        .agg(score.alias("score"))
    )
    unpurchased = candidates.join(purchased, _CUSTOMER_PRODUCT_KEYS, "left_anti")
    recommendations = top_k_per_group(
        unpurchased, ["customer_id"], [F.desc("score"), "stock_code"], k
    )
    return recommendations.select("customer_id", "position", "stock_code", "score")


def _propagate_labels(products: DataFrame, baskets: DataFrame) -> DataFrame:
    group_shares = products.groupBy("group").agg(
        F.sum("share").cast("double").alias("group_share")
    )
    labelled_items = lookup(
        baskets, lookup(products, group_shares, ["group"]), ["stock_code"]
    )
    basket_group_counts = labelled_items.groupBy(
        "basket", "size", "group", "group_share"
    ).count()
    excess_count = "if(count > 1, count - 1 - (size - 1) * group_share, 0)"
    top_group = F.expr(
        f"max(struct({excess_count}, group_share, group, CAST(count / size AS {_EXACT_DECIMAL_TYPE}) AS weight)) AS leader"
    )
    basket_labels = (
        basket_group_counts.groupBy("basket")
        .agg(top_group)
        .select("basket", "leader.group", "leader.weight")
    )
    votes = (
        lookup(baskets, basket_labels, ["basket"])
        .groupBy("stock_code", "group")
        .agg(F.sum("weight").alias("votes"))
    )
    votes, metrics = materialize_with_metrics(votes, votes=F.sum("votes"))

    group_base_rates = votes.groupBy("group").agg(
        (F.sum("votes") / float(metrics["votes"] or 1)).alias("chance")
    )
    product_totals = votes.groupBy("stock_code").agg(F.sum("votes").alias("own"))
    vote_stats = lookup(
        lookup(votes, product_totals, ["stock_code"]), group_base_rates, ["group"]
    )
    new_labels = vote_stats.groupBy("stock_code").agg(
        F.expr("max(struct(votes - own * chance, group)).group AS chosen")
    )
    return products.join(new_labels, "stock_code", "left").selectExpr(
        "stock_code", "share", "nvl(chosen, group) AS group"
    )


def _with_popularity_rank(
    products: DataFrame, keys: list[str], prefix: str
) -> DataFrame:
    """Add each product's popularity rank (`<prefix>_place`) and share (`<prefix>_share`), partitioned by `keys`."""
    measures = {"codes": F.lit(1), "all": "popularity"}
    with_totals = running_totals(
        products, keys, [F.desc("popularity"), "stock_code"], measures
    )
    share_expr = (
        f"nvl(try_divide(double(popularity), double(all_total)), 0) AS {prefix}_share"
    )
    return with_totals.selectExpr(
        *products.columns, f"codes_before + 1 AS {prefix}_place", share_expr
    )
