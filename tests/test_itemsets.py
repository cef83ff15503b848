"""Frequent pair and itemset counts match brute-force enumeration regardless of partitioning."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from tallyhouse.operators.itemsets import frequent_itemsets, frequent_pairs
from tests.support import assert_rows_equal, make_df


@pytest.fixture(scope="module")
def baskets() -> list[set[int]]:
    """Return small baskets with one very frequent item, and wide baskets that share some items only with each other."""
    rng = Random(8)
    small_baskets = [{0, *rng.sample(range(20), rng.randint(0, 5))} for _ in range(80)]
    return [
        *small_baskets,
        *[set(rng.sample(range(10, 40), rng.randint(8, 22))) for _ in range(7)],
        set(range(60)),
    ]


def make_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return make_df(spark, rows, "basket int, item int")


def brute_force_itemsets(baskets, size: int, min_count: int) -> dict[tuple, int]:
    counts = Counter(
        items for basket in baskets for items in combinations(sorted(basket), size)
    )
    return {items: count for items, count in counts.items() if count >= min_count}


@pytest.mark.parametrize(("wide_basket", "baskets_per_shard"), [(500, 1000), (6, 7)])
def test_frequent_pairs_match_brute_force(
    strained, baskets, wide_basket, baskets_per_shard
):
    actual = frequent_pairs(
        make_basket_items_df(strained, baskets), 4, wide_basket, baskets_per_shard
    ).collect()
    item_counts = brute_force_itemsets(baskets, 1, 1)
    assert_rows_equal(
        [(tuple(sorted(row[:2])), row.baskets) for row in actual],
        brute_force_itemsets(baskets, 2, 4).items(),
    )
    assert all(
        row[3:] == (item_counts[row.anchor,], item_counts[row.partner,])
        for row in actual
    )


def test_frequent_itemsets_match_brute_force_with_wide_baskets(spark, baskets):
    actual = frequent_itemsets(
        make_basket_items_df(spark, baskets), 4, max_size=4, wide_basket=6
    )
    expected = [
        (list(items), count)
        for size in (2, 3, 4)
        for items, count in brute_force_itemsets(baskets, size, 4).items()
    ]
    assert_rows_equal(actual, expected)


def test_very_wide_basket_is_not_exploded_into_pairs(spark):
    """Exploding a 60,000-item basket would generate 1.8 billion pairs."""
    items = spark.range(60_000).withColumnRenamed("id", "item")
    basket_items = items.selectExpr(
        "explode(array(item div 2, 100000 + item div 2, -1)) AS basket", "item"
    )
    actual = frequent_pairs(basket_items, 3).selectExpr(
        "count(*)", "every(baskets = 3 AND anchor div 2 = partner div 2)"
    )
    assert actual.first() == (30_000, True)
