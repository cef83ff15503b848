"""Tests for the partitioning of frequent pair counting."""

import re

from tallyhouse.operators import itemsets
from tests.support import get_physical_plan, collect_rows


def test_partition_count_scales_with_pair_count(spark, monkeypatch):
    monkeypatch.setattr(itemsets, "PAIRS_PER_TASK", 5)
    pairs = itemsets.frequent_pairs(
        spark.range(100).selectExpr("id DIV 10 AS basket", "id % 10 AS item"), 10
    )
    assert collect_rows(pairs, "baskets") == [(10,)] * 45
    partition_match = re.search(
        r"hashpartitioning\(anchor_id\S+ shard\S+ (\d+)\), REPARTITION_BY_NUM",
        get_physical_plan(pairs),
    )
    assert int(partition_match[1]) >= 10 * 45 / 5
