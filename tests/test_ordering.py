"""Tests for the first-per-key, mode, top-k and running total operators."""

from collections import Counter
from random import Random

from pyspark.sql import functions as F

from tallyhouse.operators import ordering
from tests.support import assert_rows_equal, make_df, get_physical_plan


def test_running_totals_carry_across_blocks(strained):
    rng = Random(4)
    rows = [
        (rng.choice(["hot"] * 6 + ["a", "z", None]), position, rng.randint(-5, 9))
        for position in range(600)
    ]
    totals, prefix_sums = Counter(), {}
    for key, position, amount in reversed(rows):
        prefix_sums[position] = totals[key]
        totals[key] += amount
    df = make_df(strained, rows, "key string, place int, amount int")
    actual = ordering.running_totals(
        df, ["key"], [F.desc("place")], {"amount": "amount"}
    )
    assert_rows_equal(
        actual,
        [
            (key, position, amount, prefix_sums[position], totals[key])
            for key, position, amount in rows
        ],
    )


def test_first_per_key_sorts_nulls_last_and_preserves_null_values(spark):
    rows = [
        (1, None, "undated"),
        (1, 5, None),
        (1, 6, "later"),
        (2, 1, None),
        (2, 1, "b"),
        (2, 1, "a"),
    ]
    actual = ordering.first_per_key(
        make_df(spark, rows, "key int, time int, name string"),
        ["key"],
        ["time"],
        ["name"],
    )
    assert_rows_equal(actual, [(1, None), (2, "a")])


def test_mode_per_key_breaks_ties_by_smallest_value(spark):
    rows = [(1, "S"), (1, "C"), (1, "S"), (1, "C"), (1, "A"), (1, None), (2, None)]
    actual = ordering.mode_per_key(
        make_df(spark, rows, "key int, port string"), ["key"], "port"
    )
    assert_rows_equal(actual, [(1, "C", 2, 3, 5)])


def test_top_k_applies_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("key", F.col("id") % 2)
    overall = ordering.top_k(df, [F.desc("id")], 2)
    grouped = ordering.top_k_per_group(df, ["key"], [F.desc("id")], 1)
    assert_rows_equal(overall, [(1, 99, 1), (2, 98, 0)])
    assert_rows_equal(grouped, [(98, 0, 1), (99, 1, 1)])
    assert "TakeOrderedAndProject" in get_physical_plan(overall)
    assert "row_number(), 1, Partial" in get_physical_plan(grouped)
