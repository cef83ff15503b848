"""Tests for product totals over stored invoice lines, which use map-side aggregation."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import total
from tallyhouse.retail import gold, marts
from tests.support import assert_rows_equal, make_df, collect_rows, count_shuffled_rows

LINE_SCHEMA = "stock_code string, description string, invoice_no string, quantity int, line_total decimal(29,3)"


def test_product_mart_aggregates_before_shuffle(screened):
    rows = [("A", "MUG", str(i % 990), 2, 3) for i in range(1000)]
    mart_df = gold.MARTS["product_performance"].build(
        make_df(screened, rows, LINE_SCHEMA).coalesce(4)
    )
    assert_rows_equal(mart_df, [("A", "MUG", 2000, 3000, 990)])
    assert count_shuffled_rows(mart_df, "description") < 50


@pytest.mark.parametrize("summed", [total, F.sum])
def test_stored_aggregation_matches_default_with_nulls_and_duplicates(screened, summed):
    keys = [
        (code, name, invoice)
        for code in ("1", None)
        for name in ("MUG", "CUP", None)
        for invoice in ("1", None)
    ]
    rows = [(*key, 2_000_000_000, "0.125") for key in keys + keys[::3]]
    rows += [
        ("B", "TRAY", "2", None, None),
        ("C", "BOWL", None, -1, -4),
        ("1", "MUG", "3", 1, 1),
    ]
    lines_df = make_df(screened, rows, LINE_SCHEMA)
    actual_df = marts.aggregate_by_product(lines_df, summed, stored=True)
    expected_df = marts.aggregate_by_product(lines_df, summed)
    assert actual_df.dtypes == expected_df.dtypes
    assert_rows_equal(actual_df, collect_rows(expected_df))
