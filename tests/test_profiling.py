"""Tests for cleaning helpers, profiling and data quality scores on arbitrary tables."""

import pandas as pd

from tallyhouse.operators import cleaning, frames
from tests.support import assert_rows_equal, make_df

SCHEMA = "age double, port string, unknown int"
ROWS = [
    (1.0, "S", None),
    (2.0, "C", None),
    (3.0, "S", None),
    (10.0, "C", None),
    (float("nan"), None, None),
]


def test_imputation_leaves_all_null_column_unchanged(spark):
    df = cleaning.nan_to_null(make_df(spark, ROWS, SCHEMA))
    modes = {name: cleaning.column_mode(df, name) for name in ("port", "unknown")}
    imputed = cleaning.fill_constants(
        df, {"age": cleaning.column_median(df, "age"), **modes}
    )
    assert_rows_equal(imputed, [*ROWS[:4], (2.5, "C", None)])


def test_casting_renaming_and_shape(spark):
    df = frames.cast_columns(
        make_df(spark, [("17", True), ("x", False)], "id string, flag boolean"),
        {"id": "int"},
    )
    assert_rows_equal(
        frames.select_renamed(df, {"id": "number"}).select("number"), [(17,), (None,)]
    )
    assert_rows_equal(frames.table_shape(df), [(2, 2)])


def test_explode_range_is_contiguous_across_chunks(spark):
    exploded = frames.explode_range(
        make_df(spark, [(1,), (3,), (7,)], "n bigint"), "n", "place", chunk=3
    )
    assert_rows_equal(
        exploded, [(n, position) for n in (1, 3, 7) for position in range(1, n + 1)]
    )
