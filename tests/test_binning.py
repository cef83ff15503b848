"""Test exact quantiles and data-driven binning against NumPy, pandas and worked examples."""

from random import Random

import numpy as np
import pandas as pd
import pytest

from tallyhouse.operators.binning import assign_bins
from tallyhouse.operators.quantiles import quantile, rank_values
from tests.support import assert_rows_equal, make_df

SCORES = [1, 2, 3, 4, 5]


def test_quantiles_match_numpy_for_skewed_groups(strained):
    random = Random(2)
    groups = {
        "dominant": [random.randint(-500, 500) / 4 for _ in range(2000)],
        "tied": [1.0] * 40 + [2.0, 9.0],
        "single": [3.5],
        None: [1.0, 2.0],
    }
    rows = [
        (key, value)
        for key, values in groups.items()
        for value in [*values, None, float("nan")]
    ]
    ranked_df = rank_values(
        make_df(strained, rows, "key string, x double"), "x", ["key"]
    )
    actual_df = ranked_df.groupBy("key").agg(*[quantile(step, 6) for step in range(7)])
    assert_rows_equal(
        actual_df,
        [
            (key, *np.quantile(values, np.arange(7) / 6))
            for key, values in groups.items()
        ],
    )


def test_adaptive_binning_branches(strained):
    cases = {
        "five quantile bins": (
            [1, 2, 3, 4, 5, 6, 7, 8, 9, 10],
            [1, 1, 2, 2, 3, 3, 4, 4, 5, 5],
        ),
        "fewer bins": ([1, 1, 1, 2, 3, 4, 5, 6, 7, 8], [1, 1, 1, 2, 2, 3, 3, 4, 4, 4]),
        "one bin": ([1] * 9 + [9], [1] * 10),
        "equal width": ([1] * 7 + [3, 6, 11], [1] * 8 + [3, 5]),
        "two values": ([1, 2**31 - 1, None], [1, 5, None]),
        "constant": ([4, 4, 4], [None] * 3),
        "no values": ([None], [None]),
    }
    expected = [
        (name, *pair)
        for name, columns in cases.items()
        for pair in zip(*columns, strict=True)
    ]
    input_df = make_df(strained, [row[:2] for row in expected], "name string, x int")
    assert_rows_equal(
        assign_bins(input_df, "x", SCORES, into="score", keys=["name"]), expected
    )


@pytest.mark.parametrize(
    ("method", "pandas_bins"), [("quantile", pd.qcut), ("equal_width", pd.cut)]
)
def test_bins_match_pandas(spark, method, pandas_bins):
    random = Random(3)
    values = [int(random.expovariate(0.05)) for _ in range(302)]
    labels = ["low", "middle", "high", "top"]
    actual_df = assign_bins(
        make_df(spark, zip(values), "x int"), "x", labels, into="band", method=method
    )
    assert_rows_equal(
        actual_df,
        zip(values, pandas_bins(values, len(labels), labels=labels), strict=True),
    )


def test_rejects_unknown_method(spark):
    with pytest.raises(ValueError, match="method"):
        assign_bins(spark.range(1), "id", SCORES, into="score", method="ntile")
