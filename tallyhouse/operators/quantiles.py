"""Exact, linearly interpolated quantiles for groups of any size.

Spark's `percentile` collects all distinct values of a group in one buffer. Instead, `rank_values` counts and
ranks them in parallel, and regular aggregates then select the required ranks:

    rank_values(df, "price", ["shop"]).groupBy("shop").agg(quantile(1, 2))
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.ordering import running_totals


def rank_values(df: DataFrame, column: str, keys: Sequence[str] = ()) -> DataFrame:
    """Return one row per group and distinct `value` of a numeric column, ignoring null and NaN.

    `copies` is the value's frequency and `copies_before` the number of rows with smaller values. `copies_total`
    and `sum_total` are the count and sum for the whole group.
    """
    values = df.dropna(subset=[column]).select(*keys, F.col(column).alias("value"))
    counts = values.groupBy(*keys, "value").agg(F.count("*").alias("copies"))
    measures = {
        "copies": "copies",
        "sum": F.expr("value * CAST(copies AS decimal(19,0))"),
    }
    return running_totals(counts, keys, ["value"], measures)


def _interpolation_weight(step: int | str, steps: int | str) -> Column:
    """Return a ranked value's interpolation weight for the `step / steps` quantile, scaled by `steps`.

    The weight equals `steps` if the quantile's position is within the value's rank range, and decreases linearly
    to zero one rank outside it. Values that do not contribute have a zero or negative weight.
    """
    position = f"{step} * (copies_total - 1)"
    return F.expr(
        f"least({steps}, {position} - (copies_before - 1) * {steps}, (copies_before + copies) * {steps} - {position})"
    )


def quantile(step: int, steps: int) -> Column:
    """Return an aggregate expression for the `step / steps` quantile over the output of `rank_values`."""
    weight = _interpolation_weight(step, steps)
    return F.sum(F.when(weight > 0, F.col("value") * weight)) / steps


def quantile_grids(ranked: DataFrame, keys: Sequence[str], max_steps: int) -> DataFrame:
    """Compute all `step / steps` quantiles per group from `rank_values` output, for `steps` up to `max_steps`.

    `scaled` holds the quantile multiplied by `steps`. Skipping the division keeps decimals exact even for
    thirds, so quantiles can be compared for equality.
    """
    points = ", ".join(
        f"({step}, {steps})"
        for steps in range(1, max_steps + 1)
        for step in range(steps + 1)
    )
    return (
        ranked.selectExpr("*", f"inline(array({points})) AS (step, steps)")
        .withColumn("weight", _interpolation_weight("step", "steps"))
        .filter("weight > 0")
        .groupBy(*keys, "steps", "step")
        .agg(F.expr("sum(value * weight) AS scaled"))
    )


def median_per_key(df: DataFrame, column: str, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the `median` of each group, averaging the two middle values when the count is even."""
    return (
        rank_values(df, column, keys).groupBy(*keys).agg(quantile(1, 2).alias("median"))
    )
