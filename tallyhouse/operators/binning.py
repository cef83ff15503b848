"""Data-driven binning. Bins include their upper edge, and equal values always fall in the same bin.

A *cut* is a bin specification: a struct of `rule`, `scale` and `edges`. Edges are stored multiplied by `scale`,
which keeps them exact for integers and decimals. Four methods are supported:

- `quantile`: the distinct quantiles at 0, 1/bins, ..., 1.
- `reduced`: if `quantile` yields only n bins, the quantiles at 0, 1/n, ..., 1; null if these also have duplicates.
- `equal_width`: equal-width bins from the minimum to the maximum.
- `adaptive`: `reduced`, falling back to `equal_width` if that cut is null.

A group with fewer than two distinct values has no cut under any method.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import total
from tallyhouse.operators.joins import attach_global_aggregates, lookup
from tallyhouse.operators.quantiles import quantile_grids, rank_values

DEFAULT_BINS = 5
METHODS = ("quantile", "reduced", "equal_width", "adaptive")


def fit_cuts(
    ranked: DataFrame, keys: Sequence[str] = (), num_bins: int = DEFAULT_BINS
) -> DataFrame:
    """Fit cuts on the output of `rank_values`, returning one row per group and one cut column per method."""
    grids = quantile_grids(ranked, keys, num_bins).groupBy(*keys)
    points = grids.agg(
        F.expr("sort_array(collect_list(struct(steps, step, scaled))) AS points")
    )
    # The single-step grid sorts first; its two points are the minimum and the maximum.
    min_value = "get(points, 0).scaled"
    max_value = "get(points, 1).scaled"
    equal_width_edges = f"transform(sequence(0, {num_bins}), i -> {min_value} * ({num_bins} - i) + {max_value} * i)"
    distinct_edges = f"array_distinct({_quantile_grid_sql(num_bins)})"
    reduced_rule = f"if(n = {num_bins}, 'quantile', 'reduced')"
    cuts = points.withColumn("n", F.expr(f"size({distinct_edges}) - 1")).selectExpr(
        *keys,
        _cut("quantile", rule="'quantile'", scale=num_bins, edges=distinct_edges),
        _cut("reduced", rule=reduced_rule, scale="n", edges=_quantile_grid_sql("n")),
        _cut(
            "equal_width", rule="'equal_width'", scale=num_bins, edges=equal_width_edges
        ),
    )
    return cuts.withColumn("adaptive", F.coalesce("reduced", "equal_width"))


def _quantile_grid_sql(steps: int | str) -> str:
    return f"filter(points, point -> point.steps = {steps}).scaled"


def _cut(name: str, *, rule: str, scale: int | str, edges: str) -> str:
    """Build the SQL for a cut, which is null unless there is at least one bin and all edges are distinct."""
    is_valid = f"n > 0 AND array_distinct({edges}) = {edges}"
    return f"CASE WHEN {is_valid} THEN struct({rule} AS rule, {scale} AS scale, {edges} AS edges) END AS {name}"


def attach_cuts(df: DataFrame, cuts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join each row to its group's cuts, or to the global cuts if `keys` is empty. Null keys get null cuts."""
    return (
        lookup(df, cuts, keys, "left") if keys else attach_global_aggregates(df, cuts)
    )


def bin_from_edges(value_expr: str, inner_edges: Sequence[str]) -> Column:
    """Return 1 plus the number of edges strictly below the value, or null if it is null. Inputs are SQL expressions."""
    edge_terms = "".join(f" + if({edge} < {value_expr}, 1, 0)" for edge in inner_edges)
    return F.expr(f"if({value_expr} IS NULL, NULL, 1{edge_terms})")


def bin_from_cut(value_col: str, cut_col: str, num_bins: int = DEFAULT_BINS) -> Column:
    """Return the 1-based bin index. The cut must be fitted on these values and have at most `num_bins` bins."""
    edges = [f"get({cut_col}.edges, {index})" for index in range(1, num_bins)]
    return bin_from_edges(f"`{value_col}` * bigint({cut_col}.scale)", edges)


def histogram(
    ranked: DataFrame,
    cuts: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column],
    num_bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Sum `measures` over the ranked values in every bin of each group's `cut`, including empty bins.

    Returns the keys, bin, rule, lower_edge, upper_edge and the sums.
    """
    binned = (
        lookup(ranked, cuts, keys)
        .filter("cut IS NOT NULL")
        .withColumn("own_bin", bin_from_cut("value", "cut", num_bins))
    )
    exploded = binned.selectExpr(
        "*", "explode(sequence(1, size(cut.edges) - 1)) AS bin"
    )
    by_bin = exploded.groupBy(
        *keys,
        "bin",
        F.col("cut.rule").alias("rule"),
        F.expr("double(cut.edges[bin - 1]) / cut.scale AS lower_edge"),
        F.expr("double(cut.edges[bin]) / cut.scale AS upper_edge"),
    )
    return by_bin.agg(
        *[
            total(measure, F.expr("bin = own_bin")).alias(name)
            for name, measure in measures.items()
        ]
    )


def assign_bins(
    df: DataFrame,
    column: str,
    labels: Sequence,
    *,
    into: str,
    method: str = "adaptive",
    keys: Sequence[str] = (),
) -> DataFrame:
    """Bin `column` into up to `len(labels)` bins, labelled in ascending order. Fewer bins use the first labels."""
    if method not in METHODS:
        raise ValueError(f"method must be one of {METHODS}, not {method!r}")
    cuts = fit_cuts(rank_values(df, column, keys), keys, len(labels)).select(
        *keys, F.col(method).alias("_cut")
    )
    label = F.get(F.lit(list(labels)), bin_from_cut(column, "_cut", len(labels)) - 1)
    return attach_cuts(df, cuts, keys).select(
        *df.columns, F.when(~F.isnan(column), label).alias(into)
    )
