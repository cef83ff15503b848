"""First-per-key, top-k and running total operators. DataFrames are unordered, so each takes an explicit ordering."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.sources.scratch import materialize_with_metrics


def number_rows(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Prepend a 1-based `position` column to a small DataFrame. Use `running_totals` for large ones."""
    return df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def top_k(df: DataFrame, order_by: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the top `k` rows with their `position`. Each task keeps its local top `k`, avoiding a full sort."""
    return number_rows(df.orderBy(*order_by).limit(k), order_by)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top `k` rows of each group with their `position`.

    For `k` below 1,000, Spark also applies the limit before the shuffle, so a task emits at most `k` rows per group.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return `value_cols` from the first row per key, ordered by `order_by` and then `value_cols`, nulls last."""
    first = F.min(nulls_last_struct([*order_by, *value_cols])).alias("first")
    return (
        df.groupBy(*keys)
        .agg(first)
        .select(*keys, *[f"first.{name}" for name in value_cols])
    )


def nulls_last_struct(columns: Sequence[str]) -> Column:
    """Build a struct that sorts by the given columns in order, with nulls last."""
    fields = [
        field
        for name in columns
        for field in (F.isnull(name).alias(f"{name}_is_null"), name)
    ]
    return F.struct(*fields)


def mode_per_key(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the most frequent non-null value per key as `commonest`, breaking ties by the smallest value.

    `support` is that value's frequency, `value_count` the number of distinct values and `row_count` the number
    of non-null rows. Unlike Spark's `mode`, this never holds all of a key's values in memory.
    """
    counts = df.dropna(subset=[value_col]).groupBy(*keys, value_col).count()
    mode_struct = F.min(F.struct(F.negative("count"), value_col))
    return counts.groupBy(*keys).agg(
        mode_struct[value_col].alias("commonest"),
        F.max("count").alias("support"),
        F.count("*").alias("value_count"),
        F.sum("count").alias("row_count"),
    )


def previous_value(value: ColumnOrName, period: ColumnOrName) -> Column:
    """Return the value from the previous available period, for a series with one row per day or month."""
    return F.lag(value).over(Window.orderBy(period))


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    measures: Mapping[str, ColumnOrName],
) -> DataFrame:
    """Add `<name>_before` (sum over the group's preceding rows) and `<name>_total` (group sum) for each measure.

    A plain window would process each group in a single task. Instead, rows are evenly range-partitioned across
    group boundaries. Each partition is summed independently and offset by the totals of the preceding partitions.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_block", F.spark_partition_id()
    )
    materialized, metrics = materialize_with_metrics(
        partitioned, last_block=F.max("_block")
    )
    block_keys = [*keys, "_block"]
    local_sums = _prefix_sums(block_keys, order_by, measures)
    if not metrics["last_block"]:
        return materialized.withColumns(local_sums).drop("_block")

    block_totals = materialized.groupBy(block_keys).agg(
        *[F.sum(col).alias(f"_{name}") for name, col in measures.items()]
    )
    offset_exprs = _prefix_sums(
        keys, ["_block"], {f"_{name}": f"_{name}" for name in measures}
    )
    offsets = block_totals.select(
        *block_keys, *[expr.alias(name) for name, expr in offset_exprs.items()]
    )
    sums = {}
    for name in measures:
        sums[f"{name}_before"] = F.col(f"_{name}_before") + local_sums[f"{name}_before"]
        sums[f"{name}_total"] = F.col(f"_{name}_total")
    return (
        join_null_safe(materialized, offsets, block_keys)
        .withColumns(sums)
        .select(*df.columns, *sums)
    )


def _prefix_sums(
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    measures: Mapping[str, ColumnOrName],
) -> dict[str, Column]:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {}
    for name, col in measures.items():
        sums[f"{name}_before"] = F.coalesce(F.sum(col).over(preceding_window), F.lit(0))
        sums[f"{name}_total"] = F.sum(col).over(full_window)
    return sums
