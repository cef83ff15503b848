"""Temporal operators: as-of joins and validity periods.

Both aggregate to one row per key and timestamp and then partition by month, which spreads a skewed key over
many tasks. Only the few rows needed across month boundaries go through a window over the entire key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordering import nulls_last_struct
from tallyhouse.sources.scratch import materialize


def _cross_month_window(keys: Sequence[str], crosses_month: Column) -> WindowSpec:
    """Build a window that partitions `crosses_month` rows by key only, and all other rows by key and `_month`."""
    return Window.partitionBy(*keys, F.when(~crosses_month, F.col("_month")))


def asof_join(
    left: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
    into: str,
) -> DataFrame:
    """Join each left row to the latest event with the same key at or before its timestamp.

    The struct column `into` holds the event's timestamp and `value_cols`. It is null if no event matches or the
    left row has a null key or timestamp. Timestamp ties are broken by the smallest `value_cols`, with nulls last.
    """
    join_keys = [*keys, time_col]
    left = materialize(left)
    left_keys = left.dropna(subset=join_keys).select(
        *join_keys, F.lit(True).alias("_asked")
    )
    unique_events = (
        events.filter(F.isnotnull(time_col)).select(*join_keys, *value_cols).distinct()
    )
    candidates = lookup(
        unique_events, left_keys.select(*keys).distinct(), keys, "left_semi"
    )
    timeline = (
        candidates.select(
            *join_keys,
            F.lit(False).alias("_asked"),
            nulls_last_struct([time_col, *value_cols]).alias(into)
        )
        .unionByName(left_keys, allowMissingColumns=True)
        .groupBy(join_keys)
        .agg(F.min(into).alias(into), F.max("_asked").alias("_asked"))
        .withColumn("_month", month_start(time_col))
    )

    def forward_fill(window: WindowSpec) -> Column:
        return F.last(into, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    month_window = Window.partitionBy(*keys, "_month").orderBy(time_col)
    boundary_window = _cross_month_window(
        keys, F.col("_ends_month") | F.isnull(into)
    ).orderBy(time_col)
    matches = (
        timeline.withColumns(
            {
                into: forward_fill(month_window),
                "_ends_month": F.lead(time_col).over(month_window).isNull(),
            }
        )
        .filter("_asked OR _ends_month")
        .withColumn(into, forward_fill(boundary_window))
        .filter("_asked")
    )
    return lookup(left, matches.select(*join_keys, into), join_keys, "left").select(
        *left.columns, into
    )


def build_validity_periods(
    observations: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Collapse each key's consecutive equal values into one row with `valid_from`, `valid_to` and the value.

    If several values share a timestamp, the smallest is used. `valid_to` is null for a key's latest period.
    """
    month_window = Window.partitionBy(*keys, "_month").orderBy(time_col)
    monthly_periods = (
        observations.dropna(subset=[time_col, value_col])
        .groupBy(*keys, time_col, month_start(time_col).alias("_month"))
        .agg(F.min(value_col).alias(value_col))
        .withColumn("_before", F.lag(value_col).over(month_window))
        .filter(~F.equal_null("_before", value_col))
        .withColumn("_until", F.lead(time_col).over(month_window))
    )
    # Only a month's first period can continue an earlier one, and only its last can extend past the month.
    boundary_window = _cross_month_window(
        keys, F.isnull("_before") | F.isnull("_until")
    )
    is_start = ~F.equal_null(
        F.coalesce("_before", F.lag(value_col).over(boundary_window.orderBy(time_col))),
        value_col,
    )
    lookahead_window = boundary_window.orderBy(F.desc(time_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    next_start = F.min(
        F.when(F.col("_is_start"), F.col(time_col)).otherwise(F.col("_until"))
    ).over(lookahead_window)
    return (
        monthly_periods.withColumn("_is_start", is_start)
        .withColumn("valid_to", F.coalesce("_until", next_start))
        .filter("_is_start")
        .select(*keys, F.col(time_col).alias("valid_from"), "valid_to", value_col)
    )
