"""Deduplicate batches against a table's full history, using partition pruning to limit the scan."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import filter_new_records
from tallyhouse.sources.batches import AppendTable, is_among
from tallyhouse.sources.scratch import materialize, release

NUM_BUCKETS = 16


def hash_bucket(*keys: Column | str) -> Column:
    """Hash keys into one of `NUM_BUCKETS` buckets, for data that cannot be partitioned by date."""
    return F.pmod(F.hash(*keys), F.lit(NUM_BUCKETS))


def invoice_bucket() -> Column:
    """Bucket invoice numbers by prefix and length, which co-locates invoices issued around the same time."""
    return hash_bucket(F.substring("invoice_no", 1, 3), F.length("invoice_no"))


def build_partition_filter(df: DataFrame, column: str) -> Column:
    """Build a filter for the partition values in `df`. The collect is bounded by the date range or `NUM_BUCKETS`."""
    return is_among(
        column, [value for (value,) in df.select(column).distinct().collect()]
    )


def append_new_rows(
    table: AppendTable,
    batch_id: int,
    df: DataFrame,
    dedup_keys: list[str] | None = None,
    add_derived_columns: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Append and return the rows of a deduplicated batch that are not yet in the table. A replay returns the same rows.

    Rows are matched on `dedup_keys` (all columns by default), which must determine their partition.
    `add_derived_columns` runs last so that derived columns are never shuffled.
    """
    committed_ids = table.batches()
    # Rebalancing limits the files per partition while still splitting large partitions across tasks.
    if not committed_ids or batch_id in committed_ids:
        return table.append(
            batch_id, add_derived_columns(df.hint("rebalance", table.partition_by))
        )
    df = materialize(df)
    new_rows = filter_new_records(
        df,
        table.read().filter(build_partition_filter(df, table.partition_by)),
        dedup_keys or df.columns,
    )
    appended = table.append(
        batch_id, add_derived_columns(new_rows.hint("rebalance", table.partition_by))
    )
    release(df)
    return appended
