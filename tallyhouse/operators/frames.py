"""DataFrame reshaping helpers: renaming, casting, unions and unpivoting."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from tallyhouse.functions import named
from tallyhouse.sources.scratch import materialize_with_metrics

ROWS_PER_TASK = 1_000_000


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with row_count and column_count."""
    return df.selectExpr("count(*) AS row_count", f"{len(df.columns)} AS column_count")


def select_renamed(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename columns using a mapping of old to new names."""
    return df.select([F.col(old).alias(new) for old, new in column_mapping.items()])


def cast_columns(df: DataFrame, types: Mapping[str, DataType | str]) -> DataFrame:
    """Cast columns to the given types. Values that cannot be cast become null."""
    return df.withColumns(
        {name: F.col(name).try_cast(data_type) for name, data_type in types.items()}
    )


def columns_of_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    """Return the names of columns matching any of the given types."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for output. Apply this last, after all exact arithmetic."""
    return cast_columns(df, dict.fromkeys(columns_of_type(df, DecimalType), "double"))


def with_column_evaluated_once(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add a column from an expensive expression, evaluating it only once per row.

    Spark inlines a regular column's expression into every downstream filter on it, but not a generator's output.
    """
    return df.withColumn(name, F.explode(F.array(expression)))


def explode_range(
    df: DataFrame, last: str, name: str, chunk: int = 10_000
) -> DataFrame:
    """Repeat each row with `name` ranging from 1 to the SQL expression `last`, splitting long ranges across tasks.

    The partition count is based on the output row count. Spark would base it on the much smaller input.
    """
    materialized, metrics = materialize_with_metrics(df, rows=F.sum(F.expr(last)))
    num_partitions = max(
        ceil((metrics["rows"] or 0) / ROWS_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    chunk_starts = materialized.selectExpr(
        "*", f"explode(sequence(1, {last}, {chunk})) AS _start"
    )
    chunk_values = F.explode(
        F.expr(f"sequence(_start, least(_start + {chunk - 1}, {last}))")
    )
    return (
        chunk_starts.repartition(num_partitions, *df.columns, "_start")
        .withColumn(name, chunk_values)
        .drop("_start")
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames with the same columns, prepending a `label_col` column that holds each one's key."""
    labelled_dfs = [
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)


def explode_labelled_rows(
    label_col: str, rows: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Return a generator column that emits one row per entry of `rows`: its key in `label_col`, then its fields."""
    structs = [
        F.struct(
            F.lit(name).alias(label_col),
            *[value.alias(field) for field, value in fields.items()],
        )
        for name, fields in rows.items()
    ]
    return F.inline(F.array(structs))


def aggregate_columns(
    df: DataFrame,
    agg_fn: Callable[[Column], Mapping[str, Column]],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per column with column_name and the aggregates from `agg_fn(column)`, in a single scan."""
    names = df.columns if columns is None else columns
    return df.select(
        explode_labelled_rows(
            "column_name", {name: agg_fn(named(name)) for name in names}
        )
    )


def sum_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by `keys` and sum all other columns, preserving their names."""
    return df.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in df.columns if name not in keys]
    )
