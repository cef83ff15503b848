"""Helpers for audit columns, duplicate rows and missing values."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tallyhouse.functions import named
from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.operators.frames import columns_of_type
from tallyhouse.operators.ordering import mode_per_key
from tallyhouse.operators.quantiles import median_per_key


def add_ingestion_metadata(
    df: DataFrame, source: str | Column, ingested_at: datetime
) -> DataFrame:
    """Add the ingested_at and source_file audit columns."""
    return df.withColumns(
        {"ingested_at": timestamp_literal(ingested_at), "source_file": F.lit(source)}
    )


def add_processing_timestamp(df: DataFrame, processed_at: datetime) -> DataFrame:
    """Add a processed_at audit column recording when the rows were cleaned."""
    return df.withColumn("processed_at", timestamp_literal(processed_at))


def count_row_occurrences(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in `copies`. Nulls compare as equal."""
    return df.groupBy(*map(named, df.columns)).agg(F.count("*").alias("copies"))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Spark would otherwise count NaN as a value and sort it above every number."""
    float_cols = columns_of_type(df, DoubleType, FloatType)
    return df.withColumns(
        {name: F.when(~F.isnan(named(name)), named(name)) for name in float_cols}
    )


def fill_constants(df: DataFrame, fill_values: Mapping[str, object]) -> DataFrame:
    """Fill each column's nulls with a constant. A fill value of None leaves the column unchanged."""
    non_null_values = {
        name: value for name, value in fill_values.items() if value is not None
    }
    return df.withColumns(
        {
            name: F.coalesce(name, F.lit(value))
            for name, value in non_null_values.items()
        }
    )


def column_median(df: DataFrame, column: str) -> object:
    """Return the exact median of a column, or None if it has no values."""
    return median_per_key(df, column).first()["median"]


def column_mode(df: DataFrame, column: str) -> object:
    """Return the mode of a column, or None if it has no values. Ties resolve to the smallest value."""
    return mode_per_key(df, [], column).first()["commonest"]
