"""Readers that load invoice lines from a data directory as query inputs."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.retail.rfm import customer_activity, with_recency
from tallyhouse.retail.silver import (
    clean_lines,
    clean_lines_with_duplicates,
    filter_valid_prices,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_table

RAW_LINES_TABLE = "invoice_lines"


def read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw invoice lines."""
    return read_table(spark, data_dir, RAW_LINES_TABLE)


def read_priced_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw lines with a valid price, for distinct invoices and stock codes, which cleaning does not change."""
    return filter_valid_prices(read_raw_lines(spark, data_dir))


def read_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the invoice lines on the fly. Downstream filters are still pushed down to the scan."""
    return clean_lines(read_raw_lines(spark, data_dir))


def read_lines_with_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the lines without the deduplication shuffle, for first, min/max and distinct aggregations."""
    return clean_lines_with_duplicates(read_raw_lines(spark, data_dir))


def read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unscored recency, frequency and monetary values per customer, materialized for cheap reuse."""
    return with_recency(
        materialize(customer_activity(read_clean_lines(spark, data_dir)))
    )


def stage_clean_lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Materialize the given columns of the cleaned lines so that a multi-pass job cleans them only once."""
    return materialize(read_clean_lines(spark, data_dir).select(*columns))
