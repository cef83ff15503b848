"""Entry points that build the retail layers, marts and reports from the raw tables in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.frames import cast_decimals_to_double
from tallyhouse.retail import bronze, marts, reports, rfm, silver
from tallyhouse.retail.inputs import (
    RAW_LINES_TABLE,
    read_clean_lines,
    read_customers,
    read_lines_with_duplicates,
    read_raw_lines,
)
from tallyhouse.sources.scratch import make_scratch_path
from tallyhouse.sources.tables import read_table


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the Latin-1 invoice files into a bronze layer and return its records with their source file names."""
    files = read_table(spark, data_dir, "invoice_files")
    bronze_df = bronze.ingest_files(
        spark, files, make_scratch_path(spark, "bronze"), datetime.now()
    )
    return cast_decimals_to_double(bronze_df.drop("ingested_at"))


def csv_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid invoice records and return them with their file ID, line number and rejection reason."""
    files = read_table(spark, data_dir, "invoice_files")
    return bronze.quarantine_files(
        spark, files, make_scratch_path(spark, "quarantine")
    ).drop("source_file")


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a silver layer from the raw invoice lines and return it without the run metadata columns."""
    silver_df = silver.build_silver(
        read_raw_lines(spark, data_dir),
        make_scratch_path(spark, "silver"),
        RAW_LINES_TABLE,
        datetime.now(),
    )
    return cast_decimals_to_double(silver_df.select(silver.CLEAN_COLUMNS))


def strict_date_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unparseable date strings that would fail a strict silver run, with their row counts."""
    return silver.find_unparseable_dates(read_raw_lines(spark, data_dir))


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, net revenue, customers and average order value for each day with transactions."""
    return cast_decimals_to_double(
        marts.daily_metrics(read_clean_lines(spark, data_dir))
    )


def monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, net revenue, customers and average order value for each month with transactions."""
    return cast_decimals_to_double(
        marts.monthly_metrics(read_clean_lines(spark, data_dir))
    )


def country_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, net revenue and customers for each country."""
    return cast_decimals_to_double(
        marts.country_metrics(read_clean_lines(spark, data_dir))
    )


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by stock code and description, net of returns."""
    return cast_decimals_to_double(
        marts.product_performance(read_clean_lines(spark, data_dir))
    )


def product_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate returns by stock code and description."""
    return cast_decimals_to_double(
        marts.product_returns(read_clean_lines(spark, data_dir))
    )


def customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's last purchase, invoice count, spend and recency, without the cost of RFM scoring."""
    return cast_decimals_to_double(read_customers(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, frequency and monetary value, scored against all customers."""
    return cast_decimals_to_double(rfm.customer_rfm(read_clean_lines(spark, data_dir)))


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension with each customer's earliest country."""
    return marts.dim_customer(read_lines_with_duplicates(spark, data_dir))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension with each stock code's earliest description and price."""
    return cast_decimals_to_double(
        marts.dim_product(read_lines_with_duplicates(spark, data_dir))
    )


def sales_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall sales metrics, excluding returns."""
    return cast_decimals_to_double(
        reports.sales_overview(read_clean_lines(spark, data_dir))
    )


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by net revenue."""
    return cast_decimals_to_double(
        reports.top_products(
            marts.product_performance(read_clean_lines(spark, data_dir))
        )
    )


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by net revenue."""
    return cast_decimals_to_double(
        reports.top_countries(marts.country_metrics(read_clean_lines(spark, data_dir)))
    )


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net revenue, orders and customers as a monthly time series."""
    return cast_decimals_to_double(
        reports.monthly_sales(marts.monthly_metrics(read_clean_lines(spark, data_dir)))
    )


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by net spend."""
    return cast_decimals_to_double(
        reports.top_customers(read_customers(spark, data_dir))
    )


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count, revenue and average spend of each value segment."""
    return cast_decimals_to_double(
        reports.rfm_segments(rfm.customer_rfm(read_clean_lines(spark, data_dir)))
    )


def return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returned value as a percentage of gross revenue."""
    return cast_decimals_to_double(
        reports.return_rate(read_clean_lines(spark, data_dir))
    )


def top_returned_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by returned value."""
    return cast_decimals_to_double(
        reports.top_returned_products(
            marts.product_returns(read_clean_lines(spark, data_dir))
        )
    )


def weekday_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders and revenue by day of the week."""
    return cast_decimals_to_double(
        reports.weekday_sales(read_clean_lines(spark, data_dir))
    )


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month percentage change in net revenue."""
    return cast_decimals_to_double(
        reports.monthly_growth(marts.monthly_metrics(read_clean_lines(spark, data_dir)))
    )
