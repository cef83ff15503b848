"""Entry points that run each streaming job on a table in a data directory until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.frames import cast_decimals_to_double
from tallyhouse.retail.inputs import read_lines_with_duplicates
from tallyhouse.retail.marts import dim_product
from tallyhouse.retail.silver import CLEAN_COLUMNS
from tallyhouse.schemas import TABLE_SCHEMAS
from tallyhouse.sources.layers import overwrite_layer
from tallyhouse.sources.scratch import make_scratch_path
from tallyhouse.sources.tables import table_path
from tallyhouse.streaming import layers, marts, monitors
from tallyhouse.streaming.runtime import read_stream


def _read_table_stream(
    spark: SparkSession, data_dir: str, table: str = "invoice_deliveries"
) -> DataFrame:
    return read_stream(spark, table_path(data_dir, table), TABLE_SCHEMAS[table])


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest invoice files into bronze as they arrive and return the per-file load log."""
    return layers.bronze_stream(
        _read_table_stream(spark, data_dir, "invoice_files"),
        make_scratch_path(spark, "bronze"),
    ).drain()


def stream_silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean deliveries as they arrive and return the resulting silver table."""
    job = layers.silver_stream(
        _read_table_stream(spark, data_dir), make_scratch_path(spark, "silver")
    )
    return cast_decimals_to_double(job.drain().select(CLEAN_COLUMNS))


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily metrics mart for the deliveries. Late-arriving lines update their original sale date."""
    job = marts.daily_metrics_stream(
        _read_table_stream(spark, data_dir), make_scratch_path(spark, "daily_metrics")
    )
    return cast_decimals_to_double(job.drain())


def stream_customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's last purchase, invoice count and total spend across all deliveries to date."""
    job = marts.customer_activity_stream(
        _read_table_stream(spark, data_dir),
        make_scratch_path(spark, "customer_activity"),
    )
    return cast_decimals_to_double(job.drain())


def stream_country_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's sales and returns over seven-day sliding windows."""
    job = marts.country_windows_stream(
        _read_table_stream(spark, data_dir), make_scratch_path(spark, "country_windows")
    )
    return cast_decimals_to_double(job.drain())


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a data quality grade for each delivered file, so that a broken depot export is detected immediately."""
    job = monitors.quality_stream(
        _read_table_stream(spark, data_dir), make_scratch_path(spark, "file_scores")
    )
    return job.drain().select(monitors.FILE_SCORE_COLUMNS)


def stream_late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered records that are undated, future-dated or late-arriving."""
    return monitors.late_lines_stream(
        _read_table_stream(spark, data_dir), make_scratch_path(spark, "late_lines")
    ).drain()


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for unknown stock codes and price outliers, based on the product dimension built from the export."""
    products_path = make_scratch_path(spark, "dim_product")
    overwrite_layer(
        dim_product(read_lines_with_duplicates(spark, data_dir)), products_path
    )
    job = monitors.price_alerts_stream(
        _read_table_stream(spark, data_dir),
        make_scratch_path(spark, "price_alerts"),
        products_path,
    )
    return cast_decimals_to_double(job.drain())
