"""Data quality reports and audits, each computed from the raw tables in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from tallyhouse.operators.frames import cast_decimals_to_double, union_with_label
from tallyhouse.operators.repeats import deduplicate
from tallyhouse.quality import audits
from tallyhouse.retail.inputs import (
    RAW_LINES_TABLE,
    read_clean_lines,
    read_raw_lines,
    stage_clean_lines,
)
from tallyhouse.retail.silver import FINGERPRINT_COLUMNS, add_run_metadata
from tallyhouse.sources.tables import read_table

LINE_MEASURES = ("quantity", "unit_price", "line_total")


def _silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned lines with run metadata, as stored in the silver layer."""
    return add_run_metadata(
        read_clean_lines(spark, data_dir), RAW_LINES_TABLE, datetime.now()
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows each cleaning step removes from the invoice lines and the passenger manifest."""
    funnels = {
        "retail": audits.retail_funnel(read_raw_lines(spark, data_dir)),
        "passengers": audits.passenger_funnel(
            read_table(spark, data_dir, "passenger_manifest")
        ),
    }
    return union_with_label(funnels, "dataset")


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate raw lines and how much they would have inflated revenue."""
    return cast_decimals_to_double(
        audits.find_duplicate_lines(read_raw_lines(spark, data_dir))
    )


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report keys with conflicting values, which a dimension keeping only the first value per key would hide."""
    return audits.key_conflicts(read_clean_lines(spark, data_dir))


def description_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines missing a description, backfilled from other lines with the same stock code."""
    return audits.backfill_descriptions(read_clean_lines(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines priced far enough from their product's median to suggest a data entry error."""
    lines = stage_clean_lines(spark, data_dir, *audits.LINE_KEY_COLUMNS, "unit_price")
    return cast_decimals_to_double(audits.price_outliers(lines))
