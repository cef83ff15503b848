"""Audits of the rows removed by cleaning and the data quality issues that remain."""

from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import total
from tallyhouse.operators.cleaning import count_row_occurrences, fill_constants
from tallyhouse.operators.frames import explode_labelled_rows, select_renamed
from tallyhouse.operators.joins import attach_global_aggregates, lookup
from tallyhouse.operators.ordering import mode_per_key
from tallyhouse.operators.quantiles import median_per_key
from tallyhouse.passengers import prepare
from tallyhouse.retail.silver import (
    DEFAULT_DESCRIPTION,
    UNKNOWN_CUSTOMER_ID,
    VALID_PRICE_FILTER,
    filter_described_lines,
    read_dates,
)

OUTLIER_FACTOR = 5

# Columns used to trace a line back to the source system.
LINE_KEY_COLUMNS = ("invoice_no", "stock_code", "invoice_ts", "quantity")


def _explode_funnel_stages(counts: Mapping[str, Column]) -> Column:
    """Return a generator column with one row per stage: its row_count and the rows removed since the previous stage."""
    row_counts = list(counts.values())
    steps = zip(counts, pairwise([row_counts[0], *row_counts]), strict=True)
    return explode_labelled_rows(
        "stage",
        {
            stage: {"row_count": curr, "removed": prev - curr}
            for stage, (prev, curr) in steps
        },
    )


def retail_funnel(raw_lines: DataFrame) -> DataFrame:
    """Count the lines remaining after each cleaning step in a single pass."""
    counts = {
        "raw": total("copies"),
        "deduplicated": F.count("*"),
        "clean": F.count_if(F.expr(VALID_PRICE_FILTER)),
    }
    return count_row_occurrences(read_dates(raw_lines)).select(
        _explode_funnel_stages(counts)
    )


def passenger_funnel(manifest: DataFrame) -> DataFrame:
    """Count passengers before and after cleaning."""
    clean_count = prepare.clean(manifest).selectExpr("count(*) AS clean")
    counts = attach_global_aggregates(
        manifest.selectExpr("count(*) AS raw"), clean_count
    )
    return counts.select(
        _explode_funnel_stages({stage: F.col(stage) for stage in counts.columns})
    )


def find_duplicate_lines(raw_lines: DataFrame) -> DataFrame:
    """Return each duplicated line with its occurrence count (copies) and the value of its duplicates (excess_value)."""
    duplicates = count_row_occurrences(read_dates(raw_lines)).filter("copies > 1")
    return duplicates.withColumn(
        "excess_value", F.expr("unit_price * quantity * (copies - 1)")
    )


def key_conflicts(lines: DataFrame) -> DataFrame:
    """Find keys with conflicting values: stock code to description, customer to country and invoice to customer."""
    customer_id = F.nullif("customer_id", F.lit(UNKNOWN_CUSTOMER_ID)).cast("string")
    description = F.nullif("description", F.lit(DEFAULT_DESCRIPTION))
    checks = {
        "product_description": {"key_value": F.col("stock_code"), "value": description},
        "customer_country": {"key_value": customer_id, "value": F.col("country")},
        "invoice_customer": {"key_value": F.col("invoice_no"), "value": customer_id},
    }
    key_value_pairs = lines.select(explode_labelled_rows("kind", checks)).filter(
        "key_value IS NOT NULL"
    )
    conflicts = mode_per_key(key_value_pairs, ["kind", "key_value"], "value").filter(
        "value_count > 1"
    )
    return conflicts.selectExpr(
        "kind", "key_value", "value_count", "row_count AS line_count", "commonest"
    )


def most_common_descriptions(lines: DataFrame) -> DataFrame:
    """Return the most frequent description per stock code, with its line count as support."""
    modes = mode_per_key(
        filter_described_lines(lines).filter("stock_code IS NOT NULL"),
        ["stock_code"],
        "description",
    )
    return select_renamed(
        modes,
        {"stock_code": "stock_code", "commonest": "description", "support": "support"},
    )


def backfill_descriptions(lines: DataFrame) -> DataFrame:
    """Return the lines missing a description, backfilled with their stock code's most frequent one where available."""
    undescribed = lines.filter(
        F.isnull("description") | (F.col("description") == DEFAULT_DESCRIPTION)
    ).select(*LINE_KEY_COLUMNS)
    defaults = {"description": DEFAULT_DESCRIPTION, "support": 0}
    backfilled = lookup(
        undescribed, most_common_descriptions(lines), ["stock_code"], "left"
    ).select(*LINE_KEY_COLUMNS, *defaults)
    return fill_constants(backfilled, defaults)


def median_prices(lines: DataFrame) -> DataFrame:
    """Compute the exact median_price per stock code over lines with a positive price."""
    priced = lines.filter("stock_code IS NOT NULL AND unit_price > 0")
    return median_per_key(priced, "unit_price", ["stock_code"]).withColumnRenamed(
        "median", "median_price"
    )


def price_outliers(lines: DataFrame, factor: int = OUTLIER_FACTOR) -> DataFrame:
    """Find likely data entry errors: lines priced more than `factor` times above or below their product's median."""
    price = F.col("unit_price")
    median = F.col("median_price")
    with_median = lookup(lines.filter(price > 0), median_prices(lines), ["stock_code"])
    outliers = with_median.filter((price > median * factor) | (price * factor < median))
    return outliers.select(*LINE_KEY_COLUMNS, "unit_price", "median_price")
