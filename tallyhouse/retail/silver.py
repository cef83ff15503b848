"""The silver layer: deduplicated invoice lines with parsed dates and normalized text."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import InvalidDatesError
from tallyhouse.functions.dates import is_invalid_timestamp, parse_timestamp_lenient
from tallyhouse.functions.text import normalize_text
from tallyhouse.operators.cleaning import (
    fill_constants,
    add_ingestion_metadata,
    add_processing_timestamp,
)
from tallyhouse.operators.frames import with_column_evaluated_once
from tallyhouse.operators.repeats import deduplicate
from tallyhouse.sources.layers import (
    read_layer,
    overwrite_and_verify_layer,
    require_non_empty,
)

# Default values for a missing customer ID and a missing product description.
UNKNOWN_CUSTOMER_ID = 0
DEFAULT_DESCRIPTION = "PRODUTO SEM DESCRICAO"

VALID_PRICE_FILTER = "unit_price >= 0"

# Lines are duplicates if they match on these columns before null filling and text normalization.
DEDUP_COLUMNS = [
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_ts",
    "unit_price",
    "customer_id",
    "country",
]
CLEAN_COLUMNS = [*DEDUP_COLUMNS, "is_return", "line_total"]

# A subset of the deduplication key that is cheap to read from a raw line and still nearly unique.
FINGERPRINT_COLUMNS = [
    "invoice_no",
    "stock_code",
    "quantity",
    "unit_price",
    "customer_id",
]


def read_dates(raw_lines: DataFrame, *carried: str) -> DataFrame:
    """Parse invoice_date into invoice_ts and select the deduplication columns plus any `carried` columns."""
    parsed = with_column_evaluated_once(
        raw_lines, "invoice_ts", parse_timestamp_lenient("invoice_date")
    )
    return parsed.select(*DEDUP_COLUMNS, *carried)


def filter_valid_prices(lines: DataFrame) -> DataFrame:
    """Drop lines whose price is null or negative. Zero-priced lines are kept."""
    return lines.filter(VALID_PRICE_FILTER)


def fill_missing(lines: DataFrame) -> DataFrame:
    """Fill null customer IDs and product descriptions with their default values."""
    return fill_constants(
        lines, {"customer_id": UNKNOWN_CUSTOMER_ID, "description": DEFAULT_DESCRIPTION}
    )


def normalise_text(lines: DataFrame) -> DataFrame:
    """Trim descriptions and countries, and convert descriptions to uppercase."""
    return lines.withColumns(
        {
            "description": normalize_text("description", upper=True),
            "country": normalize_text("country"),
        }
    )


def add_measures(lines: DataFrame) -> DataFrame:
    """Flag returns by their negative quantity, and add the exact, signed line total."""
    return lines.selectExpr(
        "*",
        "coalesce(quantity < 0, false) AS is_return",
        "quantity * unit_price AS line_total",
    )


def standardise(lines: DataFrame) -> DataFrame:
    """Apply the cleaning steps that follow deduplication. They change values but never drop rows."""
    return add_measures(normalise_text(fill_missing(lines)))


def unique_lines(raw_lines: DataFrame) -> DataFrame:
    """Return the deduplicated lines with valid prices, before standardization.

    For large inputs, only candidate duplicates are shuffled. Duplicates are combined map-side before any
    shuffle, so a heavily duplicated line does not cause skew.
    """
    return deduplicate(filter_valid_prices(raw_lines), FINGERPRINT_COLUMNS, read_dates)


def clean_lines(raw_lines: DataFrame) -> DataFrame:
    """Apply all cleaning rules. Lines that only become identical after null filling or normalization are all kept."""
    return standardise(unique_lines(raw_lines))


def clean_lines_with_duplicates(raw_lines: DataFrame) -> DataFrame:
    """Clean without deduplicating, to avoid the shuffle when duplicates cannot affect the result."""
    return standardise(read_dates(filter_valid_prices(raw_lines)))


def filter_known_customers(df: DataFrame) -> DataFrame:
    """Exclude rows with the placeholder ID for unknown customers."""
    return df.filter(f"customer_id != {UNKNOWN_CUSTOMER_ID}")


def filter_described_lines(lines: DataFrame) -> DataFrame:
    """Keep lines whose description is neither null nor the default placeholder."""
    return lines.filter(F.col("description") != DEFAULT_DESCRIPTION)


def purchases(lines: DataFrame) -> DataFrame:
    """Return lines with a known customer, a positive quantity and a non-null timestamp."""
    return filter_known_customers(lines).filter(
        "quantity > 0 AND invoice_ts IS NOT NULL"
    )


def find_unparseable_dates(raw_lines: DataFrame) -> DataFrame:
    """Return each unparseable date string with its row_count. Null dates are not considered invalid."""
    invalid_lines = raw_lines.filter(is_invalid_timestamp("invoice_date"))
    return invalid_lines.groupBy("invoice_date").agg(F.count("*").alias("row_count"))


def add_run_metadata(lines: DataFrame, source_name: str, run_ts: datetime) -> DataFrame:
    """Add the ingested_at, source_file and processed_at columns, each constant for the run."""
    return add_processing_timestamp(
        add_ingestion_metadata(lines, source_name, run_ts), run_ts
    )


def build_silver(
    raw_lines: DataFrame,
    path: str,
    source_name: str,
    run_ts: datetime,
    *,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the silver layer and return the stored data.

    Fails before overwriting anything if the input is empty or, with `strict`, contains an unparseable date.
    """
    require_non_empty(raw_lines, source_name)
    if strict and (invalid_row := find_unparseable_dates(raw_lines).first()):
        raise InvalidDatesError(
            f"{source_name} has unreadable dates, such as {invalid_row.invoice_date!r}"
        )
    return overwrite_and_verify_layer(
        add_run_metadata(clean_lines(raw_lines), source_name, run_ts), path
    )[0]


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Read the silver layer, raising an error if it is missing or empty."""
    return require_non_empty(read_layer(spark, path), path)
