"""Explicit schemas for the input tables, so readers avoid an extra pass for schema inference."""

from pyspark.sql.types import (
    BinaryType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PRICE_TYPE = DecimalType(18, 3)

INVOICE_LINES_SCHEMA = StructType(
    [
        StructField("invoice_no", StringType()),
        StructField("stock_code", StringType()),
        StructField("description", StringType()),
        StructField("quantity", IntegerType()),
        StructField("invoice_date", StringType()),
        StructField("unit_price", PRICE_TYPE),
        StructField("customer_id", LongType()),
        StructField("country", StringType()),
    ]
)

INVOICE_DELIVERIES_SCHEMA = StructType(
    [
        StructField("record_id", LongType()),
        *INVOICE_LINES_SCHEMA.fields,
        StructField("ingested_at", TimestampNTZType()),
        StructField("source_file", StringType()),
    ]
)

RECEIVED_FILES_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("file_name", StringType()),
        StructField("received_at", TimestampNTZType()),
        StructField("content", BinaryType()),
    ]
)

PASSENGER_MANIFEST_SCHEMA = StructType(
    [
        StructField("passenger_id", LongType()),
        StructField("survived", IntegerType()),
        StructField("pclass", IntegerType()),
        StructField("name", StringType()),
        StructField("sex", StringType()),
        StructField("age", DoubleType()),
        StructField("sibsp", IntegerType()),
        StructField("parch", IntegerType()),
        StructField("ticket", StringType()),
        StructField("fare", DoubleType()),
        StructField("cabin", StringType()),
        StructField("embarked", StringType()),
    ]
)

TABLE_SCHEMAS = {
    "invoice_lines": INVOICE_LINES_SCHEMA,
    "invoice_deliveries": INVOICE_DELIVERIES_SCHEMA,
    "invoice_files": RECEIVED_FILES_SCHEMA,
    "passenger_manifest": PASSENGER_MANIFEST_SCHEMA,
    "passenger_files": RECEIVED_FILES_SCHEMA,
}
