"""Bronze layer: raw invoice records, typed and tagged with ingestion metadata but not cleaned.

All source lines are stored in a single write partitioned by status, so the files are parsed once and the
accepted and rejected records always belong to the same run.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tallyhouse.functions.labels import first_matching_label
from tallyhouse.functions.numbers import parse_number, total
from tallyhouse.operators.cleaning import add_ingestion_metadata
from tallyhouse.operators.frames import cast_columns, with_column_evaluated_once
from tallyhouse.operators.joins import lookup
from tallyhouse.schemas import INVOICE_LINES_SCHEMA
from tallyhouse.sources.csv_files import (
    has_more_fields,
    is_record,
    split_fields,
    written_fields,
)
from tallyhouse.sources.layers import (
    read_layer,
    overwrite_layer,
    overwrite_and_verify_layer,
    require_non_empty,
)
from tallyhouse.sources.text_lines import FileSource, read_lines

logger = logging.getLogger(__name__)

ENCODING = "ISO-8859-1"
BRONZE_COLUMNS = [*INVOICE_LINES_SCHEMA.names, "ingested_at", "source_file"]

# CSV header names for the eight invoice line columns.
HEADER = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
]


def parse_records(lines: DataFrame, record_col: str = "raw_line") -> DataFrame:
    """Parse numbered CSV lines into typed columns and assign each a status: accepted, rejected or skipped.

    A record is rejected if it has too many fields or a number that is invalid for its column type; `reason` names
    the first failed check and `raw_line` keeps the original text. Headers and empty lines are skipped. `record_col`
    must hold the fields in schema order.
    """
    line = F.col(record_col)
    with_fields = with_column_evaluated_once(
        lines, "fields", split_fields(line, INVOICE_LINES_SCHEMA.names)
    )
    values = {name: F.col(f"fields.{name}") for name in INVOICE_LINES_SCHEMA.names}
    rejection_rules = {"extra_fields": has_more_fields(line, len(INVOICE_LINES_SCHEMA))}
    for field in INVOICE_LINES_SCHEMA:
        if isinstance(field.dataType, NumericType):
            rejection_rules[field.name] = values[field.name].isNotNull() & F.isnull(
                field.name
            )
            values[field.name] = parse_number(values[field.name], field.dataType)
    validated = with_fields.withColumns(values).withColumn(
        "reason", F.when(is_record(), first_matching_label(rejection_rules))
    )
    is_rejected = F.isnotnull("reason")
    status = (
        F.when(is_rejected, "rejected")
        .when(is_record(), "accepted")
        .otherwise("skipped")
    )
    return validated.withColumns(
        {"status": status, "raw_line": F.when(is_rejected, F.col("raw_line"))}
    ).drop("fields")


def with_ingestion_metadata(lines: DataFrame, at: datetime) -> DataFrame:
    """Parse the lines and add the ingestion timestamp and source file name."""
    return add_ingestion_metadata(parse_records(lines), F.col("file_name"), at).drop(
        "file_name"
    )


def filter_accepted_records(records: DataFrame) -> DataFrame:
    """Return the accepted records, projected to the bronze columns."""
    return records.filter("status = 'accepted'").select(BRONZE_COLUMNS)


def filter_rejected_records(records: DataFrame) -> DataFrame:
    """Return the rejected records with their source location and rejection reason."""
    return records.filter("status = 'rejected'").select(
        "file_id", "line_no", "reason", "raw_line", "source_file"
    )


def _store(records: DataFrame, path: str) -> DataFrame:
    stored, _ = overwrite_and_verify_layer(records, path, ["status"])
    return filter_accepted_records(stored)


def ingest_files(
    spark: SparkSession, source: FileSource, path: str, at: datetime
) -> DataFrame:
    """Overwrite the bronze layer from CSV files and read back the accepted records."""
    lines = read_lines(spark, source, ENCODING)
    require_non_empty(lines.filter(is_record()), "the invoice files")
    return _store(with_ingestion_metadata(lines, at), path)


def ingest_files_by_header(
    spark: SparkSession, source: FileSource, path: str, at: datetime
) -> DataFrame:
    """Ingest like `ingest_files`, but map each file's columns by header name and return a `header_report`.

    Unknown columns are ignored, and a duplicated name uses its first occurrence. A file missing any of the eight
    columns is not loaded: only its header is stored, with status "refused" and the missing names as the reason.
    """
    lines = read_lines(spark, source, ENCODING)
    headers = lines.filter("line_no = 1").select("file_id", "raw_line")
    with_layout = lookup(lines, _parse_header_layouts(headers), ["file_id"]).filter(
        "line_no = 1 OR layout != 'refused'"
    )
    # Reorder the fields to match the schema. Records wider than their header get an extra field so they are rejected.
    reorder_expr = "array_join(transform(places, at -> get(written, at)), ',', '') || if(size(written) > width, ',', '')"
    with_fields = with_column_evaluated_once(
        with_layout, "written", written_fields(F.col("raw_line"))
    )
    records = parse_records(
        with_column_evaluated_once(with_fields, "record", F.expr(reorder_expr)),
        "record",
    ).withColumns(
        {
            "status": F.expr("if(line_no = 1, layout, status)"),
            "reason": F.expr("if(line_no = 1, missing, reason)"),
        }
    )
    with_metadata = add_ingestion_metadata(records, F.col("file_name"), at)
    stored, _ = overwrite_and_verify_layer(
        with_metadata.select(
            "file_id", "line_no", "raw_line", "reason", *BRONZE_COLUMNS, "status"
        ),
        path,
        ["status"],
    )
    if refused_count := stored.filter("status = 'refused'").count():
        logger.warning(
            "%d files lack a column and were not loaded; see %s/status=refused",
            refused_count,
            path,
        )
    return header_report(stored)


def header_report(records: DataFrame) -> DataFrame:
    """Report the status, `missing` columns and load totals for each file ingested by header.

    The status is standard, remapped or refused.
    """
    files = records.filter("line_no = 1").selectExpr(
        "file_id", "source_file", "status", "reason AS missing"
    )
    load_totals = (
        records.filter("status = 'accepted'")
        .groupBy("file_id")
        .agg(
            F.count("*").alias("loaded"),
            F.count_distinct("stock_code").alias("products"),
            total("quantity").alias("units"),
            total(F.col("quantity") * F.col("unit_price")).alias("amount"),
        )
    )
    return files.join(load_totals, "file_id", "left").fillna(0, load_totals.columns[1:])


def _parse_header_layouts(headers: DataFrame) -> DataFrame:
    """Return each file's `layout`, field count (`width`), required column indexes (`places`) and `missing` columns."""
    names = F.transform(
        written_fields(F.col("raw_line")),
        lambda name: F.regexp_replace(name, r'\A"(.*)"\z', "$1"),
    )
    missing = F.nullif(
        F.array_join(F.array_except(F.lit(HEADER), "names"), ","), F.lit("")
    )
    layout = F.when(missing.isNotNull(), "refused").when(
        F.col("names") == F.lit(HEADER), "standard"
    )
    return headers.withColumn("names", names).select(
        "file_id",
        layout.otherwise("remapped").alias("layout"),
        F.size("names").alias("width"),
        F.array(
            *[F.array_position("names", name).cast("int") - 1 for name in HEADER]
        ).alias("places"),
        missing.alias("missing"),
    )


def ingest_table(
    raw_lines: DataFrame, path: str, source_name: str, at: datetime
) -> DataFrame:
    """Cast invoice lines to the declared schema, overwrite the bronze layer and read it back."""
    column_types = {field.name: field.dataType for field in INVOICE_LINES_SCHEMA}
    typed_lines = cast_columns(raw_lines.select(*column_types), column_types)
    with_metadata = add_ingestion_metadata(
        require_non_empty(typed_lines, source_name), source_name, at
    )
    return _store(with_metadata.withColumn("status", F.lit("accepted")), path)


def build_bronze(
    spark: SparkSession,
    source: FileSource,
    path: str,
    source_name: str,
    at: datetime,
    by_header: bool = False,
) -> None:
    """Overwrite the bronze layer from CSV files or typed invoice lines, depending on the source."""
    if isinstance(source, DataFrame) and "content" not in source.columns:
        ingest_table(source, path, source_name, at)
    else:
        (ingest_files_by_header if by_header else ingest_files)(spark, source, path, at)


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """Read the accepted records from the bronze layer."""
    return filter_accepted_records(read_layer(spark, path))


def quarantine_files(spark: SparkSession, source: FileSource, path: str) -> DataFrame:
    """Validate CSV files without ingesting them, and overwrite the quarantine with the rejected records."""
    records = parse_records(read_lines(spark, source, ENCODING)).withColumnRenamed(
        "file_name", "source_file"
    )
    return overwrite_layer(filter_rejected_records(records), path)
