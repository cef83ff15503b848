"""Streaming data quality checks on deliveries. Delivery is at-least-once, so records are deduplicated by record ID."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import calendar_days, month_key, parse_timestamp_lenient
from tallyhouse.functions.labels import first_matching_label
from tallyhouse.incremental.history import hash_bucket
from tallyhouse.operators.frames import sum_by_key, with_column_evaluated_once
from tallyhouse.operators.joins import stream_lookup
from tallyhouse.operators.profiling import COMPLETENESS_TARGET_PCT, with_quality_score
from tallyhouse.schemas import INVOICE_LINES_SCHEMA
from tallyhouse.sources.batches import UpsertTable
from tallyhouse.streaming.runtime import (
    StreamJob,
    build_aggregation_job,
    build_append_job,
    unpivot_facts,
)

# A line is on time if it is ingested by the day after its sale.
GRACE_DAYS = 1
PRICE_ALERT_FACTOR = 2

FILE_SCORE_COLUMNS = [
    "source_file",
    "records",
    "completeness_pct",
    "uniqueness_pct",
    "score",
    "grade",
    "below_target",
]

_FILLED_COUNT_COLUMNS = {name: f"filled_{name}" for name in INVOICE_LINES_SCHEMA.names}


def quality_stream(deliveries: DataFrame, path: str) -> StreamJob:
    """Build a job that maintains a quality score and grade per source_file.

    The underlying counts are also stored, so that scores can be updated as more rows arrive.
    """
    flagged_df = deliveries.withColumns(
        {flag: F.isnotnull(name) for name, flag in _FILLED_COUNT_COLUMNS.items()}
    )
    fact_specs = {
        "record": (
            ["source_file", "record_id", *_FILLED_COUNT_COLUMNS.values()],
            hash_bucket("source_file"),
        ),
        "line": (
            ["source_file", *INVOICE_LINES_SCHEMA.names],
            hash_bucket("source_file"),
        ),
    }

    def aggregate_batch(new_facts_df: DataFrame) -> DataFrame:
        return new_facts_df.groupBy("source_file").agg(
            F.count_if(F.expr("kind = 'record'")).alias("records"),
            F.count_if(F.expr("kind = 'line'")).alias("distinct_lines"),
            *[F.count_if(flag).alias(flag) for flag in _FILLED_COUNT_COLUMNS.values()],
        )

    table = UpsertTable(deliveries.sparkSession, path, ["source_file"])
    facts_df = unpivot_facts(flagged_df, fact_specs)
    return build_aggregation_job(
        facts_df,
        table,
        aggregate_batch,
        lambda df: _score_files(sum_by_key(df, table.keys)),
    )


def _score_files(file_counts_df: DataFrame) -> DataFrame:
    scored_df = with_quality_score(
        file_counts_df,
        rows=F.col("records"),
        distinct_rows=F.col("distinct_lines"),
        filled_cells=F.expr(" + ".join(_FILLED_COUNT_COLUMNS.values())),
        column_count=len(_FILLED_COUNT_COLUMNS),
    )
    threshold = f"records * {COMPLETENESS_TARGET_PCT}"
    below_target = [
        F.when(F.expr(f"{count_col} * 100 < {threshold}"), name)
        for name, count_col in _FILLED_COUNT_COLUMNS.items()
    ]
    return scored_df.withColumn("below_target", F.concat_ws(",", *below_target))


def late_lines_stream(
    deliveries: DataFrame, path: str, grace_days: int = GRACE_DAYS
) -> StreamJob:
    """Build a job that appends each undated, future-dated or late-arriving record."""
    parsed_df = with_column_evaluated_once(
        deliveries, "invoice_ts", parse_timestamp_lenient("invoice_date")
    )
    delay_days = calendar_days("invoice_ts", "ingested_at").cast("int")
    status = first_matching_label(
        {
            "undated": F.isnull("invoice_ts"),
            "future": F.expr("invoice_ts > ingested_at"),
            "late": delay_days > grace_days,
        }
    )
    flagged_df = parsed_df.withColumns(
        {"delay_days": delay_days, "status": status}
    ).filter("status IS NOT NULL")
    return _build_report_job(
        flagged_df, path, "source_file", "invoice_ts", "delay_days", "status"
    )


def price_alerts_stream(
    deliveries: DataFrame, path: str, products: str, factor: int = PRICE_ALERT_FACTOR
) -> StreamJob:
    """Build a job that appends an alert for each record with an unknown stock code or a price off by more than `factor`.

    `products` is the path of the product dimension table.
    """
    priced_df = deliveries.filter("stock_code IS NOT NULL AND unit_price > 0")
    enriched_df = stream_lookup(
        priced_df,
        products,
        ["stock_code"],
        {"unit_price": "known_price"},
        salt_by="record_id",
    )
    reason = first_matching_label(
        {
            "unknown_code": F.isnull("known_price"),
            "high": F.expr(f"known_price > 0 AND unit_price > known_price * {factor}"),
            "low": F.expr(f"unit_price * {factor} < known_price"),
        }
    )
    alerts_df = enriched_df.withColumn("reason", reason).filter("reason IS NOT NULL")
    return _build_report_job(
        alerts_df,
        path,
        "invoice_no",
        "stock_code",
        "unit_price",
        "known_price",
        "reason",
    )


def _build_report_job(records_df: DataFrame, path: str, *columns: str) -> StreamJob:
    """Build an append job that deduplicates by record_id.

    A duplicate has the same ingestion timestamp as its original, so only that month's IDs are scanned.
    """
    report_df = records_df.select(
        "record_id", *columns, month_key("ingested_at").alias("shelf")
    )
    return build_append_job(report_df, path, ["record_id"])
