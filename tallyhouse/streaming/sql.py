"""DuckDB batch queries that compute the expected final output of each streaming job. Used only by tests."""

from tallyhouse.quality.sql import GRADE_EXPR
from tallyhouse.retail import sql as retail
from tallyhouse.retail.sql import LINE_COLUMNS, with_lines_cte

_DELIVERIES = "invoice_deliveries"
_DISTINCT_RECORDS = "(SELECT DISTINCT * FROM invoice_deliveries)"
_NON_NULL_CELL_COUNT = " + ".join(f"count({name})" for name in LINE_COLUMNS.split(", "))
_LOW_COMPLETENESS_COLUMNS = ", ".join(
    f"if(100 * count({name}) < 95 * count(*), '{name}', NULL)"
    for name in LINE_COLUMNS.split(", ")
)

STREAM_BRONZE_INGEST = f"""
    SELECT file_id, invoice_files.file_name, count(line_no) - count(reason) AS accepted, count(reason) AS rejected,
           coalesce(sum(quantity) FILTER (reason IS NULL), 0)::BIGINT AS units
    FROM invoice_files LEFT JOIN ({retail.VALIDATED_RECORDS}) USING (file_id) GROUP BY ALL"""

STREAM_SILVER_CLEAN = with_lines_cte(
    "FROM lines", "unit_price", "line_total", source=_DELIVERIES
)
STREAM_DAILY_METRICS = with_lines_cte(retail.DAYS, "revenue", source=_DELIVERIES)

STREAM_CUSTOMER_ACTIVITY = with_lines_cte(
    f"SELECT * EXCLUDE (peers, recency_days) FROM ({retail.customer_activity_sql('lines')})",
    "monetary",
    source=_DELIVERIES,
)

STREAM_COUNTRY_WINDOWS = with_lines_cte(
    f"""SELECT window_start, country, count(*) AS line_count, {retail.GROSS_REVENUE} AS gross_revenue,
               {retail.RETURNED_VALUE} AS returned_value
        FROM (SELECT *, invoice_ts::DATE - unnest(range(7))::INT AS window_start FROM lines)
        WHERE invoice_ts IS NOT NULL AND country IS NOT NULL GROUP BY 1, 2""",
    "gross_revenue",
    "returned_value",
    source=_DELIVERIES,
)

STREAM_QUALITY_MONITOR = f"""
    SELECT * EXCLUDE (below_target), (completeness_pct + uniqueness_pct) / 2 AS score, {GRADE_EXPR} AS grade, below_target
    FROM (SELECT source_file, count(*) AS records, 100 * ({_NON_NULL_CELL_COUNT}) / (8 * count(*)) AS completeness_pct,
                 100 * count(DISTINCT ({LINE_COLUMNS})) / count(*) AS uniqueness_pct,
                 concat_ws(',', {_LOW_COMPLETENESS_COLUMNS}) AS below_target
          FROM {_DISTINCT_RECORDS} GROUP BY 1)"""

STREAM_LATE_LINES = f"""
    FROM (SELECT record_id, source_file, {retail.INVOICE_TS} AS invoice_ts,
                 (ingested_at::DATE - invoice_ts::DATE)::INT AS delay_days,
                 CASE WHEN invoice_ts IS NULL THEN 'undated' WHEN invoice_ts > ingested_at THEN 'future'
                      WHEN delay_days > 1 THEN 'late' END AS status
          FROM {_DISTINCT_RECORDS})
    WHERE status IS NOT NULL"""

STREAM_PRICE_ALERTS = with_lines_cte(
    f"""FROM (SELECT record_id, invoice_no, stock_code, sent.unit_price, known.unit_price AS known_price,
                     CASE WHEN known_price IS NULL THEN 'unknown_code' WHEN known_price = 0 THEN NULL
                          WHEN sent.unit_price > 2 * known_price THEN 'high'
                          WHEN 2 * sent.unit_price < known_price THEN 'low' END AS reason
              FROM {_DISTINCT_RECORDS} sent LEFT JOIN ({retail.FIRST_LINE_PER_PRODUCT}) known USING (stock_code)
              WHERE stock_code IS NOT NULL AND sent.unit_price > 0)
        WHERE reason IS NOT NULL""",
    "unit_price",
    "known_price",
)
