"""DuckDB reference queries for the end-to-end jobs, used only by tests to cross-check results."""

from tallyhouse.incremental import sql as incremental
from tallyhouse.passengers import sql as passengers
from tallyhouse.retail import sql as retail
from tallyhouse.retail.sql import with_lines_cte

_MISSING_PRODUCT_FILTER = "(stock_code IS NULL OR description IS NULL)"

# Mart name -> (query, amount column, predicate matching the lines it excludes).
_MARTS = {
    "daily_metrics": (retail.DAYS, "revenue", "invoice_ts IS NULL"),
    "monthly_metrics": (retail.MONTHS, "revenue", "invoice_ts IS NULL"),
    "country_metrics": (retail.COUNTRIES, "revenue", "country IS NULL"),
    "product_performance": (retail.PRODUCTS, "revenue", _MISSING_PRODUCT_FILTER),
    "customer_rfm": (retail.customer_activity_sql("lines"), "monetary", "false"),
    "product_returns": (
        retail.RETURNS,
        "returned_value",
        f"is_return AND {_MISSING_PRODUCT_FILTER}",
    ),
}

_MART_TOTALS = " UNION ALL ".join(
    f"""SELECT '{name}' AS mart, count(*) AS row_count, coalesce(sum({amount_col}), 0)::DOUBLE AS amount,
               (SELECT coalesce(sum(line_total), 0) FROM lines WHERE {unassigned_filter})::DOUBLE AS unassigned
        FROM ({query})"""
    for name, (query, amount_col, unassigned_filter) in _MARTS.items()
)
_EXPORTED_TOTALS = f"""
    SELECT mart AS table_name, row_count, amount FROM ({_MART_TOTALS})
    UNION ALL SELECT 'dim_customer', count(DISTINCT customer_id), NULL FROM lines
    UNION ALL SELECT 'dim_product', count(DISTINCT stock_code), NULL FROM lines"""
_PUBLISHED_TOTALS = f"""
    {_EXPORTED_TOTALS} UNION ALL SELECT 'silver_clean', count(*), coalesce(sum(line_total), 0)::DOUBLE FROM lines"""

# Report name -> (sort order, label expression, amount column). The label and amount summarize each row.
_HEADLINES = {
    "sales_overview": ("revenue", "NULL", "revenue"),
    "top_products": ("position", "stock_code", "revenue"),
    "top_countries": ("position", "country", "revenue"),
    "monthly_sales": ("year_month", "year_month", "revenue"),
    "top_customers": ("position", "customer_id", "monetary"),
    "rfm_segments": ("revenue DESC, segment", "segment", "revenue"),
    "return_rate": ("gross_revenue", "NULL", "return_rate_pct"),
    "top_returned_products": ("position", "stock_code", "returned_value"),
    "weekday_sales": ("weekday_number", "weekday", "revenue"),
    "monthly_growth": ("year_month", "year_month", "growth_pct"),
}

RETAIL_FULL_REFRESH = with_lines_cte(
    f"""SELECT table_name AS dataset, row_count, amount FROM ({_PUBLISHED_TOTALS})
        UNION ALL SELECT 'bronze_ingest', count(*), NULL FROM ({retail.ACCEPTED_RECORDS})""",
    source=f"({retail.ACCEPTED_RECORDS})",
)

RETAIL_REFRESH_RESTART = with_lines_cte(
    f"""SELECT 'bronze' AS stage, 1 AS attempts, count(*) AS row_count FROM invoice_lines
        UNION ALL SELECT 'silver', 1, count(*) FROM lines
        UNION ALL SELECT 'gold', 2, sum(row_count)::BIGINT FROM ({_MART_TOTALS})
        UNION ALL SELECT 'load', 1, sum(row_count)::BIGINT FROM ({_PUBLISHED_TOTALS})"""
)

GOLD_MARTS_BUILD = with_lines_cte(_MART_TOTALS)
GOLD_CSV_EXPORT = with_lines_cte(
    f"SELECT mart, row_count, amount FROM ({_MART_TOTALS})"
)
DATABASE_EXPORT = with_lines_cte(_EXPORTED_TOTALS)
WAREHOUSE_LOAD = with_lines_cte(
    f"SELECT table_name, row_count AS expected_rows, row_count AS loaded_rows, true AS ok FROM ({_PUBLISHED_TOTALS})"
)

SQL_REPORT_PACK = with_lines_cte(
    " UNION ALL ".join(
        f"""SELECT '{name}' AS report, row_number() OVER (ORDER BY {order_by})::INT AS position,
                   {label_expr}::VARCHAR AS label, {amount_col} AS amount
            FROM ({retail.REPORTS[name]})"""
        for name, (order_by, label_expr, amount_col) in _HEADLINES.items()
    )
)

PARQUET_LAYERS_REFRESH = f"""
    SELECT *, date_diff('day', last_purchase::DATE, (max(last_purchase) OVER ())::DATE) AS recency_days
    FROM (SELECT coalesce(customer_id, 0) AS customer_id, max({retail.INVOICE_TS}) AS last_purchase,
                 count(DISTINCT invoice_no) AS frequency, sum(quantity * unit_price::DECIMAL(22, 3))::DOUBLE AS monetary
          FROM (SELECT DISTINCT * FROM invoice_lines) WHERE unit_price >= 0 GROUP BY 1)"""

PASSENGER_FULL_REFRESH = passengers.class_sex_report_sql(passengers.PARSED_PASSENGERS)

_TABLE_SIZES = " UNION ALL ".join(
    f"SELECT 'table' AS section, '{name}' AS item, count(*) AS row_count, NULL::DOUBLE AS rate_pct FROM ({query})"
    for name, query in passengers.DECLARED_TABLES.items()
)
PASSENGER_DATABASE_LOAD = f"""
    WITH passenger_manifest AS MATERIALIZED {passengers.PARSED_PASSENGERS}
    {_TABLE_SIZES} UNION ALL SELECT dimension, group_value, passengers, rate_pct FROM ({passengers.SURVIVAL_RATES})"""

# Report name -> (query, label expression, measure columns).
_LINE_ANSWERS = {
    "sales_overview": (
        retail.REPORTS["sales_overview"],
        "'ALL'",
        "customers, orders, revenue, avg_line_value",
    ),
    "return_rate": (
        retail.REPORTS["return_rate"],
        "'ALL'",
        "gross_revenue, returned_value, return_rate_pct",
    ),
    "weekday_sales": (retail.REPORTS["weekday_sales"], "weekday", "orders, revenue"),
    "load": (
        "SELECT count(*) AS row_count, coalesce(sum(line_total), 0) AS line_total FROM lines",
        "'ALL'",
        "row_count, line_total",
    ),
}
DATABASE_LINE_REPORTS = with_lines_cte(
    " UNION ALL ".join(
        f"""SELECT '{name}' AS report, {label_expr} AS label, unnest({measures.split(", ")}) AS measure,
                   unnest([{measures}])::DOUBLE AS value
            FROM ({query})"""
        for name, (query, label_expr, measures) in _LINE_ANSWERS.items()
    )
)


def _nightly_totals_sql(snapshot_labels: list[str], delivery_filter: str) -> str:
    """Build SQL for the totals of the five incremental tables after loading deliveries matching `delivery_filter`."""
    return f"""(
        WITH invoice_deliveries AS (FROM main.invoice_deliveries WHERE {delivery_filter})
        SELECT unnest({snapshot_labels}) AS moment, line_count, customers, products, periods, revenue::DOUBLE AS revenue,
               orders::BIGINT AS orders, rfm_total::BIGINT AS rfm_total, latest_price::DOUBLE AS latest_price
        FROM ({with_lines_cte("SELECT count(*) AS line_count FROM lines", source=incremental.ALL_LINES)}),
             (SELECT count(*) AS customers, coalesce(sum(rfm_total), 0) AS rfm_total
              FROM ({incremental.CUSTOMER_RFM_INCREMENTAL})),
             (SELECT count(*) AS products, coalesce(sum(latest_price::DECIMAL(22, 3)), 0) AS latest_price
              FROM ({incremental.DIM_PRODUCT_UPSERT})),
             (SELECT count(*) AS periods FROM ({incremental.CUSTOMER_COUNTRY_HISTORY})),
             (SELECT coalesce(sum(revenue), 0) AS revenue, coalesce(sum(orders), 0) AS orders
              FROM ({with_lines_cte(retail.MONTHS, source=incremental.ALL_LINES)})))"""


_BEFORE_LAST_INGEST_DATE = (
    "ingested_at < (SELECT max(ingested_at)::DATE FROM main.invoice_deliveries)"
)
DELIVERY_LOAD = " UNION ALL ".join(
    [
        _nightly_totals_sql(["start"], "false"),
        _nightly_totals_sql(["caught_up", "stopped"], _BEFORE_LAST_INGEST_DATE),
        _nightly_totals_sql(["resumed", "replayed"], "true"),
    ]
)
