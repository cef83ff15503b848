"""Reference DuckDB SQL that fully recomputes the expected output of each incremental job. Used only by tests."""

from tallyhouse.retail import sql as retail
from tallyhouse.retail.sql import LINE_COLUMNS, YEAR_MONTH, with_lines_cte

ALL_LINES = f"(SELECT {LINE_COLUMNS} FROM invoice_lines UNION ALL SELECT {LINE_COLUMNS} FROM invoice_deliveries)"

SILVER_INCREMENTAL_MERGE = f"""
    WITH arrivals AS (
        SELECT {LINE_COLUMNS}, '' AS batch_month FROM invoice_lines
        UNION ALL SELECT {LINE_COLUMNS}, strftime(ingested_at, '%Y-%m') FROM invoice_deliveries),
    kept AS (
        SELECT min(batch_month) AS since, quantity * unit_price::DECIMAL(22, 3) AS line_total
        FROM arrivals WHERE unit_price >= 0
        GROUP BY invoice_no, stock_code, description, quantity, {retail.INVOICE_TS}, unit_price, customer_id, country),
    batches AS (
        SELECT batch_month, count(*) AS delivered, count(*) FILTER (unit_price IS NULL OR unit_price < 0) AS bad_price,
               (SELECT count(*) FROM kept WHERE since = batch_month) AS inserted
        FROM arrivals WHERE batch_month <> '' GROUP BY 1)
    SELECT batch_month, delivered, bad_price, delivered - bad_price - inserted AS repeats, inserted,
           (SELECT count(*) FROM kept WHERE since <= batch_month) AS total_rows,
           (SELECT coalesce(sum(line_total), 0) FROM kept WHERE since <= batch_month)::DOUBLE AS total_revenue
    FROM batches"""

_MONTHS_WITH_LINE_COUNT = f"""
    FROM ({retail.MONTHS})
    JOIN (SELECT {YEAR_MONTH} AS year_month, count(*) AS line_count FROM lines GROUP BY 1) USING (year_month)"""

MONTHLY_METRICS_RESTATEMENT = f"""
    SELECT updated.* EXCLUDE (line_count), original.revenue AS previous_revenue,
           CASE WHEN original.line_count IS NULL THEN 'new'
                WHEN updated.line_count > original.line_count THEN 'restated' ELSE 'unchanged' END AS status
    FROM ({with_lines_cte(_MONTHS_WITH_LINE_COUNT, "revenue", source=ALL_LINES)}) updated
    LEFT JOIN ({with_lines_cte(_MONTHS_WITH_LINE_COUNT, "revenue")}) original USING (year_month)"""

CUSTOMER_RFM_INCREMENTAL = f"""
    SELECT updated.*, original.rfm_total AS previous_total
    FROM ({with_lines_cte(retail.CUSTOMERS, "monetary", source=ALL_LINES)}) updated
    LEFT JOIN ({retail.CUSTOMER_RFM}) original USING (customer_id)"""

DIM_PRODUCT_UPSERT = with_lines_cte(
    f"""WITH delivered AS (
            SELECT stock_code, first({retail.CLEAN_DESCRIPTION} ORDER BY ingested_at, record_id) AS description,
                   first(unit_price ORDER BY ingested_at, record_id) AS first_price,
                   last(unit_price ORDER BY ingested_at, record_id) AS latest_price
            FROM invoice_deliveries WHERE stock_code IS NOT NULL AND unit_price >= 0 GROUP BY 1)
        SELECT stock_code, if(known.stock_code IS NULL, delivered.description, known.description) AS description,
               coalesce(known.unit_price, first_price) AS unit_price, latest_price,
               CASE WHEN known.stock_code IS NULL THEN 'inserted' WHEN latest_price IS NULL THEN 'kept'
                    ELSE 'updated' END AS action
        FROM ({retail.FIRST_LINE_PER_PRODUCT}) known FULL JOIN delivered USING (stock_code)""",
    "unit_price",
    "latest_price",
)

CUSTOMER_COUNTRY_HISTORY = with_lines_cte(
    """SELECT customer_id, invoice_ts AS valid_from,
              lead(invoice_ts) OVER (PARTITION BY customer_id ORDER BY invoice_ts) AS valid_to,
              country, valid_to IS NULL AS is_current
       FROM (FROM (SELECT customer_id, invoice_ts, min(country) AS country FROM lines
                   WHERE customer_id <> 0 AND invoice_ts IS NOT NULL AND country IS NOT NULL GROUP BY ALL)
             QUALIFY country IS DISTINCT FROM lag(country) OVER (PARTITION BY customer_id ORDER BY invoice_ts))""",
    source=ALL_LINES,
)

LOADS_AND_LINES_PER_MONTH = f"""
    SELECT coalesce({YEAR_MONTH}, 'undated') AS year_month, count(DISTINCT night) AS loads, count(*) AS line_count,
           coalesce(sum(line_total), 0)::DOUBLE AS revenue
    FROM (SELECT {retail.INVOICE_TS} AS invoice_ts, min(night) AS night,
                 quantity * unit_price::DECIMAL(22, 3) AS line_total
          FROM (SELECT {LINE_COLUMNS}, '' AS night FROM invoice_lines
                UNION ALL SELECT {LINE_COLUMNS}, ingested_at::DATE::VARCHAR FROM invoice_deliveries)
          WHERE unit_price >= 0
          GROUP BY invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id, country)
    GROUP BY 1"""
