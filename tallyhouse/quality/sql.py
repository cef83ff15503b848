"""DuckDB reference queries for the data quality reports, used only by tests to cross-check results."""

from tallyhouse.passengers.sql import PASSENGER_CLEAN, statistics_sql
from tallyhouse.retail.sql import parse_dates_sql, with_lines_cte

GRADE_EXPR = """
    CASE WHEN score >= 95 THEN 'EXCELENTE' WHEN score >= 90 THEN 'MUITO BOM' WHEN score >= 80 THEN 'BOM'
         WHEN score >= 70 THEN 'REGULAR' WHEN score < 70 THEN 'NECESSITA MELHORIAS' END"""

_LINES_WITH_METADATA = "(SELECT *, 'run' AS ingested_at, 'run' AS source_file, 'run' AS processed_at FROM lines)"
_LINES_WITH_TIMESTAMPS = parse_dates_sql("invoice_lines")


def _unpivot_sql(relation: str) -> str:
    return f"""(SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM {relation})
                UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*))))"""


QUALITY_REPORT = with_lines_cte(
    f"""SELECT *, {GRADE_EXPR} AS grade FROM (
            SELECT row_count, 13 AS column_count, row_count - distinct_rows AS duplicates,
                   100 * filled / nullif(row_count * 13, 0) AS completeness_pct,
                   100 * distinct_rows / nullif(row_count, 0) AS uniqueness_pct,
                   (completeness_pct + uniqueness_pct) / 2 AS score
            FROM (SELECT (SELECT count(*) FROM lines) AS row_count,
                         (SELECT count(*) FROM (SELECT DISTINCT * FROM lines)) AS distinct_rows,
                         (SELECT count(cell) FROM {_unpivot_sql(_LINES_WITH_METADATA)}) AS filled))"""
)

COLUMN_COMPLETENESS = with_lines_cte(f"""SELECT *, filled_pct >= 95 AS meets_target,
               row_number() OVER (PARTITION BY layer ORDER BY null_count DESC, column_name)::INT AS position
        FROM (SELECT layer, column_name, count(*) - count(cell) AS null_count,
                     100 * count(cell) / count(*) AS filled_pct
              FROM (SELECT 'bronze' AS layer, * FROM {_unpivot_sql("(SELECT DISTINCT * FROM invoice_lines)")}
                    UNION ALL SELECT 'silver', * FROM {_unpivot_sql(_LINES_WITH_METADATA)})
              GROUP BY ALL)""")

MISSING_VALUES = with_lines_cte(
    f"""SELECT column_name, count(*) - count(cell) AS null_count, 100 * null_count / count(*) AS null_pct
        FROM {_unpivot_sql("lines")} GROUP BY 1 HAVING null_count > 0"""
)

LINE_STATISTICS = with_lines_cte(
    " UNION ALL ".join(
        f"SELECT '{name}' AS column_name, count({name}) AS value_count, {statistics_sql(name, 'lines')} FROM lines"
        for name in ("quantity", "unit_price", "line_total")
    )
)

NUMERIC_SUMMARY = (
    f"SELECT column_name, min_value, max_value, mean FROM ({LINE_STATISTICS})"
)

SCHEMA_REPORT = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, column_name,
               CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                    WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS data_type,
               count(cell) FILTER (column_type <> 'DOUBLE' OR cell NOT LIKE '%nan') AS value_count
        FROM (DESCRIBE {table}) LEFT JOIN {_unpivot_sql(table)} USING (column_name) GROUP BY ALL"""
    for table in ("invoice_lines", "invoice_deliveries", "passenger_manifest")
)

CLEANING_FUNNEL = with_lines_cte(
    f"""SELECT dataset, stage, row_count,
               coalesce(lag(row_count) OVER (PARTITION BY dataset ORDER BY step) - row_count, 0) AS removed
        FROM (SELECT 'retail' AS dataset, 1 AS step, 'raw' AS stage, count(*) AS row_count FROM invoice_lines
              UNION ALL SELECT 'retail', 2, 'deduplicated', count(*) FROM (SELECT DISTINCT * FROM ({_LINES_WITH_TIMESTAMPS}))
              UNION ALL SELECT 'retail', 3, 'clean', count(*) FROM lines
              UNION ALL SELECT 'passengers', 1, 'raw', count(*) FROM passenger_manifest
              UNION ALL SELECT 'passengers', 2, 'clean', count(*) FROM ({PASSENGER_CLEAN}))"""
)

DUPLICATE_LINES = f"""
    SELECT * REPLACE (unit_price::DOUBLE AS unit_price),
           ((copies - 1) * quantity * unit_price::DECIMAL(22, 3))::DOUBLE AS excess_value
    FROM (SELECT *, count(*) AS copies FROM ({_LINES_WITH_TIMESTAMPS}) GROUP BY ALL) WHERE copies > 1"""

KEY_CONFLICTS = with_lines_cte("""WITH claims AS (
           SELECT 'product_description' AS kind, stock_code AS key_value, description AS value
           FROM lines WHERE description <> 'PRODUTO SEM DESCRICAO'
           UNION ALL SELECT 'customer_country', customer_id::VARCHAR, country FROM lines WHERE customer_id <> 0
           UNION ALL SELECT 'invoice_customer', invoice_no, customer_id::VARCHAR FROM lines WHERE customer_id <> 0)
       SELECT kind, key_value, count(*) AS value_count, sum(n)::BIGINT AS line_count,
              first(value ORDER BY n DESC, value) AS commonest
       FROM (SELECT *, count(*) AS n FROM claims WHERE key_value IS NOT NULL AND value IS NOT NULL GROUP BY ALL)
       GROUP BY ALL HAVING count(*) > 1""")

DESCRIPTION_BACKFILL = with_lines_cte(
    """WITH best AS (
           SELECT stock_code, first(description ORDER BY n DESC, description) AS name, max(n) AS support
           FROM (SELECT stock_code, description, count(*) AS n FROM lines
                 WHERE description <> 'PRODUTO SEM DESCRICAO' GROUP BY ALL)
           GROUP BY 1)
       SELECT invoice_no, stock_code, invoice_ts, quantity, coalesce(name, 'PRODUTO SEM DESCRICAO') AS description,
              coalesce(support, 0) AS support
       FROM lines LEFT JOIN best USING (stock_code)
       WHERE lines.description IS NULL OR lines.description = 'PRODUTO SEM DESCRICAO'"""
)

PRICE_OUTLIERS = with_lines_cte(
    """SELECT invoice_no, stock_code, invoice_ts, quantity, unit_price,
              median(unit_price::DECIMAL(22, 4)) OVER (PARTITION BY stock_code) AS median_price
       FROM lines WHERE stock_code IS NOT NULL AND unit_price > 0
       QUALIFY unit_price > 5 * median_price OR 5 * unit_price::DECIMAL(22, 4) < median_price""",
    "unit_price",
    "median_price",
)
