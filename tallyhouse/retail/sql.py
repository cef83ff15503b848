"""DuckDB SQL reference implementations of the retail queries, used only to cross-check results in tests."""

LINE_COLUMNS = "invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country"

INVOICE_TS = r"""
    CASE WHEN regexp_full_match(invoice_date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d\d')
         THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M') END"""

YEAR_MONTH = "strftime(invoice_ts, '%Y-%m')"
SALES_MEASURES = """
    count(DISTINCT invoice_no) AS orders, coalesce(sum(line_total), 0) AS revenue,
    count(DISTINCT customer_id) AS customers"""
GROSS_REVENUE = "coalesce(sum(line_total) FILTER (NOT is_return), 0)"
RETURNED_VALUE = "abs(coalesce(sum(line_total) FILTER (is_return), 0))"
SEGMENT_EXPR = """
    CASE WHEN rfm_total >= 10 THEN 'VIP' WHEN rfm_total >= 7 THEN 'Alto Valor'
         WHEN rfm_total >= 5 THEN 'Medio' ELSE 'Baixo Valor' END"""


def cast_to_doubles(query: str, *columns: str) -> str:
    """Wrap a query to cast the given decimal columns to DOUBLE."""
    return f"SELECT * REPLACE ({', '.join(f'{name}::DOUBLE AS {name}' for name in columns)}) FROM ({query})"


def round_quotient_sql(
    numerator: str, denominator: str = "1", *, half_even: bool = False
) -> str:
    """Round a quotient to two decimal places using integer arithmetic, since DuckDB divides decimals as doubles."""
    cents = f"abs((({numerator}) * 100000)::HUGEINT)"
    divisor = f"nullif(abs((({denominator}) * 1000)::HUGEINT), 0)"
    magnitude = f"(2 * {cents} + {divisor}) // (2 * {divisor})"
    if half_even:
        magnitude += (
            f" - ((2 * {cents} + {divisor}) % (4 * {divisor}) = 2 * {divisor})::INT"
        )
    return f"(sign({numerator})::INT * sign({denominator})::INT * ({magnitude}))::DOUBLE / 100"


def strip_whitespace_sql(text: str) -> str:
    """Build SQL that trims Unicode whitespace and converts empty strings to null."""
    whitespace = r"[\s\x0b\x{85}\p{Z}]+"
    return f"nullif(regexp_replace({text}, '^{whitespace}|{whitespace}$', '', 'g'), '')"


CLEAN_DESCRIPTION = (
    "upper("
    + strip_whitespace_sql("coalesce(description, 'PRODUTO SEM DESCRICAO')")
    + ")"
)


def parse_csv_sql(files_table: str, decode_expr: str) -> str:
    """Build SQL that decodes each CSV file with `decode_expr` and parses it into numbered records with `fields`."""
    return rf"""
        SELECT *, list_transform(
            regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"|[^,]*)', 1),
            lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')) AS fields
        FROM (SELECT file_id, file_name, unnest(lines) AS raw_line, unnest(range(1, len(lines) + 1)) AS line_no
              FROM (SELECT file_id, file_name, regexp_split_to_array({decode_expr}, '\r?\n') AS lines FROM {files_table}))
        WHERE line_no > 1 AND raw_line <> ''"""


def parse_integer_sql(text: str, sql_type: str) -> str:
    """Build SQL that parses an integer, allowing a zero fraction such as "12.0". Invalid values become null."""
    return rf"TRY_CAST(regexp_extract({text}, '^([+-]?\d+)(\.0+)?$', 1) AS {sql_type})"


_DECODE_LATIN_1 = """
    array_to_string(list_transform(regexp_extract_all(hex(content), '..'), lambda b: chr(('0x' || b)::INT)), '')"""

VALIDATED_RECORDS = rf"""
    SELECT *, CASE WHEN len(fields) > 8 THEN 'extra_fields'
                   WHEN fields[4] IS NOT NULL AND quantity IS NULL THEN 'quantity'
                   WHEN fields[6] IS NOT NULL AND unit_price IS NULL THEN 'unit_price'
                   WHEN fields[7] IS NOT NULL AND customer_id IS NULL THEN 'customer_id' END AS reason
    FROM (SELECT *, fields[1] AS invoice_no, fields[2] AS stock_code, fields[3] AS description,
                 {parse_integer_sql("fields[4]", "INT")} AS quantity, fields[5] AS invoice_date,
                 TRY_CAST(regexp_extract(fields[6], '^[+-]?\d+(\.\d\d?\d?0*)?$') AS DECIMAL(18, 3)) AS unit_price,
                 {parse_integer_sql("fields[7]", "BIGINT")} AS customer_id, fields[8] AS country
          FROM ({parse_csv_sql("invoice_files", _DECODE_LATIN_1)}))"""

ACCEPTED_RECORDS = f"SELECT {LINE_COLUMNS}, file_name AS source_file FROM ({VALIDATED_RECORDS}) WHERE reason IS NULL"


def parse_dates_sql(raw_lines: str) -> str:
    """Build SQL that selects the raw lines with invoice_date parsed into invoice_ts."""
    return f"""
        SELECT invoice_no, stock_code, description, quantity, {INVOICE_TS} AS invoice_ts,
               unit_price, customer_id, country
        FROM {raw_lines}"""


def clean_lines_sql(raw_lines: str) -> str:
    """Build SQL that applies all cleaning rules to the raw lines."""
    return f"""
        SELECT * REPLACE ({CLEAN_DESCRIPTION} AS description, coalesce(customer_id, 0) AS customer_id,
                          {strip_whitespace_sql("country")} AS country),
               coalesce(quantity < 0, false) AS is_return, quantity * unit_price::DECIMAL(22, 3) AS line_total
        FROM (SELECT DISTINCT * FROM ({parse_dates_sql(raw_lines)}))
        WHERE unit_price >= 0"""


def with_lines_cte(
    query: str, *double_columns: str, source: str = "invoice_lines"
) -> str:
    """Prepend a `lines` CTE of the cleaned source to a query, and cast `double_columns` to DOUBLE."""
    final_query = (
        cast_to_doubles(query, *double_columns)
        if double_columns
        else f"SELECT * FROM ({query})"
    )
    return f"WITH lines AS MATERIALIZED ({clean_lines_sql(source)}) {final_query}"


def _period_metrics_sql(period_expr: str, alias: str) -> str:
    return f"""
        SELECT *, {round_quotient_sql("revenue", "orders", half_even=True)} AS avg_order_value
        FROM (SELECT {period_expr} AS {alias}, {SALES_MEASURES} FROM lines WHERE invoice_ts IS NOT NULL GROUP BY 1)"""


def customer_activity_sql(lines: str, group_expr: str = "0") -> str:
    """Build SQL that computes each customer's RFM measures within the groups defined by `group_expr`."""
    return f"""
        SELECT *, date_diff('minute', last_purchase, max(last_purchase) OVER (PARTITION BY peers)) // 1440
                  AS recency_days
        FROM (SELECT {group_expr} AS peers, customer_id, max(invoice_ts) AS last_purchase,
                     count(DISTINCT invoice_no) AS frequency, coalesce(sum(line_total), 0) AS monetary
              FROM {lines} GROUP BY 1, 2)"""


EQUAL_WIDTH_EDGES = "list_transform(range(6), lambda step: sorted[1] + (sorted[-1] - sorted[1]) * step // 5)"


def quantile_edges_sql(num_bins: str) -> str:
    """Build SQL that computes the edges of `num_bins` quantile bins over the list column `sorted`."""
    rank = f"step * (len(sorted) - 1) // {num_bins} + 1"
    remainder = f"(step * (len(sorted) - 1) % {num_bins})"
    return f"""list_transform(range({num_bins} + 1), lambda step:
        (sorted[{rank}] * ({num_bins} - {remainder}) + coalesce(sorted[{rank} + 1], 0) * {remainder}) // {num_bins})"""


def bin_rfm_measures_sql(customers: str) -> str:
    """Build SQL that unpivots each customer's RFM measures and assigns them to bins."""
    return assign_bins_sql(
        f"""SELECT peers, customer_id, unnest(['recency_days', 'frequency', 'monetary']) AS measure,
                   60 * unnest([recency_days * 1000, frequency * 1000, (monetary * 1000)::HUGEINT]) AS value
            FROM {customers}"""
    )


def assign_bins_sql(measures_query: str) -> str:
    """Build SQL that adds bin, rule and edges to (peers, measure, value) rows. Multiples of 60 give integer edges."""
    return f"""
        WITH measures AS ({measures_query}),
        samples AS (
            SELECT peers, measure, list(value ORDER BY value) AS sorted
            FROM measures WHERE value IS NOT NULL GROUP BY ALL),
        counted AS (SELECT *, len(list_distinct({quantile_edges_sql("5")})) - 1 AS n FROM samples),
        tried AS (SELECT *, {quantile_edges_sql("n")} AS reduced FROM counted WHERE n > 0),
        rules AS (
            SELECT *, CASE WHEN len(list_distinct(reduced)) <= n THEN 'equal_width'
                           WHEN n = 5 THEN 'quantile' ELSE 'reduced' END AS rule
            FROM tried),
        cuts AS (
            SELECT peers, measure, rule, if(rule <> 'equal_width', reduced, {EQUAL_WIDTH_EDGES}) AS edges
            FROM rules)
        SELECT *, if(value IS NULL, NULL, 1 + len(list_filter(edges[2:-2], lambda edge: edge < value)))::INT AS bin
        FROM measures LEFT JOIN cuts USING (peers, measure)"""


def score_customers_sql(activity_query: str) -> str:
    """Build SQL that adds RFM scores to a customer activity query, scoring within each peer group."""
    return f"""
        WITH customers AS MATERIALIZED ({activity_query})
        SELECT *, coalesce(r_score, 0) + coalesce(f_score, 0) + coalesce(m_score, 0) AS rfm_total
        FROM customers JOIN (
            SELECT peers, customer_id, 6 - max(bin) FILTER (measure = 'recency_days') AS r_score,
                   max(bin) FILTER (measure = 'frequency') AS f_score, max(bin) FILTER (measure = 'monetary') AS m_score
            FROM ({bin_rfm_measures_sql("customers")}) GROUP BY ALL) USING (peers, customer_id)"""


DAYS = _period_metrics_sql("invoice_ts::DATE", "sale_date")
MONTHS = _period_metrics_sql(YEAR_MONTH, "year_month")
COUNTRIES = (
    f"SELECT country, {SALES_MEASURES} FROM lines WHERE country IS NOT NULL GROUP BY 1"
)
PRODUCTS = """
    SELECT stock_code, description, coalesce(sum(quantity), 0)::BIGINT AS units,
           coalesce(sum(line_total), 0) AS revenue, count(DISTINCT invoice_no) AS orders
    FROM lines WHERE stock_code IS NOT NULL AND description IS NOT NULL GROUP BY ALL"""
RETURNS = """
    SELECT stock_code, description, sum(quantity)::BIGINT AS returned_units, sum(line_total) AS returned_value,
           count(DISTINCT invoice_no) AS return_orders
    FROM lines WHERE is_return AND stock_code IS NOT NULL AND description IS NOT NULL GROUP BY ALL"""
CUSTOMERS = f"SELECT * EXCLUDE (peers) FROM ({score_customers_sql(customer_activity_sql('lines'))})"
FIRST_COUNTRY_PER_CUSTOMER = """
    SELECT customer_id, country FROM lines
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY invoice_ts, invoice_no, country) = 1"""
FIRST_LINE_PER_PRODUCT = """
    SELECT stock_code, description, unit_price FROM lines WHERE stock_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY invoice_ts, invoice_no, description, unit_price) = 1"""


def _top_ten_sql(mart_query: str, order_by: str, columns: str) -> str:
    ranked = f"SELECT *, row_number() OVER (ORDER BY {order_by})::INT AS position FROM ({mart_query})"
    return f"SELECT position, {columns} FROM ({ranked}) WHERE position <= 10"


_REVENUE = f"{round_quotient_sql('revenue')} AS revenue"

REPORTS = {
    "sales_overview": f"""
        SELECT count(DISTINCT customer_id) AS customers, count(DISTINCT invoice_no) AS orders,
               {round_quotient_sql("sum(line_total)")} AS revenue,
               {round_quotient_sql("sum(line_total)", "count(line_total)")} AS avg_line_value
        FROM lines WHERE NOT is_return""",
    "top_products": _top_ten_sql(
        PRODUCTS,
        "revenue DESC, stock_code, description",
        f"stock_code, description, {_REVENUE}, units",
    ),
    "top_countries": _top_ten_sql(
        COUNTRIES, "revenue DESC, country", f"country, {_REVENUE}, orders, customers"
    ),
    "monthly_sales": f"SELECT year_month, {_REVENUE}, orders, customers FROM ({MONTHS})",
    "top_customers": _top_ten_sql(
        customer_activity_sql("lines"),
        "monetary DESC, customer_id",
        f"customer_id, {round_quotient_sql('monetary')} AS monetary, frequency, recency_days",
    ),
    "rfm_segments": f"""
        SELECT {SEGMENT_EXPR} AS segment, count(*) AS customers, {round_quotient_sql("sum(monetary)")} AS revenue,
               {round_quotient_sql("sum(monetary)", "count(*)")} AS avg_customer_value
        FROM ({CUSTOMERS}) GROUP BY 1""",
    "return_rate": f"""
        SELECT {round_quotient_sql(GROSS_REVENUE)} AS gross_revenue, {round_quotient_sql(RETURNED_VALUE)} AS returned_value,
               {round_quotient_sql("100 * " + RETURNED_VALUE, GROSS_REVENUE)} AS return_rate_pct
        FROM lines""",
    "top_returned_products": _top_ten_sql(
        RETURNS,
        "returned_value, stock_code, description",
        f"""stock_code, description, {round_quotient_sql("-returned_value")} AS returned_value,
            -returned_units AS returned_units""",
    ),
    "weekday_sales": f"""
        SELECT dayofweek(invoice_ts)::INT AS weekday_number,
               ['Domingo', 'Segunda', 'Terca', 'Quarta', 'Quinta', 'Sexta', 'Sabado'][dayofweek(invoice_ts) + 1]
               AS weekday,
               count(DISTINCT invoice_no) AS orders, {round_quotient_sql("sum(line_total)")} AS revenue
        FROM lines WHERE NOT is_return AND invoice_ts IS NOT NULL GROUP BY 1, 2""",
    "monthly_growth": f"""
        SELECT year_month, {_REVENUE}, {round_quotient_sql("100 * (revenue - previous)", "previous")} AS growth_pct
        FROM (SELECT *, lag(revenue) OVER (ORDER BY year_month) AS previous FROM ({MONTHS}))""",
}

BRONZE_INGEST = cast_to_doubles(ACCEPTED_RECORDS, "unit_price")
CSV_REJECT_REPORT = f"SELECT file_id, line_no, reason, raw_line FROM ({VALIDATED_RECORDS}) WHERE reason IS NOT NULL"
SILVER_CLEAN = with_lines_cte("FROM lines", "unit_price", "line_total")
STRICT_DATE_CHECK = f"""
    SELECT invoice_date, count(*) AS row_count FROM invoice_lines
    WHERE invoice_date IS NOT NULL AND {INVOICE_TS} IS NULL GROUP BY 1"""
SILVER_CSV_ROUNDTRIP = f"""
    SELECT * REPLACE (nullif(invoice_no, '') AS invoice_no, nullif(stock_code, '') AS stock_code)
    FROM ({SILVER_CLEAN})"""
DAILY_METRICS = with_lines_cte(DAYS, "revenue")
MONTHLY_METRICS = with_lines_cte(MONTHS, "revenue")
COUNTRY_METRICS = with_lines_cte(COUNTRIES, "revenue")
PRODUCT_PERFORMANCE = with_lines_cte(PRODUCTS, "revenue")
PRODUCT_RETURNS = with_lines_cte(RETURNS, "returned_value")
CUSTOMER_ACTIVITY = with_lines_cte(
    f"SELECT * EXCLUDE (peers) FROM ({customer_activity_sql('lines')})", "monetary"
)
CUSTOMER_RFM = with_lines_cte(CUSTOMERS, "monetary")
DIM_CUSTOMER = with_lines_cte(FIRST_COUNTRY_PER_CUSTOMER)
DIM_PRODUCT = with_lines_cte(FIRST_LINE_PER_PRODUCT, "unit_price")
SALES_OVERVIEW = with_lines_cte(REPORTS["sales_overview"])
TOP_PRODUCTS = with_lines_cte(REPORTS["top_products"])
TOP_COUNTRIES = with_lines_cte(REPORTS["top_countries"])
MONTHLY_SALES = with_lines_cte(REPORTS["monthly_sales"])
TOP_CUSTOMERS = with_lines_cte(REPORTS["top_customers"])
RFM_SEGMENTS = with_lines_cte(REPORTS["rfm_segments"])
RETURN_RATE = with_lines_cte(REPORTS["return_rate"])
TOP_RETURNED_PRODUCTS = with_lines_cte(REPORTS["top_returned_products"])
WEEKDAY_SALES = with_lines_cte(REPORTS["weekday_sales"])
MONTHLY_GROWTH = with_lines_cte(REPORTS["monthly_growth"])
