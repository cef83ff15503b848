"""DuckDB SQL reference implementations of the exact analyses, used only to cross-check results in tests."""

from tallyhouse.retail import sql as retail
from tallyhouse.retail.sql import (
    GROSS_REVENUE,
    RETURNED_VALUE,
    YEAR_MONTH,
    customer_activity_sql,
    with_lines_cte,
    score_customers_sql,
    round_quotient_sql,
)

_PURCHASE_FILTER = "quantity > 0 AND invoice_ts IS NOT NULL AND customer_id <> 0"
_BASKET_CTES = """
    sold AS MATERIALIZED (
        SELECT DISTINCT invoice_no, stock_code FROM lines
        WHERE quantity > 0 AND invoice_no IS NOT NULL AND stock_code IS NOT NULL),
    basket_count AS (SELECT count(DISTINCT invoice_no) FROM sold)"""

RFM_SCORE_EDGES = with_lines_cte(
    f"""WITH binned AS MATERIALIZED ({retail.bin_rfm_measures_sql("(" + customer_activity_sql("lines") + ")")}),
        bins AS (SELECT *, unnest(range(1, len(edges)))::INT AS bin
                 FROM (SELECT DISTINCT measure, rule, edges FROM binned))
        SELECT measure, bin, rule, edges[bin] / 60000 AS lower_edge, edges[bin + 1] / 60000 AS upper_edge,
               if(measure = 'recency_days', 6 - bin, bin) AS score,
               (SELECT count(*) FROM binned WHERE binned.measure = bins.measure AND binned.bin = bins.bin) AS customers
        FROM bins"""
)

_BY_HOME_COUNTRY = f"""
    SELECT * REPLACE (country AS peers)
    FROM ({customer_activity_sql("lines")}) JOIN ({retail.FIRST_COUNTRY_PER_CUSTOMER}) USING (customer_id)
    WHERE customer_id <> 0 AND country IS NOT NULL"""
COUNTRY_RFM_SCORES = with_lines_cte(
    f"SELECT customer_id, country, r_score, f_score, m_score, rfm_total FROM ({score_customers_sql(_BY_HOME_COUNTRY)})"
)

_LINES_UP_TO_EACH_MONTH = f"lines JOIN (SELECT DISTINCT {YEAR_MONTH} AS as_of FROM lines) ON {YEAR_MONTH} <= as_of"
RFM_SEGMENT_MIGRATION = with_lines_cte(f"""SELECT *, count(*) AS customers
        FROM (SELECT peers AS year_month,
                     lag(segment, 1, 'none') OVER (PARTITION BY customer_id ORDER BY peers) AS previous_segment, segment
              FROM (SELECT *, {retail.SEGMENT_EXPR} AS segment FROM ({score_customers_sql(customer_activity_sql(_LINES_UP_TO_EACH_MONTH, "as_of"))})))
        GROUP BY ALL""")

COHORT_RETENTION = with_lines_cte(
    f"""WITH bought AS (
            SELECT *, date_trunc('month', min(invoice_ts) OVER (PARTITION BY customer_id)) AS started
            FROM lines WHERE {_PURCHASE_FILTER}),
        sizes AS (SELECT started, count(DISTINCT customer_id) AS cohort_size FROM bought GROUP BY 1)
        SELECT strftime(started, '%Y-%m') AS cohort, date_diff('month', started, invoice_ts)::INT AS months_since,
               count(DISTINCT customer_id) AS customers, cohort_size,
               100 * count(DISTINCT customer_id) / cohort_size AS retention_pct, sum(line_total) AS revenue
        FROM bought JOIN sizes USING (started) GROUP BY 1, 2, 4""",
    "revenue",
)

INVOICE_TOTALS = with_lines_cte(
    """SELECT invoice_no, min(invoice_ts) AS first_ts, coalesce(min(nullif(customer_id, 0)), 0) AS customer_id,
              count(*) AS line_count, count(DISTINCT stock_code) AS products,
              coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(line_total), 0) AS total,
              CASE count_if(is_return) WHEN 0 THEN 'sale' WHEN count(*) THEN 'return' ELSE 'mixed' END AS kind
       FROM lines WHERE invoice_no IS NOT NULL GROUP BY 1""",
    "total",
)

SALES_CUBE = with_lines_cte(
    " UNION ALL ".join(
        f"""SELECT '{grain}' AS grain, {month} AS year_month, {country} AS country, {retail.SALES_MEASURES}
            FROM lines WHERE invoice_ts IS NOT NULL AND lines.country IS NOT NULL GROUP BY 1, 2, 3"""
        for grain, month, country in [
            ("month_country", YEAR_MONTH, "country"),
            ("month", YEAR_MONTH, "'ALL'"),
            ("country", "'ALL'", "country"),
            ("total", "'ALL'", "'ALL'"),
        ]
    ),
    "revenue",
)

ROLLING_DAILY_METRICS = with_lines_cte(
    """WITH visits AS (SELECT invoice_ts::DATE AS day, customer_id, sum(line_total) AS spent FROM lines GROUP BY ALL),
       calendar AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS sale_date FROM visits)
       SELECT sale_date, coalesce(sum(spent) FILTER (day = sale_date), 0) AS revenue,
              coalesce(sum(spent) FILTER (day >= sale_date - 6), 0) AS revenue_7d,
              coalesce(sum(spent), 0) AS revenue_to_date,
              count(DISTINCT customer_id) FILTER (day >= sale_date - 27) AS customers_28d
       FROM calendar JOIN visits ON day <= sale_date GROUP BY 1""",
    "revenue",
    "revenue_7d",
    "revenue_to_date",
)

PRICE_EFFECT_BY_HOME_COUNTRY = with_lines_cte(
    f"""SELECT home.country AS home_country, {YEAR_MONTH} AS year_month, count(*) AS line_count,
               sum(line_total) AS revenue, sum(quantity * product.unit_price::DECIMAL(22, 3)) AS first_price_revenue,
               revenue - first_price_revenue AS price_effect
        FROM lines JOIN ({retail.FIRST_COUNTRY_PER_CUSTOMER}) home USING (customer_id)
                   JOIN ({retail.FIRST_LINE_PER_PRODUCT}) product USING (stock_code)
        WHERE {_PURCHASE_FILTER} AND home.country IS NOT NULL AND product.unit_price <> 0 GROUP BY 1, 2""",
    "revenue",
    "first_price_revenue",
    "price_effect",
)

# Scale values by 5,000 so that all edges of the five bins are exact integers.
LINE_VALUE_BINS = with_lines_cte(
    f"""WITH sold AS (
            SELECT line_total, (line_total * 5000)::HUGEINT AS value FROM lines
            WHERE NOT is_return AND line_total IS NOT NULL),
        population AS (SELECT list(value ORDER BY value) AS sorted FROM sold HAVING min(value) < max(value)),
        cuts AS (
            SELECT 'quantile' AS method, list_sort(list_distinct({retail.quantile_edges_sql("5")})) AS edges FROM population
            UNION ALL SELECT 'equal_width', {retail.EQUAL_WIDTH_EDGES} FROM population),
        bins AS (SELECT method, bin, edges[bin] AS low, edges[bin + 1] AS high
                 FROM (SELECT *, unnest(range(1, len(edges)))::INT AS bin FROM cuts))
        SELECT method, bin, low / 5000 AS lower_edge, high / 5000 AS upper_edge, count(value) AS line_count,
               coalesce(sum(line_total), 0) AS revenue
        FROM bins LEFT JOIN sold ON value > low - (bin = 1)::INT AND value <= high GROUP BY ALL""",
    "revenue",
)

TOP_PRODUCTS_BY_COUNTRY_MONTH = with_lines_cte(
    f"""SELECT country, year_month,
               row_number() OVER (PARTITION BY country, year_month ORDER BY revenue DESC, stock_code, description)::INT
               AS position,
               stock_code, description, revenue, units
        FROM (SELECT country, {YEAR_MONTH} AS year_month, stock_code, description,
                     coalesce(sum(line_total), 0) AS revenue, coalesce(sum(quantity), 0)::BIGINT AS units
              FROM lines GROUP BY ALL)
        WHERE COLUMNS(*) IS NOT NULL QUALIFY position <= 10""",
    "revenue",
)

PRODUCT_ABC_CLASSES = with_lines_cte(
    f"""SELECT stock_code, description, position, revenue, 100 * running / whole AS cumulative_pct,
               CASE WHEN 100 * (running - revenue) < 80 * whole THEN 'A'
                    WHEN 100 * (running - revenue) < 95 * whole THEN 'B' ELSE 'C' END AS abc_class
        FROM (SELECT *, row_number() OVER best AS position, sum(revenue) OVER best AS running,
                     sum(revenue) OVER () AS whole
              FROM ({retail.PRODUCTS}) WHERE revenue > 0
              WINDOW best AS (ORDER BY revenue DESC, stock_code, description))""",
    "revenue",
    "cumulative_pct",
)

_MEDIAN_PRICES = """
    SELECT stock_code, median(unit_price::DECIMAL(22, 4)) AS median_price,
           0 AS peers, 'price' AS measure, (median_price * 600000)::HUGEINT AS value
    FROM lines WHERE stock_code IS NOT NULL AND unit_price > 0 GROUP BY 1"""
PRODUCT_PRICE_TIERS = with_lines_cte(
    f"""SELECT stock_code, median_price, ['budget', 'low', 'middle', 'high', 'premium'][bin] AS price_tier
        FROM ({retail.assign_bins_sql(_MEDIAN_PRICES)})""",
    "median_price",
)

PRODUCT_FAMILIES = with_lines_cte(
    """WITH RECURSIVE namings AS (
           SELECT DISTINCT stock_code, description FROM lines
           WHERE unit_price > 0 AND stock_code IS NOT NULL AND description <> 'PRODUTO SEM DESCRICAO'),
       codes AS (SELECT stock_code, coalesce(sum(line_total), 0) AS revenue FROM lines
                 WHERE stock_code IS NOT NULL GROUP BY 1),
       reach(stock_code, kin) AS (
           SELECT stock_code, stock_code FROM codes
           UNION
           SELECT reach.stock_code, other.stock_code
           FROM reach JOIN namings own ON own.stock_code = kin JOIN namings other USING (description))
       SELECT stock_code, family, count(*) OVER kindred AS family_size, sum(revenue) OVER kindred AS family_revenue
       FROM codes JOIN (SELECT stock_code, min(kin) AS family FROM reach GROUP BY 1) USING (stock_code)
       WINDOW kindred AS (PARTITION BY family)""",
    "family_revenue",
)

BASKET_PAIRS = with_lines_cte(
    f"""WITH {_BASKET_CTES}, counted AS (SELECT *, count(*) OVER (PARTITION BY stock_code) AS own FROM sold)
        SELECT a.stock_code AS code_a, b.stock_code AS code_b, count(*) AS baskets,
               count(*) / a.own AS confidence_ab, count(*) / b.own AS confidence_ba,
               count(*) * (FROM basket_count) / (a.own * b.own) AS lift
        FROM counted a JOIN counted b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code
        GROUP BY a.stock_code, b.stock_code, a.own, b.own HAVING count(*) >= 10"""
)


def _extend_itemsets(itemsets_cte: str) -> str:
    """Return SQL for occurrences of frequent (k+1)-itemsets, self-joining k-itemsets on invoice and shared prefix."""
    return f"""
        SELECT unnest(invoices) AS invoice_no, list_append(prefix, middle) AS prefix, stock_code
        FROM (SELECT a.prefix, a.stock_code AS middle, b.stock_code, list(invoice_no) AS invoices
              FROM {itemsets_cte} a JOIN {itemsets_cte} b USING (invoice_no, prefix) WHERE a.stock_code < b.stock_code
              GROUP BY ALL HAVING count(*) >= greatest(10, (FROM basket_count) / 1000))"""


FREQUENT_ITEMSETS = with_lines_cte(
    f"""WITH {_BASKET_CTES}, singles AS (SELECT invoice_no, []::VARCHAR[] AS prefix, stock_code FROM sold),
        pairs AS MATERIALIZED ({_extend_itemsets("singles")}),
        triples AS MATERIALIZED ({_extend_itemsets("pairs")}),
        quadruples AS ({_extend_itemsets("triples")})
        SELECT array_to_string(list_append(prefix, stock_code), '|') AS stock_codes, len(prefix)::INT + 1 AS item_count,
               count(*) AS baskets, count(*) / (FROM basket_count) AS support
        FROM (FROM pairs UNION ALL FROM triples UNION ALL FROM quadruples) GROUP BY prefix, stock_code"""
)

PRODUCT_RETURN_RATES = with_lines_cte(
    f"""SELECT stock_code, coalesce(sum(quantity) FILTER (NOT is_return), 0)::BIGINT AS sold_units,
               {GROSS_REVENUE} AS gross_revenue,
               abs(coalesce(sum(quantity) FILTER (is_return), 0))::BIGINT AS returned_units,
               {RETURNED_VALUE} AS returned_value,
               {round_quotient_sql("100 * " + RETURNED_VALUE, GROSS_REVENUE)} AS return_rate_pct
        FROM lines WHERE stock_code IS NOT NULL GROUP BY 1""",
    "gross_revenue",
    "returned_value",
)

RETURNS_MATCHED_TO_SALES = with_lines_cte(
    """SELECT back.invoice_no, back.stock_code, back.customer_id, back.invoice_ts, back.quantity,
              sale.invoice_no AS sale_invoice_no, sale.invoice_ts AS sale_ts, sale.unit_price AS sale_price,
              date_diff('minute', sale.invoice_ts, back.invoice_ts) // 1440 AS days_to_return
       FROM (SELECT *, row_number() OVER () AS return_id FROM lines WHERE is_return) back
       LEFT JOIN (FROM lines WHERE quantity > 0 AND customer_id <> 0) sale
              ON sale.customer_id = back.customer_id AND sale.stock_code = back.stock_code
             AND sale.invoice_ts <= back.invoice_ts
       QUALIFY row_number() OVER (PARTITION BY return_id ORDER BY sale_ts DESC, sale_invoice_no, sale_price) = 1""",
    "sale_price",
)

# Under FIFO, a customer's closing balance consists of the most recently purchased units, so all older units were returned.
RETURNS_BY_SALE_MONTH = with_lines_cte(f"""WITH moves AS (
            FROM lines WHERE customer_id <> 0 AND stock_code IS NOT NULL AND invoice_ts IS NOT NULL AND quantity <> 0),
        holdings AS (
            SELECT customer_id, stock_code,
                   list_reduce(list_prepend(0, list(quantity::BIGINT ORDER BY invoice_ts, quantity DESC)),
                               lambda held, change: greatest(held + change, 0)) AS still_held
            FROM moves GROUP BY 1, 2),
        months AS (
            SELECT *, sum(sold) OVER (PARTITION BY customer_id, stock_code ORDER BY sale_month DESC) AS sold_since
            FROM (SELECT customer_id, stock_code, {YEAR_MONTH} AS sale_month, sum(quantity) AS sold
                  FROM moves WHERE quantity > 0 GROUP BY ALL))
        SELECT stock_code, sale_month, sum(sold)::BIGINT AS sold_units,
               sum(least(sold, greatest(sold_since - still_held, 0)))::BIGINT AS returned_units
        FROM months JOIN holdings USING (customer_id, stock_code) GROUP BY ALL""")
