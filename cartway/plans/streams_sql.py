"""DuckDB SQL for the results of :mod:`cartway.plans.streams` after all input is processed."""

from cartway.plans.baskets_sql import PUBLISHED_RULES
from cartway.plans.loads_sql import PARSED_INVOICES
from cartway.plans.recommendations_sql import SIMILAR_PRODUCTS
from cartway.plans.shared_sql import CATALOG_CTE

STREAM_BASKET_RULES = PUBLISHED_RULES

STREAM_RECOMMENDATIONS = SIMILAR_PRODUCTS

STREAM_INVOICE_EXPORTS = f"""
SELECT file_name, count(*) FILTER (problem IS NULL) AS accepted_count,
       count(*) FILTER (problem = 'quoting') AS bad_quoting,
       count(*) FILTER (problem = 'count') AS bad_field_count,
       count(*) FILTER (problem = 'value') AS bad_value,
       coalesce(sum(net_amount) FILTER (problem IS NULL), 0)::DECIMAL(28, 4) AS net_total
FROM {PARSED_INVOICES} GROUP BY ALL
"""

STREAM_DC_MONTHLY_SALES = """
SELECT dc_code, date_trunc('month', invoice_date)::DATE AS month_start, category,
       count(*) AS line_count, sum(net_amount)::DECIMAL(28, 4) AS sales_amount
FROM invoice_lines
LEFT JOIN (SELECT DISTINCT customer_code, dc_code FROM outlets) USING (customer_code)
GROUP BY ALL
"""

STREAM_PRODUCT_CATALOG = f"""
WITH {CATALOG_CTE} SELECT * EXCLUDE (net, revenue), net::DECIMAL(28, 4) AS net_total FROM catalog
"""

STREAM_INVOICE_BASKETS = """
WITH products AS (
    SELECT invoice_number, if(sum(base_qty) >= 1, product_code, NULL) AS item,
           count(*) AS lines, sum(net_amount) AS net
    FROM invoice_lines WHERE invoice_number IS NOT NULL GROUP BY invoice_number, product_code
)
SELECT invoice_number, sum(lines)::BIGINT AS line_count, sum(net)::DECIMAL(28, 4) AS invoice_amount,
       coalesce(string_agg(item, ', ' ORDER BY item), '') AS item_codes, count(item) >= 10 AS is_large
FROM products GROUP BY ALL
"""

STREAM_VISIT_SALES = """
WITH days AS (
    SELECT customer_code, plan_date, count(*) AS visit_rows,
           coalesce(sum(effective_call), 0)::BIGINT AS effective_calls
    FROM visit_plan WHERE customer_code IS NOT NULL AND plan_date IS NOT NULL GROUP BY ALL
)
SELECT days.*, count(row_id) AS line_count,
       coalesce(sum(net_amount), 0)::DECIMAL(28, 4) AS sales_amount
FROM days LEFT JOIN invoice_lines l
ON l.customer_code = days.customer_code AND invoice_date = plan_date
GROUP BY ALL
"""
