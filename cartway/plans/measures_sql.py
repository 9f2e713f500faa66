"""DuckDB SQL equivalents of the exact (non-approximate) queries in :mod:`cartway.plans.measures`."""

from cartway.plans.shared_sql import CATALOG_CTE, INVOICES_CTE
from cartway.plans.sheets_sql import group_measures_sql

INVOICE_TOTALS = """
SELECT invoice_number, sum(net_amount)::DECIMAL(28, 4) AS invoice_amount,
       sum(base_qty)::DECIMAL(28, 4) AS invoice_qty, min(invoice_date) AS first_date,
       count(*) AS line_count, count(DISTINCT product_code) AS product_count
FROM invoice_lines WHERE invoice_number IS NOT NULL GROUP BY ALL
"""

_PIVOT_COLUMNS = ", ".join(
    f"coalesce(sum(base_qty) FILTER (category = '{category}'), 0)::DECIMAL(28, 4) AS qty_{category.lower()}"
    for category in ("Energy", "Vitamin", "Tonic", "Juice", "Tea", "Coffee")
)

INVOICE_CATEGORY_MATRIX = f"""
SELECT invoice_number, {_PIVOT_COLUMNS},
       (coalesce(sum(base_qty), 0) - qty_energy - qty_vitamin - qty_tonic - qty_juice - qty_tea
        - qty_coffee)::DECIMAL(28, 4) AS qty_other
FROM invoice_lines WHERE invoice_number IS NOT NULL GROUP BY invoice_number
"""

CUSTOMER_TYPE_INVOICE_STATS = f"""
WITH {INVOICES_CTE},
typed AS (SELECT l.*, customer_type FROM invoice_lines l LEFT JOIN outlets USING (customer_code))
SELECT customer_type, category, sales_amount, invoice_count, mean_invoice_amount,
       median_invoice_amount, median_invoice_qty
FROM {group_measures_sql("customer_type, category", "typed")}
"""

LINE_MEASURES = """
SELECT product_code, count(DISTINCT invoice_number) AS invoice_count,
       sum(base_qty)::DECIMAL(28, 4) AS total_qty, median(base_qty::DOUBLE) AS median_line_qty,
       median(net_amount::DOUBLE) AS median_line_amount
FROM invoice_lines GROUP BY ALL
"""

PRODUCT_CATALOG = f"""
WITH {CATALOG_CTE},
variants AS (
    SELECT product_code, count(DISTINCT (product_name, category, subcategory)) AS label_count
    FROM invoice_lines GROUP BY ALL
)
SELECT * EXCLUDE (net, revenue) FROM catalog JOIN variants USING (product_code)
"""

PRODUCT_REVENUE = f"""
WITH {CATALOG_CTE}
SELECT product_code, round(net, 2)::DECIMAL(28, 2) AS net_total,
       round(revenue, 2)::DECIMAL(28, 2) AS revenue_total,
       (revenue_total - net_total)::DECIMAL(28, 2) AS revenue_gap,
       revenue_total::VARCHAR AS revenue_text
FROM catalog
"""

DATE_DRILL = " UNION ALL ".join(
    f"""
    SELECT '{grain}' AS grain, date_trunc('{grain}', invoice_date)::DATE AS period_start,
           sum(net_amount)::DECIMAL(28, 4) AS sales_amount, sum(base_qty)::DECIMAL(28, 4) AS total_qty,
           count(DISTINCT invoice_number) AS invoice_count
    FROM invoice_lines GROUP BY period_start"""
    for grain in ("day", "month", "quarter", "year")
)


def _drilldown_sql(*hierarchy: str) -> str:
    levels_sql = " UNION ALL BY NAME ".join(
        f"""
        SELECT {depth} AS drill_depth, {dims}, sum(net_amount)::DECIMAL(28, 4) AS sales_amount,
               count(DISTINCT listed) AS customer_count,
               count(DISTINCT listed) FILTER (line_id IS NOT NULL) AS buyer_count
        FROM (SELECT DISTINCT {dims}, listed, line_id, net_amount FROM related) GROUP BY {dims}"""
        for depth in range(1, len(hierarchy) + 1)
        for dims in [", ".join(hierarchy[:depth])]
    )
    return f"""
WITH related AS (
    SELECT o.*, o.customer_code AS listed, l.row_id AS line_id, net_amount
    FROM outlets o FULL JOIN invoice_lines l ON o.customer_code = l.customer_code
)
SELECT drill_depth, {", ".join(hierarchy)}, sales_amount, customer_count, buyer_count FROM ({levels_sql})
"""


GEOGRAPHY_DRILL = _drilldown_sql(
    "region_name", "province", "province_local", "district"
)

ORGANISATION_DRILL = _drilldown_sql("dc_code", "salesman_code")

_ASSIGNMENTS_CTE = (
    "assignments AS (SELECT DISTINCT customer_code, salesman_code FROM outlets)"
)

CUSTOMER_VISITS = f"""
WITH {_ASSIGNMENTS_CTE}
SELECT customer_code, salesman_code, count(row_id) AS visit_rows,
       coalesce(sum(in_plan), 0)::BIGINT AS planned_calls,
       coalesce(sum(visit_call), 0)::BIGINT AS made_calls,
       coalesce(sum(effective_call), 0)::BIGINT AS effective_calls,
       coalesce(sum(visit_minutes), 0)::BIGINT AS total_minutes, max(plan_date) AS last_plan_date
FROM assignments LEFT JOIN visit_plan USING (customer_code, salesman_code)
GROUP BY ALL
"""

SALESMAN_VISITS_AND_SALES = f"""
WITH {_ASSIGNMENTS_CTE},
sold AS (
    SELECT salesman_code, date_trunc('month', invoice_date)::DATE AS month_start, sum(net_amount) AS net
    FROM invoice_lines JOIN assignments USING (customer_code)
    WHERE salesman_code IS NOT NULL AND invoice_date IS NOT NULL GROUP BY ALL
),
called AS (
    SELECT salesman_code, date_trunc('month', plan_date)::DATE AS month_start,
           sum(visit_call) AS made, sum(effective_call) AS effective
    FROM visit_plan JOIN assignments USING (customer_code, salesman_code)
    WHERE plan_date IS NOT NULL GROUP BY ALL
)
SELECT salesman_code, month_start, coalesce(net, 0)::DECIMAL(28, 4) AS sales_amount,
       coalesce(made, 0)::BIGINT AS made_calls, coalesce(effective, 0)::BIGINT AS effective_calls,
       effective_calls / nullif(made_calls, 0) AS strike_rate,
       sales_amount::DOUBLE / nullif(made_calls, 0) AS sales_per_call
FROM sold FULL JOIN called USING (salesman_code, month_start)
"""
