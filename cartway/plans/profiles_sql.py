"""DuckDB SQL equivalents of the queries in :mod:`cartway.plans.profiles`."""

from cartway.sources.schemas import TABLES

_NUMERIC_COLUMNS = {
    "invoice_lines": "row_id product_code base_qty net_amount disc_amount unit_price",
    "outlets": "row_id latitude longitude province_id district_id",
}

INPUT_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(x) AS value_count,
           avg(x) AS mean_value, stddev_samp(x) AS std_dev, min(x) AS min_value,
           quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
           quantile_cont(x, 0.75) AS p75, max(x) AS max_value
    FROM (SELECT {column}::DOUBLE AS x FROM {table}) WHERE isfinite(x)"""
    for table, columns in _NUMERIC_COLUMNS.items()
    for column in columns.split()
)

COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{field.name}' AS column_name, {column_index} AS column_no,
           '{field.dataType.simpleString()}' AS data_type, count(*) AS row_count,
           count(*) - count({field.name}) AS null_count, count(DISTINCT {field.name}) AS distinct_count
    FROM {table}"""
    for table in ("invoice_lines", "outlets", "route_outlets", "visit_plan")
    for column_index, field in enumerate(TABLES[table])
)

_PREVIEW_TEMPLATE = """
SELECT (row_number() OVER (ORDER BY row_id))::INT AS preview_no, * FROM {} QUALIFY preview_no <= 10
"""

PREVIEW_LINES = _PREVIEW_TEMPLATE.format("invoice_lines")

PREVIEW_OUTLETS = _PREVIEW_TEMPLATE.format("outlets")

OUTLET_VALUE_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, {column} AS member_name, count(*) AS row_count,
           (row_number() OVER (ORDER BY count(*) {direction}, {column}))::INT AS sort_position
    FROM outlets WHERE {column} IS NOT NULL GROUP BY {column}"""
    for column, direction in (("customer_type", "ASC"), ("district_local", "DESC"))
)

CATEGORY_MEMBERS = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, {column} AS member_name, min(row_id) AS first_row_id,
           (row_number() OVER (ORDER BY min(row_id)))::INT AS sort_position
    FROM invoice_lines GROUP BY {column}""" for column in ("category", "subcategory"))

SALES_BY_MONTH_NAME = """
SELECT monthname(invoice_date) AS month_name,
       coalesce(sum(net_amount), 0)::DECIMAL(28, 4) AS sales_amount, count(*) AS line_count
FROM invoice_lines WHERE invoice_date IS NOT NULL GROUP BY ALL
"""

SALES_BY_CATEGORY = """
SELECT *, 100 * sales_amount::DOUBLE / nullif(sum(sales_amount) OVER (), 0) AS sales_percent,
       (row_number() OVER (ORDER BY sales_amount DESC NULLS LAST, category NULLS LAST))::INT AS sales_rank
FROM (SELECT category, sum(net_amount)::DECIMAL(28, 4) AS sales_amount FROM invoice_lines GROUP BY ALL)
"""

INPUT_KEY_AUDIT = """
SELECT 'line_missing_key' AS check_name, count(*) AS failing_count FROM invoice_lines
WHERE invoice_number IS NULL OR customer_code IS NULL OR product_code IS NULL
UNION ALL
SELECT 'line_repeated', (SELECT count(*) FROM invoice_lines) - count(*)
FROM (SELECT DISTINCT * EXCLUDE (row_id) FROM invoice_lines)
UNION ALL
SELECT 'line_unknown_customer', count(customer_code)
FROM invoice_lines ANTI JOIN outlets USING (customer_code)
UNION ALL
SELECT 'invoice_conflict', count(invoice_number) FROM (
    SELECT invoice_number FROM invoice_lines GROUP BY invoice_number
    HAVING count(DISTINCT customer_code) > 1 OR count(DISTINCT invoice_date) > 1
)
UNION ALL
SELECT 'product_conflict', count(product_code) FROM (
    SELECT product_code FROM invoice_lines GROUP BY product_code
    HAVING count(DISTINCT (product_name, category, subcategory)) > 1
)
UNION ALL
SELECT 'customer_repeated', count(customer_code)
FROM (SELECT customer_code FROM outlets GROUP BY customer_code HAVING count(*) > 1)
UNION ALL
SELECT 'outlet_unplaced', count(*) FROM outlets
WHERE (isfinite(latitude) AND isfinite(longitude)) IS NOT TRUE
UNION ALL
SELECT 'visit_unmatched', count(*)
FROM visit_plan ANTI JOIN outlets USING (customer_code, salesman_code)
"""

UNIQUE_OUTLETS = """
WITH listed AS (
    SELECT customer_code, row_id, dc_code, salesman_code, latitude, longitude,
           count(*) OVER customer AS listing_count,
           count(DISTINCT salesman_code) OVER customer AS salesman_count
    FROM outlets WHERE customer_code IS NOT NULL
    WINDOW customer AS (PARTITION BY customer_code)
    QUALIFY row_id = min(row_id) OVER customer
),
routed AS (SELECT * FROM route_outlets QUALIFY row_id = min(row_id) OVER (PARTITION BY customer_code))
SELECT l.*,
       CASE WHEN r.row_id IS NULL THEN 'missing'
            WHEN l.salesman_code IS DISTINCT FROM r.salesman_code THEN 'other_salesman'
            WHEN l.latitude IS DISTINCT FROM r.latitude
              OR l.longitude IS DISTINCT FROM r.longitude THEN 'other_position'
            ELSE 'same' END AS route_status
FROM listed l LEFT JOIN routed r USING (customer_code)
"""
