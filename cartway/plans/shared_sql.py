"""Common table expressions (CTEs) shared by the DuckDB queries."""

CATALOG_CTE = """
catalog AS (
    SELECT product_code, product_name, category, subcategory, row_id AS last_row_id,
           coalesce(sum(net_amount) OVER product, 0) AS net,
           coalesce(sum(unit_price::DECIMAL(24, 4) * base_qty - disc_amount) OVER product, 0) AS revenue
    FROM invoice_lines
    WHERE product_code IS NOT NULL
    WINDOW product AS (PARTITION BY product_code)
    QUALIFY row_id = max(row_id) OVER product
)"""

INVOICES_CTE = """
invoices AS (
    SELECT invoice_number, sum(net_amount) AS amount, sum(base_qty) AS qty
    FROM invoice_lines WHERE invoice_number IS NOT NULL GROUP BY ALL
)"""

CUSTOMER_PRODUCTS_CTE = """
owned AS (
    SELECT DISTINCT customer_code, product_code FROM invoice_lines
    WHERE customer_code IS NOT NULL AND product_code IS NOT NULL
)"""

ALL_LINES = "(SELECT *, '' AS part FROM invoice_lines)"

REGIONAL_LINES = """(
    SELECT * FROM invoice_lines
    JOIN (SELECT DISTINCT customer_code, region_name AS part FROM outlets) USING (customer_code)
    WHERE part IS NOT NULL
)"""
