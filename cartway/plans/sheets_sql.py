"""DuckDB SQL equivalents of the queries in :mod:`cartway.plans.sheets`.

The queries join each invoice line to all matching outlet rows, then deduplicate on ``row_id``.
"""

from cartway.plans.shared_sql import INVOICES_CTE

_BASE_CTE = f"""
WITH {INVOICES_CTE},
pairs AS (
    SELECT l.*, date_trunc('month', invoice_date)::DATE AS month_start,
           o.* EXCLUDE (row_id, customer_code), o.row_id AS outlet_id,
           invoice_date BETWEEN '2022-02-01' AND '2022-07-31' AS in_dates,
           coalesce(dc_code BETWEEN 'ACH' AND 'YSR', false) AS in_dcs
    FROM invoice_lines l JOIN outlets o USING (customer_code)
),
scoped AS (SELECT * FROM pairs WHERE in_dates AND in_dcs AND province IS NOT NULL)"""


def group_measures_sql(dims: str, source: str = "scoped") -> str:
    """Build a subquery that aggregates sales and invoice-level measures from ``source`` by ``dims``."""
    return f"""(
    SELECT {dims}, sum(sales)::DECIMAL(28, 4) AS sales_amount, sum(lines)::BIGINT AS line_count,
           count(invoice_number) AS invoice_count, sum(qty)::DECIMAL(28, 4) AS invoice_qty,
           avg(amount) AS mean_invoice_amount, median(amount::DOUBLE) AS median_invoice_amount,
           median(qty::DOUBLE) AS median_invoice_qty
    FROM (
        SELECT {dims}, invoice_number, sum(net_amount) AS sales, count(*) AS lines
        FROM (SELECT DISTINCT {dims}, row_id, invoice_number, net_amount FROM {source}) GROUP BY ALL
    ) LEFT JOIN invoices USING (invoice_number)
    GROUP BY ALL
)"""


_GRAND_TOTALS = group_measures_sql("in_dates")
_ORDER_BY_SALES = "sales_amount DESC NULLS LAST"
_ORDER_BY_QTY = "invoice_qty DESC NULLS LAST"
_UNFILTERED_DCS = group_measures_sql("dc_code", "pairs WHERE in_dcs")


def _top_dcs_sql(order_by: str) -> str:
    return (
        f"(SELECT dc_code FROM {_UNFILTERED_DCS} ORDER BY {order_by}, dc_code LIMIT 3)"
    )


def _dashboard_sql(selection_dims: str, source: str, sheets: dict[str, str]) -> str:
    scorecards = {
        "total": "sales_amount",
        "median_amount": "median_invoice_amount",
        "median_qty": "median_invoice_qty",
    }
    sheet_specs = [
        (sheet, selection_dims, measure) for sheet, measure in scorecards.items()
    ]
    sheet_specs += [
        (sheet, f"{selection_dims}, {dims}", "sales_amount")
        for sheet, dims in sheets.items()
    ]
    return " UNION ALL BY NAME ".join(
        f"SELECT '{sheet}' AS sheet, {dims}, {measure}::DOUBLE AS figure FROM {group_measures_sql(dims, source)}"
        for sheet, dims, measure in sheet_specs
    )


_OVERVIEW_SHEETS = {
    "month": "month_start",
    "category": "category",
    "month_category": "month_start, category",
}

SALES_OVERVIEW_DASHBOARD = f"""{_BASE_CTE},
selected AS (
    SELECT selection_name, s.* FROM scoped s JOIN mark_selections m
    ON s.category IS NOT DISTINCT FROM m.category
       AND year(invoice_date) = sale_year AND month(invoice_date) = sale_month
)
SELECT selection_name, sheet, month_start, category, figure
FROM ({_dashboard_sql("selection_name", "selected", _OVERVIEW_SHEETS)})
"""

_REGION_SHEETS = {
    "district": "district",
    "product": "product_code",
    "month_category": "month_start, category",
}

REGION_SALES_DASHBOARD = f"""{_BASE_CTE},
mapped AS (SELECT * FROM scoped WHERE province_local IS NOT NULL)
SELECT province, province_local, sheet, district, product_code, month_start, category, figure
FROM ({_dashboard_sql("province, province_local", "mapped", _REGION_SHEETS)})
"""

DC_PERFORMANCE_DASHBOARD = f"""{_BASE_CTE}
SELECT category, dc_code, sales_amount, invoice_qty,
       dc_code IN {_top_dcs_sql(_ORDER_BY_SALES)} AS top_by_sales, dc_code IN {_top_dcs_sql(_ORDER_BY_QTY)} AS top_by_qty
FROM {group_measures_sql("category, dc_code")}
"""

SALES_SCORECARDS = f"""{_BASE_CTE}
SELECT max(sales_amount) AS sales_amount, coalesce(max(invoice_count), 0) AS invoice_count,
       max(median_invoice_amount) AS median_invoice_amount,
       max(median_invoice_qty) AS median_invoice_qty
FROM {_GRAND_TOTALS}
"""

MONTHLY_SALES = f"""{_BASE_CTE},
points AS (SELECT *, month_start - DATE '1970-01-01' AS x FROM {group_measures_sql("month_start")}),
line AS (
    SELECT regr_slope(sales_amount, x) AS slope, regr_intercept(sales_amount, x) AS intercept
    FROM points HAVING count(sales_amount) > 1
)
SELECT month_start, sales_amount, slope, intercept, intercept + slope * x AS trend_amount
FROM points LEFT JOIN line ON true
"""

CATEGORY_SHARE = f"""{_BASE_CTE}
SELECT category, sales_amount,
       100 * sales_amount::DOUBLE / nullif(sum(sales_amount) OVER (), 0) AS sales_percent,
       (row_number() OVER (ORDER BY {_ORDER_BY_SALES}, category NULLS LAST))::INT AS sales_rank
FROM {group_measures_sql("category")}
"""

MONTHLY_CATEGORY_SALES = f"""{_BASE_CTE}
SELECT month_start, false AS is_total, category, sales_amount FROM {group_measures_sql("month_start, category")}
UNION ALL
SELECT month_start, true, NULL, sales_amount FROM {group_measures_sql("month_start")}
"""


def _grouping_levels_sql(source: str = "scoped", **levels: str) -> str:
    return " UNION ALL BY NAME ".join(
        f"SELECT '{level}' AS row_level, * FROM {group_measures_sql(dims, source)}"
        for level, dims in levels.items()
    )


_SALES_PERCENT_EXPR = f"""
100 * sales_amount::DOUBLE / (SELECT nullif(sales_amount, 0) FROM {_GRAND_TOTALS}) AS sales_percent"""

_CROSSTAB = _grouping_levels_sql(
    "periods",
    cell="category, month_no, quarter_no",
    category="category",
    period="month_no, quarter_no",
    total="in_dates",
)

CATEGORY_PERIOD_CROSSTAB = f"""{_BASE_CTE},
periods AS (
    SELECT *, month(invoice_date)::INT AS month_no, quarter(invoice_date)::INT AS quarter_no
    FROM scoped
)
SELECT row_level, category, month_no, quarter_no, sales_amount FROM ({_CROSSTAB})
"""

PRODUCT_TABLE = f"""{_BASE_CTE}
SELECT row_level, category, product_code, product_name, sales_amount, {_SALES_PERCENT_EXPR},
       invoice_qty, median_invoice_qty
FROM ({_grouping_levels_sql(product="category, product_code, product_name", category="category")})
"""

_REGION_LEVELS = _grouping_levels_sql(
    district="province, region_name, district",
    region="province, region_name",
    province="province",
    total="in_dates",
)

REGION_TABLE = f"""{_BASE_CTE}
SELECT row_level, province, region_name, district, sales_amount, {_SALES_PERCENT_EXPR}, median_invoice_qty
FROM ({_REGION_LEVELS})
"""

# Province map measures. Tiers are omitted because more than one tier assignment is valid.
PROVINCE_FIGURES = f"""{_BASE_CTE},
positions AS (
    SELECT province, province_local, avg(latitude) FILTER (isfinite(latitude)) AS mean_latitude,
           avg(longitude) FILTER (isfinite(longitude)) AS mean_longitude
    FROM outlets WHERE row_id IN (SELECT outlet_id FROM scoped) GROUP BY ALL
)
SELECT province, province_local, sales_amount, mean_latitude, mean_longitude
FROM {group_measures_sql("province, province_local")} JOIN positions USING (province, province_local)
"""

DC_SALES = f"""{_BASE_CTE},
places AS (
    SELECT member_name AS dc_code, min(entry_no) AS entry_no FROM member_lists
    WHERE list_name = 'dc_order' GROUP BY ALL
)
SELECT dc_code, salesman_code, sales_amount,
       (dense_rank() OVER (ORDER BY entry_no NULLS LAST, dc_code))::INT AS dc_position
FROM {group_measures_sql("dc_code, salesman_code")} LEFT JOIN places USING (dc_code)
"""

_DISTRICT_DIMS = "province, province_local, district"

DC_RANK_BY_DISTRICT = f"""{_BASE_CTE}
SELECT {_DISTRICT_DIMS}, dc_code, sales_amount, median_invoice_amount, invoice_qty, median_invoice_qty,
       (row_number() OVER (
           PARTITION BY {_DISTRICT_DIMS} ORDER BY sales_amount NULLS LAST, dc_code NULLS LAST
       ))::INT AS dc_rank
FROM {group_measures_sql(_DISTRICT_DIMS + ", dc_code", "pairs WHERE in_dates AND province IS NOT NULL")}
"""

TOP_DCS_BY_SALES = f"""{_BASE_CTE}
SELECT dc_code, sales_amount, (row_number() OVER (ORDER BY {_ORDER_BY_SALES}, dc_code))::INT AS dc_rank
FROM {group_measures_sql("dc_code")} WHERE dc_code IN {_top_dcs_sql(_ORDER_BY_SALES)}
"""

TOP_DCS_BY_QTY = f"""{_BASE_CTE}
SELECT dc_code, invoice_qty, (row_number() OVER (ORDER BY {_ORDER_BY_QTY}, dc_code))::INT AS dc_rank
FROM {group_measures_sql("dc_code")} WHERE dc_code IN {_top_dcs_sql(_ORDER_BY_QTY)}
"""

SALESMAN_SALES_TRENDS = f"""{_BASE_CTE},
points AS (
    SELECT salesman_code, month_start - DATE '1970-01-01' AS x, coalesce(sales_amount, 0) AS y
    FROM {group_measures_sql("salesman_code, month_start")}
)
SELECT salesman_code, count(*)::INT AS month_count, sum(y)::DECIMAL(28, 4) AS sales_amount,
       if(count(*) > 1, regr_slope(y, x), NULL) AS slope,
       if(count(*) > 1, regr_intercept(y, x), NULL) AS intercept
FROM points GROUP BY ALL
"""

_MEMBER_FILTER_CTE = f"""{_BASE_CTE},
listed AS (
    SELECT *,
           EXISTS (FROM member_lists WHERE list_name = 'category_filter'
                   AND member_name IS NOT DISTINCT FROM category) AS in_categories,
           EXISTS (FROM member_lists WHERE list_name = 'province_filter'
                   AND member_name IS NOT DISTINCT FROM province) AS in_provinces
    FROM pairs WHERE in_dates
)"""

MEMBER_FILTERED_SALES = f"""{_MEMBER_FILTER_CTE}
SELECT province, category, line_count, sales_amount
FROM {group_measures_sql("province, category", "listed WHERE in_categories AND in_provinces AND in_dcs")}
"""

FILTER_CHOICES = f"""{_MEMBER_FILTER_CTE}
SELECT 'category' AS filter_name, category AS choice, in_categories AS is_selected
FROM listed WHERE in_provinces AND in_dcs
UNION SELECT 'province', province, in_provinces FROM listed WHERE in_categories AND in_dcs
UNION SELECT 'dc_code', dc_code, in_dcs FROM listed WHERE in_categories AND in_provinces
"""
