"""DuckDB SQL equivalents of the queries in :mod:`cartway.plans.routes` that have a unique correct result."""

from cartway.plans.baskets_sql import PUBLISHED_RULES
from cartway.plans.shared_sql import CUSTOMER_PRODUCTS_CTE

_GEOCODED_OUTLETS_CTE = """
placed AS (
    SELECT * FROM route_outlets
    WHERE customer_code IS NOT NULL AND isfinite(latitude) AND isfinite(longitude)
    QUALIFY row_id = min(row_id) OVER (PARTITION BY customer_code)
)"""

_DAY_ROUTES_CTE = f"""
WITH RECURSIVE {_GEOCODED_OUTLETS_CTE},
stops AS (
    SELECT v.salesman_code, plan_date, customer_code, latitude, longitude, min(seq_no) AS seq_no
    FROM visit_plan v JOIN placed USING (customer_code)
    WHERE v.salesman_code IS NOT NULL AND plan_date IS NOT NULL GROUP BY ALL
),
gaps AS MATERIALIZED (
    SELECT salesman_code, plan_date, a.customer_code, b.customer_code AS next_code,
           (a.latitude - b.latitude) * (a.latitude - b.latitude)
           + (a.longitude - b.longitude) * (a.longitude - b.longitude) AS squared
    FROM stops a JOIN stops b USING (salesman_code, plan_date)
),
walk AS (
    SELECT salesman_code, plan_date, min(customer_code) AS customer_code, 0 AS sequence_id,
           0::DOUBLE AS leg_distance, [min(customer_code)] AS visited
    FROM stops GROUP BY salesman_code, plan_date
    UNION ALL
    SELECT salesman_code, plan_date, next_code, sequence_id + 1, sqrt(squared),
           list_append(visited, next_code)
    FROM walk JOIN gaps USING (salesman_code, plan_date, customer_code)
    WHERE NOT list_contains(visited, next_code)
    QUALIFY row_number() OVER (PARTITION BY salesman_code, plan_date ORDER BY squared, next_code) = 1
)"""

DAY_ROUTE_SEQUENCE = f"{_DAY_ROUTES_CTE} SELECT * EXCLUDE (visited) FROM walk"

STOP_DISTANCES = f"""{_DAY_ROUTES_CTE}
SELECT salesman_code, customer_code AS from_customer, next_code AS to_customer,
       count(*) AS shared_days, sqrt(any_value(squared)) AS distance
FROM gaps WHERE customer_code < next_code GROUP BY ALL
"""

DAY_ROUTE_SAVINGS = f"""{_DAY_ROUTES_CTE},
as_planned AS (
    SELECT *, lead(customer_code) OVER (
        PARTITION BY salesman_code, plan_date ORDER BY seq_no NULLS LAST, customer_code
    ) AS next_code
    FROM stops
),
planned AS (
    SELECT salesman_code, plan_date, count(*)::INT AS stop_count,
           coalesce(sum(sqrt(squared)), 0) AS planned_length
    FROM as_planned LEFT JOIN gaps USING (salesman_code, plan_date, customer_code, next_code)
    GROUP BY ALL
),
greedy AS (SELECT salesman_code, plan_date, sum(leg_distance) AS greedy_length FROM walk GROUP BY ALL)
SELECT *, greedy_length / nullif(planned_length, 0) AS length_ratio
FROM planned JOIN greedy USING (salesman_code, plan_date)
"""

FIRST_PURCHASES = """
SELECT customer_code, product_code, row_id, invoice_number, invoice_date, base_qty, net_amount
FROM invoice_lines QUALIFY row_id = min(row_id) OVER (PARTITION BY customer_code, product_code)
"""

TERRITORY_STOPS = f"""
WITH {_GEOCODED_OUTLETS_CTE}, {CUSTOMER_PRODUCTS_CTE},
customers AS (
    SELECT customer_code, salesman_code, latitude, longitude,
           coalesce(string_agg(product_code, ', ' ORDER BY product_code), '') AS product_codes,
           count(product_code)::INT AS product_count
    FROM (SELECT DISTINCT customer_code FROM route_outlets WHERE customer_code IS NOT NULL)
    LEFT JOIN placed USING (customer_code) LEFT JOIN owned USING (customer_code)
    GROUP BY ALL
),
counted AS (
    SELECT *, count(*) FILTER (product_count > 0) OVER (PARTITION BY salesman_code) AS peers
    FROM customers
)
SELECT * EXCLUDE (peers),
       CASE WHEN latitude IS NULL THEN 'no_coordinates' WHEN product_count = 0 THEN 'no_purchases'
            WHEN salesman_code IS NULL THEN 'no_salesman' WHEN peers = 1 THEN 'alone'
            ELSE 'routed' END AS stop_status,
       if(stop_status = 'routed', peers, NULL) AS territory_size
FROM counted
"""

NIGHTLY_BATCH = f"""
SELECT 'rules' AS output_name,
       coalesce(sum(len(string_split(consequents, ','))), 0)::BIGINT AS row_count,
       count(*) AS group_count
FROM ({PUBLISHED_RULES})
UNION ALL
SELECT 'recommendations', products * least(10, products - 1), if(products > 1, products, 0)
FROM (
    SELECT count(DISTINCT product_code) AS products FROM invoice_lines
    WHERE invoice_number IS NOT NULL
)
UNION ALL
SELECT 'routes', coalesce(sum(10 * territory_size), 0)::BIGINT,
       coalesce(sum(ceil(territory_size / 45)), 0)::BIGINT
FROM (SELECT DISTINCT salesman_code, territory_size FROM ({TERRITORY_STOPS}))
"""
