"""DuckDB SQL equivalents of the queries in :mod:`cartway.plans.recommendations`, using plain self-joins."""

from cartway.plans.shared_sql import (
    ALL_LINES,
    CATALOG_CTE,
    CUSTOMER_PRODUCTS_CTE,
    REGIONAL_LINES,
)


def _similarity_cte(lines_sql: str = ALL_LINES) -> str:
    """Build CTEs for co-occurrence ``edges``, non-zero similarity ``scores`` and per-product top-ten ``lists``."""
    return f"""
WITH quantities AS (
    SELECT part, invoice_number, product_code, coalesce(sum(base_qty), 0) AS qty FROM {lines_sql}
    WHERE invoice_number IS NOT NULL AND product_code IS NOT NULL GROUP BY ALL
),
edges AS (
    SELECT part, x.product_code AS a, y.product_code AS b,
           sum(x.qty * y.qty)::DOUBLE AS weight, count(*) AS invoice_count
    FROM quantities x JOIN quantities y USING (part, invoice_number)
    WHERE x.product_code <> y.product_code GROUP BY ALL
),
companions AS (
    SELECT *, sqrt(sum(weight * weight) OVER (PARTITION BY part, a)) AS norm
    FROM edges WHERE weight <> 0
),
scores AS (
    SELECT part, x.a AS input_code, y.a AS product_code, count(*) AS shared_companions,
           sum(x.weight * y.weight) / any_value(x.norm * y.norm) AS cosine
    FROM companions x JOIN companions y USING (part, b) GROUP BY ALL
),
products AS (SELECT DISTINCT part, product_code FROM quantities),
lists AS (
    SELECT part, input_code, product_code, coalesce(cosine, 0) AS score,
           (row_number() OVER (
               PARTITION BY part, input_code ORDER BY round(score, 9) DESC, product_code
           ))::INT AS rec_rank
    FROM products inputs(part, input_code) JOIN products USING (part)
    LEFT JOIN scores USING (part, input_code, product_code)
    WHERE input_code <> product_code
    QUALIFY rec_rank <= 10
)"""


SIMILAR_PRODUCTS = (
    f"{_similarity_cte()} SELECT input_code, rec_rank, product_code, score FROM lists"
)

INVOICE_ITEM_QUANTITIES = f"""{_similarity_cte()}
SELECT invoice_number, product_code, qty::DECIMAL(28, 4) AS qty FROM quantities
"""

PRODUCT_CO_OCCURRENCE = f"""{_similarity_cte()}
SELECT a AS product_a, b AS product_b, weight, invoice_count FROM edges
"""

PRODUCT_SIMILARITY = f"""{_similarity_cte()}
SELECT input_code AS product_a, product_code AS product_b, shared_companions, cosine AS score
FROM scores WHERE input_code < product_code
"""

PRODUCT_RECOMMENDATIONS = f"""{_similarity_cte()}, {CATALOG_CTE}
SELECT input_code, rec_rank, lists.product_code, score,
       product_name AS input_name, category AS input_category, subcategory AS input_subcategory
FROM lists JOIN catalog ON catalog.product_code = input_code
"""

REGIONAL_RECOMMENDATIONS = f"""{_similarity_cte(REGIONAL_LINES)}
SELECT part AS region_name, input_code, rec_rank, product_code, score FROM lists
"""

RECOMMENDATION_TABLE = f"""{_similarity_cte()},
visible AS (
    SELECT DISTINCT product_code, category, product_name FROM invoice_lines
    WHERE invoice_date BETWEEN '2022-02-01' AND '2022-07-31'
      AND customer_code IN (SELECT customer_code FROM outlets WHERE province IS NOT NULL)
)
SELECT input_code, category, product_code, product_name, score,
       (dense_rank() OVER (
           PARTITION BY input_code, category ORDER BY round(score, 9), product_code
       ))::INT AS list_position
FROM lists JOIN visible USING (product_code)
"""

CUSTOMER_RECOMMENDATIONS = f"""{_similarity_cte()}, {CUSTOMER_PRODUCTS_CTE},
candidates AS (
    SELECT customer_code, product_code, sum(score) AS total_score
    FROM owned inputs(customer_code, input_code) JOIN lists USING (input_code)
    ANTI JOIN owned USING (customer_code, product_code)
    GROUP BY ALL
)
SELECT customer_code,
       (row_number() OVER (
           PARTITION BY customer_code ORDER BY round(total_score, 9) DESC, product_code
       ))::INT AS rec_rank,
       product_code, total_score
FROM candidates WHERE round(total_score, 9) > 0
QUALIFY rec_rank <= 10
"""

_LATEST_MONTH = "(SELECT date_trunc('month', max(invoice_date)) FROM invoice_lines)"
_TRAINING_LINES = f"(SELECT * FROM {ALL_LINES} WHERE invoice_date < {_LATEST_MONTH})"

RECOMMENDATION_BACKTEST = f"""{_similarity_cte(_TRAINING_LINES)},
held_out AS (
    SELECT DISTINCT invoice_number, product_code FROM invoice_lines
    WHERE invoice_date >= {_LATEST_MONTH}
),
trials AS (
    SELECT invoice_number, input_code, min(rec_rank) AS first_hit
    FROM held_out inputs(invoice_number, input_code) JOIN held_out USING (invoice_number)
    LEFT JOIN lists USING (input_code, product_code)
    WHERE input_code <> product_code GROUP BY ALL
)
SELECT top_k::INT AS top_k, count(input_code) AS trial_count,
       count(*) FILTER (first_hit <= top_k) AS hit_count,
       hit_count / nullif(trial_count, 0) AS hit_rate
FROM range(1, 11) lengths(top_k) LEFT JOIN trials ON true
GROUP BY top_k
"""
