"""DuckDB reference queries for :mod:`cartway.plans.baskets`, using level-wise itemset search."""

from cartway.plans.shared_sql import (
    ALL_LINES,
    CATALOG_CTE,
    CUSTOMER_PRODUCTS_CTE,
    REGIONAL_LINES,
)


def _baskets_cte(
    lines: str = ALL_LINES, item: str = "product_code", min_baskets: int = 1
) -> str:
    return f"""
held AS (
    SELECT DISTINCT part, invoice_number, {item} AS item FROM {lines}
    WHERE invoice_number IS NOT NULL AND {item} IS NOT NULL
),
totals AS (
    SELECT part, count(DISTINCT invoice_number) AS n FROM held GROUP BY part HAVING n >= {min_baskets}
)"""


_LARGE_BASKETS_CTE = """
bought AS (
    SELECT '' AS part, invoice_number, product_code AS item FROM invoice_lines
    WHERE invoice_number IS NOT NULL AND product_code IS NOT NULL
    GROUP BY invoice_number, product_code HAVING sum(base_qty) >= 1
    QUALIFY count(*) OVER (PARTITION BY invoice_number) >= 10
),
totals AS (SELECT part, count(DISTINCT invoice_number) AS n FROM bought GROUP BY part),
held AS (
    SELECT bought.* FROM bought JOIN totals USING (part)
    QUALIFY 100 * count(*) OVER (PARTITION BY item) >= 5 * n
)"""


def _rule_mining_cte(baskets_cte: str, support_percent: int = 5) -> str:
    """Build CTEs for frequent ``itemsets``, candidate rules (``splits``) and qualifying ``rules``."""
    return f"""
WITH RECURSIVE {CATALOG_CTE}, {baskets_cte},
occurrences AS (
    SELECT part, n, invoice_number, [item] AS items FROM held JOIN totals USING (part)
    QUALIFY 100 * count(*) OVER (PARTITION BY part, item) >= {support_percent} * n
    UNION ALL
    SELECT part, n, invoice_number, list_append(o.items, item)
    FROM occurrences o JOIN held USING (part, invoice_number)
    WHERE item > o.items[-1]
    QUALIFY 100 * count(*) OVER (PARTITION BY part, o.items, item) >= {support_percent} * n
),
itemsets AS MATERIALIZED (SELECT part, n, items, count(*) AS hits FROM occurrences GROUP BY ALL),
sides AS (
    SELECT z.part, z.n, z.items, z.hits AS nz, a.items AS ant, a.hits AS na,
           [x FOR x IN z.items IF NOT list_contains(a.items, x)] AS con
    FROM itemsets z JOIN itemsets a ON a.part = z.part AND list_has_all(z.items, a.items)
),
splits AS (
    SELECT s.*, c.hits AS nc,
           array_to_string(ant, ', ') AS antecedents, array_to_string(con, ', ') AS consequents,
           na / s.n AS antecedent_support, nc / s.n AS consequent_support, nz / s.n AS support,
           nz / na AS confidence, nz * s.n / (na * nc) AS lift,
           support - antecedent_support * consequent_support AS leverage,
           if(nz = na, 'inf'::DOUBLE, (1 - consequent_support) / (1 - confidence)) AS conviction
    FROM sides s JOIN itemsets c ON c.part = s.part AND c.items = s.con
),
rules AS MATERIALIZED (SELECT * FROM splits WHERE 2 * nz >= na AND nz * n >= 2 * na * nc)"""


def _side_labels_sql(side: str, *label_exprs: str) -> str:
    """Build a SELECT list that concatenates a rule side's catalogue values per 'expression AS name'."""
    return ", ".join(
        f"""(SELECT string_agg(coalesce(({expr})::VARCHAR, ''), ', ' ORDER BY product_code)
             FROM catalog WHERE list_contains({side}, product_code)) AS {side}_{alias}"""
        for expr, alias in (label_expr.split(" AS ") for label_expr in label_exprs)
    )


_RULES_CTE = _rule_mining_cte(_baskets_cte())
_LABEL_EXPRS = (
    "product_name AS names",
    "category AS categories",
    "subcategory AS subcategories",
)
_METRICS = "antecedent_support, consequent_support, support, confidence, lift, leverage, conviction"

PUBLISHED_RULES = f"{_RULES_CTE} SELECT antecedents, consequents, support, confidence, lift FROM rules"

ASSOCIATION_RULES = (
    f"{_RULES_CTE} SELECT antecedents, consequents, {_METRICS} FROM splits"
)

BASKET_RULES = f"""{_RULES_CTE}
SELECT antecedents, consequents, c.product_code AS consequent_code, {_METRICS},
       {_side_labels_sql("ant", *_LABEL_EXPRS, "round(net, 2) AS amounts")},
       c.product_name AS con_name, c.category AS con_category, c.subcategory AS con_subcategory,
       round(c.net, 2)::DECIMAL(28, 2) AS con_amount
FROM rules JOIN catalog c ON list_contains(con, c.product_code)
"""

LARGE_BASKET_RULES = f"""{_rule_mining_cte(_LARGE_BASKETS_CTE, 3)}
SELECT antecedents, consequents, {_METRICS},
       {_side_labels_sql("ant", *_LABEL_EXPRS, "round(revenue, 2) AS revenues")},
       {_side_labels_sql("con", *_LABEL_EXPRS, "round(revenue, 2) AS revenues")}
FROM rules
"""

INVOICE_BASKETS = f"""
WITH {_baskets_cte()}
SELECT invoice_number, count(*)::INT AS item_count, string_agg(item, ', ' ORDER BY item) AS item_codes
FROM held GROUP BY invoice_number
"""

LARGE_BASKETS = f"""
WITH {_LARGE_BASKETS_CTE}
SELECT invoice_number, count(*)::INT AS bought_count, count(held.item)::INT AS kept_count,
       coalesce(string_agg(held.item, ', ' ORDER BY held.item), '') AS item_codes
FROM bought LEFT JOIN held USING (invoice_number, item)
GROUP BY invoice_number
"""

FREQUENT_ITEMSETS = f"""{_RULES_CTE}
SELECT array_to_string(items, ', ') AS item_codes, len(items)::INT AS item_count,
       hits AS basket_count, hits / n AS support,
       (row_number() OVER (ORDER BY hits DESC, item_codes))::INT AS support_rank
FROM itemsets
"""

RULES_WIDE_EXPORT = f"""{_RULES_CTE},
numbered AS (
    SELECT row_number() OVER (ORDER BY lift DESC, antecedents, consequents) - 1 AS row_index, ant, con
    FROM rules
),
lists AS (
    SELECT row_index, ant AS codes, 'antecedents' AS code_prefix, 'ant_name' AS name_prefix,
           max(len(ant)) OVER () AS width
    FROM numbered
    UNION ALL
    SELECT row_index, con, 'consequents', 'con_name', max(len(con)) OVER () FROM numbered
),
places AS (SELECT *, unnest(range(width)) AS place FROM lists)
SELECT row_index, code_prefix || place AS column_name, codes[place + 1]::VARCHAR AS cell_text
FROM places
UNION ALL
SELECT row_index, name_prefix || place, nullif(product_name, '')
FROM places LEFT JOIN catalog ON product_code = codes[place + 1]
"""

RULE_PAIRS = f"""{_RULES_CTE}
SELECT antecedents, consequents,
       ant[1]::VARCHAR AS antecedent_1, coalesce(ant[2]::VARCHAR, '') AS antecedent_2,
       con[1]::VARCHAR AS consequent_1, coalesce(con[2]::VARCHAR, '') AS consequent_2, conviction
FROM rules
"""

RULE_CATEGORY_PAIRS = f"""{_RULES_CTE},
labelled AS (
    SELECT items, coalesce(string_agg(category, ', ' ORDER BY product_code), '') AS label
    FROM itemsets JOIN catalog ON list_contains(items, product_code) GROUP BY items
)
SELECT a.label AS antecedent_label, c.label AS consequent_label, count(*) AS rule_count,
       max(support) AS max_support, max(confidence) AS max_confidence, max(lift) AS max_lift
FROM rules JOIN labelled a ON a.items = ant JOIN labelled c ON c.items = con
GROUP BY ALL
"""

SUBCATEGORY_RULES = f"""{_rule_mining_cte(_baskets_cte(item="subcategory"))}
SELECT antecedents, consequents, support, confidence, lift FROM rules
"""

REGIONAL_BASKET_RULES = f"""{_rule_mining_cte(_baskets_cte(REGIONAL_LINES, min_baskets=100))}
SELECT part AS region_name, antecedents, consequents, n AS region_baskets, support, confidence, lift
FROM rules
"""

MONTHLY_RULE_METRICS = f"""{_RULES_CTE},
dated AS (
    SELECT date_trunc('month', min(invoice_date))::DATE AS month_start, list(product_code) AS basket
    FROM invoice_lines WHERE invoice_number IS NOT NULL
    GROUP BY invoice_number HAVING count(product_code) > 0 AND count(invoice_date) > 0
),
counted AS (
    SELECT antecedents, consequents, month_start, count(*) AS month_baskets,
           count(*) FILTER (list_has_all(basket, items)) AS rule_baskets,
           count(*) FILTER (list_has_all(basket, ant)) AS with_ant,
           count(*) FILTER (list_has_all(basket, con)) AS with_con
    FROM rules, dated GROUP BY ALL
)
SELECT * EXCLUDE (with_ant, with_con), rule_baskets / month_baskets AS support,
       rule_baskets / nullif(with_ant, 0) AS confidence,
       confidence * month_baskets / nullif(with_con, 0) AS lift
FROM counted
"""

RULE_THRESHOLD_SWEEP = f"""{_rule_mining_cte(_baskets_cte(), 3)},
settings AS (
    SELECT * FROM unnest([3, 5]) s(min_support_pct), unnest([0, 50]) c(min_confidence_pct),
                  unnest([100, 150, 200]) l(min_lift_pct)
),
passed AS (
    SELECT settings.*, antecedents, items FROM settings LEFT JOIN splits
    ON 100 * nz >= min_support_pct * n AND 100 * nz >= min_confidence_pct * na
       AND 100 * nz * n >= min_lift_pct * na * nc
)
SELECT min_support_pct, min_confidence_pct, min_lift_pct,
       count(DISTINCT antecedents || items::VARCHAR) AS rule_count,
       count(DISTINCT invoice_number) AS covered_baskets
FROM passed LEFT JOIN occurrences USING (items)
GROUP BY ALL
"""

RULE_CROSS_SELL = f"""{_RULES_CTE}, {CUSTOMER_PRODUCTS_CTE},
histories AS (SELECT customer_code, list(product_code) AS history FROM owned GROUP BY ALL),
fired AS (
    SELECT customer_code, history, unnest(con) AS product_code, confidence, lift
    FROM histories JOIN rules ON list_has_all(history, ant)
)
SELECT customer_code, product_code, count(*) AS rule_count,
       max(confidence) AS max_confidence, max(lift) AS max_lift
FROM fired WHERE NOT list_contains(history, product_code)
GROUP BY ALL
"""
