"""DuckDB reference queries for :mod:`cartway.plans.loads`."""

from collections.abc import Sequence

from pyspark.sql.types import StructField

from cartway.sources.csv_records import INVOICE_FIELDS, OUTLET_FIELDS, VISIT_FIELDS
from cartway.sources.schemas import header_of

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",][^,]*|)'
_TYPE_PATTERNS = {
    "string": "(?s).*",
    "bigint": r"-?\d{1,18}(\.0)?",
    "decimal(18,4)": r"-?\d{1,13}(\.\d+)?",
    "double": r"-?\d+(\.\d+)?",
    "date": r"\d{4}-\d\d-\d\d",
}


def _parse_csv_sql(
    table: str, fields: Sequence[StructField], by_header: bool = False
) -> str:
    """Build a subquery that returns each record's typed fields and any parse error as ``problem``."""
    select_exprs, invalid_conditions = [], []
    for ordinal, field in enumerate(fields, 1):
        position = (
            f"list_position(headers, '{header_of(field).lower()}')"
            if by_header
            else ordinal
        )
        raw_expr = f"cells[{position}]"
        data_type = field.dataType.simpleString()
        cast_expr = f"if(regexp_full_match({raw_expr}, '{_TYPE_PATTERNS[data_type]}'), try_cast({raw_expr} AS {data_type}), NULL)"
        select_exprs.append(f"{cast_expr} AS {field.name}")
        invalid_conditions.append(f"({raw_expr} IS NOT NULL AND {cast_expr} IS NULL)")
    return f"""(
    SELECT record_id, {", ".join(select_exprs)}, file_name,
           CASE WHEN NOT regexp_full_match(',' || record_text, '(,{_CSV_FIELD_PATTERN})*') THEN 'quoting'
                WHEN len(cells) <> {"len(headers)" if by_header else len(fields)} THEN 'count'
                WHEN {" OR ".join(invalid_conditions)} THEN 'value' END AS problem
    FROM (
        SELECT *, string_split(lower(header_line), ',') AS headers,
               [nullif(if(x[1] = '"', replace(x[2:-2], '""', '"'), x), '')
                FOR x IN regexp_extract_all(',' || record_text, ',{_CSV_FIELD_PATTERN}', 1)] AS cells
        FROM {table}
    )
)"""


PARSED_INVOICES = _parse_csv_sql("invoice_csv", INVOICE_FIELDS)
_PARSED_OUTLETS = _parse_csv_sql("outlet_csv", OUTLET_FIELDS, by_header=True)
_VALID_RECORDS_TEMPLATE = (
    "SELECT * EXCLUDE (file_name, problem) FROM {} WHERE problem IS NULL"
)

LOAD_INVOICE_CSV = _VALID_RECORDS_TEMPLATE.format(PARSED_INVOICES)

LOAD_OUTLET_CSV = _VALID_RECORDS_TEMPLATE.format(_PARSED_OUTLETS)

LOAD_VISIT_CSV = _VALID_RECORDS_TEMPLATE.format(
    _parse_csv_sql("visit_csv", VISIT_FIELDS)
)

EXPORT_CSV_EXTRACTS = """
SELECT * REPLACE (
    nullif(invoice_number, '') AS invoice_number, nullif(customer_code, '') AS customer_code,
    nullif(product_name, '') AS product_name, nullif(category, '') AS category,
    nullif(subcategory, '') AS subcategory
)
FROM invoice_lines WHERE base_qty IS DISTINCT FROM 0
"""

MERGE_INVOICE_EXPORTS = f"""
WITH winners AS (
    SELECT * FROM {PARSED_INVOICES} WHERE problem IS NULL AND invoice_number IS NOT NULL
    QUALIFY file_name = max(file_name) OVER (PARTITION BY invoice_number)
),
merged AS (
    SELECT invoice_number, net_amount, file_name AS source_file,
           if(invoice_number IN (SELECT invoice_number FROM invoice_lines), 'replaced', 'inserted') AS action
    FROM winners
    UNION ALL
    SELECT invoice_number, net_amount, NULL, 'kept'
    FROM invoice_lines ANTI JOIN winners USING (invoice_number)
)
SELECT invoice_number, action, source_file, count(*) AS line_count,
       sum(net_amount)::DECIMAL(28, 4) AS net_total
FROM merged GROUP BY ALL
"""

MERGE_OUTLET_EXPORTS = f"""
WITH winners AS (
    SELECT * FROM {_PARSED_OUTLETS} WHERE problem IS NULL AND customer_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_code ORDER BY file_name DESC, record_id DESC) = 1
),
earlier AS (
    SELECT * FROM route_outlets WHERE customer_code IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY customer_code)
)
SELECT customer_code, salesman_code, latitude, longitude,
       if(customer_code IN (SELECT customer_code FROM earlier), 'updated', 'inserted') AS action,
       file_name AS source_file
FROM winners
UNION ALL
SELECT customer_code, salesman_code, latitude, longitude, 'kept', NULL
FROM earlier ANTI JOIN winners USING (customer_code)
"""
