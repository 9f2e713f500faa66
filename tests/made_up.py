"""Small test tables. All rows, names and malformed records are synthetic."""

import csv
import io
import random
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cartway.sources.schemas import TABLES, header_of
from cartway.sources.tables import table_schema

NAN, INF = float("nan"), float("inf")

# Quantity by product for eight invoices, small enough to verify by hand.
SAMPLE_INVOICES = {
    "I1": {1: 2, 2: 1, 3: 1},
    "I2": {1: 1, 2: 1, 3: 2},
    "I3": {1: 1, 2: 3},
    "I4": {4: 1, 5: 2},
    "I5": {4: 2, 5: 1},
    "I6": {4: 1},
    "I7": {3: 1, 5: 1},
    "I8": {6: 4},
}

EDGE_CASE_STRINGS = [
    "plain",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "dos\r\nbreak",
    "\r",
    "#hash",
    "007",
    "null",
    "Infinity",
    "ชาเขียว",
    "café",
    "café",
    "～",
    "\U0001f964",
]


def make_arrow_table(table, rows):
    """Build an Arrow table from dicts using an input table's schema; ``row_id`` defaults to the row index."""
    indexed_rows = [{"row_id": index, **row} for index, row in enumerate(rows)]
    return pa.Table.from_pylist(indexed_rows, to_arrow_schema(table_schema(table)))


def make_df(spark, table, rows):
    return spark.createDataFrame(make_arrow_table(table, rows))


def make_invoice_lines(invoices):
    """Build invoice lines from ``{invoice: {product: quantity}}``, priced at ten times the product code."""
    return [
        {
            "invoice_number": invoice,
            "invoice_date": date(2022, 3, 1),
            "customer_code": "C1",
            "product_code": product,
            "base_qty": Decimal(str(qty)),
            "net_amount": Decimal(str(qty)) * 10 * product,
            "disc_amount": Decimal(0),
            "unit_price": Decimal(10 * product),
            "product_name": f"Product {product}",
            "category": "Tea",
            "subcategory": "Tea Can",
        }
        for invoice, quantities in invoices.items()
        for product, qty in quantities.items()
    ]


def make_csv_records(texts, file_name="day1.csv", header_line="", first_id=0):
    return [
        {
            "record_id": record_id,
            "file_name": file_name,
            "header_line": header_line,
            "record_text": text,
        }
        for record_id, text in enumerate(texts, first_id)
    ]


def write_tables(output_dir, tables):
    """Write all input tables as Parquet files; any missing from ``tables`` are written empty."""
    for table in TABLES:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])),
            f"{output_dir}/{table}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed=0):
    """Generate all input tables with nulls, duplicates, ties, empty strings, NaN and unmatched join keys."""
    rng = random.Random(seed)

    def choice_or_null(*values):
        return None if rng.random() < 0.08 else rng.choice(values)

    def random_amount(*texts):
        return choice_or_null(*map(Decimal, texts))

    def random_customer():
        return choice_or_null(
            "CASH", "CASH", "CASH", "", " 01", *[f"{code:02d}" for code in range(24)]
        )

    def random_salesman():
        return choice_or_null("S", "S", "S_1", "s", "", f"LONE{rng.randrange(9)}")

    def random_date():
        boundary_dates = [
            date(2022, 1, 31),
            date(2022, 2, 1),
            date(2022, 7, 31),
            date(2022, 8, 1),
        ]
        return choice_or_null(
            *boundary_dates, date(2021, 3, 5), date(2022, 3, 5), date(2022, 4, 30)
        )

    def random_coordinates():
        latitude = choice_or_null(0.0, -0.0, 13.5, 13.5, 14.0, 14.25, 100.5, NAN, INF)
        return {
            "latitude": latitude,
            "longitude": choice_or_null(0.0, 100.0, 100.0, 100.5, 101.0, 13.5),
        }

    categories = ["Tea", "tea", "Tea ", "Energy", "Coffee", "", "～", "\U0001f964"]
    provinces = ["North", "north", "South", ""]
    dc_codes = ["AAA", "ACH", "BKK", "MID", "YSR", "YSRX", "ach"]
    bundles = [(9, 10, 100), (-5, 0), (7, 2**40), (8,), (11, 12)]

    lines = []
    for index in range(420):
        invoice = {"invoice_number": choice_or_null(f"V{index % 400}" if index else "")}
        invoice |= {"invoice_date": random_date(), "customer_code": random_customer()}
        products = [
            *rng.choice(bundles),
            *rng.sample(range(20, 400), rng.choice([0, 0, 1, 18])),
        ]
        for product in products:
            line = {
                "product_code": choice_or_null(product),
                "base_qty": random_amount(
                    "1", "1", "2", "2", "12", "24", "0", "-1", "0.5", "0.1"
                ),
                "net_amount": random_amount(
                    "10", "10", "0.005", "-0.005", "-10", "0", "1234567.8912"
                ),
                "disc_amount": random_amount("0", "0.0001", "5"),
                "unit_price": random_amount("0.3333", "10", "99.995"),
                "product_name": choice_or_null("", *EDGE_CASE_STRINGS),
                "category": choice_or_null(*categories),
                "subcategory": choice_or_null(f"S, {product}"),
            }
            lines += [invoice | line] * rng.choice([1, 1, 1, 2])
    rng.shuffle(lines)

    outlets = [
        {
            "dc_code": choice_or_null(*dc_codes),
            "dc_name": choice_or_null("2022-01-01", "Depot"),
            "region_name": choice_or_null("East", "East", "", "West"),
            "customer_code": choice_or_null(
                random_customer(), random_customer(), f"IDLE{index % 3}"
            ),
            "customer_name": choice_or_null(*EDGE_CASE_STRINGS),
            "customer_type": choice_or_null("Shop", "shop ", ""),
            "district_local": choice_or_null("ก", "ข", "～", "\U0001f964"),
            "province_local": choice_or_null("เหนือ", "ใต้"),
            "salesman_code": random_salesman(),
            **random_coordinates(),
            "province": choice_or_null(*provinces),
            "province_id": choice_or_null(1, 2, 2**53),
            "district": choice_or_null("Old Town", "New Town"),
        }
        for index in range(70)
    ]
    outlets += outlets[:8]
    route_outlets = [
        {
            "customer_code": random_customer(),
            "salesman_code": random_salesman(),
            **random_coordinates(),
        }
        for _ in range(60)
    ]
    visits = [
        {
            "salesman_code": random_salesman(),
            "customer_code": random_customer(),
            "plan_date": random_date(),
            "seq_no": choice_or_null(0, 1, 1, 2, 30),
            "belongs_to": choice_or_null(*EDGE_CASE_STRINGS),
            **{
                name: choice_or_null(0, 1)
                for name in ("in_plan", "visit_call", "effective_call")
            },
        }
        for _ in range(500)
    ]
    member_lists = {
        "dc_order": dc_codes[2:],
        "category_filter": categories,
        "province_filter": provinces,
    }
    entries = [
        (name, choice_or_null(*members))
        for name, members in member_lists.items()
        for _ in members
    ]
    mark_selections = [
        {
            "selection_name": rng.choice(["first", "second", ""]),
            "category": choice_or_null(*categories, None),
            "sale_year": choice_or_null(2022, 2022, 2021),
            "sale_month": choice_or_null(2, 3, 7, 8),
        }
        for _ in range(40)
    ]
    reissued_lines = [
        line | {"invoice_number": choice_or_null("V1", "V2", "NEW1", "NEW2")}
        for line in lines[:80]
    ]
    return {
        "invoice_lines": lines,
        "outlets": outlets,
        "route_outlets": route_outlets,
        "visit_plan": visits,
        "invoice_csv": _to_corrupted_csv_records(rng, "invoice_lines", reissued_lines),
        "outlet_csv": _to_corrupted_csv_records(
            rng, "outlets", outlets, shuffle_columns=True
        ),
        "visit_csv": _to_corrupted_csv_records(rng, "visit_plan", visits[:60]),
        "member_lists": [
            {"entry_no": -index, "list_name": name, "member_name": member}
            for index, (name, member) in enumerate(entries)
        ],
        "mark_selections": mark_selections + mark_selections[:5],
    }


def _to_corrupted_csv_records(rng, table, rows, shuffle_columns=False):
    """Convert rows to CSV records spread across three files, deliberately corrupting some of them."""
    records = []
    for index, row in enumerate(rows):
        fields = TABLES[table].fields
        if shuffle_columns:
            fields = rng.sample(fields, len(fields) - 2)
        buffer = io.StringIO()
        csv.writer(buffer).writerow(
            [{"row_id": index, **row}.get(field.name) for field in fields]
        )
        text = buffer.getvalue().removesuffix("\r\n")
        header = ",".join(map(header_of, fields))
        corrupted_variants = [
            "",
            header,
            f"{text},",
            f'{text},"open',
            f'"a"b,{text}',
            text.replace("1", "x"),
        ]
        record_text = rng.choice(corrupted_variants) if rng.random() < 0.2 else text
        records += make_csv_records(
            [record_text], f"day{rng.randrange(3)}.csv", header.swapcase(), index
        )
    return records
