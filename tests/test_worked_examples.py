"""Test reports against hand-computed results for a five-invoice dataset."""

from datetime import date
from decimal import Decimal

import pytest

from cartway.operators import invoice_groups
from cartway.operators.baskets import invoice_baskets
from cartway.operators.rules import Thresholds, mine_rules
from cartway.plans.registry import discover_queries
from cartway.reports import rules
from cartway.workspace import checkpoint
from tests.comparing import assert_same_table, run_sql, get_sql_statements
from tests.made_up import write_tables

JAN, FEB, MAR = (date(2022, month, 1) for month in (1, 2, 3))
FEB_EPOCH_DAY = 19_024
# I4 predates the saved date range, and the customer on I5 has no matching outlet row.
LINES = [
    ("I1", FEB, "C1", 1, "Tea", 2, 20),
    ("I1", FEB, "C1", 2, "Coffee", 1, 30),
    ("I2", MAR, "C1", 1, "Tea", 4, 40),
    ("I3", MAR, "C2", 2, "Coffee", 5, 100),
    ("I4", JAN, "C2", 1, "Tea", 10, 7),
    ("I5", MAR, "C9", 1, "Tea", 1, 5),
]
# C1 has two identical rows and a third in another district; C3 has no invoices.
OUTLETS = [
    *[("C1", "BKK", "S1", "R1", "North", "N", "D1")] * 2,
    ("C1", "CNX", "S2", "R1", "North", "N", "D2"),
    ("C2", "CNX", "S2", "R1", "North", "N", "D2"),
    ("C3", "HDY", "S3", "R2", "South", "S", "D3"),
]
PERIODS = [(JAN, 7, 10, 1), (FEB, 50, 3, 1), (MAR, 145, 10, 3)]
TEAMS = [
    ("BKK", "S1", 90, 1, 1),
    ("CNX", "S2", 197, 2, 2),
    ("HDY", "S3", None, 1, 0),
    (None, None, 5, 0, 0),
]
AREAS = [
    (("R1", "North", "N"), 197, 2, 2),
    (("R2", "South", "S"), None, 1, 0),
    ((None, None, None), 5, 0, 0),
]

EXPECTED = {
    "dc_sales": [("BKK", "S1", 90, 2), ("CNX", "S2", 190, 1)],
    "top_dcs_by_qty": [("CNX", 12, 1), ("BKK", 7, 2)],
    "dc_rank_by_district": [
        ("North", "N", "D1", "BKK", 90, 45, 7, 3.5, 1),
        ("North", "N", "D2", "CNX", 190, 50, 12, 4, 1),
    ],
    "region_table": [
        ("district", "North", "R1", "D1", 90, 9000 / 190, 3.5),
        ("district", "North", "R1", "D2", 190, 100, 4),
        ("region", "North", "R1", None, 190, 100, 4),
        ("province", "North", None, None, 190, 100, 4),
        ("total", None, None, None, 190, 100, 4),
    ],
    "monthly_sales": [
        (month, sales, 90 / 28, 50 - 90 / 28 * FEB_EPOCH_DAY, sales)
        for month, sales in [(FEB, 50), (MAR, 140)]
    ],
    "salesman_sales_trends": [
        ("S1", 2, 90, -10 / 28, 50 + 10 / 28 * FEB_EPOCH_DAY),
        ("S2", 2, 190, 90 / 28, 50 - 90 / 28 * FEB_EPOCH_DAY),
    ],
    "dc_performance_dashboard": [
        ("Tea", "BKK", 60, 7, True, True),
        ("Coffee", "BKK", 30, 3, True, True),
        ("Tea", "CNX", 60, 7, True, True),
        ("Coffee", "CNX", 130, 8, True, True),
    ],
    "sales_overview_dashboard": [
        ("two marks", *metric_row)
        for metric_row in [
            ("month_category", FEB, "Tea", 20),
            ("month_category", MAR, "Coffee", 100),
            ("month", FEB, None, 20),
            ("month", MAR, None, 100),
            ("category", None, "Tea", 20),
            ("category", None, "Coffee", 100),
            ("total", None, None, 120),
            ("median_amount", None, None, 75),
            ("median_qty", None, None, 4),
        ]
    ],
    "region_sales_dashboard": [
        ("North", "N", *metric_row)
        for metric_row in [
            ("district", "D1", None, None, None, 90),
            ("district", "D2", None, None, None, 190),
            ("product", None, 1, None, None, 60),
            ("product", None, 2, None, None, 130),
            ("month_category", None, None, FEB, "Tea", 20),
            ("month_category", None, None, FEB, "Coffee", 30),
            ("month_category", None, None, MAR, "Tea", 40),
            ("month_category", None, None, MAR, "Coffee", 100),
            ("total", None, None, None, None, 190),
            ("median_amount", None, None, None, None, 50),
            ("median_qty", None, None, None, None, 4),
        ]
    ],
    "date_drill": [
        *[(grain, *period) for grain in ("day", "month") for period in PERIODS],
        *[(grain, JAN, 202, 23, 5) for grain in ("quarter", "year")],
    ],
    "organisation_drill": [
        *[(1, team[0], None, *team[2:]) for team in TEAMS],
        *[(2, *team) for team in TEAMS],
    ],
    "geography_drill": [
        *[
            (depth, *area[:depth], *[None] * (4 - depth), *metrics)
            for depth in (1, 2, 3)
            for area, *metrics in AREAS
        ],
        (4, "R1", "North", "N", "D1", 90, 1, 1),
        (4, "R1", "North", "N", "D2", 197, 2, 2),
        (4, "R2", "South", "S", "D3", None, 1, 0),
        (4, None, None, None, None, 5, 0, 0),
    ],
    "filter_choices": [
        ("category", "Tea", True),
        ("category", "Coffee", False),
        ("province", "North", True),
        ("dc_code", "BKK", True),
        ("dc_code", "CNX", True),
    ],
    "input_key_audit": [
        ("line_missing_key", 0),
        ("line_repeated", 0),
        ("line_unknown_customer", 1),
        ("invoice_conflict", 0),
        ("product_conflict", 0),
        ("customer_repeated", 1),
        ("outlet_unplaced", 5),
        ("visit_unmatched", 4),
    ],
    "stop_distances": [
        ("S1", "C1", "C2", 3, 3),
        ("S1", "C1", "C3", 1, 4),
        ("S1", "C2", "C3", 1, 5),
    ],
}


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    def make_rows(columns, values):
        return [dict(zip(columns.split(), row)) for row in values]

    customers_by_day = {JAN: ["C1", "C2"], FEB: ["C2", "C1"], MAR: ["C1", "C2", "C3"]}
    coordinates = [("C1", 0.0, 0.0), ("C2", 3.0, 0.0), ("C3", 0.0, 4.0)]
    visits = [
        ("S1", day, customer)
        for day in customers_by_day
        for customer in customers_by_day[day]
    ]
    selections = [("two marks", "Tea", 2022, 2), ("two marks", "Coffee", 2022, 3)]
    tables = {
        "invoice_lines": make_rows(
            "invoice_number invoice_date customer_code product_code category base_qty net_amount",
            [(*line[:5], *map(Decimal, line[5:])) for line in LINES],
        ),
        "outlets": make_rows(
            "customer_code dc_code salesman_code region_name province province_local district",
            OUTLETS,
        ),
        "route_outlets": make_rows("customer_code latitude longitude", coordinates),
        "visit_plan": make_rows("salesman_code plan_date customer_code", visits),
        "member_lists": make_rows(
            "entry_no list_name member_name",
            [
                (0, "dc_order", "CNX"),
                (1, "category_filter", "Tea"),
                (2, "province_filter", "North"),
            ],
        ),
        "mark_selections": make_rows(
            "selection_name category sale_year sale_month", selections
        ),
    }
    return write_tables(tmp_path_factory.mktemp("worked"), tables)


def assert_rows(actual_df, expected):
    def normalize(rows):
        numeric_types = (int, float, Decimal)
        return sorted(
            (
                [round(float(x), 6) if isinstance(x, numeric_types) else x for x in row]
                for row in rows
            ),
            key=repr,
        )

    assert normalize(actual_df.collect()) == normalize(expected)


@pytest.mark.parametrize("name", EXPECTED)
def test_named_query(spark, worked_dir, name):
    assert_rows(discover_queries()[name](spark, worked_dir), EXPECTED[name])


@pytest.mark.parametrize(
    "name",
    [
        "region_table",
        "dc_rank_by_district",
        "customer_type_invoice_stats",
        "top_dcs_by_qty",
        "dc_performance_dashboard",
    ],
)
def test_high_fanout_customer_plan_matches_sql(spark, odd_dir, monkeypatch, name):
    monkeypatch.setattr(invoice_groups, "MAX_REPEATS", 0)
    assert_same_table(
        discover_queries()[name](spark, odd_dir),
        run_sql(odd_dir, get_sql_statements()[name]),
    )


def test_rule_reports(spark, eight_invoices):
    baskets = checkpoint(invoice_baskets(eight_invoices))
    thresholds = Thresholds(0.25)
    assert_rows(
        rules.sweep_thresholds(baskets, [25], [50], [200]), [(25, 50, 200, 6, 3)]
    )
    monthly = rules.compute_monthly_rule_metrics(eight_invoices, thresholds).filter(
        "antecedents = '1' AND consequents = '2'"
    )
    assert_rows(monthly, [("1", "2", MAR, 8, 3, 3 / 8, 1, 8 / 3)])
    purchases = spark.createDataFrame(
        [("C", [1])], "customer_code string, items array<long>"
    )
    recommendations = rules.recommend_cross_sell(
        mine_rules(baskets, thresholds), purchases
    )
    assert_rows(recommendations, [("C", 2, 2, 1, 8 / 3), ("C", 3, 1, 2 / 3, 8 / 3)])
