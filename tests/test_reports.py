"""Test report logic against hand-computed values, and reports that SQL cannot verify exactly."""

from collections import defaultdict
from datetime import date
from functools import partial

import numpy as np
import pytest

from cartway.operators.quantiles import exact_quantiles
from cartway.plans import measures, sheets
from cartway.plans.measures_sql import INVOICE_TOTALS
from cartway.plans.registry import discover_queries
from cartway.plans.sheets_sql import PROVINCE_FIGURES
from cartway.reports import centres, products
from cartway.reports.invoices import build_invoice_matrix
from cartway.reports.scope import ReportScope
from tests.comparing import assert_same_table, run_sql, get_sql_statements
from tests.laws import assert_valid_tiers, group_rows
from tests.made_up import make_df, make_invoice_lines

SAMPLE_OUTLET = {
    "customer_code": "C1",
    "dc_code": "BKK",
    "province": "North",
    "province_local": "เหนือ",
}


@pytest.fixture(scope="module")
def listed_twice(spark):
    return make_df(spark, "outlets", [SAMPLE_OUTLET, SAMPLE_OUTLET])


def test_duplicate_outlet_does_not_inflate_sales(eight_invoices, listed_twice):
    assert products.sales_scorecards(eight_invoices, listed_twice).collect() == [
        (860, 8, 85, 3.5)
    ]


def test_product_table_uses_invoice_level_quantities(eight_invoices, listed_twice):
    rows = products.product_table(eight_invoices, listed_twice).collect()
    quantities = {row.product_code: row.invoice_qty for row in rows}
    assert (quantities[3], quantities[None]) == (10, 25)


@pytest.mark.parametrize(
    ("scope", "lines"),
    [
        (ReportScope(), 16),
        (
            ReportScope(
                days=(date(2022, 3, 1), date(2022, 3, 1)), dc_range=("BKK", "BKK")
            ),
            16,
        ),
        (
            ReportScope(
                categories=["Tea"], provinces=["North"], local_province_range=("ก", "ไ")
            ),
            16,
        ),
        (ReportScope(categories=["tea", None]), 0),
        (ReportScope(provinces=[]), 0),
        (ReportScope(local_province_range=("ก", "ข")), 0),
    ],
)
def test_scope_filters(eight_invoices, listed_twice, scope, lines):
    assert scope.sales(eight_invoices, listed_twice).count() == lines


def test_filtered_out_top_dc_is_not_replaced(spark):
    sales = [("B", 9, date(2022, 1, 1)), *[(dc, 1, date(2022, 2, 1)) for dc in "CDE"]]
    lines = [
        line | {"customer_code": dc, "invoice_date": day}
        for dc, qty, day in sales
        for line in make_invoice_lines({dc: {1: qty}})
    ]
    outlets = [SAMPLE_OUTLET | {"customer_code": dc, "dc_code": dc} for dc in "BCDE"]
    top_dcs = centres.top_dcs_by_sales(
        make_df(spark, "invoice_lines", lines), make_df(spark, "outlets", outlets)
    )
    assert top_dcs.collect() == [("C", 10, 1), ("D", 10, 2)]


def test_invoice_matrix_pivots_on_any_column(eight_invoices):
    matrix = build_invoice_matrix(eight_invoices, "product_code", [1, 2])
    assert matrix.columns == ["invoice_number", "qty_1", "qty_2", "qty_other"]
    assert min(matrix.collect()) == ("I1", 2, 1, 1)
    with pytest.raises(ValueError, match="distinct column names"):
        build_invoice_matrix(eight_invoices, "category", ["Tea", "tea"])


@pytest.mark.parametrize(
    "name",
    [
        "sales_scorecards",
        "region_table",
        "customer_type_invoice_stats",
        "line_measures",
    ],
)
def test_medians_are_exact_on_large_table_path(spark, odd_dir, monkeypatch, name):
    for module in ("cartway.operators.measures", "cartway.reports.invoices"):
        monkeypatch.setattr(
            f"{module}.exact_quantiles", partial(exact_quantiles, max_values=2)
        )
    assert_same_table(
        discover_queries()[name](spark, odd_dir),
        run_sql(odd_dir, get_sql_statements()[name]),
    )


@pytest.fixture(scope="module", params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def all_lines(data_dir):
    sql = "SELECT *, date_trunc('month', invoice_date)::DATE AS month_start FROM invoice_lines"
    return run_sql(data_dir, sql).to_pylist()


def test_province_map(spark, data_dir):
    result = sheets.province_map(spark, data_dir)
    assert_same_table(result.drop("tier"), run_sql(data_dir, PROVINCE_FIGURES))
    amounts, tiers = zip(*result.select("sales_amount", "tier").dropna("all").collect())
    assert_valid_tiers(amounts, tiers, min(5, len(set(amounts))))


def test_customer_sales_tiers(spark, data_dir, all_lines):
    customers, amounts, tiers, tier_counts = zip(
        *measures.customer_sales_tiers(spark, data_dir).collect()
    )
    assert dict(zip(customers, amounts)) == {
        customer: sum(line["net_amount"] or 0 for line in lines)
        for customer, lines in group_rows(all_lines, "customer_code").items()
        if customer is not None
    }
    (tier_count,) = set(tier_counts)
    assert_valid_tiers(amounts, tiers, tier_count)


def test_approximate_medians_are_within_rank_tolerance(spark, data_dir, all_lines):
    totals = {
        row["invoice_number"]: row
        for row in run_sql(data_dir, INVOICE_TOTALS).to_pylist()
    }
    invoices = defaultdict(set)
    for line in all_lines:
        if line["invoice_number"] is not None:
            invoices[line["month_start"], line["category"]].add(line["invoice_number"])

    result = measures.approx_invoice_medians(spark, data_dir).collect()
    assert {row[:2]: row.invoice_count for row in result} == {
        k: len(v) for k, v in invoices.items()
    }
    for row in result:
        for measure in ("amount", "qty"):
            values = [
                totals[invoice][f"invoice_{measure}"] for invoice in invoices[row[:2]]
            ]
            non_null = np.array([x for x in values if x is not None], float)
            estimate = row[f"median_{measure}"]
            assert (estimate is None) == (len(non_null) == 0)
            assert max(
                (non_null < estimate).sum(), (non_null > estimate).sum()
            ) <= 0.51 * len(non_null)


def test_approximate_distinct_counts_are_within_tolerance(spark, data_dir, all_lines):
    valid_lines = [line for line in all_lines if line["product_code"] is not None]
    groups = {
        (code, "all", None): rows
        for code, rows in group_rows(valid_lines, "product_code").items()
    }
    for (code, month), rows in group_rows(
        valid_lines, "product_code", "month_start"
    ).items():
        groups[code, "month", month] = rows

    result = measures.approx_distinct_buyers(spark, data_dir).collect()
    assert {row[:3]: row.line_count for row in result} == {
        k: len(v) for k, v in groups.items()
    }
    for row in result:
        for estimate, column in zip(row[4:], ("invoice_number", "customer_code")):
            exact = len({line[column] for line in groups[row[:3]]} - {None})
            assert estimate == pytest.approx(exact, rel=0.05)
