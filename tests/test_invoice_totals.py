"""Tests that invoice totals use one aggregation group per invoice, regardless of its product count."""

from cartway.operators.measures import invoice_totals
from tests.made_up import make_df, make_invoice_lines


def test_counts_distinct_products_per_invoice_in_single_shuffle(spark):
    rows = 2 * make_invoice_lines({"A": {1: 1, 2: 2}}) + [
        {"invoice_number": "B"},
        {"product_code": 3},
    ]
    totals = invoice_totals(make_df(spark, "invoice_lines", rows))
    assert (
        totals._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
        == 1
    )
    assert dict(totals.dtypes)["product_count"] == "bigint"
    actual = totals.select(
        "invoice_number", "invoice_qty", "line_count", "product_count"
    ).collect()
    assert sorted(actual) == [("A", 6, 4, 2), ("B", None, 1, 0)]
