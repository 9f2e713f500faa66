"""Tests that the partition count for aggregating by invoice and product scales with the line count."""

from unittest.mock import patch

from cartway.reports.products import product_table
from cartway.reports.scope import ReportScope
from tests.made_up import make_df, make_invoice_lines
from tests.test_task_sizes import get_max_stage_tasks


def test_task_count_scales_with_line_count(spark):
    lines = make_df(
        spark,
        "invoice_lines",
        make_invoice_lines({f"I{index}": {1: 1, 2: 2} for index in range(40)}),
    )
    outlets = make_df(spark, "outlets", [{"customer_code": "C1"}])
    with patch("cartway.operators.partitions._ROWS_PER_SORT", 1):
        assert (
            get_max_stage_tasks(
                spark, lambda: product_table(lines, outlets, ReportScope())
            )
            >= 80
        )
