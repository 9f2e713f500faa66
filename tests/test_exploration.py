"""Tests that the exploration job shares scans across reports without changing their results."""

from datetime import date
from decimal import Decimal
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from cartway.jobs.exploration import explore_extracts
from cartway.jobs.extracts import copy_to_csv
from cartway.operators.quantiles import exact_quantiles
from cartway.reports import profiles
from cartway.reports.products import rank_categories
from cartway.workspace import stage
from tests.comparing import assert_same_table
from tests.made_up import INF, NAN, make_df, generate_edge_case_tables
from tests.reading import count_input_rows

EDGE_CASE_LINES = generate_edge_case_tables()["invoice_lines"]
MONTHLY_LINES = [
    {"invoice_date": date(2020 + month // 12, month % 12 + 1, 9)} for month in range(30)
]


def explore(spark, work_dir, lines):
    extracts = copy_to_csv(
        {"invoice_lines": lines, "outlets": make_df(spark, "outlets", [])},
        str(work_dir),
    )
    return partial(explore_extracts, spark, *extracts.values(), f"{work_dir}/reports")


def test_scans_invoice_lines_at_most_five_times(spark, tmp_path):
    """Expect one scan for parsing, one for the four small reports and three for the numeric columns."""
    row_count, id_col = 200_000, col("id")
    amount = (id_col % 1000 / 10_000).cast("decimal(18,4)")
    lines = spark.range(row_count, numPartitions=16).select(
        id_col.alias("row_id"),
        lit(date(2022, 1, 1)).alias("invoice_date"),
        (50_000_000 + id_col % 300 * 1000).alias("product_code"),
        *[
            amount.alias(name)
            for name in ("base_qty", "net_amount", "disc_amount", "unit_price")
        ],
        *[
            (id_col % 20).cast("string").alias(name)
            for name in (
                "invoice_number",
                "customer_code",
                "product_name",
                "category",
                "subcategory",
            )
        ],
    )
    assert (
        3 * row_count
        < count_input_rows(spark, explore(spark, tmp_path, lines))
        < 5.5 * row_count
    )


@pytest.mark.parametrize(
    "rows",
    [
        EDGE_CASE_LINES,
        [
            line | {"row_id": index // 2}
            for index, line in enumerate(MONTHLY_LINES)
            for _ in range(2)
        ],
        [
            line | {"row_id": index if index % 7 else None}
            for index, line in enumerate(MONTHLY_LINES)
        ],
        [{"net_amount": Decimal(1)}] * 12,
        [],
    ],
    ids=["odd", "repeated ids", "missing ids", "one group", "empty"],
)
def test_preaggregated_reports_match_direct_computation(spark, tmp_path, rows):
    lines = make_df(spark, "invoice_lines", rows)
    reports = explore(spark, tmp_path, lines)()
    assert_same_table(
        reports["category_members"], profiles.distinct_members(lines).toArrow()
    )
    assert_same_table(
        reports["sales_by_month_name"], profiles.sales_by_month_name(lines).toArrow()
    )
    assert_same_table(reports["sales_by_category"], rank_categories(lines).toArrow())
    index_cols = ["preview_no", "row_id"]
    assert_same_table(
        reports["first_lines"].select(index_cols),
        profiles.preview(lines).select(index_cols).toArrow(),
    )


def test_narrow_value_ranges_need_only_one_histogram_pass(spark, monkeypatch):
    monkeypatch.setattr(
        profiles, "exact_quantiles", partial(exact_quantiles, max_values=200)
    )
    row_count, id_col = 10_000, col("id")
    amounts = (
        when(id_col > 0, id_col % 100 / 10_000).otherwise(900).cast("decimal(18,4)")
    )
    df = stage(
        spark.range(row_count).select(
            (50_000_000 + id_col % 5000).alias("code"), amounts.alias("amount")
        )
    )
    assert (
        count_input_rows(
            spark, lambda: profiles.describe_numeric({"rows": df}).collect()
        )
        == 3 * row_count
    )


@pytest.mark.parametrize("max_values", [2, 10_000])
def test_quartiles_are_exact_for_edge_case_columns(spark, monkeypatch, max_values):
    monkeypatch.setattr(
        profiles, "exact_quantiles", partial(exact_quantiles, max_values=max_values)
    )
    columns = {
        "ids": [2**62 + 4096 * step for step in range(39)] + [-(2**63)],
        "extreme": [
            -1.7e308,
            1.7e308,
            NAN,
            INF,
            -INF,
            None,
            -0.0,
            *[step / 7 for step in range(33)],
        ],
        "constant": [5.0] * 40,
        "missing": [None] * 40,
    }
    df = spark.createDataFrame(
        zip(*columns.values()),
        "ids long, extreme double, constant double, missing double",
    )
    actual = {
        row.column_name: (row.p25, row.p50, row.p75)
        for row in profiles.describe_numeric({"t": df}).collect()
    }
    assert actual.pop("missing") == (None, None, None)
    for name, quartiles in actual.items():
        finite_values = [
            float(value)
            for value in columns[name]
            if value is not None and np.isfinite(value)
        ]
        assert quartiles == pytest.approx(
            np.quantile(finite_values, [0.25, 0.5, 0.75]), rel=1e-15
        )
