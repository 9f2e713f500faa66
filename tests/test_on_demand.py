"""Tests for subsequent nightly runs, the workbook rules file, on-demand sheets and the route sheet."""

import math
from itertools import groupby
from pathlib import Path

import pytest
from cartway.jobs.sheets import run_sheet
from cartway.operators.rules import Thresholds
from cartway.plans import (
    baskets,
    baskets_sql,
    recommendations_sql,
    routes,
    sheets,
    sheets_sql,
)
from cartway.reports.routes import build_route_sheet
from cartway.sources import folders
from cartway.sources.tables import read_table
from tests.comparing import assert_same_table, run_sql
from tests.made_up import make_df


def make_records_df(spark, table, header, texts):
    rows = [
        {
            "record_id": record_id,
            "file_name": "day1.csv",
            "header_line": header,
            "record_text": text,
        }
        for record_id, text in enumerate(texts)
    ]
    return make_df(spark, table, rows)


def test_failed_publish_rolls_back_all_outputs(spark, tmp_path):
    paths = [f"{tmp_path}/{name}" for name in "ab"]
    for path in paths:
        folders.publish_table(spark.range(3), path)
    with pytest.raises(Exception, match="draft"):
        folders.publish(
            spark,
            lambda first_path, _: spark.range(5).write.parquet(first_path),
            *paths,
        )
    assert [spark.read.parquet(path).count() for path in paths] == [3, 3]


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_workbook_cells_match_basket_rules(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rules = run_sql(data_dir, baskets_sql.BASKET_RULES).to_pylist()
    rules.sort(key=lambda rule: (-round(rule["lift"], 10), *list(rule.values())[:3]))
    result = baskets.workbook_rules_file(spark, data_dir).collect()
    cells = {(cell.row_index, cell.column_name): cell for cell in result}
    assert rules and {index for index, _ in cells} == set(range(len(rules)))
    text_columns = {
        "antecedents": "antecedents",
        "consequents": "consequent_code",
        "consequents0": "consequent_code",
        "ant_thai": "ant_names",
        "con_thai0": "con_name",
        "con_grouplevel2": "con_subcategory",
        "ant_pdt_ttl_net_amt": "ant_amounts",
        "con_pdt_ttl_net_amt0": "con_amount",
    }
    for index, rule in enumerate(rules):
        assert cells[index, "conviction"][3:] == (
            None,
            pytest.approx(rule["conviction"]),
        )
        for header, name in text_columns.items():
            assert cells[index, header][3:] == (
                None if rule[name] in (None, "") else str(rule[name]),
                None,
            )


def test_cumulative_distance_at_last_stop_equals_route_length(spark, odd_dir):
    last_stops = (
        routes.route_sheet(spark, odd_dir).filter("next_customer IS NULL").collect()
    )
    lengths = dict(
        routes.cluster_route_lengths(spark, odd_dir)
        .select("last_customer", "route_length")
        .collect()
    )
    assert len(last_stops) == len(lengths) > 0
    assert all(
        math.isclose(stop.distance_so_far, lengths[stop.customer_code])
        for stop in last_stops
    )


@pytest.mark.parametrize(
    "name",
    ["sales_scorecards", "product_table", "region_table", "dc_sales", "top_dcs_by_qty"],
)
def test_saved_list_filter_matches_explicit_member_filter(spark, odd_dir, name):
    entries = read_table(spark, odd_dir, "member_lists").collect()
    categories, provinces = (
        [entry.member_name for entry in entries if entry.list_name == list_name]
        for list_name in ("category_filter", "province_filter")
    )
    actual = run_sheet(
        spark,
        odd_dir,
        name,
        category_list="category_filter",
        province_list="province_filter",
    )
    assert_same_table(
        actual,
        run_sheet(
            spark, odd_dir, name, categories=categories, provinces=provinces
        ).toArrow(),
    )


def test_on_demand_sheets_apply_saved_list_filters(spark, small_dir):
    rows = sheets.sheet_on_demand(spark, small_dir).orderBy("sheet").collect()
    map_rows, recommendation_rows = (
        list(group) for _, group in groupby(rows, lambda row: row.sheet)
    )
    filtered_sales = run_sql(small_dir, sheets_sql.MEMBER_FILTERED_SALES).to_pydict()
    lower, upper = sheets.LOCAL_PROVINCE_RANGE
    assert all(
        area.province in filtered_sales["province"]
        and lower <= area.province_local <= upper
        for area in map_rows
    )

    top_product = run_sql(small_dir, "SELECT mode(product_code) FROM invoice_lines")[0][
        0
    ].as_py()
    reference_rows = run_sql(
        small_dir, recommendations_sql.PRODUCT_RECOMMENDATIONS
    ).to_pylist()
    scores = {
        entry["product_code"]: entry["score"]
        for entry in reference_rows
        if entry["input_code"] == top_product
    }
    for row in recommendation_rows:
        assert (row.input_code, row.score) == (
            top_product,
            pytest.approx(scores[row.product_code]),
        )
        assert row.category in filtered_sales["category"]


def test_error_messages_identify_unknown_sheets_and_filters(spark):
    with pytest.raises(ValueError, match="no sheet 'pie'"):
        run_sheet(spark, "unread", "pie")
    with pytest.raises(
        ValueError, match="monthly_sales has no filter colour, input_code"
    ):
        run_sheet(spark, "unread", "monthly_sales", input_code=1, colour="red")
