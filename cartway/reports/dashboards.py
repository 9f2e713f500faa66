"""Sales overview, region sales and DC performance dashboards, precomputed for all selections.

Selections are used as grouping keys instead of filters, so each refresh scans the invoice lines
only a few times, regardless of the number of selections.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, month, year

from cartway.operators.grouping import GroupingLevels, aggregate_at_levels
from cartway.operators.invoice_groups import invoice_stats_by
from cartway.operators.joins import null_safe_join
from cartway.operators.measures import (
    compute_invoice_totals,
    compute_invoice_stats,
    join_outlet_dims,
    aggregate_sales_by_dims,
    prepare_invoice_stats_input,
    aggregate_sales,
)
from cartway.operators.ranking import order_by_measure, rank_within
from cartway.operators.rows import append
from cartway.reports.centres import TOP_COUNT, compute_dc_totals
from cartway.reports.regions import MAP_AREA_DIMS, filter_mappable_outlets
from cartway.reports.scope import SAVED_SCOPE, ReportScope

_MARK_KEYS = ["category", "sale_year", "sale_month"]


def sales_overview(
    lines: DataFrame,
    outlets: DataFrame,
    mark_selections: DataFrame,
    scope: ReportScope = SAVED_SCOPE,
) -> DataFrame:
    """Compute scorecards and sales by month and category for each saved selection of chart marks."""
    selection_dims = ["selection_name"]
    marks = mark_selections.select(*selection_dims, *_MARK_KEYS).distinct()
    scoped_lines = scope.sales(lines, outlets)

    def join_selections(df: DataFrame) -> DataFrame:
        period_cols = {
            "sale_year": year("month_start"),
            "sale_month": month("month_start"),
        }
        return null_safe_join(df.withColumns(period_cols), marks, _MARK_KEYS)

    sheets = {
        "month_category": ["month_start", "category"],
        "month": ["month_start"],
        "category": ["category"],
        "total": [],
    }
    selected_sales = join_selections(
        aggregate_sales(scoped_lines, ["month_start", "category"])
    )
    invoice_sales = aggregate_sales(
        join_selections(scoped_lines), [*selection_dims, "invoice_number"]
    )
    stats = compute_invoice_stats(
        prepare_invoice_stats_input(invoice_sales, compute_invoice_totals(lines)),
        selection_dims,
    )
    measures = append(
        _build_sales_sheets(selected_sales, selection_dims, sheets),
        _build_median_sheets(stats, selection_dims),
    )
    return measures.select(
        *selection_dims, "sheet", "month_start", "category", "figure"
    )


def region_sales(
    lines: DataFrame, outlets: DataFrame, scope: ReportScope = SAVED_SCOPE
) -> DataFrame:
    """Compute scorecards and sales by district, product and month for each province on the map."""
    scoped_lines = scope.lines(lines)
    mappable_outlets = filter_mappable_outlets(outlets, scope)
    line_dims = ["product_code", "month_start", "category"]
    sheets = {
        "product": ["product_code"],
        "month_category": ["month_start", "category"],
        "total": [],
    }
    province_sales = aggregate_sales(
        join_outlet_dims(scoped_lines, mappable_outlets, MAP_AREA_DIMS),
        [*MAP_AREA_DIMS, *line_dims],
    )
    district_sales = aggregate_sales_by_dims(
        scoped_lines, mappable_outlets, [*MAP_AREA_DIMS, "district"]
    )
    measures = append(
        _build_sales_sheets(province_sales, MAP_AREA_DIMS, sheets),
        _build_sales_sheets(district_sales, MAP_AREA_DIMS, {"district": ["district"]}),
        _build_median_sheets(
            invoice_stats_by(
                scoped_lines,
                compute_invoice_totals(lines),
                mappable_outlets,
                MAP_AREA_DIMS,
            ),
            MAP_AREA_DIMS,
        ),
    )
    return measures.select(*MAP_AREA_DIMS, "sheet", "district", *line_dims, "figure")


def dc_performance(
    lines: DataFrame,
    invoice_totals: DataFrame,
    outlets: DataFrame,
    scope: ReportScope = SAVED_SCOPE,
    top_count: int = TOP_COUNT,
) -> DataFrame:
    """Compute sales and invoice-level quantity per DC for each category filter value.

    The top DCs are selected using only the DC range filter, so their flags are the same for every
    category.
    """
    top_dc_flags = compute_dc_totals(
        lines, invoice_totals, outlets, ReportScope(dc_range=scope.dc_range)
    ).select(
        "dc_code",
        (
            rank_within([], order_by_measure("sales_amount", "dc_code")) <= top_count
        ).alias("top_by_sales"),
        (
            rank_within([], order_by_measure("invoice_qty", "dc_code")) <= top_count
        ).alias("top_by_qty"),
    )
    return null_safe_join(
        compute_dc_totals(lines, invoice_totals, outlets, scope, "category"),
        top_dc_flags,
        ["dc_code"],
    )


def _build_sales_sheets(
    sales: DataFrame, selection_dims: list[str], sheets: GroupingLevels
) -> DataFrame:
    sales_agg = F.sum("sales_amount").cast("double").alias("figure")
    return aggregate_at_levels(sales, "sheet", sheets, sales_agg, within=selection_dims)


def _build_median_sheets(stats: DataFrame, selection_dims: list[str]) -> DataFrame:
    medians = stats.select(
        *selection_dims,
        col("median_invoice_amount").alias("median_amount"),
        col("median_invoice_qty").alias("median_qty"),
    )
    return medians.unpivot(
        selection_dims, ["median_amount", "median_qty"], "sheet", "figure"
    )
