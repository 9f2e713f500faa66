"""Reports that compare distribution centres (DCs) and their salesmen."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, when, zeroifnull

from cartway.functions.amounts import total
from cartway.functions.predicates import in_range
from cartway.operators.filters import get_list_entries
from cartway.operators.invoice_groups import invoice_stats_by
from cartway.operators.joins import null_safe_join
from cartway.operators.measures import compute_invoice_totals, aggregate_sales_by_dims
from cartway.operators.ranking import (
    order_by_measure,
    rank_by_custom_order,
    rank_within,
)
from cartway.operators.trends import linear_trend_aggs
from cartway.reports.scope import SAVED_SCOPE, ReportScope
from cartway.workspace import checkpoint, stage

DISTRICT_SCOPE = replace(SAVED_SCOPE, dc_range=None)
TOP_COUNT = 3


def salesman_sales(
    lines: DataFrame, outlets: DataFrame, scope: ReportScope = SAVED_SCOPE
) -> DataFrame:
    """Aggregate sales by DC and salesman."""
    sales = aggregate_sales_by_dims(
        scope.lines(lines), scope.outlets(outlets), ["dc_code", "salesman_code"]
    )
    return sales.drop("line_count")


def dc_sales(
    lines: DataFrame,
    outlets: DataFrame,
    member_lists: DataFrame,
    scope: ReportScope = SAVED_SCOPE,
    order_list: str = "dc_order",
) -> DataFrame:
    """Aggregate sales by DC and salesman, ranking DCs by a saved custom sort order."""
    sales = checkpoint(salesman_sales(lines, outlets, scope))
    dc_order = get_list_entries(member_lists, order_list)
    return null_safe_join(
        sales,
        rank_by_custom_order(sales, "dc_code", dc_order, "dc_position"),
        ["dc_code"],
    )


def dc_rank_by_district(
    lines: DataFrame,
    outlets: DataFrame,
    scope: ReportScope = DISTRICT_SCOPE,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Rank DCs within each district by ascending sales and include their invoice statistics."""
    district_dims = ["province", "province_local", "district"]
    dims = [*district_dims, "dc_code"]
    sizes = compute_invoice_totals(lines) if sizes is None else sizes
    sales_ascending = order_by_measure("sales_amount", "dc_code", ascending=True)
    return invoice_stats_by(
        scope.lines(lines), sizes, scope.outlets(outlets), dims
    ).select(
        *dims,
        "sales_amount",
        "median_invoice_amount",
        "invoice_qty",
        "median_invoice_qty",
        rank_within(district_dims, sales_ascending).alias("dc_rank"),
    )


def top_dcs_by_sales(
    lines: DataFrame,
    outlets: DataFrame,
    scope: ReportScope = SAVED_SCOPE,
    count: int = TOP_COUNT,
) -> DataFrame:
    """Select the top DCs by overall sales and rank them by in-scope sales."""
    return _select_top_dcs(
        _flag_sales_in_scope(lines, outlets, scope), "sales_amount", count
    )


def top_dcs_by_qty(
    lines: DataFrame,
    outlets: DataFrame,
    scope: ReportScope = SAVED_SCOPE,
    count: int = TOP_COUNT,
) -> DataFrame:
    """Select the top DCs by overall invoice quantity and rank them by the quantity of in-scope invoices."""
    invoice_totals = stage(compute_invoice_totals(lines))
    overall_totals, scoped_totals = (
        compute_dc_totals(lines, invoice_totals, outlets, report_scope)
        for report_scope in (ReportScope(dc_range=scope.dc_range), scope)
    )
    top_dcs = (
        overall_totals.orderBy(*order_by_measure("invoice_qty", "dc_code"))
        .limit(count)
        .select("dc_code")
    )
    rank = rank_within([], order_by_measure("invoice_qty", "dc_code"))
    return null_safe_join(scoped_totals, top_dcs, ["dc_code"]).select(
        "dc_code", "invoice_qty", rank.alias("dc_rank")
    )


def compute_dc_totals(
    lines: DataFrame,
    sizes: DataFrame,
    outlets: DataFrame,
    scope: ReportScope,
    *line_dims: str
) -> DataFrame:
    """Aggregate in-scope sales and invoice-level quantity by DC and ``line_dims``."""
    totals = invoice_stats_by(
        scope.lines(lines),
        sizes,
        scope.outlets(outlets),
        ["dc_code"],
        line_dims,
        ["invoice_qty"],
        medians=False,
    )
    return totals.select(*line_dims, "dc_code", "sales_amount", "invoice_qty")


def _flag_sales_in_scope(
    lines: DataFrame, outlets: DataFrame, scope: ReportScope
) -> DataFrame:
    """Aggregate sales for DCs in range with an ``in_scope`` flag, so one scan gives overall and scoped totals."""
    customer_dcs = (
        outlets.filter(in_range("dc_code", scope.dc_range))
        .groupBy("customer_code", "dc_code")
        .agg(bool_or(scope.covers_outlet()).alias("outlet_in_scope"))
    )
    flagged_lines = lines.withColumn("line_in_scope", scope.covers_line())
    sales = aggregate_sales_by_dims(
        flagged_lines, customer_dcs, ["dc_code", "outlet_in_scope"], ["line_in_scope"]
    )
    return sales.withColumn("in_scope", col("outlet_in_scope") & col("line_in_scope"))


def _select_top_dcs(flagged_sales: DataFrame, measure: str, count: int) -> DataFrame:
    """Select the top DCs before applying the other filters, so filtering never changes which DCs qualify."""
    dc_totals = flagged_sales.groupBy("dc_code").agg(
        total(measure).alias("overall"),
        total(when(col("in_scope"), col(measure))).alias(measure),
        bool_or("in_scope").alias("in_scope"),
    )
    top_dcs = (
        dc_totals.orderBy(*order_by_measure("overall", "dc_code"))
        .limit(count)
        .filter("in_scope")
    )
    rank = rank_within([], order_by_measure(measure, "dc_code"))
    return top_dcs.select("dc_code", measure, rank.alias("dc_rank"))


def salesman_sales_trends(
    lines: DataFrame, outlets: DataFrame, scope: ReportScope = SAVED_SCOPE
) -> DataFrame:
    """Fit a linear trend to each salesman's monthly sales to show growth or decline."""
    monthly_sales = aggregate_sales_by_dims(
        scope.lines(lines), scope.outlets(outlets), ["salesman_code"], ["month_start"]
    )
    trend_input = monthly_sales.withColumn("sales_amount", zeroifnull("sales_amount"))
    return trend_input.groupBy("salesman_code").agg(
        F.count("*").cast("int").alias("month_count"),
        total("sales_amount").alias("sales_amount"),
        *[
            agg_expr.alias(name)
            for name, agg_expr in linear_trend_aggs("sales_amount").items()
        ],
    )
