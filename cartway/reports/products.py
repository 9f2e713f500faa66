"""Sales reports by month, category and product."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_or, col, dense_rank, explode, lit, when

from cartway.functions.amounts import total
from cartway.functions.dates import date_parts
from cartway.functions.predicates import all_not_null
from cartway.operators.grouping import aggregate_at_levels, level_columns
from cartway.operators.joins import lookup_join
from cartway.operators.measures import (
    compute_invoice_totals,
    compute_invoice_stats,
    aggregate_sales,
    aggregate_by_invoice_qty,
    with_invoice_totals,
)
from cartway.operators.partitions import repartition_by_row_count
from cartway.operators.ranking import order_by_measure, percent_of_total, rank_within
from cartway.operators.similarity import ranking_score
from cartway.operators.trends import with_trend
from cartway.reports.scope import SAVED_SCOPE, ReportScope

RECOMMENDATION_SCOPE = replace(SAVED_SCOPE, dc_range=None)


def sales_scorecards(
    lines: DataFrame, outlets: DataFrame, scope: ReportScope = SAVED_SCOPE
) -> DataFrame:
    """Return one row of KPIs: sales, invoice count, and median invoice amount and quantity.

    Lines are flagged instead of filtered, so one aggregation computes both in-scope sales and
    full invoice totals.
    """
    invoices = (
        scope.marked(lines, outlets)
        .groupBy("invoice_number")
        .agg(
            total("net_amount").alias("invoice_amount"),
            total("base_qty").alias("invoice_qty"),
            total(when(col("in_scope"), col("net_amount"))).alias("sales_amount"),
            bool_or("in_scope").alias("in_scope"),
        )
    )
    stats_input = invoices.filter("in_scope").withColumn(
        "invoices", all_not_null("invoice_number").cast("long")
    )
    return compute_invoice_stats(stats_input, []).select(
        "sales_amount", "invoice_count", "median_invoice_amount", "median_invoice_qty"
    )


def monthly_sales(
    lines: DataFrame, outlets: DataFrame, scope: ReportScope = SAVED_SCOPE
) -> DataFrame:
    """Aggregate sales by calendar month and fit a least-squares trend line."""
    monthly_totals = aggregate_sales(scope.sales(lines, outlets), ["month_start"]).drop(
        "line_count"
    )
    return with_trend(monthly_totals, "sales_amount")


def rank_categories(lines: DataFrame) -> DataFrame:
    """Compute each category's sales, percentage of total sales and rank from the given lines."""
    return aggregate_sales(lines, ["category"]).select(
        "category",
        "sales_amount",
        percent_of_total("sales_amount").alias("sales_percent"),
        rank_within([], order_by_measure("sales_amount", "category")).alias(
            "sales_rank"
        ),
    )


def category_share(
    lines: DataFrame, outlets: DataFrame, scope: ReportScope = SAVED_SCOPE
) -> DataFrame:
    """Compute each category's share of in-scope sales, ranked by descending sales."""
    return rank_categories(scope.sales(lines, outlets))


def monthly_category_sales(
    lines: DataFrame, outlets: DataFrame, scope: ReportScope = SAVED_SCOPE
) -> DataFrame:
    """Aggregate sales by month and category, with monthly subtotal rows flagged by ``is_total``."""
    sales = aggregate_sales(scope.sales(lines, outlets), ["month_start", "category"])
    sales_agg = total("sales_amount").alias("sales_amount")
    report = aggregate_at_levels(
        sales,
        "is_total",
        {False: ["category"], True: []},
        sales_agg,
        within=["month_start"],
    )
    return report.select("month_start", "is_total", "category", "sales_amount")


def category_period_crosstab(
    lines: DataFrame, outlets: DataFrame, scope: ReportScope = SAVED_SCOPE
) -> DataFrame:
    """Cross-tabulate sales by category and month of year, with row, column and grand totals."""
    levels = {
        "cell": ["category", "month_no", "quarter_no"],
        "category": ["category"],
        "period": ["month_no", "quarter_no"],
        "total": [],
    }
    sales = aggregate_sales(scope.sales(lines, outlets), ["month_start", "category"])
    sales_with_date_parts = sales.withColumns(date_parts("month_start"))
    report = aggregate_at_levels(
        sales_with_date_parts,
        "row_level",
        levels,
        total("sales_amount").alias("sales_amount"),
    )
    return report.select("row_level", *level_columns(levels), "sales_amount")


def product_table(
    lines: DataFrame, outlets: DataFrame, scope: ReportScope = SAVED_SCOPE
) -> DataFrame:
    """Compute sales, sales share and invoice quantity statistics per product and category.

    Quantities are full invoice totals, so a category subtotal is not the sum of its product rows.
    """
    product_cols = ["product_code", "product_name"]
    dims = ["row_level", "category", *product_cols]
    scoped_lines = with_invoice_totals(
        scope.sales(lines, outlets), compute_invoice_totals(lines), ["invoice_qty"]
    )
    # Both levels group by invoice and category, so explode the lines only after their last shuffle.
    exploded_lines = (
        repartition_by_row_count(
            scoped_lines, lines.count(), "invoice_number", "category"
        )
        .withColumn("row_level", explode(lit(["product", "category"])))
        .withColumns(
            {
                name: when(col("row_level") == "product", col(name))
                for name in product_cols
            }
        )
    )
    invoice_sales = aggregate_sales(
        exploded_lines, [*dims, "invoice_number", "invoice_qty"]
    )
    stats_input = invoice_sales.withColumn(
        "invoices", all_not_null("invoice_number").cast("long")
    )
    return compute_invoice_stats(
        aggregate_by_invoice_qty(stats_input, dims), dims
    ).select(
        *dims,
        "sales_amount",
        percent_of_total("sales_amount", col("row_level") == "category").alias(
            "sales_percent"
        ),
        "invoice_qty",
        "median_invoice_qty",
    )


def recommendation_table(
    recommendations: DataFrame,
    lines: DataFrame,
    outlets: DataFrame,
    scope: ReportScope = RECOMMENDATION_SCOPE,
    input_code: int | None = None,
) -> DataFrame:
    """Join recommendations to product labels from the invoice lines and rank them by ascending score.

    Recommended products without in-scope sales have no labels and are dropped. If set,
    ``input_code`` filters the result to that product's recommendations.
    """
    product_labels = (
        scope.sales(lines, outlets)
        .select("product_code", "category", "product_name")
        .distinct()
    )
    scores = recommendations.select("input_code", "product_code", "score")
    if input_code is not None:
        scores = scores.filter(col("input_code") == input_code)
    rank_window = Window.partitionBy("input_code", "category").orderBy(
        ranking_score("score"), "product_code"
    )
    return lookup_join(scores, product_labels, ["product_code"]).select(
        "input_code",
        "category",
        "product_code",
        "product_name",
        "score",
        dense_rank().over(rank_window).alias("list_position"),
    )
