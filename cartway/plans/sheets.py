"""Queries for the sales sheets and dashboards, with the saved filter settings applied."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cartway.jobs import dashboards
from cartway.jobs.sheets import run_sheet
from cartway.operators.catalog import most_sold_product
from cartway.operators.rows import append
from cartway.reports import centres, controls, products, regions
from cartway.sources.tables import read_table, read_tables
from cartway.workspace import new_run_dir, run_concurrently

# Lower and upper bounds of the map's saved range filter on local province name.
LOCAL_PROVINCE_RANGE = ("กรุงเทพมหานคร", "จ.อุบลราชธานี")


def _read_inputs(spark: SparkSession, data_dir: str, *others: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "invoice_lines", "outlets", *others)


def sales_overview_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the sales overview for every saved selection of chart marks."""
    inputs = _read_inputs(spark, data_dir, "mark_selections")
    return dashboards.refresh_sales_overview(*inputs, new_run_dir(spark, "dashboards"))


def region_sales_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the regional dashboard for every province that can be selected on the map."""
    return dashboards.refresh_region_sales(
        *_read_inputs(spark, data_dir), new_run_dir(spark, "dashboards")
    )


def dc_performance_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the distribution centre dashboard for every category filter value."""
    inputs = _read_inputs(spark, data_dir)
    return dashboards.refresh_dc_performance(*inputs, new_run_dir(spark, "dashboards"))


def sales_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales, median invoice amount and median invoice quantity."""
    return products.sales_scorecards(*_read_inputs(spark, data_dir))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per calendar month with a linear trend."""
    return products.monthly_sales(*_read_inputs(spark, data_dir))


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and percent of total per category, ranked by descending sales."""
    return products.category_share(*_read_inputs(spark, data_dir))


def monthly_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per month and category, with monthly totals."""
    return products.monthly_category_sales(*_read_inputs(spark, data_dir))


def category_period_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate sales by category against month and quarter, with subtotals and a grand total."""
    return products.category_period_crosstab(*_read_inputs(spark, data_dir))


def product_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, share and invoice-level quantities per product, with category subtotals."""
    return products.product_table(*_read_inputs(spark, data_dir))


def province_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, mean outlet coordinates and one of five sales tiers for each province."""
    return regions.province_map(*_read_inputs(spark, data_dir))


def region_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, share and median invoice quantity by province, region and district."""
    return regions.region_table(*_read_inputs(spark, data_dir))


def dc_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per distribution centre and salesman, using a manual sort order for the centres."""
    return centres.dc_sales(*_read_inputs(spark, data_dir, "member_lists"))


def dc_rank_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank distribution centres by sales within each district, with invoice-level medians."""
    return centres.dc_rank_by_district(*_read_inputs(spark, data_dir))


def top_dcs_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three distribution centres by sales, selected before other filters apply."""
    return centres.top_dcs_by_sales(*_read_inputs(spark, data_dir))


def top_dcs_by_qty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three distribution centres by invoice-level quantity, selected before other filters apply."""
    return centres.top_dcs_by_qty(*_read_inputs(spark, data_dir))


def salesman_sales_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly sales trend for each salesman."""
    return centres.salesman_sales_trends(*_read_inputs(spark, data_dir))


def filter_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available values for each filter control, given the other controls' selections."""
    return controls.filter_choices(*_read_inputs(spark, data_dir, "member_lists"))


def member_filtered_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per province and category, filtered by the saved member lists."""
    return controls.member_filtered_sales(
        *_read_inputs(spark, data_dir, "member_lists")
    )


def sheet_on_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two sheets filtered by the saved member lists and union them with a ``sheet`` label column.

    The sheets are the province map for a range of local province names, and the recommendation
    table for the product with the most invoice lines.
    """
    run_dir = new_run_dir(spark, "sheets")
    lines = read_table(spark, data_dir, "invoice_lines")
    member_lists = {
        "category_list": "category_filter",
        "province_list": "province_filter",
    }

    def run_labelled_sheet(sheet_name: str, **filters: object) -> DataFrame:
        sheet_df = run_sheet(
            spark,
            data_dir,
            sheet_name,
            f"{run_dir}/{sheet_name}",
            **member_lists,
            **filters,
        )
        return sheet_df.select(lit(sheet_name).alias("sheet"), "*")

    sheet_dfs = run_concurrently(
        spark,
        lambda: run_labelled_sheet(
            "province_map", local_province_range=LOCAL_PROVINCE_RANGE
        ),
        lambda: run_labelled_sheet(
            "recommendation_table", input_code=most_sold_product(lines)
        ),
    )
    return append(*sheet_dfs)
