"""Jobs that refresh the dashboard tables. Each refresh overwrites the previous output."""

from dataclasses import replace

from pyspark.sql import DataFrame

from cartway.operators.measures import compute_invoice_totals
from cartway.reports import centres, dashboards
from cartway.reports.scope import SAVED_SCOPE, ReportScope
from cartway.sources.folders import publish_table, publish_tables
from cartway.workspace import stage


def refresh_sales_overview(
    lines: DataFrame,
    outlets: DataFrame,
    mark_selections: DataFrame,
    output_dir: str,
    scope: ReportScope = SAVED_SCOPE,
) -> DataFrame:
    """Publish the overview sheets for every saved selection and return the published table."""
    sheets = dashboards.sales_overview(lines, outlets, mark_selections, scope)
    return publish_table(sheets, f"{output_dir}/sales_overview", "sheet")


def refresh_region_sales(
    lines: DataFrame,
    outlets: DataFrame,
    output_dir: str,
    scope: ReportScope = SAVED_SCOPE,
) -> DataFrame:
    """Publish the regional sheets for every province and return the published table."""
    sheets = dashboards.region_sales(lines, outlets, scope)
    return publish_table(sheets, f"{output_dir}/region_sales", "sheet")


def refresh_dc_performance(
    lines: DataFrame,
    outlets: DataFrame,
    output_dir: str,
    scope: ReportScope = SAVED_SCOPE,
) -> DataFrame:
    """Publish the three distribution centre (DC) sheets and return the per-category sheet.

    The district ranking shows every centre that serves a district, so it ignores the DC range.
    """
    all_dcs_scope = replace(scope, dc_range=None)
    invoice_totals = stage(compute_invoice_totals(lines))
    sheet_builders = {
        "dc_performance": lambda: dashboards.dc_performance(
            lines, invoice_totals, outlets, scope
        ),
        "salesman_sales": lambda: centres.salesman_sales(lines, outlets, scope),
        "dc_rank_by_district": lambda: centres.dc_rank_by_district(
            lines, outlets, all_dcs_scope, invoice_totals
        ),
    }
    return publish_tables(lines.sparkSession, output_dir, sheet_builders)[
        "dc_performance"
    ]
