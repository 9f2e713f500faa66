"""Data profiling job for newly delivered extracts."""

from pyspark.sql import DataFrame, SparkSession

from cartway.reports import profiles
from cartway.reports.products import rank_categories
from cartway.sources.extracts import stage_extract
from cartway.sources.folders import publish_tables
from cartway.workspace import checkpoint


def explore_extracts(
    spark: SparkSession, lines_path: str, outlets_path: str, folder: str
) -> dict[str, DataFrame]:
    """Profile the invoice and customer extracts, publish the reports and return them keyed by name."""
    lines = stage_extract(spark, lines_path, "invoice_lines")
    outlets = stage_extract(spark, outlets_path, "outlets")
    tables = {"invoice_lines": lines, "outlets": outlets}
    summary = checkpoint(profiles.summarise_lines(lines))
    return publish_tables(
        spark,
        folder,
        {
            "numeric_columns": lambda: profiles.describe_numeric(tables),
            "column_types": lambda: profiles.column_types(tables),
            "first_lines": lambda: profiles.preview(lines, known_ids=summary),
            "first_outlets": lambda: profiles.preview(outlets),
            "outlet_value_counts": lambda: profiles.outlet_value_counts(outlets),
            "category_members": lambda: profiles.distinct_members(summary),
            "sales_by_month_name": lambda: profiles.sales_by_month_name(
                summary, summarised=True
            ),
            "sales_by_category": lambda: rank_categories(summary),
        },
    )
