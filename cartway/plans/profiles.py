"""Data profiling and data quality queries for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from cartway.jobs.exploration import explore_extracts
from cartway.jobs.extracts import copy_to_csv
from cartway.reports import audits, profiles
from cartway.reports.products import rank_categories
from cartway.sources.folders import publish_table
from cartway.sources.tables import read_table, read_tables
from cartway.workspace import new_run_dir


def input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploration job on CSV extracts and return summary statistics for the numeric columns."""
    run_dir = new_run_dir(spark, "exploration")
    inputs = {
        table: read_table(spark, data_dir, table)
        for table in ("invoice_lines", "outlets")
    }
    return explore_extracts(
        spark, *copy_to_csv(inputs, run_dir, compress=True).values(), run_dir
    )["numeric_columns"]


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, null count and distinct count of each column in the four input tables."""
    tables = ("invoice_lines", "outlets", "route_outlets", "visit_plan")
    return profiles.column_profile(
        {table: read_table(spark, data_dir, table) for table in tables}
    )


def preview_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten invoice lines in file order."""
    return profiles.preview(read_table(spark, data_dir, "invoice_lines"))


def preview_outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten outlet rows in file order."""
    return profiles.preview(read_table(spark, data_dir, "outlets"))


def outlet_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outlet rows per customer type and per district."""
    return profiles.outlet_value_counts(read_table(spark, data_dir, "outlets"))


def category_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct categories and subcategories in order of first appearance."""
    return profiles.distinct_members(read_table(spark, data_dir, "invoice_lines"))


def sales_by_month_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by month name across all years."""
    return profiles.sales_by_month_name(read_table(spark, data_dir, "invoice_lines"))


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, share and rank per category over all invoice lines, without dashboard filters."""
    return rank_categories(read_table(spark, data_dir, "invoice_lines"))


def input_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, duplicate, conflicting and unmatched keys in the input tables."""
    return audits.audit_keys(
        *read_tables(spark, data_dir, "invoice_lines", "outlets", "visit_plan")
    )


def unique_outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish outlets deduplicated by customer, flagging mismatches with ``route_outlets``."""
    deduplicated_outlets = audits.unique_outlets(
        *read_tables(spark, data_dir, "outlets", "route_outlets")
    )
    return publish_table(deduplicated_outlets, new_run_dir(spark, "unique-outlets"))
