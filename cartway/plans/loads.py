"""Queries that export extracts and load or merge incoming CSV records."""

from pyspark.sql import DataFrame, SparkSession

from cartway.jobs import loads, merges
from cartway.jobs.extracts import EXTRACTS, export_extracts
from cartway.sources.tables import read_table, read_tables
from cartway.workspace import new_run_dir


def _make_output_paths(spark: SparkSession) -> tuple[str, str]:
    run_dir = new_run_dir(spark, "load")
    return f"{run_dir}/table", f"{run_dir}/quarantine"


def export_csv_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four CSV extracts, then read back and return the invoice extract."""
    inputs = read_tables(spark, data_dir, *EXTRACTS)
    return export_extracts(*inputs, new_run_dir(spark, "extracts"))["invoice_lines"]


def load_invoice_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the invoice exports into a typed table, quarantining malformed records."""
    table = loads.load_invoices(
        read_table(spark, data_dir, "invoice_csv"), *_make_output_paths(spark)
    )
    return table.drop("file_name", "invoice_month")


def load_outlet_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse customer exports with differing schemas into one table, matching columns by header."""
    table = loads.load_outlets(
        read_table(spark, data_dir, "outlet_csv"), *_make_output_paths(spark)
    )
    return table.drop("file_name")


def load_visit_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the visit plan exports into a typed table, quarantining malformed records."""
    table = loads.load_visits(
        read_table(spark, data_dir, "visit_csv"), *_make_output_paths(spark)
    )
    return table.drop("file_name")


def merge_invoice_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the invoice exports into the existing lines and report the merge action per invoice."""
    inputs = read_tables(spark, data_dir, "invoice_lines", "invoice_csv")
    return merges.invoice_merge_report(
        merges.merge_invoices(*inputs, *_make_output_paths(spark))
    )


def merge_outlet_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the customer exports into the routing file and report the merge action per customer."""
    inputs = read_tables(spark, data_dir, "route_outlets", "outlet_csv")
    return merges.merge_outlets(*inputs, *_make_output_paths(spark)).select(
        "customer_code",
        "salesman_code",
        "latitude",
        "longitude",
        merges.merge_action("updated"),
        "source_file",
    )
