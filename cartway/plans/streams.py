"""Streaming jobs. Each run starts with empty state and processes all files in its input tables."""

from pyspark.sql import DataFrame, SparkSession

from cartway.sources.tables import read_table, stream_table
from cartway.streaming import baskets, exports, recommendations, rules, sales
from cartway.workspace import new_run_dir


def stream_invoice_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of invoice CSV records and return validation counts per file."""
    records = stream_table(spark, data_dir, "invoice_csv")
    return exports.track_invoice_exports(records, new_run_dir(spark, "stream"))


def stream_dc_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales by distribution centre and category, including late-arriving lines."""
    lines = stream_table(spark, data_dir, "invoice_lines")
    outlets = read_table(spark, data_dir, "outlets")
    return sales.track_dc_monthly_sales(lines, outlets, new_run_dir(spark, "stream"))


def stream_product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update product labels and sales totals from the invoice line stream."""
    lines = stream_table(spark, data_dir, "invoice_lines")
    return sales.track_product_catalog(lines, new_run_dir(spark, "stream"))


def stream_visit_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the visit and invoice line streams to identify visits that led to a sale."""
    visits = stream_table(spark, data_dir, "visit_plan")
    lines = stream_table(spark, data_dir, "invoice_lines")
    return sales.track_visit_sales(visits, lines, new_run_dir(spark, "stream"))


def stream_invoice_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each invoice's totals and basket, net of returns."""
    lines = stream_table(spark, data_dir, "invoice_lines")
    return baskets.track_invoice_baskets(lines, new_run_dir(spark, "stream"))


def stream_basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update basket association rules, retracting those that no longer hold."""
    lines = stream_table(spark, data_dir, "invoice_lines")
    return rules.track_basket_rules(lines, new_run_dir(spark, "stream"))


def stream_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update similar-product recommendations per micro-batch without reprocessing the full history."""
    lines = stream_table(spark, data_dir, "invoice_lines")
    return recommendations.track_recommendations(lines, new_run_dir(spark, "stream"))
