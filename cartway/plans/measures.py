"""Invoice, product, customer and visit measures over all sales."""

from pyspark.sql import DataFrame, SparkSession

from cartway.jobs.tiers import tier_customers
from cartway.operators import catalog, measures
from cartway.reports import drills, invoices, visits
from cartway.sources.tables import read_table, read_tables
from cartway.workspace import new_run_dir


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum amount and quantity per invoice, the basis for all invoice-level measures."""
    return measures.invoice_totals(read_table(spark, data_dir, "invoice_lines"))


def invoice_category_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each invoice's quantity by category, filling missing values with zero."""
    return invoices.build_invoice_matrix(read_table(spark, data_dir, "invoice_lines"))


def customer_type_invoice_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and median invoice size by customer type and product category."""
    inputs = read_tables(spark, data_dir, "invoice_lines", "outlets")
    return invoices.customer_type_invoice_stats(*inputs)


def approx_invoice_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median invoice amount and quantity per month and category."""
    return invoices.approx_invoice_medians(read_table(spark, data_dir, "invoice_lines"))


def line_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's invoice count, quantity and line-level medians."""
    return invoices.line_measures(read_table(spark, data_dir, "invoice_lines"))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct invoice and buyer counts per product, monthly and overall."""
    return invoices.approx_distinct_buyers(read_table(spark, data_dir, "invoice_lines"))


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product lookup table with the latest labels and a count of conflicting labels."""
    return catalog.product_catalog(read_table(spark, data_dir, "invoice_lines")).drop(
        "amount"
    )


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored net sales with computed revenue for each product."""
    return catalog.product_revenue(read_table(spark, data_dir, "invoice_lines"))


def date_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales and invoice counts at every level of the date hierarchy."""
    return drills.date_drill(read_table(spark, data_dir, "invoice_lines"))


def geography_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales, customers and buyers by region, province and district."""
    inputs = read_tables(spark, data_dir, "invoice_lines", "outlets")
    return drills.build_customer_drilldown(*inputs, drills.GEOGRAPHY_HIERARCHY)


def organisation_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales, customers and buyers by distribution centre and salesman."""
    inputs = read_tables(spark, data_dir, "invoice_lines", "outlets")
    return drills.build_customer_drilldown(*inputs, drills.ORGANISATION_HIERARCHY)


def customer_sales_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all customers to sales tiers, selecting the number of tiers automatically."""
    lines = read_table(spark, data_dir, "invoice_lines")
    return tier_customers(lines, new_run_dir(spark, "tier-scores"))


def customer_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise visits to each customer by their assigned salesman, including unvisited customers."""
    return visits.summarise_customer_visits(
        *read_tables(spark, data_dir, "outlets", "visit_plan")
    )


def salesman_visits_and_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly visits, sales and strike rate per salesman."""
    inputs = read_tables(spark, data_dir, "invoice_lines", "outlets", "visit_plan")
    return visits.summarise_salesman_activity(*inputs)
