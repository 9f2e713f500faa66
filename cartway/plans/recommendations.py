"""Queries for product co-occurrence, product and customer similarity, and recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartway.functions.predicates import all_not_null
from cartway.jobs.nightly import publish_recommendations
from cartway.operators import recommendations, similarity
from cartway.operators.baskets import customer_baskets, item_quantities
from cartway.operators.catalog import product_catalog
from cartway.operators.measures import join_outlet_dims
from cartway.operators.neighbours import find_similar_customers
from cartway.operators.product_graph import both_directions, product_graph
from cartway.reports import products
from cartway.sources.results import read_recommendations
from cartway.sources.tables import read_table, read_tables
from cartway.workspace import new_run_dir


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ten most similar products for each product, based on co-occurrence."""
    lines = read_table(spark, data_dir, "invoice_lines")
    return publish_recommendations(
        product_graph(lines),
        product_catalog(lines),
        new_run_dir(spark, "recommendations"),
    )


def recommendation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish recommendations and read them back to build the sheet for every input product."""
    lines, outlets = read_tables(spark, data_dir, "invoice_lines", "outlets")
    run_dir = new_run_dir(spark, "recommendations")
    publish_recommendations(product_graph(lines), product_catalog(lines), run_dir)
    return products.recommendation_table(
        read_recommendations(spark, run_dir), lines, outlets
    )


def invoice_item_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net quantity per invoice and product, the input to the co-occurrence graph."""
    return item_quantities(read_table(spark, data_dir, "invoice_lines"))


def product_co_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quantity-weighted edges, in both directions, between products on the same invoice."""
    graph = product_graph(read_table(spark, data_dir, "invoice_lines"))
    edges = both_directions(graph.filter(col("product_a") != col("product_b")))
    return edges.withColumn("weight", col("weight").cast("double"))


def product_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cosine similarity for product pairs with common neighbours in the co-occurrence graph."""
    return similarity.product_similarity(
        product_graph(read_table(spark, data_dir, "invoice_lines"))
    )


def regional_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar products for each product within each sales region."""
    lines, outlets = read_tables(spark, data_dir, "invoice_lines", "outlets")
    region_cols = ["region_name"]
    regional_lines = join_outlet_dims(
        lines, outlets.filter(all_not_null(*region_cols)), region_cols
    )
    return similarity.similar_products(
        product_graph(regional_lines, region_cols), by=region_cols
    )


def customer_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to ten unpurchased products per customer, by similarity to their past purchases."""
    lines = read_table(spark, data_dir, "invoice_lines")
    similar_products = similarity.similar_products(product_graph(lines))
    return recommendations.customer_recommendations(
        similar_products, customer_baskets(lines)
    )


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the same-invoice hit rate of recommendations, using the latest month as the holdout set."""
    return recommendations.backtest(read_table(spark, data_dir, "invoice_lines"))


def approx_similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's five approximate nearest neighbours by purchases, across all territories."""
    return find_similar_customers(
        customer_baskets(read_table(spark, data_dir, "invoice_lines"))
    )
