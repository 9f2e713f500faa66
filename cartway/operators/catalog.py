"""The product lookup table, derived from the product labels on each invoice line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, zeroifnull

from cartway.functions.amounts import (
    CENTS_TYPE,
    format_amount,
    line_revenue,
    round_to_cents,
)
from cartway.functions.predicates import all_not_null
from cartway.operators.joins import lookup_join
from cartway.operators.rows import keep_last_per_key

LABEL_COLUMNS = ("product_name", "category", "subcategory")


def product_catalog(lines: DataFrame, amount: Column | str = "net_amount") -> DataFrame:
    """Return one row per product, with the labels from its last line in file order.

    ``label_count`` is the product's number of distinct label combinations, and ``amount`` is the
    sum of the given expression over all its lines, rounded to two decimal places.
    """
    label_variants = (
        lines.filter(all_not_null("product_code"))
        .groupBy("product_code", *LABEL_COLUMNS)
        .agg(F.max("row_id").alias("last_row_id"), F.sum(amount).alias("_amount"))
    )
    return keep_last_per_key(
        label_variants,
        ["product_code"],
        count("*").alias("label_count"),
        round_to_cents(zeroifnull(F.sum("_amount"))).alias("amount"),
        order="last_row_id",
    ).drop("_amount")


def product_labels(catalog: DataFrame, prefix: str) -> DataFrame:
    """Select the product code and label columns as ``<prefix>_code``, ``<prefix>_name`` and so on."""
    column_names = [
        f"{prefix}_{suffix}" for suffix in ("code", "name", "category", "subcategory")
    ]
    return catalog.select("product_code", *LABEL_COLUMNS).toDF(*column_names)


def label_products(df: DataFrame, catalog: DataFrame, prefix: str) -> DataFrame:
    """Add the product name, category and subcategory with a left join on ``<prefix>_code``."""
    return lookup_join(df, product_labels(catalog, prefix), [f"{prefix}_code"], "left")


def most_sold_product(lines: DataFrame) -> int | None:
    """Return the product code with the most lines (lowest code on ties), or ``None`` if no line has one."""
    line_counts = (
        lines.filter(all_not_null("product_code")).groupBy("product_code").count()
    )
    top_product = line_counts.orderBy(desc("count"), "product_code").first()
    return None if top_product is None else top_product.product_code


def product_revenue(lines: DataFrame) -> DataFrame:
    """Reconcile each product's recorded net sales with the revenue computed from prices and discounts."""
    totals = (
        lines.filter(all_not_null("product_code"))
        .groupBy("product_code")
        .agg(
            round_to_cents(zeroifnull(F.sum("net_amount"))).alias("net_total"),
            round_to_cents(zeroifnull(F.sum(line_revenue()))).alias("revenue_total"),
        )
    )
    return totals.withColumns(
        {
            "revenue_gap": (col("revenue_total") - col("net_total")).cast(CENTS_TYPE),
            "revenue_text": format_amount("revenue_total"),
        }
    )
