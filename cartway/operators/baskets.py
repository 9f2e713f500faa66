"""Build market baskets per invoice and from each customer's full purchase history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_intersect, col, count, explode, get, size

from cartway.functions.amounts import ratio_at_least, sum_or_zero
from cartway.functions.items import contains_all, collect_sorted_set
from cartway.functions.predicates import all_not_null
from cartway.operators.joins import join_group_summary, broadcast_if_small
from cartway.operators.partitions import repartition_by_keys
from cartway.workspace import checkpoint

MIN_BOUGHT_QTY = 1
LARGE_BASKET_ITEMS = 10
COMMON_ITEM_SHARE = 0.05


def invoice_baskets(
    lines: DataFrame, item_col: str = "product_code", by: Sequence[str] = ()
) -> DataFrame:
    """Collect the distinct ``items`` on each invoice, regardless of quantity."""
    valid_lines = lines.filter(all_not_null("invoice_number", item_col))
    return valid_lines.groupBy(*by, "invoice_number").agg(
        collect_sorted_set(item_col).alias("items")
    )


def customer_baskets(lines: DataFrame) -> DataFrame:
    """Collect the distinct products on each customer's invoice lines into ``items``."""
    valid_lines = lines.filter(all_not_null("customer_code", "product_code"))
    return valid_lines.groupBy("customer_code").agg(
        collect_sorted_set("product_code").alias("items")
    )


def item_quantities(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the net ``qty`` per invoice and product; returned quantities keep their sign."""
    valid_lines = lines.filter(all_not_null("invoice_number", "product_code"))
    return valid_lines.groupBy(*by, "invoice_number", "product_code").agg(
        sum_or_zero("base_qty").alias("qty")
    )


def large_baskets(
    lines: DataFrame,
    min_items: int = LARGE_BASKET_ITEMS,
    min_share: float = COMMON_ITEM_SHARE,
) -> DataFrame:
    """Return invoice baskets with at least ``min_items`` purchased products, pruned to frequent items.

    A product counts as purchased if its quantity net of returns is at least one. ``bought_count``
    is the basket size before pruning.
    """
    purchases = item_quantities(lines).filter(col("qty") >= MIN_BOUGHT_QTY)
    by_invoice = repartition_by_keys(purchases.drop("qty"), "invoice_number")
    baskets = invoice_baskets(by_invoice).withColumn("bought_count", size("items"))
    return prune_rare_items(
        checkpoint(baskets.filter(col("bought_count") >= min_items)), min_share
    )


def prune_rare_items(baskets: DataFrame, min_share: float) -> DataFrame:
    """Remove items whose support (fraction of baskets) is below ``min_share``, keeping empty baskets.

    The list of frequent items is sent to every task. Its length is bounded by the mean basket size
    divided by ``min_share``.
    """
    if min_share <= 0:
        return baskets
    item_counts = baskets.select(explode("items").alias("item")).groupBy("item").count()
    counts_with_total = join_group_summary(
        item_counts, baskets.agg(count("*").alias("baskets"))
    )
    frequent_items = counts_with_total.filter(
        ratio_at_least(col("count"), col("baskets"), min_share)
    )
    joined = join_group_summary(
        baskets, frequent_items.agg(collect_sorted_set("item").alias("common"))
    )
    return joined.withColumn("items", array_intersect("items", "common")).drop("common")


def join_contained_itemsets(
    baskets: DataFrame, patterns: DataFrame, itemset_col: str
) -> DataFrame:
    """Join each basket to the ``patterns`` rows whose ``itemset_col`` is a subset of its ``items``.

    The first item of each pattern serves as the join key, which makes this an equi-join.
    """
    keyed_patterns = checkpoint(patterns.withColumn("anchor", get(itemset_col, 0)))
    exploded_baskets = baskets.withColumn("anchor", explode("items"))
    candidates = exploded_baskets.join(broadcast_if_small(keyed_patterns), "anchor")
    return candidates.filter(contains_all("items", itemset_col)).drop("anchor")
