"""Incremental association rules that avoid re-mining the full history on every batch.

The job stores exact counts for frequent itemsets and for candidates just below the support
threshold. Each batch adjusts these counts for the baskets it changed. Any untracked itemset was
below the candidate threshold and has since gained at most one basket per change, so all baskets are
re-mined only when that upper bound could reach the support threshold. The published rules are exact
after every batch. Baskets are kept only in a stored table, so the streaming query is stateless.
"""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, zeroifnull

from cartway.functions.amounts import as_fraction
from cartway.operators.baskets import join_contained_itemsets, invoice_baskets
from cartway.operators.itemsets import frequent_itemsets
from cartway.operators.rows import append
from cartway.operators.rules import (
    DEFAULT_THRESHOLDS,
    MAIN_METRICS,
    Thresholds,
    generate_association_rules,
    format_rule_sides,
)
from cartway.sources.stored import StoredTable
from cartway.streaming.batches import (
    process_available_batches,
    empty_batch,
    read_previous_state,
    read_table_or_empty,
)
from cartway.workspace import checkpoint

_WATCHED_SHARE = Fraction(4, 5)
# Below this basket count, mining is cheap and a lower threshold would admit spurious itemsets.
_MIN_WATCHED_COUNT = 10


def track_basket_rules(
    lines: DataFrame, folder: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Upsert each batch's baskets and overwrite the rules with those that now meet the thresholds."""
    spark = lines.sparkSession
    support = as_fraction(thresholds.min_support)
    baskets_table = StoredTable(spark, f"{folder}/baskets", ["invoice_number"])
    itemsets_table = StoredTable(spark, f"{folder}/itemsets")
    rules_table = StoredTable(spark, f"{folder}/rules")

    def build_rules(itemsets: DataFrame) -> DataFrame:
        return (
            generate_association_rules(itemsets)
            .filter(thresholds.passed())
            .select(*format_rule_sides(), *MAIN_METRICS)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = itemsets_table.read(before=batch_id)
        if counts is None:
            baskets_table.update(invoice_baskets(batch_df), batch_id)
        else:
            batch_baskets = checkpoint(invoice_baskets(batch_df))
            previous_baskets = checkpoint(
                read_previous_state(baskets_table, batch_id, batch_baskets)
            )
            basket_items = append(batch_baskets, previous_baskets).select(
                "invoice_number", explode("items").alias("product_code")
            )
            baskets_table.update(invoice_baskets(basket_items), batch_id)
            counts = _update_itemset_counts(
                counts, previous_baskets, baskets_table.changes(batch_id), support
            )
        itemsets_table.replace(
            (
                _mine_candidate_itemsets(baskets_table.read(), support)
                if counts is None
                else counts
            ),
            batch_id,
        )
        rules_table.replace(build_rules(itemsets_table.read()), batch_id)

    process_available_batches(lines, folder, process_batch)
    return read_table_or_empty(
        rules_table,
        lambda: build_rules(
            _mine_candidate_itemsets(invoice_baskets(empty_batch(lines)), support)
        ),
    )


def _mine_candidate_itemsets(baskets: DataFrame, support: Fraction) -> DataFrame:
    """Mine the itemsets to track; ``others_at_most`` is an upper bound on any untracked itemset's count."""
    total_baskets = baskets.count()
    candidate_support = support * _WATCHED_SHARE
    if candidate_support * total_baskets < _MIN_WATCHED_COUNT:
        candidate_support = support
    max_untracked_count = lit(max(ceil(candidate_support * total_baskets) - 1, 0)).cast(
        "long"
    )
    return frequent_itemsets(baskets, candidate_support).withColumn(
        "others_at_most", max_untracked_count
    )


def _update_itemset_counts(
    counts: DataFrame, before: DataFrame, after: DataFrame, support: Fraction
) -> DataFrame | None:
    """Adjust the counts for changed baskets; return ``None`` if an untracked itemset may now be frequent."""
    previous_stats = counts.select("total_baskets", "others_at_most").first()
    if previous_stats is None:
        return None
    deltas = checkpoint(
        append(before.withColumn("sign", lit(-1)), after.withColumn("sign", lit(1)))
    )
    num_added, num_changed = deltas.agg(
        zeroifnull(F.sum("sign")), count_if(col("sign") > 0)
    ).first()
    total_baskets = previous_stats.total_baskets + num_added
    max_untracked_count = previous_stats.others_at_most + num_changed
    if max_untracked_count >= support * total_baskets:
        return None

    matches = join_contained_itemsets(
        deltas, counts.select(col("items").alias("itemset")), "itemset"
    )
    combined_counts = append(
        counts, matches.select("itemset", "sign").toDF("items", "basket_count")
    )
    return combined_counts.groupBy("items").agg(
        lit(total_baskets).cast("long").alias("total_baskets"),
        F.sum("basket_count").alias("basket_count"),
        lit(max_untracked_count).cast("long").alias("others_at_most"),
    )
