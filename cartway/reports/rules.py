"""Association rule reports by category, month, threshold and customer."""

from collections.abc import Sequence
from fractions import Fraction
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bit_get,
    bit_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    lit,
    shiftleft,
    size,
    struct,
    zeroifnull,
)

from cartway.functions.dates import month_start
from cartway.functions.items import category_label, collect_sorted_set, nth_item
from cartway.functions.predicates import all_not_null
from cartway.operators.baskets import join_contained_itemsets
from cartway.operators.joins import join_group_summary, null_safe_join
from cartway.operators.rows import append
from cartway.operators.rules import (
    DEFAULT_THRESHOLDS,
    RULE_SIDES,
    Thresholds,
    mine_rules,
    rule_items,
    format_rule_sides,
    with_metrics,
    with_side_counts,
)
from cartway.workspace import checkpoint


def extract_rule_pairs(saved_rules: DataFrame) -> DataFrame:
    """Return the distinct rules in a saved rules file, with the first two items of each side."""
    first_items = [
        nth_item(side, position).alias(f"{side.removesuffix('s')}_{position}")
        for side in RULE_SIDES
        for position in (1, 2)
    ]
    return saved_rules.select(*RULE_SIDES, *first_items, "conviction").distinct()


def summarise_rules_by_category(annotated_rules: DataFrame) -> DataFrame:
    """Compute the rule count and maximum metrics per pair of antecedent and consequent category lists."""
    return annotated_rules.groupBy(
        category_label("ant.category").alias("antecedent_label"),
        category_label("con.category").alias("consequent_label"),
    ).agg(
        count("*").alias("rule_count"),
        *[
            F.max(metric).alias(f"max_{metric}")
            for metric in ("support", "confidence", "lift")
        ],
    )


def recommend_cross_sell(rules: DataFrame, customer_baskets: DataFrame) -> DataFrame:
    """Recommend products to each customer from matching rules, excluding those already purchased."""
    max_metrics = [F.max(name).alias(name) for name in ("max_confidence", "max_lift")]
    candidates = (
        rules.withColumn("product_code", explode("consequents"))
        .withColumnsRenamed({"confidence": "max_confidence", "lift": "max_lift"})
        .groupBy("antecedents", "product_code")
        .agg(count("*").alias("rule_count"), *max_metrics)
    )
    return (
        join_contained_itemsets(customer_baskets, candidates, "antecedents")
        .filter(~array_contains("items", col("product_code")))
        .groupBy("customer_code", "product_code")
        .agg(F.sum("rule_count").alias("rule_count"), *max_metrics)
    )


def compute_monthly_rule_metrics(
    lines: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Mine rules on all invoices, then recompute their metrics for each month.

    An invoice belongs to the month of its earliest date. A rule gets a row even for months
    in which it never occurs, so that declining rules stay visible.
    """
    month_keys = ["month_start"]
    baskets = checkpoint(
        lines.filter(all_not_null("invoice_number"))
        .groupBy("invoice_number")
        .agg(
            collect_sorted_set("product_code").alias("items"),
            month_start(F.min("invoice_date")),
        )
        .filter(size("items") > 0)
    )
    rules = checkpoint(
        mine_rules(baskets, thresholds).select(*RULE_SIDES, rule_items().alias("items"))
    )

    dated_baskets = baskets.filter(all_not_null(*month_keys))
    itemsets = rules.select(explode(array(*rules.columns)).alias("itemset")).distinct()
    itemset_counts = checkpoint(
        join_contained_itemsets(dated_baskets, itemsets, "itemset")
        .groupBy(*month_keys, col("itemset").alias("items"))
        .agg(count("*").alias("basket_count"))
    )
    monthly_totals = dated_baskets.groupBy(*month_keys).agg(
        count("*").alias("total_baskets")
    )
    all_months = monthly_totals.agg(collect_list(struct("*")).alias("months"))
    rule_months = join_group_summary(rules, all_months).select(
        *rules.columns, inline("months")
    )
    rules_with_counts = null_safe_join(
        rule_months, itemset_counts, [*month_keys, "items"], "left"
    ).withColumn("rule_baskets", zeroifnull("basket_count"))
    return with_metrics(
        with_side_counts(rules_with_counts, itemset_counts, month_keys)
    ).select(
        *format_rule_sides(),
        *month_keys,
        col("total_baskets").alias("month_baskets"),
        "rule_baskets",
        "support",
        "confidence",
        "lift",
    )


def sweep_thresholds(
    baskets: DataFrame,
    support_percents: Sequence[int] = (3, 5),
    confidence_percents: Sequence[int] = (0, 50),
    lift_percents: Sequence[int] = (100, 150, 200),
) -> DataFrame:
    """Count the rules and the baskets they cover for each combination of thresholds.

    ``baskets`` should be checkpointed. They are mined once, at the lowest thresholds, and matched
    once. Each combination is one bit of a bitmask propagated from rules to itemsets to baskets.
    """
    threshold_grid = list(product(support_percents, confidence_percents, lift_percents))
    if len(threshold_grid) > 63:
        raise ValueError(
            f"At most 63 settings fit one sweep, not {len(threshold_grid)}"
        )

    def build_thresholds(percents: Sequence[int]) -> Thresholds:
        return Thresholds(*[Fraction(percent, 100) for percent in percents])

    mask = sum(
        shiftleft(build_thresholds(combination).passed().cast("long"), bit)
        for bit, combination in enumerate(threshold_grid)
    )
    candidate_rules = mine_rules(baskets, build_thresholds(min(threshold_grid)))
    rules = checkpoint(
        candidate_rules.select(rule_items().alias("itemset"), mask.alias("rule_mask"))
    )
    itemsets = rules.groupBy("itemset").agg(bit_or("rule_mask").alias("mask"))
    covered_baskets = (
        join_contained_itemsets(baskets, itemsets, "itemset")
        .groupBy("invoice_number")
        .agg(bit_or("mask").alias("basket_mask"))
    )
    result_structs = [
        struct(
            lit(support).alias("min_support_pct"),
            lit(confidence).alias("min_confidence_pct"),
            lit(lift).alias("min_lift_pct"),
            count_if(bit_get("rule_mask", lit(bit)) == 1).alias("rule_count"),
            count_if(bit_get("basket_mask", lit(bit)) == 1).alias("covered_baskets"),
        )
        for bit, (support, confidence, lift) in enumerate(threshold_grid)
    ]
    masks = append(rules.select("rule_mask"), covered_baskets.select("basket_mask"))
    return masks.agg(array(*result_structs).alias("outcomes")).select(
        inline("outcomes")
    )
