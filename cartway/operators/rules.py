"""Association rule mining over products bought on the same invoice."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    bit_get,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from cartway.functions.amounts import (
    exact_product,
    quotient_sort_key,
    safe_divide,
    ratio_at_least,
)
from cartway.functions.items import format_items
from cartway.operators.itemsets import frequent_itemsets
from cartway.operators.joins import null_safe_join, lookup_join
from cartway.workspace import checkpoint

RULE_SIDES = ("antecedents", "consequents")
METRICS = (
    "antecedent_support",
    "consequent_support",
    "support",
    "confidence",
    "lift",
    "leverage",
    "conviction",
)
MAIN_METRICS = ("support", "confidence", "lift")


@dataclass(frozen=True)
class Thresholds:
    """Inclusive minimum thresholds that a rule must meet to be published.

    If ``max_itemset_length`` is set, mining fails fast when a frequent itemset exceeds it.
    """

    min_support: float | Fraction = 0.05
    min_confidence: float | Fraction = 0.5
    min_lift: float | Fraction = 2
    max_itemset_length: int | None = None

    def __post_init__(self) -> None:
        if not 0 < self.min_support <= 1:
            raise ValueError(
                f"min_support must be above 0 and at most 1, not {self.min_support}"
            )

    def passed(self) -> Column:
        """Return a predicate for all three thresholds, evaluated on counts to avoid rounding."""
        joint, antecedent, consequent, total = _basket_count_cols()
        return (
            ratio_at_least(joint, total, self.min_support)
            & ratio_at_least(joint, antecedent, self.min_confidence)
            & ratio_at_least(
                exact_product(joint, total),
                exact_product(antecedent, consequent),
                self.min_lift,
            )
        )


DEFAULT_THRESHOLDS = Thresholds()


def mine_rules(
    baskets: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    by: Sequence[str] = (),
    min_baskets: int = 1,
) -> DataFrame:
    """Mine the rules that meet the thresholds in each group of the checkpointed ``baskets``."""
    itemsets = frequent_itemsets(
        baskets, thresholds.min_support, by, min_baskets, thresholds.max_itemset_length
    )
    return generate_association_rules(checkpoint(itemsets), by).filter(
        thresholds.passed()
    )


def generate_association_rules(
    itemsets: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Generate every antecedent/consequent split of each frequent itemset, with counts and metrics.

    Each side has one or more items. Both sides are themselves frequent, so their counts come from
    joins with ``itemsets`` without rescanning the baskets.
    """
    masks = sequence(lit(1), F.pow(2, size("items")).cast("long") - 2)
    antecedent_items = F.filter("items", lambda _, index: bit_get("mask", index) == 1)
    rules = (
        itemsets.filter(size("items") > 1)
        .withColumn("mask", explode(masks))
        .withColumn("antecedents", antecedent_items)
        .select(
            *by,
            "antecedents",
            array_except("items", "antecedents").alias("consequents"),
            col("basket_count").alias("rule_baskets"),
            "total_baskets",
        )
    )
    return with_metrics(with_side_counts(rules, itemsets, by))


def with_side_counts(
    rules: DataFrame, itemsets: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``antecedent_baskets`` and ``consequent_baskets`` from itemset counts, defaulting to 0."""
    for side, count_col in zip(
        RULE_SIDES, ("antecedent_baskets", "consequent_baskets")
    ):
        counts = itemsets.select(*by, "items", "basket_count").toDF(
            *by, side, count_col
        )
        rules = null_safe_join(rules, counts, [*by, side], "left").withColumn(
            count_col, zeroifnull(count_col)
        )
    return rules


def with_metrics(rules: DataFrame) -> DataFrame:
    """Add the seven rule metrics, each computed from integer counts with one final division."""
    joint, antecedent, consequent, total = _basket_count_cols()
    observed = exact_product(joint, total)
    expected = exact_product(antecedent, consequent)
    conviction = safe_divide(
        exact_product(total - consequent, antecedent),
        exact_product(antecedent - joint, total),
    )
    return rules.withColumns(
        {
            "antecedent_support": safe_divide(antecedent, total),
            "consequent_support": safe_divide(consequent, total),
            "support": safe_divide(joint, total),
            "confidence": safe_divide(joint, antecedent),
            "lift": safe_divide(observed, expected),
            "leverage": safe_divide(observed - expected, exact_product(total, total)),
            "conviction": coalesce(conviction, lit(float("inf"))),
        }
    )


def _basket_count_cols() -> list[Column]:
    return [
        col(f"{prefix}_baskets")
        for prefix in ("rule", "antecedent", "consequent", "total")
    ]


def rule_items() -> Column:
    """Return the antecedent and consequent items as one sorted array."""
    return sort_array(concat(*RULE_SIDES))


def format_rule_sides() -> list[Column]:
    """Format the antecedents and consequents as strings, preserving their column names."""
    return [format_items(side).alias(side) for side in RULE_SIDES]


def order_by_lift() -> list[Column]:
    """Return sort keys: exact lift descending, then the formatted antecedents and consequents."""
    joint, antecedent, consequent, _ = _basket_count_cols()
    inverse_lift = quotient_sort_key(exact_product(antecedent, consequent), joint)
    return [inverse_lift, *[format_items(side) for side in RULE_SIDES]]


def annotate_rules(rules: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``ant`` and ``con``: arrays of each side's catalogue entries, sorted by product code."""
    catalog_entry = struct(
        "product_code", "product_name", "category", "subcategory", "amount"
    )
    items = rules.withColumn("product_code", explode(concat(*RULE_SIDES)))
    side_aggs = [
        sort_array(
            collect_list(when(array_contains(side, col("product_code")), catalog_entry))
        ).alias(name)
        for name, side in zip(("ant", "con"), RULE_SIDES)
    ]
    return (
        lookup_join(items, catalog, ["product_code"], "left")
        .groupBy(*rules.columns)
        .agg(*side_aggs)
    )


def explode_consequents(annotated_rules: DataFrame) -> DataFrame:
    """Explode ``con`` into one ``consequent`` row per product, retaining the rule's metrics."""
    return annotated_rules.withColumn("consequent", explode("con"))
