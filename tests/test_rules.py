"""Test baskets, itemsets and rules against hand-computed cases, and tiled mining against brute force."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from cartway.operators.baskets import invoice_baskets, large_baskets
from cartway.operators.itemsets import frequent_itemsets
from cartway.operators.rules import (
    METRICS,
    Thresholds,
    mine_rules,
    format_rule_sides,
    order_by_lift,
)
from cartway.plans import baskets as queries
from cartway.sources.tables import read_table
from cartway.workspace import checkpoint
from tests.made_up import INF, make_df, make_invoice_lines


def make_baskets_df(spark, item_lists, regions=("all",)):
    rows = [
        (regions[i % len(regions)], str(i), sorted(items))
        for i, items in enumerate(item_lists)
    ]
    schema = "region string, invoice_number string, items array<long>"
    return checkpoint(spark.createDataFrame(rows, schema))


def counts(itemsets):
    return {tuple(row["items"]): row.basket_count for row in itemsets.collect()}


def brute_force_frequent_itemsets(item_lists, min_support):
    subset_counts = Counter(
        subset
        for items in item_lists
        for size in range(1, len(items) + 1)
        for subset in combinations(sorted(items), size)
    )
    return {
        subset: count
        for subset, count in subset_counts.items()
        if count >= min_support * len(item_lists)
    }


def test_rules_match_hand_computed_metrics(eight_invoices):
    baskets = checkpoint(invoice_baskets(eight_invoices))
    assert frequent_itemsets(baskets, 0.25).count() == 10
    assert mine_rules(baskets, Thresholds(0.25, 0, 0)).count() == 14

    rules = (
        mine_rules(baskets, Thresholds(0.25))
        .select(*format_rule_sides(), *METRICS[2:])
        .collect()
    )
    full_confidence = (0.25, 1, 8 / 3, 0.15625, INF)
    partial_confidence = (0.25, 2 / 3, 8 / 3, 0.15625, 2.25)
    assert {rule[:2]: rule[2:] for rule in rules} == {
        ("1", "2"): (0.375, 1, 8 / 3, 0.234375, INF),
        ("2", "1"): (0.375, 1, 8 / 3, 0.234375, INF),
        ("1", "2, 3"): partial_confidence,
        ("2", "1, 3"): partial_confidence,
        ("1, 3", "2"): full_confidence,
        ("2, 3", "1"): full_confidence,
    }


def test_min_support_is_inclusive(spark):
    baskets = make_baskets_df(spark, [[1]] * 7 + [[2]] * 6 + [[]] * 87)
    assert counts(frequent_itemsets(baskets, 0.07, tile_size=30)) == {(1,): 7}


@pytest.mark.parametrize(
    "tile_size, broadcast", [(4, 10_000), (50, 10_000), (50, 3), (1000, 10_000)]
)
def test_grouped_itemsets_match_brute_force(spark, tile_size, broadcast):
    rng = random.Random(5)
    item_lists = [
        set(rng.choices(range(9), range(9, 0, -1), k=rng.randrange(8)))
        for _ in range(300)
    ]
    baskets = make_baskets_df(spark, item_lists, ["north", None])
    options = {"tile_size": tile_size, "broadcast_candidates": broadcast}
    itemsets = checkpoint(frequent_itemsets(baskets, 0.06, ["region"], **options))
    min_support = Fraction(6, 100)
    assert counts(itemsets.filter("region = 'north'")) == brute_force_frequent_itemsets(
        item_lists[::2], min_support
    )
    assert counts(itemsets.filter("region IS NULL")) == brute_force_frequent_itemsets(
        item_lists[1::2], min_support
    )


def test_long_itemset_is_fully_mined_or_raises(spark):
    baskets = make_baskets_df(spark, [range(9)] * 3)
    assert frequent_itemsets(baskets, 0.5, max_length=9).count() == 2**9 - 1
    with pytest.raises(PySparkException, match="exceeds 8 items"):
        frequent_itemsets(baskets, 0.5, max_length=8).count()


def test_long_itemset_frequent_in_only_one_tile_does_not_raise(spark):
    baskets = make_baskets_df(spark, [range(9)] + [[1]] * 11)
    assert counts(frequent_itemsets(baskets, 0.2, max_length=2, tile_size=2)) == {
        (1,): 12
    }


def test_support_must_be_positive():
    with pytest.raises(ValueError, match="min_support"):
        Thresholds(min_support=0)


def test_thresholds_and_lift_order_are_exact_for_large_counts(spark):
    scale = 10**11
    rules = spark.createDataFrame(
        [
            ([1], [2], scale, 2 * scale, 2 * scale, 8 * scale),
            ([3], [4], scale, 2 * scale - 1, 2 * scale + 1, 8 * scale),
        ],
        "antecedents array<long>, consequents array<long>, rule_baskets long,"
        "antecedent_baskets long, consequent_baskets long, total_baskets long",
    )
    ordered = rules.filter(Thresholds().passed()).orderBy(*order_by_lift()).collect()
    assert [rule.antecedents for rule in ordered] == [[3], [1]]
    below_threshold = rules.withColumn("total_baskets", col("total_baskets") - 1)
    assert below_threshold.filter(Thresholds().passed()).isEmpty()


def test_large_baskets_subtract_returns_and_keep_emptied_baskets(spark):
    invoices = {
        "A": {1: 1, 2: 5, 3: 0.5},
        "B": {1: 1, 2: 1},
        "C": {8: 1, 9: 1},
        "D": {1: 1, 4: 2},
    }
    lines = make_df(
        spark,
        "invoice_lines",
        make_invoice_lines(invoices) + make_invoice_lines({"D": {4: -2}}),
    )
    baskets = large_baskets(lines, min_items=2, min_share=0.5)
    assert sorted(baskets.collect()) == [
        ("A", [1, 2], 2),
        ("B", [1, 2], 2),
        ("C", [], 2),
    ]


def assert_close_to_exact(estimates, baskets):
    total = baskets.count()
    exact = {
        items: count / total
        for items, count in counts(frequent_itemsets(baskets, 0.008)).items()
    }
    assert {
        items for items, support in exact.items() if support >= 0.012
    } <= estimates.keys()
    assert estimates == pytest.approx(
        {items: exact[items] for items in estimates}, abs=0.002
    )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_support_estimates_are_within_tolerance(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    estimates = {
        tuple(map(int, row.item_codes.split(", "))): row.support_estimate
        for row in queries.approx_frequent_itemsets(spark, data_dir).collect()
    }
    lines = read_table(spark, data_dir, "invoice_lines")
    assert_close_to_exact(estimates, checkpoint(invoice_baskets(lines)))


def test_support_estimates_are_within_tolerance_across_tiles(spark):
    rng = random.Random(8)
    item_lists = [
        set(rng.choices(range(40), range(40, 0, -1), k=5)) for _ in range(41_000)
    ]
    baskets = make_baskets_df(spark, item_lists)
    itemset_counts = counts(frequent_itemsets(baskets, 0.01))
    assert_close_to_exact(
        {items: count / 41_000 for items, count in itemset_counts.items()}, baskets
    )
