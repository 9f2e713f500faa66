"""Tests for the generic operators: quantiles, row indexing, tiering, filtering and reshaping."""

import random
from datetime import date
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, lit, struct
from pyspark.sql.types import StructType

from cartway.functions import amounts, dates, items
from cartway.functions.predicates import in_range, is_member
from cartway.operators.grouping import aggregate_at_levels
from cartway.operators.quantiles import Quantile, exact_quantiles
from cartway.operators.ranking import with_group_row_index, with_row_index
from cartway.operators.reshape import unpivot_columns, pivot_sum
from cartway.operators.rows import conform_to_schema, keep_first_per_key
from cartway.operators.tiers import fit_tiers
from cartway.workspace import checkpoint
from tests.laws import assert_valid_tiers


@pytest.mark.parametrize("max_values", [2, 1000, 10_000])
def test_quantiles_are_exact(spark, max_values):
    rng = random.Random(2)
    groups = {
        "one": [5.0],
        "two, far apart": [-1e12, 1e-9],
        "dense": [1e9 + rng.random() for _ in range(500)],
        "wide": [rng.choice([-1, 1]) * rng.lognormvariate(0, 9) for _ in range(501)],
        None: [rng.choice([0.0, -0.0, 1.0]) for _ in range(40)],
    }
    rows = [
        (key, value, rng.randint(1, 3))
        for key, values in groups.items()
        for value in values
    ]
    df = spark.createDataFrame(
        [*rows, ("none", None, 1)], "key string, x double, times long"
    )
    probabilities = {"least": 0.0, "quartile": 0.25, "median": 0.5, "most": 1.0}
    quantiles = {
        name: Quantile("x", probability) for name, probability in probabilities.items()
    }

    result = exact_quantiles(
        checkpoint(df), ["key"], quantiles, {}, "times", max_values
    )
    actual = {row.key: row[1:] for row in result.collect()}
    assert actual.pop("none") == (None,) * 4
    for key in groups:
        expanded_values = [
            value
            for row_key, value, weight in rows
            if row_key == key
            for _ in range(weight)
        ]
        assert actual[key] == pytest.approx(
            np.quantile(expanded_values, list(probabilities.values())), rel=1e-14
        )


def test_row_index_is_contiguous_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(1000).select((col("id") % 3).alias("key"), "id")
    for partitions in (None, 1, 5):
        indexed_df = with_row_index(df, [desc("id")], partitions=partitions)
        assert sorted(indexed_df.collect()) == [
            (index, (999 - index) % 3, 999 - index) for index in range(1000)
        ]
    group_indexed_rows = with_group_row_index(df, ["key"], ["id"], "place").collect()
    assert all(row.place == row.id // 3 for row in group_indexed_rows)


def test_keep_first_takes_all_values_from_one_row(spark):
    df = spark.createDataFrame(
        [(None, 2, "b"), (None, 1, None)], "key int, row_id int, text string"
    )
    assert keep_first_per_key(df, ["key"], F.count("*").alias("rows")).collect() == [
        (None, 1, None, 2)
    ]


def test_distinguishes_subtotal_from_null_grouping_key(spark):
    df = spark.createDataFrame([(None, 1), ("a", 2)], "member string, x int")
    result = aggregate_at_levels(
        df, "level", {"detail": ["member"], "total": []}, F.sum("x")
    )
    assert set(result.collect()) == {
        (None, "detail", 1),
        ("a", "detail", 2),
        (None, "total", 3),
    }


def test_pivot_and_unpivot(spark):
    df = spark.createDataFrame(
        [(1, "a"), (1, None), (1, "A"), (2, "z")], "key int, member string"
    )
    pivoted_df = pivot_sum(
        df, ["key"], "member", {"a": "a", "unknown": None}, lit(1), "rest"
    )
    assert sorted(pivoted_df.collect()) == [(1, 1, 1, 1), (2, 0, 0, 1)]
    assert sorted(unpivot_columns(pivoted_df, ["key"], ["a"]).collect()) == [
        (1, "a", 1),
        (2, "a", 0),
    ]


def test_conform_to_schema_selects_renames_and_casts(spark):
    df = spark.createDataFrame([("7", "x", 1)], "code string, extra string, size int")
    conformed_df = conform_to_schema(
        df, StructType.fromDDL("size double, product long"), {"product": "code"}
    )
    assert conformed_df.dtypes == [("size", "double"), ("product", "bigint")]
    assert conformed_df.collect() == [(1.0, 7)]


def test_predicates_never_return_null(spark):
    df = spark.createDataFrame([("A",), ("b",), (None,)], "code string")
    result = df.select(
        is_member("code", ["A"]),
        is_member("code", [None, "b"]),
        is_member("code", []),
        in_range("code", ("A", "Z")),
    )
    assert result.collect() == [
        (True, False, False, True),
        (False, True, False, False),
        (False, True, False, False),
    ]


def test_text_and_date_functions(spark):
    labels = lit(["a, b", None, "c"])
    date_col = lit(date(2022, 8, 31))
    cases = [
        (amounts.format_amount(lit(Decimal("12345678.905"))), "12345678.91"),
        (amounts.format_amount(lit(Decimal("-0.005"))), "-0.01"),
        (amounts.format_amount(lit(Decimal("-0.004"))), "0.00"),
        (items.format_items(labels), "a, b, , c"),
        (items.category_label(labels), "a, b, c"),
        (array(*items.items_to_columns(labels, "item", 4)), ["a, b", None, "c", None]),
        (items.nth_item(lit("1, 22"), 2), "22"),
        (items.nth_item(lit("1, 22"), 3), ""),
        (dates.truncate_date(date_col, "day"), date(2022, 8, 31)),
        (dates.truncate_date(date_col, "quarter"), date(2022, 7, 1)),
        (struct(*dates.date_parts(date_col).values()), (2022, 3, 8, "August")),
    ]
    columns, expected = zip(*cases)
    assert spark.range(1).select(*columns).first() == expected


def fit_and_assign_tiers(spark, values, **options):
    df = spark.createDataFrame(
        [(Decimal(str(value)),) for value in values], "x decimal(28,4)"
    )
    model = fit_tiers(df, "x", **options)
    return model, [row[0] for row in df.select(model.tier_of("x")).collect()]


def calinski_harabasz_index(clusters):
    values = np.concatenate(clusters)
    within_ss = sum(((cluster - cluster.mean()) ** 2).sum() for cluster in clusters)
    between_ss = ((values - values.mean()) ** 2).sum() - within_ss
    return (
        between_ss / (len(clusters) - 1) / (within_ss / (len(values) - len(clusters)))
    )


def test_tier_scores_match_brute_force_optimum(spark):
    values = [-40, 0, 0, 1, 3, 50, 52, 52, 57, 300, 310]
    model, tiers = fit_and_assign_tiers(spark, values)
    best_scores = {
        tier_count: max(
            calinski_harabasz_index(np.split(np.array(values), split_indices))
            for split_indices in combinations(range(1, len(values)), tier_count - 1)
        )
        for tier_count in range(2, len(set(values)))
    }
    assert model.scores == pytest.approx(best_scores)
    assert_valid_tiers(values, tiers, max(best_scores, key=best_scores.get))


@pytest.mark.parametrize(
    ("values", "wanted", "count"),
    [
        ([7, 7, 9], None, 1),
        ([7, 7, 9], 5, 2),
        ([7], 5, 1),
        ([1000.0001, 1000.0002, 1000.0003, 10**12], 5, 4),
    ],
)
def test_tiering_handles_low_cardinality_input(spark, values, wanted, count):
    assert_valid_tiers(
        values, fit_and_assign_tiers(spark, values, tiers=wanted)[1], count
    )


def test_tiering_converges_on_high_cardinality_input(spark):
    rng = random.Random(4)
    values = [round(rng.lognormvariate(8, 1), 2) for _ in range(5000)]
    assert_valid_tiers(values, fit_and_assign_tiers(spark, values, tiers=5)[1], 5)
