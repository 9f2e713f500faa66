"""Tests for customer similarity search."""

import numpy as np
import pytest

from cartway.operators.baskets import customer_baskets
from cartway.operators.neighbours import find_similar_customers
from cartway.plans.recommendations import approx_similar_customers
from cartway.sources.tables import read_table
from cartway.workspace import checkpoint
from tests.laws import group_rows


def validate_and_score_neighbours(neighbours, baskets):
    """Validate each neighbour list and return total cosine similarity as a fraction of the exact top-5 total."""
    basket_rows = baskets.collect()
    customer_index = {basket.customer_code: i for i, basket in enumerate(basket_rows)}
    products = sorted({item for basket in basket_rows for item in basket["items"]})
    purchases = np.array(
        [np.isin(products, basket["items"]) for basket in basket_rows], float
    )
    scores = (
        purchases
        @ purchases.T
        / np.sqrt(np.outer(purchases.sum(axis=1), purchases.sum(axis=1)))
    )
    np.fill_diagonal(scores, 0)

    neighbour_rows = neighbours.orderBy("neighbour_rank").collect()
    for customer, rows in group_rows(neighbour_rows, "customer_code").items():
        neighbour_indices = [customer_index[row.neighbour_code] for row in rows]
        assert [row.neighbour_rank for row in rows] == [1, 2, 3, 4, 5][
            : len(set(neighbour_indices))
        ]
        assert [row.score for row in rows] == pytest.approx(
            scores[customer_index[customer], neighbour_indices]
        )
        assert rows == sorted(
            rows, key=lambda row: (-round(row.score, 9), row.neighbour_code)
        )
        assert rows[-1].score > 0
    return sum(row.score for row in neighbour_rows) / np.sort(scores)[:, -5:].sum()


def test_neighbours_are_exact_for_small_input(spark, odd_dir):
    baskets = customer_baskets(read_table(spark, odd_dir, "invoice_lines"))
    assert validate_and_score_neighbours(
        approx_similar_customers(spark, odd_dir), baskets
    ) == pytest.approx(1)


def test_small_blocks_still_find_close_neighbours(spark, medium_dir):
    baskets = customer_baskets(read_table(spark, medium_dir, "invoice_lines"))
    assert (
        validate_and_score_neighbours(
            find_similar_customers(baskets, block_size=64), baskets
        )
        >= 0.9
    )


def test_noisy_clusters_across_many_blocks_meet_target_score_ratio(spark):
    rng = np.random.default_rng(0)
    purchases = (rng.random((500, 360)) < 20 / 360).repeat(6, axis=0) | (
        rng.random((3000, 360)) < 20 / 360
    )
    rows = [
        (f"C{i}", np.flatnonzero(vector).tolist())
        for i, vector in enumerate(rng.permutation(purchases))
    ]
    baskets = spark.createDataFrame(rows, "customer_code string, items array<long>")
    assert (
        validate_and_score_neighbours(
            find_similar_customers(baskets, block_size=38), baskets
        )
        >= 0.93
    )
    assert validate_and_score_neighbours(
        find_similar_customers(baskets, block_size=1500, wanted_share=2), baskets
    ) == pytest.approx(1)


def test_customers_with_identical_baskets_are_neighbours(spark):
    rows = [(f"C{i}", [1, 2] if i % 3 else [i]) for i in range(3, 600)]
    baskets = spark.createDataFrame(rows, "customer_code string, items array<long>")
    assert (
        validate_and_score_neighbours(
            find_similar_customers(baskets, block_size=20), baskets
        )
        >= 0.99
    )
