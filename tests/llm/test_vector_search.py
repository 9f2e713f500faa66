"""Tests for nearest-neighbour search against a brute-force reference."""

import numpy as np
import pytest

from cartway.llm.vector_search import (
    Quantised,
    find_nearest_neighbours,
    iter_dot_product_bounds,
)

SCHEMA = "vec_id long, embedding array<float>, score string, dimension string"


def table(spark, vectors):
    return spark.createDataFrame(
        [(vec_id, vector, "extra", "extra") for vec_id, vector in vectors], SCHEMA
    )


@pytest.mark.parametrize("dimension", [1, 64, 2000])
def test_bounds_contain_exact_dot_products(dimension):
    rng = np.random.default_rng(dimension)
    left = rng.uniform(-1, 1, (30, dimension))
    right = rng.uniform(-1, 1, (200, dimension)) * 10.0 ** rng.integers(
        -30, 1, (200, 1)
    )
    [(_, lower, upper)] = iter_dot_product_bounds(
        Quantised.of(left), Quantised.of(right)
    )
    assert (lower <= left @ right.T).all() and (left @ right.T <= upper).all()


@pytest.mark.parametrize("block_values", [600, 1 << 21])
def test_neighbours_match_brute_force_on_edge_cases(spark, block_values):
    rng = np.random.default_rng(0)
    matrix = (
        rng.normal(size=(300, 8)) * rng.choice([1e-3, 1, 1, 50], (300, 1))
    ).astype(np.float32)
    matrix[100:200] = matrix[5]
    matrix[7] *= np.float32(1e30)
    valid_vectors = {
        **dict(enumerate(matrix.tolist(), -20)),
        400: [1.0, 2.0],
        401: [-3.0, 1.0],
        405: [1.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0] * 8,
        [1.0] * 7 + [None],
        [1.0] * 7 + [np.nan],
        [1.0] * 7 + [-np.inf],
    ]
    rows = [
        *valid_vectors.items(),
        *zip(range(500, 600, 5), invalid_vectors),
        (None, valid_vectors[0]),
        (0, valid_vectors[0]),
        (401, [9.0, 9.0]),
    ]
    vectors_df = table(spark, rows)

    expected = []
    for query_id, query_vector in valid_vectors.items():
        candidates = [
            (vec_id, vector)
            for vec_id, vector in valid_vectors.items()
            if vec_id != query_id and len(vector) == len(query_vector)
        ]
        top_k = sorted(
            (-np.multiply(query_vector, vector).sum(), vec_id)
            for vec_id, vector in candidates
        )[:7]
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
            if query_id % 5 == 0
        ]
    neighbours_df = find_nearest_neighbours(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, 7, block_values
    )
    assert sorted(map(tuple, neighbours_df.collect())) == expected


def test_returns_no_rows_when_either_input_is_empty(spark):
    vectors_df = table(spark, [(1, [1.0]), (2, [2.0])])
    empty_df = table(spark, [])
    assert (
        find_nearest_neighbours(vectors_df, empty_df).collect()
        == find_nearest_neighbours(empty_df, vectors_df).collect()
        == []
    )
