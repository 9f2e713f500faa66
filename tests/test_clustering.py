"""Tests for capacity-constrained clustering against invariants and brute-force results."""

import random
from collections import Counter
from itertools import combinations, product
from math import ceil, dist

import numpy as np
import pytest
from hypothesis import settings
from hypothesis import strategies as st
from cartway.plans import routes
from cartway.plans.recommendations_sql import PRODUCT_RECOMMENDATIONS
from cartway.plans.routes_sql import TERRITORY_STOPS
from tests import laws
from tests.comparing import run_sql

GRID_POINTS = st.lists(
    st.tuples(st.integers(0, 3), st.integers(0, 3)), min_size=1, max_size=30
)


def dense(rows, features):
    vectors = [
        dict(zip(row.features, row.asDict().get("weights") or [1] * 99)) for row in rows
    ]
    return np.array(
        [[vector.get(feature, 0) for feature in features] for vector in vectors], float
    )


@pytest.fixture(scope="module", params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def shops(data_dir):
    rows = run_sql(data_dir, TERRITORY_STOPS).to_pylist()
    return {row["customer_code"]: row for row in rows if row["stop_status"] == "routed"}


@pytest.fixture(scope="module")
def clustered(spark, data_dir):
    return routes.balanced_clusters(spark, data_dir).collect()


def parse_product_codes(shop):
    return [int(code) for code in shop["product_codes"].split(", ")]


def get_stop_coordinates(stops, shops):
    codes = [stop.customer_code for stop in stops]
    return {code: (shops[code]["latitude"], shops[code]["longitude"]) for code in codes}


def test_balanced_clusters_use_published_centroids(spark, data_dir, shops, clustered):
    assert sorted(stop.customer_code for stop in clustered) == sorted(shops)
    centroid_rows = laws.group_rows(
        routes.territory_centres(spark, data_dir).collect(), "salesman_code"
    )
    for salesman, stops in laws.group_rows(clustered, "salesman_code").items():
        products = sorted({row.product_code for row in centroid_rows[salesman]})
        points = np.array(
            [
                np.isin(products, parse_product_codes(shops[s.customer_code]))
                for s in stops
            ],
            float,
        )
        cluster_count = ceil(len(stops) / 45)
        centroids = np.zeros((cluster_count, len(products)))
        member_counts = np.zeros(cluster_count)
        for row in centroid_rows[salesman]:
            centroids[row.centre_no, products.index(row.product_code)] = row.weight
            member_counts[row.centre_no] = row.member_count
        laws.assert_converged(points, centroids, member_counts)
        assignments = np.array([stop.centre_no for stop in stops])
        laws.assert_min_cost_assignment(
            laws.pairwise_distances(points, centroids), assignments, 45
        )
        laws.assert_labelled_by_lowest_member(stops)


def test_geographic_clusters(spark, data_dir, shops):
    result = routes.geographic_clusters(spark, data_dir).collect()
    assert sorted(stop.customer_code for stop in result) == sorted(shops)
    for stops in laws.group_rows(result, "salesman_code").values():
        centroid_by_label = {
            s.cluster_label: (s.centre_latitude, s.centre_longitude) for s in stops
        }
        points = np.array(list(get_stop_coordinates(stops, shops).values()))
        centroids = np.array(list(centroid_by_label.values()))
        assert len(centroids) == stops[0].cluster_count == ceil(len(stops) / 45)
        laws.assert_converged(points, centroids)
        assignments = np.array(
            [list(centroid_by_label).index(stop.cluster_label) for stop in stops]
        )
        laws.assert_min_cost_assignment(
            laws.pairwise_distances(points, centroids), assignments, 45
        )
        laws.assert_labelled_by_lowest_member(stops)


def get_buyer_counts_and_top_product(stops, shops):
    buyer_counts = Counter(
        item
        for stop in stops
        for item in parse_product_codes(shops[stop.customer_code])
    )
    return buyer_counts, min(buyer_counts, key=lambda item: (-buyer_counts[item], item))


def test_cluster_profiles(spark, data_dir, shops, clustered):
    expected = []
    for label, stops in laws.group_rows(clustered, "cluster_label").items():
        buyer_counts, top_product = get_buyer_counts_and_top_product(stops, shops)
        expected += [
            (
                label,
                item,
                stops[0].salesman_code,
                len(stops),
                count,
                count / len(stops),
                item == top_product,
            )
            for item, count in buyer_counts.items()
        ]
    assert sorted(routes.cluster_profiles(spark, data_dir).collect()) == sorted(
        expected
    )


def test_cluster_route_lengths(spark, data_dir, shops, clustered):
    clusters = laws.group_rows(clustered, "cluster_label")
    result = routes.cluster_route_lengths(spark, data_dir).collect()
    assert sorted(route.cluster_label for route in result) == sorted(clusters)
    for route in result:
        coordinates = get_stop_coordinates(clusters[route.cluster_label], shops)
        path = laws.nearest_neighbour_path(coordinates)
        assert route[2:6] == (
            shops[path[0]]["territory_size"],
            len(path),
            path[0],
            path[-1],
        )
        assert route.route_length == pytest.approx(laws.path_length(path, coordinates))


def test_cluster_stop_distances(spark, data_dir, shops, clustered):
    coordinates = get_stop_coordinates(clustered, shops)
    expected = {
        (label, origin, destination): dist(
            coordinates[origin], coordinates[destination]
        )
        for label, stops in laws.group_rows(clustered, "cluster_label").items()
        for origin, destination in combinations(
            sorted(stop.customer_code for stop in stops), 2
        )
    }
    result = routes.cluster_stop_distances(spark, data_dir).collect()
    assert {row[:3]: row.distance for row in result} == pytest.approx(expected)


def test_visit_routes(spark, data_dir, shops, clustered):
    recommendation_rows = run_sql(data_dir, PRODUCT_RECOMMENDATIONS).to_pylist()
    recommendations = {
        (rec["input_code"], rec["rec_rank"]): rec for rec in recommendation_rows
    }
    expected = []
    for label, stops in laws.group_rows(clustered, "cluster_label").items():
        (_, top_product), coordinates = get_buyer_counts_and_top_product(
            stops, shops
        ), get_stop_coordinates(stops, shops)
        for (stop_index, code), rank in product(
            enumerate(laws.nearest_neighbour_path(coordinates)), range(1, 11)
        ):
            rec = recommendations[top_product, rank]
            labels = [
                rec[f"input_{field}"] for field in ("name", "category", "subcategory")
            ]
            visit = (
                code,
                rank,
                stops[0].salesman_code,
                *coordinates[code],
                label,
                stop_index,
            )
            expected.append((*visit, top_product, *labels, rec["product_code"]))
    assert sorted(routes.visit_routes(spark, data_dir).collect()) == sorted(expected)
