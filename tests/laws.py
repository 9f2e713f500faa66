"""Brute-force invariant checks for problems with multiple valid solutions."""

import math
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return groups


def pairwise_distances(points, centroids):
    return np.linalg.norm(np.asarray(points)[:, None] - np.asarray(centroids), axis=2)


def assert_converged(points, centroids, member_counts=None):
    """Assert that each centroid is the mean of its nearest points, or an unavoidable duplicate of one."""
    unique_centroids, first_indices = np.unique(
        np.round(centroids, 11), axis=0, return_index=True
    )
    assert len(unique_centroids) == min(len(centroids), len(np.unique(points, axis=0)))
    cluster_ids = np.sort(first_indices)
    assignments = cluster_ids[
        pairwise_distances(points, centroids[cluster_ids]).round(11).argmin(axis=1)
    ]
    for cluster_id in cluster_ids:
        assert points[assignments == cluster_id].mean(axis=0) == pytest.approx(
            centroids[cluster_id], abs=1e-9
        )
    if member_counts is not None:
        assert list(np.bincount(assignments, minlength=len(centroids))) == list(
            member_counts
        )


def assert_min_cost_assignment(costs, assignments, capacity, tolerance=1e-9):
    """Assert that no cluster is empty or over capacity, and no cycle or path of moves lowers the total cost."""
    num_clusters = costs.shape[1]
    cluster_sizes = np.bincount(assignments, minlength=num_clusters)
    assert 1 <= cluster_sizes.min() and cluster_sizes.max() <= capacity
    cost_deltas = costs - costs[np.arange(len(assignments)), assignments][:, None]
    move_costs = (
        np.array(
            [
                cost_deltas[assignments == cluster_id].min(axis=0)
                for cluster_id in range(num_clusters)
            ]
        )
        + tolerance
    )
    for via in range(num_clusters):
        move_costs = np.minimum(move_costs, move_costs[:, [via]] + move_costs[via])
    assert move_costs.diagonal().min() >= 0
    assert (move_costs[:, cluster_sizes < capacity] >= 0).all()


def assert_labelled_by_lowest_member(territory):
    """Assert that cluster labels are ``<salesman>_<n>``, numbered from 0 by lowest customer code."""
    sorted_stops = sorted(territory, key=lambda stop: stop.customer_code)
    labels = list(dict.fromkeys(stop.cluster_label for stop in sorted_stops))
    assert labels == [
        f"{sorted_stops[0].salesman_code}_{index}" for index in range(len(labels))
    ]


def nearest_neighbour_path(locations):
    """Return the codes of ``{code: (latitude, longitude)}`` in nearest-neighbour order."""
    path = [min(locations)]
    while unvisited := locations.keys() - set(path):
        lat, lon = locations[path[-1]]
        offsets = {
            code: (locations[code][0] - lat, locations[code][1] - lon)
            for code in unvisited
        }
        path.append(min((y * y + x * x, code) for code, (y, x) in offsets.items())[1])
    return path


def path_length(path, locations):
    return sum(math.dist(locations[src], locations[dst]) for src, dst in pairwise(path))


def extract_validated_path(route, locations):
    """Validate a route's sequence IDs, stop count and leg distances, and return its codes in visit order."""
    stops = sorted(route, key=lambda stop: stop.sequence_id)
    path = [stop.customer_code for stop in stops]
    assert Counter(path) == Counter(list(locations))
    assert [stop.sequence_id for stop in stops] == list(range(len(stops)))
    assert {stop.stop_count for stop in stops} == {len(stops)}
    expected_distances = [0, *[path_length(leg, locations) for leg in pairwise(path)]]
    assert [stop.leg_distance for stop in stops] == pytest.approx(
        expected_distances, abs=1e-12
    )
    return path


def assert_two_opt_optimal(path, locations):
    """Assert that the path is no longer than the greedy path and that no segment reversal shortens it."""
    length = path_length(path, locations)
    assert length <= path_length(nearest_neighbour_path(locations), locations) + 1e-9
    for start, end in combinations(range(len(path) + 1), 2):
        candidate_path = path[:start] + path[start:end][::-1] + path[end:]
        assert path_length(candidate_path, locations) >= length - 1e-9


def assert_valid_tiers(amounts, tiers, num_tiers):
    """Assert that tiers 1 to ``num_tiers`` are non-empty and ascending, with each amount nearest its tier's mean."""
    amounts, tiers = np.array(amounts, float), np.array(tiers)
    assert sorted(set(tiers)) == list(range(1, num_tiers + 1))
    groups = [amounts[tiers == tier] for tier in range(1, num_tiers + 1)]
    assert all(low.max() < high.min() for low, high in pairwise(groups))
    distances = np.abs(amounts[:, None] - [group.mean() for group in groups])
    assert (
        distances[np.arange(len(amounts)), tiers - 1] <= distances.min(axis=1) + 1e-7
    ).all()
