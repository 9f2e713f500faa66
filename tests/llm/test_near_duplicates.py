"""Tests for near-duplicate clustering against all-pairs comparison, plus signatures and connected components."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from cartway.llm import queries
from cartway.llm.darts import WeightedSets, compute_dart_signatures
from cartway.llm.linking import connected_components
from cartway.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    find_duplicate_classes,
)
from tests.llm.made_up import (
    documents,
    apply_random_edits,
    collect_retained_rows,
    generate_text,
)


def shingle_weights(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    counts = Counter(
        tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()} or {
        text or "": 1
    }


def brute_force_duplicate_clusters(rows):
    weights, labels = [shingle_weights(text) for _, text in rows], list(
        range(len(rows))
    )
    totals = [sum(doc_weights.values()) for doc_weights in weights]
    for a, b in combinations(range(len(rows)), 2):
        intersection = sum(
            min(weights[a][shingle], weights[b][shingle])
            for shingle in weights[a].keys() & weights[b].keys()
        )
        if (
            labels[a] != labels[b]
            and intersection / (totals[a] + totals[b] - intersection) >= 0.8 - 1e-9
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    members = {
        label: [
            doc_id for (doc_id, _), doc_label in zip(rows, labels) if doc_label == label
        ]
        for label in set(labels)
    }
    return Counter(
        (doc_id, min(set(members[label]) - {None}, default=None), len(members[label]))
        for (doc_id, _), label in zip(rows, labels)
    )


@pytest.mark.parametrize("size", [1, 20, 3000])
def test_signature_collision_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    weights = rng.uniform(0.2, 3, (40, 2, size))
    elements = np.repeat(rng.integers(2**54, size=(40, 1, size)), 2, axis=1)
    sets = WeightedSets(
        80, np.repeat(np.arange(80), size), elements.ravel(), weights.ravel()
    )
    signatures = compute_dart_signatures(sets, 192).reshape(40, 2, -1)
    errors = (signatures[:, 0] == signatures[:, 1]).mean(axis=1) - weights.min(1).sum(
        1
    ) / weights.max(1).sum(1)
    assert abs(errors.mean()) < 0.02 and errors.std() < 0.05


def test_clusters_match_brute_force_when_groups_span_many_tiles(spark):
    rng = random.Random(0)
    dense_base = generate_text(rng, 200)
    sparse_base = generate_text(rng, 120)
    passage = generate_text(rng, 80)
    long_text = generate_text(rng, 20_000)
    chain = [generate_text(rng, 150)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [apply_random_edits(rng, dense_base, 1) for _ in range(60)] + [
        apply_random_edits(rng, sparse_base, rng.randint(1, 4)) for _ in range(60)
    ]
    texts += [
        f"{passage} {generate_text(rng, rng.randint(5, 40))}" for _ in range(40)
    ] + [generate_text(rng, 50) for _ in range(30)]
    texts += (
        chain
        + [dense_base] * 40
        + [
            long_text,
            apply_random_edits(rng, long_text, 50),
            long_text[:3000],
            f"{passage} " * 30,
        ]
    )
    texts += [None, "", "?!", "?!", "...", "Two words", "two, WORDS", "words two"]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts, -5),
        (0, texts[5]),
        (0, generate_text(rng, 30)),
        (None, dense_base),
        (None, generate_text(rng, 30)),
    ]
    clusters_df = find_duplicate_classes(
        documents(spark, rows), NearDuplicateConfig(tile_nodes=16, tile_bytes=20_000)
    )
    assert Counter(map(tuple, clusters_df.collect())) == brute_force_duplicate_clusters(
        rows
    )


def test_query_matches_brute_force(spark, small_dir):
    rows = (
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = queries.near_duplicate_classes(spark, small_dir).collect()
    assert Counter(map(tuple, actual)) == brute_force_duplicate_clusters(rows)


def test_retains_one_row_per_cluster(spark):
    rng = random.Random(1)
    a, b, c = (generate_text(rng, 100) for _ in range(3))
    rows = [
        (5, a),
        (3, a + " more"),
        (None, a),
        (5, b),
        (5, b),
        (9, b),
        (None, c),
        (7, None),
        (8, ""),
    ]
    docs = documents(spark, rows)
    assert collect_retained_rows(drop_near_duplicates(docs), docs) == [
        (3, a + " more"),
        (5, b),
        (7, None),
        (None, c),
    ]


def test_connected_components_of_shuffled_chain(spark):
    nodes = random.Random(2).sample(range(40), 40)
    edges_df = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (50, 51), (60, 60)], "node long, root long"
    )
    assert dict(connected_components(edges_df).collect()) == {
        **dict.fromkeys(range(1, 40), 0),
        51: 50,
    }
