"""Dense conversion, cosine similarity and top-k selection for the sparse vectors that Spark shuffles.

A sparse vector is a row with an array of ``features`` and, optionally, an array of their ``weights``.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def distinct_features(*tiles: pa.Table) -> np.ndarray:
    """Return the sorted distinct features across all tiles."""
    return np.unique(
        np.concatenate([pc.list_flatten(tile["features"]) for tile in tiles])
    )


def to_dense(tile: pa.Table, features: np.ndarray) -> np.ndarray:
    """Build a dense matrix with one row per vector and one column per feature. Weights default to 1."""
    matrix = np.zeros((tile.num_rows, len(features)))
    rows = np.asarray(pc.list_parent_indices(tile["features"]))
    columns = np.searchsorted(features, pc.list_flatten(tile["features"]))
    has_weights = "weights" in tile.column_names
    matrix[rows, columns] = (
        np.asarray(pc.list_flatten(tile["weights"])) if has_weights else 1.0
    )
    return matrix


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise cosine similarities between left and right rows; 0 where either is all zeros."""
    norms = np.sqrt(np.outer((left * left).sum(axis=1), (right * right).sum(axis=1)))
    norms[norms == 0] = np.inf
    return np.clip(left @ right.T / norms, -1.0, 1.0) + 0.0


def top_k_per_row(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices of each row's top ``k`` finite scores, breaking ties by lowest column."""
    k = min(k, scores.shape[1])
    cutoff = np.partition(scores, -k, axis=1)[:, [-k]]
    rows, columns = np.nonzero((scores >= cutoff) & np.isfinite(scores))
    order = np.lexsort((columns, -scores[rows, columns], rows))
    rank_in_row = np.arange(len(rows)) - np.searchsorted(rows, rows)
    selected = order[rank_in_row < k]
    return rows[selected], columns[selected]


def top_k_similar_sets(
    membership: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row of a binary matrix, find up to ``k`` overlapping nearest neighbours by cosine similarity.

    Returns row indices, neighbour indices and similarities, excluding self-matches. Intersection
    sizes are integers, so float32 represents them exactly.
    """
    rows = np.arange(len(membership))
    sizes = membership.sum(axis=1)
    matrix = membership.astype(np.float32)
    overlaps = matrix @ matrix.T
    np.fill_diagonal(overlaps, 0)
    scores = overlaps * overlaps / sizes.astype(np.float32)
    pairs = []
    for _ in range(k):
        nearest = scores.argmax(axis=1)
        has_overlap = scores[rows, nearest] > 0
        pairs.append((rows[has_overlap], nearest[has_overlap]))
        scores[rows, nearest] = 0
    sources, neighbours = map(np.concatenate, zip(*pairs))
    return (
        sources,
        neighbours,
        overlaps[sources, neighbours] / np.sqrt(sizes[sources] * sizes[neighbours]),
    )
