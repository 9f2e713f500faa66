"""A generative label model that estimates each voter's accuracy from the agreement between voters.

Votes are conditioned on a latent class. Given the class, a vote may also depend on one other vote,
along the strong edges of the maximum mutual information spanning tree (Chow and Liu, 1968), so
correlated voters are not double-counted. Expectation-maximization fits the edges and probabilities on
a table with one row per vote pattern, whose size is bounded by the voter count, not the corpus size.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from cartway.llm.linear import sigmoid
from cartway.llm.voters import Voter

_EM_ITERATIONS = 100
_BASE_RATE = 0.01
# Weaker correlation is attributed to the latent class. Unrestricted edges could explain away the class signal.
_MIN_CORRELATION = 0.5
# Agreement alone cannot identify which class is toxic. A fraction of each pattern's rows is anchored
# to its known labels; for unlabelled patterns, a much smaller fraction is anchored to the voters' trust.
_HELD_TO_LABELS, _HELD_TO_TRUST = 0.5, 0.05


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model.

    ``posteriors`` maps each vote pattern to the probability of toxicity. A voter's accuracy is the
    mean of that probability over the texts where it fires. ``correlations`` holds the within-class
    correlation of each pair of voters that the model treats as dependent.
    """

    toxic_share: float
    posteriors: dict[int, float]
    accuracies: dict[str, float]
    correlations: dict[tuple[str, str], float]


def fit_label_model(
    voters: Sequence[Voter], pattern_counts: Sequence[tuple[int, int, int, int]]
) -> LabelModel:
    """Fit the model on tuples of (vote pattern, row count, labelled count, toxic label count)."""
    if not pattern_counts:
        return LabelModel(_BASE_RATE, {}, {}, {})
    patterns, n_rows, n_labelled, n_toxic = np.array(
        sorted(map(tuple, pattern_counts)), np.int64
    ).T
    vote_matrix = patterns[:, None] >> np.arange(len(voters)) & 1
    prior = 1 - (1 - _BASE_RATE) * np.prod(
        1 - vote_matrix * [voter.trust for voter in voters], axis=1
    )
    toxic_prob = anchor = (n_toxic + prior) / (n_labelled + 1)
    anchor_weight = np.where(n_labelled > 0, _HELD_TO_LABELS, _HELD_TO_TRUST)
    for _ in range(_EM_ITERATIONS):
        expected_toxic = n_toxic + (n_rows - n_labelled) * toxic_prob
        joint = _compute_joint_counts(
            vote_matrix, np.stack([n_rows - expected_toxic, expected_toxic])
        )
        parents = _build_dependency_tree(joint)
        posterior = _compute_posterior(vote_matrix, joint, parents)
        toxic_prob = anchor_weight * anchor + (1 - anchor_weight) * posterior

    positives = n_rows @ vote_matrix
    true_positives = (n_rows * posterior) @ vote_matrix
    return LabelModel(
        toxic_share=float(n_rows @ posterior / n_rows.sum()),
        posteriors=dict(zip(patterns.tolist(), posterior.tolist())),
        accuracies={
            voter.name: float(true_positives[i] / positives[i])
            for i, voter in enumerate(voters)
            if positives[i]
        },
        correlations={
            (voters[parent].name, voters[child].name): _pooled_correlation(
                joint[:, child, parent]
            )
            for child, parent in parents.items()
            if positives[child] and positives[parent]
        },
    )


def _compute_joint_counts(
    vote_matrix: np.ndarray, class_counts: np.ndarray
) -> np.ndarray:
    """Return smoothed expected counts indexed by (class, voter i, voter j, vote of i, vote of j)."""
    voter_count = vote_matrix.shape[1]
    one_hot = (
        np.stack([1 - vote_matrix, vote_matrix], axis=2)
        .reshape(len(vote_matrix), -1)
        .astype(float)
    )
    counts = np.stack([(one_hot.T * weights) @ one_hot for weights in class_counts])
    class_priors = (class_counts.sum(axis=1) + _BASE_RATE) / class_counts.sum()
    counts += 0.05 * class_priors[:, None, None]
    return counts.reshape(2, voter_count, 2, voter_count, 2).transpose(0, 1, 3, 2, 4)


def _build_dependency_tree(joint: np.ndarray) -> dict[int, int]:
    """Map each dependent voter to its parent, using Prim's algorithm on mutual information."""
    independent = (
        joint.sum(3, keepdims=True)
        * joint.sum(4, keepdims=True)
        / joint.sum((3, 4), keepdims=True)
    )
    mutual_info = (joint * np.log(joint / independent)).sum((0, 3, 4))
    parents = {}
    while len(visited := [0, *parents]) < len(mutual_info):
        edge_weights = mutual_info[visited]
        edge_weights[:, visited] = -np.inf
        parent, child = divmod(int(edge_weights.argmax()), len(mutual_info))
        parents[child] = visited[parent]
    return {
        child: parent
        for child, parent in parents.items()
        if abs(_pooled_correlation(joint[:, child, parent])) >= _MIN_CORRELATION
    }


def _compute_posterior(
    vote_matrix: np.ndarray, joint: np.ndarray, parents: dict[int, int]
) -> np.ndarray:
    log_probs = np.log(joint[:, 0, 0].sum(axis=(1, 2)))[:, None]
    for voter, votes in enumerate(vote_matrix.T):
        if voter in parents:
            counts = joint[:, voter, parents[voter]]
            parent_votes = vote_matrix[:, parents[voter]]
        else:
            counts = joint[:, voter, voter].sum(axis=2, keepdims=True)
            parent_votes = 0
        log_probs = (
            log_probs
            + np.log(counts / counts.sum(axis=1, keepdims=True))[:, votes, parent_votes]
        )
    return sigmoid(log_probs[1] - log_probs[0])


def _pooled_correlation(counts: np.ndarray) -> float:
    """Compute the pooled within-class correlation of two votes from one 2 x 2 contingency table per class."""
    totals = counts.sum((1, 2))
    variances = [(counts.sum(axis).prod(axis=1) / totals).sum() for axis in (1, 2)]
    return float((np.linalg.det(counts) / totals).sum() / np.sqrt(np.prod(variances)))
