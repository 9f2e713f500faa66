"""Sales tiers: k-means on one measure, with a fixed or automatically selected number of tiers.

In one dimension a cluster is a range of values. Spark aggregates the values into a histogram of a
few hundred bins, dynamic programming finds the optimal breaks between bins, and Lloyd iterations
over all values refine the boundaries. The algorithm is deterministic.
"""

from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction
from itertools import pairwise
from math import floor

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from cartway.functions.predicates import all_not_null
from cartway.operators.quantiles import magnitude_bin
from cartway.operators.ranking import with_row_index
from cartway.workspace import checkpoint

_BINS_PER_DOUBLING = 16
_RANK_BINS = 512
_DECIMALS = 4


@dataclass(frozen=True)
class TierModel:
    """Inclusive upper bounds of all tiers but the last, and the score of each candidate tier count."""

    borders: tuple[Decimal, ...]
    scores: dict[int, float]

    @property
    def tier_count(self) -> int:
        return len(self.borders) + 1

    def tier_of(self, measure: str) -> Column:
        """Return each amount's tier, starting at 1 for the lowest, or null for a null amount."""
        return when(all_not_null(measure), _assign_tier(col(measure), self.borders))


def fit_tiers(
    rows: DataFrame, measure: str, tiers: int | None = None, max_tiers: int = 10
) -> TierModel:
    """Fit ``tiers`` tiers to a decimal measure, capped at the number of distinct amounts.

    If ``tiers`` is omitted, select the count from 2 to ``max_tiers`` with the best Calinski-Harabasz
    score. That count stays below the number of distinct amounts, where the score is undefined.
    """
    value_counts = (
        rows.filter(all_not_null(measure)).groupBy(col(measure).alias("amount")).count()
    )
    amounts = checkpoint(value_counts)
    distinct_count = amounts.count()
    max_k = min(tiers, distinct_count) if tiers else min(max_tiers, distinct_count - 1)
    if max_k < 2:
        return TierModel((), {})

    bins = _build_histogram(amounts, distinct_count)
    weight, mean, variance = (
        np.array([row[index] for row in bins], float) for index in range(3)
    )
    fits = _find_optimal_breaks(weight, mean, variance, max_k)
    scores = {
        k: _calinski_harabasz_score(fits[1][0], fits[k][0], weight.sum(), k)
        for k in ([max_k] if tiers else range(2, max_k + 1))
    }
    breaks = fits[max(scores, key=scores.get)][1]
    return TierModel(
        _refine_boundaries(amounts, tuple(bins[start - 1].top for start in breaks)),
        scores,
    )


def _assign_tier(amount: Column, boundaries: tuple[Decimal, ...]) -> Column:
    return sum(((amount > boundary).cast("int") for boundary in boundaries), lit(1))


def _build_histogram(amounts: DataFrame, distinct_count: int) -> list:
    """Collect the weight, mean, variance and maximum of each bin, in ascending order of amount.

    Bins are narrow in both value and rank, to resolve outliers as well as dense regions.
    The bin count is bounded by the two constants and the type's range, regardless of data size.
    """
    amount = col("amount").cast("double")
    count = col("count")
    mean = F.sum(amount * count) / F.sum(count)
    variance = greatest(
        F.sum(amount * amount * count) / F.sum(count) - mean * mean, lit(0.0)
    )
    bins = with_row_index(amounts, ["amount"]).groupBy(
        magnitude_bin(amount, _BINS_PER_DOUBLING),
        F.floor(col("row_index") * _RANK_BINS / distinct_count),
    )
    summary = bins.agg(
        F.sum(count).alias("weight"),
        mean.alias("mean"),
        when(F.count("*") > 1, variance).otherwise(0.0).alias("variance"),
        F.max("amount").alias("top"),
    )
    return sorted(
        summary.select("weight", "mean", "variance", "top").collect(),
        key=lambda b: b.top,
    )


def _find_optimal_breaks(
    weight: np.ndarray, mean: np.ndarray, variance: np.ndarray, max_k: int
) -> dict[int, tuple[float, list[int]]]:
    """Return the minimum SSE and the indices of bins that start a new tier, for 1 to ``max_k`` tiers."""
    bin_count = len(weight)
    segment_sse = np.full((bin_count, bin_count), np.inf)
    for start in range(bin_count):
        tail_weight = weight[start:]
        offset = mean[start:] - mean[start]
        sum_squares = np.cumsum(tail_weight * (offset**2 + variance[start:]))
        segment_sse[start, start:] = sum_squares - np.cumsum(
            tail_weight * offset
        ) ** 2 / np.cumsum(tail_weight)

    min_sse, breaks = segment_sse[0], [[] for _ in range(bin_count)]
    fits = {1: (min_sse[-1], [])}
    for k in range(2, max_k + 1):
        candidate_sse = min_sse[:-1, None] + segment_sse[1:]
        min_sse = candidate_sse.min(axis=0)
        breaks = [
            [*breaks[prev_end], int(prev_end) + 1]
            for prev_end in candidate_sse.argmin(axis=0)
        ]
        fits[k] = (min_sse[-1], breaks[-1])
    return fits


def _calinski_harabasz_score(
    total_sse: float, within_sse: float, rows: float, tiers: int
) -> float:
    """Return the ratio of between-tier to within-tier dispersion, each per degree of freedom."""
    if within_sse <= 0:
        return float("inf")
    return float((total_sse - within_sse) / (tiers - 1) / (within_sse / (rows - tiers)))


def _refine_boundaries(
    amounts: DataFrame, boundaries: tuple[Decimal, ...]
) -> tuple[Decimal, ...]:
    """Move each boundary to the midpoint of the adjacent tier means until assignments converge."""
    last_valid_boundaries = boundaries
    while True:
        summary = amounts.groupBy(_assign_tier(col("amount"), boundaries)).agg(
            F.sum(col("amount") * col("count")).alias("total"),
            F.sum("count").alias("weight"),
            F.min("amount").alias("bottom"),
            F.max("amount").alias("top"),
        )
        tiers = sorted(summary.collect())
        if len(tiers) <= len(boundaries):
            # The last update emptied a tier; fall back to the boundaries with no empty tiers.
            return last_valid_boundaries
        last_valid_boundaries = boundaries
        means = [Fraction(tier.total) / tier.weight for tier in tiers]
        boundaries = tuple(
            Decimal(floor((low + high) / 2 * 10**_DECIMALS)).scaleb(-_DECIMALS)
            for low, high in pairwise(means)
        )
        if all(
            low.top <= boundary < high.bottom
            for boundary, (low, high) in zip(boundaries, pairwise(tiers))
        ):
            return boundaries
