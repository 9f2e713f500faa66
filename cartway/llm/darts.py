"""Weighted word shingles and their DartMinHash signatures (Christiani, 2020).

Darts are points in each shingle's (time, weight) plane, drawn from a hash-seeded Poisson process, so
they are identical for every text. A dart hits a text if it falls below the shingle's weight in that
text. Each dart maps to one signature coordinate, which stores its earliest hit. The probability that
two texts match in a coordinate equals their weighted Jaccard similarity. For n shingles and k
coordinates, the cost is O(n + k log k).
"""

from dataclasses import dataclass
from math import exp, factorial

import numpy as np
import pyarrow as pa

from cartway.llm.batches import CHUNK_ROW_BITS, positions_within_runs, iter_text_chunks
from cartway.llm.words import GOLDEN_GAMMA, mix64, split_words, top_bits

# Poisson(1) CDF scaled to 64 bits. A unit region has more than n darts if its hash is at least entry n.
_POISSON_CDF = [
    np.uint64(2**64 * sum(exp(-1) / factorial(n) for n in range(max_darts + 1)))
    for max_darts in range(14)
]
_NO_DART = np.uint64(2**64 - 1)
_SHINGLE_BITS = 63 - CHUNK_ROW_BITS


@dataclass(frozen=True)
class WeightedSets:
    """``count`` weighted sets as parallel arrays sorted by set index (``owners``); elements are unique per set."""

    count: int
    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray


def build_weighted_shingles(texts: pa.Array, shingle_size: int) -> WeightedSets:
    """Build word shingles weighted by 1 + ln(frequency). A text under ``shingle_size`` words is one shingle."""
    parts = []
    for chunk in iter_text_chunks(texts):
        words = split_words(texts[chunk])
        shingles, starts = words.ngrams(shingle_size)
        word_counts = words.counts()
        short_rows = np.flatnonzero((word_counts > 0) & (word_counts < shingle_size))
        positional_hashes = mix64(
            words.hashes[word_counts[words.owners] < shingle_size]
            + positions_within_runs(word_counts[short_rows]).view(np.uint64)
        )
        shingles = np.append(
            shingles,
            np.add.reduceat(
                positional_hashes,
                np.cumsum(word_counts[short_rows]) - word_counts[short_rows],
            ),
        )
        keys = np.append(words.owners[starts], short_rows) << _SHINGLE_BITS | top_bits(
            shingles, _SHINGLE_BITS
        )
        keys, frequencies = np.unique(keys, return_counts=True)
        parts.append(
            (
                chunk.start + (keys >> _SHINGLE_BITS),
                keys & (2**_SHINGLE_BITS - 1),
                1 + np.log(frequencies),
            )
        )
    return WeightedSets(len(texts), *map(np.concatenate, zip(*parts)))


def compute_dart_signatures(sets: WeightedSets, signature_length: int) -> np.ndarray:
    """Compute a signature of ``signature_length`` bytes per set, each a digest of a coordinate's earliest dart.

    Each element's weight is split into unit-height layers, and each layer into unit-time regions.
    Time advances in increasing steps, only for sets that still have an empty coordinate.
    """
    layer_counts = np.ceil(sets.weights).astype(int)
    layer_offsets = positions_within_runs(layer_counts)
    set_ids = np.repeat(sets.owners, layer_counts)
    residual_weights = np.repeat(sets.weights, layer_counts) - layer_offsets
    layer_hashes = mix64(
        np.repeat(sets.elements, layer_counts).view(np.uint64)
        + layer_offsets.view(np.uint64) * GOLDEN_GAMMA
    )

    earliest = np.full((sets.count, signature_length), _NO_DART)
    start_time = 0
    while len(layer_hashes):
        times = np.arange(start_time, start_time + 1 + start_time // 3, dtype=np.uint64)
        _update_earliest_darts(earliest, layer_hashes, set_ids, residual_weights, times)
        incomplete = (earliest.max(axis=1) == _NO_DART)[set_ids]
        layer_hashes = layer_hashes[incomplete]
        set_ids = set_ids[incomplete]
        residual_weights = residual_weights[incomplete]
        start_time = start_time + len(times)
    return earliest.astype(np.uint8)


def _update_earliest_darts(
    earliest: np.ndarray,
    layer_hashes: np.ndarray,
    set_ids: np.ndarray,
    residual_weights: np.ndarray,
    times: np.ndarray,
):
    """Update ``earliest`` in place with each layer's darts at the integer ``times``, stored as arrival times."""
    region_hashes = mix64((layer_hashes + times[:, None] * GOLDEN_GAMMA).ravel())
    active_regions = np.arange(len(region_hashes))
    dart_regions = []
    darts = []
    for dart_index, threshold in enumerate(_POISSON_CDF):
        remaining = np.flatnonzero(region_hashes >= threshold)
        active_regions = active_regions[remaining]
        region_hashes = region_hashes[remaining]
        dart_regions.append(active_regions)
        darts.append(region_hashes + np.uint64(dart_index))
        if not len(remaining):
            break
    dart_regions = np.concatenate(dart_regions)
    darts = mix64(np.concatenate(darts))
    time_indices = dart_regions // len(layer_hashes)
    layer_indices = dart_regions - time_indices * len(layer_hashes)

    arrival_times = times[time_indices] << np.uint64(48) | darts >> np.uint64(16)
    in_partial_layer = np.flatnonzero((residual_weights < 1)[layer_indices])
    arrival_times[
        in_partial_layer[
            mix64(darts[in_partial_layer]) / 2.0**64
            >= residual_weights[layer_indices[in_partial_layer]]
        ]
    ] = _NO_DART
    signature_length = earliest.shape[1]
    coordinates = (darts.view(np.int64) & 0xFFFF) * signature_length >> 16
    np.minimum.at(
        earliest.ravel(),
        set_ids[layer_indices] * signature_length + coordinates,
        arrival_times,
    )
