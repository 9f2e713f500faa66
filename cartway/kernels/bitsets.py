"""Itemset mining and counting within a tile of baskets, using per-item bitsets with one bit per basket."""

import operator
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def mine_frequent_itemsets(
    baskets: pa.ChunkedArray, min_count: int, max_length: float
) -> Iterator[list]:
    """Yield each sorted itemset of up to ``max_length`` items found in at least ``min_count`` baskets."""
    item_counts = pc.value_counts(pc.list_flatten(baskets))
    frequent_items = item_counts.field("values").filter(
        pc.greater_equal(item_counts.field("counts"), min_count)
    )
    stack = [
        ([], sorted(_build_item_bitsets(baskets, frequent_items.to_pylist()).items()))
    ]
    while stack:
        prefix, extensions = stack.pop()
        if not extensions or len(prefix) >= max_length:
            continue
        (item, bits), *remaining = extensions
        yield [*prefix, item]
        intersections = [(other, bits & other_bits) for other, other_bits in remaining]
        frequent = [
            (other, shared_bits)
            for other, shared_bits in intersections
            if shared_bits.bit_count() >= min_count
        ]
        stack += [(prefix, remaining), ([*prefix, item], frequent)]


def count_itemsets(baskets: pa.ChunkedArray, itemsets: list[list]) -> list[int]:
    """Count the baskets that contain each itemset."""
    bitsets = _build_item_bitsets(
        baskets, {item for itemset in itemsets for item in itemset}
    )
    return [
        reduce(operator.and_, map(bitsets.get, itemset)).bit_count()
        for itemset in itemsets
    ]


def _build_item_bitsets(baskets: pa.ChunkedArray, items: Iterable) -> dict[Any, int]:
    flat_items = pc.list_flatten(baskets)
    target_items = pa.array(items, flat_items.type)
    item_indices = np.asarray(
        pc.index_in(flat_items, target_items).fill_null(len(target_items))
    )
    # Items that were not requested map to an extra last row, which is discarded.
    membership = np.zeros((len(target_items) + 1, len(baskets)), bool)
    membership[item_indices, np.asarray(pc.list_parent_indices(baskets))] = True
    packed = np.packbits(membership, axis=1)
    return {
        item: int.from_bytes(row, "big")
        for item, row in zip(target_items.to_pylist(), packed)
    }
