"""Frequent itemset mining with the two-pass SON algorithm (Savasere, Omiecinski and Navathe, VLDB 1995).

Baskets are randomly partitioned into tiles. A globally frequent itemset is frequent in at least one
tile, so the locally frequent itemsets form a complete candidate set, which a second pass counts
exactly. Parallelism scales with the number of baskets, regardless of product skew. MLlib's
FP-growth instead builds one tree per frequent item, so a best seller ends up in a single task.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from math import ceil, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, size, when
from pyspark.sql.types import StructType

from cartway.functions.amounts import as_fraction, ratio_at_least
from cartway.kernels.bitsets import count_itemsets, mine_frequent_itemsets
from cartway.operators.partitions import repartition_by_keys
from cartway.operators.tiles import (
    Columns,
    apply_to_cogrouped_tiles,
    apply_to_tiles,
    explode_tiles,
    with_tiles,
)

BASKETS_PER_TILE = 20_000
MAX_BROADCAST_CANDIDATES = 500_000


def frequent_itemsets(
    baskets: DataFrame,
    min_support: float | Fraction,
    by: Sequence[str] = (),
    min_baskets: int = 1,
    max_length: int | None = None,
    tile_size: int = BASKETS_PER_TILE,
    broadcast_candidates: int = MAX_BROADCAST_CANDIDATES,
) -> DataFrame:
    """Find all sets of ``items``, of any size, that occur in at least ``min_support`` of a group's baskets.

    The result includes ``basket_count`` and the group's ``total_baskets``. Groups with fewer than
    ``min_baskets`` are skipped. A frequent itemset of n items has 2 ** n frequent subsets, so callers
    can set ``max_length`` as a guard: if a longer itemset is frequent across a group, the job fails
    instead of truncating the result. ``baskets`` is read more than once, so it should be checkpointed.

    Candidates are broadcast if there are at most ``broadcast_candidates``; otherwise they are
    cogrouped with the tiles in a shuffle. Neither this threshold nor ``tile_size`` affects the result.
    """
    tiled = with_tiles(baskets, by, "invoice_number", tile_size).select(
        *_tile_keys(by), "items"
    )
    tiled = tiled.filter(col("group_size") >= min_baskets)
    local_itemsets = _mine_tiles(
        tiled,
        by,
        as_fraction(min_support),
        inf if max_length is None else max_length + 1,
    )
    candidates = local_itemsets.drop("tile").distinct()
    collected_candidates = candidates.limit(broadcast_candidates + 1).toArrow()
    if collected_candidates.num_rows <= broadcast_candidates:
        partial_counts = _count_per_partition(
            baskets.select(*by, "items"), collected_candidates, candidates.schema, by
        )
    else:
        partial_counts = _count_per_tile(tiled, candidates, by)

    total_counts = partial_counts.groupBy(
        *by, "items", col("group_size").alias("total_baskets")
    ).agg(F.sum("basket_count").alias("basket_count"))
    is_frequent = ratio_at_least(col("basket_count"), col("total_baskets"), min_support)
    if max_length is not None:
        length_error = raise_error(
            lit(f"A frequent itemset exceeds {max_length} items; raise the support")
        )
        is_frequent = when(
            is_frequent & (size("items") > max_length), length_error
        ).otherwise(is_frequent)
    return total_counts.filter(is_frequent)


def _tile_keys(by: Sequence[str]) -> list[str]:
    return [*by, "group_size", "tile_count", "tile"]


def _mine_tiles(
    tiled: DataFrame, by: Sequence[str], support: Fraction, max_length: float
) -> DataFrame:
    def mine_tile(tile: pa.Table) -> Columns:
        return {
            "items": list(
                mine_frequent_itemsets(
                    tile["items"], max(1, ceil(support * tile.num_rows)), max_length
                )
            )
        }

    return apply_to_tiles(
        tiled,
        _tile_keys(by),
        mine_tile,
        f"items {tiled.schema['items'].dataType.simpleString()}",
    )


def _count_per_partition(
    baskets: DataFrame, candidates: pa.Table, schema: StructType, by: Sequence[str]
) -> DataFrame:
    """Broadcast the candidates and count their occurrences in each partition of ``baskets``."""
    candidates_bc = baskets.sparkSession.sparkContext.broadcast(candidates)

    def count_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        candidates_by_group = _row_indices_by_group(candidates_bc.value, by)
        itemsets = candidates_bc.value["items"].to_pylist()
        counts = np.zeros(len(itemsets), np.int64)
        for batch in batches:
            for group_key, row_indices in _row_indices_by_group(batch, by).items():
                if candidate_indices := candidates_by_group.get(group_key):
                    counts[candidate_indices] += count_itemsets(
                        batch["items"].take(row_indices),
                        [itemsets[i] for i in candidate_indices],
                    )
        yield from candidates_bc.value.append_column("basket_count", [counts]).filter(
            counts > 0
        ).to_batches()

    return baskets.mapInArrow(
        count_candidates, StructType([*schema]).add("basket_count", "long")
    )


def _row_indices_by_group(
    table: pa.Table | pa.RecordBatch, by: Sequence[str]
) -> dict[tuple, list[int]]:
    groups = defaultdict(list)
    for index, *group_key in zip(
        range(table.num_rows), *[table[name].to_pylist() for name in by]
    ):
        groups[tuple(group_key)].append(index)
    return groups


def _count_per_tile(
    tiled: DataFrame, candidates: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Count each candidate's occurrences in every tile of its group."""

    def count_candidates(tile: pa.Table, tile_candidates: pa.Table) -> Columns:
        counts = count_itemsets(tile["items"], tile_candidates["items"].to_pylist())
        return {"items": tile_candidates["items"], "basket_count": counts}

    replicated_candidates = repartition_by_keys(candidates, "items").withColumn(
        "tile", explode_tiles()
    )
    return apply_to_cogrouped_tiles(
        tiled,
        replicated_candidates,
        _tile_keys(by),
        count_candidates,
        "basket_count long",
        keeps=["items"],
    )
