"""Link similar nodes within groups of any size without materializing all pairs."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from cartway.llm.batches import runs
from cartway.llm.documents import stage
from cartway.operators.joins import null_safe_join
from cartway.operators.partitions import repartition_by_keys

# Takes a block and returns a function that maps (row index, candidate indices) to a boolean match mask.
Matcher = Callable[[pa.RecordBatch], Callable[[int, np.ndarray], np.ndarray]]

_MEMBER_COLUMNS = ["group", "node", "load"]
_BLOCKS_PER_BATCH = 256


def link_within_groups(
    members: DataFrame, payloads: DataFrame, matcher: Matcher
) -> DataFrame:
    """Return edges (``node``, ``root``) with the same connected components as all similar pairs within groups.

    ``members`` is a staged table of ``group``, ``node`` and ``load``, the fraction of a tile's
    capacity that the node uses. ``payloads`` holds the matcher's input columns for each ``node``.

    Each group is hash-partitioned into tiles, and a pivot chosen by hash is replicated to every tile.
    Members that connect to the pivot within their tile are settled, which resolves a cluster of
    duplicates in linear time. Only unsettled members are then compared with all others, two tiles
    per task.
    """
    node, num_tiles = col("node"), col("tiles")
    group_stats = members.groupBy("group").agg(
        min_by("node", xxhash64("group", "node")).alias("pivot"),
        _tile_count(col("load")).alias("tiles"),
    )
    tile_ids = when(node == col("pivot"), sequence(lit(0), num_tiles - 1)).otherwise(
        array(_tile_id(num_tiles))
    )
    tiled_members = null_safe_join(members, group_stats, ["group"]).withColumn(
        "tile", explode(tile_ids)
    )
    blocks = tiled_members.select(
        *_MEMBER_COLUMNS,
        xxhash64("group", "tile").alias("block"),
        node.alias("root"),
        ((node == col("pivot")) | (num_tiles == 1)).alias("is_settled"),
    )
    linked = stage(_connect_blocks(blocks, payloads, matcher))
    if linked.filter("NOT is_settled").count():
        linked = linked.union(
            _connect_blocks(_build_unsettled_blocks(linked), payloads, matcher)
        )
    return linked.select("node", "root")


def _tile_count(load: Column) -> Column:
    return zeroifnull(ceil(F.sum(load.cast("decimal(24,12)")))).cast("long")


def _tile_id(num_tiles: Column) -> Column:
    return pmod(xxhash64("node"), num_tiles)


def _build_unsettled_blocks(linked: DataFrame) -> DataFrame:
    """Build a block for each tile pair with at least one unsettled tile. Unsettled tiles are numbered first."""
    is_settled = col("is_settled")
    num_unsettled_tiles = col("loose_tiles")
    num_settled_tiles = col("settled_tiles")
    members = linked.groupBy(*_MEMBER_COLUMNS, "is_settled").agg(
        F.min("root").alias("root")
    )
    tile_counts = linked.groupBy("group").agg(
        _tile_count(when(~is_settled, col("load"))).alias("loose_tiles"),
        _tile_count(when(is_settled, col("load"))).alias("settled_tiles"),
    )
    num_paired_tiles = when(is_settled, num_unsettled_tiles).otherwise(
        num_unsettled_tiles + num_settled_tiles
    )
    return (
        null_safe_join(members, tile_counts.filter(num_unsettled_tiles > 0), ["group"])
        .withColumn(
            "tile",
            when(
                is_settled, num_unsettled_tiles + _tile_id(num_settled_tiles)
            ).otherwise(_tile_id(num_unsettled_tiles)),
        )
        .withColumn("other", explode(sequence(lit(0), num_paired_tiles - 1)))
        .withColumn(
            "block",
            xxhash64("group", least("tile", "other"), greatest("tile", "other")),
        )
        .select(*_MEMBER_COLUMNS, "block", "root", "is_settled")
    )


def _connect_blocks(
    blocks: DataFrame, payloads: DataFrame, matcher: Matcher
) -> DataFrame:
    def connect_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for _, block_batches in runs(batches, "block"):
            buffer.append(
                _connect_block(pa.concat_batches(list(block_batches)), matcher)
            )
            if len(buffer) == _BLOCKS_PER_BATCH:
                yield pa.concat_batches(buffer)
                buffer = []
        if buffer:
            yield pa.concat_batches(buffer)

    sorted_blocks = repartition_by_keys(
        null_safe_join(blocks, payloads, ["node"]), "block"
    ).sortWithinPartitions("block")
    return sorted_blocks.mapInArrow(
        connect_partition,
        "group long, node long, load double, root long, is_settled boolean",
    )


def _connect_block(block: pa.RecordBatch, matcher: Matcher) -> pa.RecordBatch:
    """Assign each row the minimum ``root`` in its component, skipping pairs that are already connected."""
    roots = block["root"].to_numpy().copy()
    is_similar = matcher(block)
    for row in range(len(roots) - 1):
        candidates = row + np.flatnonzero(roots[row:] != roots[row])
        if len(candidates) and len(
            matched_roots := roots[candidates[is_similar(row, candidates)]]
        ):
            matched_roots = np.append(matched_roots, roots[row])
            roots[np.isin(roots, matched_roots)] = matched_roots.min()
    is_settled = np.isin(
        roots, roots[block["is_settled"].to_numpy(zero_copy_only=False)]
    )
    return pa.record_batch(
        {
            **{name: block[name] for name in _MEMBER_COLUMNS},
            "root": roots,
            "is_settled": is_settled,
        }
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked ``node`` to its ``root``, the minimum node in its component. Roots are omitted.

    Alternates large-star and small-star steps (Kiveris et al., 2014), so even a chain converges in
    a number of iterations polylogarithmic in its length. Each iteration is staged.
    """
    edges = stage(_orient_edges(links))
    while not _is_star_forest(edges):
        edges = stage(_orient_edges(_small_star(_large_star(edges))))
    return edges


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest("node", "root").alias("node"), least("node", "root").alias(
        "root"
    )
    return edges.filter("node <> root").select(*endpoints).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    degree_checks = endpoints.groupBy("end").agg(
        ((F.max("points") == 1) & (count("*") > 1)).alias("is_tangled")
    )
    return degree_checks.filter("is_tangled").count() == 0


def _min_neighbours(edges: DataFrame, key: str) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root")).toDF(key, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    with_min_neighbour = null_safe_join(
        edges, _min_neighbours(edges, "root"), ["root"], "left"
    )
    return with_min_neighbour.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return null_safe_join(edges, _min_neighbours(edges, "node"), ["node"]).select(
        source_node.alias("node"), col("lowest").alias("root")
    )
