"""Top-k nearest neighbour search by inner product, implemented as a block matrix join.

Queries and candidates are hash-partitioned into blocks, and each pair of blocks is searched
separately. A tiled multiplication of their int8 codes approximates every inner product within a
known error bound. Only the pairs that could still be in a query's top k are rescored from the
original vectors, and the per-block results are combined with a heap merge. The bounds are
rigorous, so quantisation causes no loss of recall.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from cartway.llm.batches import runs
from cartway.llm.documents import stage
from cartway.operators.joins import broadcast_if_small, null_safe_join
from cartway.operators.partitions import repartition_by_keys

BLOCK_VALUES = 1 << 21
_TILE_CELLS = 1 << 19
_INT8_MAX = 127
# Bounds are compared in float32; these tolerances cover its rounding error and limited range.
_SLACK, _TINY = 1e-5, 1e-15
_ROWS_PER_BATCH = 50_000
_BLOCK_KEYS = ["dimension", "query_block", "candidate_block"]
_CANDIDATE_LISTS_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_ids": pa.list_(pa.int64()),
        "scores": pa.list_(pa.float64()),
    }
)
_NEIGHBOURS_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "rank": pa.int32(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need an integer ``vec_id`` and an ``embedding``; other columns are ignored. The
    score is the inner product in double precision, with ties broken by the smaller id. A query
    never matches its own id or a vector of a different dimension. Rows with a null id are dropped,
    as are vectors that are null, empty, all zero, or contain a null or non-finite value. Rows are
    deduplicated by id, keeping the smallest vector. If either input is empty, so is the result.

    Each block holds about ``block_values`` values, which bounds task memory without affecting results.
    """
    if k < 1:
        raise ValueError(f"Ask for at least one neighbour, not {k}")
    valid_queries = _stage_valid_vectors(queries)
    valid_candidates = _stage_valid_vectors(candidates)

    def count_blocks(vectors: DataFrame, alias: str) -> DataFrame:
        return vectors.groupBy("dimension").agg(
            ceil(F.sum(col("dimension") + k) / block_values).alias(alias)
        )

    block_counts = count_blocks(valid_queries, "query_blocks").join(
        count_blocks(valid_candidates, "candidate_blocks"), "dimension"
    )
    block_counts = broadcast_if_small(stage(block_counts))

    def partition_into_blocks(
        vectors: DataFrame, block_col: str, other_block_col: str
    ) -> DataFrame:
        assigned = null_safe_join(vectors, block_counts, ["dimension"]).withColumn(
            block_col, pmod(xxhash64("vec_id"), f"{block_col}s")
        )
        replicated = assigned.withColumn(
            other_block_col, explode(sequence(lit(0), col(f"{other_block_col}s") - 1))
        )
        return repartition_by_keys(
            replicated.select(*_BLOCK_KEYS, "vec_id", "embedding"), *_BLOCK_KEYS
        )

    block_top_k = (
        partition_into_blocks(valid_queries, "query_block", "candidate_block")
        .groupBy(*_BLOCK_KEYS)
        .cogroup(
            partition_into_blocks(
                valid_candidates, "candidate_block", "query_block"
            ).groupBy(*_BLOCK_KEYS)
        )
        .applyInArrow(
            lambda left, right: _search_block(left, right, k),
            "query_id long, vec_ids array<long>, scores array<double>",
        )
    )
    return (
        repartition_by_keys(block_top_k, "query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(
            lambda batches: _merge_top_k(batches, k),
            "query_id long, rank int, vec_id long, score double",
        )
    )


def _stage_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid = vectors.select(col("vec_id").cast("long"), "embedding").filter(
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    )
    deduplicated = valid.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    return stage(deduplicated.withColumn("dimension", size("embedding")))


@dataclass(frozen=True)
class Quantised:
    """Vectors approximated as int8 ``codes`` times ``scales``, with L2 ``norms`` and quantisation ``errors``."""

    codes: np.ndarray
    scales: np.ndarray
    norms: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Quantised":
        """Quantise vectors whose values are in [-1, 1]."""
        scales = np.maximum(np.abs(vectors).max(axis=1), _TINY) / _INT8_MAX
        codes = np.rint(vectors / scales[:, None]).astype(np.int8)
        norms = np.maximum(np.linalg.norm(vectors, axis=1), _TINY)
        errors = (
            np.linalg.norm(vectors - codes * scales[:, None], axis=1) + _SLACK * norms
        )
        return cls(
            codes, *(values.astype(np.float32) for values in (scales, norms, errors))
        )


def iter_dot_product_bounds(
    queries: Quantised, candidates: Quantised
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the start row and the lower and upper dot product bounds for each tile of queries.

    The int8 products are summed by BLAS, in a float type wide enough to hold them exactly.
    """
    exact_dtype = (
        np.float32 if queries.codes.shape[1] * _INT8_MAX**2 < 2**24 else np.float64
    )
    candidate_codes_t = candidates.codes.astype(exact_dtype).T
    # |q.x - q'.x'| <= |q - q'| |x| + |q'| |x - x'|
    query_terms = np.stack([queries.errors, queries.norms + queries.errors], axis=1)
    candidate_terms = np.stack([candidates.norms, candidates.errors])
    rows_per_tile = max(_TILE_CELLS // candidate_codes_t.shape[1], 1)
    for start in range(0, len(queries.codes), rows_per_tile):
        rows = slice(start, start + rows_per_tile)
        products = queries.codes[rows].astype(exact_dtype) @ candidate_codes_t
        products *= candidates.scales
        products *= queries.scales[rows, None]
        error_bounds = query_terms[rows] @ candidate_terms
        yield start, products - error_bounds, products + error_bounds


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` candidates within one block, by descending score."""
    if not queries.num_rows or not candidates.num_rows:
        return _CANDIDATE_LISTS_SCHEMA.empty_table()
    (query_ids, query_matrix), (vec_ids, candidate_matrix) = _to_ids_and_matrix(
        queries
    ), _to_ids_and_matrix(candidates.sort_by("vec_id"))
    # Scaling a query, or all candidates by one factor, preserves the ranking and prevents overflow.
    scaled = (
        query_matrix / np.abs(query_matrix).max(axis=1, keepdims=True),
        candidate_matrix / np.abs(candidate_matrix).max(),
    )
    # Prune against the top k + 1, since the query itself may be among them.
    cutoff_index = max(len(vec_ids) - k - 1, 0)
    results = []
    for start, lower, upper in iter_dot_product_bounds(*map(Quantised.of, scaled)):
        lower.partition(cutoff_index, axis=1)
        for row, shortlist_mask in enumerate(upper >= lower[:, [cutoff_index]], start):
            shortlist = np.flatnonzero(shortlist_mask)
            shortlist = shortlist[vec_ids[shortlist] != query_ids[row]]
            # Sum each pair separately so that duplicate vectors get exactly the same score.
            scores = (candidate_matrix[shortlist] * query_matrix[row]).sum(axis=1)
            top_k = np.argsort(-scores, kind="stable")[:k]
            results.append((vec_ids[shortlist[top_k]], scores[top_k]))
    return pa.table(
        [query_ids, *map(list, zip(*results))], schema=_CANDIDATE_LISTS_SCHEMA
    )


def _to_ids_and_matrix(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = block["embedding"].combine_chunks().flatten().to_numpy()
    return block["vec_id"].to_numpy(), values.astype(np.float64).reshape(
        block.num_rows, -1
    )


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge each query's sorted candidate lists in a streaming pass, keeping only its running top ``k``."""
    ranked_rows = []
    for query_id, chunks in runs(batches, "query_id"):
        top_k = []
        for chunk in chunks:
            candidate_lists = map(
                zip, chunk["scores"].to_pylist(), chunk["vec_ids"].to_pylist()
            )
            top_k = list(
                islice(
                    heapq.merge(
                        top_k, *candidate_lists, key=lambda hit: (-hit[0], hit[1])
                    ),
                    k,
                )
            )
        ranked_rows += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
        if len(ranked_rows) >= _ROWS_PER_BATCH:
            yield pa.record_batch(
                list(map(list, zip(*ranked_rows))), schema=_NEIGHBOURS_SCHEMA
            )
            ranked_rows = []
    if ranked_rows:
        yield pa.record_batch(
            list(map(list, zip(*ranked_rows))), schema=_NEIGHBOURS_SCHEMA
        )
