"""Approximate nearest-neighbour search for customers with similar purchases.

To avoid an all-pairs comparison, customers are sorted by a MinHash signature of their products,
which places similar ones close together, and split into equal-sized blocks. Each task scores one
block and keeps the top k neighbours per customer. Repeating the sort with different hashes improves
recall. Blocks are assigned by row position rather than by hash value, so even millions of identical
customers cannot skew the block sizes.

The number of sorts needed depends on the data. A sample of customers is scored exactly against all
others, and the number of sorts doubles until the sample's scores are close enough to that baseline.
"""

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    floor,
    lit,
    sequence,
    sort_array,
    transform,
    xxhash64,
)

from cartway.kernels.vectors import (
    top_k_similar_sets,
    cosine_similarities,
    distinct_features,
    to_dense,
)
from cartway.operators.partitions import (
    repartition_by_keys,
    get_shuffle_partition_count,
    get_sort_partition_count,
)
from cartway.operators.ranking import top_n_per_group, with_row_index
from cartway.operators.rows import append
from cartway.operators.similarity import ranking_score
from cartway.operators.tiles import (
    TILE_PAIR_KEYS,
    Columns,
    apply_to_tiles,
    explode_tile_pairs,
    with_tiles,
)
from cartway.workspace import checkpoint, stage

CUSTOMERS_PER_BLOCK = 1024
# At this sample size the score ratio has a standard error of about 0.01 or less, so 0.9 is safely met.
SAMPLE_SIZE, WANTED_SHARE = 1000, 0.95
_SIGNATURE_LENGTH = 8
_PAIR_KEYS = ["customer_code", "neighbour_code"]


def find_similar_customers(
    customer_baskets: DataFrame,
    k: int = 5,
    block_size: int = CUSTOMERS_PER_BLOCK,
    wanted_share: float = WANTED_SHARE,
) -> DataFrame:
    """Return up to ``k`` neighbours per customer, with the exact cosine similarity of their product sets.

    The search stops once the sample's total score reaches ``wanted_share`` of the optimum. It falls
    back to comparing all block pairs if that is cheaper than running more sorts.
    """
    customers = checkpoint(
        repartition_by_keys(
            customer_baskets.withColumnRenamed("items", "features"), "customer_code"
        )
    )
    customer_count = max(customers.count(), 1)
    block_count = ceil(customer_count / block_size)
    sample = checkpoint(
        customers.orderBy(xxhash64("customer_code"), "customer_code").limit(SAMPLE_SIZE)
    )
    target_score = wanted_share * _compute_exact_total_score(
        sample.toArrow(), customers, k
    )

    results = []
    sort_ids = range(1 + ceil(log(block_count, 3)))
    while sort_ids.stop <= 2 * block_count:
        candidates = _find_block_neighbours(
            _build_sorted_blocks(customers, sort_ids, customer_count, block_count),
            ["sort_no", "block"],
            k,
        )
        results = [
            stage(
                _select_top_neighbours(
                    append(candidates, *results),
                    k,
                    customer_count * (len(sort_ids) + len(results)),
                )
            )
        ]
        if (
            _sum_scores(
                results[0].join(broadcast(sample), "customer_code", "left_semi")
            )
            >= target_score
        ):
            return results[0]
        sort_ids = range(sort_ids.stop, 2 * sort_ids.stop)
    tile_pairs = explode_tile_pairs(
        with_tiles(customers, [], "customer_code", block_size)
    )
    return _select_top_neighbours(
        _find_block_neighbours(tile_pairs, TILE_PAIR_KEYS, k),
        k,
        customer_count * block_count,
    )


def _estimate_partition_count(df: DataFrame, row_count: int) -> int:
    """Return a partition count for intermediate data, which outgrows its input as the number of sorts rises."""
    return max(
        get_shuffle_partition_count(df.sparkSession),
        get_sort_partition_count(row_count),
    )


def _build_sorted_blocks(
    customers: DataFrame, sort_ids: range, customer_count: int, block_count: int
) -> DataFrame:
    hashes = transform("features", lambda product: F.hash(product, "sort_no"))
    signatures = customers.withColumn(
        "sort_no", explode(sequence(lit(sort_ids.start), lit(sort_ids.stop - 1)))
    ).withColumn("signature", F.slice(sort_array(hashes), 1, _SIGNATURE_LENGTH))
    block = floor(col("row_index") % customer_count / (customer_count / block_count))
    order = ["sort_no", "signature", "customer_code"]
    indexed = with_row_index(
        signatures,
        order,
        partitions=_estimate_partition_count(
            signatures, customer_count * len(sort_ids)
        ),
    )
    return indexed.select("sort_no", block.alias("block"), "customer_code", "features")


def _find_block_neighbours(blocks: DataFrame, keys: list[str], k: int) -> DataFrame:
    def find_top_k_in_block(unsorted_block: pa.Table) -> Columns:
        block = unsorted_block.sort_by("customer_code")
        customer_indices, neighbour_indices, scores = top_k_similar_sets(
            to_dense(block, distinct_features(block)), k
        )
        codes = block["customer_code"]
        return {
            "customer_code": codes.take(customer_indices),
            "neighbour_code": codes.take(neighbour_indices),
            "score": scores,
        }

    return apply_to_tiles(
        blocks,
        keys,
        find_top_k_in_block,
        "customer_code string, neighbour_code string, score double",
    )


def _select_top_neighbours(candidates: DataFrame, k: int, list_count: int) -> DataFrame:
    """Select each customer's top ``k`` neighbours from a total of ``list_count`` candidate lists."""
    by_customer = candidates.select(*_PAIR_KEYS, "score").repartition(
        _estimate_partition_count(candidates, list_count * k), "customer_code"
    )
    deduplicated = by_customer.dropDuplicates(_PAIR_KEYS)
    order = [ranking_score("score").desc(), "neighbour_code"]
    top_neighbours = top_n_per_group(
        deduplicated, ["customer_code"], order, k, "neighbour_rank"
    )
    return top_neighbours.select(
        "customer_code", "neighbour_rank", "neighbour_code", "score"
    )


def _compute_exact_total_score(sample: pa.Table, customers: DataFrame, k: int) -> float:
    """Sum the scores of the sampled customers' exact top ``k`` neighbours among all customers."""

    def compute_top_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_scores = np.zeros((sample.num_rows, k))
        sample_codes = sample["customer_code"].combine_chunks()
        for batch in batches:
            for block in pa.table(batch).to_batches(CUSTOMERS_PER_BLOCK):
                features = distinct_features(sample, block)
                scores = cosine_similarities(
                    to_dense(sample, features), to_dense(block, features)
                )
                self_indices = np.asarray(
                    pc.index_in(block["customer_code"], sample_codes).fill_null(-1)
                )
                scores[self_indices[self_indices >= 0], self_indices >= 0] = 0
                top_scores = np.partition(np.hstack([top_scores, scores]), -k, axis=1)[
                    :, -k:
                ]
        yield pa.record_batch(
            {"shop": np.arange(len(top_scores)).repeat(k), "score": top_scores.ravel()}
        )

    scored = customers.mapInArrow(compute_top_scores, "shop long, score double")
    return _sum_scores(top_n_per_group(scored, ["shop"], [desc("score")], k, "rank"))


def _sum_scores(neighbours: DataFrame) -> float:
    """Sum scores as decimals so that the stopping criterion does not depend on row order."""
    return float(
        neighbours.agg(F.sum(col("score").cast("decimal(18,12)"))).first()[0] or 0
    )
