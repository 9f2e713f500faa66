"""Equi-joins that tolerate skewed join keys."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from cartway.functions.predicates import all_not_null

BROADCAST_ROWS = 200_000
_PREFILTER_WORDS = 2**19


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns.

    A null-safe key also forces a separate shuffle for each side. Adaptive execution needs that plan
    shape to split a hot key; it cannot do so when one side is an aggregate on the plain join key.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    joined = left.join(
        right.withColumnsRenamed(right_keys), reduce(operator.and_, conditions), how
    )
    return joined.drop(*right_keys.values())


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like :func:`null_safe_join`, except that null keys never match."""
    return null_safe_join(df, lookup.filter(all_not_null(*keys)), keys, how)


def split_by_bloom_filter(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches and definite non-matches in ``lookup``.

    Each lookup key sets two bits in one word of a fixed-size Bloom filter. Only the filter is broadcast.
    """
    key_hash = xxhash64(*[col(key).try_cast(df.schema[key].dataType) for key in keys])
    word_index = shiftright(key_hash, 12).bitwiseAND(_PREFILTER_WORDS - 1)
    bit_positions = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
    ]
    first_bit, second_bit = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    joined = df.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    might_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined.filter(might_match).drop(*bloom_filter.columns), joined.filter(
        ~might_match
    ).drop(*bloom_filter.columns)


def join_group_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Add the columns of ``summary``, which has one row per group, to every row of that group.

    Without keys the summary is a single row, which Spark evaluates once as a scalar subquery.
    """
    if keys:
        return null_safe_join(df, summary, keys, "left")
    with_summary = df.withColumn("_summary", summary.select(struct("*")).scalar())
    return with_summary.select("*", "_summary.*").drop("_summary")


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Count a narrow, checkpointed DataFrame and add a broadcast hint if it has at most ``max_rows`` rows.

    Adaptive execution would choose the same plan, but only after shuffling the other side.
    A larger DataFrame is returned unchanged and gets a shuffle join.
    """
    return broadcast(df) if df.count() <= max_rows else df
