"""Ranking, top-N selection, row indexing and percent-of-total calculations."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    expr,
    get,
    monotonically_increasing_id,
    row_number,
    shiftright,
    when,
)

from cartway.functions.amounts import safe_divide
from cartway.operators.joins import null_safe_join
from cartway.workspace import checkpoint

SortOrder = Sequence[Column | str]

# monotonically_increasing_id stores the row number in this many low bits and the partition ID above them.
_ROW_BITS = 33


def order_by_measure(
    measure: str, tiebreaker: str, ascending: bool = False
) -> list[Column]:
    """Return a sort order by ``measure``, then ``tiebreaker`` ascending, with nulls last in both."""
    direction = asc_nulls_last if ascending else desc_nulls_last
    return [direction(measure), asc_nulls_last(tiebreaker)]


def rank_within(group_keys: Sequence[str], order: SortOrder) -> Column:
    """Return the 1-based row number within each group.

    Each group is sorted in a single task, so this is meant for data already aggregated to dimension
    members. Use :func:`with_row_index` for tables that grow with data volume.
    """
    return row_number().over(Window.partitionBy(*group_keys).orderBy(*order))


def top_n_per_group(
    df: DataFrame, group_keys: Sequence[str], order: SortOrder, n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows per group with their rank. Spark applies the group limit before the shuffle."""
    return df.withColumn(rank_col, rank_within(group_keys, order)).filter(
        col(rank_col) <= n
    )


def top_n_rows(df: DataFrame, order: SortOrder, n: int, rank_col: str) -> DataFrame:
    """Return the top ``n`` rows with their rank, without a full sort."""
    return (
        df.orderBy(*order).limit(n).select(rank_within([], order).alias(rank_col), "*")
    )


def percent_of_total(measure: str, total_filter: Column | None = None) -> Column:
    """Return ``measure`` as a percentage of its sum over report rows matching ``total_filter`` (default: all)."""
    included_value = (
        col(measure) if total_filter is None else when(total_filter, col(measure))
    )
    return 100 * safe_divide(
        col(measure), F.sum(included_value).over(Window.partitionBy())
    )


def rank_by_custom_order(
    members: DataFrame, column: str, custom_order: DataFrame, rank_col: str
) -> DataFrame:
    """Rank distinct members by a manually maintained list, with unlisted members last.

    ``custom_order`` has ``member_name`` and ``entry_no``; duplicate members use their first position.
    """
    positions = custom_order.groupBy(col("member_name").alias(column)).agg(
        F.min("entry_no").alias("entry_no")
    )
    joined = null_safe_join(
        members.select(column).distinct(), positions, [column], "left"
    )
    order = order_by_measure("entry_no", column, ascending=True)
    return joined.select(column, rank_within([], order).alias(rank_col))


def with_row_index(
    df: DataFrame,
    order: SortOrder,
    index_col: str = "row_index",
    partitions: int | None = None,
) -> DataFrame:
    """Sort a DataFrame of any size and add a zero-based row index as the first column.

    Each range partition numbers its own rows. Only the per-partition row counts are collected,
    to compute each partition's offset. By default, Spark chooses the number of partitions.
    """
    if partitions is None:
        sorted_df = df.orderBy(*order)
    else:
        sorted_df = df.repartitionByRange(partitions, *order).sortWithinPartitions(
            *order
        )
    if partitions == 1:
        return sorted_df.select(monotonically_increasing_id().alias(index_col), "*")

    with_ids = checkpoint(sorted_df.withColumn("_id", monotonically_increasing_id()))
    partition_id = shiftright("_id", _ROW_BITS).cast("int")
    counts = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (counts.get(i, 0) for i in range(max(counts, default=0))), initial=0
    )
    partition_offset = get(
        expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), partition_id
    )
    index = partition_offset + col("_id").bitwiseAND(2**_ROW_BITS - 1)
    return with_ids.select(index.alias(index_col), *df.columns)


def with_group_row_index(
    df: DataFrame, group_keys: Sequence[str], order: SortOrder, index_col: str
) -> DataFrame:
    """Add a zero-based row index within each group, for groups too large to sort in a single task."""
    indexed = with_row_index(df, [*group_keys, *order], index_col)
    group_offsets = indexed.groupBy(*group_keys).agg(F.min(index_col).alias("_first"))
    return (
        null_safe_join(indexed, group_offsets, group_keys)
        .withColumn(index_col, col(index_col) - col("_first"))
        .drop("_first")
    )
