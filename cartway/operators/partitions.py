"""Partitioning helpers that preserve parallelism where Spark's byte-based sizing underestimates the work."""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor

_PARTITION_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)
_ROWS_PER_RUN = 512
_ROWS_PER_SORT = 200_000


def get_shuffle_partition_count(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, with a minimum of one per core."""
    sc = spark.sparkContext
    default = (
        "0" if sc.master.startswith("local") else spark.conf.get(_PARTITION_SETTINGS[0])
    )
    configured = [
        int(spark.conf.get(setting, None) or default) for setting in _PARTITION_SETTINGS
    ]
    return max(*configured, sc.defaultParallelism)


def get_sort_partition_count(row_count: int) -> int:
    """Return the number of partitions to use for sorting ``row_count`` rows."""
    return max(1, ceil(row_count / _ROWS_PER_SORT))


def repartition_by_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` before a step that is compute-heavy relative to its input size.

    The partition count is explicit, so adaptive execution does not coalesce the partitions.
    """
    return df.repartition(get_shuffle_partition_count(df.sparkSession), *keys)


def repartition_by_row_count(
    df: DataFrame, row_count: int, *keys: Column | str
) -> DataFrame:
    """Repartition by ``keys`` before an aggregation whose grouping keys are nearly unique.

    Partitions are sized by row count, since compressed size is a poor predictor of hash table size.
    """
    return df.repartition(
        max(
            get_shuffle_partition_count(df.sparkSession),
            get_sort_partition_count(row_count),
        ),
        *keys,
    )


def ensure_min_parallelism(df: DataFrame, order_col: str) -> DataFrame:
    """Repartition a batch scan whose splits would use at most half the cores; otherwise return it unchanged.

    Rows are bucketed by contiguous ranges of ``order_col``, so an invoice's lines mostly stay together.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.select(order_col).rdd.getNumPartitions() * 2 > cores:
        return df
    return df.repartition(cores, floor(col(order_col) / _ROWS_PER_RUN))
