"""Partition size tuning, so that larger tables produce more tasks rather than larger ones.

Spark sizes partitions by compressed bytes. An invoice line takes about a dozen bytes in Parquet but
around a hundred in a sort or hash table, and by default one task could get ten million lines.
"""

from math import ceil

from pyspark.sql import SparkSession

TASK_BYTES = 16 << 20
_TABLE_BYTES_PER_PARTITION = 8 << 20
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_PARTITION_SIZE_CONFIGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    # Below this threshold, a single task joins all lines of a hot key such as a cash account.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
)
# By default, AQE only splits a skewed partition once it is five times the median size.
_SKEW_JOIN_CONFIG = {"spark.sql.adaptive.skewJoin.skewedPartitionFactor": 1.5}


def tune_partition_sizes(spark: SparkSession, table_bytes: int) -> None:
    """Tune the session's scan and shuffle partitions for a table, preserving sizes set by the caller.

    The initial shuffle partition count is only ever increased; AQE coalesces small partitions.
    """
    for key, value in (
        dict.fromkeys(_PARTITION_SIZE_CONFIGS, TASK_BYTES) | _SKEW_JOIN_CONFIG
    ).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, str(value))
    num_partitions = ceil(table_bytes / _TABLE_BYTES_PER_PARTITION)
    if num_partitions > int(
        spark.conf.get(_INITIAL_PARTITIONS_CONF, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    ):
        spark.conf.set(_INITIAL_PARTITIONS_CONF, str(num_partitions))
