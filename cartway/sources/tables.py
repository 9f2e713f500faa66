"""Readers for the input tables, each a ``<table>.parquet`` file or directory in a data directory."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from cartway.sources.folders import get_glob_size_bytes
from cartway.sources.schemas import TABLES
from cartway.sources.task_sizes import tune_partition_sizes


def table_schema(name: str) -> StructType:
    """Return an input table's schema without field metadata."""
    return StructType(
        [StructField(field.name, field.dataType) for field in TABLES[name]]
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and tune the session for its size with :func:`tune_partition_sizes`.

    Using the declared schema avoids a schema inference job.
    """
    path = f"{data_dir}/{name}.parquet"
    tune_partition_sizes(spark, get_glob_size_bytes(spark, path))
    return spark.read.schema(table_schema(name)).parquet(path)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read an input table as a file stream that picks up new files in micro-batches."""
    # The file stream source rejects a plain path to a single file but accepts a matching glob.
    escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", str(data_dir))
    pattern = f"{escaped_dir}/{{{name}.parquet}}"
    tune_partition_sizes(spark, get_glob_size_bytes(spark, pattern))
    reader = spark.readStream.schema(table_schema(name))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)
