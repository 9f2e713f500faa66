"""Spark helpers shared by the operators for reading document columns and staging intermediate results."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    transform,
)

from cartway import workspace

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    """Return the ``text`` column, replacing nulls with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the sanitized ``text``."""
    return docs.select(doc_id(), sanitized_text().alias("text"))


def row_struct() -> Column:
    """Pack all input columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, which may use it in a higher-order array function.

    A named column is not enough: the optimizer may inline it and recompute it for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 8 MB, unless the session already sets a limit.

    Spark's default suits narrow rows. Each task holds several copies of a batch, all off-heap.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "8m")


def stage(rows: DataFrame, **write_options: str) -> DataFrame:
    """Materialize ``rows`` in the shared workspace with shuffle file cleanup enabled.

    The upstream shuffle files are never read again and would otherwise fill the executors' disks
    until the next garbage collection.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return workspace.stage(rows, **write_options)
    finally:
        if previous_value != "true":
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
