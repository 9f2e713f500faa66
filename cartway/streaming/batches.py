"""Helpers for writing micro-batches to stored tables with ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cartway.operators.rows import append
from cartway.sources.stored import StoredTable
from cartway.workspace import checkpoint


def process_available_batches(
    stream: DataFrame, folder: str, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Call ``process_batch`` with the new or updated rows and the ID of each available micro-batch."""
    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/progress")
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def empty_batch(stream: DataFrame) -> DataFrame:
    """Return an empty static DataFrame with the stream's schema."""
    return stream.sparkSession.createDataFrame([], stream.schema).filter(lit(False))


def read_table_or_empty(
    table: StoredTable, empty_factory: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table, or return the typed result of ``empty_factory`` if no batch has been written."""
    stored_df = table.read()
    return empty_factory() if stored_df is None else stored_df


def read_previous_state(
    table: StoredTable, batch_id: int, batch_df: DataFrame
) -> DataFrame:
    """Read the state from earlier batches for the keys in ``batch_df``, which must have the table's schema."""
    stored_df = table.read(before=batch_id, keys_of=batch_df)
    return batch_df.filter(lit(False)) if stored_df is None else stored_df


def upsert_aggregate(
    aggregate: DataFrame, folder: str, table: StoredTable
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate into a table, and return the table."""
    process_available_batches(aggregate, folder, table.update)
    return read_table_or_empty(table, lambda: empty_batch(aggregate))


def add_to_totals(table: StoredTable, batch_id: int, increments: DataFrame) -> None:
    """Add a batch's sums to the stored running totals by key."""
    sum_exprs = [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in increments.schema
        if field.name not in table.keys
    ]
    totals = increments
    if batch_id > 0:
        batch_totals = checkpoint(increments)
        totals = (
            append(batch_totals, read_previous_state(table, batch_id, batch_totals))
            .groupBy(*table.keys)
            .agg(*sum_exprs)
        )
    table.update(totals, batch_id)
