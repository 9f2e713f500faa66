"""Streaming ingestion of invoice CSV records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnull, when

from cartway.functions.amounts import sum_or_zero
from cartway.sources.csv_records import (
    REJECT_REASONS,
    accepted,
    parse_invoices,
    rejected,
)
from cartway.sources.stored import StoredTable
from cartway.streaming.batches import (
    add_to_totals,
    process_available_batches,
    empty_batch,
    read_table_or_empty,
)
from cartway.workspace import checkpoint, run_concurrently


def track_invoice_exports(records: DataFrame, folder: str) -> DataFrame:
    """Append records to ``lines`` or ``quarantine`` in ``folder`` and return a summary per file."""
    spark = records.sparkSession
    lines_table = StoredTable(spark, f"{folder}/lines")
    quarantine_table = StoredTable(spark, f"{folder}/quarantine")
    summary_table = StoredTable(spark, f"{folder}/tallies", ["file_name"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = checkpoint(parse_invoices(batch_df))
        run_concurrently(
            spark,
            lambda: lines_table.update(accepted(parsed), batch_id),
            lambda: quarantine_table.update(rejected(parsed), batch_id),
            lambda: add_to_totals(summary_table, batch_id, summarize_files(parsed)),
        )

    process_available_batches(records, folder, process_batch)
    return read_table_or_empty(
        summary_table, lambda: summarize_files(parse_invoices(empty_batch(records)))
    )


def summarize_files(parsed: DataFrame) -> DataFrame:
    """Return each file's accepted record count, rejected counts by reason and accepted net amount."""
    is_accepted = isnull("reject_reason")
    return parsed.groupBy("file_name").agg(
        count_if(is_accepted).alias("accepted_count"),
        *[
            count_if(col("reject_reason") == reason).alias(reason)
            for reason in REJECT_REASONS
        ],
        sum_or_zero(when(is_accepted, col("net_amount"))).alias("net_total"),
    )
