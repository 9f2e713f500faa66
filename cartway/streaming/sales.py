"""Streaming sales aggregates per distribution centre, per product and per visit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, max_by, struct, zeroifnull

from cartway.functions.amounts import sum_or_zero
from cartway.functions.dates import month_start
from cartway.functions.predicates import all_not_null
from cartway.operators.catalog import LABEL_COLUMNS
from cartway.operators.measures import aggregate_sales_by_dims
from cartway.operators.rows import append
from cartway.sources.stored import StoredTable
from cartway.streaming.batches import (
    add_to_totals,
    process_available_batches,
    upsert_aggregate,
    empty_batch,
    read_table_or_empty,
)


def track_dc_monthly_sales(
    lines: DataFrame, outlets: DataFrame, folder: str
) -> DataFrame:
    """Maintain sales per distribution centre, month and category; ``outlets`` is a static table.

    Each batch is pre-aggregated by customer before joining to ``outlets``. A stream-static join
    would be skewed, sending every line of a cash account to one task.
    """
    table = StoredTable(
        lines.sparkSession, f"{folder}/sales", ["dc_code", "month_start", "category"]
    )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        lines_with_month = batch_df.select("*", month_start())
        sales = aggregate_sales_by_dims(
            lines_with_month,
            outlets,
            table.keys[:1],
            table.keys[1:],
            keep_unmatched=True,
        )
        return sales.select(*table.keys, "line_count", "sales_amount")

    process_available_batches(
        lines,
        folder,
        lambda batch_df, batch_id: add_to_totals(
            table, batch_id, aggregate_batch(batch_df)
        ),
    )
    return read_table_or_empty(table, lambda: aggregate_batch(empty_batch(lines)))


def track_product_catalog(lines: DataFrame, folder: str) -> DataFrame:
    """Maintain each product's labels and net sales.

    Labels come from the line with the highest ``row_id`` so far, regardless of arrival order.
    """
    products = (
        lines.filter(all_not_null("product_code"))
        .groupBy("product_code")
        .agg(
            max_by(struct(*LABEL_COLUMNS), "row_id").alias("labels"),
            F.max("row_id").alias("last_row_id"),
            sum_or_zero("net_amount").alias("net_total"),
        )
        .select("product_code", "labels.*", "last_row_id", "net_total")
    )
    table = StoredTable(lines.sparkSession, f"{folder}/products", ["product_code"])
    return upsert_aggregate(products, folder, table)


def track_visit_sales(visits: DataFrame, lines: DataFrame, folder: str) -> DataFrame:
    """Maintain call counts and same-day sales for each customer and visit date.

    Both streams are unioned into one aggregation. Unlike a stream-stream join, this keeps a single
    state row per customer and day, needs no watermark, and avoids join fan-out.
    """
    group_keys = ["customer_code", "plan_date"]
    events = append(
        visits.select(*group_keys, lit(True).alias("is_visit"), "effective_call"),
        lines.withColumnRenamed("invoice_date", "plan_date").select(
            *group_keys, lit(False).alias("is_visit"), "net_amount"
        ),
    )
    daily_totals = (
        events.filter(all_not_null(*group_keys))
        .groupBy(*group_keys)
        .agg(
            count_if("is_visit").alias("visit_rows"),
            zeroifnull(F.sum("effective_call")).alias("effective_calls"),
            count_if(~col("is_visit")).alias("line_count"),
            sum_or_zero("net_amount").alias("sales_amount"),
        )
    )
    table = StoredTable(lines.sparkSession, f"{folder}/visit_sales", group_keys)
    return upsert_aggregate(daily_totals.filter(col("visit_rows") > 0), folder, table)
