"""Incremental totals and net baskets for invoices whose lines span multiple micro-batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    lit,
    posexplode_outer,
    size,
    when,
    zeroifnull,
)

from cartway.functions.amounts import total, sum_or_zero
from cartway.functions.items import collect_sorted_set, format_items
from cartway.functions.predicates import all_not_null
from cartway.operators.baskets import LARGE_BASKET_ITEMS, MIN_BOUGHT_QTY
from cartway.operators.partitions import repartition_by_keys
from cartway.operators.rows import append
from cartway.sources.stored import StoredTable
from cartway.streaming.batches import (
    process_available_batches,
    empty_batch,
    read_previous_state,
    read_table_or_empty,
)
from cartway.workspace import checkpoint


def track_invoice_baskets(lines: DataFrame, folder: str) -> DataFrame:
    """Maintain each invoice's totals and net basket; an item that is later returned is removed."""
    table = StoredTable(lines.sparkSession, f"{folder}/invoices", ["invoice_number"])

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return _aggregate_invoices(
            batch_df.filter(all_not_null("invoice_number")).withColumn(
                "line_count", lit(1)
            )
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        invoices = aggregate_batch(batch_df)
        if batch_id > 0:
            invoices = checkpoint(invoices)
            invoices = _aggregate_invoices(
                _explode_invoice_lines(
                    append(invoices, read_previous_state(table, batch_id, invoices))
                )
            )
        table.update(invoices, batch_id)

    process_available_batches(lines, folder, process_batch)
    return read_table_or_empty(table, lambda: aggregate_batch(empty_batch(lines))).drop(
        "products", "quantities"
    )


def _aggregate_invoices(lines: DataFrame) -> DataFrame:
    """Aggregate to one row per invoice, keeping net product quantities for merging later lines."""
    product_totals = lines.groupBy("invoice_number", "product_code").agg(
        F.sum("line_count").alias("line_count"),
        total("net_amount").alias("net_amount"),
        sum_or_zero("base_qty").alias("qty"),
    )
    purchased_items = collect_sorted_set(
        when(col("qty") >= MIN_BOUGHT_QTY, col("product_code"))
    )
    by_invoice = repartition_by_keys(product_totals, "invoice_number").groupBy(
        "invoice_number"
    )
    return by_invoice.agg(
        F.sum("line_count").alias("line_count"),
        total("net_amount").alias("invoice_amount"),
        format_items(purchased_items).alias("item_codes"),
        (size(purchased_items) >= LARGE_BASKET_ITEMS).alias("is_large"),
        collect_list("product_code").alias("products"),
        collect_list(when(all_not_null("product_code"), col("qty"))).alias(
            "quantities"
        ),
    )


def _explode_invoice_lines(invoices: DataFrame) -> DataFrame:
    """Explode stored invoices into one line per product, with invoice totals on the first line only."""
    exploded = invoices.select(
        "*", posexplode_outer("products").alias("place", "product_code")
    )
    is_first = zeroifnull("place") == 0
    return exploded.select(
        "invoice_number",
        "product_code",
        get("quantities", "place").alias("base_qty"),
        when(is_first, col("line_count")).alias("line_count"),
        when(is_first, col("invoice_amount")).alias("net_amount"),
    )
