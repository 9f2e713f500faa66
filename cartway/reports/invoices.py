"""Invoice-level and line-level measures over all sales."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    when,
    xxhash64,
)

from cartway.functions.amounts import AMOUNT_TYPE
from cartway.functions.dates import month_start
from cartway.functions.predicates import all_not_null
from cartway.operators.grouping import aggregate_at_levels
from cartway.operators.invoice_groups import invoice_stats_by
from cartway.operators.joins import null_safe_join
from cartway.operators.measures import compute_invoice_totals, with_invoice_totals
from cartway.operators.quantiles import Quantile, exact_quantiles
from cartway.operators.reshape import pivot_sum

MAIN_CATEGORIES = ("Energy", "Vitamin", "Tonic", "Juice", "Tea", "Coffee")


def customer_type_invoice_stats(lines: DataFrame, outlets: DataFrame) -> DataFrame:
    """Compute invoice statistics by customer type and category."""
    dims = ["customer_type", "category"]
    return invoice_stats_by(
        lines,
        compute_invoice_totals(lines),
        outlets,
        dims[:1],
        dims[1:],
        keep_unmatched=True,
    ).select(
        *dims,
        "sales_amount",
        "invoice_count",
        "mean_invoice_amount",
        "median_invoice_amount",
        "median_invoice_qty",
    )


def line_measures(
    lines: DataFrame, dims: Sequence[str] = ("product_code",)
) -> DataFrame:
    """Compute the invoice count, total quantity, and median line quantity and amount per group."""
    invoice_counts = lines.groupBy(*dims).agg(
        count_distinct("invoice_number").alias("invoice_count")
    )
    medians = {
        "median_line_qty": Quantile("base_qty"),
        "median_line_amount": Quantile("net_amount"),
    }
    line_stats = exact_quantiles(lines, dims, medians, {"total_qty": col("base_qty")})
    return null_safe_join(invoice_counts, line_stats, dims).withColumn(
        "total_qty", col("total_qty").cast(AMOUNT_TYPE)
    )


def build_invoice_matrix(
    lines: DataFrame,
    pivot_col: str = "category",
    pivot_values: Sequence = MAIN_CATEGORIES,
) -> DataFrame:
    """Pivot quantities to one row per invoice, with a ``qty_<value>`` column per pivot value and ``qty_other``."""
    value_by_column = {f"qty_{str(value).lower()}": value for value in pivot_values}
    if len(value_by_column) < len(pivot_values) or "qty_other" in value_by_column:
        raise ValueError(
            f"The members {pivot_values} do not give distinct column names"
        )
    valid_lines = lines.filter(all_not_null("invoice_number"))
    return pivot_sum(
        valid_lines,
        ["invoice_number"],
        pivot_col,
        value_by_column,
        col("base_qty"),
        "qty_other",
    )


def approx_invoice_medians(lines: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate median invoice amount and quantity by month and category in one pass with fixed-size sketches."""
    invoice_keys = lines.filter(all_not_null("invoice_number")).select(
        month_start(), "category", "invoice_number"
    )
    accuracy = round(1 / rank_error)
    medians = [
        percentile_approx(
            col(f"invoice_{measure}").cast("double"), 0.5, accuracy
        ).alias(f"median_{measure}")
        for measure in ("amount", "qty")
    ]
    invoice_totals = with_invoice_totals(
        invoice_keys.distinct(), compute_invoice_totals(lines)
    )
    return invoice_totals.groupBy("month_start", "category").agg(
        count("*").alias("invoice_count"), *medians
    )


def approx_distinct_buyers(lines: DataFrame, sketch_bits: int = 13) -> DataFrame:
    """Estimate distinct invoice and buyer counts per product, by month and overall.

    HyperLogLog sketches of ``2 ** sketch_bits`` registers (13 bits: about 1% standard error) are
    built per month and merged for the overall row, so no invoice or customer code is shuffled.
    """

    def build_hll_sketch(column: str) -> Column:
        # Hash the value first because the sketch ignores empty strings, which are valid codes.
        return hll_sketch_agg(when(all_not_null(column), xxhash64(column)), sketch_bits)

    monthly_sketches = (
        lines.filter(all_not_null("product_code"))
        .groupBy("product_code", month_start())
        .agg(
            count("*").alias("line_count"),
            build_hll_sketch("invoice_number").alias("invoices"),
            build_hll_sketch("customer_code").alias("buyers"),
        )
    )
    estimates = aggregate_at_levels(
        monthly_sketches,
        "grain",
        {"month": ["month_start"], "all": []},
        F.sum("line_count").alias("line_count"),
        hll_sketch_estimate(hll_union_agg("invoices")).alias("invoice_estimate"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("buyer_estimate"),
        within=["product_code"],
    )
    return estimates.select(
        "product_code",
        "grain",
        "month_start",
        "line_count",
        "invoice_estimate",
        "buyer_estimate",
    )
