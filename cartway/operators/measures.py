"""Sales measures, each computed at its own grain to avoid double counting from join fan-out.

A customer may have many outlet records, and an invoice may span many report rows. A line counts
once in each group its customer belongs to, and an invoice contributes its full total once to each
group it appears in.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from cartway.functions.amounts import AMOUNT_TYPE, safe_divide, total
from cartway.functions.predicates import all_not_null
from cartway.operators.joins import lookup_join
from cartway.operators.quantiles import Quantile, exact_quantiles
from cartway.workspace import checkpoint

INVOICE_MEASURES = ("invoice_amount", "invoice_qty")


def aggregate_sales(lines: DataFrame, dims: Sequence[Column | str]) -> DataFrame:
    """Compute ``sales_amount`` and ``line_count`` for each group of lines."""
    return lines.groupBy(*dims).agg(
        total("net_amount").alias("sales_amount"), count("*").alias("line_count")
    )


def rollup_sales(sales: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Roll up the result of :func:`aggregate_sales` to fewer dimensions."""
    return sales.groupBy(*dims).agg(
        total("sales_amount").alias("sales_amount"),
        F.sum("line_count").alias("line_count"),
    )


def join_outlet_dims(
    df: DataFrame,
    outlets: DataFrame,
    outlet_dims: Sequence[str],
    keep_unmatched: bool = False,
) -> DataFrame:
    """Join each row to every distinct ``outlet_dims`` group its customer belongs to.

    With ``keep_unmatched``, rows with no matching customer are kept with null outlet dimensions.
    """
    groups = outlets.select("customer_code", *outlet_dims).distinct()
    return lookup_join(
        df, groups, ["customer_code"], "left" if keep_unmatched else "inner"
    )


def aggregate_sales_by_dims(
    lines: DataFrame,
    outlets: DataFrame,
    outlet_dims: Sequence[str],
    line_dims: Sequence[str] = (),
    keep_unmatched: bool = False,
) -> DataFrame:
    """Aggregate sales by customer and line attributes.

    Lines are pre-aggregated per customer, which reduces a cash account to a few rows before the join.
    This saves nothing for dimensions at line grain; in that case, join first and aggregate once.
    """
    per_customer = aggregate_sales(lines, ["customer_code", *line_dims])
    joined = join_outlet_dims(per_customer, outlets, outlet_dims, keep_unmatched)
    return rollup_sales(joined, [*outlet_dims, *line_dims])


def invoice_totals(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute amount, quantity, first date, line count and distinct product count per non-null invoice number.

    Products are counted with ``collect_set``, whose size is bounded by the catalogue. A distinct count
    would store and shuffle all the partial sums once for every product on the invoice.
    """
    return (
        lines.filter(all_not_null("invoice_number"))
        .groupBy("invoice_number")
        .agg(
            total("net_amount").alias("invoice_amount"),
            total("base_qty").alias("invoice_qty"),
            F.min("invoice_date").alias("first_date"),
            count("*").alias("line_count"),
            size(collect_set("product_code")).cast("long").alias("product_count"),
            *extra_aggs,
        )
    )


def compute_invoice_totals(all_lines: DataFrame) -> DataFrame:
    """Compute each invoice's amount and quantity, and flag multi-customer invoices as ``is_shared``."""
    # Comparing hashes keeps this a hash aggregate; min/max on a string would need a sort aggregate.
    customer_hash = xxhash64("customer_code")
    totals = invoice_totals(
        all_lines, (F.min(customer_hash) != F.max(customer_hash)).alias("is_shared")
    )
    return totals.select("invoice_number", *INVOICE_MEASURES, "is_shared")


def with_invoice_totals(
    df: DataFrame, totals: DataFrame, measures: Sequence[str] = INVOICE_MEASURES
) -> DataFrame:
    """Add the totals from :func:`compute_invoice_totals` to each row. Report filters do not affect them."""
    return lookup_join(
        df, totals.select("invoice_number", *measures), ["invoice_number"], "left"
    )


def prepare_invoice_stats_input(
    invoice_sales: DataFrame,
    totals: DataFrame,
    measures: Sequence[str] = INVOICE_MEASURES,
) -> DataFrame:
    """Prepare sales per group and invoice for :func:`compute_invoice_stats`, with each row as one invoice."""
    with_totals = with_invoice_totals(invoice_sales, totals, measures)
    return with_totals.withColumn(
        "invoices", all_not_null("invoice_number").cast("long")
    )


def aggregate_by_invoice_qty(stats_input: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Aggregate each group's invoices by quantity. Quantities have low cardinality, so the result is small."""
    return stats_input.groupBy(*dims, "invoice_qty").agg(
        total("sales_amount").alias("sales_amount"), F.sum("invoices").alias("invoices")
    )


def compute_invoice_stats(stats_input: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Compute sales, ``invoice_count`` and the sum, mean and median of invoice-level measures per group.

    Each input row represents ``invoices`` invoices with the same totals and holds their ``sales_amount``.
    """
    measures = [name for name in INVOICE_MEASURES if name in stats_input.columns]
    stats_input = stats_input.select(*dims, *measures, "sales_amount", "invoices")
    sum_exprs, output_exprs = build_invoice_agg_exprs(measures)
    medians = {f"median_{name}": Quantile(name) for name in measures}
    stats = exact_quantiles(
        checkpoint(stats_input), dims, medians, sum_exprs, weight="invoices"
    )
    return stats.withColumns(output_exprs).select(*dims, *output_exprs, *medians)


def build_invoice_agg_exprs(
    measures: Sequence[str],
) -> tuple[dict[str, Column], dict[str, Column]]:
    """Return the expressions to sum over invoices and the report columns derived from those sums."""
    invoices = col("invoices")
    sum_exprs = {"sales_amount": col("sales_amount"), "invoice_count": invoices}
    output_exprs = {
        "sales_amount": col("sales_amount").cast(AMOUNT_TYPE),
        "invoice_count": zeroifnull("invoice_count"),
    }
    for name in measures:
        sum_exprs |= {
            name: col(name) * invoices,
            f"with_{name}": when(all_not_null(name), invoices),
        }
        output_exprs[name] = col(name).cast(AMOUNT_TYPE)
        output_exprs[f"mean_{name}"] = safe_divide(col(name), col(f"with_{name}"))
    return sum_exprs, output_exprs
