"""Invoice-level statistics by customer attributes, with handling for high-fan-out customers.

Joining invoices to the customer table duplicates each invoice for every group its customer belongs
to. For a cash account in thousands of groups, this causes a row explosion. If such a customer
exists, each invoice is allocated to its customer with the most groups, and only that customer's
sums and histogram are replicated. Exact values are fetched only for the bins that contain a
group's median. Both strategies produce the same results.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, lit, struct, when

from cartway.functions.predicates import all_not_null
from cartway.operators.joins import null_safe_join, lookup_join
from cartway.operators.measures import (
    INVOICE_MEASURES,
    rollup_sales,
    compute_invoice_stats,
    build_invoice_agg_exprs,
    join_outlet_dims,
    prepare_invoice_stats_input,
    aggregate_sales,
)
from cartway.operators.partitions import repartition_by_row_count
from cartway.operators.quantiles import Quantile, exact_quantiles, magnitude_bin
from cartway.operators.rows import append
from cartway.workspace import run_concurrently, stage

MAX_REPEATS = 32
_BINS_PER_DOUBLING = 32
_CUSTOMER = ["customer_code"]


def invoice_stats_by(
    lines: DataFrame,
    totals: DataFrame,
    outlets: DataFrame,
    outlet_dims: Sequence[str],
    line_dims: Sequence[str] = (),
    measures: Sequence[str] = INVOICE_MEASURES,
    medians: bool = True,
    keep_unmatched: bool = False,
) -> DataFrame:
    """:func:`~cartway.operators.measures.invoice_stats` of the lines per group; ``medians`` are optional.

    ``sizes`` are the :func:`~cartway.operators.measures.invoice_sizes` of all lines.
    """
    dims = [*outlet_dims, *line_dims]
    sum_exprs, output_exprs = build_invoice_agg_exprs(measures)
    groups = (
        outlets.filter(all_not_null(*_CUSTOMER))
        .select(*_CUSTOMER, *outlet_dims)
        .distinct()
    )

    def sum_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return df.groupBy(*keys).agg(
            *[F.sum(expr).alias(name) for name, expr in sum_exprs.items()]
        )

    if (
        not groups.groupBy(*_CUSTOMER)
        .count()
        .filter(col("count") > MAX_REPEATS)
        .count()
    ):
        stats_input = prepare_invoice_stats_input(
            _invoice_sales(lines, groups, line_dims, keep_unmatched), totals, measures
        )
        if medians:
            return compute_invoice_stats(stats_input, dims)
        return (
            sum_by_keys(stats_input, dims)
            .withColumns(output_exprs)
            .select(*dims, *output_exprs)
        )

    if keep_unmatched:
        groups = append(groups, lines.sparkSession.range(1).drop("id"))
    groups = stage(groups)
    allocated, secondary = _allocate_invoices(
        lines, totals, groups, line_dims, measures
    )
    partial_sums = append(
        null_safe_join(
            sum_by_keys(allocated, [*_CUSTOMER, *line_dims]), groups, _CUSTOMER
        ),
        sum_by_keys(secondary, dims),
    )
    stats = partial_sums.groupBy(*dims).agg(
        *[F.sum(name).alias(name) for name in sum_exprs]
    )
    stats = stats.withColumns(output_exprs).select(*dims, *output_exprs)
    return (
        null_safe_join(
            stats,
            _compute_medians(allocated, secondary, groups, line_dims, measures),
            dims,
            "left",
        )
        if medians
        else stats
    )


def _invoice_sales(
    lines: DataFrame, groups: DataFrame, line_dims: Sequence[str], keep_unmatched: bool
) -> DataFrame:
    """Aggregate sales per group and invoice, pre-aggregating before the join unless ``line_dims`` are given."""
    outlet_dims = groups.columns[1:]
    keys = [*outlet_dims, *line_dims, "invoice_number"]
    if line_dims:
        return aggregate_sales(
            join_outlet_dims(lines, groups, outlet_dims, keep_unmatched), keys
        )
    joined = join_outlet_dims(
        aggregate_sales(lines, [*_CUSTOMER, "invoice_number"]),
        groups,
        outlet_dims,
        keep_unmatched,
    )
    # Only multi-customer invoices still need merging, so skip partial aggregation in the join tasks.
    return rollup_sales(repartition_by_row_count(joined, lines.count(), *keys), keys)


def _allocate_invoices(
    lines: DataFrame,
    totals: DataFrame,
    groups: DataFrame,
    line_dims: Sequence[str],
    measures: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Return sales per customer and invoice, counting each invoice only for its customer with the most groups.

    The second DataFrame has one row per invoice and additional group of its other customers.
    Unmatched customers get a null customer code, which may or may not be present in ``groups``.
    """
    invoice_keys = [*line_dims, "invoice_number"]
    outlet_dims = groups.columns[1:]
    group_counts = groups.groupBy(*_CUSTOMER).agg(count("*").alias("width"))
    sales = lookup_join(
        aggregate_sales(lines, [*_CUSTOMER, *invoice_keys]),
        group_counts,
        _CUSTOMER,
        "left",
    )
    matched_code = when(all_not_null("width"), col("customer_code"))
    owner_priority = struct("width", "customer_code", matched_code.alias("listed_code"))
    with_owner = null_safe_join(
        sales,
        sales.groupBy(*invoice_keys).agg(F.max(owner_priority).alias("owner")),
        invoice_keys,
    )
    is_owner = col("customer_code").eqNullSafe(col("owner.customer_code"))
    allocated = stage(
        prepare_invoice_stats_input(with_owner, totals, measures).withColumns(
            {
                "invoices": when(is_owner, col("invoices")).otherwise(0),
                "customer_code": matched_code,
                "owner": col("owner.listed_code"),
            }
        )
    )
    non_owner_groups = null_safe_join(
        allocated.filter("invoices = 0 AND invoice_number IS NOT NULL"),
        groups,
        _CUSTOMER,
    )
    secondary = null_safe_join(
        non_owner_groups,
        groups.toDF("owner", *outlet_dims),
        ["owner", *outlet_dims],
        "left_anti",
    )
    count_only_cols = {
        "invoices": lit(1).cast("long"),
        "sales_amount": lit(None).cast(allocated.schema["sales_amount"].dataType),
    }
    return allocated, stage(
        secondary.select(*outlet_dims, *invoice_keys, *measures)
        .distinct()
        .withColumns(count_only_cols)
    )


def _compute_medians(
    allocated: DataFrame,
    secondary: DataFrame,
    groups: DataFrame,
    line_dims: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Compute each group's medians from the exact values in its median bins and the total weight on either side."""
    outlet_dims = groups.columns[1:]
    series_keys = [*outlet_dims, *line_dims, "measure"]
    customer_bin_keys = [*_CUSTOMER, *line_dims, "measure", "bin"]
    bin_aggs = F.sum("invoices").alias("invoices"), F.min("value").alias("value")

    def bin_measures(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        counted = df.filter("invoices > 0")
        values = counted.unpivot(
            [*keys, *line_dims, "invoices"], list(measures), "measure", "value"
        )
        bin_index = magnitude_bin(col("value").cast("double"), _BINS_PER_DOUBLING)
        return values.filter(all_not_null("value")).withColumn("bin", bin_index)

    owner_values = bin_measures(allocated, _CUSTOMER)
    secondary_values = bin_measures(secondary, outlet_dims)
    replicated_bins = null_safe_join(
        owner_values.groupBy(*customer_bin_keys).agg(*bin_aggs), groups, _CUSTOMER
    )
    window = Window.partitionBy(*series_keys)
    cumulative_count = F.sum("invoices").over(window.orderBy("bin"))
    median_position = (F.sum("invoices").over(window) - 1) / 2
    side = (
        when(cumulative_count <= floor(median_position), -1)
        .when(cumulative_count - col("invoices") > ceil(median_position), 1)
        .otherwise(0)
    )
    histogram = (
        append(replicated_bins, secondary_values)
        .repartition(*series_keys)
        .groupBy(*series_keys, "bin")
        .agg(*bin_aggs)
    )
    median_bin = when(col("side") == 0, col("bin")).alias("bin")
    collapsed_bins, value_counts = run_concurrently(
        allocated.sparkSession,
        lambda: stage(
            histogram.withColumn("side", side)
            .groupBy(*series_keys, "side", median_bin)
            .agg(*bin_aggs)
        ),
        lambda: stage(
            owner_values.groupBy(*customer_bin_keys, "value").agg(bin_aggs[0])
        ),
    )

    median_bins = collapsed_bins.filter("side = 0").select(*series_keys, "bin")
    values = append(
        collapsed_bins.filter("side <> 0"),
        null_safe_join(
            null_safe_join(median_bins, groups, outlet_dims),
            value_counts,
            customer_bin_keys,
        ),
        null_safe_join(secondary_values, median_bins, median_bins.columns, "left_semi"),
    )
    weighted = stage(values.select(*series_keys, "value", "invoices"))
    medians = exact_quantiles(
        weighted, series_keys, {"median": Quantile("value")}, weight="invoices"
    )
    return medians.groupBy(*series_keys[:-1]).agg(
        *[
            F.max(when(col("measure") == name, col("median"))).alias(f"median_{name}")
            for name in measures
        ]
    )
