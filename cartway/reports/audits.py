"""Data quality checks on input keys, to run before the jobs that depend on them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)

from cartway.functions.geometry import has_valid_coordinates
from cartway.functions.predicates import all_not_null
from cartway.operators.catalog import LABEL_COLUMNS, product_catalog
from cartway.operators.joins import BROADCAST_ROWS, null_safe_join
from cartway.operators.rows import append, keep_first_per_key
from cartway.reports.visits import ASSIGNMENT_KEYS
from cartway.workspace import checkpoint


def audit_keys(
    lines: DataFrame, outlets: DataFrame, visit_plan: DataFrame
) -> DataFrame:
    """Count the rows or keys that fail each check for missing, duplicate, conflicting or unmatched values."""
    row_count, unit_weight = col("count"), lit(1)
    encoded_lines = _encode_product_labels(lines.drop("row_id"))
    line_counts = encoded_lines.groupBy(encoded_lines.columns).count()
    outlet_counts = (
        outlets.filter(all_not_null("customer_code")).groupBy("customer_code").count()
    )
    customer_line_counts = (
        lines.filter(all_not_null("customer_code")).groupBy("customer_code").count()
    )
    visit_counts = visit_plan.groupBy(*ASSIGNMENT_KEYS).count()
    assignments = outlets.select(*ASSIGNMENT_KEYS).distinct()
    checks = {
        "line_missing_key": (
            lines.filter(
                ~all_not_null("invoice_number", "customer_code", "product_code")
            ),
            unit_weight,
        ),
        "line_repeated": (line_counts, row_count - 1),
        "line_unknown_customer": (
            customer_line_counts.join(outlet_counts, "customer_code", "left_anti"),
            row_count,
        ),
        "invoice_conflict": (_find_conflicting_invoices(lines), unit_weight),
        "product_conflict": (
            product_catalog(lines).filter(col("label_count") > 1),
            unit_weight,
        ),
        "customer_repeated": (outlet_counts.filter(row_count > 1), unit_weight),
        "outlet_unplaced": (outlets.filter(~has_valid_coordinates()), unit_weight),
        "visit_unmatched": (
            visit_counts.join(assignments, ASSIGNMENT_KEYS, "left_anti"),
            row_count,
        ),
    }
    return append(*[_count_failures(name, *check) for name, check in checks.items()])


def _encode_product_labels(lines: DataFrame) -> DataFrame:
    """Replace the product code and labels, which make up half of each line's bytes, with a surrogate key.

    Return the lines unchanged if the label lookup is too large to broadcast, since the join would shuffle the labels anyway.
    """
    product_cols = ["product_code", *LABEL_COLUMNS]
    label_lookup = checkpoint(
        lines.select(product_cols)
        .distinct()
        .withColumn("label_no", monotonically_increasing_id())
    )
    if label_lookup.count() > BROADCAST_ROWS:
        return lines
    return null_safe_join(lines, broadcast(label_lookup), product_cols).drop(
        *product_cols
    )


def _find_conflicting_invoices(lines: DataFrame) -> DataFrame:
    headers = lines.filter(all_not_null("invoice_number")).select(
        "invoice_number", "customer_code", "invoice_date"
    )
    has_multiple_customers = F.min("customer_code") != F.max("customer_code")
    has_multiple_dates = F.min("invoice_date") != F.max("invoice_date")
    invoices = headers.distinct().groupBy("invoice_number")
    return invoices.agg(
        (has_multiple_customers | has_multiple_dates).alias("conflict")
    ).filter("conflict")


def _count_failures(check_name: str, failures: DataFrame, weight: Column) -> DataFrame:
    failure_count = zeroifnull(F.sum(weight)).alias("failing_count")
    return failures.agg(lit(check_name).alias("check_name"), failure_count)


def unique_outlets(outlets: DataFrame, route_outlets: DataFrame) -> DataFrame:
    """Deduplicate outlets to the first row per customer, adding row counts and a route match status."""
    compare_cols = ["salesman_code", "latitude", "longitude"]
    valid_outlets = outlets.filter(all_not_null("customer_code")).select(
        "customer_code", "row_id", "dc_code", *compare_cols
    )
    assignments = keep_first_per_key(
        valid_outlets, ASSIGNMENT_KEYS, count("*").alias("listings")
    )
    customers = keep_first_per_key(
        assignments,
        ["customer_code"],
        F.sum("listings").alias("listing_count"),
        count("salesman_code").alias("salesman_count"),
    )
    route_lookup = keep_first_per_key(route_outlets, ["customer_code"]).select(
        "customer_code", struct(*compare_cols).alias("routed")
    )
    is_mismatch = {
        name: ~col(name).eqNullSafe(col("routed")[name]) for name in compare_cols
    }
    status = (
        when(isnull("routed"), "missing")
        .when(is_mismatch["salesman_code"], "other_salesman")
        .when(is_mismatch["latitude"] | is_mismatch["longitude"], "other_position")
        .otherwise("same")
    )
    return customers.join(route_lookup, "customer_code", "left").select(
        *valid_outlets.columns,
        "listing_count",
        "salesman_count",
        status.alias("route_status")
    )
