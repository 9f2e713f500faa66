"""Sales reports by customer location."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when

from cartway.functions.amounts import total
from cartway.functions.predicates import is_finite, all_not_null
from cartway.operators.grouping import aggregate_at_levels, level_columns
from cartway.operators.invoice_groups import invoice_stats_by
from cartway.operators.joins import lookup_join
from cartway.operators.measures import compute_invoice_totals, aggregate_sales
from cartway.operators.ranking import percent_of_total
from cartway.operators.tiers import fit_tiers
from cartway.reports.scope import SAVED_SCOPE, ReportScope
from cartway.workspace import checkpoint

MAP_AREA_DIMS = ["province", "province_local"]
_COORDINATES = ("latitude", "longitude")


def filter_mappable_outlets(outlets: DataFrame, scope: ReportScope) -> DataFrame:
    """Return the in-scope outlets that have a local province name, which the map requires."""
    return scope.outlets(outlets).filter(all_not_null("province_local"))


def province_map(
    lines: DataFrame,
    outlets: DataFrame,
    scope: ReportScope = SAVED_SCOPE,
    tiers: int = 5,
) -> DataFrame:
    """Compute each province's sales, the centroid of its purchasing outlets and a fitted sales tier."""
    grouped_outlets = filter_mappable_outlets(outlets, scope).groupBy(
        "customer_code", *MAP_AREA_DIMS
    )
    coordinate_totals = grouped_outlets.agg(
        *[F.sum(_finite_or_null(axis)).alias(f"{axis}_sum") for axis in _COORDINATES],
        *[count(_finite_or_null(axis)).alias(f"{axis}_count") for axis in _COORDINATES],
    )
    customer_sales = lookup_join(
        coordinate_totals,
        aggregate_sales(scope.lines(lines), ["customer_code"]),
        ["customer_code"],
    )
    mean_coordinates = [
        try_divide(F.sum(f"{axis}_sum"), F.sum(f"{axis}_count")).alias(f"mean_{axis}")
        for axis in _COORDINATES
    ]
    province_sales = checkpoint(
        customer_sales.groupBy(*MAP_AREA_DIMS).agg(
            total("sales_amount").alias("sales_amount"), *mean_coordinates
        )
    )
    return province_sales.withColumn(
        "tier", fit_tiers(province_sales, "sales_amount", tiers).tier_of("sales_amount")
    )


def _finite_or_null(axis: str) -> Column:
    return when(is_finite(col(axis)), col(axis))


def region_table(
    lines: DataFrame, outlets: DataFrame, scope: ReportScope = SAVED_SCOPE
) -> DataFrame:
    """Compute sales, sales share and median invoice quantity by province, region and district, with totals.

    A customer listed in two districts counts in both but only once in their province, so
    subtotals are not necessarily additive.
    """
    levels = {
        "district": ["province", "region_name", "district"],
        "region": ["province", "region_name"],
        "province": ["province"],
        "total": [],
    }
    dims = ["row_level", *level_columns(levels)]
    customer_groups = aggregate_at_levels(
        scope.outlets(outlets), "row_level", levels, within=["customer_code"]
    )
    return invoice_stats_by(
        scope.lines(lines),
        compute_invoice_totals(lines),
        customer_groups,
        dims,
        measures=["invoice_qty"],
    ).select(
        *dims,
        "sales_amount",
        percent_of_total("sales_amount", col("row_level") == "total").alias(
            "sales_percent"
        ),
        "median_invoice_qty",
    )
