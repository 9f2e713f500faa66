"""Sales drill-downs for every level of the date, geography and organisation hierarchies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
)

from cartway.functions.amounts import total
from cartway.functions.dates import GRAINS, truncate_date
from cartway.functions.predicates import all_not_null
from cartway.operators.grouping import aggregate_at_levels, drill_levels
from cartway.operators.measures import aggregate_sales

GEOGRAPHY_HIERARCHY = ("region_name", "province", "province_local", "district")
ORGANISATION_HIERARCHY = ("dc_code", "salesman_code")


def date_drill(lines: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Aggregate sales, quantity and invoice count by day, month, quarter and year; null dates form their own group."""
    sum_aggs = [
        total("sales_amount").alias("sales_amount"),
        total("total_qty").alias("total_qty"),
    ]
    daily_invoice_totals = (
        lines.withColumnsRenamed(
            {"net_amount": "sales_amount", "base_qty": "total_qty"}
        )
        .groupBy("invoice_number", "invoice_date")
        .agg(*sum_aggs)
    )
    periods = [
        struct(
            lit(grain).alias("grain"),
            truncate_date("invoice_date", grain).alias("period_start"),
        )
        for grain in grains
    ]
    return (
        daily_invoice_totals.select("*", inline(array(*periods)))
        .groupBy("grain", "period_start")
        .agg(*sum_aggs, count_distinct("invoice_number").alias("invoice_count"))
    )


def build_customer_drilldown(
    lines: DataFrame, outlets: DataFrame, hierarchy: Sequence[str]
) -> DataFrame:
    """Sales, customers and buyers at each depth of a hierarchy of customer attributes.

    Nothing is lost on either side: groups without sales stay, and sales to unlisted customers
    fall in the all-null group.
    """
    customer_dims = outlets.select("customer_code", *hierarchy).distinct()
    flagged_customers = customer_dims.withColumn(
        "is_listed", all_not_null("customer_code")
    )
    customer_sales = flagged_customers.join(
        aggregate_sales(lines, ["customer_code"]), "customer_code", "full"
    )
    deduplicated_sales = aggregate_at_levels(
        customer_sales,
        "drill_depth",
        drill_levels(hierarchy),
        within=["customer_code", "is_listed", "sales_amount", "line_count"],
    )
    return deduplicated_sales.groupBy("drill_depth", *hierarchy).agg(
        total("sales_amount").alias("sales_amount"),
        count_if("is_listed").alias("customer_count"),
        count_if(col("is_listed") & all_not_null("line_count")).alias("buyer_count"),
    )
