"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from cartway.jobs.sheets import run_sheet
from cartway.operators.joins import broadcast_if_small
from cartway.operators.measures import (
    compute_invoice_totals,
    join_outlet_dims,
    with_invoice_totals,
)
from cartway.plans import sheets
from cartway.reports.scope import ReportScope
from cartway.sources.tables import read_tables


def get_executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_predicate_pushdown_and_column_pruning(spark, small_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(sheets.monthly_sales(spark, small_dir))
    assert "GreaterThanOrEqual(invoice_date,2022-02-01)" in plan
    assert "LessThanOrEqual(dc_code,YSR)" in plan
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "invoice_date:date,customer_code:string,net_amount:decimal(18,4)",
        "dc_code:string,customer_code:string,province:string",
    }


def test_saved_list_filter_uses_semi_join_without_nested_loop(spark, small_dir):
    plan = get_executed_plan(
        run_sheet(spark, small_dir, "category_share", category_list="category_filter")
    )
    assert "LeftSemi" in plan and "NestedLoop" not in plan


@pytest.mark.parametrize(
    ("hot_key", "join"),
    [
        ("customer_code", lambda lines, outlets: ReportScope().sales(lines, outlets)),
        (
            "customer_code",
            lambda lines, outlets: join_outlet_dims(lines, outlets, ["dc_code"], True),
        ),
        (
            "invoice_number",
            lambda lines, _: with_invoice_totals(lines, compute_invoice_totals(lines)),
        ),
    ],
    ids=["scope", "customer attributes", "invoice totals"],
)
def test_aqe_splits_skewed_join_partition(spark, medium_dir, settings, hot_key, join):
    # Disable auto-broadcast and lower the skew thresholds so the small test tables trigger a skew join.
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    lines, outlets = read_tables(spark, medium_dir, "invoice_lines", "outlets")
    skewed_key = when(col("row_id") % 3 == 0, "HOT").otherwise(col(hot_key))
    joined_df = join(
        lines.withColumn(hot_key, skewed_key).repartition(8).checkpoint(), outlets
    )
    assert "skew=true" in get_executed_plan(joined_df.agg(F.max(F.hash("*"))))


def test_broadcasts_only_within_row_limit(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df, lookup_df = spark.range(100), spark.range(10)
    assert "BroadcastHashJoin" in get_executed_plan(
        df.join(broadcast_if_small(lookup_df, 10), "id")
    )
    assert "BroadcastHashJoin" not in get_executed_plan(
        df.join(broadcast_if_small(lookup_df, 9), "id")
    )
