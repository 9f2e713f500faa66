"""Tests for batch job outputs, failure handling and reruns."""

import csv
import json
from pathlib import Path

import pytest

from cartway import cli
from cartway.jobs.tiers import tier_customers
from cartway.operators.rules import Thresholds
from cartway.sources.tables import read_table


def read_records(output_dir):
    """Read CSV part files without Spark, as an external consumer would."""
    records = []
    for part_file in sorted(Path(output_dir).glob("part-*")):
        with part_file.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


FILES_OUT_OF_ORDER = ("day1.csv", "day2.csv", "day0.csv", "day1.csv")


def test_publishes_score_for_each_tier_count(spark, small_dir, tmp_path):
    tiers = tier_customers(
        read_table(spark, small_dir, "invoice_lines"), f"{tmp_path}/scores"
    )
    scores = spark.read.parquet(f"{tmp_path}/scores").orderBy("score").collect()
    assert sorted(row.tier_count for row in scores) == list(range(2, 11))
    assert scores[-1].is_chosen and scores[-1].tier_count == tiers.first().tier_count


def test_refresh_with_new_filters_overwrites_dashboards(spark, odd_dir, tmp_path):
    for category in ("Coffee", "Tea"):
        cli.main(["refresh", odd_dir, str(tmp_path), "--categories", category])
    assert len(list(tmp_path.glob("[!_]*"))) == 5
    for table in ("sales_overview", "region_sales", "dc_performance"):
        categories = (
            spark.read.parquet(f"{tmp_path}/{table}").select("category").dropna()
        )
        assert set(categories.collect()) == {("Tea",)}


def test_downstream_commands_read_exported_extracts(spark, odd_dir, tmp_path):
    cli.main(["export", odd_dir, str(tmp_path)])
    lines_path = f"{tmp_path}/invoice_lines"
    outlets_path = f"{tmp_path}/outlets"
    assert list(read_records(lines_path)[0])[:2] == ["", "InvoiceNumber"]

    cli.main(["explore", lines_path, outlets_path, f"{tmp_path}/reports"])
    report_paths = list(Path(tmp_path, "reports").glob("[!_]*"))
    assert len(report_paths) == 8 and not any(
        spark.read.parquet(str(path)).isEmpty() for path in report_paths
    )

    config = {"min_lift": 0, "min_confidence": 0.9, "transaction_file_name": lines_path}
    config["output_file_name"] = f"{tmp_path}/rules"
    Path(tmp_path, "job.json").write_text(json.dumps(config, indent=2))
    cli.main(["large-baskets", f"{tmp_path}/job.json"])
    assert (
        min(float(rule["confidence"]) for rule in read_records(f"{tmp_path}/rules"))
        >= 0.9
    )


@pytest.mark.parametrize(
    ("command", "written"),
    [
        ("load visits {data} {out}", "quarantine"),
        ("merge outlets {data} {out}", "table"),
        ("stream product-catalog {data} {out}", "products"),
        ("query monthly_sales {data} --save {out}/months", "months"),
    ],
)
def test_table_commands_write_parquet(spark, odd_dir, tmp_path, command, written):
    cli.main([arg.format(data=odd_dir, out=tmp_path) for arg in command.split()])
    assert list(Path(tmp_path, written).rglob("part-*.parquet"))
