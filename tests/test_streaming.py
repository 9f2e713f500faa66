"""Test streaming jobs with multiple batches, out-of-order input and a mid-run crash."""

import random
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cartway.plans import streams_sql as sql
from cartway.sources.tables import read_table, read_tables, stream_table
from cartway.streaming import baskets, exports, recommendations, rules, sales
from tests.comparing import assert_same_table, run_sql
from tests.made_up import make_arrow_table, make_invoice_lines

INVOICE_LINE_TABLES = ["invoice_lines"]
JOBS = {
    exports.track_invoice_exports: (["invoice_csv"], [], sql.STREAM_INVOICE_EXPORTS),
    sales.track_dc_monthly_sales: (
        INVOICE_LINE_TABLES,
        ["outlets"],
        sql.STREAM_DC_MONTHLY_SALES,
    ),
    sales.track_product_catalog: (INVOICE_LINE_TABLES, [], sql.STREAM_PRODUCT_CATALOG),
    sales.track_visit_sales: (
        ["visit_plan", *INVOICE_LINE_TABLES],
        [],
        sql.STREAM_VISIT_SALES,
    ),
    baskets.track_invoice_baskets: (
        INVOICE_LINE_TABLES,
        [],
        sql.STREAM_INVOICE_BASKETS,
    ),
    rules.track_basket_rules: (INVOICE_LINE_TABLES, [], sql.STREAM_BASKET_RULES),
    recommendations.track_recommendations: (
        INVOICE_LINE_TABLES,
        [],
        sql.STREAM_RECOMMENDATIONS,
    ),
}


def write_input_batch(input_dir, table, rows):
    table_dir = input_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")


def run_with_crash_recovery(spark, job, data_dir, work_dir):
    streaming_tables, static_tables, expected_sql = JOBS[job]
    input_dir = work_dir / "inbox"

    def run_job():
        streams = [
            stream_table(spark, str(input_dir), table, files_per_batch=1)
            for table in streaming_tables
        ]
        return job(
            *streams,
            *read_tables(spark, data_dir, *static_tables),
            str(work_dir / "job"),
        )

    def write_shuffled_batch(batch_index):
        for table in streaming_tables:
            rows = pq.read_table(f"{data_dir}/{table}.parquet")
            shuffled_indices = random.Random(0).sample(range(len(rows)), len(rows))
            write_input_batch(
                input_dir, table, rows.take(shuffled_indices[batch_index::3])
            )

    for table in streaming_tables:
        (input_dir / f"{table}.parquet").mkdir(parents=True)
    expected = run_sql(data_dir, expected_sql)
    assert_same_table(run_job(), expected.slice(0, 0))

    write_shuffled_batch(0)
    write_shuffled_batch(1)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        run_job()
    write_shuffled_batch(2)
    run_job()
    assert_same_table(run_job(), expected)
    return work_dir / "job"


def test_rules_stay_exact_when_small_batches_skip_mining(spark, tmp_path, monkeypatch):
    mining_spy = Mock(wraps=rules.frequent_itemsets)
    monkeypatch.setattr(rules, "frequent_itemsets", mining_spy)

    def process_batch(invoices):
        write_input_batch(
            tmp_path,
            "invoice_lines",
            make_arrow_table("invoice_lines", make_invoice_lines(invoices)),
        )
        lines = stream_table(spark, str(tmp_path), "invoice_lines")
        published = rules.track_basket_rules(lines, f"{tmp_path}/job")
        assert_same_table(published, run_sql(tmp_path, sql.STREAM_BASKET_RULES))
        return {rule.antecedents for rule in published.collect()}, mining_spy.call_count

    def make_invoices(prefix, count, *products):
        return {f"{prefix}{i}": dict.fromkeys(products, 1) for i in range(count)}

    history = (
        make_invoices("A", 50, 1, 2)
        | make_invoices("B", 49, 3, 4)
        | make_invoices("C", 901, 9)
    )
    assert process_batch(history) == ({"1", "2"}, 1)
    # One new invoice drops (1, 2) below 5% support; late lines on two existing invoices raise (3, 4) above it.
    assert process_batch(make_invoices("D", 1, 9) | make_invoices("C", 2, 3, 4)) == (
        {"3", "4"},
        1,
    )
    assert process_batch(make_invoices("E", 60, 5, 6)) == ({"5", "6"}, 2)
    assert not (tmp_path / "job" / "progress" / "state").exists()
