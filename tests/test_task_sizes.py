"""Test that larger tables increase the task count rather than the task size."""

import uuid
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from cartway.operators.measures import join_outlet_dims
from cartway.operators.neighbours import find_similar_customers
from cartway.operators.partitions import get_shuffle_partition_count
from cartway.plans.registry import discover_queries
from cartway.sources.tables import read_table, stream_table
from cartway.sources.task_sizes import tune_partition_sizes
from cartway.streaming.batches import process_available_batches
from tests.made_up import make_arrow_table, make_invoice_lines

NUM_FILES = 96


@pytest.fixture
def session(spark):
    """Return a session with Spark's default partition sizes that splits scans by bytes, ignoring core count."""
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.files.minPartitionNum", "1")
    return new_session


@pytest.fixture(scope="module")
def many_files(tmp_path_factory):
    """Write synthetic tables. Spark's 4 MB open cost per file makes invoice_lines count as a large table."""
    data_dir = tmp_path_factory.mktemp("many_files")
    (data_dir / "invoice_lines.parquet").mkdir()
    for i in range(NUM_FILES):
        lines = make_arrow_table(
            "invoice_lines", make_invoice_lines({f"I{i}": {1: 1, 2: 2}})
        )
        pq.write_table(lines, data_dir / "invoice_lines.parquet" / f"{i}.parquet")
    outlet = {
        "customer_code": "C1",
        "region_name": "North",
        "province": "Hills",
        "dc_code": "BBB",
    }
    for table, rows in {
        "outlets": [outlet],
        "route_outlets": [],
        "visit_plan": [],
        "invoice_csv": [],
    }.items():
        pq.write_table(make_arrow_table(table, rows), data_dir / f"{table}.parquet")
    return str(data_dir)


def get_max_stage_tasks(session, build_df):
    """Build and collect a DataFrame, and return the highest task count of any stage."""
    sc = session.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        assert build_df().collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stages = [
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    ]
    return max(info.numTasks for info in map(tracker.getStageInfo, stages) if info)


@pytest.mark.parametrize(
    "name",
    [
        "regional_recommendations",
        "customer_type_invoice_stats",
        "product_table",
        "column_profile",
        "region_table",
        "invoice_totals",
        "merge_invoice_exports",
    ],
)
def test_invoice_line_scan_limits_files_per_task(session, many_files, name):
    assert (
        get_max_stage_tasks(
            session, lambda: discover_queries()[name](session, many_files)
        )
        >= NUM_FILES / 4
    )


def test_shuffle_partitions_scale_with_largest_table(session):
    for table_bytes in (8 << 30, 1 << 30):
        tune_partition_sizes(session, table_bytes)
        assert get_shuffle_partition_count(session) == 1024


def test_user_configured_partition_size_is_preserved(session, many_files):
    session.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    assert read_table(session, many_files, "invoice_lines").rdd.getNumPartitions() == 1


def test_skewed_join_key_is_split_across_tasks(session, many_files):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    with patch("cartway.sources.task_sizes.TASK_BYTES", 10_000):
        lines, outlets = (
            read_table(session, many_files, table)
            for table in ("invoice_lines", "outlets")
        )
    joined = join_outlet_dims(lines, outlets, ["customer_type"], keep_unmatched=True)
    partition_ids = joined.selectExpr("*", "spark_partition_id() AS task").toArrow()[
        "task"
    ]
    assert len(partition_ids) == 2 * NUM_FILES and len(partition_ids.unique()) > 1


def test_neighbour_ranking_tasks_scale_with_candidate_count(session):
    baskets = session.range(200).selectExpr(
        "string(id) AS customer_code", "array(id % 7, 7 + id % 5) AS items"
    )
    with patch("cartway.operators.partitions._ROWS_PER_SORT", 25):
        assert (
            get_max_stage_tasks(session, lambda: find_similar_customers(baskets))
            >= 200 * 5 / 25
        )


def test_micro_batch_limits_files_per_task(session, many_files, tmp_path):
    task_counts = []
    lines = stream_table(session, many_files, "invoice_lines")
    process_available_batches(
        lines,
        str(tmp_path),
        lambda batch, _: task_counts.append(batch.rdd.getNumPartitions()),
    )
    assert sum(task_counts) >= NUM_FILES / 4


def test_moderately_skewed_join_key_is_split_with_few_shuffle_partitions(session):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "24")
    with patch("cartway.sources.task_sizes.TASK_BYTES", 10_000):
        tune_partition_sizes(session, 0)
    join_key_expr = "if(id % 10 = 0, 'CASH', string(id % 5000)) AS customer_code"
    lines = session.range(100_000, numPartitions=8).selectExpr(
        join_key_expr, "xxhash64(id) AS row_id"
    )
    outlets = session.range(5000).selectExpr(join_key_expr, "'Shop' AS customer_type")
    joined = join_outlet_dims(lines, outlets, ["customer_type"], keep_unmatched=True)
    joined_pdf = (
        joined.selectExpr("*", "spark_partition_id() AS task").toArrow().to_pandas()
    )
    assert (
        len(joined_pdf) == 100_000
        and joined_pdf[joined_pdf.customer_code == "CASH"].task.nunique() > 1
    )
