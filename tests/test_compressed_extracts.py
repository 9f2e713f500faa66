"""Tests for lossless compression of intermediate extracts."""

from unittest.mock import patch

from cartway.jobs.extracts import copy_to_csv
from cartway.plans.routes import nightly_batch
from cartway.sources.extracts import read_extract
from cartway.sources.folders import get_size_bytes
from cartway.sources.tables import read_table


def test_nightly_batch_reads_losslessly_compressed_extracts(spark, odd_dir, tmp_path):
    with patch("cartway.plans.routes.run_nightly") as mock_run:
        nightly_batch(spark, odd_dir)
    compressed_path = mock_run.call_args.args[1].invoice_lines
    lines = read_table(spark, odd_dir, "invoice_lines")
    uncompressed_path = copy_to_csv({"invoice_lines": lines}, str(tmp_path))[
        "invoice_lines"
    ]
    assert (
        get_size_bytes(spark, compressed_path)
        < get_size_bytes(spark, uncompressed_path) / 2
    )
    assert (
        read_extract(spark, compressed_path, "invoice_lines")
        .orderBy("row_id")
        .collect()
        == lines.orderBy("row_id").collect()
    )
