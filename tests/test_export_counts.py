"""Tests that the export validates row counts without extra scans. The corrupted files are synthetic."""

from decimal import Decimal
from functools import partial
from types import SimpleNamespace

import pytest

from cartway.jobs import extracts
from cartway.jobs.extracts import EXTRACTS, copy_to_csv, export_extracts
from cartway.sources.extracts import read_extract
from cartway.sources.tables import read_tables
from tests.made_up import EDGE_CASE_STRINGS, make_df, write_tables
from tests.reading import count_input_rows

LINES = [
    {"product_name": f'Tea, "iced" {index % 7}', "base_qty": Decimal(1)}
    for index in range(20_000)
]


@pytest.fixture(params=["128m", "8k"], ids=["whole files", "split files"])
def any_split_size(request, settings):
    settings({"spark.sql.files.maxPartitionBytes": request.param})


def export(spark, folder, **tables):
    inputs = read_tables(spark, write_tables(folder, tables), *EXTRACTS)
    return export_extracts(*inputs, f"{folder}/extracts")


def test_scans_source_and_extract_once_each(spark, tmp_path, any_split_size):
    rows_read = count_input_rows(
        spark, partial(export, spark, tmp_path, invoice_lines=LINES)
    )
    assert 2 * len(LINES) <= rows_read < 2.1 * len(LINES)


@pytest.mark.parametrize("has_breaks", [False, True])
def test_row_count_check_handles_edge_cases_duplicates_and_empty_tables(
    spark, tmp_path, any_split_size, has_breaks
):
    texts = [
        text
        for text in [*EDGE_CASE_STRINGS, "", None]
        if has_breaks or "\n" not in (text or "")
    ]
    quantities = (Decimal(0), Decimal(-1), None)
    lines = [
        {"row_id": 7, "subcategory": text, "base_qty": qty}
        for text in texts
        for qty in quantities
    ] * 100
    exported = export(
        spark, tmp_path, invoice_lines=lines, outlets=[{"row_id": None}] * 3
    )
    assert [exported[table].count() for table in EXTRACTS] == [
        200 * len(texts),
        3,
        0,
        0,
    ]


@pytest.mark.parametrize("kept", [0, 19_999])
def test_export_fails_when_extract_is_missing_rows(
    spark, tmp_path, any_split_size, monkeypatch, kept
):
    def copy_and_truncate(tables, folder, **options):
        paths = copy_to_csv(tables, folder, **options)
        return paths | copy_to_csv(
            {"invoice_lines": make_df(spark, "invoice_lines", LINES[:kept])}, folder
        )

    monkeypatch.setattr(extracts, "copy_to_csv", copy_and_truncate)
    with pytest.raises(ValueError, match=f"reads back as {kept} rows instead of 20000"):
        export(spark, tmp_path, invoice_lines=LINES)


def test_export_tolerates_double_counted_stage_metrics(spark, tmp_path):
    lines = make_df(spark, "invoice_lines", LINES[:5])
    path = copy_to_csv({"invoice_lines": lines}, str(tmp_path))["invoice_lines"]
    assert (
        extracts._read_and_verify_extract(
            lines, SimpleNamespace(get={"rows": 10}), path, "invoice_lines"
        ).count()
        == 5
    )


def test_record_count_excludes_headers_and_blank_lines(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "2k"})
    header = ",CustomerCode,SalesmanCode,Latitude,Longitude\n"
    counts = []
    (tmp_path / "full.csv").write_text(header + "1,C,S,,1.5\n\n  \n" * 2000)
    (tmp_path / "bare.csv").write_text(header)
    assert (
        read_extract(spark, str(tmp_path), "route_outlets", counts.append).count()
        == 2000
    )
    assert counts == [2000]
