"""Tests for reading and writing CSV files and extracts. The malformed inputs are synthetic."""

import csv
from datetime import date
from decimal import Decimal
from itertools import product
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error, spark_partition_id
from pyspark.sql.types import StructType
from cartway.sources.csv_files import read_csv, write_csv
from cartway.sources.extracts import read_extract, write_extract
from cartway.sources.schemas import DECIMAL, LONG, column
from tests.comparing import assert_same_table
from tests.made_up import EDGE_CASE_STRINGS, INF, NAN, make_df

SPARK_EXCEPTIONS = (Py4JJavaError, PySparkException)


def test_invoice_extract_round_trip(spark, tmp_path):
    texts = [*EDGE_CASE_STRINGS, "", None, '\0"', "﻿x", "x" * 70_000]
    boundary_values = {
        "row_id": -(2**63),
        "product_code": 2**63 - 1,
        "invoice_date": date(1582, 10, 10),
        "base_qty": Decimal("-99999999999999.9999"),
        "net_amount": Decimal("0.0001"),
    }
    rows = [
        boundary_values,
        *[{"invoice_number": text, "subcategory": text} for text in texts],
    ]
    lines = make_df(spark, "invoice_lines", rows)
    write_extract(lines, f"{tmp_path}/lines", "invoice_lines")
    assert_same_table(
        read_extract(spark, f"{tmp_path}/lines", "invoice_lines"), lines.toArrow()
    )


def test_coordinates_round_trip(spark, tmp_path):
    values = [INF, -INF, NAN, 1e-300, 0.1 + 0.2, None]
    write_extract(
        make_df(spark, "route_outlets", [{"latitude": value} for value in values]),
        f"{tmp_path}/outlets",
        "route_outlets",
    )
    result = read_extract(spark, f"{tmp_path}/outlets", "route_outlets").orderBy(
        "row_id"
    )
    assert [repr(row.latitude) for row in result.collect()] == [
        repr(value) for value in values
    ]


@pytest.mark.parametrize("extra", ["Remark", "LATITUDE"])
def test_external_csv_columns_are_matched_by_header_name(spark, tmp_path, extra):
    path = tmp_path / "outlets.csv"
    text = f'﻿,longitude,Latitude,{extra},SALESMANCODE,customercode\r\n3.0,100.5,,x,"a\nb",007\r\n'
    path.write_bytes(text.encode())
    assert read_extract(spark, str(path), "route_outlets").collect() == [
        (3, "007", "a\nb", None, 100.5)
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("has_breaks", [False, True])
def test_large_file_is_split_on_record_boundaries(
    spark, tmp_path, settings, line_end, has_breaks
):
    settings({"spark.sql.files.maxPartitionBytes": "2k"})
    texts = [
        text for text in EDGE_CASE_STRINGS if has_breaks or not set(text) & set("\r\n")
    ] * 30
    rows = [(row_id, text, text, None, 1.5) for row_id, text in enumerate(texts)]
    with open(tmp_path / "outlets.csv", "w", newline="", encoding="utf-8") as file:
        header = ("", "CustomerCode", "SalesmanCode", "Latitude", "Longitude")
        csv.writer(file, lineterminator=line_end).writerows([header, *rows])
    result = read_extract(spark, str(tmp_path / "outlets.csv"), "route_outlets")
    assert sorted(result.collect()) == rows
    assert result.select(spark_partition_id()).distinct().count() > 2


@pytest.mark.parametrize("text", ['5" disk', "a\n" * 5000])
def test_read_preserves_unescaped_quote_or_field_spanning_splits(
    spark, tmp_path, settings, text
):
    settings({"spark.sql.files.maxPartitionBytes": "2k"})
    rows = [
        (row_id, text if row_id == 200 else "C", "S", None, 1.5)
        for row_id in range(600)
    ]
    field = f'"{text}"' if "\n" in text else text
    records = [
        f"{row_id},{field if row_id == 200 else 'C'},S,,1.5\n" for row_id in range(600)
    ]
    (tmp_path / "outlets.csv").write_text(
        ",CustomerCode,SalesmanCode,Latitude,Longitude\n" + "".join(records)
    )
    assert (
        sorted(
            read_extract(
                spark, str(tmp_path / "outlets.csv"), "route_outlets"
            ).collect()
        )
        == rows
    )


@pytest.mark.parametrize(
    "record", ["12.7,1", '12,"1,5"', '"1,200",1', "9" * 20 + ",1", "12," + "9" * 15]
)
def test_read_rejects_invalid_numbers(spark, tmp_path, record):
    (tmp_path / "lines.csv").write_text(f"product,qty\n12.0,1.5\n{record}\n")
    with pytest.raises(SPARK_EXCEPTIONS, match="is not a valid"):
        read_csv(
            spark,
            str(tmp_path),
            StructType([column("product", LONG), column("qty", DECIMAL)]),
        ).collect()


def test_failed_write_preserves_previous_output(spark, tmp_path):
    write_csv(spark.range(3), f"{tmp_path}/out")
    with pytest.raises(SPARK_EXCEPTIONS):
        write_csv(
            spark.range(9).select(raise_error(lit("lost")).cast("long").alias("id")),
            f"{tmp_path}/out",
        )
    assert (
        read_csv(spark, f"{tmp_path}/out", StructType([column("id", LONG)])).count()
        == 3
    )


def test_read_rejects_missing_column_or_invalid_value(spark, tmp_path):
    path = tmp_path / "outlets.csv"
    path.write_text(",CustomerCode,SalesmanCode,Latitude,Longitude\n0,C,S,north,1\n")
    with pytest.raises(ValueError, match="no column 'dc_code'"):
        read_extract(spark, str(path), "outlets")
    with pytest.raises(SPARK_EXCEPTIONS):
        read_extract(spark, str(path), "route_outlets").collect()


def test_read_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        ",CustomerCode,SalesmanCode,Latitude,Longitude\n0,C,S,1,2\n"
    )
    (tmp_path / "b.csv").write_text(
        ",CustomerCode,SalesmanCode,Longitude,Latitude\n0,C,S,2,1\n"
    )
    with pytest.raises(SPARK_EXCEPTIONS):
        read_extract(spark, str(tmp_path), "route_outlets").collect()


def test_read_rejects_incomplete_output(spark, tmp_path):
    (tmp_path / "_temporary").mkdir()
    (tmp_path / "part-0.csv").write_text(
        ",CustomerCode,SalesmanCode,Latitude,Longitude\n"
    )
    with pytest.raises(ValueError, match="incomplete"):
        read_extract(spark, str(tmp_path), "route_outlets")


def test_write_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for target in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_csv(spark.range(1), str(target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def make_invoice_record(**overrides):
    defaults = {
        "index": "0",
        "number": "V1",
        "day": "2022-09-01",
        "customer": "007",
        "product": "12.0",
    }
    defaults |= {
        "qty": "1",
        "net": "2",
        "discount": "",
        "price": "3",
        "name": "n",
        "a": "a",
        "b": "b",
    }
    return ",".join((defaults | overrides).values())
