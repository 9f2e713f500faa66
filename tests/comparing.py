"""Helpers for comparing query results against DuckDB."""

import importlib
import math
import os

import duckdb

from cartway.plans.registry import discover_queries
from cartway.sources.schemas import TABLES


def get_sql_statements():
    """Map query names to their reference SQL, where defined as an uppercase constant in ``<module>_sql``."""
    sql_by_name = {
        name: getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
        for name, query in discover_queries().items()
    }
    return {name: sql for name, sql in sql_by_name.items() if sql}


def run_sql(data_dir, sql):
    """Run SQL in DuckDB against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = f"{data_dir}/{table}.parquet"
            file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
            if os.path.exists(path):
                connection.execute(
                    f"CREATE VIEW {table} AS SELECT * FROM '{file_pattern}'"
                )
        return connection.sql(sql).to_arrow_table()


def assert_same_table(df, expected):
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    actual = df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _sorted_rows(table):
    doubles_last = sorted(table.schema, key=lambda field: field.type == "double")
    sorted_table = table.sort_by([(field.name, "ascending") for field in doubles_last])
    return zip(*[column.to_pylist() for column in sorted_table.columns])


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
