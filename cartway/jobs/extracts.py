"""Export the CSV extracts consumed by downstream jobs and reports."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count

from cartway.operators.partitions import ensure_min_parallelism
from cartway.sources.extracts import read_extract, write_extract
from cartway.workspace import run_concurrently

EXTRACTS = ("invoice_lines", "outlets", "route_outlets", "visit_plan")


def copy_to_csv(
    tables: Mapping[str, DataFrame],
    output_dir: str,
    keep_empty_text: bool = True,
    compress: bool = False,
) -> dict[str, str]:
    """Write a lossless CSV copy of each input table to ``output_dir/<table>`` and return the paths.

    Product labels repeat on every invoice line, so ``compress`` makes the output several times smaller.
    """
    paths = {table: f"{output_dir}/{table}" for table in tables}

    def write_table(table: str) -> None:
        write_extract(
            ensure_min_parallelism(tables[table], "row_id"),
            paths[table],
            table,
            keep_empty_text,
            compress,
        )

    spark = next(iter(tables.values())).sparkSession
    run_concurrently(spark, *[partial(write_table, table) for table in tables])
    return paths


def export_extracts(
    lines: DataFrame,
    outlets: DataFrame,
    route_outlets: DataFrame,
    visit_plan: DataFrame,
    output_dir: str,
) -> dict[str, DataFrame]:
    """Overwrite the four extracts, then read them back, verify their row counts and return them.

    Lines with a quantity of exactly 0 are not sales and are dropped. Empty strings become null,
    since downstream tools cannot distinguish the two.
    """
    nonzero_lines = lines.filter(~col("base_qty").eqNullSafe(0))
    tables = dict(zip(EXTRACTS, (nonzero_lines, outlets, route_outlets, visit_plan)))
    observations = {table: Observation() for table in tables}
    observed_tables = {
        table: df.observe(observations[table], count("*").alias("rows"))
        for table, df in tables.items()
    }
    paths = copy_to_csv(observed_tables, output_dir, keep_empty_text=False)
    verify_tasks = [
        partial(_read_and_verify_extract, df, observations[table], paths[table], table)
        for table, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(lines.sparkSession, *verify_tasks)))


def _read_and_verify_extract(
    written: DataFrame, tally: Observation, path: str, table: str
) -> DataFrame:
    def check_row_count(actual: int) -> None:
        if actual and actual == tally.get["rows"]:
            return
        # Recount: observed metrics may be missing for an empty table, and double-count a rerun stage.
        expected = written.count()
        if actual != expected:
            raise ValueError(
                f"{path} reads back as {actual} rows instead of {expected}"
            )

    return read_extract(written.sparkSession, path, table, check_row_count)
