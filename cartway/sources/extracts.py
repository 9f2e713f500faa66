"""Read and write the CSV extracts used by the batch jobs and reports."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cartway.sources.csv_files import read_csv, write_csv
from cartway.sources.schemas import TABLES
from cartway.workspace import stage


def write_extract(
    df: DataFrame,
    path: str,
    table: str,
    quote_empty_strings: bool = True,
    compress: bool = False,
) -> None:
    """Overwrite the extract of an input table, with ``row_id`` as the first column under an empty header."""
    write_csv(
        df.select(TABLES[table].names),
        path,
        TABLES[table],
        quote_empty_strings,
        compress,
    )


def read_extract(
    spark: SparkSession,
    path: str,
    table: str,
    check_count: Callable[[int], None] | None = None,
) -> DataFrame:
    """Read the extract of ``invoice_lines``, ``outlets``, ``route_outlets`` or ``visit_plan``."""
    return read_csv(spark, path, TABLES[table], check_count)


def stage_extract(
    spark: SparkSession, path: str, table: str, *drop_columns: str
) -> DataFrame:
    """Parse an extract once and stage it as Parquet, so that later scans benefit from column pruning."""
    return stage(read_extract(spark, path, table).drop(*drop_columns))
