"""Schema alignment, deduplication and union helpers."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, min_by, struct
from pyspark.sql.types import StructType


def conform_to_schema(
    df: DataFrame, schema: StructType, column_mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Select, rename and cast columns to match ``schema``; ``column_mapping`` maps target to source names."""
    column_mapping = column_mapping or {}
    return df.select(
        [
            col(column_mapping.get(field.name, field.name))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        ]
    )


def keep_first_per_key(
    df: DataFrame, keys: Sequence[str], *aggs: Column, order: Column | str = "row_id"
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the lowest ``order`` and adding any group-level ``aggs``.

    Uses an aggregate rather than a window, so each task shuffles only one row per key.
    """
    return _deduplicate(min_by, df, keys, aggs, order)


def keep_last_per_key(
    df: DataFrame, keys: Sequence[str], *aggs: Column, order: Column | str = "row_id"
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``order`` and adding any group-level ``aggs``."""
    return _deduplicate(max_by, df, keys, aggs, order)


def _deduplicate(select_row, df, keys, aggs, order) -> DataFrame:
    non_key_struct = struct(*[name for name in df.columns if name not in keys])
    deduplicated = df.groupBy(*keys).agg(
        select_row(non_key_struct, order).alias("_row"), *aggs
    )
    return deduplicated.select(*keys, "_row.*", *deduplicated.columns[len(keys) + 1 :])


def append(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
