"""Partition groups of any size into bounded tiles (hash buckets) and apply NumPy code to them."""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartway.operators.joins import join_group_summary, null_safe_join
from cartway.operators.partitions import repartition_by_keys
from cartway.workspace import checkpoint

Columns = Mapping[str, Any]
TILE_PAIR_KEYS = ["low_tile", "high_tile"]


def compute_group_sizes(df: DataFrame, by: Sequence[str], tile_size: int) -> DataFrame:
    """Compute each group's row count (``group_size``) and number of tiles (``tile_count``)."""
    size = count("*")
    return df.groupBy(*by).agg(
        size.alias("group_size"),
        greatest(ceil(size / tile_size), lit(1)).alias("tile_count"),
    )


def assign_tile(id_col: str) -> Column:
    """Assign a tile by hashing ``id_col``, so assignments are deterministic across task retries."""
    return pmod(xxhash64(id_col), col("tile_count"))


def explode_tiles() -> Column:
    """Replicate a row for each tile of its group."""
    return explode(sequence(lit(0), col("tile_count") - 1))


def with_tiles(
    df: DataFrame, by: Sequence[str], id_col: str, tile_size: int
) -> DataFrame:
    """Hash-partition each group's rows, unique by ``id_col``, into tiles of about ``tile_size``."""
    return join_group_summary(
        df, compute_group_sizes(df, by, tile_size), by
    ).withColumn("tile", assign_tile(id_col))


def explode_tile_pairs(tiled_df: DataFrame) -> DataFrame:
    """Replicate each row for every tile pair that includes its own tile.

    Any two rows of a group are then compared in exactly one tile pair, and a large group
    is split into evenly sized units of work to avoid skew.
    """
    paired_df = tiled_df.withColumn("_other", explode_tiles())
    pair_cols = [least("tile", "_other"), greatest("tile", "_other")]
    return paired_df.withColumns(dict(zip(TILE_PAIR_KEYS, pair_cols))).drop("_other")


def split_tile_pair(pair: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return the rows of the low and high tiles, which are identical for a self-paired tile."""
    low, high = (
        pair.filter(pc.equal(pair["tile"], pair[key])) for key in TILE_PAIR_KEYS
    )
    return low, high


def split_oversized_groups(
    df: DataFrame, by: Sequence[str], limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups of at most ``limit`` rows and oversized groups (``None`` if absent)."""
    oversized = df.groupBy(*by).count().where(col("count") > limit)
    if oversized.isEmpty():
        return df, None
    keys = checkpoint(oversized.select(*by))
    return null_safe_join(df, keys, by, "left_anti"), checkpoint(
        null_safe_join(df, keys, by, "left_semi")
    )


def apply_to_tiles(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Columns],
    output_ddl: str,
    keeps: Sequence[str] = (),
) -> DataFrame:
    """Group by ``keys`` and apply ``func`` to each group. The caller must bound the group size.

    The result has the keys, the input columns that ``func`` passes through (``keeps``) and the
    new columns declared in ``output_ddl``.
    """
    schema = _build_result_schema(df, [*keys, *keeps], output_ddl)
    arrow_schema = to_arrow_schema(schema)
    return _repartition_and_group(df, keys).applyInArrow(
        lambda tile: _with_keys(func(tile), tile, keys, arrow_schema), schema
    )


def apply_to_cogrouped_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    output_ddl: str,
    keeps: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` as in :func:`apply_to_tiles`, for each key present in both DataFrames."""
    schema = _build_result_schema(left, [*keys, *keeps], output_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_cogroup(left_tile, right_tile):
        if not left_tile.num_rows or not right_tile.num_rows:
            return arrow_schema.empty_table()
        return _with_keys(func(left_tile, right_tile), left_tile, keys, arrow_schema)

    # Re-alias the columns to avoid ambiguous references when both sides share a source DataFrame.
    aliased_right = right.toDF(*right.columns)
    return (
        _repartition_and_group(left, keys)
        .cogroup(_repartition_and_group(aliased_right, keys))
        .applyInArrow(process_cogroup, schema)
    )


def _repartition_and_group(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    return repartition_by_keys(df, *keys).groupBy(*keys)


def _build_result_schema(
    df: DataFrame, columns: Sequence[str], output_ddl: str
) -> StructType:
    fields = [df.schema[name] for name in columns] + StructType.fromDDL(
        output_ddl
    ).fields
    return StructType(fields).toNullable()


def _with_keys(
    columns: Columns, tile: pa.Table, keys: Sequence[str], schema: pa.Schema
) -> pa.Table:
    if not columns:
        return schema.empty_table()
    first_row_indices = np.zeros(len(next(iter(columns.values()))), np.int32)
    return pa.table(
        {**{key: tile[key].take(first_row_indices) for key in keys}, **columns}, schema
    )
