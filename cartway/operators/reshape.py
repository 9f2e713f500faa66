"""Pivot and unpivot helpers for exports. The jobs themselves use long-format tables."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, when

from cartway.functions.amounts import sum_or_zero
from cartway.functions.predicates import is_member


def pivot_sum(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    members: Mapping[str, Any],
    value: Column,
    other_col: str | None = None,
) -> DataFrame:
    """Sum ``value`` into one zero-filled column per member of ``pivot_col``, in a single shuffle.

    ``members`` maps output column names to members. If given, ``other_col`` sums all remaining rows.
    """
    conditions = {
        name: is_member(pivot_col, [member]) for name, member in members.items()
    }
    if other_col:
        conditions[other_col] = ~is_member(pivot_col, list(members.values()))
    sums = [
        sum_or_zero(when(condition, value)).alias(name)
        for name, condition in conditions.items()
    ]
    return df.groupBy(*keys).agg(*sums)


def unpivot_columns(
    df: DataFrame,
    id_cols: Sequence[str],
    columns: Sequence[str],
    value_col: str = "value",
) -> DataFrame:
    """Unpivot ``columns`` into rows, with the source column's name in ``column_name``. Nulls are kept."""
    if not columns:
        null_string = lit(None).cast("string")
        return df.select(
            *id_cols, null_string.alias("column_name"), null_string.alias(value_col)
        ).filter(lit(False))
    return df.unpivot(list(id_cols), list(columns), "column_name", value_col)
