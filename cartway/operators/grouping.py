"""Multi-level aggregation with grouping sets: subtotals, marginal totals and drill-down hierarchies."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

GroupingLevels = Mapping[str | int | bool, Sequence[str]]


def level_columns(levels: GroupingLevels) -> list[str]:
    """Return the distinct grouping columns across all levels, in order of first appearance."""
    return list(
        dict.fromkeys(column for columns in levels.values() for column in columns)
    )


def drill_levels(hierarchy: Sequence[str]) -> GroupingLevels:
    """Map each drill-down depth to its columns: 1 to the first column, 2 to the first two, and so on."""
    return {depth: hierarchy[:depth] for depth in range(1, len(hierarchy) + 1)}


def aggregate_at_levels(
    df: DataFrame,
    level_col: str,
    levels: GroupingLevels,
    *measures: Column,
    within: Sequence[str] = ()
) -> DataFrame:
    """Aggregate at every level in one shuffle; without measures, return each level's distinct rows.

    ``level_col`` identifies each row's level, which distinguishes a rolled-up column from a null
    in the data. The ``within`` columns are included in every grouping set.
    """
    columns = level_columns(levels)
    grouping_sets = [[*within, *keys] for keys in levels.values()]
    label_exprs = []
    for name, keys in levels.items():
        grouping_id = sum(
            1 << bit for bit, column in enumerate(columns[::-1]) if column not in keys
        )
        label_exprs.append(when(F.grouping_id() == grouping_id, lit(name)))
    grouped = df.groupingSets(grouping_sets, *within, *columns)
    return grouped.agg(coalesce(*label_exprs).alias(level_col), *measures)
