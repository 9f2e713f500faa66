"""Table-driven filters based on saved member lists and chart selections."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from cartway.operators.joins import null_safe_join


def get_list_entries(member_lists: DataFrame, list_name: str) -> DataFrame:
    """Return the entries of the named saved list."""
    return member_lists.filter(col("list_name") == list_name)


def get_list_members(member_lists: DataFrame, list_name: str, column: str) -> DataFrame:
    """Return the distinct members of a saved list, aliased to the ``column`` they filter."""
    entries = get_list_entries(member_lists, list_name)
    return entries.select(col("member_name").alias(column)).distinct()


def cross_filter(df: DataFrame, selection: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the rows that match ``selection`` on ``keys``, using a null-safe left semi join."""
    return null_safe_join(df, selection, keys, "left_semi")


def flag_selected(
    df: DataFrame, selection: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether :func:`cross_filter` would keep each row."""
    selected_keys = selection.select(*keys).distinct().withColumn(flag_col, lit(True))
    return null_safe_join(df, selected_keys, keys, "left").withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def cascading_filter_options(
    df: DataFrame, predicates: Mapping[str, Column]
) -> DataFrame:
    """Return the values available to each filter control after applying all the other filters.

    ``predicates`` maps each filtered column to its current filter condition.
    """
    filter_structs = [
        struct(
            lit(column).alias("filter_name"),
            col(column).cast("string").alias("choice"),
            predicate.alias("is_selected"),
        )
        for column, predicate in predicates.items()
    ]
    failure_count = sum((~predicate).cast("int") for predicate in predicates.values())
    options = df.select(failure_count.alias("failures"), inline(array(*filter_structs)))
    passes_other_filters = col("failures") == (~col("is_selected")).cast("int")
    return options.filter(passes_other_filters).drop("failures").distinct()
