"""Null-safe row predicates. Each is always true or false, so it can be negated or reported."""

import operator
from collections.abc import Collection
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this is pushed down to the file scan."""
    return reduce(operator.and_, [col(column).isNotNull() for column in columns])


def is_finite(value: Column) -> Column:
    """Check that a number is not null, NaN or infinite."""
    return value.isNotNull() & (F.abs(value) < float("inf"))


def in_range(column: str, bounds: tuple[Any, Any] | None) -> Column:
    """Check that a date or string is within the inclusive bounds. ``None`` matches all rows."""
    if bounds is None:
        return lit(True)
    return all_not_null(column) & col(column).between(*bounds)


def is_member(column: str, members: Collection[Any] | DataFrame | None) -> Column:
    """Check that a value is in ``members``; null matches only if listed. Passing ``None`` matches all rows.

    ``members`` may be a single-column DataFrame of any size, which Spark evaluates as a join.
    """
    if members is None:
        return lit(True)
    if isinstance(members, DataFrame):
        return (
            members.toDF("_member")
            .filter(col("_member").eqNullSafe(col(column).outer()))
            .exists()
        )
    is_listed = col(column).isin([member for member in members if member is not None])
    return (
        col(column).isNull() | is_listed
        if None in members
        else all_not_null(column) & is_listed
    )
