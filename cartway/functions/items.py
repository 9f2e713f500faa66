"""Item list expressions. Lists are processed as arrays and formatted as strings only for output."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    collect_set,
    get,
    lit,
    size,
    sort_array,
    split_part,
    trim,
)

SEPARATOR = ", "


def collect_sorted_set(item: Column | str) -> Column:
    """Collect a group's distinct items into a sorted array, bounded by the catalogue size."""
    return sort_array(collect_set(item))


def contains_all(items: Column | str, required_items: Column | str) -> Column:
    """Check whether ``items`` contains every element of ``required_items``."""
    return size(array_except(required_items, items)) == 0


def format_items(items: Column | str) -> Column:
    """Join items into a comma-separated string. Nulls become empty strings to preserve positions."""
    column = col(items) if isinstance(items, str) else items
    return array_join(column.cast("array<string>"), SEPARATOR, null_replacement="")


def category_label(categories: Column | str) -> Column:
    """Join item categories into one label, skipping nulls."""
    return array_join(categories, SEPARATOR)


def nth_item(text: Column | str, n: int) -> Column:
    """Return the n-th item (1-based) of a formatted list, or an empty string if out of range."""
    return trim(split_part(text, lit(","), lit(n)))


def items_to_columns(
    items: Column | str, prefix: str, num_columns: int
) -> list[Column]:
    """Expand an array into one numbered column per index, padding with nulls."""
    return [get(items, index).alias(f"{prefix}{index}") for index in range(num_columns)]
