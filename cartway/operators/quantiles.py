"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. However, clamping
every value to a bracket around a quantile does not change that quantile. A histogram pass therefore
finds a narrow bracket for each group first, so ``percentile`` only sees the few distinct values
inside it. Every pass uses map-side aggregation, regardless of group size.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    percentile,
    signum,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import DataType, DecimalType

from cartway.operators.joins import BROADCAST_ROWS, join_group_summary
from cartway.workspace import checkpoint

MAX_BRACKET_VALUES = 250_000
_BINS_PER_DOUBLING = 32
_BINS_PER_REFINEMENT = 8192


class Quantile(NamedTuple):
    """The interpolated value of ``column`` at zero-based position ``share * (n - 1)``."""

    column: str
    share: float = 0.5


class ValueBounds(NamedTuple):
    """Precomputed value statistics that save passes over the data.

    The columns are expressions over the grouping keys: each group's minimum, maximum and largest
    decimal scale (null if the scale is unbounded).
    """

    value_count: int
    low: Column
    high: Column
    scale: Column


def magnitude_bin(value: Column, bins_per_doubling: int) -> Column:
    """Return a monotonically non-decreasing, log-scale bin index for values of unknown range."""
    return floor(signum(value) * log2(1 + F.abs(value)) * bins_per_doubling)


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, Quantile],
    sums: Mapping[str, Column] | None = None,
    weight: str | None = None,
    max_values: int = MAX_BRACKET_VALUES,
    extent: ValueBounds | None = None,
) -> DataFrame:
    """Compute the named ``sums`` and ``quantiles`` of finite values per group, ignoring nulls.

    The ``weight`` column gives each row's frequency in the quantiles. ``rows`` is read once per
    pass, so it should be a scan or a checkpoint. Brackets are narrowed, usually in one pass, until
    no group can send more than ``max_values`` values to a single task.
    Passing ``extent`` skips the row count and makes the initial brackets narrower.
    """
    sums, row_weight = sums or {}, col(weight) if weight else lit(1)
    values = {
        name: col(quantile.column).cast("double")
        for name, quantile in quantiles.items()
    }
    if (extent.value_count if extent else rows.count()) > max_values:
        rows = _with_quantile_brackets(
            rows, keys, quantiles, values, row_weight, max_values, extent
        )
        values = _clamp_to_brackets(values)

    value_counts = rows.groupBy(
        *keys, *[value.alias(name) for name, value in values.items()]
    ).agg(
        F.sum(row_weight).alias("_count"),
        *[F.sum(expr).alias(name) for name, expr in sums.items()],
    )
    return value_counts.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in sums],
        *[
            percentile(name, quantile.share, col("_count")).alias(name)
            for name, quantile in quantiles.items()
        ],
    )


def _with_quantile_brackets(
    rows: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, Quantile],
    values: Mapping[str, Column],
    row_weight: Column,
    max_values: int,
    extent: ValueBounds | None,
) -> DataFrame:
    """Add each group's quantile brackets to its rows, narrowed to at most ``max_values`` distinct values."""
    max_distinct_exprs = [
        F.max(
            _max_distinct_values(
                _bracket_col(name),
                (
                    extent.scale
                    if extent
                    else _decimal_scale(rows.schema[quantile.column].dataType)
                ),
            )
        )
        for name, quantile in quantiles.items()
    ]
    histogram = _build_initial_histogram(rows, keys, quantiles, row_weight, extent)
    while True:
        brackets = checkpoint(_find_brackets(histogram, keys, quantiles))
        group_count, *max_distinct_counts = brackets.agg(
            F.count("*"), *max_distinct_exprs
        ).first()
        should_broadcast = bool(keys) and group_count <= BROADCAST_ROWS
        bracketed = join_group_summary(
            rows, broadcast(brackets) if should_broadcast else brackets, keys
        )
        if all(count is None or count <= max_values for count in max_distinct_counts):
            return bracketed
        binned_values = [
            (value, _linear_bin(value, *_bracket_bounds(name)))
            for name, value in _clamp_to_brackets(values).items()
        ]
        histogram = _build_histogram(bracketed, keys, binned_values, row_weight)


def _build_initial_histogram(
    rows: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, Quantile],
    row_weight: Column,
    extent: ValueBounds | None,
) -> DataFrame:
    """Run :func:`_build_histogram` on all values. Quantiles of the same column share one histogram."""

    def bin_column(column: str) -> tuple[Column, Column]:
        value = col(column).cast("double")
        bin_index = magnitude_bin(value, _BINS_PER_DOUBLING)
        # Linear bins separate large, closely spaced values, such as IDs and codes, that share a magnitude.
        return value, (
            bin_index + _linear_bin(value, extent.low, extent.high)
            if extent
            else bin_index
        )

    indices_by_column = defaultdict(list)
    for index, quantile in enumerate(quantiles.values()):
        indices_by_column[quantile.column].append(index)
    per_column = _build_histogram(
        rows, keys, [bin_column(column) for column in indices_by_column], row_weight
    )
    return per_column.withColumn(
        "_no", explode(get(lit(list(indices_by_column.values())), "_no"))
    )


def _build_histogram(
    rows: DataFrame,
    keys: Sequence[str],
    binned_values: Sequence[tuple[Column, Column]],
    row_weight: Column,
) -> DataFrame:
    """Compute the total weight, row count and value range per group, quantile index and bin."""
    entries = [
        struct(lit(index).alias("_no"), value.alias("_value"), bin_index.alias("_bin"))
        for index, (value, bin_index) in enumerate(binned_values)
    ]
    return (
        rows.select(*keys, row_weight.alias("_count"), inline(array(*entries)))
        .filter(col("_value").isNotNull() & (col("_count") > 0))
        .groupBy(*keys, "_no", "_bin")
        .agg(
            F.sum("_count").alias("_count"),
            F.count("*").alias("_rows"),
            F.min("_value").alias("_low"),
            F.max("_value").alias("_high"),
        )
    )


def _find_brackets(
    histogram: DataFrame, keys: Sequence[str], quantiles: Mapping[str, Quantile]
) -> DataFrame:
    """For each group and quantile, find the bin that contains it or the gap between the two adjacent bins."""
    window = Window.partitionBy(*keys, "_no")
    probability = get(
        lit([quantile.share for quantile in quantiles.values()]), col("_no")
    )
    cumulative = histogram.repartition(*(keys or ["_no"])).withColumns(
        {
            "_end": F.sum("_count").over(window.orderBy("_bin")),
            "_position": (F.sum("_count").over(window) - 1) * probability,
        }
    )
    quantile_bins = cumulative.filter(
        "_end > floor(_position) AND _end - _count <= ceil(_position)"
    )

    def build_bracket(index: int) -> Column:
        low, high, row_count = (
            F.expr(f"if(_no = {index}, {column}, NULL)")
            for column in ("_low", "_high", "_rows")
        )
        return struct(
            least(F.max(low), F.min(high)).alias("low"),
            greatest(F.max(low), F.min(high)).alias("high"),
            when(F.max(low) < F.min(high), F.max(row_count))
            .otherwise(0)
            .alias("rows_inside"),
        )

    return quantile_bins.groupBy(*keys).agg(
        *[
            build_bracket(index).alias(f"_bracket_{name}")
            for index, name in enumerate(quantiles)
        ]
    )


def _bracket_col(name: str) -> Column:
    return col(f"_bracket_{name}")


def _bracket_bounds(name: str) -> tuple[Column, Column]:
    return _bracket_col(name)["low"], _bracket_col(name)["high"]


def _decimal_scale(data_type: DataType) -> Column:
    return lit(data_type.scale if isinstance(data_type, DecimalType) else None)


def _max_distinct_values(bracket: Column, scale: Column) -> Column:
    """Return an upper bound on a bracket's distinct values, based on its row count and the decimal scale."""
    steps = (bracket["high"] - bracket["low"]) * F.pow(10.0, scale)
    return least(bracket["rows_inside"], steps + 1)


def _clamp_to_brackets(values: Mapping[str, Column]) -> dict[str, Column]:
    clamped = {}
    for name, value in values.items():
        low, high = _bracket_bounds(name)
        clamped[name] = when(value < low, low).when(value > high, high).otherwise(value)
    return clamped


def _linear_bin(value: Column, low: Column, high: Column) -> Column:
    return floor(try_divide(value - low, high - low) * _BINS_PER_REFINEMENT)
