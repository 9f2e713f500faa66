"""Profiling reports for the input tables: data types, distributions and distinct values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    call_function,
    col,
    get,
    inline,
    isnull,
    lit,
    posexplode,
    shiftright,
    stddev_samp,
    struct,
    when,
)
from pyspark.sql.types import DataType, DecimalType, IntegralType, NumericType

from cartway.functions.amounts import total, sum_or_zero
from cartway.functions.dates import date_parts, month_start
from cartway.functions.predicates import is_finite, all_not_null
from cartway.operators.measures import rollup_sales, aggregate_sales
from cartway.operators.quantiles import ValueBounds, Quantile, exact_quantiles
from cartway.operators.ranking import (
    order_by_measure,
    top_n_rows,
    rank_within,
    with_row_index,
)
from cartway.operators.reshape import unpivot_columns
from cartway.operators.rows import append
from cartway.workspace import checkpoint

_COLUMN = ["table_name", "column_name"]


def summarise_lines(lines: DataFrame) -> DataFrame:
    """Compute the minimum ``row_id``, total ``net_amount`` and ``line_count`` per month, category and subcategory.

    Column names are preserved, with ``invoice_date`` truncated to the month, so that several
    reports can read this small aggregate instead of the invoice lines.
    """
    return lines.groupBy(
        month_start().alias("invoice_date"), "category", "subcategory"
    ).agg(
        F.min("row_id").alias("row_id"),
        total("net_amount").alias("net_amount"),
        F.count("*").alias("line_count"),
    )


def preview(
    rows: DataFrame, count: int = 10, known_ids: DataFrame | None = None
) -> DataFrame:
    """Return the first ``count`` rows in file order, numbered by ``preview_no``.

    Only ``row_id`` is scanned in full; the other columns are read with a filter on it. If ``known_ids``
    holds at least ``count`` existing ``row_id`` values, the smallest ``count`` of them bound that scan too.
    """
    if known_ids is not None:
        smallest_ids = (
            known_ids.select("row_id")
            .filter(all_not_null("row_id"))
            .orderBy("row_id")
            .take(count)
        )
        if smallest_ids and len(smallest_ids) == count:
            rows = rows.filter(
                isnull("row_id") | (col("row_id") <= smallest_ids[-1].row_id)
            )
    last_id = (
        rows.select("row_id")
        .orderBy("row_id")
        .limit(count)
        .agg(F.max("row_id"))
        .first()[0]
    )
    return top_n_rows(
        rows.filter(col("row_id") <= lit(last_id)), ["row_id"], count, "preview_no"
    )


def column_types(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the position and data type of every column in the given tables."""
    columns = [
        struct(lit(table), lit(name), lit(column_no), lit(data_type))
        for table, rows in tables.items()
        for column_no, (name, data_type) in enumerate(rows.dtypes)
    ]
    spark = next(iter(tables.values())).sparkSession
    metadata = spark.range(1, numPartitions=1).select(inline(array(*columns)))
    return metadata.toDF(*_COLUMN, "column_no", "data_type")


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the data type and the row, null and exact distinct counts of every column in the given tables."""
    partial_counts = []
    for table, rows in tables.items():
        # Count columns of the same type together, so that no value is cast or read twice.
        for data_type in dict.fromkeys(data_type for _, data_type in rows.dtypes):
            columns = [
                name for name, column_type in rows.dtypes if column_type == data_type
            ]
            group_counts = _count_column_values(unpivot_columns(rows, [], columns))
            partial_counts.append(
                group_counts.select(
                    lit(table).alias("table_name"),
                    "column_name",
                    isnull("value").alias("is_null"),
                    "count",
                    "distinct_count",
                )
            )
    counts = (
        append(*partial_counts)
        .groupBy(*_COLUMN)
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(col("is_null"), col("count"))).alias("null_count"),
            F.sum("distinct_count").alias("distinct_count"),
        )
    )
    return column_types(tables).join(counts, _COLUMN, "left").fillna(0)


def _count_column_values(unpivoted: DataFrame) -> DataFrame:
    """Compute each column's ``count`` and ``distinct_count`` over disjoint groups of values.

    Integers are bucketed into 64-bit bitmaps. IDs compress so well in a shuffle that a single
    task would otherwise receive millions of them, each with its own aggregation entry.
    """
    value = col("value")
    count = F.count("*").alias("count")
    if not isinstance(unpivoted.schema["value"].dataType, IntegralType):
        return (
            unpivoted.groupBy("column_name", value)
            .agg(count)
            .withColumn("distinct_count", all_not_null("value").cast("int"))
        )
    bit = call_function(
        "shiftleft", lit(1).cast("long"), value.bitwiseAND(63).cast("int")
    )
    buckets = unpivoted.groupBy("column_name", shiftright(value, 6).alias("run"))
    return buckets.agg(
        count, bit_count(bit_or(bit)).alias("distinct_count")
    ).withColumnRenamed("run", "value")


def describe_numeric(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each numeric column.

    Nulls, NaN and infinities are skipped.
    """
    values, moments, scales = [], [], []
    for table, rows in tables.items():
        numeric_df, column_offset = _select_numeric_columns(rows), len(scales)
        unpivoted = numeric_df.select(
            posexplode(array(*numeric_df.columns)).alias("no", "value")
        )
        values.append(unpivoted.withColumn("no", col("no") + column_offset))
        moments.append(_compute_moments(table, numeric_df, column_offset))
        scales += [
            _decimal_places(rows.schema[name].dataType) for name in numeric_df.columns
        ]
    summary = checkpoint(append(*moments))

    quartiles = {
        f"p{percent}": Quantile("value", percent / 100) for percent in (25, 50, 75)
    }
    quartile_values = exact_quantiles(
        append(*values), ["no"], quartiles, extent=_bounds_from_moments(summary, scales)
    )
    stats = summary.join(quartile_values, "no", "left")
    return stats.select(
        *_COLUMN,
        "value_count",
        "mean_value",
        "std_dev",
        "min_value",
        *quartiles,
        "max_value",
    )


def _decimal_places(data_type: DataType) -> int | None:
    if isinstance(data_type, DecimalType):
        return data_type.scale
    return 0 if isinstance(data_type, IntegralType) else None


def _bounds_from_moments(
    moments: DataFrame, scales: Sequence[int | None]
) -> ValueBounds:
    """Build value bounds, indexed by column number ``no``, from one row of moments per column."""
    _, counts, lows, highs = zip(
        *sorted(moments.select("no", "value_count", "min_value", "max_value").collect())
    )
    low, high, scale = (
        get(lit(list(values)).cast("array<double>"), "no")
        for values in (lows, highs, scales)
    )
    return ValueBounds(sum(counts), low, high, scale)


def _select_numeric_columns(rows: DataFrame) -> DataFrame:
    """Select the numeric columns as doubles, replacing non-finite values with null."""
    names = [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]
    doubles = {name: col(name).cast("double") for name in names}
    return rows.select(
        [when(is_finite(value), value).alias(name) for name, value in doubles.items()]
    )


def _compute_moments(table: str, rows: DataFrame, column_offset: int) -> DataFrame:
    summaries = [
        struct(
            lit(column_no).alias("no"),
            lit(table).alias("table_name"),
            lit(name).alias("column_name"),
            F.count(name).alias("value_count"),
            avg(name).alias("mean_value"),
            stddev_samp(name).alias("std_dev"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
        )
        for column_no, name in enumerate(rows.columns, column_offset)
    ]
    return rows.agg(array(*summaries).alias("summaries")).select(inline("summaries"))


def value_counts(rows: DataFrame, column: str, ascending: bool = False) -> DataFrame:
    """Count the rows for each non-null value of a column and rank the values by count."""
    counts = (
        rows.filter(all_not_null(column))
        .groupBy(col(column).alias("member_name"))
        .agg(F.count("*").alias("row_count"))
    )
    position = (col("row_index") + 1).cast("int").alias("sort_position")
    ranked = with_row_index(
        counts, order_by_measure("row_count", "member_name", ascending)
    )
    return ranked.select(lit(column).alias("column_name"), *counts.columns, position)


def outlet_value_counts(outlets: DataFrame) -> DataFrame:
    """Count outlets by customer type (ascending count) and by district (descending count)."""
    return append(
        value_counts(outlets, "customer_type", ascending=True),
        value_counts(outlets, "district_local"),
    )


def distinct_members(
    rows: DataFrame, columns: Sequence[str] = ("category", "subcategory")
) -> DataFrame:
    """Return the distinct values of each column, including null, ranked by first appearance."""
    members = (
        unpivot_columns(rows, ["row_id"], columns, "member_name")
        .groupBy("column_name", "member_name")
        .agg(F.min("row_id").alias("first_row_id"))
    )
    return members.withColumn(
        "sort_position", rank_within(["column_name"], ["first_row_id"])
    )


def sales_by_month_name(lines: DataFrame, summarised: bool = False) -> DataFrame:
    """Aggregate sales by month name, combining the same month across years.

    Set ``summarised`` when ``lines`` is the output of :func:`summarise_lines`.
    """
    dated_lines = lines.filter(all_not_null("invoice_date"))
    if summarised:
        monthly_sales = rollup_sales(
            dated_lines.withColumnRenamed("net_amount", "sales_amount"), [month_start()]
        )
    else:
        monthly_sales = aggregate_sales(dated_lines, [month_start()])
    return (
        monthly_sales.withColumns(date_parts("month_start"))
        .groupBy("month_name")
        .agg(
            sum_or_zero("sales_amount").alias("sales_amount"),
            F.sum("line_count").alias("line_count"),
        )
    )
