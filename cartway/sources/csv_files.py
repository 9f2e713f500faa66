"""Read and write CSV files that work with spreadsheets and BI tools and round-trip losslessly.

The dialect is RFC 4180 in UTF-8: a header, doubled quotes, no trimming and empty fields for null.
Each output is a folder of part files written in parallel. Large input files are split across
tasks too, without changing how their records are parsed.
"""

import csv
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_csv,
    inline,
    left,
    length,
    lit,
    raise_error,
    replace,
    when,
)
from pyspark.sql.types import DecimalType, IntegralType, StructField, StructType

from cartway.sources.csv_splits import (
    count_preceding_odd_quote_lines,
    reassemble_records,
)
from cartway.sources.folders import (
    writer_with_commit_marker,
    is_partially_written,
    publish,
)
from cartway.sources.schemas import INDEX_HEADER, TEXT, header_of

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_INFINITY = "inf"
_RECORDS_PER_FILE = 1_000_000
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
# Spark's parser substitutes this string for unquoted empty fields. It must never occur in a file:
# with the default nullValue, quoted empty strings would be read as null as well.
_NULL_SENTINEL = "￿null￿"


def write_csv(
    df: DataFrame,
    path: str,
    schema: StructType | None = None,
    quote_empty_strings: bool = False,
    compress: bool = False,
) -> None:
    """Overwrite the CSV output at ``path``.

    Columns in ``schema`` are written with their declared headers. A ``row_index`` column gets an
    empty header, the convention that data frame libraries use for a row index. Empty strings are
    written like null unless ``quote_empty_strings`` is set. With ``compress``, part files are gzipped;
    they are then not splittable, but the per-file record limit keeps each read task short.
    """
    headers = {"row_index": INDEX_HEADER} | {
        field.name: header_of(field) for field in schema or []
    }
    formatted_doubles = {
        name: replace(col(name).cast("string"), lit("Infinity"), lit(_INFINITY))
        for name, data_type in df.dtypes
        if data_type == "double"
    }
    output_df = df.withColumns(formatted_doubles).toDF(
        *[headers.get(name, name) for name in df.columns]
    )
    empty_value = '""' if quote_empty_strings else ""
    writer = writer_with_commit_marker(output_df).options(
        **_CSV_OPTIONS,
        emptyValue=empty_value,
        lineSep="\n",
        maxRecordsPerFile=_RECORDS_PER_FILE,
    )
    if compress:
        writer = writer.options(**_GZIP_OPTIONS)
    publish(df.sparkSession, writer.csv, path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    check_count: Callable[[int], None] | None = None,
) -> DataFrame:
    """Read a CSV file or folder into a DataFrame with the given ``schema``.

    Columns are matched by header name, ignoring case; extra columns are skipped. A missing column,
    a mismatched file header or a value that is invalid for its type fails the read. ``check_count``
    is called with the record count, reused where possible from the pass that splits large files.
    """
    header_line = _read_header_line(spark, path)
    headers = next(csv.reader([header_line]))
    column_indices = [
        _find_header_index(headers, header_of(field), path) for field in schema
    ]
    types_by_index = {
        index: field.dataType
        for index, field in zip(column_indices, schema)
        if not _is_exact_number(field)
    }

    # Spark can validate every file's header, but only against a schema with unique column names.
    if header_line.startswith(","):
        headers[0] = _NULL_SENTINEL
    can_validate_headers = all(headers[1:]) and len(
        {header.lower() for header in headers}
    ) == len(headers)
    positional_names = [f"field_{index}" for index in range(len(headers))]
    file_fields = [
        StructField(name, types_by_index.get(index, TEXT))
        for index, name in enumerate(
            headers if can_validate_headers else positional_names
        )
    ]
    # When Spark auto-detects the line separator, it also normalises line breaks inside fields.
    line_sep = "\r\n" if header_line.endswith("\r") else "\n"
    options = {
        **_CSV_OPTIONS,
        "lineSep": line_sep,
        "mode": "FAILFAST",
        "enforceSchema": not can_validate_headers,
        "nullValue": _NULL_SENTINEL,
        "positiveInf": _INFINITY,
        "negativeInf": f"-{_INFINITY}",
    }
    lines = spark.read.text(path, lineSep=line_sep)
    should_split = lines.rdd.getNumPartitions() > 2 * len(lines.inputFiles())
    preceding_odd_counts, record_count = (
        count_preceding_odd_quote_lines(lines) if should_split else (None, None)
    )
    if preceding_odd_counts:
        records = reassemble_records(
            lines, preceding_odd_counts, header_line.removesuffix("\r"), line_sep
        )
        schema_ddl = ", ".join(
            f"{name} {field.dataType.simpleString()}"
            for name, field in zip(positional_names, file_fields)
        )
        parsed = from_csv(
            "record", schema_ddl, {name: str(value) for name, value in options.items()}
        )
        raw_df = records.select(inline(array(parsed)))
    else:
        raw_df = spark.read.options(
            **options, multiLine=preceding_odd_counts is None
        ).csv(path, StructType(file_fields))
    if check_count:
        check_count(raw_df.count() if record_count is None else record_count)
    return raw_df.toDF(*positional_names).select(
        [
            _cast_or_raise(col(positional_names[index]), field).alias(field.name)
            for index, field in zip(column_indices, schema)
        ]
    )


def read_csv_headers(spark: SparkSession, path: str) -> list[str]:
    """Return the header names of a CSV file or folder."""
    return next(csv.reader([_read_header_line(spark, path)]))


def _read_header_line(spark: SparkSession, path: str) -> str:
    if is_partially_written(spark, path):
        raise ValueError(
            f"{path} is incomplete: the job that writes it has not finished"
        )
    first_row = spark.read.text(path, lineSep="\n").first()
    if first_row is None:
        raise ValueError(f"{path} has no header line")
    return first_row.value


def _find_header_index(headers: list[str], header_name: str, path: str) -> int:
    lowercase_headers = [header.lower() for header in headers]
    if header_name.lower() not in lowercase_headers:
        raise ValueError(
            f"{path} has no column {header_name!r}; its header is {headers}"
        )
    return lowercase_headers.index(header_name.lower())


def _is_exact_number(field: StructField) -> bool:
    """Return whether the field has an integral or decimal type.

    Spark's CSV parser would strip commas from these values, so they are read as strings and validated.
    """
    return isinstance(field.dataType, (IntegralType, DecimalType))


def _cast_or_raise(raw_value: Column, field: StructField) -> Column:
    if not _is_exact_number(field):
        return raw_value
    cleaned_value = raw_value
    if isinstance(field.dataType, IntegralType):
        # Exporters write integer columns that contain nulls as floats, such as 12.0.
        cleaned_value = when(
            raw_value.endswith(".0"), left(raw_value, length(raw_value) - 2)
        ).otherwise(raw_value)
    cast_error = raise_error(
        concat(
            lit(f"{field.name} is not a valid {field.dataType.simpleString()}: "),
            raw_value,
        )
    )
    return when(
        raw_value != "", coalesce(cleaned_value.try_cast(field.dataType), cast_error)
    )
