"""Read large CSV files in parallel, even when quoted fields contain line breaks.

An odd-quote line has an odd number of quotes. A line starts inside a quoted field if and only if an
odd number of odd-quote lines precede it in its file. The first pass counts them per split. The second
uses the count preceding each split to merge lines into records; only records that cross a split or
Arrow batch boundary are shuffled.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    count_if,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    sort_array,
    struct,
    trim,
    xxhash64,
)

from cartway.workspace import stage

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELDS_PATTERN = rf'(?:(?:"{_QUOTED_CONTENT_PATTERN}"|[^",]*+),)*+(?:"{_QUOTED_CONTENT_PATTERN}"?|[^",]*+)'
# Matches a line of correctly quoted CSV, which may start or end inside a quoted field.
_LINE_PATTERN = (
    rf'\A(?:{_FIELDS_PATTERN}|{_QUOTED_CONTENT_PATTERN}(?:"(?:,{_FIELDS_PATTERN})?)?)\z'
)

SplitLineCounts = dict[int, int]


def count_preceding_odd_quote_lines(
    lines: DataFrame,
) -> tuple[SplitLineCounts | None, int | None]:
    """Count the odd-quote lines that precede each split of a text scan within its file.

    Returns ``(counts, None)``, or ``(None, None)`` if malformed quoting makes the counts unreliable.
    If there are no odd-quote lines, each line is a record and the result is ``({}, record_count)``,
    where the count excludes headers and blank lines.
    """
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    has_odd_quotes = quote_count % 2 == 1
    splits = _with_split_metadata(lines).groupBy("file", "start", "split")
    split_stats = splits.agg(
        count_if(has_odd_quotes),
        count_if(trim("value") != "").alias("filled"),
        bool_or(has_odd_quotes & ~col("value").rlike(_LINE_PATTERN)),
    ).collect()
    preceding_odd_counts = {}
    odd_counts_by_file = Counter()
    for file, _, split, odd_count, *_ in sorted(split_stats):
        preceding_odd_counts[split] = odd_counts_by_file[file]
        odd_counts_by_file[file] += odd_count
    if any(is_malformed for *_, is_malformed in split_stats) or any(
        count % 2 for count in odd_counts_by_file.values()
    ):
        return None, None
    if odd_counts_by_file.total():
        return preceding_odd_counts, None
    return {}, sum(split.filled for split in split_stats) - len(odd_counts_by_file)


def reassemble_records(
    lines: DataFrame, preceding_odd_counts: SplitLineCounts, header: str, line_sep: str
) -> DataFrame:
    """Merge lines into one row per CSV ``record``, dropping file headers, which must all match ``header``."""
    broadcast_counts = lines.sparkSession.sparkContext.broadcast(preceding_odd_counts)

    def merge_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        odd_counts_by_split = {}
        for batch in batches:
            for split in batch["split"].unique().to_pylist():
                split_lines = batch.filter(pc.equal(batch["split"], split))
                if (
                    split not in odd_counts_by_split
                    and split_lines["start"][0].as_py() == 0
                ):
                    if split_lines["value"][0].as_py().lower() != header.lower():
                        raise ValueError(
                            f"One file has the header {split_lines['value'][0]} and another {header}"
                        )
                    split_lines = split_lines.slice(1)
                running_odd_counts = odd_counts_by_split.get(
                    split, broadcast_counts.value[split]
                ) + np.append(
                    0,
                    np.cumsum(
                        pc.count_substring(split_lines["value"], '"').to_numpy() % 2
                    ),
                )
                odd_counts_by_split[split] = running_odd_counts[-1]
                if split_lines.num_rows:
                    yield _merge_multiline_records(
                        split_lines, running_odd_counts, line_sep
                    )

    output_schema = "file long, start long, place long, opened_at long, record string"
    fragments = stage(
        _with_split_metadata(lines)
        .withColumn("place", monotonically_increasing_id())
        .mapInArrow(merge_lines, output_schema)
    )
    sorted_fragments = sort_array(collect_list(struct("start", "place", "record")))[
        "record"
    ]
    partial_records = fragments.filter("opened_at > 0").groupBy("file", "opened_at")
    merged_records = partial_records.agg(
        array_join(sorted_fragments, line_sep).alias("record")
    )
    return (
        fragments.filter("opened_at = 0 AND record <> ''")
        .select("record")
        .union(merged_records.select("record"))
    )


def _with_split_metadata(lines: DataFrame) -> DataFrame:
    file_id = xxhash64("_metadata.file_path")
    block_start = col("_metadata.file_block_start")
    return lines.select(
        file_id.alias("file"),
        block_start.alias("start"),
        xxhash64(file_id, block_start).alias("split"),
        "value",
    )


def _merge_multiline_records(
    lines: pa.RecordBatch, running_odd_counts: np.ndarray, line_sep: str
) -> pa.RecordBatch:
    """Merge consecutive lines, given the running count of odd-quote lines before each and after the last.

    For a partial record, ``opened_at`` is that count at the point where the record is cut off; for a
    complete record it is 0.
    """
    boundaries = np.union1d(
        np.flatnonzero(running_odd_counts % 2 == 0), [0, lines.num_rows]
    )
    open_record_ids = running_odd_counts[boundaries] * (
        running_odd_counts[boundaries] % 2
    )
    return pa.record_batch(
        {
            **{
                name: lines[name].take(boundaries[:-1])
                for name in ("file", "start", "place")
            },
            "opened_at": np.maximum(open_record_ids[:-1], open_record_ids[1:]),
            "record": pc.binary_join(
                pa.ListArray.from_arrays(boundaries, lines["value"]), line_sep
            ),
        }
    )
