"""Helpers for processing a task's Arrow batches in bounded-size chunks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

CHUNK_ROW_BITS = 9
_CHUNK_BYTES = 1 << 18


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of whole texts, each about ``chunk_bytes`` bytes and at most 2 ** CHUNK_ROW_BITS rows."""
    padded_sizes = pc.binary_length(texts).fill_null(0).to_numpy() + np.int64(
        chunk_bytes >> CHUNK_ROW_BITS
    )
    chunk_starts = np.flatnonzero(
        np.diff((np.cumsum(padded_sizes) - padded_sizes) // chunk_bytes, prepend=-1)
    )
    return (slice(start, end) for start, end in pairwise([*chunk_starts, len(texts)]))


def apply_text_udf(
    text: Column,
    make_kernel: Callable[[], Callable[[pa.Array], np.ndarray]],
    return_type: str,
) -> Column:
    """Compute one number per text. Each task calls ``make_kernel`` once and applies the kernel to every chunk."""

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for texts in batches:
            yield pa.array(
                np.concatenate(
                    [kernel(texts[chunk]) for chunk in iter_text_chunks(texts)]
                )
            )

    return arrow_udf(compute, return_type)(text)


def runs(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group batches sorted by the integer column ``key``, yielding each value with an iterator of its slices."""

    def split_by_key() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            keys = batch[key].to_numpy()
            for start, end in pairwise(
                [0, *np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]
            ):
                yield batch.slice(start, end - start)

    return groupby(split_by_key(), lambda batch_slice: batch_slice[key][0].as_py())


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position within consecutive runs of the given lengths."""
    return concat_ranges(np.zeros_like(lengths), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )
