"""Pack tokenized documents into training sequences with few document splits and little padding."""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    concat,
    expr,
    lit,
    octet_length,
    pmod,
    repeat,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartway.llm.batches import runs, iter_text_chunks
from cartway.llm.documents import select_id_and_text, limit_arrow_batch_size
from cartway.llm.token_ids import ID_TYPE, TokenEncoder
from cartway.operators.partitions import repartition_by_keys

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_SEQUENCE_BITS = 32
_ID_BYTES = ID_TYPE.itemsize
# Per-row overhead added to the text size, so that groups of empty texts are also bounded.
_ROW_BYTES = 64
_MAX_GROUP_GROWTH = 6
_ENCODE_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for sequence packing.

    Each sequence holds up to ``capacity`` token ids, and ``end_id`` is appended to every document.
    Documents are hashed with ``seed`` into groups of about ``group_bytes`` of text, which are packed
    independently. If first fit leaves a group with a padding ratio above ``max_padding``, its least
    full sequences are split to fill the gaps in the others. Set ``max_padding`` to 1 to disable this.
    """

    capacity: int = 1024
    end_id: int = 0
    max_padding: float = 0.002
    group_bytes: int = 2 << 20
    seed: int = 0


class Piece(NamedTuple):
    """A slice of ``length`` token ids at ``start``; ``document`` is the document's index in its group."""

    document: int
    start: int
    length: int


def pack_documents(
    docs: DataFrame, tokenizer_file: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Pack documents using first-fit decreasing and return one row per document piece.

    Each row has the ``doc_id``, the piece's ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, its ``sequence_id`` and ``offset``, and its ``ids`` as little-endian uint32
    values. Every token belongs to exactly one piece, and the pieces in a sequence are contiguous.

    A null or empty text produces only the end id. A text longer than one sequence is split into full
    sequences and a remainder. All rows are packed, including duplicates and rows with null ids; other
    columns are ignored. Equal-length pieces are ordered by hash, so the result is independent of
    partitioning. Empty input produces empty output. ``tokenizer_file`` is a ``tokenizers`` definition
    that only needs to exist on the driver.
    """
    limit_arrow_batch_size(docs.sparkSession)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    schema = StructType.fromDDL(_PIECES_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for group_id, group_batches in runs(batches, "group"):
            encoder = encoder or TokenEncoder(tokenizer_broadcast.value)
            sequence_id = group_id << _SEQUENCE_BITS
            for doc_ids, encoded_docs in _tokenize_group(
                group_batches, encoder, config
            ):
                lengths = [len(ids) // _ID_BYTES for ids in encoded_docs]
                rows = []
                for sequence in pack_lengths(
                    lengths, config.capacity, config.max_padding
                ):
                    offset = 0
                    for doc_index, start, length in sequence:
                        ids = encoded_docs[doc_index][
                            start * _ID_BYTES : (start + length) * _ID_BYTES
                        ]
                        rows.append(
                            (
                                doc_ids[doc_index],
                                start,
                                length,
                                lengths[doc_index],
                                sequence_id,
                                offset,
                                ids,
                            )
                        )
                        offset += length
                    sequence_id += 1
                yield pa.record_batch(list(map(list, zip(*rows))), schema=arrow_schema)

    total_bytes = (
        docs.agg(F.sum(zeroifnull(octet_length("text")) + _ROW_BYTES)).first()[0] or 1
    )
    grouped = (
        select_id_and_text(docs)
        .withColumn("order", xxhash64(lit(config.seed), "doc_id", "text"))
        .withColumn("group", pmod("order", lit(ceil(total_bytes / config.group_bytes))))
    )
    return (
        repartition_by_keys(grouped, "group")
        .sortWithinPartitions("group", "order")
        .mapInArrow(pack_partition, schema)
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its ``sequence_id``, ``length`` and packed ``ids``.

    The ids are padded to ``capacity``, unless their length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY `offset`)").alias("ids"),
    )
    pad_length = (
        when(bit_count("length") > 1, capacity - col("length")).otherwise(0).cast("int")
    )
    padding = unhex(repeat(lit(pad_id.to_bytes(_ID_BYTES, "little").hex()), pad_length))
    return sequences.withColumn("ids", concat("ids", padding))


def _tokenize_group(
    batches: Iterator[pa.RecordBatch], encoder: TokenEncoder, config: PackingConfig
) -> Iterator[tuple[list[int | None], list[bytes]]]:
    """Yield a group's document ids and token ids, in several chunks if duplicate rows make it oversized."""
    end_token = config.end_id.to_bytes(_ID_BYTES, "little")
    doc_ids, encoded_docs, buffered_bytes = [], [], 0
    for chunk in _rebatch_group(batches):
        for doc_id, ids in zip(
            chunk["doc_id"].to_pylist(), encoder.encode(chunk["text"].to_pylist())
        ):
            doc_ids.append(doc_id)
            encoded_docs.append(ids + end_token)
            buffered_bytes += len(ids) + _ROW_BYTES
            if buffered_bytes > _MAX_GROUP_GROWTH * config.group_bytes:
                yield doc_ids, encoded_docs
                doc_ids, encoded_docs, buffered_bytes = [], [], 0
    if encoded_docs:
        yield doc_ids, encoded_docs


def _rebatch_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield a group's rows as tables of a few megabytes, regardless of the input batch size."""
    chunks, buffered_bytes = [], 0
    for chunk in (
        batch[rows] for batch in batches for rows in iter_text_chunks(batch["text"])
    ):
        chunks.append(chunk)
        buffered_bytes += chunk.nbytes
        if buffered_bytes >= _ENCODE_BATCH_BYTES:
            yield pa.Table.from_batches(chunks)
            chunks, buffered_bytes = [], 0
    if chunks:
        yield pa.Table.from_batches(chunks)


def pack_lengths(
    lengths: list[int], capacity: int, max_padding: float = 1.0
) -> list[list[Piece]]:
    """Bin-pack documents of the given lengths and return the pieces in each sequence."""
    pieces = [
        Piece(doc_index, start, min(capacity, length - start))
        for doc_index, length in enumerate(lengths)
        for start in range(0, length, capacity)
    ]
    bins = TournamentTree(len(pieces), capacity)
    sequences = []
    for piece in sorted(pieces, key=lambda piece: -piece.length):
        bin_index = bins.take_first_fit(piece.length)
        if bin_index == len(sequences):
            sequences.append([])
        sequences[bin_index].append(piece)

    lower_bound = sum(lengths) / capacity
    target_count = len(sequences)
    while (
        target_count - 1 >= lower_bound
        and lower_bound < (1 - max_padding) * target_count
    ):
        target_count -= 1
    return (
        _fill_gaps(sequences, target_count, capacity)
        if target_count < len(sequences)
        else sequences
    )


def _fill_gaps(
    sequences: list[list[Piece]], target_count: int, capacity: int
) -> list[list[Piece]]:
    """Keep the ``target_count`` fullest sequences and split the remaining pieces across the largest gaps."""

    def get_free_space(sequence: list[Piece]) -> int:
        return capacity - sum(piece.length for piece in sequence)

    sorted_sequences = sorted(sequences, key=get_free_space)
    unassigned_pieces = [
        piece for sequence in sorted_sequences[target_count:] for piece in sequence
    ]
    for sequence in reversed(sorted_sequences[:target_count]):
        while unassigned_pieces and (gap := get_free_space(sequence)):
            doc_index, start, length = unassigned_pieces.pop()
            sequence.append(Piece(doc_index, start, min(length, gap)))
            if length > gap:
                unassigned_pieces.append(Piece(doc_index, start + gap, length - gap))
    return sorted_sequences[:target_count]


class TournamentTree:
    """Track the remaining capacity of ordered bins. Each internal node stores the maximum of its children."""

    def __init__(self, num_bins: int, capacity: int):
        self._leaves = 1 << max(num_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._leaves)

    def take_first_fit(self, size: int) -> int:
        """Allocate ``size`` in the first bin with enough free space and return the bin's index."""
        free_space, node = self._room, 1
        while node < self._leaves:
            node = 2 * node + (free_space[2 * node] < size)
        bin_index = node - self._leaves
        free_space[node] -= size
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
        return bin_index
