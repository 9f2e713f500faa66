"""Vectorised tokenisation and hashing of words and n-grams over the bytes of an Arrow column."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartway.llm.batches import positions_within_runs

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPACE, _SYMBOL, _LETTER = range(3)
_BYTE_KINDS = bytes(
    _LETTER if byte > 127 or chr(byte).isalnum() else _SYMBOL if byte > 32 else _SPACE
    for byte in range(256)
)
_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)
_PREFILTER_BITS = 18


@dataclass(frozen=True)
class WordBatch:
    """The hashed words of a batch of texts, in document order.

    ``owners`` holds the index of each word's source text. ``starts`` and ``ends`` are byte offsets
    into ``data``, the concatenated lowercase texts, and ``offsets`` marks the text boundaries.
    """

    hashes: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(np.searchsorted(self.starts, self.offsets))

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and first word index of every n-gram that lies within a single text."""
        num_windows = max(len(self.hashes) - n + 1, 0)
        ngram_hashes = self.hashes[:num_windows]
        for shift in range(1, n):
            ngram_hashes = (
                ngram_hashes * GOLDEN_GAMMA + self.hashes[shift : shift + num_windows]
            )
        start_indices = np.flatnonzero(
            self.owners[:num_windows] == self.owners[n - 1 :]
        )
        return mix64(ngram_hashes[start_indices]), start_indices


class HashPrefilter:
    """A fast approximate membership filter for hashes, with few false positives and no false negatives."""

    def __init__(self, target_hashes: np.ndarray):
        self._holes = np.zeros(1 << _PREFILTER_BITS, bool)
        self._holes[top_bits(target_hashes, _PREFILTER_BITS)] = True

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of all hashes in the target set, plus a few false positives."""
        return np.flatnonzero(self._holes[top_bits(hashes, _PREFILTER_BITS)])


class Lexicons:
    """Multiple lexicons of space-separated words, matched in a single pass."""

    def __init__(self, lexicons: Sequence[str]):
        self._hashes = [word_hashes(lexicon) for lexicon in lexicons]
        self._sieve = HashPrefilter(word_hashes(" ".join(lexicons)))

    def owners_of_hits(self, words: WordBatch) -> list[np.ndarray]:
        """Return, for each lexicon, the source text index of every matching word occurrence."""
        candidates = self._sieve.passing(words.hashes)
        return [
            words.owners[candidates[np.isin(words.hashes[candidates], hashes)]]
            for hashes in self._hashes
        ]


def top_bits(hashes: np.ndarray, num_bits: int) -> np.ndarray:
    """Return the ``num_bits`` most significant bits of each hash as an array index."""
    return (hashes >> np.uint64(64 - num_bits)).view(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def split_words(texts: pa.Array, include_symbols: bool = False) -> WordBatch:
    """Lowercase the texts, split them into alphanumeric words and hash each. Null texts have no words.

    Non-ASCII characters count as letters, except in the common punctuation blocks. With
    ``include_symbols``, runs of punctuation also count as words.
    """
    lowercased = pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))
    _, offset_buffer, byte_buffer = lowercased.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(lowercased) + 1)
    data = np.frombuffer(byte_buffer or b"", np.uint8, offsets[-1])
    kinds = _classify_bytes(data)

    is_boundary = np.ones(len(data) + 1, bool)
    np.not_equal(kinds[1:], kinds[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(
        kinds[boundaries[:-1]] >= (_SYMBOL if include_symbols else _LETTER)
    )
    starts = boundaries[word_runs]
    ends = boundaries[word_runs + 1]
    text_indices = np.repeat(
        np.arange(len(lowercased)), np.diff(np.searchsorted(starts, offsets))
    )
    return WordBatch(
        _hash_ranges(data, starts, ends), text_indices, starts, ends, data, offsets
    )


def word_hashes(text: str) -> np.ndarray:
    """Return the word hashes of a single text."""
    return split_words(pa.array([text])).hashes


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    kinds = np.frombuffer(bytearray(data).translate(_BYTE_KINDS), np.uint8)
    lead_offsets = np.flatnonzero(data >= 0xC2)
    first = data[lead_offsets]
    second = data[lead_offsets + 1]
    # In UTF-8, U+0080 to U+00BF take two bytes; U+2000 to U+203F and U+3000 to U+303F take three.
    kinds[lead_offsets[first == 0xC2, None] + np.arange(2)] = _SYMBOL
    kinds[
        lead_offsets[((first == 0xE2) | (first == 0xE3)) & (second == 0x80), None]
        + np.arange(3)
    ] = _SYMBOL
    return kinds


def _hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte ranges eight bytes at a time; most words need a single load."""
    uint64_view = np.ndarray(len(data), "<u8", data.tobytes() + bytes(8), strides=1)

    def load(positions: np.ndarray, limits: np.ndarray) -> np.ndarray:
        return uint64_view[positions] & _BYTE_MASKS[np.minimum(limits - positions, 8)]

    hashes = load(starts, ends)
    long_words = np.flatnonzero(ends - starts > 8)
    extra_chunks = (ends[long_words] - starts[long_words] - 1) // 8
    word_idx = np.repeat(long_words, extra_chunks)
    chunk_idx = positions_within_runs(extra_chunks) + 1
    np.add.at(
        hashes,
        word_idx,
        mix64(
            load(starts[word_idx] + 8 * chunk_idx, ends[word_idx])
            + chunk_idx.view(np.uint64) * GOLDEN_GAMMA
        ),
    )
    return mix64(hashes)
