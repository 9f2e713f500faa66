"""Token ids of texts as little-endian unsigned 32-bit integers, remembering the ids of words."""

import os
from collections.abc import Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

ID_TYPE = np.dtype("<u4")
_MAX_CACHED_WORDS = 300_000
_MAX_CACHED_BYTES = 32 << 20
_WORDS_PER_CALL = 256
_EMPTY_BINARY_ARRAY = pa.array([], pa.large_binary())
# Whether a character that starts with this UTF-8 byte is sure not to be white space.
_IS_VISIBLE = ~np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


class TokenEncoder:
    """The ids that a ``tokenizers`` definition gives without added special tokens.

    Byte-level BPE never merges across the blank that begins a word, nor a letter with the digit,
    mark or space after it. So a word's ids do not depend on its neighbours and the tokenizer needs
    to see each distinct word only once. Other kinds of tokenizer, and texts that spell a special
    token, are encoded whole.
    """

    def __init__(self, definition: str):
        # A task has one core, so a thread pool would only compete with the other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._special = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        vocabulary = tokenizer.get_vocab()
        self._is_wordwise = _is_plain_byte_level(tokenizer, vocabulary)
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(int)
        self._words = self._word_ids = _EMPTY_BINARY_ARRAY

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text. A call hashes all remembered words, so it should bring a megabyte or more."""
        is_whole = [
            not self._is_wordwise or any(token in text for token in self._special)
            for text in texts
        ]
        whole = iter(self._ids(list(compress(texts, is_whole))))
        wordwise = iter(
            self._encode_wordwise(
                [text.encode() for text, skip in zip(texts, is_whole) if not skip]
            )
        )
        return [
            next(whole).tobytes() if as_whole else next(wordwise)
            for as_whole in is_whole
        ]

    def _encode_wordwise(self, texts: list[bytes]) -> list[bytes]:
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_edges = np.cumsum([0, *map(len, texts)])
        before, after = data[:-1], data[1:]
        is_edge = np.zeros(len(data) + 1, bool)
        is_edge[1:-1] = _is_letter(before) & ~_is_letter(after) & (after < 0x80)
        is_edge[:-2] |= _is_word_start(before, after)
        is_edge[text_edges] = True
        edges = np.flatnonzero(is_edge)

        if (
            len(self._words) > _MAX_CACHED_WORDS
            or self._word_ids.nbytes > _MAX_CACHED_BYTES
        ):
            self._words = self._word_ids = _EMPTY_BINARY_ARRAY
        known = len(self._words)
        numbered = pa.concat_arrays(
            [self._words, _split_at_offsets(data, edges)]
        ).dictionary_encode()
        self._words = numbered.dictionary
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._learn(self._words[known:])]
        )
        ids = self._word_ids.take(numbered.indices[known:])
        return _concat_by_offsets(ids, np.searchsorted(edges, text_edges)).to_pylist()

    def _learn(self, words: pa.Array) -> pa.Array:
        """The packed ids of new words. Those after a blank are encoded as running text, and parted by bytes."""
        lengths = pc.binary_length(words).to_numpy()
        data = np.frombuffer(
            _concat_by_offsets(words, [0, len(words)])[0].as_py() + b" ", np.uint8
        )
        starts = np.cumsum(lengths) - lengths
        is_running = (lengths > 1) & _is_word_start(data[starts], data[starts + 1])
        running = words.filter(is_running)
        single = words.filter(~is_running)

        lines = _concat_by_offsets(
            running, [*range(0, len(running), _WORDS_PER_CALL), len(running)]
        )
        ids = np.concatenate(
            [
                np.empty(0, ID_TYPE),
                *self._ids(lines.cast(pa.large_string()).to_pylist()),
            ]
        )
        ends = (
            np.searchsorted(
                np.cumsum(self._token_bytes[ids]), np.cumsum(lengths[is_running])
            )
            + 1
        )
        alone = [
            own.tobytes()
            for own in self._ids(single.cast(pa.large_string()).to_pylist())
        ]
        learned = pa.concat_arrays(
            [
                _split_at_offsets(ids, np.append(0, ends)),
                pa.array(alone, _EMPTY_BINARY_ARRAY.type),
            ]
        )
        return learned.take(
            np.where(
                is_running, np.cumsum(is_running), len(running) + np.cumsum(~is_running)
            )
            - 1
        )

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, ID_TYPE) for encoding in encodings]


def _is_letter(data: np.ndarray) -> np.ndarray:
    lower = data | 0x20
    return (lower >= ord("a")) & (lower <= ord("z"))


def _is_word_start(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first == ord(" ")) & _IS_VISIBLE[second]


def _split_at_offsets(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """The bytes of the values between each edge and the next."""
    buffers = [
        None,
        pa.py_buffer(edges.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(_EMPTY_BINARY_ARRAY.type, len(edges) - 1, buffers)


def _concat_by_offsets(parts: pa.Array, edges: Sequence[int]) -> pa.Array:
    """The parts between each edge and the next, end to end."""
    return pc.binary_join(
        pa.LargeListArray.from_arrays(edges, parts), pa.scalar(b"", parts.type)
    )


def _is_plain_byte_level(tokenizer: Tokenizer, vocabulary: dict[str, int]) -> bool:
    splitter = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(splitter, pre_tokenizers.ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(byte in vocabulary for byte in splitter.alphabet())
    )
