"""Detect license texts and notices in documents, including modified or truncated copies.

The templates are winnowed (Schleimer et al., 2003) into an inverted index that is shipped to every
task. Fingerprint hits along the same diagonal form a candidate, and a banded Smith-Waterman
alignment around that diagonal determines which words match.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cartway.llm.batches import concat_ranges, iter_text_chunks
from cartway.llm.documents import doc_id, sanitized_text
from cartway.llm.license_texts import TEMPLATES, LicenseTemplate
from cartway.llm.words import HashPrefilter, WordBatch, split_words

MAX_TEMPLATE_CHARACTERS = 20_000_000
_MATCHES_SCHEMA = """array<struct<license: string, form: string, coverage: double, start: int, end: int,
    spans: array<struct<start: int, end: int>>>>"""
_GRAM, _WINDOW = 3, 4
# Shorter templates must match exactly, since any word may identify the license or its version.
_MIN_FUZZY_MATCH_WORDS = 24
# Fraction of fingerprints expected to still match after edits, within the part of a template that is present.
_MIN_FINGERPRINT_OVERLAP = 0.3
_MATCH, _MISMATCH, _GAP = 2, -1, -1


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.4,
    band: int = 24,
) -> DataFrame:
    """Return ``doc_id`` and license ``matches`` for each row, scanning full texts in one pass without a shuffle.

    Each match has the template's ``license`` and ``form``, the fraction of its words that matched
    (``coverage``), and ``start``, ``end`` and the ``spans`` of contiguous matching words, as code
    point offsets with exclusive ends. Case and punctuation are ignored, and up to ``band`` consecutive
    words may be inserted or deleted. Templates shorter than 24 words must match word for word.

    When matches overlap, the highest alignment score is kept, with ties broken by higher coverage and
    then template order. Null and empty texts have no matches. Duplicate rows and rows with null ids
    are scanned normally, other columns are ignored, and empty input produces empty output.
    """
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"Templates go to every task, so keep them within {MAX_TEMPLATE_CHARACTERS} characters"
        )
    index = _FingerprintIndex(templates, min_coverage, band)
    return_type = DataType.fromDDL(_MATCHES_SCHEMA)
    arrow_type = to_arrow_type(return_type)

    def scan(texts: pa.Array) -> pa.Array:
        results = [
            matches
            for chunk in iter_text_chunks(texts)
            for matches in index.scan(split_words(texts[chunk]))
        ]
        return pa.array(results, arrow_type)

    return docs.select(
        doc_id(), arrow_udf(scan, return_type)(sanitized_text()).alias("matches")
    )


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct positions of the minimum hash in each sliding window of size ``window``."""
    min_offsets = sliding_window_view(hashes, min(window, len(hashes))).argmin(axis=1)
    return np.unique(min_offsets + np.arange(len(min_offsets)))


def align(template: np.ndarray, segment: np.ndarray) -> tuple[int, np.ndarray]:
    """Return the best local alignment's score and the positions of its matching words in ``segment``.

    The search is limited to the band of diagonals where the template fits entirely within the segment.
    """
    is_match = (
        sliding_window_view(segment, len(segment) - len(template) + 1)
        == template[:, None]
    )
    match_scores = np.where(is_match, _MATCH, _MISMATCH)
    gap_penalties = _GAP * np.arange(is_match.shape[1])
    scores = np.zeros((len(template) + 1, is_match.shape[1] + 1), np.int32)
    for row, row_match_scores in enumerate(match_scores):
        from_prev_row = np.maximum(
            np.maximum(scores[row, :-1] + row_match_scores, scores[row, 1:] + _GAP), 0
        )
        scores[row + 1, :-1] = (
            np.maximum.accumulate(from_prev_row - gap_penalties) + gap_penalties
        )

    row, diagonal = divmod(int(scores.argmax()), scores.shape[1])
    matched_positions = []
    while (score := scores[row, diagonal]) > 0:
        if score == scores[row - 1, diagonal] + match_scores[row - 1, diagonal]:
            row -= 1
            if is_match[row, diagonal]:
                matched_positions.append(row + diagonal)
        elif score == scores[row - 1, diagonal + 1] + _GAP:
            row, diagonal = row - 1, diagonal + 1
        else:
            diagonal -= 1
    return int(scores.max()), np.array(matched_positions[::-1], int)


@dataclass(frozen=True)
class _Alignment:
    template: int
    score: int
    coverage: float
    words: np.ndarray


class _FingerprintIndex:
    """Inverted index of (fingerprint, template, position) postings, sorted by fingerprint."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], min_coverage: float, band: int
    ):
        tokenized = [split_words(pa.array([template.text])) for template in templates]
        if (
            min((len(words.hashes) for words in tokenized), default=0) < _GRAM
            or not 0 < min_coverage <= 1
        ):
            raise ValueError(
                f"Give templates of at least {_GRAM} words, and a coverage above 0 and up to 1"
            )
        self.names = [(template.license, template.form) for template in templates]
        self.words = [words.hashes for words in tokenized]
        self.min_coverage, self.band = min_coverage, band

        postings, min_hits = [], []
        for template_idx, words in enumerate(tokenized):
            ngrams, _ = words.ngrams(_GRAM)
            is_short = len(words.hashes) < _MIN_FUZZY_MATCH_WORDS
            indices = winnow(ngrams, _WINDOW // 2 if is_short else _WINDOW)
            postings.append(
                (ngrams[indices], np.full(len(indices), template_idx), indices)
            )
            min_hits.append(
                len(indices)
                if is_short
                else ceil(len(indices) * min_coverage * _MIN_FINGERPRINT_OVERLAP)
            )
        columns = [np.concatenate(column) for column in zip(*postings)]
        self.fingerprints, self.templates, self.positions = (
            column[columns[0].argsort()] for column in columns
        )
        self.min_hits, self.sieve = np.array(min_hits), HashPrefilter(self.fingerprints)

    def scan(self, words: WordBatch) -> list[list[dict]]:
        """Return the license matches for each document in the batch."""
        doc_bounds = np.searchsorted(words.starts, words.offsets)
        alignments = defaultdict(list)
        for doc_idx, template_idx, low, high in self._candidates(words):
            positions = np.arange(
                low - self.band, high + self.band + len(self.words[template_idx])
            )
            in_doc = (positions >= doc_bounds[doc_idx]) & (
                positions < doc_bounds[doc_idx + 1]
            )
            alignments[doc_idx] += self._alignments(
                template_idx,
                words.hashes.take(positions, mode="clip") * in_doc,
                positions[0],
            )
        return [
            self._report(words, doc_idx, alignments[doc_idx])
            for doc_idx in range(len(doc_bounds) - 1)
        ]

    def _candidates(self, words: WordBatch) -> Iterator[tuple[int, int, int, int]]:
        """Yield (document, template, min diagonal, max diagonal) where enough hits cluster on nearby diagonals."""
        ngrams, ngram_starts = words.ngrams(_GRAM)
        prefiltered = self.sieve.passing(ngrams)
        starts = np.searchsorted(self.fingerprints, ngrams[prefiltered])
        counts = (
            np.searchsorted(self.fingerprints, ngrams[prefiltered], "right") - starts
        )
        postings = concat_ranges(starts, counts)
        positions = np.repeat(ngram_starts[prefiltered], counts)
        hits = np.stack(
            [
                positions - self.positions[postings],
                self.templates[postings],
                words.owners[positions],
            ]
        )
        diagonals, template_indices, doc_indices = hits = hits[:, np.lexsort(hits)]

        deltas = np.diff(hits, prepend=-1)
        cluster_starts = np.flatnonzero(
            (deltas[0] > self.band) | deltas[1:].any(axis=0)
        )
        cluster_sizes = np.diff(cluster_starts, append=len(doc_indices))
        has_min_hits = cluster_sizes >= self.min_hits[template_indices[cluster_starts]]
        max_width = 8 * (self.band + 1)
        for start, size in zip(
            cluster_starts[has_min_hits], cluster_sizes[has_min_hits]
        ):
            last_diagonal = diagonals[start + size - 1]
            for low in range(diagonals[start], last_diagonal + 1, max_width):
                yield doc_indices[start], template_indices[start], low, min(
                    low + max_width, last_diagonal
                )

    def _alignments(
        self, template_idx: int, segment: np.ndarray, segment_start: int
    ) -> Iterator[_Alignment]:
        """Yield the template's alignments in ``segment``, best first, masking each in place before the next search."""
        template_words = self.words[template_idx]
        is_short = len(template_words) < _MIN_FUZZY_MATCH_WORDS
        while not is_short or (template_words[:, None] == segment).any(axis=1).all():
            score, matched_positions = align(template_words, segment)
            coverage = len(matched_positions) / len(template_words)
            if (
                coverage < self.min_coverage
                or is_short
                and score < _MATCH * len(template_words)
            ):
                return
            yield _Alignment(
                template_idx, score, coverage, segment_start + matched_positions
            )
            segment[matched_positions] = 0

    def _report(
        self, words: WordBatch, doc_idx: int, alignments: list[_Alignment]
    ) -> list[dict]:
        if not alignments:
            return []
        start_byte, end_byte = words.offsets[doc_idx : doc_idx + 2]
        character_starts = start_byte + np.flatnonzero(
            words.data[start_byte:end_byte] & 0xC0 != 0x80
        )
        covered_positions, matches = set(), []
        for alignment in sorted(
            alignments, key=lambda a: (-a.score, -a.coverage, a.template, a.words[0])
        ):
            if not covered_positions.isdisjoint(alignment.words):
                continue
            covered_positions.update(alignment.words)
            gaps = np.flatnonzero(np.diff(alignment.words) > 1)
            starts = np.searchsorted(
                character_starts, words.starts[alignment.words[[0, *gaps + 1]]]
            ).tolist()
            ends = np.searchsorted(
                character_starts, words.ends[alignment.words[[*gaps, -1]]]
            ).tolist()
            name, form = self.names[alignment.template]
            spans = list(zip(starts, ends))
            matches.append(
                dict(
                    license=name,
                    form=form,
                    coverage=alignment.coverage,
                    start=starts[0],
                    end=ends[-1],
                    spans=spans,
                )
            )
        return sorted(matches, key=lambda match: match["start"])
