"""Tests for detection of known license texts, and for banded alignment against full Smith-Waterman."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cartway.llm import queries
from cartway.llm.license_texts import TEMPLATES
from cartway.llm.licenses import align, scan_licenses, winnow
from tests.llm.made_up import documents, apply_random_edits, generate_text

MIT = TEMPLATES[0].text
TOKEN_SEQUENCES = st.lists(st.integers(1, 4), min_size=1, max_size=14)


@given(TOKEN_SEQUENCES, TOKEN_SEQUENCES)
def test_wide_band_score_matches_full_alignment(template, text):
    score_matrix = np.zeros((len(template) + 1, len(text) + 1), int)
    for i, template_token in enumerate(template):
        for j, token in enumerate(text):
            diagonal = score_matrix[i, j] + (2 if template_token == token else -1)
            score_matrix[i + 1, j + 1] = max(
                0, diagonal, score_matrix[i, j + 1] - 1, score_matrix[i + 1, j] - 1
            )
    padded_text = np.pad(text, len(template))
    score, matched = align(np.array(template), padded_text)
    remaining = iter(template)
    assert score == score_matrix.max() <= 2 * len(matched)
    assert all(token in remaining for token in padded_text[matched])


@given(st.lists(st.integers(0, 9), min_size=4, max_size=40))
def test_winnow_selects_a_fingerprint_in_every_window(hashes):
    selected_positions = set(winnow(np.array(hashes), 4))
    assert all(
        selected_positions & set(range(start, start + 4))
        for start in range(len(hashes) - 3)
    )


def test_each_template_matches_its_own_license(spark):
    rng = random.Random(0)
    rows = [
        (n, f"{generate_text(rng, 30)}\n{template.text}\n{generate_text(rng, 30)}")
        for n, template in enumerate(TEMPLATES)
    ]
    for doc_id, matches in scan_licenses(documents(spark, rows)).collect():
        expected = TEMPLATES[doc_id]
        assert [match[:3] for match in matches] == [
            (expected.license, expected.form, 1.0)
        ]


def test_scan_reports_coverage_and_spans_and_handles_edge_cases(spark):
    rng, words = random.Random(1), MIT.split()
    texts = {
        1: "Ünïcödé 😀 « RELEASED under the MIT license » and more",
        2: apply_random_edits(rng, " ".join(words), 12),
        3: " ".join(words[: len(words) // 2]),
        4: " ".join([*words[:80], generate_text(rng, 15), *words[80:]]),
        5: f"{generate_text(rng, 200_000)} {MIT}",
        6: "All rights reserved. " * 300,
        7: "licensed under the MIT hoodie; all our rights reserved "
        + " ".join(words[:30]),
        8: None,
        9: "",
        None: MIT,
    }
    rows = scan_licenses(documents(spark, [*texts.items(), (1, texts[1])])).collect()
    matches = dict(rows)
    assert len(rows) == 11 and matches[7] == matches[8] == matches[9] == []
    assert all(
        [match.license for match in matches[doc_id]] == ["MIT"]
        for doc_id in (1, 2, 3, 4, 5, None)
    )
    assert (
        texts[1][matches[1][0].start : matches[1][0].end]
        == "RELEASED under the MIT license"
    )
    assert 0.9 < matches[2][0].coverage < 1 and matches[3][0].coverage == pytest.approx(
        0.5, abs=0.02
    )
    span_texts = [texts[4][start:end].strip(".,") for start, end in matches[4][0].spans]
    assert span_texts == [
        " ".join(part).strip(".,") for part in (words[:80], words[80:])
    ]
    assert matches[5][0].end == len(texts[5]) - 1
    assert [match.start for match in matches[6]] == list(range(0, 6300, 21))
    assert scan_licenses(documents(spark, [])).collect() == []


def test_query_detects_license_notices_in_corpus(spark, medium_dir):
    texts = dict(
        queries.read_table(spark, medium_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows = queries.license_matches(spark, medium_dir).collect()
    assert {row.doc_id for row in rows} == texts.keys()
    for license_id, notice in {
        "MIT": "Released under the MIT License",
        "CC-BY-NC-4.0": "under CC BY-NC 4.0",
    }.items():
        expected_ids = {doc_id for doc_id, text in texts.items() if notice in text}
        assert expected_ids and expected_ids <= {
            row.doc_id for row in rows if row.license == license_id
        }
