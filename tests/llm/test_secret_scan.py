"""Tests for secret scanning against a Python regex reference. All credentials are synthetic test data."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from cartway.llm import queries
from cartway.llm.randomness import (
    ALPHABETS,
    run_randomness_tests,
    infer_encoding,
    randomness_p_value,
)
from cartway.llm.secret_scan import SECRET_KINDS, compute_p_value_cutoffs, scan_secrets
from tests.llm.made_up import documents, generate_text

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def find_expected_spans(text):
    spans = [
        (match.start(), match.end(), kind)
        for kind, pattern, group, min_length in SECRET_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: (span[0], SECRET_KINDS.index(span[2])))


def test_known_patterns_match_regex_reference_on_edge_cases(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀é",
    ]
    fragments += ["AKIA", "ABCD1234", "0a1b2c3d4e5f"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(400)]
    texts += [
        None,
        "",
        "token: token: abcdefg",
        "a" * 200_000,
        "é token=abcdef " * 5000,
        generate_text(rng, 100_000),
    ]
    rows = scan_secrets(
        documents(spark, [*enumerate(texts), (0, texts[0]), (None, texts[0])])
    ).collect()
    assert len(rows) == len(texts) + 2
    for doc_id, secrets in rows:
        assert [
            tuple(span) for span in secrets if span.kind != "random"
        ] == find_expected_spans(texts[doc_id or 0])
    assert scan_secrets(documents(spark, [])).collect() == []


def test_detects_random_keys_and_ignores_non_random_long_tokens(spark):
    rng = random.Random(1)
    keys = [
        "".join(rng.choices(ALPHABETS[name], k=40))
        for name in list(ALPHABETS)[1:]
        for _ in range(60)
    ]
    non_secrets = [
        "internationalisationconsiderations",
        "AbstractSingletonProxyFactoryBean",
        "getElementsByTagNameAndAttribute2",
        "com/example/project/src/main/java8",
        "2024-01-01_2024-12-31_0001",
        "Aa1Aa1Aa1Aa1Aa1Aa1Aa1Aa1Aa1",
        "0123456789abcdefghijklmnopqrstuvwxyz",
    ]
    spans_by_doc = dict(
        scan_secrets(
            documents(
                spark,
                [(n, f"é {token}.") for n, token in enumerate(keys + non_secrets)],
            )
        ).collect()
    )
    assert (
        np.mean([spans_by_doc[n] == [(2, 42, "random")] for n in range(len(keys))])
        > 0.9
    )
    assert not any(spans_by_doc[len(keys) + n] for n in range(len(non_secrets)))


def test_randomness_tests_reject_biased_tokens_and_are_calibrated_on_random_tokens(
    spark,
):
    biased_tokens = {
        "symbols": "0a0b00a0bb0a00ba0ab00a0b0b0a00ab",
        "classes": "aebfcdaebdcfeafbdceafcbedafebcd1",
        "runs": "0f1e2d3c4b5a69780f1e2d3c4b5a6978",
        "serial": "00112233445566778899aabbccddeeff",
    }
    text = col("text")
    p_values = documents(spark, list(enumerate(biased_tokens.values()))).select(
        text, run_randomness_tests(text, infer_encoding(text))
    )
    p_values = dict(p_values.collect())
    assert all(p_values[token][name] < 0.001 for name, token in biased_tokens.items())

    rng = random.Random(2)
    keys_df = documents(
        spark,
        [(n, "".join(rng.choices(ALPHABETS["base62"], k=48))) for n in range(1500)],
    )
    p_values = np.array(
        keys_df.select(randomness_p_value(text, infer_encoding(text))).collect()
    )
    assert (p_values < 0.05).mean() < 0.07 and (p_values > 0.5).mean() == pytest.approx(
        0.55, abs=0.08
    )


def test_stratum_with_many_borderline_tokens_gets_stricter_cutoff(spark):
    uniform = [
        (stratum, n, (n + 0.5) / 200)
        for stratum in ("short", "long")
        for n in range(200)
    ]
    borderline = [("short", 1000 + n, 0.04 * n / 500) for n in range(500)] + [
        ("long", -1, 0.03)
    ] * 500
    tokens = spark.createDataFrame(
        uniform + borderline, "stratum string, token_hash long, p_value double"
    )
    assert dict(compute_p_value_cutoffs(tokens, 0.1).collect()) == {
        "short": 0.05,
        "long": 0.002,
    }


def test_query_counts_and_hashes_known_pattern_spans(spark, medium_dir):
    texts = dict(
        queries.read_table(spark, medium_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows = queries.secret_spans(spark, medium_dir).collect()
    assert len(rows) == len(texts) and any(row.n_assign for row in rows)
    for row in rows:
        spans = find_expected_spans(texts[row.doc_id])
        formatted_spans = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        assert list(row[1:4]) == [
            sum(span[2] == kind for span in spans) for kind in SECRET_KINDS[:3]
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row.spans.split(","))
