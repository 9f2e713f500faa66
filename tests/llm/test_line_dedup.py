"""Tests for line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
import re
from collections import Counter

import pytest

from cartway.llm import line_dedup, queries
from cartway.llm.line_dedup import dedup_lines, remove_repeated_lines
from tests.llm.made_up import (
    documents,
    apply_random_edits,
    collect_retained_rows,
    generate_text,
)


def brute_force_line_dedup(rows, threshold):
    def to_token_set(line):
        return set(re.split("[ \t\r]", line.lower())) - {""}

    def split_lines(text):
        return [] if text is None else text.split("\n")

    indexed_lines = [
        ((doc_id, n), to_token_set(line))
        for doc_id, text in rows
        for n, line in enumerate(split_lines(text))
    ]
    indexed_lines = [
        (position, tokens)
        for position, tokens in indexed_lines
        if tokens and position[0] is not None
    ]

    def has_earlier_duplicate(position, tokens):
        return any(
            other_position < position
            and min(len(tokens), len(other_tokens))
            >= threshold * max(len(tokens), len(other_tokens)) - 1
            and len(tokens & other_tokens) / len(tokens | other_tokens)
            >= threshold - 1e-9
            for other_position, other_tokens in indexed_lines
        )

    for doc_id, text in rows:
        lines = split_lines(text)
        removed = tuple(
            n
            for n, line in enumerate(lines)
            if doc_id is not None
            and has_earlier_duplicate((doc_id, n), to_token_set(line))
        )
        deduplicated_text = "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )
        yield doc_id, None if text is None else deduplicated_text, len(lines), removed


@pytest.mark.parametrize("threshold", [0.8, 0.45])
def test_removed_lines_match_brute_force(spark, threshold):
    rng = random.Random(0)
    base_lines = [
        generate_text(rng, size)
        for size in [*range(1, 70), 100, 130, 200, 300]
        for _ in range(2)
    ]
    lines = [
        apply_random_edits(rng, line, rng.randint(0, 1 + line.count(" ") // 5))
        for line in base_lines
        for _ in range(6)
    ]
    lines += [
        f"posted by the editor of this very fine page on day {n}" for n in range(150)
    ]
    lines += (
        [f"page {n} of the list" for n in range(50)]
        + ["the same"] * 100
        + ["", " \t", "The\tSAME\r"] * 5
    )
    long_line = " ".join(f"w{n}" for n in range(70_000))
    lines += [
        long_line,
        apply_random_edits(rng, long_line, 500),
        long_line[: len(long_line) * 3 // 4],
    ]
    rng.shuffle(lines)
    rows = [(n * 7 - 100, "\n".join(lines[n::400])) for n in range(400)]
    rows += [
        (9000, None),
        (9001, ""),
        (None, rows[0][1]),
        rows[3],
        (rows[9][0], rows[200][1]),
        (9002, "x y\ny x\n"),
    ]
    rows += [
        (9003, "said twice\nsaid twice"),
        (9004, "said over and over\n" * 40),
        (9005, "said over and over"),
    ]
    rows += [(9006, "said twice"), (9006, "twice said")]

    actual = dedup_lines(documents(spark, rows), threshold, count_bits=12).collect()
    assert Counter((*row[:3], tuple(row[3])) for row in actual) == Counter(
        brute_force_line_dedup(rows, threshold)
    )


def test_query_matches_brute_force(spark, small_dir):
    rows = (
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = {
        (*row[:3], len(row[3]), ",".join(map(str, row[3])))
        for row in brute_force_line_dedup(rows, 0.8)
    }
    assert (
        set(map(tuple, queries.deduplicated_lines(spark, small_dir).collect()))
        == expected
    )


def test_drops_emptied_documents_and_preserves_other_columns(spark):
    rows = [
        (1, "a b c d\n\nown"),
        (2, "d c b a e\nnew"),
        (3, "own\n\n"),
        (4, None),
        (5, " "),
        (None, "own"),
    ]
    docs = documents(spark, rows)
    retained_rows = collect_retained_rows(
        remove_repeated_lines(docs, count_bits=8), docs
    )
    assert retained_rows == [rows[0], (2, "new"), (4, None), (5, " "), (None, "own")]


def test_pairs_lines_with_low_frequency_keys_in_a_single_shuffle(spark):
    packed_metadata = (10 << 16) + 10
    rows = [
        (2, 1, packed_metadata),
        (2, 2, packed_metadata),
        (2, 3, packed_metadata),
        (4, 4, packed_metadata),
        (6, 5, packed_metadata),
    ]
    keys_df = spark.createDataFrame(rows, "key long, doc_id long, facts long")
    pairs_df = line_dedup._pair_within_buckets(
        line_dedup._filter_shared_keys(keys_df, [6], 0.8), 0.8
    )
    assert (
        pairs_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    actual = pairs_df.select("doc_id", "earlier_doc_id", "is_crowded").collect()
    assert sorted(actual) == [
        (2, 1, False),
        (3, 1, False),
        (3, 2, False),
        (5, None, True),
    ]
