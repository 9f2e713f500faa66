"""Tests for benchmark decontamination against a brute-force n-gram lookup."""

import random
import re
from collections import defaultdict

import pytest

from cartway.llm import decontamination
from cartway.llm.decontamination import detect_contamination, drop_contaminated
from tests.llm.made_up import (
    documents,
    apply_random_edits,
    collect_retained_rows,
    generate_text,
)


def tokenize_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def benchmark(spark, items):
    return (
        documents(spark, items).drop("item_id").withColumnRenamed("doc_id", "item_id")
    )


@pytest.mark.parametrize("window, broadcast_bytes", [(10, 1 << 26), (7, -1)])
def test_detected_contamination_matches_brute_force(
    spark, monkeypatch, settings, window, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "_BROADCAST_BYTES", broadcast_bytes)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(window)
    texts = [generate_text(rng, size) for size in [3, 6, 9, 10, 11, 25, 60, 300]]
    texts += [
        "zz " * 30,
        "Été ΟΔΟΣ 😀",
        "solo",
        " ".join(rng.choices("xy", k=60)),
        None,
        "",
        "?!",
    ]
    items = [
        *enumerate(texts),
        (100, texts[5]),
        (5, texts[5]),
        (None, generate_text(rng, 12)),
    ]

    def sample_excerpt():
        words = (rng.choice(items)[1] or "-").split(" ")
        start = rng.choice([0, rng.randrange(len(words))])
        return apply_random_edits(
            rng, " ".join(words[start : start + rng.randint(5, 30)]), rng.randint(0, 1)
        )

    texts = [
        ", ".join(
            rng.choice(
                [sample_excerpt(), sample_excerpt().upper(), generate_text(rng, 5)]
            )
            for _ in range(4)
        )
        for _ in range(300)
    ]
    texts += [
        None,
        "",
        "zz " * 2000,
        "été οδος 😀",
        f"{generate_text(rng, 40_000)} {items[3][1]}",
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[0])]
    actual = detect_contamination(
        documents(spark, rows), benchmark(spark, items), window
    ).collect()
    assert len(actual) == len(rows)

    ngram_index = defaultdict(set)
    for item_id, words in ((item_id, tokenize_words(text)) for item_id, text in items):
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index[tuple(words[start : start + window])].add(item_id)
    for doc_id, n_words, item_ids, spans in actual:
        words, expected_positions, expected_item_ids = (
            tokenize_words(texts[doc_id or 0]),
            set(),
            set(),
        )
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if matched_item_ids := ngram_index.get(
                    tuple(words[start : start + size])
                ):
                    expected_positions.update(range(start, start + size))
                    expected_item_ids |= matched_item_ids
        assert (n_words, item_ids) == (len(words), sorted(expected_item_ids - {None}))
        assert [
            position for start, end in spans for position in range(start, end)
        ] == sorted(expected_positions)


def test_drops_only_contaminated_rows(spark):
    item = generate_text(random.Random(0), 12)
    clean = [
        (1, "clean"),
        (1, "clean"),
        (2, item.rsplit(" ", 3)[0]),
        (3, None),
        (4, ""),
        (None, "fine"),
    ]
    docs = documents(spark, clean + [(1, f"so {item}"), (None, item.upper())])
    assert (
        collect_retained_rows(
            drop_contaminated(docs, benchmark(spark, [(0, item)])), docs
        )
        == clean
    )
    assert drop_contaminated(docs, benchmark(spark, [])).count() == 8
    assert (
        detect_contamination(
            documents(spark, []), benchmark(spark, [(0, item)])
        ).collect()
        == []
    )
