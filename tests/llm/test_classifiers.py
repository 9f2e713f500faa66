"""Tests for the quality and toxicity classifiers: held-out accuracy, training algorithms and edge cases."""

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cartway.llm import queries
from cartway.llm.label_model import fit_label_model
from cartway.llm.linear import FeatureHasher, FtrlConfig, sample_labelled_examples
from cartway.llm.quality import fit_quality, score_documents
from cartway.llm.toxicity import drop_toxic, fit_toxicity
from cartway.llm.voters import VOTERS, Voter, votes
from cartway.llm.words import split_words, word_hashes
from tests.llm.made_up import documents, collect_retained_rows, generate_text


@given(
    st.lists(
        st.none() | st.text("abcdefghijklAÉé01 ,\n«—", max_size=40),
        min_size=1,
        max_size=5,
    )
)
def test_split_words_matches_regex_and_hashes_consistently(texts):
    words = split_words(pa.array(["left out", *texts], pa.string())[1:])
    expected = [
        (n, word)
        for n, text in enumerate(texts)
        for word in re.findall(r"\w+", (text or "").lower())
    ]
    assert words.owners.tolist() == [n for n, _ in expected]
    assert words.hashes.tolist() == [word_hashes(word)[0] for _, word in expected]
    assert len(set(words.hashes)) == len({word for _, word in expected})


def test_feature_vectors_are_l2_normalised_per_document():
    rows, _, values = FeatureHasher().vectors(pa.array(["a b a", "", "c"]))
    assert rows.tolist() == [0, 0, 0, 0, 2]
    assert np.bincount(rows, values**2) == pytest.approx([1, 0, 1])


def test_ftrl_update_matches_hand_computed_values():
    ftrl = FtrlConfig(alpha=1, beta=1, l1=0.2, l2=0)
    state = np.zeros((2, 3))
    ftrl.update(state, np.array([0, 2]), np.array([1, 0.2]), label=1, offset=0)
    assert state == pytest.approx(np.array([[-0.5, 0, -0.1], [0.25, 0, 0.01]]))
    assert ftrl.weights(*state) == pytest.approx([0.3 / 1.5, 0, 0])


@pytest.mark.parametrize(
    "query, column, fold, folds, threshold",
    [
        (queries.quality_scores, "quality", 2, 4, 0.7),
        (queries.toxicity_scores, "toxic", 0, 5, 0.5),
    ],
)
def test_held_out_accuracy(spark, medium_dir, query, column, fold, folds, threshold):
    scores = query(spark, medium_dir)
    assert scores.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    rows = scores.collect()
    labels = dict(
        queries.read_table(spark, medium_dir, "labels")
        .select("doc_id", column)
        .collect()
    )
    assert len(rows) == queries.read_table(spark, medium_dir, "documents").count()
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
    held_out = [row for row in rows if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in held_out]) > 0.94


def test_quality_model_handles_edge_cases_and_is_independent_of_partitioning(spark):
    rng = random.Random(1)
    texts = [
        generate_text(rng, 60).replace(" ", " ### " if n % 2 else " ")
        for n in range(60)
    ]
    edge_cases = [
        (100, None),
        (101, ""),
        (None, texts[0]),
        (0, texts[0]),
        (102, generate_text(rng, 200_000)),
    ]
    long_noisy_doc = (
        103,
        generate_text(rng, 300)
        + " "
        + generate_text(rng, 50_000).replace(" ", " ### "),
    )
    docs = documents(spark, [*enumerate(texts), *edge_cases, long_noisy_doc])
    labels = [(n, 1 - n % 2) for n in range(60)] + [
        (None, 1),
        (5, None),
        (7, 1),
        (999, 0),
        (2, 1),
    ]
    labels = spark.createDataFrame(labels, "doc_id long, label int")
    model, repartitioned_model = (
        fit_quality(df, labels, ftrl=FtrlConfig(updates=300))
        for df in (docs, docs.repartition(5))
    )
    assert np.array_equal(model.weights, repartitioned_model.weights)

    rows = score_documents(docs, model).collect()
    scores = dict(rows)
    assert len(rows) == 66 and scores[100] == scores[101] and scores[None] == scores[0]
    assert scores[102] > 0.7 > scores[103]
    assert sample_labelled_examples(docs, labels, 100).count() == 59
    assert sample_labelled_examples(docs, labels, 10).count() == 10


def test_empty_training_data_produces_neutral_models(spark):
    empty_df = documents(spark, [])
    single_doc_df = documents(spark, [(1, "some words")])
    empty_labels = spark.createDataFrame([], "doc_id long, label int")
    quality_model = fit_quality(empty_df, empty_labels)
    toxicity_model = fit_toxicity(empty_df, empty_labels)
    assert score_documents(single_doc_df, quality_model).first().score == 0.5
    assert (
        score_documents(empty_df, quality_model).count()
        == drop_toxic(empty_df, toxicity_model).count()
        == 0
    )
    assert drop_toxic(single_doc_df, toxicity_model).count() == 1


def test_voters_fire_only_on_matching_text(spark):
    # The abusive text is synthetic test data.
    expected = {
        "a plain remark": set(),
        "You are such an IDIOT.": {"stupidity", "name_calling"},
        "vile loser": {"disgust", "contempt", "dense_abuse"},
        "vile loser " + "word " * 1000: {"disgust", "contempt"},
        "I will hurt you, so shut up": {"threat", "dismissal"},
        "STOP THAT!! sh*t": {"shouting", "masked_abuse"},
    }
    docs = documents(spark, list(enumerate(expected)))
    for text, vote_mask in docs.select("text", votes(docs.text, VOTERS)).collect():
        assert {
            voter.name for bit, voter in enumerate(VOTERS) if vote_mask >> bit & 1
        } == expected[text]


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    is_toxic = rng.random(50_000) < 0.15
    rates = [(0.7, 0.01), (0.6, 0.01), (0.6, 0.02), (0.2, 0.1)]
    votes_by_voter = [
        rng.random(len(is_toxic)) < np.where(is_toxic, *rate) for rate in rates
    ]
    votes_by_voter.append(votes_by_voter[3] ^ (rng.random(len(is_toxic)) < 0.005))
    voters = [
        Voter(name, 0.4) for name in ["good", "also_good", "fair", "poor", "echo"]
    ]
    patterns, counts = np.unique(
        np.array(votes_by_voter).T @ (1 << np.arange(5)), return_counts=True
    )
    model = fit_label_model(
        voters, [(pattern, count, 0, 0) for pattern, count in zip(patterns, counts)]
    )
    assert (
        model.correlations.get(
            ("poor", "echo"), model.correlations.get(("echo", "poor"))
        )
        > 0.9
    )
    for voter, fired in zip(voters, votes_by_voter):
        assert model.accuracies[voter.name] == pytest.approx(
            is_toxic[fired].mean(), abs=0.12
        )
    assert model.posteriors[0b00011] > 0.9 and model.posteriors[0b11000] < 0.5


@pytest.mark.parametrize("with_labels", [False, True])
def test_drops_toxic_rows_and_retains_edge_cases(spark, with_labels):
    # The abusive text is synthetic test data; the second vocabulary can only be learned from labels.
    rng = random.Random(2)
    vocabularies = [["idiot", "moron", "scum", "loser"], ["grakk", "snorv", "blurk"]][
        : 1 + with_labels
    ]
    clean = [(n, generate_text(rng, 80)) for n in range(300)]
    toxic = [
        (
            1000 + n,
            " ".join(
                [
                    generate_text(rng, 80),
                    *rng.choices(vocabularies[n % len(vocabularies)], k=3),
                ]
            ),
        )
        for n in range(60)
    ]
    edge_cases = [
        (400, None),
        (401, ""),
        (None, clean[0][1]),
        clean[1],
        (402, generate_text(rng, 100_000)),
    ]
    docs = documents(
        spark, clean + toxic + edge_cases + [toxic[0], (None, toxic[1][1])]
    )
    labels = (
        [(n, 0) for n in range(150)]
        + [(1000 + n, 1) for n in range(30)]
        + [(None, 1), (3, None)]
    )
    model = fit_toxicity(
        docs,
        (
            spark.createDataFrame(labels, "doc_id long, label int")
            if with_labels
            else None
        ),
    )
    assert collect_retained_rows(drop_toxic(docs, model), docs) == sorted(
        clean + edge_cases, key=repr
    )
