"""Logistic regression on hashed word n-grams, trained with follow-the-regularised-leader updates.

Training uses FTRL-Proximal (McMahan et al., 2013). Examples are sharded by hash. In each epoch,
every shard trains independently from the broadcast state and the resulting deltas are averaged,
so the model does not depend on how the input is partitioned.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, pmod, xxhash64, zeroifnull

from cartway.llm.batches import apply_text_udf, iter_text_chunks
from cartway.llm.documents import doc_id, select_id_and_text, stage
from cartway.llm.words import GOLDEN_GAMMA, Lexicons, split_words, top_bits
from cartway.operators.partitions import repartition_by_keys

_EXAMPLES_PER_SHARD = 2500
# Value of the bias feature, comparable to the feature value of a frequent word.
_BIAS = 0.25


@dataclass(frozen=True)
class FeatureHasher:
    """Hash n-grams of up to ``ngram`` words into 2 ** ``bits`` features; ``symbols`` adds punctuation tokens.

    Consecutive repeats of a word are replaced with a sentinel token, so repetition is encoded the
    same way for any word. Words in the n-th lexicon also count towards feature n, so rare words
    share a weight with frequent ones. Values are square roots of relative frequencies, which gives
    vectors with unit L2 norm.
    """

    ngram: int = 2
    bits: int = 18
    symbols: bool = True
    lexicons: Lexicons | None = None

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse feature matrix in COO format (rows, columns, values), sorted by row."""
        words = split_words(texts, self.symbols)
        lexicon_hits = self.lexicons.owners_of_hits(words) if self.lexicons else []
        flat_indices = [
            hit_rows << self.bits | column
            for column, hit_rows in enumerate(lexicon_hits)
        ]
        is_repeat = (words.hashes == np.roll(words.hashes, 1)) & (
            np.diff(words.owners, prepend=-1) == 0
        )
        words = replace(words, hashes=np.where(is_repeat, GOLDEN_GAMMA, words.hashes))
        for ngram_hashes, starts in map(words.ngrams, range(1, self.ngram + 1)):
            flat_indices.append(
                words.owners[starts] << self.bits | top_bits(ngram_hashes, self.bits)
            )
        flat_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        rows = flat_indices >> self.bits
        return (
            rows,
            flat_indices & (2**self.bits - 1),
            np.sqrt(counts / np.bincount(rows, counts)[rows]),
        )


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. The learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.

    Each shard runs at least ``updates`` steps per epoch, cycling through its examples as needed.
    """

    alpha: float = 4.0
    beta: float = 0.1
    l1: float = 0.05
    l2: float = 0.001
    epochs: int = 2
    updates: int = 5000

    def weights(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Compute the weights that minimise the cumulative regularised loss; exactly 0 where ``|z| <= l1``."""
        soft_thresholded = np.minimum(np.maximum(z, -self.l1), self.l1) - z
        return soft_thresholded / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )

    def update(
        self,
        state: np.ndarray,
        columns: np.ndarray,
        values: np.ndarray,
        label: float,
        offset: float,
    ):
        """Apply one FTRL step in place. ``state`` holds each feature's z accumulator and sum of squared gradients."""
        z = state[0][columns]
        grad_sq_sum = state[1][columns]
        weights = self.weights(z, grad_sq_sum)
        gradients = (sigmoid(offset + weights @ values) - label) * values
        state[1][columns] = new_grad_sq_sum = grad_sq_sum + gradients * gradients
        state[0][columns] = (
            z
            + gradients
            - (np.sqrt(new_grad_sq_sum) - np.sqrt(grad_sq_sum)) / self.alpha * weights
        )


@dataclass(frozen=True)
class LinearModel:
    """A sparse linear classifier: non-zero ``weights``, their feature indices (``columns``) and an intercept."""

    features: FeatureHasher
    columns: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column) -> Column:
        """Predict the probability of label 1 with a sparse dot product. Text without words uses only the intercept."""

        def make_predictor() -> Callable[[pa.Array], np.ndarray]:
            dense_weights = np.zeros(2**self.features.bits, np.float32)
            dense_weights[self.columns] = self.weights

            def predict(texts: pa.Array) -> np.ndarray:
                rows, columns, values = self.features.vectors(texts)
                return sigmoid(
                    self.intercept
                    + np.bincount(rows, dense_weights[columns] * values, len(texts))
                )

            return predict

        return apply_text_udf(text, make_predictor, "double")


def sigmoid(logits):
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def resolve_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label`` per ``doc_id``, dropping nulls, non-binary values and ids with conflicting labels."""
    valid_labels = labels.select(doc_id(), col("label").cast("double")).filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    return (
        valid_labels.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )


def hash_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows with the lowest ``key`` hashes. The result is bounded, so it can be broadcast."""
    return df.orderBy(xxhash64(key), key).limit(max_rows)


def deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Stage each distinct ``text`` with its mean ``label``, so duplicates carry no extra weight."""
    return stage(examples.groupBy("text").agg(F.round(avg("label"), 9).alias("label")))


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample the ``text`` and ``label`` of up to ``max_rows`` labelled documents without shuffling the corpus."""
    matched_labels = resolve_labels(labels).join(
        docs.select(doc_id()).distinct(), "doc_id", "left_semi"
    )
    sample = broadcast(stage(hash_sample(matched_labels, "doc_id", max_rows)))
    return deduplicate_examples(select_id_and_text(docs).join(sample, "doc_id"))


def train(
    examples: DataFrame, hasher: FeatureHasher, ftrl: FtrlConfig, prior: float = 0.5
) -> LinearModel:
    """Fit a model on a bounded sample of distinct texts. Soft labels in [0, 1] are supported.

    The intercept is initialised from the mean label. With no examples, every text scores ``prior``.
    """
    example_count, label_sum = examples.agg(
        count("*"), F.round(zeroifnull(F.sum("label")), 6)
    ).first()
    offset = log((label_sum + prior) / (example_count - label_sum + 1 - prior))
    shard_count = ceil(example_count / _EXAMPLES_PER_SHARD)
    bias_column = 2**hasher.bits
    state = np.zeros((2, bias_column + 1), np.float32)
    for _ in range(ftrl.epochs if example_count else 0):
        for columns, deltas in _run_epoch(
            examples, shard_count, state, hasher, ftrl, offset
        ):
            state[:, columns] += deltas / shard_count
    columns = np.flatnonzero(np.abs(state[0, :bias_column]) > ftrl.l1)
    intercept = offset + _BIAS * float(ftrl.weights(*state[:, bias_column]))
    return LinearModel(hasher, columns, ftrl.weights(*state[:, columns]), intercept)


def _run_epoch(
    examples: DataFrame,
    shard_count: int,
    state: np.ndarray,
    hasher: FeatureHasher,
    ftrl: FtrlConfig,
    offset: float,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Train for one epoch and return each shard's updated feature indices and state deltas."""
    active_columns = np.flatnonzero(state[1]).astype(np.int32)
    broadcast_state = examples.sparkSession.sparkContext.broadcast(
        (active_columns, state[:, active_columns])
    )

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("order")
        vectors = _vectorize_examples(shard["text"].combine_chunks(), hasher)
        labels = shard["label"].to_pylist()
        local_state = np.zeros((2, 2**hasher.bits + 1), np.float32)
        local_state[:, broadcast_state.value[0]] = broadcast_state.value[1]
        for i in np.arange(max(ftrl.updates, len(labels))) % len(labels):
            ftrl.update(local_state, *vectors[i], labels[i], offset)
        local_state[:, broadcast_state.value[0]] -= broadcast_state.value[1]
        updated_columns = np.flatnonzero(local_state.any(axis=0)).astype(np.int32)
        return pa.table(
            {
                "shard": shard["shard"][:1],
                "touched": [updated_columns.tobytes()],
                "changes": [local_state[:, updated_columns].tobytes()],
            }
        )

    text_hash = xxhash64("text")
    sharded = examples.select(
        "text",
        "label",
        text_hash.alias("order"),
        pmod(text_hash, shard_count).alias("shard"),
    )
    shards = repartition_by_keys(sharded, "shard").groupBy("shard")
    results = sorted(
        shards.applyInArrow(
            train_shard, "shard long, touched binary, changes binary"
        ).collect()
    )
    broadcast_state.unpersist()
    return [
        (
            np.frombuffer(updated_columns, np.int32),
            np.frombuffer(deltas, np.float32).reshape(2, -1),
        )
        for _, updated_columns, deltas in results
    ]


def _vectorize_examples(
    texts: pa.Array, hasher: FeatureHasher
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's feature indices and values, including the bias feature."""
    vectors = []
    for chunk in iter_text_chunks(texts):
        rows, columns, values = hasher.vectors(texts[chunk])
        split_indices = np.searchsorted(rows, np.arange(1, chunk.stop - chunk.start))
        vectors += [
            (
                np.append(row_columns, 2**hasher.bits),
                np.append(row_values, _BIAS).astype(np.float32),
            )
            for row_columns, row_values in zip(
                np.split(columns, split_indices), np.split(values, split_indices)
            )
        ]
    return vectors
