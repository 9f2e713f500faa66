"""Classify text as well-formed prose or low quality, based on a labelled sample of the corpus."""

from pyspark.sql import DataFrame

from cartway.llm.documents import doc_id, sanitized_text, limit_arrow_batch_size
from cartway.llm.linear import (
    FeatureHasher,
    FtrlConfig,
    LinearModel,
    sample_labelled_examples,
    train,
)

MAX_TRAINING_ROWS = 20_000


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    hasher: FeatureHasher = FeatureHasher(),
    ftrl: FtrlConfig = FtrlConfig(),
) -> LinearModel:
    """Train a quality classifier on full texts and their ``labels`` (``doc_id``, ``label``; 1 is good).

    Up to ``max_training_rows`` labelled documents are sampled by id hash, and texts are deduplicated.
    Null labels, conflicting labels and labels with no matching document are ignored. If no labels
    remain, the model scores every text 0.5.
    """
    return train(
        sample_labelled_examples(docs, labels, max_training_rows), hasher, ftrl
    )


def score_documents(docs: DataFrame, model: LinearModel) -> DataFrame:
    """Return the ``doc_id`` and ``score`` of every row, in a single pass without a shuffle.

    The score depends only on the full text, so duplicate rows and rows with null ids are scored
    normally. Null and empty texts are scored using only the model's intercept. Empty input produces
    empty output.
    """
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(doc_id(), model.score(sanitized_text()).alias("score"))
