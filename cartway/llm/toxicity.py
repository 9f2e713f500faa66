"""Train a toxicity classifier with weak supervision.

Lexicon and pattern voters (labelling functions) are applied to every document. A generative label
model converts their votes into probabilistic labels, and a linear classifier is trained on those
using word features, so it generalizes beyond the voters' rules. Manual labels are optional: they
anchor the label model and are used to learn additional lexicons, for example for languages that the
built-in ones do not cover.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    desc,
    explode,
    lit,
    lower,
    regexp_extract_all,
    xxhash64,
)

from cartway.llm.documents import (
    select_id_and_text,
    sanitized_text,
    stage,
    limit_arrow_batch_size,
)
from cartway.llm.label_model import LabelModel, fit_label_model
from cartway.llm.linear import (
    FeatureHasher,
    FtrlConfig,
    LinearModel,
    resolve_labels,
    deduplicate_examples,
    hash_sample,
    sample_labelled_examples,
    train,
)
from cartway.llm.voters import VOTERS, Voter, dense, votes
from cartway.llm.words import Lexicons
from cartway.operators.joins import lookup_join

MAX_TRAINING_ROWS = 20_000
TOXIC_SCORE = 0.5
_FTRL_CONFIG = FtrlConfig(alpha=6.0, beta=0.02, l1=0.15)
_WORD_PATTERN = r"[\p{L}\p{N}\p{M}]+"
_MAX_LEARNED_WORDS = 2000
_MIN_PRECISION = 0.85
_MIN_CREDIT = 0.3
_STRONG_CREDIT = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier, with the voters and label model that generated its training labels."""

    classifier: LinearModel
    voters: tuple[Voter, ...]
    label_model: LabelModel


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: Sequence[Voter] = VOTERS,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> ToxicityModel:
    """Train a toxicity model on the corpus and optional ``labels`` (``doc_id``, ``label``; 1 is toxic).

    Votes are computed and aggregated over the full text of every document. ``max_training_rows`` caps
    both the labelled sample used to learn lexicons and the classifier's training sample, in which
    likely toxic and likely clean texts are each limited to half the cap. Null or conflicting labels
    are ignored, and examples are deduplicated by text. An empty corpus yields a model that flags nothing.
    """
    limit_arrow_batch_size(docs.sparkSession)
    if labels is None:
        labels = docs.sparkSession.createDataFrame([], "doc_id long, label int")
    else:
        voters = (
            *voters,
            *learn_lexicons(sample_labelled_examples(docs, labels, max_training_rows)),
        )
    texts = select_id_and_text(docs).withColumn("text_hash", xxhash64("text"))
    doc_votes = texts.select(
        "doc_id", "text_hash", votes(col("text"), voters).alias("votes")
    )
    votes_with_labels = stage(
        lookup_join(doc_votes, resolve_labels(labels), ["doc_id"], "left")
    )
    vote_counts = votes_with_labels.groupBy("votes").agg(
        count("*"), count("label"), count_if(col("label") == 1)
    )
    label_model = fit_label_model(voters, vote_counts.collect())

    posterior = create_map(
        *map(lit, chain((-1, 0.0), *label_model.posteriors.items()))
    )[col("votes")]
    soft_labels = votes_with_labels.groupBy("text_hash").agg(
        coalesce(avg("label"), F.max(posterior)).alias("label")
    )
    toxic_sample, clean_sample = (
        hash_sample(soft_labels.filter(condition), "text_hash", max_training_rows // 2)
        for condition in (col("label") >= TOXIC_SCORE, col("label") < TOXIC_SCORE)
    )
    examples = deduplicate_examples(
        texts.join(broadcast(stage(toxic_sample.union(clean_sample))), "text_hash")
    )
    hasher = FeatureHasher(
        ngram=1,
        bits=22,
        symbols=False,
        lexicons=Lexicons([voter.words for voter in voters]),
    )
    return ToxicityModel(
        train(examples, hasher, _FTRL_CONFIG, prior=0.1), tuple(voters), label_model
    )


def learn_lexicons(examples: DataFrame) -> list[Voter]:
    """Build voters from words that occur almost exclusively in the toxic texts of a bounded labelled sample.

    Each toxic text distributes one unit of credit among its candidate words, in proportion to their
    current credit. Rare words from a heavily duplicated text therefore rank below words that explain
    many different texts.
    """
    words = explode(
        array_distinct(regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0))
    )
    occurrences = examples.withColumn("example", xxhash64("text")).select(
        "example", "label", words.alias("word")
    )
    candidate_words = (
        occurrences.groupBy("word")
        .agg(F.sum("label").alias("credit"), avg("label").alias("precision"))
        .filter((col("credit") >= 2) & (col("precision") >= _MIN_PRECISION))
    )
    toxic_occurrences = occurrences.filter(col("label") >= TOXIC_SCORE).join(
        candidate_words, "word"
    )
    for _ in range(2):
        share = col("credit") / F.sum("credit").over(Window.partitionBy("example"))
        toxic_occurrences = toxic_occurrences.withColumn("share", share).withColumn(
            "credit", F.round(F.sum("share").over(Window.partitionBy("word")), 9)
        )
    eligible_words = (
        toxic_occurrences.select("word", "credit")
        .filter(col("credit") >= _MIN_CREDIT)
        .distinct()
    )
    credits = dict(
        eligible_words.orderBy(desc("credit"), "word")
        .limit(_MAX_LEARNED_WORDS)
        .collect()
    )
    return [
        Voter(
            "learned_strong",
            0.6,
            " ".join(word for word in credits if credits[word] >= _STRONG_CREDIT),
        ),
        Voter(
            "learned_weak",
            0.2,
            " ".join(word for word in credits if credits[word] < _STRONG_CREDIT),
        ),
        dense("learned_dense", " ".join(credits)),
    ]


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXIC_SCORE
) -> DataFrame:
    """Keep rows whose full text scores below ``threshold``, preserving all columns and avoiding a shuffle.

    Null and empty texts are always kept. Ids are ignored, so duplicate rows are either all kept or all
    dropped. Empty input produces empty output.
    """
    limit_arrow_batch_size(docs.sparkSession)
    return docs.filter(
        (sanitized_text() == "")
        | (model.classifier.score(sanitized_text()) < threshold)
    )
