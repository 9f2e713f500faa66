"""Named corpus queries: each takes ``(spark, data_dir)`` and runs one operator over a whole table."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    inline_outer,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from cartway.llm.decontamination import detect_contamination
from cartway.llm.licenses import scan_licenses
from cartway.llm.line_dedup import dedup_lines
from cartway.llm.linear import LinearModel
from cartway.llm.near_duplicates import find_duplicate_classes
from cartway.llm.packing import pack_documents
from cartway.llm.quality import fit_quality, score_documents
from cartway.llm.secret_scan import scan_secrets
from cartway.llm.toxicity import TOXIC_SCORE, ToxicityModel, fit_toxicity
from cartway.llm.vector_search import find_nearest_neighbours

GOOD_SCORE = 0.7
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality ``score``, with a 25% ``held_out`` split excluded from the training labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    model = fit_quality(
        docs, _read_training_labels(spark, data_dir, "quality", held_out)
    )
    return _predict(docs, model, held_out, GOOD_SCORE)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity ``score``, with a 20% ``held_out`` split excluded from the training labels."""
    model = toxicity_model(spark, data_dir).classifier
    return _predict(
        read_table(spark, data_dir, "documents"), model, _in_fold(0, 5), TOXIC_SCORE
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the model used by :func:`toxicity_scores`."""
    labels = _read_training_labels(spark, data_dir, "toxic", _in_fold(0, 5))
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per license found in a document, or one row with null match fields if there are none."""
    matches = scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", inline_outer("matches")
    )
    return matches.withColumn("spans", _listed(col("spans"), "start", "end"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of its known-pattern spans, and all ``spans``."""
    secrets = col("secrets")

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter(secrets, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pattern_matches = F.filter(secrets, lambda span: span["kind"] != "random")
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_secrets, ["assign", "access", "hex"]),
        sha2(_listed(pattern_matches, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _listed(secrets, "kind", "start", "end").alias("spans"),
        count_secrets("random"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a class of exact and near duplicates, identified by its lowest ``doc_id``."""
    return find_duplicate_classes(read_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"), default_tokenizer_path()
    )
    return with_checksums(pieces).drop("ids")


def default_tokenizer_path() -> str:
    """Return the path to the byte-level BPE tokenizer definition in ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of ``ids`` to each packed piece."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line and report which were removed from each document."""
    return dedup_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "text",
        "n_lines",
        size("removed_lines").alias("n_removed"),
        array_join(col("removed_lines").cast("array<string>"), ",").alias(
            "removed_lines"
        ),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter(col("vec_id") % 20 == 0), embeddings, 20
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the words covered by benchmark 10-grams and the benchmark items matched."""
    matches = detect_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    matched_word_count = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return matches.select(
        "doc_id",
        col("n_words").cast("long"),
        matched_word_count.alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", col(label_col).alias("label"))
    )


def _predict(
    docs: DataFrame, model: LinearModel, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def _listed(spans: Column, *fields: str) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", *[span[name] for name in fields])),
        ",",
    )
