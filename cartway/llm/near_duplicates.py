"""Cluster exact and near-duplicate documents.

1. Compute a DartMinHash signature for each text and collapse identical texts into one node.
2. Assign nodes with an identical signature band to the same LSH bucket.
3. Within each bucket, link nodes with similar signatures into candidate groups.
4. Within each candidate group, verify matches by exact weighted Jaccard similarity.

Steps 3 and 4 neither materialize all pairs nor cap group sizes; see :mod:`cartway.llm.linking`.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from cartway.llm.batches import concat_ranges, iter_text_chunks
from cartway.llm.darts import compute_dart_signatures, build_weighted_shingles
from cartway.llm.documents import (
    select_id_and_text,
    sanitized_text,
    stage,
    limit_arrow_batch_size,
    row_struct,
)
from cartway.llm.linking import Matcher, connected_components, link_within_groups
from cartway.operators.joins import broadcast_if_small, null_safe_join

# Gives the signature filter a false negative rate of about 1 in 30,000 for pairs at the threshold.
_SCREEN_DEVIATIONS = 4.2
_EPSILON = 1e-9


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Settings for matching texts whose shingles have a weighted Jaccard similarity of at least ``threshold``.

    With the default bands, the LSH false negative rate is 6 in 100,000 at similarity 0.8 and
    3 in 10 million at 0.85. A lower threshold needs more or shorter bands. A task holds two tiles,
    each of about ``tile_nodes`` signatures or ``tile_bytes`` of text; tile sizes do not affect results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_length: int = 6
    tile_nodes: int = 2048
    tile_bytes: int = 2 << 20

    @property
    def signature_length(self) -> int:
        """The number of one-byte hash values in a signature."""
        return self.bands * self.band_length


def find_duplicate_classes(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return the ``doc_id``, ``class_id`` and ``class_size`` of every row; other columns are ignored.

    A class is a connected component of matching rows, identified by its minimum ``doc_id``.
    Full texts are compared, ignoring case and punctuation. A text shorter than a shingle matches
    texts with the same words. A text without words matches only exact duplicates, and null is
    treated as empty text. Rows are clustered by text alone, so a duplicate id may appear in several
    classes, and a class with only null ids has a null id. Empty input produces empty output.
    """
    doc_digests, clusters = _cluster_documents(docs, config)
    classes = clusters.groupBy("root").agg(
        F.min("doc_id").alias("class_id"), F.sum("copies").alias("class_size")
    )
    classes_by_digest = null_safe_join(
        clusters.select("digest", "root"), classes, ["root"]
    )
    return null_safe_join(doc_digests, classes_by_digest, ["digest"]).select(
        "doc_id", "class_id", "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep one row per class from :func:`find_duplicate_classes`, preserving all columns.

    The row with the lowest ``doc_id`` is kept (nulls last), with ties broken by row hash.
    """
    _, clusters = _cluster_documents(docs, config)
    sort_key = struct(isnull("doc_id"), "doc_id", "digest")
    canonical_keys = clusters.groupBy("root").agg(
        min_by(_row_key(col("digest")), sort_key).alias("key")
    )
    tie_break = xxhash64(struct("*").cast("string")).alias("tie_break")
    keyed = docs.select(
        row_struct(), _row_key(_digest(sanitized_text())).alias("key"), tie_break
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("tie_break"))
    return (
        keyed.withColumn("repeat", row_number)
        .filter("repeat = 1")
        .join(canonical_keys, "key", "left_semi")
        .select("row.*")
    )


def _digest(text: Column) -> Column:
    return substring(unhex(sha2(text, 256)), 1, 16)


def _row_key(digest: Column) -> Column:
    return concat(digest, concat_ws("", "doc_id").cast("binary"))


def _cluster_documents(
    docs: DataFrame, config: NearDuplicateConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``digest``, and each digest's row count (``copies``), minimum ``doc_id`` and cluster ``root``."""
    limit_arrow_batch_size(docs.sparkSession)
    texts = select_id_and_text(docs).withColumn("digest", _digest(col("text")))
    signature = _signature(col("text"), config).alias("signature")
    doc_signatures = stage(
        texts.select("doc_id", "digest", octet_length("text").alias("bytes"), signature)
    )
    nodes = stage(
        doc_signatures.groupBy("digest", "bytes", "signature")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )

    signatures = nodes.select("node", "signature")
    candidate_components = connected_components(
        link_within_groups(
            _find_shared_buckets(signatures, config),
            signatures,
            _make_signature_matcher(config),
        )
    )
    candidates = candidate_components.select(
        col("root").alias("group"), explode(array("node", "root")).alias("node")
    )
    load = greatest(col("bytes") / config.tile_bytes, lit(1 / config.tile_nodes))
    key = _row_key(col("digest")).alias("key")
    members = stage(
        candidates.distinct()
        .join(nodes, "node")
        .select("group", "node", load.alias("load"), key)
    )

    candidate_texts = null_safe_join(
        texts.select(key, "text"),
        broadcast_if_small(members.select("key", "node")),
        ["key"],
    )
    member_texts = stage(candidate_texts.select("node", "text").distinct())
    verified_components = connected_components(
        link_within_groups(
            members.drop("key"), member_texts, _make_jaccard_matcher(config)
        )
    )
    clusters = nodes.join(verified_components, "node", "left")
    return doc_signatures.select("doc_id", "digest"), clusters.select(
        "digest", "doc_id", "copies", coalesce("root", "node").alias("root")
    )


def _signature(text: Column, config: NearDuplicateConfig) -> Column:
    """Return the text's DartMinHash signature, or null if it has no words."""

    def iter_chunk_signatures(texts: pa.Array) -> Iterator[bytes | None]:
        shingles = build_weighted_shingles(texts, config.shingle_words)
        sizes = np.bincount(shingles.owners, minlength=shingles.count)
        for size, signature in zip(
            sizes, compute_dart_signatures(shingles, config.signature_length)
        ):
            yield signature.tobytes() if size else None

    def compute_signatures(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                signature
                for chunk in iter_text_chunks(texts)
                for signature in iter_chunk_signatures(texts[chunk])
            ],
            pa.binary(),
        )

    return arrow_udf(compute_signatures, "binary")(text)


def _find_shared_buckets(
    signatures: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Return the members of LSH buckets with multiple nodes, deduplicating buckets with identical members."""
    band_starts = explode(
        lit(list(range(1, config.signature_length + 1, config.band_length)))
    )
    band = substring("signature", col("start"), lit(config.band_length))
    banded = (
        signatures.filter("signature IS NOT NULL")
        .withColumn("start", band_starts)
        .select(xxhash64("start", band).alias("group"), "node")
    )
    buckets = banded.groupBy("group").agg(
        count("*").alias("size"),
        F.min("node").alias("first"),
        bit_xor(xxhash64("node")).alias("members"),
    )
    distinct_buckets = (
        buckets.filter("size > 1")
        .groupBy("size", "first", "members")
        .agg(F.min("group").alias("group"))
    )
    members = null_safe_join(
        banded, broadcast_if_small(stage(distinct_buckets.select("group"))), ["group"]
    )
    return stage(members.withColumn("load", lit(1 / config.tile_nodes)))


def _make_signature_matcher(config: NearDuplicateConfig) -> Matcher:
    """Build a matcher that rejects only pairs whose signature similarity is significantly below the threshold."""
    length = config.signature_length
    threshold = config.threshold
    min_matching_hashes = length * threshold - _SCREEN_DEVIATIONS * sqrt(
        length * threshold * (1 - threshold)
    )

    def matcher(block: pa.RecordBatch):
        signatures = np.frombuffer(
            b"".join(block["signature"].to_pylist()), np.uint8
        ).reshape(-1, length)
        return (
            lambda row, candidates: np.count_nonzero(
                signatures[candidates] == signatures[row], axis=1
            )
            >= min_matching_hashes
        )

    return matcher


def _make_jaccard_matcher(config: NearDuplicateConfig) -> Matcher:
    """Build a matcher that compares texts by the exact weighted Jaccard similarity of their shingles."""

    def matcher(block: pa.RecordBatch):
        shingles = build_weighted_shingles(block["text"], config.shingle_words)
        vocabulary, shingle_ids = np.unique(shingles.elements, return_inverse=True)
        sizes = np.bincount(shingles.owners)
        total_weights = np.bincount(shingles.owners, shingles.weights)
        starts = np.cumsum(sizes) - sizes
        row_weights = np.zeros(len(vocabulary))

        def is_similar(row: int, candidates: np.ndarray) -> np.ndarray:
            row_slice = slice(starts[row], starts[row] + sizes[row])
            candidate_indices = concat_ranges(starts[candidates], sizes[candidates])
            row_weights[shingle_ids[row_slice]] = shingles.weights[row_slice]
            overlaps = np.minimum(
                row_weights[shingle_ids[candidate_indices]],
                shingles.weights[candidate_indices],
            )
            row_weights[shingle_ids[row_slice]] = 0
            intersection = np.add.reduceat(
                overlaps, np.cumsum(sizes[candidates]) - sizes[candidates]
            )
            return (
                intersection
                / (total_weights[row] + total_weights[candidates] - intersection)
                >= config.threshold - _EPSILON
            )

        return is_similar

    return matcher
