"""Detect benchmark passages in training documents using winnowing, implemented entirely in Spark SQL.

Both sides hash their word k-grams and keep the minimum of every w consecutive hashes
(Schleimer et al., 2003), where k + w - 1 is the minimum match length. Identical passages select the
same fingerprint at the same offset, so joining on fingerprints has no false negatives. Each candidate
is then extended word by word, so hash collisions cannot affect the result.
"""

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract_all,
    reverse,
    shiftleft,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from cartway.llm.documents import (
    doc_id,
    select_id_and_text,
    let,
    sanitized_text,
    stage,
    row_struct,
)
from cartway.operators.joins import broadcast_if_small, null_safe_join

# ASCII letters and digits, plus all non-ASCII characters.
_WORD = r"[a-z0-9A-Z\x{80}-\x{10FFFF}]+"
_DOCUMENT = ["doc_id", "text_hash"]
_BROADCAST_BYTES = 64 << 20


def find_shared_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Find word spans that a document shares with an item of ``benchmark`` (``item_id``, ``text``).

    Each row has ``doc_id``, ``text_hash`` (which distinguishes texts with the same id), ``item_id``
    and the word offsets ``start`` and ``end`` (exclusive). Spans for the same document and item may
    overlap. Their union covers exactly the occurrences of any ``window`` consecutive words of the
    item, or of the whole item if it is shorter. Only A-Z is lowercased.
    """
    if window < 1:
        raise ValueError(f"A passage has at least one word, not {window}")
    items = stage(
        benchmark.select("item_id", _words(sanitized_text()).alias("words"))
    ).filter(F.size("words") > 0)
    min_match_length = least(F.size("words"), lit(window))
    lengths = sorted(
        {
            window,
            *(
                length
                for (length,) in items.select(min_match_length).distinct().collect()
            ),
        }
    )
    item_fingerprints = stage(
        _compute_fingerprints(items, lengths, window)
        .filter(col("length") == min_match_length)
        .drop("words", "position")
        .withColumnsRenamed({"before": "item_before", "after": "item_after"})
        .distinct()
    )
    row_bytes = (
        octet_length(concat_ws(" ", "item_id", "item_before", "item_after"))
        + 32 * window
    )
    if (item_fingerprints.agg(F.sum(row_bytes)).first()[0] or 0) <= _BROADCAST_BYTES:
        item_fingerprints = broadcast(item_fingerprints)

    tokenized = _with_text_hash(docs).select(
        *_DOCUMENT, _words(col("text")).alias("words")
    )
    hits = (
        _compute_fingerprints(tokenized, lengths, window)
        .drop("words")
        .join(item_fingerprints, ["length", "fingerprint"])
    )
    extended_span = struct(
        (col("position") - _common_prefix_length("before", "item_before")).alias(
            "start"
        ),
        (col("position") + _common_prefix_length("after", "item_after")).alias("end"),
    )
    # The generator blocks predicate pushdown into the join, so the join can use whole-stage codegen.
    spans = hits.select(*_DOCUMENT, "item_id", "length", inline(array(extended_span)))
    return spans.filter(col("end") - col("start") >= col("length")).drop("length")


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, the matched ``item_ids`` and their ``spans`` for each input row.

    Spans are the results of :func:`find_shared_passages` on the full text, merged into sorted,
    disjoint word ranges. A document or item with null or empty text has no words and never matches.
    An item with a null id contributes spans but no id. Duplicate items count once; duplicate
    documents and documents with a null id each produce a row. Other columns are ignored. Empty
    ``docs`` produces no rows, and an empty ``benchmark`` produces no spans.
    """
    matches = (
        find_shared_passages(docs, benchmark, window)
        .groupBy(*_DOCUMENT)
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            _merge_spans(collect_set(struct("start", "end"))).alias("spans"),
        )
    )
    word_counts = _with_text_hash(docs).select(
        *_DOCUMENT, regexp_count("text", lit(_WORD)).alias("n_words")
    )
    return null_safe_join(word_counts, matches, _DOCUMENT, "left").select(
        "doc_id",
        "n_words",
        *[coalesce(name, array()).alias(name) for name in ("item_ids", "spans")],
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the rows in which :func:`detect_contamination` finds no spans, preserving all columns."""
    contaminated_keys = stage(
        find_shared_passages(docs, benchmark, window).select(*_DOCUMENT).distinct()
    )
    keyed_docs = docs.select(
        row_struct(), doc_id(), xxhash64(sanitized_text()).alias("text_hash")
    )
    return null_safe_join(
        keyed_docs, broadcast_if_small(contaminated_keys), _DOCUMENT, "left_anti"
    ).select("row.*")


def _with_text_hash(docs: DataFrame) -> DataFrame:
    return select_id_and_text(docs).withColumn("text_hash", xxhash64("text"))


def _words(text: Column) -> Column:
    is_ascii = octet_length(text) == F.length(text)
    lowercased = when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )
    return regexp_extract_all(lowercased, lit(_WORD), 0)


def _compute_fingerprints(
    tokenized: DataFrame, lengths: list[int], window: int
) -> DataFrame:
    """Compute fingerprints for each passage ``length``, with the context words ``before`` and ``after``.

    Items shorter than the window cannot be winnowed, so each is hashed as a single n-gram and checked
    at every position. ``before`` is in reverse order, and ``after`` starts with the n-gram itself.
    """
    ngram_size = (window + 1) // 2
    max_offset = window - ngram_size
    ngram_structs = [
        struct(
            lit(length).alias("length"),
            _ngram_hashes(ngram_size if length == window else length).alias("runs"),
        )
        for length in lengths
    ]
    position = col("position")
    fingerprint = col("fingerprint")

    def count_larger_neighbors(direction: int) -> Column:
        """Count consecutive larger hashes in one direction. On ties, the leftmost hash counts as smaller."""
        count = lit(max_offset)
        for step in range(max_offset, 0, -1):
            other = get("runs", position + direction * step)
            count = when(
                other > fingerprint if direction < 0 else other >= fingerprint, count
            ).otherwise(step - 1)
        return count

    lookback = least(position, lit(max_offset))
    return (
        tokenized.withColumn("hashes", transform("words", lambda word: xxhash64(word)))
        .select(*tokenized.columns, inline(array(*ngram_structs)))
        .select("*", posexplode("runs").alias("position", "fingerprint"))
        .filter(
            (col("length") < window)
            | (count_larger_neighbors(-1) + count_larger_neighbors(1) >= max_offset)
        )
        .select(
            *tokenized.columns,
            "length",
            "position",
            "fingerprint",
            reverse(F.slice("words", position - lookback + 1, lookback)).alias(
                "before"
            ),
            F.slice("words", position + 1, col("length")).alias("after"),
        )
    )


def _ngram_hashes(size: int) -> Column:
    """Combine every ``size`` consecutive word ``hashes`` into an n-gram hash."""

    def hash_ngram(first_hash: Column, position: Column) -> Column:
        shifted_hashes = [
            shiftleft(get("hashes", position + step), step) for step in range(1, size)
        ]
        return reduce(
            lambda acc, word_hash: acc.bitwiseXOR(word_hash), shifted_hashes, first_hash
        )

    return transform(
        F.slice("hashes", 1, greatest(F.size("hashes") - size + 1, lit(0))), hash_ngram
    )


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    """Return the length of the common prefix of two array columns."""
    is_equal = zip_with(left_col, right_col, lambda left, right: left.eqNullSafe(right))
    return (array_position(array_append(is_equal, False), False) - 1).cast("int")


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans.

    Starts and ends are sorted independently; a gap occurs wherever an end is less than the next start.
    """

    def merge(bounds: Column) -> Column:
        starts, ends = bounds[0], bounds[1]
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(get(ends, i - 1) < start, lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    return let(array(sort_array(spans["start"]), sort_array(spans["end"])), merge)
