"""Corpus-wide exact and near-duplicate line removal, implemented entirely in Spark SQL.

1. Exact duplicates of earlier lines are detected by hash and excluded from the later steps.
2. The remaining lines are normalized, staged and expanded into the prefix keys of
   :mod:`cartway.llm.line_signatures`. Keys that occur only once are dropped.
3. Lines that share a key form a bucket. Small buckets are verified pairwise. In large buckets,
   lines are verified against the earliest line of each size range, which resolves a cluster of
   near duplicates in linear time.
4. Unmatched lines in large buckets are verified against every earlier line that passes the filters,
   with an additional parity filter that prunes nearly all false positives.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    explode_outer,
    expr,
    get,
    inline_outer,
    lit,
    ltrim,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from cartway.llm.documents import doc_id, stage, row_struct
from cartway.llm.line_signatures import (
    KEY_BITS,
    min_shared_keys,
    line_number,
    may_match,
    passes_parity_filter,
    parity_bits,
    normalize_line,
    build_prefix_keys,
    meets_threshold,
    jaccard_similarity,
    size_bucket,
    token_log_frequencies,
    token_set,
)
from cartway.operators.joins import broadcast_if_small, null_safe_join

_LINE_KEYS = ["doc_id", "line_no"]
_EARLIER_LINE_KEYS = ["earlier_doc_id", "earlier_line_no"]
_PAIR_KEYS = [*_LINE_KEYS, *_EARLIER_LINE_KEYS]
# Broadcast up to this many line numbers; above that, fall back to a shuffle join.
_MAX_BROADCAST_LINES = 1_000_000
_LARGE_BUCKET_THRESHOLD = 16
_SALT_BITS = 64 - KEY_BITS
_MAX_HOT_KEYS, _HOT_KEY_SAMPLING = 10_000, 128


def dedup_lines(
    docs: DataFrame, threshold: float = 0.8, count_bits: int = 18
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, ``n_lines`` and zero-based ``removed_lines``.

    A line is removed if its token Jaccard similarity with any earlier line, removed or not, is at
    least ``threshold``. Lines are split on line feeds and ordered by ``doc_id`` and line number.
    Tokens are lowercased and whitespace-delimited. The similarity join is exact for lines of any
    length; token frequencies use 2 ** ``count_bits`` hash slots, which only affects performance.

    Blank lines are always kept, and null text stays null with zero lines. Rows with a null id
    cannot be ordered, so they pass through unchanged and never cause removals. Lines with the same
    id and line number do not remove each other, so duplicate rows get the same result. Other
    columns are ignored, and empty input produces empty output.
    """
    n_lines = zeroifnull(array_size("lines")).alias("n_lines")
    return _apply_line_dedup(docs, threshold, count_bits).select(
        "doc_id", "text", n_lines, "removed_lines"
    )


def remove_repeated_lines(
    docs: DataFrame, threshold: float = 0.8, count_bits: int = 18
) -> DataFrame:
    """Deduplicate ``text`` as in :func:`dedup_lines`, preserving all other columns.

    A document is dropped if it had lines removed and no non-blank lines remain.
    """
    has_words = exists("kept_lines", lambda line_no: ~_is_blank(get("lines", line_no)))
    remaining = _apply_line_dedup(docs, threshold, count_bits).filter(
        (size("removed_lines") == 0) | has_words
    )
    return remaining.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _apply_line_dedup(docs: DataFrame, threshold: float, count_bits: int) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must lie above 0 and not above 1, unlike {threshold}"
        )
    rows = docs.select(row_struct(), doc_id(), col("text").cast("string").alias("text"))
    duplicates = _find_duplicate_lines(
        rows.select("doc_id", "text").filter("doc_id IS NOT NULL"),
        threshold,
        2**count_bits,
    )
    kept_lines = transform("kept_lines", lambda line_no: get("lines", line_no))
    return _with_removed_lines(rows, duplicates).withColumn(
        "text", array_join(kept_lines, "\n")
    )


def _find_duplicate_lines(
    texts: DataFrame, threshold: float, num_slots: int
) -> DataFrame:
    """Return the ``doc_id``, ``line_no`` and fingerprint (``mark``) of each line that matches an earlier one."""
    exact_duplicates = stage(_find_exact_duplicates(_explode_lines(texts)))
    lines = stage(_get_first_occurrences(texts, exact_duplicates), compression="zstd")
    sample = lines.filter(pmod(xxhash64("doc_id"), _HOT_KEY_SAMPLING) == 0)
    prefix_args = token_log_frequencies(lines, num_slots), num_slots, threshold
    hot_keys = _find_hot_keys(build_prefix_keys(sample, *prefix_args))
    bucketed = stage(
        _pair_within_buckets(
            _filter_shared_keys(
                build_prefix_keys(lines, *prefix_args), hot_keys, threshold
            ),
            threshold,
        )
    )
    large_buckets = bucketed.filter("is_crowded").select("key", *_LINE_KEYS, "facts")

    # A true match with too few keys in small buckets also shares a large bucket, where one key is enough.
    pairs = stage(
        bucketed.filter("NOT is_crowded")
        .groupBy(*_PAIR_KEYS)
        .agg((count("*") >= F.min(min_shared_keys(col("key")))).alias("shares_enough"))
        .filter("shares_enough")
        .select(*_PAIR_KEYS)
    )
    token_sets = _stage_token_sets(
        lines,
        pairs.select(*_LINE_KEYS)
        .union(pairs.select(*_EARLIER_LINE_KEYS))
        .union(large_buckets.select(*_LINE_KEYS)),
    )
    by_size = large_buckets.groupBy("key", size_bucket(col("facts")))
    earliest = by_size.agg(F.min(struct(*_LINE_KEYS, "facts")).alias("line")).select(
        "key", "line.*"
    )
    initial_matches = stage(
        _verify_pairs(
            pairs.union(
                _join_candidates(large_buckets, earliest, threshold).select(*_PAIR_KEYS)
            ),
            token_sets,
            threshold,
        )
    )
    remaining_matches = _verify_pairs(
        _find_remaining_candidates(
            large_buckets, token_sets, initial_matches, threshold
        ),
        token_sets,
        threshold,
    )
    return stage(
        exact_duplicates.union(initial_matches.union(remaining_matches).distinct())
    )


def _is_blank(text: Column) -> Column:
    return ltrim(text, lit(" \t\r\n")) == ""


def _line_fingerprint(line: Column) -> Column:
    """Hash a line to distinguish it from other lines with the same ``doc_id`` and line number."""
    return xxhash64(line)


def _explode_lines(texts: DataFrame) -> DataFrame:
    exploded = texts.select(
        "doc_id", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    return exploded.filter(~_is_blank(col("line")))


def _with_removed_lines(texts: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Add each document's ``lines`` and the line number arrays ``removed_lines`` and ``kept_lines``."""
    duplicates_by_doc = duplicates.groupBy("doc_id").agg(
        collect_list(struct("line_no", "mark")).alias("listed")
    )
    if duplicates.count() <= _MAX_BROADCAST_LINES:
        duplicates_by_doc = broadcast(duplicates_by_doc)
    row_duplicates = F.filter(
        "listed",
        lambda entry: _line_fingerprint(get("lines", entry["line_no"]))
        == entry["mark"],
    )
    line_numbers = sequence(lit(0), array_size("lines") - 1)
    # Explode a single-element array to materialize the split; the optimizer could inline a plain column into a lambda.
    return (
        null_safe_join(texts, duplicates_by_doc, ["doc_id"], "left")
        .withColumn("listed", coalesce("listed", array()))
        .withColumn("lines", explode(array(split("text", "\n"))))
        .withColumn(
            "removed_lines", sort_array(array_distinct(row_duplicates["line_no"]))
        )
        .withColumn("kept_lines", array_except(line_numbers, "removed_lines"))
    )


def _get_first_occurrences(texts: DataFrame, exact_duplicates: DataFrame) -> DataFrame:
    """Return each line's keys, fingerprint and normalized text, excluding blank lines and exact duplicates."""
    line = get("lines", col("line_no"))
    exploded = _with_removed_lines(texts, exact_duplicates).withColumn(
        "line_no", explode_outer("kept_lines")
    )
    return exploded.filter(~_is_blank(line)).select(
        *_LINE_KEYS,
        _line_fingerprint(line).alias("mark"),
        normalize_line(line).alias("plain"),
    )


def _find_exact_duplicates(lines: DataFrame) -> DataFrame:
    """Find exact duplicates of earlier lines by comparing two 64-bit hashes."""
    line, hash_cols = col("line"), ["mark", "check"]
    hashed = stage(
        lines.select(
            *_LINE_KEYS,
            _line_fingerprint(line).alias("mark"),
            xxhash64(lit(1), line).alias("check"),
        )
    )
    # Aggregate doc_id alone: min over a (doc_id, line_no) struct would force a sort of all lines.
    first_docs = hashed.groupBy(*hash_cols).agg(
        F.min("doc_id").alias("first_doc_id"), count("*").alias("copies")
    )
    occurrences = (
        null_safe_join(hashed, first_docs.filter("copies > 1"), hash_cols)
        .select(*_LINE_KEYS, *hash_cols, "first_doc_id")
        .distinct()
    )
    first_line_no = F.min("line_no").over(Window.partitionBy("doc_id", *hash_cols))
    duplicates = occurrences.withColumn("first_line_no", first_line_no).filter(
        "doc_id > first_doc_id OR line_no > first_line_no"
    )
    return duplicates.select(*_LINE_KEYS, "mark")


def _find_hot_keys(sampled_keys: DataFrame) -> list[int]:
    """Find skewed keys to salt. The selection affects load balancing, never the result."""
    counts = sampled_keys.groupBy("key").count().filter("count >= 4")
    return [
        row.key
        for row in counts.orderBy(desc("count"), "key").limit(_MAX_HOT_KEYS).collect()
    ]


def _filter_shared_keys(
    keys: DataFrame, hot_keys: Sequence[int], threshold: float
) -> DataFrame:
    """Keep rows whose key occurs more than once. Hot keys always do, so they are salted and skip the check.

    When exactly two lines share a key, XOR recovers the other line's metadata, so the length and
    positional filters are applied immediately.
    """
    salt_mask = 2**_SALT_BITS - 1
    is_hot = expr(f"key IN ({', '.join(map(str, [-1, *hot_keys]))})")
    salt = when(is_hot, 1 + pmod(xxhash64("doc_id", "facts"), salt_mask)).otherwise(0)
    salted = keys.select(
        shiftleft("key", _SALT_BITS).bitwiseOR(salt).alias("salted"), "doc_id", "facts"
    )
    is_salted = col("salted").bitwiseAND(salt_mask) > 0
    key_window = Window.partitionBy("salted")
    bucket_size = col("sharers")
    metadata = col("facts")
    is_candidate_pair = may_match(
        metadata, metadata.bitwiseXOR(col("all_facts")), threshold
    )
    return (
        salted.withColumns(
            {
                "sharers": count("*").over(key_window),
                "all_facts": bit_xor(metadata).over(key_window),
            }
        )
        .filter(is_salted | (bucket_size > 2) | (bucket_size == 2) & is_candidate_pair)
        .select(
            "salted",
            shiftrightunsigned("salted", _SALT_BITS).alias("key"),
            "doc_id",
            line_number(metadata).alias("line_no"),
            "facts",
            (is_salted | (bucket_size > _LARGE_BUCKET_THRESHOLD)).alias("is_crowded"),
        )
    )


def _pair_within_buckets(shared_keys: DataFrame, threshold: float) -> DataFrame:
    """Pair lines in small buckets with earlier lines that pass the filters; large buckets pass through.

    The input is already partitioned by salted key, so pairing needs no additional shuffle.
    """
    line = when(~col("is_crowded"), struct(*_LINE_KEYS, "facts"))
    with_candidates = shared_keys.withColumn(
        "partners", collect_list(line).over(Window.partitionBy("salted"))
    )
    pairs = with_candidates.select(
        "*", inline_outer("partners").alias(*_EARLIER_LINE_KEYS, "earlier_facts")
    )
    return pairs.filter(col("is_crowded") | _is_earlier_candidate(threshold)).select(
        "key", *_PAIR_KEYS, "facts", "is_crowded"
    )


def _join_candidates(
    probes: DataFrame, index: DataFrame, threshold: float
) -> DataFrame:
    """Join each probe line to the earlier indexed lines that share its key and pass the filters."""
    earlier = index.withColumnsRenamed(
        {name: f"earlier_{name}" for name in index.columns if name != "key"}
    )
    return null_safe_join(probes, earlier, ["key"]).filter(
        _is_earlier_candidate(threshold)
    )


def _is_earlier_candidate(threshold: float) -> Column:
    is_earlier = expr(
        "earlier_doc_id < doc_id OR earlier_doc_id = doc_id AND earlier_line_no < line_no"
    )
    return is_earlier & may_match(col("facts"), col("earlier_facts"), threshold)


def _stage_token_sets(lines: DataFrame, line_keys: DataFrame) -> DataFrame:
    """Stage the fingerprints and token sets of the lines identified by ``line_keys``."""
    candidate_lines = lines.join(
        broadcast_if_small(stage(line_keys.distinct()), _MAX_BROADCAST_LINES),
        _LINE_KEYS,
        "left_semi",
    )
    return stage(
        candidate_lines.distinct().select(
            *_LINE_KEYS, "mark", token_set(col("plain")).alias("tokens")
        )
    )


def _find_remaining_candidates(
    large_buckets: DataFrame,
    token_sets: DataFrame,
    duplicates: DataFrame,
    threshold: float,
) -> DataFrame:
    """Find candidate pairs for lines in large buckets that are not yet marked as duplicates."""
    exploded_tokens = token_sets.select(
        *_LINE_KEYS, "mark", explode("tokens").alias("token")
    )
    signatures = stage(
        exploded_tokens.groupBy(*_LINE_KEYS, "mark").agg(
            parity_bits(col("token")).alias("parity")
        )
    )
    unmatched = signatures.join(duplicates, duplicates.columns, "left_anti")
    probes, index = (
        large_buckets.join(side.select(*_LINE_KEYS, "parity"), _LINE_KEYS)
        for side in (unmatched, signatures)
    )
    metadata, parities = (
        (col(name), col(f"earlier_{name}")) for name in ("facts", "parity")
    )
    return (
        _join_candidates(probes, index, threshold)
        .filter(passes_parity_filter(metadata, parities, threshold))
        .select(*_PAIR_KEYS)
    )


def _verify_pairs(
    pairs: DataFrame, token_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return the keys and fingerprint of each line that meets the Jaccard threshold with an earlier candidate."""
    earlier = token_sets.select(*_LINE_KEYS, "tokens").toDF(
        *_EARLIER_LINE_KEYS, "earlier_tokens"
    )
    joined = null_safe_join(
        null_safe_join(pairs.distinct(), token_sets, _LINE_KEYS),
        earlier,
        _EARLIER_LINE_KEYS,
    )
    is_match = meets_threshold(
        jaccard_similarity(col("tokens"), col("earlier_tokens")), threshold
    )
    return joined.filter(is_match).select(*_LINE_KEYS, "mark").distinct()
