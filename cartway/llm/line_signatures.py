"""Prefix, length and positional filters for an exact Jaccard similarity join of lines in Spark SQL.

Each line's distinct tokens are sorted in a global order, rarest first. A line of n tokens with
similarity at least t to another has at most d = n - ceil(t n) unshared tokens, so the two share
a token among its first d + 1 (Xiao et al., 2008).

In a large corpus even rare tokens occur in many lines, and a join on single tokens is quadratic in
their frequency. Tokens are therefore hashed into m classes and the prefix is extended by m tokens
(Wang et al., 2016). It then contains m + 1 shared tokens, two of which must be in the same class.
Such pairs are the join keys. With m near d / 2 this yields about 2 d keys, nearly all unique.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    bit_count,
    bit_xor,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    explode_outer,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    lower,
    posexplode,
    posexplode_outer,
    replace,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from cartway.llm.documents import stage

KEY_BITS = 52
_EPSILON = 1e-9
# With at least this many classes, the prefix has one extra token and matching lines share two keys.
_DOUBLE_KEY_CLASSES = 4
# Very long prefixes are split into parts of this many classes before generating token pairs.
_CLASSES_PER_PART = 256
# A token's sort key stores this many hash bits, with its log frequency in the bits above.
_HASH_BITS = 56
_FIELD_MASK = 0xFFFF
_PARITY_WORDS = 4


def normalize_line(line: Column) -> Column:
    """Lowercase a line, replace tabs and carriage returns with spaces, and append a trailing space."""
    normalized = replace(replace(lower(line), lit("\t"), lit(" ")), lit("\r"), lit(" "))
    return concat(normalized, lit(" "))


def tokens(normalized_line: Column) -> Column:
    """Split the output of :func:`normalize_line` on spaces.

    The result always includes the empty token. It does not count towards similarity, but lets a
    single-word line form a token pair.
    """
    return split(normalized_line, " ")


def token_set(normalized_line: Column) -> Column:
    """Return the distinct 64-bit hashes of a line's tokens."""
    return array_distinct(
        transform(tokens(normalized_line), lambda token: xxhash64(token))
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Compute the Jaccard similarity of two non-blank lines from their :func:`token_set` arrays."""
    total_size = F.size(left) + F.size(right) - 2
    return total_size / (F.size(array_union(left, right)) - 1) - 1


def parity_bits(token: Column) -> Column:
    """Aggregate a token set into a 256-bit XOR bitmap, with each token flipping one bit.

    The Hamming distance of two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), token.bitwiseAND(63).cast("int")
    )
    word_index = shiftright(token, 6).bitwiseAND(_PARITY_WORDS - 1)
    return array(
        *[
            bit_xor(when(word_index == i, bit_mask).otherwise(0))
            for i in range(_PARITY_WORDS)
        ]
    )


def meets_threshold(value: Column, threshold: float) -> Column:
    """Check whether a ratio is at least the threshold, allowing for floating-point error."""
    return value >= threshold - _EPSILON


def token_log_frequencies(lines: DataFrame, num_slots: int) -> Column:
    """Return a scalar subquery for an array of log-scaled token counts, indexed by hash slot.

    The array has a fixed size, so tasks can rank tokens without a join. Hash collisions inflate
    counts, which can hurt performance but not recall: the filters work with any consistent order.
    """
    exploded_tokens = lines.select(explode(tokens(col("plain"))).alias("token"))
    counts = exploded_tokens.groupBy(
        _hash_slot(col("token"), num_slots).alias("slot")
    ).count()
    log_frequency = ceil(2 * log2(zeroifnull("count") + 1))
    all_slots = (
        lines.sparkSession.range(num_slots).toDF("slot").join(counts, "slot", "left")
    )
    sorted_entries = sort_array(collect_list(col("slot") * 128 + log_frequency))
    log_frequencies = transform(
        sorted_entries, lambda entry: shiftleft(entry % 128, _HASH_BITS)
    )
    return stage(all_slots.agg(log_frequencies.alias("levels"))).scalar()


def _hash_slot(token: Column, num_slots: int) -> Column:
    return F.hash(token).bitwiseAND(num_slots - 1)


def build_prefix_keys(
    lines: DataFrame, log_frequencies: Column, num_slots: int, threshold: float
) -> DataFrame:
    """Generate each line's join keys as rows of ``key``, ``doc_id`` and metadata (``facts``).

    ``facts`` packs the line number, token count and maximum possible overlap at this key into one
    integer, since these rows are by far the largest shuffle. Both counts saturate at 16 bits,
    which only makes the filters less selective.
    """
    num_classes, num_parts, first_token, second_token = map(
        col, ["classes", "parts", "first", "second"]
    )
    part_tokens = F.filter("prefix", lambda token: token % num_parts == col("part"))
    pairs = (
        _build_prefixes(
            _sort_tokens_by_frequency(lines, log_frequencies, num_slots), threshold
        )
        .withColumn("part", explode(sequence(lit(0), num_parts - 1)))
        .withColumn(
            "prefix", when(num_parts == 1, col("prefix")).otherwise(part_tokens)
        )
        .select("*", posexplode_outer("prefix").alias("place", "second"))
        .select("*", explode_outer("prefix").alias("first"))
        .filter(
            (first_token.bitwiseXOR(second_token).bitwiseAND(num_classes - 1) == 0)
            & (first_token < second_token)
        )
    )
    # For the token pairs a match is guaranteed to share, at most ``extension`` preceding tokens overlap.
    max_overlap = col("size") - greatest(col("place") - col("extension"), lit(0))
    metadata = (
        shiftleft(col("line_no").cast("long"), 32)
        + shiftleft(least("size", lit(_FIELD_MASK)).cast("long"), 16)
        + least(max_overlap, lit(_FIELD_MASK))
    )
    pair_hash = shiftrightunsigned(
        xxhash64(num_classes, first_token, second_token), 65 - KEY_BITS
    )
    key = shiftleft(pair_hash, 1) + (num_classes >= _DOUBLE_KEY_CLASSES).cast("long")
    return pairs.select(key.alias("key"), "doc_id", metadata.alias("facts"))


def _sort_tokens_by_frequency(
    lines: DataFrame, log_frequencies: Column, num_slots: int
) -> DataFrame:
    """Encode each line's distinct tokens as sorted integers: log frequency in the top byte, hash in the rest."""

    def sort_key(token: Column) -> Column:
        log_frequency = coalesce(
            get("commonness", _hash_slot(token, num_slots)), lit(0).cast("long")
        )
        return log_frequency.bitwiseOR(
            shiftrightunsigned(xxhash64(token), 64 - _HASH_BITS)
        )

    sort_keys = transform(tokens(col("plain")), sort_key)
    # Subqueries are not allowed in higher-order functions, so use a column referenced once, which Spark inlines.
    sorted_tokens = sort_array(array_distinct(sort_keys)).alias("ordered")
    return lines.withColumn("commonness", log_frequencies).select(
        "doc_id", "line_no", sorted_tokens
    )


def _build_prefixes(sorted_tokens: DataFrame, threshold: float) -> DataFrame:
    """Build a prefix for each class count (a power of two) at which a line could match another.

    Two lines are compared at the longer line's class count, where the shorter line can have fewer
    unshared tokens.
    """

    def class_level(token_count: Column) -> Column:
        return log2(
            greatest(token_count * (0.75 * min(threshold, 1 - threshold)), lit(1.0))
        ).cast("int")

    size = F.size("ordered") - 1
    num_classes = col("classes")
    levels = sequence(
        class_level(size), class_level(floor(size / threshold + _EPSILON))
    )
    min_overlap_ratio = when(col("step") == 0, threshold).otherwise(
        2 * threshold / (1 + threshold)
    )
    extension = num_classes + (num_classes >= _DOUBLE_KEY_CLASSES).cast("int")
    prefix_length = (
        size - ceil(min_overlap_ratio * size - _EPSILON).cast("int") + extension + 1
    )
    return (
        sorted_tokens.select("*", posexplode(levels).alias("step", "level"))
        .withColumn("classes", expr("shiftleft(1, level)"))
        .select(
            "doc_id",
            "line_no",
            "classes",
            size.alias("size"),
            extension.alias("extension"),
            ceil(num_classes / _CLASSES_PER_PART).alias("parts"),
            F.slice("ordered", 1, prefix_length).alias("prefix"),
        )
    )


def line_number(metadata: Column) -> Column:
    """Extract the line number from packed line metadata."""
    return shiftright(metadata, 32).cast("int")


def size_bucket(metadata: Column) -> Column:
    """Return a log-scale bucket id; token counts within a bucket differ by at most about 10%."""
    return floor(8 * log2(_token_count(metadata)))


def min_shared_keys(key: Column) -> Column:
    """Return the minimum number of keys that matching lines share, as encoded in the key's low bit."""
    return 1 + key.bitwiseAND(1)


def may_match(
    left_metadata: Column, right_metadata: Column, threshold: float
) -> Column:
    """Check whether two lines that share a key pass the length and positional filters."""
    sizes = _token_count(left_metadata), _token_count(right_metadata)
    max_overlap = least(
        left_metadata.bitwiseAND(_FIELD_MASK), right_metadata.bitwiseAND(_FIELD_MASK)
    )
    passes_length_filter = meets_threshold(least(*sizes) / greatest(*sizes), threshold)
    return passes_length_filter & meets_threshold(
        max_overlap / sum(sizes, -max_overlap), threshold
    )


def passes_parity_filter(
    metadata: tuple[Column, Column], parities: tuple[Column, Column], threshold: float
) -> Column:
    """Check whether the Hamming distance between two lines' :func:`parity_bits` allows a match."""
    hamming_distance = sum(
        bit_count(parities[0][i].bitwiseXOR(parities[1][i]))
        for i in range(_PARITY_WORDS)
    )
    total_size = _token_count(metadata[0]) + _token_count(metadata[1])
    return meets_threshold(
        (total_size - hamming_distance) / (total_size + hamming_distance), threshold
    ) | (total_size >= _FIELD_MASK)


def _token_count(metadata: Column) -> Column:
    return shiftright(metadata, 16).bitwiseAND(_FIELD_MASK)
