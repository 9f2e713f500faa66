"""Detect credentials in pure Spark SQL, using patterns for known formats and randomness tests for the rest."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    create_map,
    explode,
    floor,
    get,
    inline,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cartway.llm.documents import select_id_and_text, let, stage
from cartway.llm.randomness import infer_encoding, randomness_p_value

SECRET_KINDS = ("assign", "access", "hex", "random")
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_VALUE_LENGTH = 6
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_HEX_KEY_PATTERN = "[0-9a-f]{24,}"
# Candidate p-value cutoffs for each stratum. Tokens above the highest are assumed to be truly random.
_P_VALUE_LEVELS = (0.002, 0.01, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5)


def scan_secrets(
    docs: DataFrame, min_length: int = 20, false_discovery_rate: float = 0.1
) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets``, an array of (``start``, ``end``, ``kind``) structs.

    Three kinds come from leftmost non-overlapping regex matches: ``assign`` (a password, token or key
    assigned a value of six or more characters), ``access`` (a cloud access key id) and ``hex`` (24 or
    more hexadecimal digits). ``random`` is any other token of at least ``min_length`` characters that
    passes the tests in :mod:`cartway.llm.randomness`, at a cutoff that :func:`compute_p_value_cutoffs`
    derives from the whole corpus.

    Offsets are in code points over the full text, with exclusive ends. Secrets are sorted by start,
    then in :data:`SECRET_KINDS` order; different kinds may overlap. Null and empty texts have no
    secrets. Duplicate rows and rows with null ids are scanned normally, and other columns are ignored.
    Empty input produces empty output.
    """
    if min_length < 2:
        raise ValueError(
            f"The tests need tokens of two or more characters, not {min_length}"
        )
    text = col("text")
    scanned = stage(
        select_id_and_text(docs).select(
            "doc_id",
            _match_known_patterns(text).alias("known"),
            _score_encoded_tokens(text, min_length).alias("tokens"),
        )
    )
    cutoffs = compute_p_value_cutoffs(
        scanned.select(inline("tokens")), false_discovery_rate
    ).collect()
    cutoff_by_stratum = create_map(
        *[lit(part) for entry in [("", 1.0), *cutoffs] for part in entry]
    )
    random_tokens = F.filter(
        "tokens", lambda token: token["p_value"] >= cutoff_by_stratum[token["stratum"]]
    )
    sorted_spans = sort_array(concat("known", _tag_matches(random_tokens, "random")))
    return scanned.select(
        "doc_id",
        transform(sorted_spans, lambda span: span.dropFields("kind_no")).alias(
            "secrets"
        ),
    )


def compute_p_value_cutoffs(
    tokens: DataFrame, false_discovery_rate: float
) -> DataFrame:
    """Return the minimum ``p_value`` for reporting a token in each ``stratum``, counting duplicates once.

    Random tokens have uniform p-values while the rest cluster near 0, so the count above 0.5 is used
    to estimate how many are random (Storey, 2002). Any excess at a lower cutoff counts as false
    positives. The tests have less power on short tokens, so each combination of encoding and log2
    length bucket is a stratum with its own cutoff. There are at most 8 x 31 strata.
    """
    distinct_tokens = tokens.select("stratum", "token_hash", "p_value").distinct()
    candidates = distinct_tokens.withColumn(
        "level", explode(lit(list(_P_VALUE_LEVELS)))
    )
    counts = candidates.groupBy("stratum", "level").agg(
        count_if(col("p_value") >= col("level")).alias("passing")
    )
    estimated_random_count = (
        1 + F.min("passing").over(Window.partitionBy("stratum"))
    ) / (1 - _P_VALUE_LEVELS[-1])
    return (
        counts.withColumn("truly_passing", estimated_random_count * (1 - col("level")))
        .filter(col("truly_passing") >= (1 - false_discovery_rate) * col("passing"))
        .groupBy("stratum")
        .agg(F.min("level").alias("level"))
    )


def _match_known_patterns(text: Column) -> Column:
    candidate_text = when(text.contains("=") | text.contains(":"), text).otherwise("")
    assignments = F.filter(
        _find_match_spans(candidate_text, _ASSIGNMENT_PATTERN),
        lambda match: length(regexp_extract(match["value"], _ASSIGNMENT_PATTERN, 2))
        >= _MIN_VALUE_LENGTH,
    )
    return concat(
        _tag_matches(assignments, "assign"),
        _tag_matches(_find_match_spans(text, _ACCESS_KEY_PATTERN), "access"),
        _tag_matches(_find_match_spans(text, _HEX_KEY_PATTERN), "hex"),
    )


def _score_encoded_tokens(text: Column, min_length: int) -> Column:
    """Return the span, hash, ``stratum`` and ``p_value`` of each encoded token not in a known key format."""
    tokens = transform(
        _find_match_spans(text, f"[A-Za-z0-9+/_-]{{{min_length},}}+"),
        lambda token: token.withField("encoding", infer_encoding(token["value"])),
    )
    known_key_pattern = f"^(?:{_ACCESS_KEY_PATTERN}|{_HEX_KEY_PATTERN})$"
    return transform(
        F.filter(
            tokens,
            lambda token: token["encoding"].isNotNull()
            & ~token["value"].rlike(known_key_pattern),
        ),
        lambda token: struct(
            token["start"].alias("start"),
            token["end"].alias("end"),
            xxhash64(token["value"]).alias("token_hash"),
            concat_ws(
                ":", token["encoding"], floor(log2(token["end"] - token["start"]))
            ).alias("stratum"),
            randomness_p_value(token["value"], token["encoding"]).alias("p_value"),
        ),
    )


def _tag_matches(matches: Column, kind: str) -> Column:
    return transform(
        matches,
        lambda match: struct(
            match["start"].alias("start"),
            lit(SECRET_KINDS.index(kind)).alias("kind_no"),
            match["end"].alias("end"),
            lit(kind).alias("kind"),
        ),
    )


def _find_match_spans(text: Column, pattern: str) -> Column:
    """Return each match's ``start``, ``end`` and ``value``, using prefix sums of match and gap lengths."""

    def build_span(value: Column, end: Column) -> Column:
        return struct(
            (end - length(value)).alias("start"), end.alias("end"), value.alias("value")
        )

    def locate_matches(values: Column) -> Column:
        split_text = when(size(values) > 0, split(text, pattern))
        strides = let(
            split_text,
            lambda gaps: transform(
                values, lambda value, i: length(gaps[i]) + length(value)
            ),
        )
        return zip_with(values, _prefix_sums(strides, size(values)), build_span)

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _prefix_sums(values: Column, count: Column) -> Column:
    """Compute prefix sums with an O(n log n) Hillis-Steele scan; appending one sum at a time would be O(n^2)."""

    def add_shifted(sums: Column, step: Column) -> Column:
        return transform(
            sums,
            lambda value, i: value
            + coalesce(get(sums, i - (2**step).cast("int")), lit(0)),
        )

    return aggregate(
        sequence(lit(0), log2(count + 1).cast("int")),
        values.cast("array<int>"),
        add_shifted,
    )
