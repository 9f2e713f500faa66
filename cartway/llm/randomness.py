"""Statistical randomness tests for tokens, implemented as Spark SQL expressions.

The characters of a secret key are drawn uniformly and independently from its encoding's alphabet,
unlike those of a word, path or identifier. Each test therefore uses randomness as its null
hypothesis, and a high p-value means that the token is indistinguishable from a key.
"""

from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    cbrt,
    create_map,
    exp,
    instr,
    least,
    lit,
    octet_length,
    regexp_count,
    replace,
    signum,
    size,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from cartway.llm.documents import let

# The alphabet of each encoding, smallest first.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_letters,
    "base64": "+/" + digits + ascii_letters,
    "base64url": "-_" + digits + ascii_letters,
}
RANDOMNESS_TESTS = ("symbols", "classes", "runs", "serial")
# Treat numbers and single-case or capitalized words and names as plain text, not encoded bytes.
_PLAIN_TOKEN_PATTERN = r"^(?:[^A-Za-z]+|[A-Z]?[^A-Z0-9]+|[^a-z0-9]+)$"
_CHARACTER_CLASSES = [
    "[^A-Za-z]",
    "[aeiou]",
    "[a-z&&[^aeiou]]",
    "[AEIOU]",
    "[A-Z&&[^AEIOU]]",
]


def infer_encoding(token: Column) -> Column:
    """Return the encoding with the smallest alphabet covering the token, or null for plain text or no match."""
    encoding = when(token.rlike(_PLAIN_TOKEN_PATTERN), None)
    for name, alphabet in ALPHABETS.items():
        encoding = encoding.when(token.rlike(f"^[{alphabet}]+$"), name)
    return encoding


def run_randomness_tests(token: Column, encoding: Column) -> Column:
    """Return a struct with one p-value per test in :data:`RANDOMNESS_TESTS`.

    The token must have at least two characters. ``symbols`` and ``classes`` are chi-squared uniformity
    tests over individual characters and character classes. ``runs`` counts transitions between the two
    halves of the alphabet, and ``serial`` measures the correlation between adjacent characters.
    """
    alphabets = create_map(
        *[lit(part) for entry in ALPHABETS.items() for part in entry]
    )

    def compute_p_values(alphabet: Column) -> Column:
        midpoint = (F.length(alphabet) + 1) / 2
        centred_positions = transform(
            split(token, ""), lambda char: instr(alphabet, char) - midpoint
        )
        return let(
            centred_positions,
            lambda values: struct(
                _symbol_uniformity_test(token, alphabet).alias("symbols"),
                _class_uniformity_test(token, alphabet).alias("classes"),
                _runs_test(values).alias("runs"),
                _serial_correlation_test(values, F.length(alphabet)).alias("serial"),
            ),
        )

    return let(alphabets[encoding], compute_p_values)


def randomness_p_value(token: Column, encoding: Column) -> Column:
    """Return the minimum p-value across all tests, with the Sidak correction applied."""
    return let(
        run_randomness_tests(token, encoding),
        lambda p: 1
        - (1 - least(*[p[name] for name in RANDOMNESS_TESTS])) ** len(RANDOMNESS_TESTS),
    )


def _symbol_uniformity_test(token: Column, alphabet: Column) -> Column:
    length = octet_length(token)
    alphabet_size = F.length(alphabet)
    squared_counts = transform(
        split(alphabet, ""),
        lambda char: (length - octet_length(replace(token, char))) ** 2,
    )
    return _chi_squared_tail(
        _array_sum(squared_counts) * alphabet_size / length - length, alphabet_size - 1
    )


def _class_uniformity_test(token: Column, alphabet: Column) -> Column:
    def compute_term(pattern: str) -> Column:
        expected = (
            regexp_count(alphabet, lit(pattern))
            / F.length(alphabet)
            * octet_length(token)
        )
        return try_divide(regexp_count(token, lit(pattern)) ** 2, expected)

    class_terms = F.filter(
        array(*map(compute_term, _CHARACTER_CLASSES)), lambda value: value.isNotNull()
    )
    return let(
        class_terms,
        lambda terms: _chi_squared_tail(
            _array_sum(terms) - octet_length(token), size(terms) - 1
        ),
    )


def _runs_test(values: Column) -> Column:
    """Return the runs test p-value. Under the null, each successive value starts a new run with probability 0.5."""
    signs = transform(_neighbour_products(values), lambda product: signum(product))
    return 2 * _normal_tail(F.abs(_array_sum(signs)) / sqrt(size(values) - 1))


def _serial_correlation_test(values: Column, alphabet_size: Column) -> Column:
    variance = (alphabet_size**2 - 1) / 12
    return 2 * _normal_tail(
        F.abs(_array_sum(_neighbour_products(values)))
        / variance
        / sqrt(size(values) - 1)
    )


def _neighbour_products(values: Column) -> Column:
    return transform(
        F.slice(values, 2, size(values)),
        lambda value, prev_index: value * values[prev_index],
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Approximate the chi-squared survival function using the Wilson-Hilferty cube-root transformation."""
    variance = 2 / (9 * degrees_of_freedom)
    return _normal_tail(
        (cbrt(statistic / degrees_of_freedom) - 1 + variance) / sqrt(variance)
    )


def _normal_tail(z_score: Column) -> Column:
    """Approximate the normal survival function to within 0.00015 with a logistic fit (Bowling et al., 2009)."""
    return let(z_score, lambda z: 1 / (1 + exp(1.5976 * z + 0.07056 * z**3)))
