"""Small synthetic corpora for tests."""

import random
from itertools import accumulate, product

import pyarrow as pa
from pyspark.sql.functions import lit

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu".split()
VOCABULARY = [
    "".join(parts) for count in (1, 2, 3) for parts in product(_SYLLABLES, repeat=count)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(VOCABULARY) + 1)))
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """row key label score votes lines line line_no listed mark removed_lines digest node root repeat group
order words text_hash start end length ids matches secrets tokens spans item_id n_words""".split()


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(rng.choices(VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with random word substitutions, insertions and deletions."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = rng.choices(
            VOCABULARY, k=rng.randint(len(words) < 2, 1)
        )
    return " ".join(words)


def documents(spark, rows, add_conflicting_columns=True):
    """Build a DataFrame of (doc_id, text) rows, by default with extra columns to expose name collisions."""
    ids, texts = zip(*rows) if rows else ([], [])
    docs = spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
        )
    )
    return (
        docs.select(
            "*", *[lit(name).alias(name) for name in [*CONFLICTING_COLUMNS, "a.b"]]
        )
        if add_conflicting_columns
        else docs
    )


def collect_retained_rows(result, docs):
    """Return the (doc_id, text) rows retained by a filter, asserting that the other columns are unchanged."""
    assert result.dtypes == docs.dtypes
    rows = result.collect()
    assert all(list(row[2:]) == docs.columns[2:] for row in rows)
    return sorted((tuple(row[:2]) for row in rows), key=repr)
