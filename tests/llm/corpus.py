"""Helpers for building small document DataFrames. All text is synthetic test data."""

import random

from pyspark.sql import functions as F

from trisketch.sources.tables import create_summary_table

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "result",
    "count",
    "_salt",
    "cut",
    "candidates",
    "later",
    "a.b",
)


def random_words(seed, n_words, vocab_size=50_000):
    """Generate a reproducible list of random words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def text(*parts):
    """Join lists of words into a single space-separated string."""
    return " ".join(word for part in parts for word in part)


def documents(spark, rows):
    return create_summary_table(spark, list(rows), "doc_id bigint, text string")


def add_conflicting_columns(df):
    return df.withColumns({name: F.lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(rows):
    assert rows and all(
        row[name] == f"own {name}" for row in rows for name in CONFLICTING_COLUMNS
    )


def tokenize_words(content, lower=True):
    """Tokenize like the operators: split on ASCII whitespace, optionally lowercasing A-Z only."""
    data = (content or "").encode()
    return [word.decode() for word in (data.lower() if lower else data).split()]


def shingle_list(words, shingle_size):
    return [
        tuple(words[i : i + shingle_size]) for i in range(len(words) - shingle_size + 1)
    ]
