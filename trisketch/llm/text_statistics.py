"""Per-document text quality statistics and the derived ratios used by filtering rules."""

import string

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisketch.llm.frames import apply_chunked_udf, to_utf8_bytes, flatten_struct
from trisketch.llm.words import hash_words, mix64, shingles

REPEAT_WINDOW = 8

# Maps each character count column to the characters it counts.
_CHARACTER_COUNTS = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
    "n_sentence_ends": b".!?",
}
# Whitespace and UTF-8 continuation bytes.
_UNCOUNTED_BYTES = string.whitespace.encode() + bytes(range(0x80, 0xC0))

COUNT_COLUMNS = (
    "n_words",
    "n_distinct_words",
    "n_repeat_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    *_CHARACTER_COUNTS,
)

# Maps each ratio to its (numerator, denominator) columns.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "sentence_ends_per_word": ("n_sentence_ends", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
}

FEATURES = ("n_words", *RATIOS)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add ``COUNT_COLUMNS``, computed over each full text. All are zero for null or empty text.

    ``word_chars`` counts code points. Blank lines are ignored, and ``n_dup_lines`` counts lines
    that duplicate an earlier line. ``n_repeat_words`` counts the words covered by a shingle of
    ``REPEAT_WINDOW`` words that occurs more than once in the text, including its first occurrence.
    """
    schema = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    return flatten_struct(docs, apply_chunked_udf(_count, schema, to_utf8_bytes()))


def feature(name: str) -> Column:
    """Return the named ratio (zero if its denominator is zero), or else the named column as a double."""
    if name not in RATIOS:
        return F.col(name).cast("double")
    return F.coalesce(F.try_divide(*RATIOS[name]), F.lit(0.0))


def _count(texts: list[bytes]) -> list[tuple]:
    tokenized = [text.split() for text in texts]
    rows = []
    for text, words, n_repeat_words in zip(
        texts, tokenized, _count_repeated_words(tokenized)
    ):
        lines = [line for line in text.split(b"\n") if line and not line.isspace()]
        chars = text.translate(None, _UNCOUNTED_BYTES)
        char_counts = [
            len(chars) - len(chars.translate(None, c))
            for c in _CHARACTER_COUNTS.values()
        ]
        word_counts = len(words), len(set(words)), n_repeat_words, len(chars)
        rows.append(
            (*word_counts, len(lines), len(lines) - len(set(lines)), *char_counts)
        )
    return rows


def _count_repeated_words(texts: list[list[bytes]]) -> list[int]:
    shingle_hashes = shingles(hash_words(texts), REPEAT_WINDOW)
    text_indices = shingle_hashes.owners()
    salted_hashes = shingle_hashes.values ^ mix64(text_indices.astype(np.uint64))
    _, inverse, counts = np.unique(
        salted_hashes, return_inverse=True, return_counts=True
    )
    repeated = np.flatnonzero(counts[inverse] > 1)
    # Offset the texts to prevent overlap; each repeated shingle adds its words up to the next one.
    starts = repeated + text_indices[repeated] * REPEAT_WINDOW
    covered_words = np.minimum(np.diff(starts, append=np.inf), REPEAT_WINDOW)
    return (
        np.bincount(text_indices[repeated], covered_words, len(texts))
        .astype(np.int64)
        .tolist()
    )
