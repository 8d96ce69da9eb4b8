"""Benchmark contamination detection using SimHash fingerprints of item-sized windows.

Item lengths are rounded down to size buckets that grow by about 25%, and a window of each size
slides over every position of every document. A multi-index lookup returns all item windows within
a Hamming radius. Each is then verified by the exact weighted Jaccard similarity between the whole
item and the passage around the window. A benchmark that fits in one block needs one corpus scan
and no join; only matches from additional blocks are joined back to the documents.
"""

import math
import string
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisketch.errors import require_positive
from trisketch.llm.frames import (
    nest_rows,
    checkpoint,
    apply_chunked_udf,
    document_key,
    unnest_rows,
    to_utf8_bytes,
    left_join_lookup,
)
from trisketch.llm.hamming import MAX_RADIUS, HammingIndex
from trisketch.llm.words import WordHashes, hash_words, shingles
from trisketch.operators.skew import lookup_join

_ASCII = bytes(range(128))
_PUNCTUATION = string.punctuation.encode()
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _PUNCTUATION,
    string.ascii_lowercase.encode() + b" " * len(_PUNCTUATION),
)
_LEAK_TYPE = "struct<item_id: bigint, start: int, stop: int, similarity: double>"
_WINDOW_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class LeakSearchConfig:
    """Leak detection settings. Exact, complete quotes are found at any ``radius``; a larger one
    also finds edited quotes but is slower. ``block_shingles`` bounds how much of the benchmark a
    task holds: a larger benchmark is searched in blocks, with one corpus scan per block.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 11
    block_shingles: int = 100_000

    def __post_init__(self):
        require_positive(
            shingle_words=self.shingle_words, block_shingles=self.block_shingles
        )
        if not (0 < self.threshold <= 1 and 0 <= self.radius <= MAX_RADIUS):
            raise ValueError(
                f"threshold must be in (0, 1] and radius from 0 to {MAX_RADIUS}"
            )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Add ``contaminated`` and ``leaks``: for each item of ``benchmark (item_id, text)`` that the
    text quotes, the best passage as ``(item_id, start, stop, similarity)``, with word offsets.

    Case, punctuation, invisible characters and Unicode composition are ignored in every script.
    Shingles are TF-IDF weighted across the items, so that wording shared by many items counts for
    less. Ties between passages are broken by exact match first, then by earliest position.

    Null and empty texts match nothing, on either side. An item shorter than a shingle matches only
    a document of just those words. Null and duplicate ids are preserved, and matching depends only
    on the text. With an empty benchmark, no document is flagged.
    """
    indexes = _build_item_indexes(benchmark, config)
    first_block_leaks = _leaks_column(next(indexes), "row.text")
    annotated = (
        _with_joined_leaks(docs, indexes)
        .withColumn("found", first_block_leaks)
        .withColumn("leaks", F.array_sort(F.array_union("found.leaks", "leaks")))
    )
    return unnest_rows(
        annotated, contaminated=F.size("leaks") > 0, leaks=F.col("leaks")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the rows flagged by :func:`find_leaks` and return the rest unchanged."""
    nested = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    return unnest_rows(find_leaks(nested, benchmark, config).filter("NOT contaminated"))


def window_size(n_shingles: int) -> int:
    """Round an item's shingle count down to the nearest window size bucket."""
    size = 1
    while (next_size := max(size + 1, size * 5 // 4)) <= n_shingles:
        size = next_size
    return size


def window_fingerprints(values: np.ndarray, sizes: list[int]) -> dict[int, np.ndarray]:
    """Compute the SimHash of every sliding window over ``values``, keyed by window size."""
    count_dtype = np.min_scalar_type(max(sizes))
    bits = (
        np.unpackbits(values.view(np.uint8))
        .astype(count_dtype, copy=False)
        .reshape(-1, 64)
    )
    # Several counters are packed per 64-bit word. Carries cancel when prefix sums are subtracted.
    totals = np.zeros((len(values) + 1, 8 * count_dtype.itemsize), np.uint64)
    np.cumsum(bits.view(np.uint64), axis=0, out=totals[1:])
    return {
        size: np.packbits(
            (totals[size:] - totals[:-size]).view(count_dtype) > size // 2
        ).view("u8")
        for size in sizes
    }


def _leaks_column(index: "_ItemIndex", text_col: str) -> Column:
    return apply_chunked_udf(
        index.leaks, f"leaks array<{_LEAK_TYPE}>", to_utf8_bytes(text_col)
    )


def _with_joined_leaks(docs: DataFrame, indexes: Iterable["_ItemIndex"]) -> DataFrame:
    """Search the blocks one at a time and join their ``leaks`` to the nested ``docs`` rows."""
    block_leaks = [
        checkpoint(
            docs.select(
                document_key().alias("key"), _leaks_column(index, "text").alias("found")
            ).selectExpr("key", "explode(found.leaks) AS leak")
        )
        for index in indexes
    ]
    if not (n_leaks := sum(table.count for table in block_leaks)):
        return nest_rows(docs, leaks=F.array())
    leaks_by_doc = (
        reduce(DataFrame.union, [table.rows for table in block_leaks])
        .groupBy("key")
        .agg(F.collect_set("leak").alias("leaks"))
    )
    joined = left_join_lookup(docs, document_key(), leaks_by_doc, n_leaks)
    return joined.withColumn("leaks", F.coalesce("leaks", F.array()))


def _normalize_words(text: bytes) -> list[bytes]:
    """Split text into words after normalizing case, punctuation and Unicode composition."""
    if not text.isascii():
        casefolded = unicodedata.normalize(
            "NFKC", text.decode(errors="replace")
        ).casefold()
        text = unicodedata.normalize("NFKC", casefolded).encode()
        for character in set(text.translate(None, _ASCII).decode()):
            category = unicodedata.category(character)
            if category.startswith(("P", "Z", "Cf")):
                text = text.replace(
                    character.encode(), b"" if category == "Cf" else b" "
                )
    return text.translate(_NORMALIZATION_TABLE).split()


def _hash_shingles(texts: list[bytes], width: int) -> WordHashes:
    tokenized = map(_normalize_words, texts)
    padded = [
        words + [b""] * (width - len(words)) if words else [] for words in tokenized
    ]
    return shingles(hash_words(padded), width)


def _build_item_indexes(benchmark: DataFrame, config: LeakSearchConfig):
    """Compute shingle IDF weights over the whole benchmark, then yield one index per block."""

    def shingle_batch(texts: list[bytes]) -> list[tuple]:
        hashed = _hash_shingles(texts, config.shingle_words)
        return [(hashed.of(row).view(np.int64),) for row in range(len(texts))]

    items = benchmark.select(
        F.col("item_id").cast("bigint").alias("doc_id"), "text"
    ).distinct()
    occurrences = checkpoint(
        items.select(
            document_key().alias("item"),
            apply_chunked_udf(
                shingle_batch, "hashes array<bigint>", to_utf8_bytes()
            ).alias("shingled"),
        ).selectExpr("item", "posexplode(shingled.hashes) AS (place, shingle)"),
        items=F.count_if(F.col("place") == 0),
    )
    idf = F.log1p(F.lit(occurrences.metrics["items"]) / F.count_distinct("item"))
    weights = occurrences.rows.groupBy("shingle").agg(idf.alias("weight"))
    n_blocks = math.ceil(occurrences.count / config.block_shingles) or 1
    weighted = checkpoint(
        lookup_join(
            occurrences.rows, weights, ["shingle"], table_rows=occurrences.count
        )
        .groupBy("item")
        .agg(
            F.expr(
                "array_sort(collect_list(struct(place, shingle, weight))) AS entries"
            )
        )
        .select("item", "entries.shingle", "entries.weight")
    )
    occurrences.release()
    for block in range(n_blocks):
        rows = weighted.rows.filter(
            f"pmod(xxhash64(item), {n_blocks}) = {block}"
        ).collect()
        yield _ItemIndex(
            [_BenchmarkItem(row.item.doc_id, row.shingle, row.weight) for row in rows],
            config,
        )
    weighted.release()


class _BenchmarkItem:
    """A benchmark item as a bag of weighted shingles."""

    def __init__(self, item_id: int | None, hashes: list[int], weights: list[float]):
        self.item_id = item_id
        self.shingles = np.array(hashes, np.int64).view(np.uint64)
        self.counts = Counter(self.shingles.tolist())
        self.weights = dict(zip(self.shingles.tolist(), weights))
        self.foreign_weight = max(weights)

    def similarity(self, passage: list[int]) -> float:
        """Return weighted Jaccard similarity. Shingles not in the item get its maximum weight."""
        passage_counts = Counter(passage)
        return self._weigh(passage_counts & self.counts) / self._weigh(
            passage_counts | self.counts
        )

    def best_passage(
        self, text: np.ndarray, starts: set[int]
    ) -> tuple[float, int, int]:
        """Return ``(similarity, start, stop)`` for the best passage of ``text`` near ``starts``.

        One quote produces many candidate starts, so look for an exact match first to skip scoring.
        """
        size = len(self.shingles)
        item_bytes = self.shingles.tobytes()
        for start in sorted(starts):
            if start >= 0 and text[start : start + size].tobytes() == item_bytes:
                return 1.0, start, start + size
        passages = (self._passage_around(text, start) for start in starts)
        return min(passages, key=lambda passage: (-passage[0], *passage[1:]))

    def _passage_around(
        self, text: np.ndarray, item_start: int
    ) -> tuple[float, int, int]:
        """Return the better of the item-length span at ``item_start`` and the nearby span that
        maximizes matching minus non-matching shingles, which tolerates insertions and deletions.
        """
        size = len(self.shingles)
        low = max(item_start - size // 4, 0)
        nearby = text[low : item_start + size + size // 4].tolist()
        prefix_scores = np.cumsum(
            [0, *(1 if shingle in self.counts else -1 for shingle in nearby)]
        )
        stop = int(np.argmax(prefix_scores - np.minimum.accumulate(prefix_scores)))
        start = stop - int(np.argmin(prefix_scores[stop::-1]))
        item_span = max(item_start - low, 0), min(item_start - low + size, len(nearby))
        return max(
            (self.similarity(nearby[a:b]), low + a, low + b)
            for a, b in [(start, stop), item_span]
        )

    def _weigh(self, bag: Counter) -> float:
        return math.fsum(
            n * self.weights.get(key, self.foreign_weight) for key, n in bag.items()
        )


class _ItemIndex:
    """One block of items, with a Hamming index of their windows for each window size."""

    def __init__(self, items: list[_BenchmarkItem], config: LeakSearchConfig):
        self._search = config
        self._places = defaultdict(list)
        fingerprints = defaultdict(list)
        for item in items:
            size = window_size(len(item.shingles))
            fingerprints[size].append(window_fingerprints(item.shingles, [size])[size])
            self._places[size] += [
                (item, offset) for offset in range(len(fingerprints[size][-1]))
            ]
        self._indexes = {
            size: HammingIndex.build(np.concatenate(arrays), config.radius)
            for size, arrays in fingerprints.items()
        }

    def leaks(self, texts: list[bytes]) -> list[tuple]:
        """Return the verified leaks for each text."""
        hashed = _hash_shingles(texts, self._search.shingle_words)
        candidates = defaultdict(set)
        for row, item, item_start in self._candidates(hashed):
            candidates[row, item].add(item_start)
        leaks_by_row = [[] for _ in texts]
        trailing_words = self._search.shingle_words - 1
        for (row, item), starts in candidates.items():
            similarity, start, stop = item.best_passage(hashed.of(row), starts)
            if similarity >= self._search.threshold:
                leaks_by_row[row].append(
                    (item.item_id, start, stop + trailing_words, similarity)
                )
        return [(leaks,) for leaks in leaks_by_row]

    def _candidates(self, hashed: WordHashes):
        """Yield ``(row, item, position)`` for each window match within the Hamming radius, where
        ``position`` is the item's implied start in the text."""
        for size, starts, fingerprints in self._windows(hashed):
            query_ids, match_ids = self._indexes[size].search(fingerprints)
            rows = np.searchsorted(hashed.bounds, starts[query_ids], "right") - 1
            positions = starts[query_ids] - hashed.bounds[rows]
            for row, position, match_id in zip(
                rows.tolist(), positions.tolist(), match_ids.tolist()
            ):
                item, offset = self._places[size][match_id]
                yield row, item, position - offset

    def _windows(self, hashed: WordHashes):
        """Yield ``(size, starts, fingerprints)`` in batches, covering all windows of all texts."""
        if not (sizes := list(self._indexes)):
            return
        n_remaining = hashed.bounds[1:][hashed.owners()] - np.arange(len(hashed.values))
        for offset in range(0, len(n_remaining), _WINDOW_BATCH_SIZE):
            values = hashed.values[offset : offset + _WINDOW_BATCH_SIZE + max(sizes)]
            for size, fingerprints in window_fingerprints(values, sizes).items():
                valid_starts = np.flatnonzero(
                    n_remaining[offset : offset + _WINDOW_BATCH_SIZE] >= size
                )
                yield size, offset + valid_starts, fingerprints[valid_starts]
        # A text slightly shorter than a window can still meet the similarity threshold.
        lengths = np.diff(hashed.bounds)
        for size in sizes:
            rows = np.flatnonzero(
                (lengths < size) & (lengths >= self._search.threshold * size)
            )
            text_fingerprints = [
                window_fingerprints(hashed.of(row), [length])[length]
                for row, length in zip(rows, lengths[rows].tolist())
            ]
            if text_fingerprints:
                yield size, hashed.bounds[rows], np.concatenate(text_fingerprints)
