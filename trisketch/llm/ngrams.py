"""Block-level n-gram index of a corpus, with counts aggregated over all training documents."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisketch.llm.blocks import Arrays, block_row, block_schema, map_blocks, sum_by_key
from trisketch.llm.frames import (
    checkpoint,
    iter_chunk_slices,
    use_small_batches,
    to_utf8_bytes,
)
from trisketch.llm.words import hash_words, mix64, offsets, concat_ranges
from trisketch.sources.scratch import MaterializedTable

# Posting list arrays that map each highest-order n-gram to the documents containing it.
POSTINGS = ["doc_id", "has_id", "trained", "occurrences", "readers"]


@dataclass(frozen=True)
class Level:
    """A block's distinct n-grams of one order. ``context`` and ``parent`` index into the previous
    level, giving the (n-1)-gram prefix and suffix respectively."""

    context: np.ndarray
    parent: np.ndarray
    keys_at: Callable[[np.ndarray | slice], np.ndarray]

    def __len__(self) -> int:
        return len(self.parent)

    @cached_property
    def keys(self) -> np.ndarray:
        """Hash keys of all n-grams in this level. Use ``keys_at`` to compute a subset."""
        return self.keys_at(slice(None))

    def longer(self, context: np.ndarray, parent: np.ndarray) -> "Level":
        """Build the level for the next n-gram order."""
        return Level(
            context,
            parent,
            lambda i: mix64(self.keys)[context[i]] + self.keys[parent[i]],
        )


def level_array_names(order: int) -> list[str]:
    """Return the names of the arrays required by :func:`build_levels`."""
    return [
        "words",
        *(
            f"{field}{n}"
            for n in range(2, order + 1)
            for field in ("context", "parent")
        ),
    ]


def build_levels(arrays: Arrays, order: int) -> list[Level]:
    """Build levels 0 (the empty n-gram) through ``order``. Keys are consistent across blocks."""
    root_idx = np.zeros(len(arrays["words"]), np.int64)
    levels = [Level(root_idx[:1], root_idx[:1], np.zeros(1, np.uint64).__getitem__)]
    levels.append(Level(root_idx, root_idx, arrays["words"].__getitem__))
    for n in range(2, order + 1):
        levels.append(levels[-1].longer(arrays[f"context{n}"], arrays[f"parent{n}"]))
    return levels


def merge_levels_by_key(
    levels: list[Level], values: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the levels' keys and ``values``, sorted by key as :func:`sum_by_key` requires."""
    keys = np.concatenate([level.keys for level in levels])
    sort_idx = _sort_indexer(keys)
    return keys[sort_idx], np.concatenate(values)[sort_idx]


def split_by_level(levels: list[Level], values: np.ndarray) -> list[np.ndarray]:
    """Split key-sorted ``values`` into per-level arrays, inverting :func:`merge_levels_by_key`."""
    restored = np.empty_like(values)
    restored[_sort_indexer(np.concatenate([level.keys for level in levels]))] = values
    return np.split(restored, offsets([len(level) for level in levels])[1:-1])


def index_ngrams(
    docs: DataFrame, is_training: Column, order: int, block_bytes: int
) -> MaterializedTable:
    """Split the corpus into blocks of about ``block_bytes`` and index each without a shuffle."""

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, block in enumerate(
            _rebatch_by_size(batches, block_bytes), first_block_id
        ):
            yield block_row(block_id, _index_block(block, order))

    use_small_batches(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce(is_training, F.lit(False)).alias("trained"),
        to_utf8_bytes().alias("text"),
    )
    schema = block_schema(
        [*level_array_names(order), "local", *POSTINGS], ("n_shorter", "n_longest")
    )
    return checkpoint(
        texts.mapInArrow(index_partition, schema),
        shorter=F.expr("coalesce(sum(n_shorter), 0)"),
        longest=F.expr("coalesce(sum(n_longest), 0)"),
    )


def count_ngrams(index: MaterializedTable, order: int) -> MaterializedTable:
    """Aggregate n-gram counts across blocks. For each block and order ``n``, ``count<n>`` holds the
    global training counts and ``owned<n>`` flags each n-gram in exactly one of its blocks. The
    metrics are the number of training ``tokens`` and the vocabulary size (``types``).
    """

    def compute_local_counts(arrays: Arrays) -> tuple[np.ndarray, np.ndarray]:
        levels = build_levels(arrays, order)
        counts = [arrays["local"]]
        for n in range(order, 1, -1):
            counts.insert(
                0, np.bincount(levels[n].parent, counts[0], len(levels[n - 1]))
            )
        return merge_levels_by_key(levels[1:], counts)

    def build_counts_row(block_id: int, arrays: Arrays) -> pa.RecordBatch:
        packed = 2 * arrays["totals"][:, 0] + arrays["first"]
        result = {}
        for n, level_packed in enumerate(
            split_by_level(build_levels(arrays, order)[1:], packed), start=1
        ):
            result |= {
                f"count{n}": level_packed >> 1,
                f"owned{n}": (level_packed & 1).astype(bool),
            }
        unigram_counts = result["count1"][result["owned1"]]
        metrics = {
            "tokens": int(unigram_counts.sum()),
            "types": int(np.count_nonzero(unigram_counts)),
        }
        return block_row(block_id, result | metrics)

    levels_df = index.rows.select("block", *level_array_names(order), "local")
    totals = checkpoint(
        sum_by_key(compute_local_counts, sum(index.metrics.values()), levels_df)
    )
    names = [f"{name}{n}" for n in range(1, order + 1) for name in ("count", "owned")]
    counts = checkpoint(
        map_blocks(
            build_counts_row,
            block_schema(names, ("tokens", "types")),
            levels_df,
            totals.rows,
        ),
        tokens=F.expr("coalesce(sum(tokens), 0)"),
        types=F.expr("coalesce(sum(types), 0)"),
    )
    totals.release()
    return counts


def _sort_indexer(keys: np.ndarray) -> np.ndarray | slice:
    return slice(None) if (keys[:-1] <= keys[1:]).all() else np.argsort(keys)


def _rebatch_by_size(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], 1 + block_bytes // 16):
            buffer.append(batch[chunk])
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= block_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _index_block(docs: pa.RecordBatch, order: int) -> dict[str, np.ndarray | int]:
    vocab, ngram_ids, lengths = _encode_tokens(docs["text"], order)
    arrays = {"words": vocab}
    level_sizes = [len(vocab)]
    for n in range(2, order):
        codes, ngram_ids = np.unique(
            np.roll(ngram_ids, 1) * level_sizes[-1] + ngram_ids, return_inverse=True
        )
        arrays[f"context{n}"], arrays[f"parent{n}"] = np.divmod(codes, level_sizes[-1])
        level_sizes.append(len(codes))
    if order > 1:
        ngram_ids = np.roll(ngram_ids, 1) * level_sizes[-1] + ngram_ids

    n_tokens = lengths - order + 1
    ngram_ids = ngram_ids[concat_ranges(offsets(lengths)[:-1] + order - 1, n_tokens)]
    sort_idx = np.argsort(ngram_ids)
    ngram_ids = ngram_ids[sort_idx]
    doc_idx = np.repeat(np.arange(len(docs), dtype="i4"), n_tokens)[sort_idx]
    starts = np.flatnonzero(np.diff(ngram_ids, prepend=-1))
    if order > 1:
        arrays[f"context{order}"], arrays[f"parent{order}"] = np.divmod(
            ngram_ids[starts], level_sizes[-1]
        )
    is_training = docs["trained"].to_numpy(zero_copy_only=False)
    return arrays | {
        "local": np.add.reduceat(is_training[doc_idx], starts, dtype=np.int32),
        "doc_id": docs["doc_id"].fill_null(0).to_numpy(),
        "has_id": docs["doc_id"].is_valid().to_numpy(zero_copy_only=False),
        "trained": is_training,
        "occurrences": np.diff(starts, append=len(ngram_ids)),
        "readers": doc_idx,
        "n_shorter": sum(level_sizes),
        "n_longest": len(starts),
    }


def _encode_tokens(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary of word hashes, each token's index into it, and each text's padded
    length. The empty token serves as both the end-of-text marker and the left padding.
    """
    padding, eos = [b""] * (order - 1), [b""]
    parts = [
        hash_words(
            [padding + text.lower().split() + eos for text in texts[chunk].to_pylist()]
        )
        for chunk in iter_chunk_slices(texts)
    ]
    vocab, token_ids = np.unique(
        np.concatenate([part.values for part in parts]), return_inverse=True
    )
    return vocab, token_ids, np.concatenate([np.diff(part.bounds) for part in parts])
