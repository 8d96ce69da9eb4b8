"""The words and shingles of several texts as flat arrays of 64-bit hashes, for use inside tasks."""

from collections.abc import Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# The constants of the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


class WordHashes(NamedTuple):
    """Text ``i`` owns ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """For each value, the number of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def of(self, text: int) -> np.ndarray:
        """The values of one text."""
        return self.values[self.bounds[text] : self.bounds[text + 1]]


def hash_words(texts: Sequence[list[bytes]]) -> WordHashes:
    """Hash texts that are already split into words."""
    bounds = offsets([len(words) for words in texts])
    hashes = map(xxh3_64_intdigest, chain.from_iterable(texts))
    return WordHashes(np.fromiter(hashes, np.uint64, bounds[-1]), bounds)


def hash_texts(texts: pa.ChunkedArray) -> WordHashes:
    """:func:`hash_words` of binary texts, with A to Z lower-cased and split at ASCII white space.
    Each distinct word is hashed once."""
    pieces = pc.ascii_split_whitespace(
        pc.ascii_lower(texts.combine_chunks().view(pa.string()))
    )
    coded = pieces.values.view(pa.binary()).dictionary_encode()
    kinds = coded.indices.to_numpy()
    vocabulary = coded.dictionary
    (empty,) = np.nonzero(kinds == pc.index(vocabulary, b"").as_py())
    hashes = hash_words([vocabulary.to_numpy(zero_copy_only=False)]).values
    bounds = pieces.offsets.to_numpy()
    return WordHashes(
        hashes[np.delete(kinds, empty)], bounds - empty.searchsorted(bounds)
    )


def shingles(words: WordHashes, width: int) -> WordHashes:
    """Hash every run of ``width`` words that lies within one text."""
    size = max(len(words.values) - width + 1, 0)
    rolled = np.zeros(size, np.uint64)
    for shift in range(width):
        rolled *= _GOLDEN_GAMMA
        rolled += words.values[shift : shift + size]
    counts = np.maximum(np.diff(words.bounds) - width + 1, 0)
    return WordHashes(
        mix64(rolled[concat_ranges(words.bounds[:-1], counts)]), offsets(counts)
    )


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble unsigned 64-bit values; each ``seed`` gives another permutation."""
    values = values + (seed + 1) * _GOLDEN_GAMMA % 2**64
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def offsets(counts: Sequence[int]) -> np.ndarray:
    """Zero, followed by the running totals of ``counts``."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` consecutive integers from each ``starts[i]``, in one array."""
    bounds = offsets(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)
