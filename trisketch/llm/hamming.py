"""Multi-index search for 64-bit fingerprints within a Hamming radius (Norouzi et al., 2012)."""

from dataclasses import dataclass

import numpy as np

from trisketch.llm.words import offsets, concat_ranges

MAX_RADIUS = 15
_BLOCKS = 4
_BLOCK_VALUES = 2**16


@dataclass(frozen=True)
class HammingIndex:
    """An index of fingerprints by each of their four 16-bit blocks.

    Two fingerprints within ``radius`` bits differ in at most ``radius // 4`` bits of some block.
    Each is indexed under all block values within that distance, so four probes find every neighbor.
    """

    fingerprints: np.ndarray
    radius: int
    tables: list[
        tuple[np.ndarray, np.ndarray]
    ]  # Per block: (bucket offsets, fingerprint indices)

    @classmethod
    def build(cls, fingerprints: np.ndarray, radius: int) -> "HammingIndex":
        """Index an array of unsigned fingerprints."""
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        masks = values[np.bitwise_count(values) <= radius // _BLOCKS]
        tables = []
        for block in _split_into_blocks(fingerprints):
            buckets = (block[:, None] ^ masks).ravel()
            members = np.argsort(buckets, kind="stable") // len(masks)
            bounds = offsets(np.bincount(buckets, minlength=_BLOCK_VALUES))
            tables.append((bounds.astype(np.int32), members.astype(np.int32)))
        return cls(fingerprints, radius, tables)

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and fingerprint indices of all pairs within the radius."""
        encoded_pairs = []
        for block, (bounds, members) in zip(_split_into_blocks(queries), self.tables):
            bucket_sizes = np.diff(bounds).take(block)
            query_idx = np.flatnonzero(bucket_sizes > 0)
            bucket_sizes = bucket_sizes[query_idx]
            candidates = members.take(
                concat_ranges(bounds.take(block[query_idx]), bucket_sizes)
            )
            query_idx = np.repeat(query_idx, bucket_sizes)
            diff_bits = queries[query_idx] ^ self.fingerprints.take(candidates)
            is_match = np.bitwise_count(diff_bits) <= self.radius
            encoded_pairs.append(
                query_idx[is_match] * len(self.fingerprints) + candidates[is_match]
            )
        return np.divmod(
            np.unique(np.concatenate(encoded_pairs)), len(self.fingerprints)
        )


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T
