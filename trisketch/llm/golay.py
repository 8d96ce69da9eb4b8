"""Fuzzy hash keys for 64-bit fingerprints, based on the binary Golay code.

The code is perfect: each 23-bit word lies within three bits of exactly one of 4096 codewords.
Decoding a word and its 23 neighbors yields one or six codeword indices, and words that differ in
two bits share an index, because they share a neighbor (Berkovich and El-Qawasmeh, 2000).

A fingerprint is split into three segments. For every distribution of the allowed bit errors across
the segments, its keys combine the exact bits of the error-free segments with the codeword indices
of the others. Any two fingerprints within the maximum Hamming distance match one of these
distributions, so they are guaranteed to share a key.
"""

from itertools import combinations, product

import numpy as np

from trisketch.llm.words import mix64

LENGTH = 23
_CHECK_BITS = 11
_GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
_SEGMENTS = 3
_MAX_INDICES = 6


def syndromes(words: np.ndarray) -> np.ndarray:
    """Return each 23-bit word modulo the generator polynomial; the result is zero for codewords."""
    for bit in range(LENGTH - 1, _CHECK_BITS - 1, -1):
        words = words ^ (words >> bit) * (_GENERATOR << (bit - _CHECK_BITS))
    return words


def _build_correction_table() -> np.ndarray:
    """Build the XOR masks, per syndrome, that map a word's high bits to its own codeword index
    followed by those of its neighbors. Rows are padded to six entries by repeating the first.
    """
    bit_masks = [1 << bit for bit in range(LENGTH)]
    errors = np.array(
        [sum(bits) for n in range(4) for bits in combinations(bit_masks, n)], np.uint64
    )
    coset_leaders = errors[np.argsort(syndromes(errors))]
    neighbor_masks = np.array([0, *bit_masks], np.uint64)
    corrections = (
        coset_leaders[syndromes(coset_leaders[:, None] ^ neighbor_masks)]
        ^ neighbor_masks
    )
    unique_masks = [
        list(dict.fromkeys(row)) for row in (corrections >> _CHECK_BITS).tolist()
    ]
    return np.array(
        [row + row[:1] * (_MAX_INDICES - len(row)) for row in unique_masks], np.uint64
    )


_CORRECTIONS = _build_correction_table()


def nearby_indices(words: np.ndarray) -> np.ndarray:
    """Return six codeword indices per 23-bit word, nearest first. All six may be identical."""
    return (words >> _CHECK_BITS)[:, None] ^ _CORRECTIONS[syndromes(words)]


def fuzzy_keys(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all hash keys of the unsigned ``fingerprints`` and each key's fingerprint index."""
    segments = [
        fingerprints >> (LENGTH * i) & (2**LENGTH - 1) for i in range(_SEGMENTS)
    ]
    error_distributions = product(range(max_distance + 1), repeat=_SEGMENTS)
    all_keys, all_indices = [], []
    for seed, error_counts in enumerate(
        e for e in error_distributions if sum(e) == max_distance
    ):
        fingerprint_idx = np.arange(len(fingerprints))
        keys = mix64(np.zeros_like(fingerprints), seed)
        for segment, max_errors in zip(segments, error_counts):
            candidates, required = _segment_key_candidates(segment, max_errors)
            row, column = np.nonzero(required[fingerprint_idx])
            fingerprint_idx = fingerprint_idx[row]
            keys = mix64(keys[row] ^ candidates[fingerprint_idx, column])
        all_keys.append(keys)
        all_indices.append(fingerprint_idx)
    return np.concatenate(all_keys), np.concatenate(all_indices)


def _segment_key_candidates(
    words: np.ndarray, max_errors: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate key values per word, and a mask of those required for any two words within
    ``max_errors`` bits to share a value."""
    if max_errors not in (1, 2):
        value = words if max_errors == 0 else np.zeros_like(words)
        return value[:, None], np.ones((len(words), 1), bool)
    indices = nearby_indices(words)
    # Words one bit apart each list the other's nearest codeword, so the smaller index is enough.
    required = (
        indices < indices[:, :1] if max_errors == 1 else indices != indices[:, :1]
    )
    required[:, 0] = True
    return indices, required
