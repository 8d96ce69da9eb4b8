"""Verification of candidate passages against the document texts, within a single task.

In a near-duplicate cluster, each text is compared with many others, but few comparisons remove any
additional words. Each text is therefore tokenized and hashed once, and a cheap similarity bound is
checked before the full comparison.
"""

import math
from collections.abc import Callable, Iterator
from functools import cached_property, partial

import numpy as np

from trisketch.llm.compact_windows import similar_passages
from trisketch.llm.words import offsets

# Prevents rounding errors from rejecting a passage that is exactly at the threshold.
_TOLERANCE = 1e-3


class ShingledText:
    """A text's shingle hashes, with a lazily built index for comparisons."""

    def __init__(self, hashes: np.ndarray, shingle_words: int):
        self.hashes = hashes
        self.tail = shingle_words - 1

    @cached_property
    def index(self) -> tuple[np.ndarray, ...]:
        """The sorted distinct hashes, the first and last position of each, and the number of
        distinct shingles before each position."""
        unique_hashes, first, inverse = np.unique(
            self.hashes, return_index=True, return_inverse=True
        )
        last = first.copy()
        np.maximum.at(last, inverse, np.arange(len(inverse)))
        return (
            unique_hashes,
            first,
            last,
            offsets(np.bincount(first, minlength=len(inverse))),
        )


def verify_regions(
    target: ShingledText,
    regions: list[dict],
    get_versions: Callable[[int], list[ShingledText]],
    stretch: int,
    threshold: float,
) -> Iterator[tuple[dict, tuple]]:
    """Yield ``(region, passage)`` wherever ``target`` matches a version of the region's source.
    Regions are processed longest first, skipping any whose words have all been removed.
    """
    tail = target.tail
    removed_mask = bytearray(len(target.hashes) + target.tail)
    last_compared, latest_starts = None, None

    def has_uncovered_words(offset: int, start: int, stop: int) -> bool:
        return removed_mask.find(0, offset + start, offset + stop + tail) >= 0

    for region in sorted(regions, key=longest_first):
        start, stop, source_start = (
            region["start"],
            region["stop"],
            region["source_start"],
        )
        if not has_uncovered_words(0, start, stop):
            continue
        limit = (
            start - source_start
            if region["doc_id"] == region["source_id"]
            else math.inf
        )
        shift = region["shift"] + start - source_start
        for source in get_versions(region["source_id"]):
            if last_compared == (start, stop):
                if latest_starts is None:
                    latest_starts = _latest_starts(
                        removed_mask[start : stop + tail], stretch, tail
                    )
                if not _may_repeat(
                    target, start, stop, source, latest_starts, threshold
                ):
                    continue
            last_compared, latest_starts = (start, stop), None
            hash_slices = (
                target.hashes[start:stop],
                source.hashes[source_start : region["source_stop"]],
            )
            n_shingles = len(hash_slices[0])
            if limit > 0 and n_shingles >= stretch and np.array_equal(*hash_slices):
                matches = [(0, n_shingles, 0, n_shingles, 1.0)]
            else:
                criteria = stretch, threshold, partial(has_uncovered_words, start)
                matches = similar_passages(*hash_slices, shift, limit, *criteria)
            for begin, end, source_begin, source_end, similarity in matches:
                removed_mask[start + begin : start + end + tail] = b"\1" * (
                    end + tail - begin
                )
                source_span = (
                    region["source_id"],
                    source_start + source_begin,
                    source_start + source_end + tail,
                )
                yield region, (
                    start + begin,
                    start + end + tail,
                    *source_span,
                    similarity,
                )


def drop_covered_passages(passages: list[dict]) -> list[dict]:
    """Drop passages that are fully covered by earlier passages in the list."""
    result = []
    removed_mask = bytearray(max((passage["stop"] for passage in passages), default=0))
    for passage in passages:
        start, stop = passage["start"], passage["stop"]
        if removed_mask.find(0, start, stop) >= 0:
            removed_mask[start:stop] = b"\1" * (stop - start)
            result.append(passage)
    return result


def longest_first(region: dict) -> tuple:
    """Return a sort key that orders regions or passages by descending length, then by their fields."""
    return region["start"] - region["stop"], *region.values()


def _latest_starts(removed_mask: bytearray, stretch: int, tail: int) -> np.ndarray:
    """Return the latest start of a passage that ends at each shingle and has an uncovered word."""
    positions = np.arange(len(removed_mask))
    last_uncovered = np.maximum.accumulate(
        np.where(np.frombuffer(removed_mask, bool), -1, positions)
    )[tail:]
    return np.minimum(last_uncovered, positions[: len(last_uncovered)] + 1 - stretch)


def _may_repeat(
    target: ShingledText,
    start: int,
    stop: int,
    source: ShingledText,
    latest_starts: np.ndarray,
    threshold: float,
) -> bool:
    """Check whether any passage in the region with an uncovered word could match one in ``source``.

    May return false positives, but never false negatives. A passage starts and ends on a match. The
    intersection size is at most the match count, and each side contains at least the shingles that
    first occur in its text between those two endpoints.
    """
    source_hashes, first, last, source_cum_distinct = source.index
    target_hashes = target.hashes[start:stop]
    target_cum_distinct = target.index[3][start:]
    if not len(source_hashes):
        return False
    hash_idx = source_hashes.searchsorted(target_hashes)
    (match_pos,) = (
        source_hashes.take(hash_idx, mode="clip") == target_hashes
    ).nonzero()
    hash_idx = hash_idx[match_pos]
    match_weight = 1 + 1 / threshold
    score = match_weight * np.arange(len(match_pos))
    start_score = np.minimum.accumulate(
        score - target_cum_distinct[match_pos] - source_cum_distinct[last[hash_idx]]
    )
    end_score = (
        score
        - target_cum_distinct[1:][match_pos]
        - source_cum_distinct[1:][first[hash_idx]]
    )
    n_starts = match_pos.searchsorted(latest_starts[match_pos], "right")
    return bool(
        (
            (end_score - start_score[n_starts - 1] >= -match_weight - _TOLERANCE)
            & (n_starts > 0)
        ).any()
    )
