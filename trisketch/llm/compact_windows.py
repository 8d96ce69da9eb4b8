"""Compact windows (Feng and Deng, 2021) and the per-document operations on them.

In the Cartesian tree of a text's shingle hashes, a node is the minimum of its subtree's span. All
subsequences of that span that contain the node share it as their min-hash, so one *compact window*
represents them all. ``stretch`` is the minimum passage length to report, in shingles. Only nodes
that span at least that length are needed, and a text has about two per ``stretch`` shingles.

A window is defined by its ``center`` and by the ``first`` and ``last`` start position of a
minimum-length passage in it.
"""

from collections.abc import Callable, Iterator

import numpy as np

from trisketch.llm.words import WordHashes, mix64

Columns = dict[str, np.ndarray]

# Stride for packing (group, position) into one integer key, so that groups never overlap.
GROUP_STRIDE = 1 << 32


def compact_windows(shingles: WordHashes, stretch: int, seed: int) -> Columns:
    """Compute the windows ``(row, minhash, center, first, last)`` for the given hash ``seed``."""
    sentinels = shingles.bounds + np.arange(len(shingles.bounds))
    values = np.insert(mix64(shingles.values, seed) | 1, shingles.bounds, 0)
    # Keep nodes that are the minimum of some ``stretch`` consecutive values. Their ancestors also
    # qualify, so they form the top of the full tree, rooted at the zero sentinels between texts.
    minima = _sliding_extreme(np.pad(values, stretch - 1), stretch, np.minimum)
    nodes = np.flatnonzero(_sliding_extreme(minima, stretch, np.maximum) == values)
    hashes = values[nodes]
    left = nodes[_nearest_smaller(hashes, -1)] + 1
    right = nodes[_nearest_smaller(hashes, +1)] - 1
    first = np.maximum(left, nodes - stretch + 1)
    last = np.minimum(nodes, right - stretch + 1)

    # A shingle repeated within ``stretch`` stays the minimum, so merge its repeats into one window.
    is_repeat = (hashes[1:] == hashes[:-1]) & (first[1:] <= last[:-1] + 1)
    first[1:][is_repeat] = last[:-1][is_repeat] + 1
    continues_run = is_repeat & np.append(False, is_repeat)[:-1]
    run_starts = np.flatnonzero(np.append(True, ~continues_run) & (hashes > 0))
    run_ends = np.flatnonzero(np.append(~continues_run, True) & (hashes > 0))
    non_empty = first[run_starts] <= last[run_ends]
    run_starts = run_starts[non_empty]
    run_ends = run_ends[non_empty]
    row = np.searchsorted(sentinels, nodes[run_starts]) - 1
    positions = {
        "center": nodes[run_starts],
        "first": first[run_starts],
        "last": last[run_ends],
    }
    local_positions = {
        name: position - sentinels[row] - 1 for name, position in positions.items()
    }
    return {"row": row, "minhash": hashes[run_starts].view(np.int64), **local_positions}


def candidate_regions(windows: Columns, stretch: int, min_votes: int) -> Columns:
    """Merge the windows shared by each document-source pair into candidate regions.

    Where ``min_votes`` windows overlap, the passages share that many min-hashes with the source.
    Such windows are merged into ``doc_id, start, stop, source_id, source_start, source_stop`` and
    ``shift``, the estimated offset from a position in the document to its match in the source.
    """
    order = np.lexsort(
        [windows[name] for name in ("minhash", "first", "source_id", "doc_id")]
    )
    windows = {name: column[order] for name, column in windows.items()}
    pair_ids = np.cumsum(
        mark_run_starts(windows["doc_id"]) | mark_run_starts(windows["source_id"])
    )
    _, low, high, votes = sweep_overlaps(pair_ids, windows)
    cumulative_hits = np.append(0, np.cumsum(votes >= min_votes))
    has_min_votes = cumulative_hits[high] > cumulative_hits[low]

    windows = {name: column[has_min_votes] for name, column in windows.items()}
    pair_offset = pair_ids[has_min_votes] * GROUP_STRIDE
    shift = windows["source_center"] - windows["center"]
    prev_stop = (
        np.roll(np.maximum.accumulate(pair_offset + windows["last"]), 1) + stretch
    )
    shift_jumps = np.abs(shift - np.roll(shift, 1)) > stretch
    run_starts = np.flatnonzero(
        mark_run_starts(pair_offset)
        | (pair_offset + windows["first"] > prev_stop)
        | shift_jumps
    )
    start = windows["first"][run_starts]
    stop = np.maximum.reduceat(windows["last"], run_starts) + stretch
    return {
        "doc_id": windows["doc_id"][run_starts],
        "start": start,
        "stop": stop,
        "source_id": windows["source_id"][run_starts],
        "source_start": np.maximum(
            start + np.minimum.reduceat(shift, run_starts) - stretch, 0
        ),
        "source_stop": stop + np.maximum.reduceat(shift, run_starts) + stretch,
        "shift": shift[run_starts + np.diff(run_starts, append=len(shift)) // 2],
    }


def similar_passages(
    doc: np.ndarray,
    source: np.ndarray,
    shift: int,
    shift_limit: float,
    stretch: int,
    threshold: float,
    span_filter: Callable[[int, int], bool] = lambda start, stop: True,
) -> Iterator[tuple[int, int, int, int, float]]:
    """Verify a candidate region, yielding ``(start, stop, source_start, source_stop, similarity)``
    for passages of ``doc`` whose shingle set has at least ``threshold`` Jaccard similarity to a
    passage of ``source``.

    Shingle ``i`` is matched to its occurrence nearest to ``i + shift`` among those before
    ``i + shift_limit``. Passages start and end on a match, and may overlap. The longest spans with
    enough matches are checked, as is the full range. A span that fails is split at its widest gap
    and both parts are checked. A span rejected by ``span_filter`` is skipped without being split.
    """
    keys = np.unique(np.concatenate((doc, source)), return_inverse=True)[1]
    sides = keys[: len(doc)], keys[len(doc) :]
    n_duplicates = len(keys) - sum(
        np.count_nonzero(np.bincount(side)) for side in sides
    )
    keys = keys * GROUP_STRIDE
    occurrences = np.sort(
        np.append(keys[len(doc) :] + np.arange(len(source)), [-1, 2**62])
    )
    keys = keys[: len(doc)]
    positions = np.arange(len(doc))
    next_index = np.searchsorted(occurrences, keys + np.maximum(positions + shift, 0))
    candidates = occurrences[np.stack((next_index - 1, next_index))] - keys
    valid = (candidates >= 0) & (
        candidates < np.minimum(len(source), positions + shift_limit)
    )
    nearest = np.where(
        valid, np.abs(candidates - positions - shift), GROUP_STRIDE
    ).argmin(axis=0)
    matched = valid.any(axis=0)
    if not matched.any():
        return
    matches = np.stack((positions, candidates[nearest, positions]))[:, matched]
    pending = [
        *dict.fromkeys(
            [(0, matches.shape[1]), *_dense_spans(*matches, stretch, threshold)]
        )
    ]
    gaps = (np.diff(matches[0]) + np.abs(np.diff(matches[1]) - 1)).tolist()
    doc_pos, source_pos = matches.tolist()
    while pending:
        begin, end = pending.pop()
        start, stop = doc_pos[begin], doc_pos[end - 1] + 1
        if stop - start < stretch or not span_filter(start, stop):
            continue
        low = min(source_pos[begin:end])
        high = max(source_pos[begin:end]) + 1
        min_union = max(stop - start + high - low - n_duplicates - (end - begin), 1)
        if (end - begin) / min_union >= threshold:
            doc_set = set(doc[start:stop].tolist())
            source_set = set(source[low:high].tolist())
            n_common = n_copied = len(doc_set & source_set)
            # Where a passage overlaps its source, a shingle must not count as a copy of itself.
            if high - start > shift_limit:
                n_copied = len(set(doc[doc_pos[begin:end]].tolist()))
            if (
                n_copied / (n_union := len(doc_set) + len(source_set) - n_common)
                >= threshold
            ):
                yield start, stop, low, high, n_common / n_union
                continue
        span_gaps = gaps[begin : end - 1]
        max_gap, split = max(span_gaps), 0
        for _ in range(span_gaps.count(max_gap) // 2 + 1):
            split = span_gaps.index(max_gap, split) + 1
        pending += [(begin, begin + split), (begin + split, end)]


def _dense_spans(
    doc_pos: np.ndarray, source_pos: np.ndarray, stretch: int, threshold: float
) -> list:
    """Return match index ranges that together cover every span of at least ``stretch`` shingles in
    which matches make up at least ``threshold`` of the shingles spanned on both sides.
    """
    n_unmatched = np.diff(doc_pos) - 1 + np.abs(np.diff(source_pos) - 1)
    prefix_scores = np.append(0, np.cumsum(1 - threshold - threshold * n_unmatched))
    suffix_max = np.maximum.accumulate(prefix_scores[::-1])
    ends = len(doc_pos) - np.searchsorted(suffix_max, prefix_scores - (1 - threshold))
    begins = np.flatnonzero(doc_pos[ends - 1] - doc_pos + 1 >= stretch)
    spans = []
    for begin in begins[mark_run_starts(np.maximum.accumulate(ends[begins]))].tolist():
        if len(spans) > 1 and begin < spans[-2][1]:
            spans.pop()
        spans.append((begin, int(ends[begin])))
    return spans


def _sliding_extreme(values: np.ndarray, width: int, reducer: np.ufunc) -> np.ndarray:
    """Return the rolling minimum or maximum over ``width`` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = reducer(values[:-step], values[step:])
        covered = covered + step
    return values


def _nearest_smaller(values: np.ndarray, direction: int) -> np.ndarray:
    """Find the index of each node's nearest smaller value (its closest ancestor) in ``direction``,
    using pointer jumping. Zeros point to themselves."""
    pointers = np.arange(len(values))
    pending = np.flatnonzero(values)
    pointers[pending] += direction
    while len(pending := pending[values[pointers[pending]] >= values[pending]]):
        pointers[pending] = pointers[pointers[pending]]
    return pointers


def sweep_overlaps(group_ids: np.ndarray, windows: Columns) -> tuple[np.ndarray, ...]:
    """Count overlapping windows per group with a sweep line. Return the sorted boundaries, each
    window's start and end boundary index, and the overlap count from each boundary to the next.
    """
    endpoints = group_ids * GROUP_STRIDE + np.stack(
        (windows["first"], windows["last"] + 1)
    )
    bounds, inverse = np.unique(endpoints, return_inverse=True)
    low, high = inverse.reshape(endpoints.shape)
    deltas = np.bincount(low, minlength=len(bounds)) - np.bincount(
        high, minlength=len(bounds)
    )
    return bounds, low, high, np.cumsum(deltas)


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    return np.append(True, values[1:] != values[:-1])[: len(values)]
