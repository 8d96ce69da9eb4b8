"""Candidate pruning for stretches that are not fully covered by previously removed passages.

A stretch (a run of consecutive shingles) is *open* if it has an uncovered word, meaning one outside
all ``cuts``. Each function expects the rows of complete documents. A shingle row stores its hash in
``minhash`` and its position in ``center``; ``version`` distinguishes texts that share an ID.
"""

import numpy as np

from trisketch.llm.compact_windows import (
    GROUP_STRIDE,
    Columns,
    mark_run_starts,
    sweep_overlaps,
)
from trisketch.llm.words import WordHashes, mix64, offsets, concat_ranges, shingles

# Prevents rounding errors from rejecting a span that is exactly at the threshold.
_TOLERANCE = 1e-3

# Checking this many candidate documents is cheaper than pruning them.
_FEW_HOLDERS = 16


def uncovered_minhashes(
    windows: Columns, cuts: Columns, min_words: int, min_votes: int
) -> Columns:
    """Return the distinct window minhashes on open stretches in at least ``min_votes`` windows."""
    doc_idx, cut_doc_idx = _factorize_keys(["doc_id"], windows, cuts)
    edges, low, high, votes = sweep_overlaps(doc_idx, windows)
    is_open = (
        _nearest_kept(edges, cut_doc_idx, cuts)[1] < np.roll(edges, -1) - 1 + min_words
    )
    cum_eligible = offsets(is_open & (votes >= min_votes))
    return {
        "minhash": np.unique(windows["minhash"][cum_eligible[high] > cum_eligible[low]])
    }


def spans_with_min_votes(windows: Columns, stretch: int, min_votes: int) -> Columns:
    """Return the merged shingle ranges (``doc_id, start, stop``) of all windows that are part of an
    overlap of at least ``min_votes`` windows."""
    doc_ids, doc_idx = np.unique(windows["doc_id"], return_inverse=True)
    edges, low, high, votes = sweep_overlaps(doc_idx, windows)
    cum_eligible = offsets(votes >= min_votes)
    has_min_votes = cum_eligible[high] > cum_eligible[low]
    start, stop = _merge_intervals(
        edges[low[has_min_votes]], edges[high[has_min_votes]] - 1 + stretch
    )
    return {
        "doc_id": doc_ids[start // GROUP_STRIDE],
        "start": start % GROUP_STRIDE,
        "stop": stop % GROUP_STRIDE,
    }


def stretch_hashes(
    recurring: Columns, cuts: Columns, stretch: int, min_words: int
) -> Columns:
    """Hash each stretch of ``recurring`` shingles into a shingle-style row with an ``open`` flag."""
    recurring, axis = _sort_and_deduplicate(recurring)
    run_starts = np.flatnonzero(mark_run_starts(axis - np.arange(len(axis))))
    runs = WordHashes(
        recurring["minhash"].view(np.uint64), np.append(run_starts, len(axis))
    )
    hashed = shingles(runs, stretch)
    starts = concat_ranges(run_starts, np.diff(hashed.bounds))
    locations = take(recurring, starts, "doc_id", "version", "center")
    text_idx, cut_text_idx = _factorize_keys(["doc_id", "version"], locations, cuts)
    global_start = text_idx * GROUP_STRIDE + locations["center"]
    is_open = (
        _nearest_kept(global_start, cut_text_idx, cuts)[1] < global_start + min_words
    )
    return locations | {"minhash": hashed.values.view(np.int64), "open": is_open}


def exact_match_regions(matches: Columns, stretch: int) -> Columns:
    """Merge exact matches of consecutive stretches from the same source into candidate regions.
    Regions covered by their neighbors are dropped."""
    matches, axis = _sort_and_deduplicate(matches)
    index = np.arange(len(axis))
    shift = matches["source_center"] - matches["center"]
    is_run_start = mark_run_starts(axis - index)
    begin = np.flatnonzero(
        is_run_start | mark_run_starts(matches["source_id"]) | mark_run_starts(shift)
    )
    end = np.append(begin, len(axis))[1:]
    cum_covering = offsets(
        is_run_start | np.roll(is_run_start, -1) | (matches["center"] % stretch == 0)
    )
    is_required = cum_covering[end] > cum_covering[begin]
    begin, end = begin[is_required], end[is_required]
    start = matches["center"][begin]
    shift = shift[begin]
    stop = start + end - begin - 1 + stretch
    return {
        "doc_id": matches["doc_id"][begin],
        "start": start,
        "stop": stop,
        "source_id": matches["source_id"][begin],
        "source_start": start + shift,
        "source_stop": stop + shift,
        "shift": shift,
    }


def find_repeat_candidates(seen: Columns, stretch: int, threshold: float) -> Columns:
    """Return the previously ``seen`` shingles in spans dense enough to contain a near-duplicate.

    Each row includes its ``span`` ID, the span's ``start`` and ``stop``, the minimum shingle count
    required of a source (``needs``), and a position that skips repeats within the span (``place``).
    """
    seen, axis = _sort_and_deduplicate(seen)
    begin, end = _find_dense_ranges(axis, seen["minhash"], stretch, threshold)
    span = np.repeat(np.arange(len(begin)), end - begin)
    member_idx = concat_ranges(begin, end - begin)
    rows = take(seen, member_idx, "doc_id", "version", "center", "minhash", "holders")
    is_duplicate = _flag_first_and_last(span, rows["minhash"])[0] == 0
    min_distinct = stretch - np.bincount(span[is_duplicate], minlength=len(begin))
    return rows | {
        "span": span,
        "start": seen["center"][begin][span],
        "stop": seen["center"][end - 1][span] + 1,
        "needs": np.ceil(threshold * min_distinct - _TOLERANCE).astype(np.int64)[span],
        "place": rows["center"] - np.cumsum(is_duplicate),
    }


def find_source_candidates(
    recurring: Columns, stretch: int, threshold: float
) -> Columns:
    """Annotate each shingle with the statistics used to prune and rank candidate sources.

    ``offers`` is the maximum number of shingles that a surrounding source passage can match.
    Sources with the same ``context`` differ only in unmatched shingles. ``lowest`` and ``highest``
    bound the shingle's position in its ``family``. A span's ``typical`` score increases with the
    document frequency of its shingles and decreases with insertions.
    """
    recurring, axis = _sort_and_deduplicate(recurring)
    begin, end = _find_dense_ranges(axis, recurring["minhash"], 1, threshold)
    span = np.repeat(np.arange(len(begin)), end - begin)
    offset_in_span = (axis - axis[begin][span]).view(np.uint64)
    digests = np.add.reduceat(
        mix64(recurring["minhash"].view(np.uint64) ^ mix64(offset_in_span)), begin
    )
    first, last = _recurrences(span, recurring["minhash"], axis, stretch)
    family, position = _assign_families(recurring, span, begin)
    typicality = np.bincount(
        span, np.log2(recurring["holders"]) * np.where(mark_run_starts(position), 1, -1)
    )
    return {
        "minhash": recurring["minhash"][first],
        "family": family[span[first]],
        "source_id": recurring["doc_id"][first],
        "source_center": recurring["center"][first],
        "source_extent": axis[last] - axis[first],
        "holders": recurring["holders"][first],
        "offers": (end - begin)[span[first]],
        "context": (digests[span] + offset_in_span)[first].view(np.int64),
        "typical": typicality.astype(np.int64)[span[first]],
        "lowest": position[first],
        "highest": position[last],
    }


def with_latest_starts(
    spans: Columns, cuts: Columns, stretch: int, shingle_words: int
) -> Columns:
    """Add the ``latest`` start of a passage that ends at each shingle and has an uncovered word."""
    is_span_start = mark_run_starts(spans["span"])
    text_idx, cut_text_idx = _factorize_keys(
        ["doc_id", "version"], take(spans, is_span_start), cuts
    )
    text_offset = text_idx[np.cumsum(is_span_start) - 1] * GROUP_STRIDE
    uncovered = (
        _nearest_kept(
            text_offset + spans["center"] + shingle_words - 1, cut_text_idx, cuts
        )[0]
        - text_offset
    )
    return spans | {"latest": np.minimum(uncovered, spans["center"] + 1 - stretch)}


def filter_by_similarity_bound(
    spans: Columns, threshold: float, rows: np.ndarray | None = None
) -> np.ndarray:
    """Filter ``rows`` (default: all) to those in a passage that has an uncovered word and would meet
    the threshold if a source matched all of ``rows`` and no other shingle in the span.

    A passage starts and ends on a match. Its source contains at least the matched shingles and,
    when family positions are available, as many shingles as lie between the endpoints' positions.
    """
    rows = np.arange(len(spans["span"])) if rows is None else rows
    position = spans["place"][rows]
    rows = _rows_in_viable_passages(spans, rows, 1 / threshold, position, position + 1)
    if "lowest" not in spans:
        return rows
    position, lowest, highest = (
        spans[name][rows] for name in ("place", "lowest", "highest")
    )
    return _rows_in_viable_passages(
        spans, rows, 1 + 1 / threshold, position + highest, position + lowest + 2
    )


def prefix_filter_mask(spans: Columns, threshold: float) -> np.ndarray:
    """Select each span's rarest shingles until no passage passes :func:`filter_by_similarity_bound`
    without them. Every source that could remove another word therefore contains a selected shingle.
    Additional cuts can only shrink the selection."""
    sort_idx = np.lexsort((spans["minhash"], spans["holders"], spans["span"]))
    is_span_start = mark_run_starts(spans["span"])
    doc_freq = spans["holders"][sort_idx] * (
        is_span_start | mark_run_starts(spans["minhash"][sort_idx])
    )
    cum_freq = np.cumsum(doc_freq)
    cum_freq -= np.maximum.accumulate((cum_freq - doc_freq) * is_span_start)
    # Each step doubles the cumulative document frequency of the selected shingles.
    sorted_steps = np.cumsum(
        is_span_start | mark_run_starts(np.frexp(cum_freq // _FEW_HOLDERS)[1])
    )
    row_steps = np.empty_like(sort_idx)
    row_steps[sort_idx] = sorted_steps - np.maximum.accumulate(
        sorted_steps * is_span_start
    )
    mask = np.zeros(len(row_steps), bool)
    rows = None
    step = 0
    while len(rows := filter_by_similarity_bound(spans, threshold, rows)):
        in_step = row_steps[rows] == step
        mask[rows[in_step]] = True
        rows, step = rows[~in_step], step + 1
    return mask


def select_probes(spans: Columns, stretch: int, threshold: float) -> Columns:
    """Return the shingles selected by :func:`prefix_filter_mask`, collapsing nearby occurrences of
    the same shingle into one row with an ``extent``."""
    spans = take(spans, prefix_filter_mask(spans, threshold))
    first, last = _recurrences(
        spans["span"], spans["minhash"], spans["center"], stretch
    )
    probes = take(
        spans, first, "doc_id", "center", "minhash", "family", "start", "stop", "needs"
    )
    return probes | {"extent": spans["center"][last] - spans["center"][first]}


def take(rows: Columns, indexer: np.ndarray, *names: str) -> Columns:
    """Select rows by index or boolean mask from the named columns (default: all columns)."""
    return {name: rows[name][indexer] for name in names or rows}


def _rows_in_viable_passages(
    spans: Columns,
    rows: np.ndarray,
    match_weight: float,
    start_pos: np.ndarray,
    stop_pos: np.ndarray,
) -> np.ndarray:
    """Return the ``rows`` in passages with an uncovered word and ``matches * match_weight >= length``.
    A passage's length is ``stop_pos`` at its last row minus ``start_pos`` at its first.
    """
    index = np.arange(len(rows))
    is_span_start = mark_run_starts(spans["span"][rows])
    span_starts = np.flatnonzero(is_span_start)
    span = np.cumsum(is_span_start) - 1
    start_score = match_weight * index - start_pos
    end_score = match_weight * (index + 1) - stop_pos
    # Shift each span's scores below those of all earlier spans so passages cannot cross spans.
    max_score = np.maximum.reduceat(np.maximum(start_score, end_score), span_starts)
    bias = (
        max_score
        + offsets(
            np.ceil(max_score - np.minimum.reduceat(start_score, span_starts)) + 1
        )[:-1]
    )[span]
    first = np.searchsorted(
        np.maximum.accumulate(bias - start_score), bias - end_score - _TOLERANCE
    )
    start = spans["center"][rows[np.minimum(first, index)]]
    first[(first > index) | (start > spans["latest"][rows])] = len(rows)
    return rows[np.minimum.accumulate(first[::-1])[::-1] <= index]


def _assign_families(
    rows: Columns, span: np.ndarray, span_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each span's family key and each shingle's position within that family.

    The key combines the reference text, where most of the span's shingles first occur together,
    with roughly how much of that text the span omits. Positions are aligned to the reference text
    and skip insertions and repeats, so they never overestimate the distinct shingles between two rows.
    """
    is_first = _flag_first_and_last(span, rows["minhash"])[0]
    position = rows["center"] - np.cumsum(1 - is_first)
    shift = rows["source_center"] - position
    anchor = _most_frequent_alignment(span, rows["source_id"], shift)
    (aligned,) = np.nonzero(
        is_first & (rows["source_id"] == rows["source_id"][anchor][span])
    )
    shift_deltas = np.zeros_like(shift)
    shift_deltas[aligned] = np.diff(shift[aligned], prepend=0) * ~mark_run_starts(
        span[aligned]
    )
    deletion_bucket = np.frexp(
        np.add.reduceat(np.maximum(shift_deltas, 0), span_starts)
    )[1]
    family = mix64(
        mix64(rows["source_id"][anchor].view(np.uint64))
        + deletion_bucket.astype(np.uint64)
    )
    position += np.cumsum(np.minimum(shift_deltas, 0))
    position += (rows["source_center"] - position)[anchor][span] + span * GROUP_STRIDE
    return (
        family.view(np.int64),
        np.minimum.accumulate(position[::-1])[::-1] - span * GROUP_STRIDE,
    )


def _most_frequent_alignment(
    span: np.ndarray, source: np.ndarray, shift: np.ndarray
) -> np.ndarray:
    """Return, for each span, the index of a row with its most frequent ``(source, shift)`` pair."""
    runs = np.flatnonzero(
        mark_run_starts(span) | mark_run_starts(source) | mark_run_starts(shift)
    )
    sort_idx = np.lexsort((shift[runs], source[runs], span[runs]))
    runs, lengths = runs[sort_idx], np.diff(runs, append=len(span))[sort_idx]
    starts = np.flatnonzero(
        mark_run_starts(span[runs])
        | mark_run_starts(source[runs])
        | mark_run_starts(shift[runs])
    )
    runs = runs[starts]
    lengths = np.add.reduceat(lengths, starts)
    return runs[np.lexsort((-lengths, span[runs]))][mark_run_starts(span[runs])]


def _flag_first_and_last(group: np.ndarray, hashes: np.ndarray) -> list[np.ndarray]:
    """Return two 0/1 arrays flagging the first and last occurrence of each shingle per group."""
    endpoints = _recurrences(group, hashes, np.arange(len(group)), len(group))
    return [np.bincount(rows, minlength=len(group)) for rows in endpoints]


def _recurrences(
    group: np.ndarray, hashes: np.ndarray, axis: np.ndarray, max_gap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last row index of each chain of equal shingles within a group.
    Consecutive occurrences in a chain are at most ``max_gap`` apart."""
    keys = mix64(group.view(np.uint64)) ^ hashes.view(np.uint64)
    sort_idx = np.argsort(keys)
    is_new_key = mark_run_starts(keys[sort_idx])
    # Most shingles occur only once in their group and can skip the second sort.
    sort_idx = sort_idx[~(is_new_key & np.roll(is_new_key, -1))]
    sort_idx = sort_idx[np.lexsort((axis[sort_idx], hashes[sort_idx], group[sort_idx]))]
    exceeds_gap = np.diff(axis[sort_idx], prepend=0) > max_gap
    is_chain_start = (
        mark_run_starts(group[sort_idx])
        | mark_run_starts(hashes[sort_idx])
        | exceeds_gap
    )
    last = np.arange(len(axis))
    last[sort_idx[is_chain_start]], last[sort_idx[~is_chain_start]] = (
        sort_idx[np.roll(is_chain_start, -1)],
        -1,
    )
    first = np.flatnonzero(last >= 0)
    return first, last[first]


def _find_dense_ranges(
    axis: np.ndarray, hashes: np.ndarray, min_length: int, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return disjoint index ranges into the sorted positions ``axis``. They cover every span of at
    least ``min_length`` in which the given shingles make up at least ``threshold`` of the distinct
    shingles. Shingles at positions missing from ``axis`` are assumed to be unique."""
    index = np.arange(len(axis))
    is_first, is_last = _flag_first_and_last(axis // GROUP_STRIDE, hashes)
    # Count each shingle at its first occurrence in the text, and add slack for spans that start later.
    slack = (1 - threshold) * (np.cumsum(is_first - is_last) + is_last)
    gaps = np.minimum(
        np.diff(axis, prepend=axis[:1] - 1) - 1, int(2 * len(axis) / threshold) + 2
    )
    score = (1 - threshold) * np.cumsum(is_first) - threshold * np.cumsum(gaps)
    reverse_cummax = np.maximum.accumulate(score[::-1])
    last = len(axis) - 1 - np.searchsorted(reverse_cummax, score - slack - _TOLERANCE)
    has_min_length = axis[last] - axis + 1 >= min_length
    begin, last = _merge_intervals(index[has_min_length], last[has_min_length])
    return begin, last + 1


def _merge_intervals(
    start: np.ndarray, stop: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or touching intervals and return them sorted by start."""
    sort_idx = np.argsort(start)
    start = start[sort_idx]
    max_stop = np.maximum.accumulate(stop[sort_idx])
    is_new_interval = np.append(True, start[1:] > max_stop[:-1])[: len(start)]
    return start[is_new_interval], max_stop[np.roll(is_new_interval, -1)]


def _nearest_kept(
    positions: np.ndarray, row: np.ndarray, cuts: Columns
) -> tuple[np.ndarray, ...]:
    """Locate the nearest uncovered word at or before each position, and at or after it."""
    start, stop = _merge_intervals(
        *(np.append(-1, row * GROUP_STRIDE + cuts[name]) for name in ("start", "stop"))
    )
    cut_idx = np.searchsorted(start, positions, "right") - 1
    is_covered = positions < stop[cut_idx]
    return np.where(is_covered, start[cut_idx] - 1, positions), np.where(
        is_covered, stop[cut_idx], positions
    )


def _factorize_keys(keys: list[str], *tables: Columns) -> list[np.ndarray]:
    """Encode the composite ``keys`` as integer codes that are consistent across all tables."""
    columns = [np.concatenate([table[key] for table in tables]) for key in keys]
    is_run_start = np.any([mark_run_starts(column) for column in columns], axis=0)
    columns = [column[is_run_start] for column in columns]
    sort_idx = np.lexsort(columns)
    codes = np.empty(len(sort_idx), np.int64)
    codes[sort_idx] = np.cumsum(
        np.any([mark_run_starts(column[sort_idx]) for column in columns], axis=0)
    )
    codes = codes[np.cumsum(is_run_start) - 1]
    return np.split(codes, offsets([len(table[keys[0]]) for table in tables])[1:-1])


def _sort_and_deduplicate(rows: Columns) -> tuple[Columns, np.ndarray]:
    """Sort and deduplicate rows by text and position. Also return their positions on a global axis."""
    (text_idx,) = _factorize_keys(["doc_id", "version"], rows)
    axis, unique_idx = np.unique(
        text_idx * GROUP_STRIDE + rows["center"], return_index=True
    )
    return take(rows, unique_idx), axis
