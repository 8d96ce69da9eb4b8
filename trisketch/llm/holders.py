"""Hash occurrence lookups and candidate pruning for passage deduplication.

Source spans that have the same alignment to the same earlier text form a *family*. Its *profile*
is the union of its members' shingles, each with its minimum and maximum position. The profile's
similarity to a passage is an upper bound for every member, so one comparison can prune a whole
group of near-duplicates. How spans are grouped affects only how much is pruned, never the results.

Each function processes one bucket of records, partitioned either by document or by hash.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from trisketch.llm.compact_windows import Columns, mark_run_starts
from trisketch.llm.open_stretches import take, filter_by_similarity_bound
from trisketch.llm.words import offsets, concat_ranges

# Per-column aggregation functions for merging records with the same hash.
_MERGE_FUNCTIONS = {
    "holders": np.add,
    "lowest": np.minimum,
    "highest": np.maximum,
    "offers": np.maximum,
}

# Approximate number of shingles per chunk when comparing spans with family profiles.
_CHUNK_SHINGLES = 1 << 17


def find_first_occurrences(windows: Columns) -> Columns:
    """Return one row per ``minhash`` with its occurrence count (``holders``) and first position."""
    positions = {"source_id": windows["doc_id"], "source_center": windows["center"]}
    counts = {
        "minhash": windows["minhash"],
        "holders": np.ones_like(windows["minhash"]),
    }
    return _merge_by_key(positions | counts)[0]


def recurring(partial: Columns) -> Columns:
    """Merge the per-bucket results of :func:`find_first_occurrences` and route each duplicated
    hash back to the buckets that contain it."""
    merged, inverse = _merge_by_key(partial)
    is_duplicate = merged["holders"][inverse] > 1
    return take(merged, inverse[is_duplicate]) | {"to": partial["sender"][is_duplicate]}


def with_origins(windows: Columns, known: Columns) -> Columns:
    """Inner-join ``windows`` to the ``known`` first occurrences on ``minhash``."""
    window_idx, known_idx = inner_join_indices(windows["minhash"], known["minhash"])
    return take(windows, window_idx) | take(
        known, known_idx, "holders", "source_id", "source_center"
    )


def later(rows: Columns) -> Columns:
    """Keep the rows that come after their source, ordered by document id and then position."""
    later_in_doc = (rows["doc_id"] == rows["source_id"]) & (
        rows["center"] > rows["source_center"]
    )
    return take(rows, (rows["doc_id"] > rows["source_id"]) | later_in_doc)


def build_family_profiles(sources: Columns) -> Columns:
    """Aggregate one bucket's ``sources`` into partial family profiles."""
    return _merge_by_key(sources | {"holders": np.ones_like(sources["minhash"])})[0]


def gathered(partial: Columns) -> Columns:
    """Sort the partial profiles by ``minhash``, recording each row's source bucket as ``home``."""
    return take(partial | {"home": partial["sender"]}, np.argsort(partial["minhash"]))


def families_holding(partial: Columns, asked: Columns) -> Columns:
    """Look up the families that contain each shingle in ``asked`` with ``offers >= needs``, and
    route them to the requesting bucket."""
    merged = _merge_by_key(
        take(partial, semi_join_indices(partial["minhash"], asked["minhash"]))
    )[0]
    request_idx, profile_idx = inner_join_indices(asked["minhash"], merged["minhash"])
    is_eligible = merged["offers"][profile_idx] >= asked["needs"][request_idx]
    responses = take(
        merged, profile_idx[is_eligible], "minhash", "family", "offers", "source_id"
    )
    return responses | {"to": asked["sender"][request_idx[is_eligible]]}


def outlined(partial: Columns, asked: Columns) -> Columns:
    """Route the merged profile record for each key in ``asked`` to the requesting bucket."""
    merged = _merge_by_key(
        take(partial, semi_join_indices(keys(partial), asked["key"]))
    )[0]
    request_idx, profile_idx = inner_join_indices(asked["key"], keys(merged))
    return take(merged, profile_idx) | {"to": asked["sender"][request_idx]}


def forwarded(partial: Columns, asked: Columns) -> Columns:
    """Route each key in ``asked`` to the buckets that contain it."""
    profile_keys = keys(partial)
    matched_idx = semi_join_indices(profile_keys, asked["key"])
    return {"key": profile_keys[matched_idx], "to": partial["home"][matched_idx]}


def holding(asked: Columns, sources: Columns) -> Columns:
    """Semi-join ``sources`` to the keys in ``asked`` and drop the profile position bounds."""
    col_names = (name for name in sources if name not in ("lowest", "highest"))
    return take(sources, semi_join_indices(keys(sources), asked["key"]), *col_names)


def join_spans_to_families(spans: Columns, families: Columns) -> Iterator[Columns]:
    """Yield each span's shingles, in chunks, once per eligible family containing one of its probes.
    Each (span, family) pair gets its own ``span`` id, and ``row`` indexes the input shingle.
    """
    probes = take(spans, spans["probe"] > 0)
    probe_idx, family_idx = inner_join_indices(probes["minhash"], families["minhash"])
    is_eligible = families["offers"][family_idx] >= probes["needs"][probe_idx]
    is_eligible &= families["source_id"][family_idx] <= probes["doc_id"][probe_idx]
    span_ids = probes["span"][probe_idx[is_eligible]]
    family_ids = families["family"][family_idx[is_eligible]]
    order = np.lexsort((family_ids, span_ids))
    unique_idx = order[
        mark_run_starts(span_ids[order]) | mark_run_starts(family_ids[order])
    ]
    span_ids = span_ids[unique_idx]
    family_ids = family_ids[unique_idx]
    starts = np.searchsorted(spans["span"], span_ids)
    sizes = np.searchsorted(spans["span"], span_ids, "right") - starts
    chunk_starts = np.flatnonzero(
        mark_run_starts(offsets(sizes)[:-1] // _CHUNK_SHINGLES)
    )
    for chunk in np.split(np.arange(len(span_ids)), chunk_starts[1:]):
        pair_idx = np.repeat(chunk, sizes[chunk])
        row_idx = concat_ranges(starts[chunk], sizes[chunk])
        yield {
            "row": row_idx,
            "minhash": spans["minhash"][row_idx],
            "span": pair_idx,
            "family": family_ids[pair_idx],
        }


def filter_viable_matches(
    spans: Columns, families: Columns, profiles: Columns, threshold: float
) -> Columns:
    """Return the matching shingles of each (span, family) pair, keeping only passages where a
    match with a family member could still remove a word."""

    def match_chunk(shingles: Columns) -> Columns:
        lookup_keys = keys(shingles)
        profile_idx = profile_keys.searchsorted(lookup_keys)
        is_match = profile_keys.take(profile_idx, mode="clip") == lookup_keys
        span_rows = take(spans, shingles["row"][is_match]) | take(
            shingles, is_match, "span", "family"
        )
        matches = later(span_rows | take(profiles, profile_idx[is_match]))
        return take(matches, filter_by_similarity_bound(matches, threshold))

    profile_keys, unique_idx = np.unique(keys(profiles), return_index=True)
    profiles = take(
        profiles,
        unique_idx,
        "holders",
        "lowest",
        "highest",
        "source_id",
        "source_center",
    )
    return concat_tables(map(match_chunk, join_spans_to_families(spans, families)))


def keys(rows: Columns) -> np.ndarray:
    """Return each row's join key: its ``minhash``, XORed with ``family`` if that column exists."""
    return rows["minhash"] ^ rows["family"] if "family" in rows else rows["minhash"]


def inner_join_indices(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right indices of all pairs of equal values, ordered by left index."""
    right_order = np.argsort(right)
    left_order = np.argsort(left)
    left, right = left[left_order], right[right_order]
    starts, ends = np.empty((2, len(left)), np.int64)
    starts[left_order], ends[left_order] = right.searchsorted(left), right.searchsorted(
        left, "right"
    )
    return (
        np.repeat(np.arange(len(left)), ends - starts),
        right_order[concat_ranges(starts, ends - starts)],
    )


def semi_join_indices(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the indices of the values in ``left`` that also occur in ``right``."""
    return inner_join_indices(left, distinct(right))[0]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in sorted order."""
    values = np.sort(values)
    return values[mark_run_starts(values)]


def concat_tables(tables: Iterable[Columns]) -> Columns:
    """Concatenate one or more tables with the same columns."""
    tables = list(tables)
    return {
        name: np.concatenate([table[name] for table in tables]) for name in tables[0]
    }


def _merge_by_key(rows: Columns) -> tuple[Columns, np.ndarray]:
    """Aggregate by key, keeping the earliest source. Also return each input row's group index."""
    hashes = keys(rows)
    order = np.argsort(hashes)
    is_group_start = mark_run_starts(hashes[order])
    group_starts = np.flatnonzero(is_group_start)
    group_ids = np.cumsum(is_group_start) - 1
    merged = take(
        rows,
        order[group_starts],
        *(name for name in ("minhash", "family") if name in rows)
    )
    for name, merge_func in _MERGE_FUNCTIONS.items():
        if name in rows:
            merged[name] = merge_func.reduceat(rows[name][order], group_starts)
    source_ids = rows["source_id"][order]
    centers = rows["source_center"][order]
    merged["source_id"] = np.minimum.reduceat(source_ids, group_starts)
    centers[source_ids != merged["source_id"][group_ids]] = np.iinfo(np.int64).max
    merged["source_center"] = np.minimum.reduceat(centers, group_starts)
    inverse = np.empty_like(order)
    inverse[order] = group_ids
    return merged, inverse
