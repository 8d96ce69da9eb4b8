"""Substring deduplication: remove exact and near duplicates of earlier passages.

1. Compute compact windows for every text under several min-hash functions.
2. Join each window to the first occurrence of its min-hash. This takes one aggregation and one
   lookup, and avoids a pairwise self-join within a group of duplicates.
3. Emit a candidate pair of regions wherever enough windows with the same source overlap, and verify
   the candidates against the texts.
4. The first occurrence may contain only part of a passage, so shingle the spans that still have
   uncovered words, along with all occurrences of their min-hashes. Find exact duplicates among them
   by hashing each stretch (a run of shingles of the minimum passage length).
5. Compare the remaining spans with the profile of each family of sources, which prunes a whole
   group of near duplicates at once. Only where a member could remove a word, verify the occurrences
   of the rarest shingles, more in each pass, until no such word or no source remains.
6. Remove the verified passages.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache, partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trisketch import settings
from trisketch.errors import require_positive
from trisketch.llm import compact_windows as windowing
from trisketch.llm import holders, open_stretches
from trisketch.llm.buckets import (
    pack_bucket_rows,
    map_buckets_without_shuffle,
    map_buckets,
)
from trisketch.llm.compact_windows import Columns, mark_run_starts
from trisketch.llm.frames import (
    checkpoint,
    iter_chunk_slices,
    apply_chunked_udf,
    document_key,
    unnest_rows,
    use_small_batches,
    to_utf8_bytes,
    left_join_lookup,
)
from trisketch.llm.open_stretches import take
from trisketch.llm.passage_checks import (
    ShingledText,
    longest_first,
    verify_regions,
    drop_covered_passages,
)
from trisketch.llm.words import WordHashes, hash_texts, concat_ranges, shingles
from trisketch.operators.skew import find_hot_keys, lookup_join, salted_join
from trisketch.sources.scratch import MaterializedTable

_CANDIDATE = (
    "doc_id long, start long, stop long, source_id long, source_start long, source_stop long,"
    " shift long"
)
_SPAN = "doc_id long, start long, stop long"
_PROBE = (
    "doc_id long, center long, minhash long, family long, start long, stop long, needs long,"
    " extent long"
)
_SOURCE = (
    "minhash long, family long, source_id long, source_center long, source_extent long,"
    " holders long, offers long, context long, typical long"
)
_PASSAGE = (
    "struct<start: int, stop: int, source_id: bigint, source_start: int, source_stop: int,"
    " similarity: double>"
)
_PASSAGES = f"passages array<{_PASSAGE}>"
_FINDS = f"doc_id long, version long, finds array<struct<rank: array<long>, passage: {_PASSAGE}>>"
_RESULT = f"text binary, n_words bigint, n_removed_words bigint, {_PASSAGES}"
_WORD_AND_SPACE = re.compile(rb"\S+\s*")

# Maximum documents per tile, and approximate maximum candidates per document in a tile.
_TILE_DOCUMENTS = 32
_TILE_CANDIDATES = 128

# Each call processes about ``taskRows`` times this many bytes of text.
_BYTES_PER_ROW = 16

# Approximate growth factor of the number of sources checked in each pass.
_GROWTH = 32


@dataclass(frozen=True)
class PassageSearchConfig:
    """A passage of at least ``min_words`` words is a duplicate if its shingle set has a Jaccard
    similarity of at least ``threshold`` to an earlier passage. It is checked if ``min_votes`` of
    ``n_hashes`` min-hashes match that passage, regardless of where else they occur. With the
    defaults, this holds for 99.8% of passages right at the threshold."""

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    n_hashes: int = 6
    min_votes: int = 2

    def __post_init__(self):
        require_positive(shingle_words=self.shingle_words, min_votes=self.min_votes)
        if (
            self.stretch < 1
            or self.n_hashes < self.min_votes
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(f"no passage can satisfy {self}")

    @property
    def stretch(self) -> int:
        """Number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1


def remove_repeated_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return every row with duplicate passages removed from its ``text``.

    The first occurrence is kept, ordered by ``doc_id`` and then position, so duplicates within a
    document are removed too. Matching ignores case and whitespace. Adds ``n_words`` (before
    removal), ``n_removed_words``, and ``passages``: ``(start, stop, source_id, source_start,
    source_stop, similarity)``, with word offsets into the original texts.

    Null, empty and short texts, and rows with a null id, are returned unchanged. Rows with the same
    id are treated as versions of one document, so a repeated row is not a duplicate of itself.
    """
    use_small_batches(docs.sparkSession)
    texts = (
        docs.select(document_key().alias("key"), to_utf8_bytes().alias("text"))
        .selectExpr("key.doc_id", "key.digest AS version", "text")
        .where("doc_id IS NOT NULL")
    )
    found = _search(texts, search)
    passages_by_doc = (
        _union(found)
        .groupBy(F.expr("struct(doc_id, version AS digest) AS key"))
        .agg(F.flatten(F.collect_list("passages")).alias("found"))
    )
    joined = left_join_lookup(
        docs, document_key(), passages_by_doc, sum(map(_size, found))
    )
    removal_result = apply_chunked_udf(
        _remove_passages, _RESULT, to_utf8_bytes("row.text"), F.col("found")
    )
    return unnest_rows(
        joined.withColumn("cut", removal_result),
        text=F.coalesce(F.col("cut.text").cast("string"), "row.text"),
        **{
            name: F.col("cut")[name]
            for name in ("n_words", "n_removed_words", "passages")
        },
    )


@dataclass(frozen=True)
class _BucketPartitioner:
    """Partitions documents and hashes into ``count`` buckets of about ``taskRows`` records. Each
    document bucket emits a hash only once, so very common hashes do not cause task skew.
    """

    count: int

    def of_documents(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            "bucket", F.expr(f"pmod(xxhash64(doc_id), {self.count})")
        )

    def by_hash(self, records: Columns) -> Columns:
        # The lowest bit of a window's min-hash is always set.
        return records | {"to": (records["minhash"] >> 1) % self.count}

    def keys_of(self, shingles: Columns) -> Columns:
        """Return one ``key`` per distinct (shingle, family), routed to the shingle's bucket."""
        keys, first_indices = np.unique(holders.keys(shingles), return_index=True)
        return {"key": keys, "to": self.by_hash(shingles)["to"][first_indices]}


def _search(texts: DataFrame, search: PassageSearchConfig) -> list[MaterializedTable]:
    """Find duplicate passages and return one :func:`_verified` table per pass."""

    def find_candidate_regions(windows: Columns) -> Columns:
        return windowing.candidate_regions(
            holders.later(windows), search.stretch, search.min_votes
        )

    def find_sources(recurring: Columns) -> Columns:
        return open_stretches.find_source_candidates(
            recurring, search.stretch, search.threshold
        )

    max_task_rows = settings.max_task_rows(texts.sparkSession)
    buckets = _BucketPartitioner(
        1 + _total_text_bytes(texts) // (_BYTES_PER_ROW * max_task_rows)
    )
    windows = pack_bucket_rows(
        partial(_windows, search), buckets.of_documents(texts.drop("version"))
    )
    shared_windows = _with_first_occurrences(windows, buckets)
    found = [
        _verified(
            map_buckets_without_shuffle(
                find_candidate_regions, shared_windows.rows, schema=_CANDIDATE
            ),
            texts,
            search,
        )
    ]

    candidate_texts = _find_candidate_texts(
        texts, shared_windows, found, buckets, search
    )
    shared_windows.release()
    if candidate_texts.count:
        buckets = _BucketPartitioner(
            1 + candidate_texts.metrics["n_shingles"] // max_task_rows
        )
        occurrences = pack_bucket_rows(
            partial(_shingle_bucket, search), buckets.of_documents(candidate_texts.rows)
        )
        recurring = _with_first_occurrences(occurrences, buckets)
        texts = candidate_texts.rows.drop("spans")
        found.append(_find_exact_duplicates(recurring, texts, found, buckets, search))
        cuts = buckets.of_documents(_explode_passages(found))
        spans = checkpoint(
            map_buckets(
                partial(_find_uncovered_spans, search), recurring.rows, rows=cuts
            )
        )
        sources = (
            checkpoint(map_buckets_without_shuffle(find_sources, recurring.rows))
            if spans.count
            else None
        )
        recurring.release()
        if sources is not None:
            found += _find_near_duplicates(
                spans, sources, texts, found, buckets, search
            )
            sources.release()
        spans.release()
    candidate_texts.release()
    return found


def _find_candidate_texts(
    texts: DataFrame,
    shared_windows: MaterializedTable,
    found: list[MaterializedTable],
    buckets: _BucketPartitioner,
    search: PassageSearchConfig,
) -> MaterializedTable:
    """Return texts that share min-hashes with an uncovered stretch, with the matching ``spans``."""

    def flag_uncovered_hashes(windows: Columns, cuts: Columns) -> Columns:
        thresholds = search.min_words, search.min_votes
        uncovered = open_stretches.uncovered_minhashes(
            holders.later(windows), cuts, *thresholds
        )["minhash"]
        hashes = holders.distinct(windows["minhash"])
        return buckets.by_hash(
            {"minhash": hashes, "open": np.isin(hashes, uncovered, True)}
        )

    def filter_uncovered_hashes(hashes: Columns) -> Columns:
        indices = holders.semi_join_indices(
            hashes["minhash"], hashes["minhash"][hashes["open"] > 0]
        )
        return {"minhash": hashes["minhash"][indices], "to": hashes["sender"][indices]}

    def find_matching_spans(uncovered: Columns, windows: Columns) -> Columns:
        windows = take(
            windows, holders.semi_join_indices(windows["minhash"], uncovered["minhash"])
        )
        return open_stretches.spans_with_min_votes(
            windows, search.stretch, search.min_votes
        )

    # Windows have no version, so treat documents with multiple versions as entirely uncovered.
    cuts = (
        _union(found)
        .groupBy("doc_id")
        .agg(
            F.expr("min(version) = max(version) AS alone"),
            F.first("passages").alias("passages"),
        )
        .where("alone")
        .selectExpr("doc_id", "inline(passages)")
    )
    hashes = map_buckets(
        flag_uncovered_hashes, shared_windows.rows, rows=buckets.of_documents(cuts)
    )
    uncovered = map_buckets(filter_uncovered_hashes, hashes)
    spans = checkpoint(
        map_buckets(find_matching_spans, uncovered, shared_windows.rows, schema=_SPAN)
    )
    spans_by_doc = spans.rows.groupBy("doc_id").agg(
        F.expr("collect_list(array(start, stop)) spans")
    )
    candidate_texts = checkpoint(
        lookup_join(texts, spans_by_doc, ["doc_id"], table_rows=spans.count),
        n_shingles=F.expr(
            "sum(aggregate(spans, 0L, (n, span) -> n + span[1] - span[0]))"
        ),
    )
    spans.release()
    return candidate_texts


def _find_exact_duplicates(
    recurring: MaterializedTable,
    texts: DataFrame,
    found: list[MaterializedTable],
    buckets: _BucketPartitioner,
    search: PassageSearchConfig,
) -> MaterializedTable:
    """Verify each uncovered stretch against its earliest exact match."""

    def find_candidate_regions(duplicates: Columns) -> Columns:
        later_occurrences = holders.later(take(duplicates, duplicates["open"] > 0))
        return open_stretches.exact_match_regions(later_occurrences, search.stretch)

    hash_stretches = partial(
        open_stretches.stretch_hashes,
        stretch=search.stretch,
        min_words=search.min_words,
    )
    cuts = buckets.of_documents(_explode_passages(found))
    duplicates = _with_first_occurrences(
        map_buckets(hash_stretches, recurring.rows, rows=cuts), buckets
    )
    verified = _verified(
        map_buckets_without_shuffle(
            find_candidate_regions, duplicates.rows, schema=_CANDIDATE
        ),
        texts,
        search,
    )
    duplicates.release()
    return verified


def _find_near_duplicates(
    spans: MaterializedTable,
    sources: MaterializedTable,
    texts: DataFrame,
    found: list[MaterializedTable],
    buckets: _BucketPartitioner,
    search: PassageSearchConfig,
) -> list[MaterializedTable]:
    """Verify spans that may still have removable words against all their candidate sources. A span
    skips a family once its profile rules out further removals, even if uncovered words remain.
    """

    def select_probes(matches: Columns, cuts: Columns) -> Columns:
        sizes = search.stretch, search.shingle_words
        matches = open_stretches.with_latest_starts(matches, cuts, *sizes)
        return open_stretches.select_probes(matches, search.stretch, search.threshold)

    # Rounding can reject a passage at the threshold, forcing a check against every source.
    relaxed_search = replace(search, threshold=search.threshold * (1 - 1e-10))
    near_duplicates = []
    matches, selected_sources = _match_family_profiles(spans, sources, buckets, search)
    for pass_index in sorted(selected_sources.metrics["turns"]):
        cuts = buckets.of_documents(_explode_passages(found + near_duplicates))
        probes = checkpoint(
            map_buckets(select_probes, matches.rows, rows=cuts, schema=_PROBE)
        )
        if probes.count:
            candidates = _build_candidate_pairs(
                probes.rows, selected_sources.rows.where(f"turn = {pass_index}"), search
            )
            near_duplicates.append(
                _verified(candidates, texts, relaxed_search if pass_index else search)
            )
        probes.release()
        if not probes.count:
            break
    matches.release()
    selected_sources.release()
    return near_duplicates


def _find_uncovered_spans(
    search: PassageSearchConfig, recurring: Columns, cuts: Columns
) -> Columns:
    """Return the shingles of spans that may still have removable words, with a ``probe`` flag."""
    later_occurrences = holders.later(recurring)
    spans = open_stretches.find_repeat_candidates(
        later_occurrences, search.stretch, search.threshold
    )
    spans = open_stretches.with_latest_starts(
        spans, cuts, search.stretch, search.shingle_words
    )
    spans = take(
        spans, open_stretches.filter_by_similarity_bound(spans, search.threshold)
    )
    return spans | {"probe": open_stretches.prefix_filter_mask(spans, search.threshold)}


def _match_family_profiles(
    spans: MaterializedTable,
    sources: MaterializedTable,
    buckets: _BucketPartitioner,
    search: PassageSearchConfig,
) -> tuple[MaterializedTable, MaterializedTable]:
    """Return viable matches between ``spans`` and family profiles, and the sources to verify."""

    def build_profiles(sources: Columns) -> Columns:
        return buckets.by_hash(holders.build_family_profiles(sources))

    def build_family_requests(spans: Columns) -> Columns:
        probes = take(spans, spans["probe"] > 0, "minhash", "needs")
        order = np.lexsort((probes["needs"], probes["minhash"]))
        return buckets.by_hash(
            take(probes, order[mark_run_starts(probes["minhash"][order])])
        )

    def build_position_requests(families: Columns, spans: Columns) -> Columns:
        requests = holders.concat_tables(
            map(buckets.keys_of, holders.join_spans_to_families(spans, families))
        )
        return take(requests, np.unique(requests["key"], return_index=True)[1])

    def filter_matches(
        positions: Columns, families: Columns, spans: Columns
    ) -> Columns:
        return holders.filter_viable_matches(
            spans, families, positions, search.threshold
        )

    def build_source_requests(matches: Columns) -> Columns:
        prefix_mask = open_stretches.prefix_filter_mask(matches, search.threshold)
        return buckets.keys_of(take(matches, prefix_mask, "minhash", "family"))

    profiles = checkpoint(
        map_buckets(
            holders.gathered, map_buckets_without_shuffle(build_profiles, sources.rows)
        )
    )
    requests = map_buckets_without_shuffle(build_family_requests, spans.rows)
    families = checkpoint(
        map_buckets(holders.families_holding, profiles.rows, requests)
    )
    requests = map_buckets(build_position_requests, families.rows, spans.rows)
    positions = map_buckets(holders.outlined, profiles.rows, requests)
    matches = checkpoint(
        map_buckets(filter_matches, positions, families.rows, spans.rows)
    )
    source_requests = map_buckets(
        holders.forwarded,
        profiles.rows,
        map_buckets_without_shuffle(build_source_requests, matches.rows),
    )
    selected_sources = _deduplicate_sources(
        map_buckets(holders.holding, source_requests, sources.rows, schema=_SOURCE)
    )
    profiles.release()
    families.release()
    return matches, selected_sources


def _deduplicate_sources(sources: DataFrame) -> MaterializedTable:
    """Keep the earliest source per probed shingle and context, and assign it a pass (``turn``).
    In large groups the most typical sources go first, as they leave the least for later passes.
    Sources of a very common shingle are ranked in slices to avoid sorting them in a single task.
    """
    n_slices_sql = f"ceil(holders / {settings.max_task_rows(sources.sparkSession)})"
    window = Window.partitionBy(
        "minhash", "family", F.expr(f"pmod(context, {n_slices_sql})")
    )
    rank = F.row_number().over(
        window.orderBy(F.desc("typical"), "source_id", "source_center")
    )
    pass_index_sql = (
        f"if(holders <= {_GROWTH}, 0, ceil(log({_GROWTH}, rank * {n_slices_sql})))"
    )
    return checkpoint(
        sources.groupBy("minhash", "family", "holders", "context", "offers", "typical")
        .agg(F.expr("min(struct(source_id, source_center, source_extent)) AS earliest"))
        .select("*", "earliest.*")
        .withColumn("rank", rank)
        .select(
            "minhash",
            "family",
            "offers",
            "earliest.*",
            F.expr(pass_index_sql).alias("turn"),
        ),
        turns=F.collect_set("turn"),
    )


def _build_candidate_pairs(
    probes: DataFrame, sources: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Pair each span with every earlier source that contains one of its probes. Probes with the
    same alignment offset, rounded to the nearest stretch, are merged into one candidate.
    """
    hot_keys = find_hot_keys(probes.select("minhash"))
    # A similar source may be longer than the span by this much on either side of a probe.
    margin_sql = f"greatest({search.stretch}, bigint((stop - start) * {1 / search.threshold - 1}D))"
    return (
        salted_join(probes, sources, ["minhash", "family"], "inner", hot_keys)
        .where("offers >= needs")
        .where("source_id < doc_id OR (source_id = doc_id AND source_center < center)")
        .withColumn("shift", F.expr("source_center - center"))
        .groupBy(
            "doc_id",
            "start",
            "stop",
            "source_id",
            F.expr(f"rint(shift / {search.stretch})"),
        )
        .agg(
            F.expr("min(shift - extent) AS lowest"),
            F.expr("max(shift + source_extent) AS highest"),
            F.expr("sum(shift) div count(*) AS shift"),
        )
        .selectExpr(
            "doc_id",
            "start",
            "stop",
            "source_id",
            f"greatest(start + lowest - {margin_sql}, 0) AS source_start",
            f"stop + highest + {margin_sql} AS source_stop",
            "shift",
        )
    )


def _verified(
    regions: DataFrame, texts: DataFrame, search: PassageSearchConfig
) -> MaterializedTable:
    """Verify ``regions`` and return ``(doc_id, version, passages)`` per text with candidates."""
    candidates = checkpoint(regions.distinct())
    blocks = _document_blocks(candidates.rows)
    tiled_candidates = (
        lookup_join(candidates.rows, blocks.rows, ["doc_id"], table_rows=blocks.count)
        .withColumn(
            "tile", F.expr("xxhash64(block, pmod(xxhash64(source_id), slices))")
        )
        .drop("block", "slices")
    )
    tile_doc_ids = checkpoint(
        tiled_candidates.selectExpr(
            "tile", "stack(2, doc_id, source_id) doc_id"
        ).distinct()
    )
    tile_texts = lookup_join(
        texts, tile_doc_ids.rows, ["doc_id"], table_rows=tile_doc_ids.count
    )
    max_task_rows = settings.max_task_rows(texts.sparkSession)
    n_groups = (
        1
        + _total_text_bytes(tile_texts) // (_BYTES_PER_ROW * max_task_rows)
        + candidates.count // max_task_rows
    )
    group_key_sql = f"pmod(tile, {n_groups})"
    schema = StructType.fromDDL(_FINDS)
    arrow_schema = to_arrow_schema(schema)

    def verify_tiles(regions: pa.Table, tile_texts: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            [*_verify_tiles(regions, tile_texts, search)], arrow_schema
        )

    def merge_passages(passage_lists: list[list[dict]]) -> list[tuple]:
        return [(drop_covered_passages(passages),) for passages in passage_lists]

    verified = checkpoint(
        tiled_candidates.groupBy(F.expr(group_key_sql))
        .cogroup(tile_texts.groupBy(F.expr(group_key_sql)))
        .applyInArrow(verify_tiles, schema)
        .groupBy("doc_id", "version")
        .agg(F.expr("sort_array(flatten(collect_list(finds))) AS finds"))
        .withColumn(
            "result",
            apply_chunked_udf(merge_passages, _PASSAGES, F.col("finds.passage")),
        )
        .select("doc_id", "version", "result.passages"),
        n_passages=F.sum(F.size("passages")),
    )
    for table in (candidates, blocks, tile_doc_ids):
        table.release()
    return verified


def _document_blocks(candidates: DataFrame) -> MaterializedTable:
    """Assign documents to blocks, returning ``(doc_id, block, slices)``. A *tile* pairs a block with
    one slice of its sources and receives each text once. Documents with the same earliest source
    tend to share other sources too, so they are grouped into the same blocks."""
    n_slices_sql = (
        f"bigint(pow(2, ceil(log2(ceil(count(*) / {_TILE_CANDIDATES}))))) AS slices"
    )
    block_sql = f"monotonically_increasing_id() div {_TILE_DOCUMENTS} AS block"
    return checkpoint(
        candidates.groupBy("doc_id")
        .agg(F.min("source_id").alias("earliest"), F.expr(n_slices_sql))
        .orderBy("earliest", "slices", "doc_id")
        .selectExpr("doc_id", block_sql, "slices")
    )


def _verify_tiles(
    regions: pa.Table, tile_texts: pa.Table, search: PassageSearchConfig
) -> Iterator[dict]:
    """Yield the verified matches (``finds``) per tile for each text with ``regions``. ``rank`` is
    the order a single tile would produce them in, so the result is independent of the tiling.
    """
    hashes_by_doc = defaultdict(dict)
    keys = zip(tile_texts["doc_id"].to_pylist(), tile_texts["version"].to_pylist())
    distinct_texts = tile_texts.take(
        [*{key: row for row, key in enumerate(keys)}.values()]
    )
    for chunk, shingle_hashes in _iter_shingled_chunks(distinct_texts, search):
        for row, key in enumerate(chunk.select(["doc_id", "version"]).to_pylist()):
            hashes_by_doc[key["doc_id"]][key["version"]] = shingle_hashes.of(row)

    @lru_cache(maxsize=2 * _TILE_CANDIDATES)
    def get_versions(doc_id: int) -> list[ShingledText]:
        return [
            ShingledText(hashes, search.shingle_words)
            for _, hashes in sorted(hashes_by_doc[doc_id].items())
        ]

    batches = regions.sort_by(
        [("tile", "ascending"), ("doc_id", "ascending")]
    ).to_batches(4096)
    rows = (row for batch in batches for row in batch.to_pylist())
    for (_, doc_id), doc_regions in groupby(rows, itemgetter("tile", "doc_id")):
        doc_regions = list(doc_regions)
        for version, shingled_text in zip(
            sorted(hashes_by_doc[doc_id]), get_versions(doc_id)
        ):
            matches = verify_regions(
                shingled_text,
                doc_regions,
                get_versions,
                search.stretch,
                search.threshold,
            )
            ranked_matches = [
                ([*longest_first(region), index], passage)
                for index, (region, passage) in enumerate(matches)
            ]
            yield {"doc_id": doc_id, "version": version, "finds": ranked_matches}


def _union(tables: list[MaterializedTable]) -> DataFrame:
    return reduce(DataFrame.union, (table.rows for table in tables))


def _explode_passages(tables: list[MaterializedTable]) -> DataFrame:
    return _union(tables).selectExpr("doc_id", "version", "inline(passages)")


def _size(verified: MaterializedTable) -> int:
    return max(verified.count, verified.metrics["n_passages"] or 0)


def _total_text_bytes(texts: DataFrame) -> int:
    return texts.selectExpr("coalesce(sum(length(text)), 0)").first()[0]


def _iter_shingled_chunks(
    texts: pa.Table, search: PassageSearchConfig
) -> Iterator[tuple[pa.Table, WordHashes]]:
    """Yield chunks of ``texts`` with their shingle hashes."""
    for chunk in (texts[row_slice] for row_slice in iter_chunk_slices(texts["text"])):
        yield chunk, shingles(hash_texts(chunk["text"]), search.shingle_words)


def _windows(search: PassageSearchConfig, bucket: pa.Table) -> Columns:
    parts = []
    for texts, shingle_hashes in _iter_shingled_chunks(bucket, search):
        for seed in range(search.n_hashes):
            windows = windowing.compact_windows(shingle_hashes, search.stretch, seed)
            parts.append(
                {"doc_id": texts["doc_id"].to_numpy()[windows.pop("row")], **windows}
            )
    return holders.concat_tables(parts)


def _shingle_bucket(search: PassageSearchConfig, bucket: pa.Table) -> Columns:
    parts = []
    for texts, shingle_hashes in _iter_shingled_chunks(bucket, search):
        spans = enumerate(texts["spans"].to_pylist())
        rows, starts, stops = np.array(
            [(row, *span) for row, doc_spans in spans for span in doc_spans]
        ).T
        counts = np.maximum(
            np.minimum(stops, np.diff(shingle_hashes.bounds)[rows]) - starts, 0
        )
        row_indices, centers = np.repeat(rows, counts), concat_ranges(starts, counts)
        columns = {
            name: texts[name].to_numpy()[row_indices] for name in ("doc_id", "version")
        }
        hashes = shingle_hashes.values[
            shingle_hashes.bounds[row_indices] + centers
        ].view(np.int64)
        parts.append(columns | {"center": centers, "minhash": hashes})
    return holders.concat_tables(parts)


def _with_first_occurrences(
    windows: DataFrame, buckets: _BucketPartitioner
) -> MaterializedTable:
    """Return windows whose min-hash recurs, with the document and center of its first occurrence."""

    def find_local_first_occurrences(windows: Columns) -> Columns:
        return buckets.by_hash(holders.find_first_occurrences(windows))

    checkpointed = checkpoint(windows)
    first_occurrences = checkpoint(
        map_buckets(
            holders.recurring,
            map_buckets_without_shuffle(
                find_local_first_occurrences, checkpointed.rows
            ),
        )
    )
    shared_windows = checkpoint(
        map_buckets(holders.with_origins, checkpointed.rows, first_occurrences.rows)
    )
    checkpointed.release()
    first_occurrences.release()
    return shared_windows


def _remove_passages(texts: list[bytes], found: list) -> list[tuple]:
    """Return, per text, the remaining text (null if unchanged), original and removed word counts,
    and removed passages. Passages are removed longest first; fully covered ones are not listed.
    """
    results = []
    for text, verified in zip(texts, found):
        words = text.split()
        if not verified:
            results.append((None, len(words), 0, []))
            continue
        passages, removed = [], np.zeros(len(words), bool)
        for passage in sorted(verified, key=longest_first):
            if not removed[passage["start"] : passage["stop"]].all():
                removed[passage["start"] : passage["stop"]] = True
                passages.append(tuple(passage.values()))
        tokens = zip(_WORD_AND_SPACE.findall(text), removed.tolist())
        indent = text[: len(text) - len(text.lstrip())]
        remaining_text = indent + b"".join(
            token for token, is_removed in tokens if not is_removed
        )
        remaining_text = remaining_text.rstrip() if removed[-1] else remaining_text
        results.append(
            (remaining_text, len(words), int(removed.sum()), sorted(passages))
        )
    return results
