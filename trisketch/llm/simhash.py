"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and Golay-code fuzzy keys."""

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from trisketch import settings
from trisketch.errors import require_positive
from trisketch.llm.frames import (
    checkpoint,
    apply_chunked_udf,
    document_key,
    unnest_rows,
    to_utf8_bytes,
    left_join_lookup,
)
from trisketch.llm.golay import fuzzy_keys
from trisketch.operators.components import connected_components
from trisketch.operators.skew import lookup_join
from trisketch.sources.scratch import MaterializedTable

SHINGLE_SEED = 42
MAX_DISTANCE = 3


def simhash_components(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_pairwise_size: int = 8,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each input row.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``, and
    ``component_id`` is the smallest id in the connected component. The result is exact;
    ``max_pairwise_size`` only selects how a bucket is searched (see :func:`fingerprint_links`).

    Null texts and texts without words have fingerprint zero and are linked like any other.
    ``component_id`` is null only if every id in the component is null. Duplicate rows are preserved.
    """
    return _assign_component_ids(
        docs, shingle_words, max_distance, max_pairwise_size
    ).select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_pairwise_size: int = 8,
) -> DataFrame:
    """Keep the rows whose id equals their ``component_id`` from :func:`simhash_components`.

    This leaves one document per component. If several of its rows share that id, all are kept.
    """
    duplicates = checkpoint(
        _assign_component_ids(docs, shingle_words, max_distance, max_pairwise_size)
        .filter("NOT key.doc_id <=> component_id")
        .select("key", F.lit(True).alias("later"))
        .distinct()
    )
    flagged = left_join_lookup(docs, document_key(), duplicates.rows, duplicates.count)
    return unnest_rows(flagged.filter("later IS NULL"))


def fingerprint(shingle_words: int = 3, text_col: str = "text") -> Column:
    """Compute SimHash as the bitwise majority of the XXH64 hashes of a text's lowercased shingles.

    Repeated shingles count each time, and a text shorter than a shingle is treated as one shingle.
    """
    require_positive(shingle_words=shingle_words)

    def compute_simhash(text: bytes) -> int:
        words = text.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(SHINGLE_SEED)), "u8"
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])

    return apply_chunked_udf(
        lambda texts: [(compute_simhash(t),) for t in texts],
        "bits bigint",
        to_utf8_bytes(text_col),
    )["bits"]


def fingerprint_links(
    fingerprints: DataFrame, max_distance: int = 2, max_pairwise_size: int = 8
) -> MaterializedTable:
    """Return edges ``(u, v)`` with the same components as all pairs within ``max_distance``.

    Distinct ``fingerprint`` values are bucketed by fuzzy key. Buckets of up to ``max_pairwise_size``
    (``crowd`` in validation errors) members are self-joined and filtered by Hamming distance. Larger
    buckets, caused by big groups of near duplicates, are linked through midpoints at linear cost.
    """
    require_positive(crowd=max_pairwise_size)
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            keys, row_indices = fuzzy_keys(values.view(np.uint64), max_distance)
            yield pa.record_batch(
                {"bucket": keys.view(np.int64), "fingerprint": values[row_indices]}
            )

    bucket_members = (
        fingerprints.select("fingerprint")
        .distinct()
        .repartition(
            settings.parallelism(fingerprints.sparkSession), F.xxhash64("fingerprint")
        )
        .mapInArrow(assign_buckets, "bucket bigint, fingerprint bigint")
    )
    bucket_sizes = checkpoint(
        bucket_members.groupBy("bucket").count().filter("count > 1")
    )
    candidates = checkpoint(
        lookup_join(
            bucket_members, bucket_sizes.rows, ["bucket"], table_rows=bucket_sizes.count
        )
    )
    small_bucket_members = candidates.rows.filter(f"count <= {max_pairwise_size}")
    pairs = small_bucket_members.selectExpr("bucket", "fingerprint AS u").join(
        small_bucket_members.selectExpr("bucket", "fingerprint AS v"), "bucket"
    )
    large_bucket_members = (
        candidates.rows.filter(f"count > {max_pairwise_size}")
        .select("fingerprint")
        .distinct()
    )
    edges = checkpoint(
        pairs.select("u", "v")
        .filter("u < v")
        .union(_link_via_midpoints(large_bucket_members, max_distance))
        .filter(f"bit_count(u ^ v) <= {max_distance}")
        .distinct()
    )
    bucket_sizes.release()
    candidates.release()
    return edges


def _link_via_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Link fingerprints through the Hamming-space midpoints that all close pairs share. Every
    fingerprint around a midpoint is within ``max_distance`` of the smallest one in its inner radius,
    so a star graph centered on that one replaces the pairwise edges."""
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    single_bit_masks = [1 << bit for bit in range(64)]
    masks = np.array(
        [
            sum(bits)
            for n in range(outer_radius + 1)
            for bits in combinations(single_bit_masks, n)
        ],
        "u8",
    )
    return (
        fingerprints.select(
            "fingerprint", F.explode(F.lit(masks.view(np.int64))).alias("mask")
        )
        .groupBy(F.expr("fingerprint ^ mask"))
        .agg(
            F.expr(
                f"min(fingerprint) FILTER (WHERE bit_count(mask) <= {inner_radius}) AS u"
            ),
            F.collect_list("fingerprint").alias("around"),  # at most one per mask
        )
        .filter("size(around) > 1")
        .selectExpr("u", "explode(around) AS v")
        .filter("u != v")
    )


def _assign_component_ids(
    docs: DataFrame, shingle_words: int, max_distance: int, max_pairwise_size: int
) -> DataFrame:
    doc_fingerprints = checkpoint(
        docs.select(
            document_key().alias("key"), fingerprint(shingle_words).alias("fingerprint")
        )
    ).rows
    distinct_fingerprints = checkpoint(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min("key.doc_id").alias("first_id")
        )
    )
    edges = fingerprint_links(
        distinct_fingerprints.rows, max_distance, max_pairwise_size
    )
    components = connected_components(edges.rows)
    vertices = components.rows.withColumnRenamed("vertex", "fingerprint")
    component_members = distinct_fingerprints.rows.join(
        vertices, "fingerprint", "left"
    ).withColumn("component", F.coalesce("component", "fingerprint"))
    component_ids = component_members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    component_lookup = checkpoint(
        lookup_join(
            component_members,
            component_ids,
            ["component"],
            table_rows=distinct_fingerprints.count,
        ).select("fingerprint", "component_id")
    )
    for table in (distinct_fingerprints, edges, components):
        table.release()
    return lookup_join(
        doc_fingerprints,
        component_lookup.rows,
        ["fingerprint"],
        table_rows=component_lookup.count,
    )
