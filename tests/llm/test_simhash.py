import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.helpers import read_table_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    random_words,
    shingle_list,
    text,
    add_conflicting_columns,
    tokenize_words,
)
from trisketch.llm import jobs
from trisketch.llm.golay import fuzzy_keys, nearby_indices, syndromes
from trisketch.llm.simhash import (
    drop_near_duplicates,
    fingerprint_links,
    simhash_components,
)
from trisketch.llm.words import mix64
from trisketch.sources.tables import create_summary_table


def reference_simhash(content):
    words = tokenize_words(content)
    shingles = shingle_list(words, min(3, len(words))) if words else []
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def groups(vertices, edges):
    components = {vertex: frozenset([vertex]) for vertex in vertices}
    for u, v in edges:
        if v not in components[u]:
            merged = components[u] | components[v]
            components.update(dict.fromkeys(merged, merged))
    return components


def pairs_within_distance(fingerprints, distance):
    return {
        (u, v)
        for u in fingerprints
        for v in fingerprints
        if ((u ^ v) % 2**64).bit_count() <= distance
    }


def test_words_decode_to_all_codewords_within_hamming_distance_four():
    messages = np.arange(4096, dtype=np.uint64) << 11
    codewords = messages | syndromes(messages)
    assert np.bitwise_count(codewords[1:]).min() == 7
    words = mix64(np.arange(500, dtype=np.uint64)) >> 41
    for word, indices in zip(words, nearby_indices(words).tolist()):
        distances = np.bitwise_count(codewords ^ word)
        assert indices[0] == distances.argmin()
        assert set(indices) == set(np.flatnonzero(distances <= 4).tolist())


@pytest.mark.parametrize("distance, n_centers", [(0, 5), (1, 50), (2, 50), (3, 1)])
def test_fingerprints_within_hamming_distance_share_a_key(distance, n_centers):
    bit_masks = [1 << bit for bit in range(64)]
    masks = np.array(
        [sum(c) for n in range(distance + 1) for c in combinations(bit_masks, n)], "u8"
    )
    for center in mix64(np.arange(n_centers, dtype=np.uint64)):
        keys, row_indices = fuzzy_keys(center ^ masks, distance)
        assert len(
            np.unique(row_indices[np.isin(keys, keys[row_indices == 0])])
        ) == len(masks)


@pytest.mark.parametrize("distance, crowd", [(2, 1), (2, 4), (2, 1000), (1, 2), (3, 4)])
def test_links_yield_same_connected_components_as_brute_force(spark, distance, crowd):
    rng, fingerprints = random.Random(1), set()
    for size in (2, 5, 20, 120):
        cluster = [rng.getrandbits(64)]
        for _ in range(size):
            flipped_bits = rng.sample(range(64), rng.randint(1, 4))
            cluster.append(rng.choice(cluster) ^ sum(1 << bit for bit in flipped_bits))
        fingerprints.update(value - 2**63 for value in cluster)
    fingerprints_df = create_summary_table(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    links = set(
        map(tuple, fingerprint_links(fingerprints_df, distance, crowd).rows.collect())
    )
    assert links <= pairs_within_distance(fingerprints, distance)
    assert groups(fingerprints, links) == groups(
        fingerprints, pairs_within_distance(fingerprints, distance)
    )


def test_edge_case_rows_and_many_duplicates(spark, tight_limits):
    long_doc = random_words(1, 20_000)
    rows = [(i, "One  two\nthree four") for i in range(100, 150)]
    rows += [
        (1, None),
        (2, ""),
        (3, " \t"),
        (4, "É"),
        (5, "é"),
        (6, "a B"),
        *[(7, "A b")] * 2,
    ]
    rows += [
        (8, text(long_doc)),
        (9, text(long_doc, ["more"])),
        (None, "a b"),
        (None, "alone"),
        (4, "é"),
    ]
    docs_df = add_conflicting_columns(documents(spark, rows))
    result = simhash_components(docs_df).collect()
    assert len(result) == len(rows)
    assert {(r.doc_id, r.fingerprint % 2**64) for r in result} == {
        (doc_id, reference_simhash(content)) for doc_id, content in rows
    }
    duplicates = {
        (r.doc_id, r.component_id) for r in result if r.doc_id != r.component_id
    }
    exact_duplicates = {(i, 100) for i in range(101, 150)}
    assert (
        duplicates
        == {(2, 1), (3, 1), (5, 4), (7, 6), (None, 6), (9, 8)} | exact_duplicates
    )
    deduplicated = drop_near_duplicates(docs_df).sort("doc_id").collect()
    assert [row.doc_id for row in deduplicated] == [None, 1, 4, 4, 6, 8, 100]
    assert_conflicting_columns_preserved(deduplicated)


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_sample_corpus(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    fingerprints = {doc_id: reference_simhash(content) for doc_id, content in rows}
    components = groups(
        fingerprints.values(), pairs_within_distance(fingerprints.values(), 2)
    )
    assert sorted(jobs.near_duplicate_components(spark, sample_dir).collect()) == [
        (
            doc_id,
            f"{fp:016x}",
            min(
                i for i, other_fp in fingerprints.items() if other_fp in components[fp]
            ),
        )
        for doc_id, fp in sorted(fingerprints.items())
    ]
