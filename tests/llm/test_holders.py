"""Tests for pruning candidate sources without comparing texts. All test text is synthetic."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import random_words, shingle_list, text
from trisketch.llm import holders, open_stretches, passages
from trisketch.llm.open_stretches import take
from trisketch.llm.words import hash_texts, hash_words

SEARCH = passages.PassageSearchConfig(min_words=9, shingle_words=2, threshold=0.7)


def apply_random_edits(rng, words):
    """Return a copy of ``words`` with random replacements, insertions, deletions and repeats."""
    words = list(words)
    for _ in range(rng.randrange(1, 10)):
        edit_pos = rng.randrange(len(words))
        copy_pos = rng.randrange(len(words))
        replacement = rng.choice(
            [[], [f"edit{rng.randrange(4)}"], words[copy_pos : copy_pos + 4]]
        )
        words[edit_pos : edit_pos + rng.randrange(3)] = replacement
    return words


def has_similar_passage(target, source, word_pos):
    """Check by brute force if a ``target`` passage covering ``word_pos`` is similar to one in ``source``."""
    target, source = (
        shingle_list(words, SEARCH.shingle_words) for words in (target, source)
    )
    matches = [
        (i, j) for i, a in enumerate(target) for j, b in enumerate(source) if a == b
    ]
    for (start, source_start), (end, source_end) in combinations(matches, 2):
        if (
            end + 1 - start >= SEARCH.stretch
            and start <= word_pos < end + SEARCH.shingle_words
        ):
            target_set = set(target[start : end + 1])
            source_set = set(source[source_start : source_end + 1])
            if (
                len(target_set & source_set) / len(target_set | source_set)
                >= SEARCH.threshold
            ):
                return True
    return False


def get_candidate_pairs(texts, word_pos):
    """Return the pairs left to verify when only the word at ``word_pos`` remains in each text."""
    ids = np.arange(len(texts))
    columns = {
        "text": [text(words).encode() for words in texts],
        "spans": [[[0, 99]]] * len(ids),
    }
    shingles = passages._shingle_bucket(
        SEARCH, pa.table({"doc_id": ids, "version": ids, **columns})
    )
    origins = holders.find_first_occurrences(shingles)
    recurring = holders.with_origins(shingles, take(origins, origins["holders"] > 1))
    removed_spans = [
        (i, i, *span) for i in ids for span in [(0, word_pos), (word_pos + 1, 99)]
    ]
    removed_spans = dict(
        zip(("doc_id", "version", "start", "stop"), np.array(removed_spans).T)
    )
    uncovered_spans = passages._find_uncovered_spans(SEARCH, recurring, removed_spans)
    sources = open_stretches.find_source_candidates(
        recurring, SEARCH.stretch, SEARCH.threshold
    )
    profiles = holders.build_family_profiles(sources)
    matches = holders.filter_viable_matches(
        uncovered_spans, profiles, profiles, SEARCH.threshold
    )
    probes = open_stretches.select_probes(matches, SEARCH.stretch, SEARCH.threshold)
    probe_idx, source_idx = holders.inner_join_indices(
        holders.keys(probes), holders.keys(sources)
    )
    return set(
        zip(
            sources["source_id"][source_idx].tolist(),
            probes["doc_id"][probe_idx].tolist(),
        )
    )


def test_candidate_pruning_has_no_false_negatives(monkeypatch):
    monkeypatch.setattr(open_stretches, "_FEW_HOLDERS", 1)
    n_similar = n_pruned = 0
    for seed in range(400):
        rng = random.Random(seed)
        words, word_pos = random_words(seed, 30, rng.choice([8, 1000])), rng.randrange(
            1, 25
        )
        texts = [apply_random_edits(rng, words) for _ in range(10)]
        pairs = set(combinations(range(len(texts)), 2))
        similar_pairs = {
            (i, j)
            for i, j in pairs
            if has_similar_passage(texts[j], texts[i], word_pos)
        }
        pruned_pairs = pairs - get_candidate_pairs(texts, word_pos)
        assert not similar_pairs & pruned_pairs, seed
        n_similar = n_similar + len(similar_pairs)
        n_pruned = n_pruned + len(pruned_pairs)
    assert min(n_similar, n_pruned) > 1000


BYTE_FRAGMENTS = st.sampled_from(
    [b" ", b"\t", b"\n", b"\x0b", b"\x0c", b"\r", b"\x1c", b"Ab", b"\xc3\x84"]
)


@given(
    st.lists(st.lists(BYTE_FRAGMENTS | st.binary(max_size=2)).map(b"".join), min_size=2)
)
def test_hash_texts_matches_hash_words(texts):
    expected = hash_words([content.lower().split() for content in texts[1:]])
    hashed = hash_texts(pa.chunked_array([texts], pa.binary())[1:])
    assert [part.tolist() for part in hashed] == [part.tolist() for part in expected]
