"""Tests for tiled verification of candidate passages. All test text is synthetic."""

import random
from itertools import combinations

from tests.helpers import rows
from tests.llm.corpus import documents, random_words, text
from tests.shuffles import BYTES, shuffled
from trisketch.llm import passages
from trisketch.sources.tables import create_summary_table


def make_near_duplicates(n_copies, n_words, edit_rate):
    rng = random.Random(4)
    words = random_words(1, n_words)
    words[150:190] = words[100:120] * 2
    return [
        text(
            [
                f"edit{rng.randrange(3)}" if rng.random() < edit_rate else word
                for word in words
            ]
        )
        for _ in range(n_copies)
    ]


def verify_all_pairs(spark, copies):
    n_shingles = len(copies[0].split()) - 4
    ids = range(len(copies))
    pairs = [
        (doc_id, 0, n_shingles, source_id, 0, n_shingles, 0)
        for source_id, doc_id in combinations(ids, 2)
    ]
    docs_df = documents(spark, list(enumerate(copies)))
    return passages._verified(
        create_summary_table(spark, pairs, passages._CANDIDATE),
        docs_df.selectExpr("doc_id", "0L AS version", "binary(text) AS text"),
        passages.PassageSearchConfig(),
    )


def test_text_is_not_shuffled_once_per_candidate(spark):
    copies = make_near_duplicates(60, 600, 0.03)
    verified, shuffle_bytes = shuffled(BYTES, lambda: verify_all_pairs(spark, copies))
    assert verified.count == 59
    assert shuffle_bytes < sum(len(source) for source, _ in combinations(copies, 2)) / 2


def test_tiling_and_pruning_do_not_change_results(spark, monkeypatch):
    copies = make_near_duplicates(50, 300, 0.025)
    with monkeypatch.context() as patch:
        patch.setattr("trisketch.llm.passage_checks._may_repeat", lambda *_: True)
        expected = rows(verify_all_pairs(spark, copies).rows)
    monkeypatch.setattr(passages, "_TILE_CANDIDATES", 5)
    assert any(matches for *_, matches in expected)
    assert rows(verify_all_pairs(spark, copies).rows) == expected
