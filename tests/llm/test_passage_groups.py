"""Tests for large groups of near-duplicates. All test text is synthetic."""

import random

from tests.llm.corpus import documents, random_words, text
from tests.llm.test_passages import assert_sound_and_complete
from trisketch.llm import passages


def test_candidate_count_grows_subquadratically_with_group_size(spark, monkeypatch):
    rng = random.Random(7)
    words = random_words(1, 150)
    rows = [
        (
            i,
            text(
                [
                    f"edit{rng.randrange(5000)}" if rng.random() < 0.025 else w
                    for w in words
                ]
            ),
        )
        for i in range(800)
    ]
    original_verify = passages._verified
    candidate_counts = []

    def count_and_verify(candidates_df, *args):
        candidate_counts[-1] += candidates_df.count()
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(passages, "_verified", count_and_verify)
    for group in (rows[:200], rows):
        candidate_counts.append(0)
        result = passages.remove_repeated_passages(documents(spark, group)).collect()
        assert_sound_and_complete(result, group)
    assert candidate_counts[1] < 6 * candidate_counts[0]
