import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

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
from trisketch.llm.compact_windows import compact_windows, similar_passages
from trisketch.llm.passages import PassageSearchConfig, remove_repeated_passages
from trisketch.llm.words import WordHashes, mix64, offsets


def assert_sound_and_complete(result, rows):
    """Assert that each passage has the reported Jaccard similarity to an earlier passage and that
    all exact duplicate passages are removed."""
    words_by_id = {
        doc_id: tokenize_words(content)
        for doc_id, content in rows
        if doc_id is not None
    }
    by_id = {row.doc_id: row for row in result}
    seen = set()
    for doc_id, words in sorted(words_by_id.items()):
        removed = set()
        for passage in by_id[doc_id].passages:
            target_set = set(shingle_list(words[passage.start : passage.stop], 5))
            source_words = words_by_id[passage.source_id][
                passage.source_start : passage.source_stop
            ]
            source_set = set(shingle_list(source_words, 5))
            assert passage.stop - passage.start >= 50
            assert (
                passage.similarity
                == len(target_set & source_set) / len(target_set | source_set)
                >= 0.8
            )
            assert (passage.source_id, passage.source_start) < (doc_id, passage.start)
            removed.update(range(passage.start, passage.stop))
        remaining_words = [word for pos, word in enumerate(words) if pos not in removed]
        assert tokenize_words(by_id[doc_id].text) == remaining_words
        assert (by_id[doc_id].n_words, by_id[doc_id].n_removed_words) == (
            len(words),
            len(removed),
        )
        for pos, span_hash in enumerate(map(hash, shingle_list(words, 50))):
            assert span_hash not in seen or removed.issuperset(
                range(pos, pos + 50)
            ), doc_id
            seen.add(span_hash)


@given(
    st.lists(st.lists(st.integers(0, 12), max_size=40), max_size=4), st.integers(1, 9)
)
def test_compact_windows_yield_each_span_minhash_exactly_once(texts, span_length):
    values = np.array([value for part in texts for value in part], np.uint64)
    hashed = WordHashes(values, offsets([len(part) for part in texts]))
    windows = compact_windows(hashed, span_length, seed=3)
    actual = [
        (row, start, minhash % 2**64)
        for row, minhash, _, first, last in zip(
            *(column.tolist() for column in windows.values())
        )
        for start in range(first, last + 1)
    ]
    assert actual == [
        (row, start, min(span))
        for row in range(len(texts))
        for start, span in enumerate(
            shingle_list((mix64(hashed.of(row), 3) | 1).tolist(), span_length)
        )
    ]


def test_removes_exact_edited_and_composite_duplicates(spark):
    passage = random_words(1, 200)
    shortest = random_words(2, 50)
    too_short = random_words(3, 49)
    lightly_edited = [
        "edit" if pos % 70 == 35 else word for pos, word in enumerate(passage)
    ]
    heavily_edited = [
        "edit" if pos % 8 == 0 else word for pos, word in enumerate(passage)
    ]
    composite = random_words(4, 60)
    rows = [
        (1, text(random_words(11, 30), passage, shortest, ["x"], too_short)),
        (2, "  Intro.\n" + text(passage).upper() + "\nOutro."),
        (3, text(random_words(13, 80), lightly_edited, random_words(14, 80))),
        (4, text(random_words(15, 9), shortest, random_words(16, 40), too_short)),
        (5, text(heavily_edited)),
        (6, text(random_words(17, 60), composite[:35], random_words(18, 60))),
        (7, text(random_words(19, 60), composite[25:], random_words(20, 60))),
        (8, text(composite)),
        (9, text(random_words(21, 20), composite)),
        (10, text(random_words(22, 70), random_words(23, 100), random_words(22, 70))),
    ]
    result = remove_repeated_passages(documents(spark, rows)).collect()
    assert_sound_and_complete(result, rows)
    removed_counts = {row.doc_id: row.n_removed_words for row in result if row.passages}
    assert removed_counts == {2: 200, 3: 200, 4: 50, 9: 60, 10: 70}
    assert next(row.text for row in result if row.doc_id == 2) == "  Intro.\nOutro."


def test_finds_similar_passage_spanning_widest_gap_in_dissimilar_region():
    source = np.arange(200, dtype=np.uint64)
    target = source.copy()
    target[
        [*range(1, 100, 2), *range(100, 105), *range(140, 146), *range(185, 200)]
    ] += 1000
    assert [*similar_passages(target, source, 0, np.inf, 46, 0.8)] == [
        (105, 185, 105, 185, 74 / 86)
    ]


def test_unique_text_between_repeated_token_runs_does_not_self_match():
    shingles = np.array([0] * 60 + [*range(1, 100)] + [100] * 60, np.uint64)
    spans = [
        passage[:2] for passage in similar_passages(shingles, shingles, -1, 0, 46, 0.8)
    ]
    assert set(spans) == {(1, 60), (160, 219)}


def test_finds_duplicate_regardless_of_partial_overlap_with_earlier_source(spark):
    rows = []
    for case in range(80):
        passage = random_words(case, 50)
        copies = (
            random_words(500 + case, 60) + passage[: 20 + case % 10],
            passage,
            passage,
        )
        rows += [(3 * case + i, text(words)) for i, words in enumerate(copies)]
    result_df = remove_repeated_passages(documents(spark, rows))
    assert sorted(row.doc_id for row in result_df.filter("text = ''").collect()) == [
        *range(2, 240, 3)
    ]


def make_partial_overlap_cases(n_words, n_cases, edit_copy):
    """Build four documents per case: two with half a passage each, the full passage, and its copy."""
    rows = []
    for case in range(n_cases):
        seed, middle = 1000 * n_words + case, n_words // 2
        passage = random_words(seed, n_words)
        padding = random_words(f"around {seed}", 120)
        copy = (
            [*passage[:middle], "edit", *passage[middle + 1 :]]
            if edit_copy
            else passage
        )
        texts = [
            text(padding[:30], passage[: middle + 2]),
            text(passage[middle - 2 :], padding[30:60]),
            text(padding[60:75], passage, padding[75:90]),
            text(padding[90:105], copy, padding[105:]),
        ]
        rows += enumerate(texts, 4 * seed)
    return rows


def test_removes_duplicates_when_earlier_documents_contain_their_halves(spark):
    rows = make_partial_overlap_cases(55, 40, False) + make_partial_overlap_cases(
        70, 40, True
    )
    result = remove_repeated_passages(documents(spark, rows)).collect()
    assert_sound_and_complete(result, rows)
    removed_counts = {row.doc_id: row.n_removed_words for row in result if row.passages}
    assert removed_counts == {doc_id: doc_id // 4000 for doc_id, _ in rows[3::4]}


def test_finds_near_duplicate_despite_many_earlier_partial_matches(spark, tight_limits):
    passage = random_words(1, 80)
    parts = passage[:46], passage[34:]
    rows = [
        (
            i,
            text(
                random_words(100 + i, 9),
                [f"a{i // 4}"],
                parts[i % 2],
                random_words(300 + i, 9),
            ),
        )
        for i in range(120)
    ]
    edited = text(passage[:40], ["edit"], passage[41:])
    rows += [(200, text(passage)), (201, edited)]
    other_version = (201, text(random_words(2, 80)))
    result = remove_repeated_passages(
        documents(spark, [*rows, other_version])
    ).collect()
    modified = [
        (row.doc_id, row.text, row.passages[0].source_id)
        for row in result
        if row.passages
    ]
    assert modified == [(201, "", 200)]


def test_edge_case_rows_and_high_frequency_passage(spark, tight_limits):
    passage = random_words(1, 60)
    duplicate_row = (70, text(random_words(2, 90)))
    rows = [(i, text(random_words(100 + i, 15), passage)) for i in range(60)]
    rows += [
        (60, None),
        (61, ""),
        (None, text(passage)),
        duplicate_row,
        duplicate_row,
        (71, "la " * 50_000),
    ]
    result = remove_repeated_passages(
        add_conflicting_columns(documents(spark, rows))
    ).collect()
    assert len(result) == len(rows)
    assert_sound_and_complete(result, rows)
    assert {row.doc_id for row in result if row.passages} == {*range(1, 60), 71}
    assert all((row.doc_id, row.text) in rows for row in result if not row.passages)
    assert_conflicting_columns_preserved(result)


def test_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_sample_corpus(spark, medium_dir):
    result = jobs.without_repeated_passages(spark, medium_dir).collect()
    assert_sound_and_complete(
        result, read_table_rows(medium_dir, "documents", "doc_id", "text")
    )


def test_rejects_invalid_settings():
    for settings in [{"min_words": 4}, {"min_votes": 7}, {"threshold": 0}]:
        with pytest.raises(ValueError):
            PassageSearchConfig(**settings)
