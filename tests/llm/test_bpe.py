import hashlib
import os
import struct
from itertools import pairwise, product
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import read_table_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    add_conflicting_columns,
)
from trisketch.llm import jobs
from trisketch.llm.bpe import DEFAULT_FILE, ByteLevelBpe, decode_ids, encode_texts
from trisketch.llm.bpe_automaton import START, TokenAutomaton
from trisketch.llm.bpe_batches import VectorizedAutomaton, split_words
from trisketch.llm.words import offsets


@pytest.fixture(scope="module")
def tokenizer():
    return ByteLevelBpe.from_file()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_FILE))


def apply_merges(word, merges):
    """Apply the BPE merges in order, scanning left to right for each one."""
    tokens = [bytes([byte]) for byte in word]
    for pair in merges:
        pos = 0
        while pos < len(tokens) - 1:
            if tuple(tokens[pos : pos + 2]) == pair:
                tokens[pos : pos + 2] = [b"".join(pair)]
            pos += 1
    return tokens


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=9))
def test_automaton_matches_reference_bpe(index_pairs):
    labels, merges = [b"a", b"b"], []
    for index_pair in index_pairs:
        pair = tuple(labels[index % len(labels)] for index in index_pair)
        if b"".join(pair) not in labels:
            merges.append(pair)
            labels.append(b"".join(pair))
    all_labels = [bytes([byte]) for byte in range(256)] + labels[2:]
    vocabulary = {label: token_id for token_id, label in enumerate(all_labels)}
    automaton = TokenAutomaton.compile(vocabulary, merges)
    for sequence in product(labels, repeat=3):
        state, expected = START, apply_merges(b"".join(sequence), merges)
        for label in sequence:
            state = None if state is None else automaton.step(state, vocabulary[label])
        assert (state is not None) == (list(sequence) == expected)
        assert automaton.encode(b"".join(sequence)) == [
            vocabulary[label] for label in expected
        ]
    words = [
        bytes(word) for size in range(1, 9) for word in product(b"ab", repeat=size)
    ]
    token_ids, bounds = VectorizedAutomaton(automaton).encode(
        b"".join(words), offsets([*map(len, words)])
    )
    for word, (start, stop) in zip(words, pairwise(bounds), strict=True):
        assert [
            all_labels[token_id] for token_id in token_ids[start:stop]
        ] == apply_merges(word, merges)


@settings(deadline=None, max_examples=500)
@given(
    texts=st.lists(
        st.text(" \n\xa0\u2003\x1c'strevlmdS1².é語", max_size=12), max_size=8
    )
)
def test_split_words_matches_reference_pre_tokenizer(tokenizer, library, texts):
    words, bounds = split_words(texts, tokenizer.character_kinds)
    for text, (start, stop) in zip(texts, pairwise(bounds), strict=True):
        spans = [span for _, span in library.pre_tokenizer.pre_tokenize_str(text)]
        assert words[start:stop].to_pylist() == [text[a:b].encode() for a, b in spans]


def test_encode_and_decode_match_reference_on_edge_cases(spark, tokenizer, library):
    code_points = [
        *range(0x3000),
        *range(0x3000, 0xD800, 7),
        *range(0xE000, 0x40000, 5),
    ]
    texts = [
        None,
        "",
        " ",
        "I'll say it's  'S   spaced \n\n out\t \r\n 's ",
        "a<|endoftext|> b <|endoftext|><|endoftext|<|endoftext|>",
        "x \x1c y \x85z \xa0\xa0w \x00 ²½ 12345",
        "a" * 50_001 + " " * 3_000 + "=" * 2_001,
        "".join(f"a{chr(code_point)}'s " for code_point in code_points),
    ]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    encoded_df = encode_texts(
        add_conflicting_columns(documents(spark, rows)), tokenizer
    )
    result = decode_ids(encoded_df, tokenizer).collect()
    assert len(result) == len(rows)
    for row in result:
        assert row.ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert (row.n_tokens, row.decoded) == (len(row.ids), row.text or "")
    assert_conflicting_columns_preserved(result)
    assert encode_texts(documents(spark, []), tokenizer).count() == 0


def test_decode_handles_null_empty_and_invalid_ids(spark, tokenizer, library):
    partial_char_ids = library.encode("語").ids[:1]
    sequences = [(None,), ([],), ([None, -1, 10**9, 64],), (partial_char_ids,)]
    decoded_df = decode_ids(
        spark.createDataFrame(sequences, "ids array<int>"), tokenizer
    )
    expected = ["", "", "a", library.decode(partial_char_ids)]
    assert [row.decoded for row in decoded_df.collect()] == expected


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelBpe.from_file(
            str(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")
        )


def test_token_digests_on_sample_corpus(spark, sample_dir, library):
    expected = []
    for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text"):
        ids = library.encode(text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids, False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(p).hexdigest() for p in payloads))
        )
    assert sorted(jobs.token_digests(spark, sample_dir).collect()) == sorted(expected)


@pytest.mark.parametrize("packed", [False, True])
def test_round_trip_fails_only_for_invalid_utf8(spark, tokenizer, packed):
    # The last text is intentionally invalid UTF-8.
    docs = documents(
        spark, enumerate([None, "", "né <|endoftext|> 🙂\n", "long " * 50_000])
    )
    docs = docs.union(spark.sql("SELECT 4, string(unhex('41FFC3'))"))
    result = encode_texts(docs, tokenizer, packed, verify=True).select(
        "doc_id", "round_trip"
    )
    assert dict(result.collect()) == {0: True, 1: True, 2: True, 3: True, 4: False}
