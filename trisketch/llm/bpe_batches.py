"""Vectorized pre-tokenization and BPE encoding for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from tokenizers import Regex
from tokenizers.normalizers import Replace

from trisketch.llm.bpe_automaton import NO_TOKEN, START, TokenAutomaton
from trisketch.llm.words import offsets

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# Suffixes that the byte-level pre-tokenizer splits into separate words, including the apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Below this many words, a vectorized step is slower than encoding each word individually.
_MIN_VECTORIZED_WORDS = 64


def character_kinds() -> np.ndarray:
    """Return each code point's character class according to ``tokenizers``. Other regex engines use
    different Unicode versions and would split differently around recently assigned characters.
    """
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    class_lookup = np.full(0x110000, _OTHER, np.uint8)
    for char_class, negated_pattern in {
        _LETTER: r"\P{L}+",
        _NUMBER: r"\P{N}+",
        _SPACE: r"\S+",
    }.items():
        class_lookup[
            _code_points(Replace(Regex(negated_pattern), "").normalize_str(characters))
        ] = char_class
    return class_lookup


def split_words(
    texts: list[str], class_lookup: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Pre-tokenize ``texts``, returning a binary array of words and each text's offsets into it.

    A word is a run of one character class, or a contraction. The last whitespace character before
    non-whitespace is a separate word, unless it is a space, which is prepended to the next word.
    """
    joined = "".join(texts)
    code_points = _code_points(joined)
    text_bounds = offsets([len(text) for text in texts])
    classes = class_lookup[code_points]
    is_interior = np.ones(len(code_points) + 1, bool)
    is_interior[text_bounds] = False
    is_start = ~is_interior
    is_start[1:-1] |= classes[1:] != classes[:-1]
    last_space = np.flatnonzero(
        (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & is_interior[1:-1]
    )
    is_start[last_space] = True
    is_start[last_space[code_points[last_space] == ord(" ")] + 1] = False
    apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[is_interior[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True

    data = joined.encode()
    is_start_byte = np.append(np.frombuffer(data, np.uint8) & 0xC0 != 0x80, True)
    is_start_byte[is_start_byte.copy()] = is_start
    bounds = np.flatnonzero(is_start_byte)
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
    return words, np.searchsorted(np.flatnonzero(is_start), text_bounds)


@dataclass(frozen=True)
class _LabelTrie:
    """Array-backed trie of token labels. A node's ``children`` are stored contiguously from offset
    ``bases`` and cover ``spans`` byte values from ``lowest``. 0 (the root) means no child.
    """

    lowest: np.ndarray
    spans: np.ndarray
    bases: np.ndarray
    children: np.ndarray
    tokens: np.ndarray

    @classmethod
    def build(cls, longest: dict[bytes, int]) -> "_LabelTrie":
        nodes = {prefix: node for node, prefix in enumerate([b"", *longest])}
        parents, edge_bytes = np.array(
            [(nodes[prefix[:-1]], prefix[-1]) for prefix in longest]
        ).T
        lowest = np.full(len(nodes), 255, np.uint8)
        spans = np.zeros(len(nodes), np.int16)
        np.minimum.at(lowest, parents, edge_bytes)
        slots = edge_bytes - lowest[parents]
        np.maximum.at(spans, parents, slots + 1)
        bases = offsets(spans).astype(np.int32)
        children = np.zeros(bases[-1] + 256, np.int32)
        children[bases[parents] + slots] = np.arange(1, len(nodes))
        return cls(
            lowest,
            spans,
            bases,
            children,
            np.array([NO_TOKEN, *longest.values()], "i4"),
        )

    def longest(self, data: np.ndarray, pos: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Return the longest prefix token of each slice ``data[pos:end]``, which must be non-empty."""
        matched_nodes = np.empty(len(pos), np.int32)
        active = np.arange(len(pos))
        node = np.zeros(len(pos), np.int32)
        while len(active):
            slot = (
                data[pos] - self.lowest[node]
            )  # Smaller bytes wrap around to beyond the span
            child = self.children[self.bases[node] + slot] * (slot < self.spans[node])
            matched_nodes[active] = np.where(child, child, node)
            pending = np.flatnonzero((child > 0) & (pos + 1 < end))
            active = active[pending]
            node = child[pending]
            pos = pos[pending] + 1
            end = end[pending]
        return self.tokens[matched_nodes]


class VectorizedAutomaton:
    """NumPy-backed BPE automaton. Arrays indexed by token end with an entry for ``NO_TOKEN``."""

    def __init__(self, automaton: TokenAutomaton):
        self._automaton = automaton
        self._trie = _LabelTrie.build(automaton.longest)
        self._lengths = np.array([*map(len, automaton.labels), 0], np.int32)
        self._columns = np.array([*automaton.columns, 0], np.int32)
        self._shorter = np.array([*automaton.shorter, NO_TOKEN], np.int32)
        # Flatten the transition table so that one binary search covers all states.
        width = len(automaton.labels) + 1
        self._target_rows = width * np.array([*automaton.targets, START])
        self._gaps = np.concatenate(
            [
                width * state + np.array(row, np.int64)
                for state, row in enumerate(automaton.gaps)
            ]
        )

    def encode(self, data: bytes, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Vectorized ``TokenAutomaton.encode`` for the words delimited by ``bounds`` in ``data``.
        Words must be non-empty. Return a flat token array and each word's offsets into it.
        """
        byte_values = np.frombuffer(data, np.uint8)
        path = np.full(
            len(byte_values), NO_TOKEN, np.int32
        )  # Tokens are stored at their last byte
        start = bounds[:-1]
        pos = bounds[:-1].copy()
        end = bounds[1:]
        token = self._trie.longest(byte_values, pos, end)
        while len(pos) >= _MIN_VECTORIZED_WORDS:
            backtrack_idx = np.flatnonzero(token == NO_TOKEN)
            popped, path[pos[backtrack_idx] - 1] = (
                path[pos[backtrack_idx] - 1],
                NO_TOKEN,
            )
            pos[backtrack_idx] -= self._lengths[popped]
            token[backtrack_idx] = self._shorter[popped]

            row_offsets = self._target_rows[
                np.where(pos > start, path[pos - 1], NO_TOKEN)
            ]
            gap_idx = np.searchsorted(
                self._gaps, row_offsets + self._columns[token], "right"
            )
            can_advance = (gap_idx & 1 == 0) & (token != NO_TOKEN)
            pos += can_advance * self._lengths[token]
            path[pos[can_advance] - 1] = token[can_advance]

            pending = np.flatnonzero(pos < end)
            start = start[pending]
            pos = pos[pending]
            end = end[pending]
            token = self._shorter[token[pending]]
            advanced = np.flatnonzero(can_advance[pending])
            token[advanced] = self._trie.longest(
                byte_values, pos[advanced], end[advanced]
            )
        for word_start, word_end in zip(start.tolist(), end.tolist()):
            tokens = self._automaton.encode(data[word_start:word_end])
            path[word_start:word_end] = NO_TOKEN
            path[word_start - 1 + np.cumsum(self._lengths[tokens])] = tokens
        token_positions = np.flatnonzero(path != NO_TOKEN)
        return path[token_positions], np.searchsorted(token_positions, bounds)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
