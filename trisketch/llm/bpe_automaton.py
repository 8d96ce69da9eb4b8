"""Compile BPE merges into a deterministic automaton (Berglund, Martens and van der Merwe, 2024).

Transitions are labelled with tokens, and the automaton accepts exactly the token sequences that
byte-pair encoding produces. It starts as one state with a self-loop for every byte. Each merge
``u v -> uv`` is then applied in priority order:

- every ``u`` transition gets a sibling ``uv`` transition with the same target as ``v``;
- the ``u`` transitions are redirected to a copy of their target that has no ``v`` transition.

Transitions with the same label share a target, so the transition table is stored in two parts: the
target per token and the missing transitions per state. A merged token inherits missing transitions
from its left token, and columns are ordered so that each merge removes one contiguous range.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

START = 0
NO_TOKEN = -1


@dataclass(frozen=True)
class TokenAutomaton:
    """BPE lookup tables. Lists are indexed by token id, except ``gaps``, indexed by state."""

    labels: list[bytes]
    targets: list[int]
    columns: list[int]
    gaps: list[
        array
    ]  # Alternating start and stop columns of the missing transition ranges
    longest: dict[
        bytes, int
    ]  # Maps each label prefix to the longest token it starts with
    shorter: list[int]  # The longest token that is a proper prefix of the label

    @classmethod
    def compile(
        cls, vocabulary: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]
    ) -> "TokenAutomaton":
        """Build the automaton by applying merges in order. ``vocabulary`` must contain all 256
        bytes, and every merge must create a new token from bytes or earlier merge results.
        """
        rules = [(vocabulary[u], vocabulary[v], vocabulary[u + v]) for u, v in merges]
        vocab_size = max(vocabulary.values()) + 1
        widths = [1] * vocab_size
        for left, _, merged in reversed(rules):
            widths[left] += widths[merged]

        # A token's descendants take the columns before its own; `next_col` is the first unassigned.
        next_col, columns, targets = (
            [0] * vocab_size,
            [0] * vocab_size,
            [START] * vocab_size,
        )
        defined, col_offset = set(), 0
        for token in (vocabulary[bytes([byte])] for byte in range(256)):
            defined.add(token)
            next_col[token], columns[token] = col_offset, col_offset + widths[token] - 1
            col_offset += widths[token]
        reachable = set(defined)
        gaps = [array("H" if vocab_size < 2**16 else "I")]
        for left, right, merged in rules:
            if merged in defined or not defined >= {left, right}:
                raise ValueError("every merge must make a new token from earlier ones")
            row = gaps[targets[left]]
            can_merge = (
                reachable >= {left, right} and not bisect_right(row, columns[right]) % 2
            )
            if can_merge:
                reachable.add(merged)
                targets[merged] = targets[right]
                targets[left] = len(gaps)
                gaps.append(
                    _copy_row_without_range(row, next_col[right], columns[right] + 1)
                )
            defined.add(merged)
            next_col[merged], columns[merged] = (
                next_col[left],
                next_col[left] + widths[merged] - 1,
            )
            next_col[left] += widths[merged]

        labels = [b""] * vocab_size
        for label, token in vocabulary.items():
            labels[token] = label
        longest = _longest_tokens({labels[token]: token for token in reachable})
        shorter = [longest.get(label[:-1], NO_TOKEN) for label in labels]
        state_ids = {state: i for i, state in enumerate(sorted({START, *targets}))}
        targets = [state_ids[state] for state in targets]
        return cls(
            labels,
            targets,
            columns,
            [gaps[state] for state in state_ids],
            longest,
            shorter,
        )

    def step(self, state: int, token: int) -> int | None:
        """Return the next state, or ``None`` if ``state`` has no transition for ``token``."""
        if self.longest.get(self.labels[token]) != token:
            return None
        is_missing = bisect_right(self.gaps[state], self.columns[token]) % 2
        return None if is_missing else self.targets[token]

    def encode(self, word: bytes) -> list[int]:
        """Return the token ids on the unique path from the start state that matches ``word``.

        The longest token is tried first. Only one path matches each prefix, so the search visits
        each position at most once and runs in linear time even with backtracking.
        """
        labels = self.labels
        targets = self.targets
        columns = self.columns
        gaps = self.gaps
        longest = self.longest
        shorter = self.shorter
        path, position, size = [], 0, len(word)
        while position < size:
            end = position + 2
            while end <= size and word[position:end] in longest:
                end += 1
            token = longest[word[position : end - 1]]
            while path and bisect_right(gaps[targets[path[-1]]], columns[token]) % 2:
                while shorter[token] == NO_TOKEN:
                    token = path.pop()
                    position -= len(labels[token])
                token = shorter[token]
            path.append(token)
            position += len(labels[token])
        return path


def _copy_row_without_range(row: array, start: int, stop: int) -> array:
    """Copy a state's row, marking the columns in ``[start, stop)`` as missing."""
    low = bisect_left(row, start)
    high = bisect_right(row, stop)
    bounds = [bound for bound, idx in ((start, low), (stop, high)) if idx % 2 == 0]
    return row[:low] + array(row.typecode, bounds) + row[high:]


def _longest_tokens(tokens: dict[bytes, int]) -> dict[bytes, int]:
    longest = {}
    for label in tokens:
        best = NO_TOKEN
        for end in range(1, len(label) + 1):
            best = longest[label[:end]] = tokens.get(label[:end], best)
    return longest
