"""Byte-level BPE encoding and decoding of text columns using a compiled tokenization automaton."""

import json
import os
import re
import struct
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from trisketch.llm.bpe_automaton import TokenAutomaton
from trisketch.llm.bpe_batches import VectorizedAutomaton, character_kinds, split_words
from trisketch.llm.frames import apply_chunked_udf, to_utf8_bytes, flatten_struct
from trisketch.llm.words import offsets, concat_ranges

DEFAULT_FILE = "byte_bpe_50k.json"

# Bytes stored unescaped in a vocabulary file; the rest map to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Words are deduplicated within each chunk of this size, so each is encoded once per chunk.
_CHUNK_BYTES = 1 << 22


@dataclass(frozen=True)
class ByteLevelBpe:
    """A byte-level BPE tokenizer: its automaton, character classes and special tokens."""

    automaton: TokenAutomaton
    character_kinds: np.ndarray
    special_tokens: dict[str, int]

    @classmethod
    def from_file(cls, path: str | None = None) -> "ByteLevelBpe":
        """Load and compile a ``tokenizer.json`` (default: ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``).

        The file is read only on the driver. Anything other than plain byte-level BPE is rejected.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        _require_plain_byte_level(config)
        non_printable = [byte for byte in range(256) if byte not in _PRINTABLE]
        unescape_map = {0x100 + i: byte for i, byte in enumerate(non_printable)}

        def to_bytes(symbols: str) -> bytes:
            return symbols.translate(unescape_map).encode("latin-1")

        special = {token["content"]: token["id"] for token in config["added_tokens"]}
        model = config["model"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        automaton = TokenAutomaton.compile(
            {
                to_bytes(text): token
                for text, token in model["vocab"].items()
                if text not in special
            },
            [(to_bytes(left), to_bytes(right)) for left, right in pairs],
        )
        return cls(automaton, character_kinds(), special)

    def labels(self) -> list[bytes]:
        """Return each token's bytes, indexed by token id."""
        labels = dict(enumerate(self.automaton.labels))
        labels |= {token: text.encode() for text, token in self.special_tokens.items()}
        return [labels.get(token, b"") for token in range(max(labels) + 1)]


def encode_texts(
    docs_df: DataFrame,
    tokenizer: ByteLevelBpe,
    packed: bool = False,
    verify: bool = False,
) -> DataFrame:
    """Tokenize ``text`` without truncation, adding ``ids`` and ``n_tokens``. Requires no shuffle.

    ``ids`` is an array or, if ``packed``, a binary column of little-endian unsigned 32-bit integers.
    With ``verify``, the same task decodes the ids and adds ``round_trip``, which is true if the
    result matches the input byte for byte.

    Null or empty text yields no tokens, special token strings map to their ids, and invalid
    UTF-8 is replaced with U+FFFD, which fails the round trip. Rows are encoded independently,
    regardless of their other columns.
    """
    encoder = _Encoder(tokenizer)
    decoder = _Decoder(tokenizer) if verify else None

    def encode_chunk(texts: list[bytes]) -> list[tuple]:
        encoded = encoder.encode([text.decode(errors="replace") for text in texts])
        id_arrays = [np.frombuffer(ids, "<i4") for ids in encoded]
        columns = [encoded if packed else id_arrays, map(len, id_arrays)]
        if decoder:
            columns.append(
                [
                    decoded == text
                    for decoded, text in zip(decoder.decode(id_arrays), texts)
                ]
            )
        return list(zip(*columns))

    schema = f"ids {'binary' if packed else 'array<int>'}, n_tokens bigint"
    schema += ", round_trip boolean" if verify else ""
    return flatten_struct(
        docs_df,
        apply_chunked_udf(
            encode_chunk, schema, to_utf8_bytes(), chunk_size=_CHUNK_BYTES
        ),
    )


def decode_ids(df: DataFrame, tokenizer: ByteLevelBpe) -> DataFrame:
    """Decode ``ids`` (an array or packed binary) into a new ``decoded`` text column.

    Special tokens are included in the output. Null and unknown ids are skipped, a null ``ids``
    value yields an empty string, and invalid UTF-8 is replaced with U+FFFD.
    """
    decoder = _Decoder(tokenizer)
    packed = isinstance(df.select("ids").schema[0].dataType, BinaryType)

    def to_array(ids: bytes | list | None) -> np.ndarray:
        if packed:
            return np.frombuffer(ids or b"", "<u4", len(ids or b"") // 4)
        return np.array([token for token in ids or () if token is not None], np.int64)

    def decode_chunk(sequences: list) -> list[tuple]:
        texts = decoder.decode([to_array(ids) for ids in sequences])
        return [(text.decode(errors="replace"),) for text in texts]

    return flatten_struct(
        df, apply_chunked_udf(decode_chunk, "decoded string", F.col("ids"))
    )


class _Decoder:
    """Decodes a chunk of token id arrays by concatenating each token's bytes."""

    def __init__(self, tokenizer: ByteLevelBpe):
        self._labels = pa.array([*tokenizer.labels(), b""], pa.large_binary())

    def decode(self, id_arrays: list[np.ndarray]) -> list[bytes]:
        tokens = np.concatenate(id_arrays)
        unk_id = len(self._labels) - 1
        token_bytes = self._labels.take(
            np.where((tokens >= 0) & (tokens < unk_id), tokens, unk_id)
        )
        by_row = pa.LargeListArray.from_arrays(
            offsets([len(ids) for ids in id_arrays]), token_bytes
        )
        return pc.binary_join(by_row, pa.scalar(b"", pa.large_binary())).to_pylist()


class _Encoder:
    """Encodes a chunk of texts as packed token ids."""

    def __init__(self, tokenizer: ByteLevelBpe):
        self._walker = VectorizedAutomaton(tokenizer.automaton)
        self._kinds = tokenizer.character_kinds
        self._special = {
            t: struct.pack("<I", i) for t, i in tokenizer.special_tokens.items()
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._at_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def encode(self, texts: list[str]) -> list[bytes]:
        split_texts = [self._at_special.split(text) for text in texts]
        ordinary_ids = iter(
            self._encode_ordinary(
                [part for parts in split_texts for part in parts[::2]]
            )
        )
        return [
            b"".join(
                self._special[p] if i % 2 else next(ordinary_ids)
                for i, p in enumerate(parts)
            )
            for parts in split_texts
        ]

    def _encode_ordinary(self, texts: list[str]) -> list[bytes]:
        words, text_bounds = split_words(texts, self._kinds)
        dict_encoded = words.dictionary_encode()
        unique_words = dict_encoded.dictionary
        word_idx = dict_encoded.indices.to_numpy()
        bounds = offsets(pc.binary_length(unique_words).to_numpy())
        tokens, bounds = self._walker.encode(
            b"".join(unique_words.to_numpy(False)), bounds
        )
        counts = np.diff(bounds)[word_idx]
        ids = tokens.astype("<u4")[concat_ranges(bounds[word_idx], counts)]
        return [
            ids[a:b].tobytes()
            for a, b in pairwise(offsets(counts)[text_bounds].tolist())
        ]


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    boundary_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag] for token in config["added_tokens"] for flag in boundary_flags
        )
    ):
        raise ValueError(
            "only byte-level BPE without a normalizer or other options is supported"
        )
