"""Byte-level BPE encoding and decoding with a given vocabulary.

A token sequence is a valid BPE encoding if and only if every adjacent pair is compatible, meaning that it re-encodes
to the same two tokens. So instead of applying merges, the encoder takes the longest matching token and backtracks to
shorter ones when a token is incompatible with its predecessor. Every prefix of a text has one valid encoding, so no
position is reached twice and the running time is linear in the text length.
"""

import base64
import os
import sys
from array import array
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from foldwise.llm import texts
from foldwise.llm.frames import restore_columns, named, set_aside, normalize_text

# Pre-tokenisation pattern of the public byte-level vocabularies. Each piece is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_CACHE_ENTRIES = 400_000
MAX_CACHE_KEY_LENGTH = 64
ROWS_PER_DECODE = 256


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from tokens to ranks, with token bytes stored as Latin-1 strings. A token's id is its rank."""

    ranks: dict[str, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(chr(byte) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def read(
        cls, name: str, directory: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Read a file with one base64 token and its rank per line. `directory` defaults to $TOKENIZER_DIR."""
        lines = (
            Path(directory or os.environ["TOKENIZER_DIR"], name)
            .read_bytes()
            .splitlines()
        )
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, filter(None, lines))
        }
        return cls(
            {token.decode("latin-1"): rank for token, rank in ranks.items() if token},
            pattern,
        )


class _BoundedCache(dict):
    """A memoisation cache that stores only short keys and is cleared when it reaches MAX_CACHE_ENTRIES."""

    def __init__(self, compute: Callable):
        super().__init__()
        self._compute = compute

    def __missing__(self, key):
        value = self._compute(key)
        if len(self) >= MAX_CACHE_ENTRIES:
            self.clear()
        if len(key) <= MAX_CACHE_KEY_LENGTH:
            self[key] = value
        return value


class Encoder:
    """Encodes texts as token ids within one worker process."""

    def __init__(self, vocabulary: Vocabulary):
        self._ranks = vocabulary.ranks
        self._split = regex.compile(vocabulary.pattern).findall
        self._reach = max(map(len, self._ranks))
        # Each trie node stores the longest token that is a prefix of its key.
        self._matcher = ahocorasick.Automaton()
        for token in self._ranks:
            longest = token[0]
            for prefix in accumulate(token):
                longest = prefix if prefix in self._ranks else longest
                self._matcher.add_word(prefix, sys.intern(longest))
        self._shorter = {
            token: self._longest_match(token[:-1]) for token in self._ranks
        }
        self._compatible = _BoundedCache(self._longest_compatible)
        self._packed_ids = _BoundedCache(self._encode_piece)

    def _longest_match(self, text: str) -> str:
        """Return the longest token that is a prefix of `text`, or an empty string for empty input."""
        return text and self._matcher.get(text[: self._matcher.longest_prefix(text)])

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Check whether BPE merges on the pair's bytes, lowest rank and leftmost first, reproduce the same pair."""
        get_rank, no_merge = self._ranks.get, float("inf")
        parts = list("".join(pair))
        ranks = [
            get_rank(left + right, no_merge)
            for left, right in zip(parts, parts[1:], strict=False)
        ]
        while ranks and (min_rank := min(ranks)) < no_merge:
            i = ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = get_rank(parts[i - 1] + parts[i], no_merge)
            if i < len(ranks):
                ranks[i] = get_rank(parts[i] + parts[i + 1], no_merge)
        return tuple(parts) == pair

    def _longest_compatible(self, pair: tuple[str, str]) -> str:
        """Return the second token or its longest prefix compatible with the first (empty at the start of a piece)."""
        previous, token = pair
        if not (previous and token) or self._stay_apart(pair):
            return token
        return self._compatible[previous, self._shorter[token]]

    def _tokens(self, piece: str) -> list[str]:
        tokens = [""]
        pos = 0
        match = self._longest_match(piece[: self._reach])
        while pos < len(piece):
            if token := self._compatible[tokens[-1], match]:
                tokens.append(token)
                pos += len(token)
                match = self._longest_match(piece[pos : pos + self._reach])
            else:
                pos -= len(tokens[-1])
                match = self._shorter[tokens.pop()]
        return tokens[1:]

    def _encode_piece(self, piece: str) -> bytes:
        return array(
            "i",
            [
                self._ranks[token]
                for token in self._tokens(piece.encode().decode("latin-1"))
            ],
        ).tobytes()

    def __call__(self, chunk: Sequence[str]) -> pa.Array:
        """Encode each text as a list of token ids."""
        packed = [
            b"".join(
                map(self._packed_ids.__getitem__, self._split(text, concurrent=False))
            )
            for text in chunk
        ]
        ids = np.frombuffer(b"".join(packed), np.int32)
        offsets = texts.lengths_to_offsets(
            [len(buffer) // ids.itemsize for buffer in packed]
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)


class Decoder:
    """Decodes lists of token ids to bytes."""

    def __init__(self, vocabulary: Vocabulary):
        tokens_by_id = {
            rank: token.encode("latin-1") for token, rank in vocabulary.ranks.items()
        }
        # The first and last entries are null sentinels for ids below and above the vocabulary range.
        self._table = pa.array(
            [tokens_by_id.get(rank) for rank in range(-1, max(tokens_by_id) + 2)],
            pa.binary(),
        )

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list to bytes, or to null if it is null or contains a null or out-of-vocabulary id."""
        tokens = self._table.take(
            id_lists.flatten().fill_null(-1).to_numpy().clip(-1, len(self._table) - 2)
            + 1
        )
        offsets = texts.lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        ).astype(np.int32)
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
        )


def _broadcast_encoder(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[], Encoder]:
    """Return a lazy encoder getter. Workers keep broadcasts between tasks, so the encoder and its caches are reused."""
    broadcast = spark.sparkContext.broadcast(
        {"vocabulary": (vocabulary.ranks, vocabulary.pattern)}
    )

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(
                Vocabulary(*broadcast.value["vocabulary"])
            )
        return broadcast.value["encoder"]

    return get_encoder


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add a `token_ids` column, replacing any existing one. Requires no shuffle.

    There are no special tokens. Null or empty text yields no ids, and a piece that is itself a token encodes to it.
    Duplicate rows get the same ids, an empty table stays empty, and time and memory are linear in the text length.
    """
    token_ids = texts.map_texts(
        normalize_text(text_col),
        _broadcast_encoder(docs.sparkSession, vocabulary),
        "array<int>",
    )
    return restore_columns(set_aside(docs, token_ids=token_ids), "token_ids")


def decode(
    docs: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids to bytes in a `decoded` column, replacing any existing one.

    The result is binary because slicing a list of ids can split a multi-byte character. It is null if the list is
    null or contains a null or out-of-vocabulary id.
    """
    decoder = Decoder(vocabulary)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        starts = range(0, len(id_lists), ROWS_PER_DECODE)
        return pa.concat_arrays(
            [decoder(id_lists.slice(start, ROWS_PER_DECODE)) for start in starts]
        )

    return restore_columns(
        set_aside(docs, decoded=arrow_udf(decode_batch, "binary")(named(ids_col))),
        "decoded",
    )


def _round_trip_chunk(
    encoder: Encoder, decoder: Decoder, chunk: Sequence[str]
) -> pa.Array:
    token_ids = encoder(chunk)
    return pa.StructArray.from_arrays(
        [token_ids, decoder(token_ids)], ["token_ids", "decoded"]
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Encode and decode in one Python stage, using half the worker processes of chaining `encode` and `decode`."""
    get_encoder = _broadcast_encoder(docs.sparkSession, vocabulary)
    decoder = Decoder(vocabulary)
    schema = "struct<token_ids: array<int>, decoded: binary>"
    result = texts.map_texts(
        normalize_text(text_col),
        lambda: partial(_round_trip_chunk, get_encoder(), decoder),
        schema,
    )
    return restore_columns(
        set_aside(docs, both=result).select("*", "both.*"), "token_ids", "decoded"
    )
