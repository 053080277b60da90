"""Byte-level byte-pair encoding of whole texts, and decoding.

Greedy longest matches are usually, but not always, what the merges of byte-pair encoding give. An
encoding is right exactly if each two neighbouring tokens are what the merges make of their joined
bytes. So the encoder takes the longest token at each place, found by an Aho-Corasick automaton
over the vocabulary, and steps back where a token does not go with the one before it. Each place is
given up at most once, which keeps the work linear in the length of the text.

Defined results: null and empty texts have no tokens; any text decodes to its own UTF-8 bytes.
"""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Iterator
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

#: How a text is cut before it is encoded; no token crosses these pieces.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded pieces that a worker remembers.
MEMORY = 250_000
#: Documents whose tokens are held at once.
BATCH = 256


class BytePairEncoder:
    """Encodes pieces of text by a vocabulary of ``token rank`` lines, tokens in base 64."""

    def __init__(self, vocabulary: bytes):
        self.ranks = {b64decode(token): int(rank) for token, rank in (line.split() for line in vocabulary.splitlines() if line)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self._automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self._automaton.add_word(token.decode("latin-1"), (len(token), rank))
        self._automaton.make_automaton()
        self._fits: dict[int, bool] = {}
        self._pieces: dict[str, bytes] = {}

    def _merge(self, text: bytes) -> list[int]:
        """The merges themselves, for the few bytes of one or two tokens."""
        parts = [text[i : i + 1] for i in range(len(text))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(parts[i] + parts[i + 1], 1 << 40), i) for i in range(len(parts) - 1))
            if rank == 1 << 40:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]

    def _compatible(self, left: int, right: int) -> bool:
        """Whether the merges keep two neighbouring tokens as they are; ``left`` is -1 at the start."""
        key = left << 32 | right
        known = self._fits.get(key)
        if known is None:
            if len(self._fits) >= 2 * MEMORY:
                self._fits.clear()
            pair = [right] if left < 0 else [left, right]
            known = self._fits[key] = self._merge(b"".join(self.tokens[t] for t in pair)) == pair
        return known

    def encode_piece(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        options: list[list[tuple[int, int]]] = [[] for _ in range(len(piece) + 1)]
        for end, (length, rank) in self._automaton.iter(piece.decode("latin-1")):
            options[end - length + 1].append((length, rank))  # shorter tokens end, and so come, first
        dead = bytearray(len(piece) + 1)
        path: list[tuple[int, int]] = []
        tokens = [-1]
        at, choice = 0, len(options[0]) - 1
        while at < len(piece):
            while choice >= 0:
                length, rank = options[at][choice]
                if not dead[at + length] and self._compatible(tokens[-1], rank):
                    break
                choice -= 1
            if choice >= 0:
                path.append((at, choice))
                tokens.append(rank)
                at += length
                choice = len(options[at]) - 1
            else:
                dead[at] = 1
                at, choice = path.pop()
                tokens.pop()
                choice -= 1
        return tokens[1:]

    def encode(self, text: str, pieces) -> bytes:
        """Token ids as little-endian unsigned 32-bit numbers."""
        known, out = self._pieces, []
        for piece in pieces(text):
            packed = known.get(piece)
            if packed is None:
                packed = np.array(self.encode_piece(piece.encode()), "<u4").tobytes()
                if len(piece) <= 64:
                    if len(known) >= MEMORY:
                        known.clear()
                    known[piece] = packed
            out.append(packed)
        return b"".join(out)

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


def read_vocabulary(path: str) -> bytes:
    """The vocabulary file, at most a few megabytes; it travels to the workers with the function."""
    return Path(path).read_bytes()


def tokenize(docs: DataFrame, vocabulary: bytes, text_col: str = "text", split: str = SPLIT) -> DataFrame:
    """Adds ``token_ids``, packed as little-endian unsigned 32-bit numbers, and ``decoded``, the bytes they stand for.

    Columns of these names that the documents already have are replaced.
    """
    docs = docs.drop("token_ids", "decoded")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, pieces = BytePairEncoder(vocabulary), regex.compile(split).findall
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH):
                part = whole.slice(at, BATCH)
                ids = [encoder.encode(text or "", pieces) for text in part.column(text_col).to_pylist()]
                added = [pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.binary())]
                yield pa.RecordBatch.from_arrays([*part.columns, *added], names=[*part.schema.names, "token_ids", "decoded"])

    schema = StructType([*docs.schema.fields, StructField("token_ids", BinaryType()), StructField("decoded", BinaryType())])
    return docs.mapInArrow(encode_batches, schema)
