"""Packing of tokenized documents into training sequences of one length, by harmonic classes.

A sequence holds ``capacity`` tokens, a power of two. Class k takes pieces of exactly 1/k of that, for
k = 1, 2, 4, ..., and a sequence of class k holds exactly k of them. A document is cut into whole
sequences and, for what is left, one piece per binary digit of its length. Which class a piece goes to,
and when a sequence is full, depends on nothing outside the task that reads the document, so no data
are shuffled and no worker waits for another. What a task holds back is less than one sequence a class.

The pieces left when a task ends are put into sequences by the binary digits of their number. These
sequences are shorter, but each is a power of two long, so they need no padding either.

Defined results: a null or empty text is its end token alone; repeated rows are packed one by one; an
empty table gives no rows. Columns other than the id and the text play no part.
"""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from fleetwatch.llm.byte_bpe import SPLIT

CAPACITY = 1024
#: Token that ends every document.
END = 0
#: Bytes of token ids handed on at once.
BATCH_BYTES = 4 << 20


def binary_parts(number: int) -> list[int]:
    """The powers of two that add up to ``number``, largest first."""
    return [1 << i for i in range(number.bit_length() - 1, -1, -1) if number >> i & 1]


class SequencePacker:
    """Puts pieces into sequences. ``packed`` lists each piece with its sequence and its place there."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity = capacity
        self.next_sequence = first_sequence
        self.open: dict[int, list[tuple]] = {}
        self.packed: list[tuple] = []

    def _close(self, size: int, pieces: list[tuple]) -> None:
        self.packed += [(*piece, self.next_sequence, at * size) for at, piece in enumerate(pieces)]
        self.next_sequence += 1

    def add(self, doc_id, tokens: np.ndarray) -> None:
        sizes = [self.capacity] * (len(tokens) // self.capacity) + binary_parts(len(tokens) % self.capacity)
        start = 0
        for size in sizes:
            waiting = self.open.setdefault(size, [])
            waiting.append((doc_id, start, size, tokens[start : start + size].tobytes(), len(tokens)))
            if len(waiting) * size == self.capacity:
                self._close(size, self.open.pop(size))
            start += size

    def finish(self) -> None:
        """Closes the sequences that are not full."""
        for size, waiting in self.open.items():
            at = 0
            for count in binary_parts(len(waiting)):
                self._close(size, waiting[at : at + count])
                at += count
        self.open = {}

    def take(self) -> list[tuple]:
        packed, self.packed = self.packed, []
        return packed


def pack_documents(
    docs: DataFrame, vocabulary: bytes, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY, end: int = END
) -> DataFrame:
    """One row per piece of a document, with its token ids and its place in a sequence.

    ``vocabulary`` has ``token rank`` lines, tokens in base 64. ``start`` counts the document's tokens
    before the piece, ``offset`` the tokens of the sequence before it, ``doc_tokens`` all tokens of the
    document with its end token. ``token_ids`` are little-endian unsigned 32-bit numbers.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    schema = StructType(
        [StructField(id_col, docs.schema[id_col].dataType), StructField("start", LongType()), StructField("length", LongType()),
         StructField("token_ids", BinaryType()), StructField("doc_tokens", LongType()), StructField("sequence_id", LongType()),
         StructField("offset", LongType())]
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = {b64decode(token): int(rank) for token, rank in (line.split() for line in vocabulary.splitlines() if line)}
        encode = tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        packer = SequencePacker(capacity, TaskContext.get().partitionId() << 40)
        types = None

        def rows() -> pa.RecordBatch:
            columns = zip(*packer.take())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=schema.fieldNames())

        held = 0
        for batch in batches:
            types = [batch.schema.field(0).type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = np.array([*encode(text.as_py() or ""), end], "<u4")
                packer.add(doc_id, tokens)
                held += tokens.nbytes
                if held >= BATCH_BYTES and packer.packed:
                    yield rows()
                    held = 0
        packer.finish()
        if packer.packed:
            yield rows()

    return docs.select(id_col, text_col).mapInArrow(pack, schema)
