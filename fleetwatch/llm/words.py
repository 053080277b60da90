"""Whole texts as arrays of words, for operators that count words in bulk."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text that is cut into words at once; a longer text is cut alone.
SLICE_BYTES = 8 << 20


def slices(batches: Iterator[pa.RecordBatch], column: int, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, each with about ``size`` bytes of text at most."""
    for batch in batches:
        lengths = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0))
        part = np.cumsum(lengths) // size
        starts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(starts, starts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def split_words(texts: pa.Array, separators: str) -> tuple[pa.Array, np.ndarray]:
    """The non-empty strings between ``separators`` of all texts, A-Z in lower case, and how many each text has."""
    lists = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), separators)
    words = lists.flatten()
    filled = np.asarray(pc.greater(pc.binary_length(words), 0))
    ends = np.cumsum(np.asarray(pc.list_value_length(lists)))
    counts = np.diff(np.concatenate([[0], np.concatenate([[0], np.cumsum(filled)])[ends]]))
    return words.filter(pa.array(filled)), counts
