"""Remove every long byte string that also stands elsewhere in the corpus.

All suffixes of a corpus are too many to sort at once, and most have no partner. Equal strings of
400 bytes hold the same smallest hash of 32 bytes, so each text is cut into runs of start positions
that share this hash, and only runs whose hash occurs twice go on. Runs with equal bytes repeat as a
whole. In the others, tasks sort the suffixes of one hash: multikey quicksort looks at a few places of
each, eight bytes at a time, and blind tries tell apart what is still equal then, looking at one
differing byte a step. Two suffixes that agree for 400 bytes are repeats.

Where the runs of one hash are more than a task should hold, they are cut again, by the smallest hashes
of eight parts of each string, and so on with smaller parts. This parts all strings that differ.

Defined results: null and empty texts keep all of their zero bytes; texts under 400 bytes are never
cut; repeated rows are copies of each other, and lose all that is 400 bytes or longer; an empty
table gives an empty result; columns other than the named ones are ignored.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate
from struct import unpack

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from fleetwatch.llm.tables import Scratch, hash_filter, join_rows, matched

MIN_BYTES = 400
GRAM = 32
#: Words of eight bytes that quicksort looks at before the blind tries take over.
SHALLOW = 8
#: Different bytes under one hash that a task sorts; each takes about 60 bytes of memory.
SORT_BYTES = 8 << 20
#: Runs that are sorted together, in bytes, if those of one hash are fewer.
BATCH_BYTES = 1 << 20

RUN = "id long, content long, key long, high long, low long, start int, size int, hits int"
RANGE = "high long, low long, first int, last int"


def _words(text: bytes) -> np.ndarray:
    """The eight bytes from every position on, as numbers that sort like the bytes; this copies nothing."""
    return np.ndarray((max(0, len(text) - 7),), ">u8", text, 0, (1,))


def runs_of(text: bytes, parts: int = 1, length: int = MIN_BYTES) -> Iterator[tuple[int, int, int, int]]:
    """``key, start, size, hits``: runs of start positions whose strings share the smallest hash in each of their parts.

    ``hits`` counts how often the first of these hashes occurs inside the run; a run can only repeat itself if it is over 1.
    """
    if len(text) < length:
        return
    words, n = _words(text), len(text) - GRAM + 1
    hashes = np.zeros(n, np.uint64)
    for at in range(0, GRAM, 8):
        hashes = (hashes ^ words[at : at + n].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    window = length - GRAM + 1
    part, starts = -(-window // parts), n - window + 1
    lowest, width = hashes, 1
    while 2 * width <= part:
        lowest, width = np.minimum(lowest[:-width], lowest[width:]), 2 * width
    lowest = np.minimum(lowest[: n - part + 1], lowest[part - width :])
    keys = lowest[:starts]
    for at in [*range(part, window - part, part), window - part][: parts - 1]:
        keys = (keys ^ keys >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93) + lowest[at : at + starts]
    # Parts of a single hash tell all strings apart, so each is a run of its own.
    bounds = [0, *(np.flatnonzero((keys[1:] != keys[:-1]) | (part == 1)) + 1).tolist(), starts]
    for start, end in zip(bounds, bounds[1:]):
        hits = int(np.count_nonzero(hashes[start : end + part - 1] == lowest[start]))
        yield int(keys[start].astype(np.int64)), start, end - start, hits


def _shared(a: bytes, b: bytes) -> int:
    """Length of the common prefix of two strings of one length."""
    differs = int.from_bytes(a) ^ int.from_bytes(b)
    return len(a) - (differs.bit_length() + 7) // 8


def _shared_end(a: bytes, b: bytes) -> int:
    """Length of the common suffix of two strings of one length."""
    differs = int.from_bytes(a) ^ int.from_bytes(b)
    return ((differs & -differs).bit_length() - 1) // 8 if differs else len(a)


def _shallow_order(text: bytes, rows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Groups of suffixes that agree in ``SHALLOW`` words: the suffixes, and where each group starts.

    Each step sorts the suffixes that were equal so far by one more word. The words are spread over the
    string, its two ends first, because strings that differ mostly do so far from their start. A
    suffix that is alone in its group has no partner and is left out.
    """
    words, group = _words(text), np.zeros(len(rows), np.int32)
    last = SHALLOW - 1
    for step in [0, last, *range(last // 2, last), *range(1, last // 2)]:
        value = words[rows + (length - 8) * step // last].astype(np.uint64)
        order = np.lexsort((value, group)) if step else np.argsort(value)
        rows, group, value = rows[order], group[order], value[order]
        first = np.ones(len(rows), bool)
        first[1:] = (group[1:] != group[:-1]) | (value[1:] != value[:-1])
        shared = ~(first & np.append(first[1:], True))
        group = np.cumsum(first, dtype=np.int32)[shared]
        rows = rows[shared]
        if not len(rows):
            break
    return rows, np.flatnonzero(np.diff(group, prepend=-1))


def _equal_strings(text: bytes, rows: np.ndarray, length: int, settled: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of positions with equal strings, each with the first one it equals, until all are ``settled``.

    They are found by a blind trie: inner nodes hold a place in the string and a child per byte. The last
    string is only looked up, since none comes after it. Most groups are pairs, which need no inner node.
    """
    root, last = int(rows[0]), len(rows) - 1
    for number in range(1, len(rows)):
        if number.bit_count() == 1 and settled[rows].all():
            return
        new = int(rows[number])
        string, node = text[new : new + length], root
        while not isinstance(node, int):  # to some leaf that shares all that this path has looked at
            at, children = node
            node = children.get(string[at], next(iter(children.values())))
        other = text[node : node + length]
        if string == other:
            yield node, new
            continue
        if number == last:
            return
        shared = _shared(string, other)
        parent, byte, inner = None, 0, root
        while not isinstance(inner, int) and inner[0] < shared:
            parent, byte = inner, string[inner[0]]
            inner = inner[1][byte]
        if not isinstance(inner, int) and inner[0] == shared:
            inner[1][string[shared]] = new
            continue
        split = (shared, {other[shared]: inner, string[shared]: new})
        if parent is None:
            root = split
        else:
            parent[1][byte] = split


def repeated_starts(runs: list[bytes], length: int = MIN_BYTES) -> list[np.ndarray]:
    """For each run, the positions where a string of ``length`` bytes starts that starts elsewhere, too.

    Equal strings are extended to both sides as far as their runs agree, which settles most other
    groups of suffixes along the way.
    """
    text = b"".join(runs)
    bounds = [0, *accumulate(map(len, runs))]
    settled = np.zeros(len(text), bool)
    rows, firsts = _shallow_order(text, np.concatenate([np.arange(a, b - length + 1) for a, b in zip(bounds, bounds[1:])]), length)
    ends, some = np.append(firsts[1:], len(rows)), 1
    while len(firsts):
        for a, b in zip(firsts[:some].tolist(), ends[:some].tolist()):
            for i, j in _equal_strings(text, rows[a:b], length, settled):
                if settled[i] and settled[j]:
                    continue
                p, q = bisect_right(bounds, i), bisect_right(bounds, j)
                before, after = min(i - bounds[p - 1], j - bounds[q - 1]), min(bounds[p] - i, bounds[q] - j)
                before = _shared_end(text[i - before : i], text[j - before : j])
                after = _shared(text[i : i + after], text[j : j + after]) - length + 1
                settled[i - before : i + after] = settled[j - before : j + after] = True
        firsts, ends, some = firsts[some:], ends[some:], 2 * some
        if len(firsts):
            # Whole groups that were settled by now are passed over.
            open_ = np.concatenate([[0], np.cumsum(~settled[rows])])
            left = open_[ends] > open_[firsts]
            firsts, ends = firsts[left], ends[left]
    return [np.flatnonzero(settled[a:b]) for a, b in zip(bounds, bounds[1:])]


def _spans(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Ranges of bytes that strings from these sorted starts cover."""
    if not len(starts):
        return []
    breaks = np.flatnonzero(np.diff(starts) > length)
    firsts, lasts = starts[np.r_[0, breaks + 1]], starts[np.r_[breaks, len(starts) - 1]]
    return list(zip(firsts.tolist(), (lasts + length).tolist()))


def _find_runs(parts: int):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at : at + 256]
                rows = [
                    (i, content, key, *unpack("<qq", xxh3_128_digest(text[start : start + size + MIN_BYTES - 1])), start, size, hits)
                    for i, content, text in zip(part["id"], part["content"], part["bytes"])
                    for key, start, size, hits in runs_of(text, parts)
                ]
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in RUN.split(", ")])

    return find


def _sort_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorts the suffixes of one key or several; rows come ordered by key."""
    key, size, names, runs = None, 0, [], []

    def result() -> pd.DataFrame:
        rows = [(*name, a, b) for name, s in zip(names, repeated_starts(runs) if runs else []) for a, b in _spans(s, MIN_BYTES)]
        return pd.DataFrame(rows, columns=[c.split()[0] for c in RANGE.split(", ")])

    for batch in batches:
        for row in batch.itertuples(index=False):
            if row.key != key and size > BATCH_BYTES:
                yield result()
                size, names, runs = 0, [], []
            key = row.key
            size += len(row.run)
            names.append((row.high, row.low))
            runs.append(row.run)
    yield result()


def repeated_spans(texts: DataFrame, scratch: Scratch, parts: int = 1) -> DataFrame:
    """``id, content, spans``: the ranges of the ``bytes`` of each text that are repeats, not yet merged."""
    runs = scratch.save(texts.filter(F.length("bytes") >= MIN_BYTES).mapInPandas(_find_runs(parts), RUN))
    kinds = runs.groupBy("key", "high", "low").agg(F.count(F.lit(1)).alias("copies"), F.max("hits").alias("hits"), F.min(F.struct("id", "content", "start", "size")).alias("one"))
    kinds = scratch.save(kinds)
    size = F.sum(F.col("one.size").cast("long") + MIN_BYTES - 1)
    keys = kinds.groupBy("key").agg(F.count(F.lit(1)).alias("kinds"), F.max("hits").alias("most"), size.alias("size")).filter("kinds > 1 OR most > 1")
    # Runs that differ from each other, or may repeat themselves: their bytes are needed.
    large = (F.col("kinds") > 1) & (F.col("size") > SORT_BYTES)
    open_runs = kinds.join(keys.select("key", large.alias("large")), "key").select("key", "high", "low", "large", "one.*")
    if parts >= MIN_BYTES:  # runs of single strings: those that differ have nothing in common
        open_runs = open_runs.limit(0)
    wanted = scratch.save(open_runs.groupBy("id", "content").agg(F.collect_list(F.struct("key", "high", "low", "large", "start", "size")).alias("runs")))
    needed = texts.filter(hash_filter(wanted.select("content"))("content"))
    each = join_rows(needed, wanted).dropDuplicates(["id", "content"]).select("bytes", F.explode("runs").alias("r"))
    cut = scratch.save(each.select("r.key", "r.high", "r.low", "r.large", F.expr(f"substring(bytes, r.start + 1, r.size + {MIN_BYTES - 1})").alias("run")))
    ranges = cut.filter("NOT large").select("key", "high", "low", "run").repartition("key").sortWithinPartitions("key").mapInPandas(_sort_runs, RANGE)
    rest = cut.filter("large").select(F.col("high").alias("id"), F.col("low").alias("content"), F.col("run").alias("bytes"))
    if not rest.isEmpty():
        deeper = repeated_spans(rest, scratch, 8 * parts).select("id", "content", F.explode("spans").alias("s"))
        ranges = ranges.unionByName(deeper.select(F.col("id").alias("high"), F.col("content").alias("low"), "s.first", "s.last"))
    ranges = ranges.groupBy("high", "low").agg(F.collect_list(F.struct("first", "last")).alias("parts"))
    whole = F.array(F.struct(F.lit(0).alias("first"), (F.col("size") + MIN_BYTES - 1).alias("last")))
    copied = kinds.filter("copies > 1").select("high", "low", F.lit(True).alias("copied"))
    found = scratch.save(ranges.join(copied, ["high", "low"], "full"))
    spans = runs.join(scratch.small(found), ["high", "low"]).select(
        "id", "content", "start", F.explode(F.when(F.col("copied"), whole).otherwise(F.col("parts"))).alias("p")
    )
    span = F.struct((F.col("start") + F.col("p.first")).alias("first"), (F.col("start") + F.col("p.last")).alias("last"))
    result = scratch.save(spans.groupBy("id", "content").agg(F.collect_set(span).alias("spans")))
    scratch.drop(runs, kinds, wanted, cut, found)
    return result


def _cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    rows = []
    for text, ranges in zip(texts, spans):
        kept, at, n = [], 0, 0
        for first, last in sorted((s["first"], s["last"]) for s in (ranges if ranges is not None else [])):
            if first > at or not n:
                kept.append(text[at:first])
                n += 1
            at = max(at, last)
        rows.append((b"".join([*kept, text[at:]]), n))
    return pd.DataFrame(rows, columns=["kept", "spans"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``n_bytes``, the bytes ``kept``, and ``n_spans``, the number of removed ranges."""
    scratch = Scratch(docs.sparkSession, "suffix-dedup")
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = repeated_spans(docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("content"), text.cast("binary").alias("bytes")), scratch)
    slim = docs.select(id_col, text_col)
    data = F.coalesce(F.col(f"doc.{text_col}"), F.lit("")).cast("binary")
    # Only texts that may have something to remove are joined, and so shuffled.
    may_repeat = hash_filter(found.select("content"))(F.xxhash64(F.coalesce(text_col, F.lit(""))))
    joined = matched(slim.filter(may_repeat), found, id_col, text_col, "left").select(F.col(f"doc.{id_col}").alias(id_col), data.alias("bytes"), "spans")
    rest = slim.filter(~may_repeat).select(id_col, F.coalesce(text_col, F.lit("")).cast("binary").alias("bytes"))
    whole = joined.filter("spans IS NULL").drop("spans").unionByName(rest)
    whole = whole.select(id_col, F.length("bytes").alias("n_bytes"), F.col("bytes").alias("kept"), F.lit(0).alias("n_spans"))
    cut = joined.filter("spans IS NOT NULL").select(id_col, F.length("bytes").alias("n_bytes"), F.pandas_udf(_cut, "kept binary, spans int")("bytes", "spans").alias("cut"))
    return whole.unionByName(cut.select(id_col, "n_bytes", "cut.kept", F.col("cut.spans").alias("n_spans")))
