"""Find passages that stand, exactly or nearly, in more than one document.

A text is a sequence of hashed five-word shingles. For one hash function, the smallest shingle of a
range is the root of the range's Cartesian tree, and neighbouring ranges mostly have the same root: a
compact window is a run of ranges, each as long as the shortest passage, that share one. Only roots with
room for a passage around them are built, which the minima of a sliding range give directly.

1. Texts are narrowed to the places where the windows of two functions have a signature that another text
   has too. Most texts of a corpus have none.
2. There, the windows of several functions are joined into keys: a key stands for ranges that agree in all of
   them. Each text is compared with the first one that has its key, so comparisons grow with the keys and not
   with the pairs of a group.
3. Where no passage is found around a key, the texts of that key only share a phrase, or belong to different
   passages. They get new keys, of three times as many functions, which part them. Texts that have settled all
   their keys are then compared with the others only, not among themselves. This ends when every text agrees with
   the first one of its key.

Defined results: whole copies of a text are linked to the first of them, which stands for them in all other
comparisons. Null, empty and short texts have no passages; of several texts with one id, one counts; rows
without an id are left out; an empty table gives an empty result; columns other than the named ones are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fleetwatch.llm.tables import Scratch, hash_filter

SHINGLE_WORDS = 5
MIN_WORDS = 50
MIN_SIMILARITY = 0.8
#: Shingles of the shortest passage.
RANGE = MIN_WORDS - SHINGLE_WORDS + 1
#: Functions that narrow texts to places worth a closer look, and how many of them must agree with other texts.
FIRST_FUNCTIONS, FIRST_AGREEING = 4, 2
#: Keys of each place, and functions that each of them joins at first. Ranges that share two thirds of all their shingles
#: (four fifths of either one) have a key in common 97 times in a hundred.
KEYS, JOINED = 10, 3
#: Texts that are worked on at once.
BLOCK = 256

WINDOW = "signature long, id long, content long, first int, last int"
KEY = "key long, id long, open boolean, first int, last int"
PASSAGE = "id long, other long, first_word int, last_word int, similarity double"


def shingles_of(text: bytes) -> np.ndarray:
    """Hashes of each five words in a row, with A-Z in lower case."""
    words = text.lower().split()
    joined = b" ".join(words)
    ends = [end + i for i, end in enumerate(accumulate(map(len, words)))]
    spans = zip([0, *(end + 1 for end in ends)], ends[SHINGLE_WORDS - 1 :])
    return np.array([xxh64_intdigest(joined[a:b]) for a, b in spans], np.uint64)


def signatures(shingles: np.ndarray, function: int) -> np.ndarray:
    """The smallest value that a hash function gives to the shingles of each range."""
    smallest = shingles + np.uint64(0x9E3779B97F4A7C15 * (function + 1) % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        smallest = (smallest ^ smallest >> np.uint64(shift)) * np.uint64(factor)
    width = 1
    while width < RANGE:
        step = min(width, RANGE - width)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        width += step
    return smallest


def compact_windows(values: np.ndarray, usable: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place of each run of usable places with one value."""
    parted = values[1:] != values[:-1]
    first = usable & np.concatenate([[True], parted | ~usable[:-1]])
    last = usable & np.concatenate([parted | ~usable[1:], [True]])
    return np.flatnonzero(first), np.flatnonzero(last)


def _joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All shingles in a row, where each text starts, and for each range its text and whether it lies within it."""
    lengths = np.array([len(text) for text in texts])
    owner = np.repeat(np.arange(len(texts)), lengths)
    ranges = max(len(owner) - RANGE + 1, 0)
    return np.concatenate(texts), np.cumsum(lengths) - lengths, owner[:ranges], owner[:ranges] == owner[len(owner) - ranges :]


def _find_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), BLOCK):
            part = batch.iloc[at : at + BLOCK]
            shingles, starts, owner, whole = _joined([shingles_of(text) for text in part["bytes"]])
            if not whole.any():
                continue
            for function in range(FIRST_FUNCTIONS):
                values = signatures(shingles, function)
                first, last = compact_windows(values, whole)
                text = owner[first]
                yield pd.DataFrame({
                    "signature": values[first].view(np.int64), "id": part["id"].to_numpy()[text], "content": part["content"].to_numpy()[text],
                    "first": first - starts[text], "last": last - starts[text],
                })


def _pack_shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), BLOCK):
            part = batch.iloc[at : at + BLOCK]
            # Half of each hash: within a pair of texts, a chance match of 32 bits changes no result.
            yield pd.DataFrame({"id": part["id"], "shingles": [shingles_of(text).astype(np.uint32).tobytes() for text in part["bytes"]]})


def _find_keys(joined: int, agreeing: int):
    """Keys of ``joined`` functions for all places that lie in at least ``agreeing`` of a text's ``windows``."""

    def keys_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.iloc[at : at + BLOCK]
                shingles, starts, owner, whole = _joined([np.frombuffer(x, np.uint32).astype(np.uint64) for x in part["shingles"]])
                steps = np.zeros(len(owner) + 1, np.int64)
                for start, first, last in zip(starts, part["firsts"], part["lasts"]):
                    np.add.at(steps, start + first, 1)
                    np.add.at(steps, start + last + 1, -1)
                usable = whole & (np.cumsum(steps)[:-1] >= agreeing)
                for key in range(KEYS):
                    values = np.zeros(len(owner), np.uint64)
                    for function in range(key * joined, (key + 1) * joined):
                        values = (values ^ values >> np.uint64(29)) * np.uint64(0xD6E8FEB86659FD93) + signatures(shingles, FIRST_FUNCTIONS + function)
                    first, last = compact_windows(values, usable)
                    text = owner[first]
                    yield pd.DataFrame({"key": values[first].view(np.int64), "id": part["id"].to_numpy()[text], "open": part["open"].to_numpy()[text], "first": first - starts[text], "last": last - starts[text]})

    return keys_of


def similar_ranges(shingles: np.ndarray, others: np.ndarray) -> list[tuple[int, int, float]]:
    """``first, end, share`` of all separate ranges of shingles of which at least ``MIN_SIMILARITY`` are among ``others``.

    The longest range is taken first, then the longest on either side of it, and so on.
    """
    found = np.isin(shingles, others)
    ranges, rest = [], [(0, len(found))]
    while rest:
        at, stop = rest.pop()
        if stop - at < RANGE:
            continue
        first, end = (at + x for x in _longest_range(found[at:stop]))
        if end - first >= RANGE:
            ranges.append((first, end, float(found[first:end].mean())))
            rest += [(at, first), (end, stop)]
    return sorted(ranges)


def _longest_range(found: np.ndarray) -> tuple[int, int]:
    # A range qualifies if this sum is no smaller at its end than at its start.
    total = np.concatenate([[0], np.cumsum(np.where(found, 100 - round(100 * MIN_SIMILARITY), -round(100 * MIN_SIMILARITY)))])
    lowest = np.minimum.accumulate(total)
    starts = np.searchsorted(-lowest, -total, "left")  # the first place that is no higher
    end = int((np.arange(len(total)) - starts).argmax())
    return int(starts[end]), end


def _verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for row in batch.itertuples(index=False):
            for first, end, share in similar_ranges(np.frombuffer(row.shingles, np.uint32), np.frombuffer(row.other_shingles, np.uint32)):
                rows.append((row.id, row.other, first, end + SHINGLE_WORDS - 1, share))
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in PASSAGE.split(", ")])


def _several(rows: DataFrame, key: str, holder: str) -> DataFrame:
    """The values of ``key`` that more than one ``holder`` has."""
    return rows.groupBy(key).agg(F.min(holder).alias("a"), F.max(holder).alias("b")).filter("a < b").select(key)


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per passage that a document shares with an earlier one: the range of words (end exclusive) and its similarity."""
    scratch = Scratch(docs.sparkSession, "passages")
    text = F.col(text_col).cast("string")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), text.cast("binary").alias("bytes"), F.xxhash64(text).alias("content"))
    texts = texts.filter("id IS NOT NULL AND bytes IS NOT NULL")
    words = F.regexp_count(F.col("bytes").cast("string"), F.lit(r"[^ \x09-\x0D]+"))
    contents = scratch.save(texts.groupBy("id").agg(F.min(F.struct("content", words.alias("words"))).alias("text")).select("id", "text.*"))
    firsts = scratch.save(contents.groupBy("content").agg(F.min("id").alias("other")))
    copies = contents.join(firsts, "content").filter(f"id > other AND words >= {MIN_WORDS}")
    found = scratch.save(copies.select("id", "other", F.lit(0).alias("first_word"), F.col("words").cast("int").alias("last_word"), F.lit(1.0).alias("similarity")))

    windows = scratch.save(texts.mapInPandas(_find_windows, WINDOW))
    repeated = scratch.save(_several(windows, "signature", "content"))
    alike = windows.filter(hash_filter(repeated)("signature")).join(repeated, "signature", "left_semi")
    alike = alike.join(firsts.withColumnRenamed("other", "id"), ["id", "content"], "left_semi")
    places = scratch.save(_places(alike.withColumn("open", F.lit(True)).groupBy("id", "content")))
    scratch.drop(windows, repeated)
    wanted = scratch.small(scratch.save(places.select("id", "content")))
    shingles = scratch.save(texts.join(wanted, ["id", "content"], "left_semi").mapInPandas(_pack_shingles, "id long, shingles binary").dropDuplicates(["id"]))

    tried, joined, agreeing = None, JOINED, FIRST_AGREEING
    while True:
        near = shingles.join(scratch.small(places), "id").select("id", "open", "shingles", "firsts", "lasts")
        keys = scratch.save(near.mapInPandas(_find_keys(joined, agreeing), KEY))
        earliest = keys.groupBy("key").agg(F.min(F.struct("id", "open")).alias("earliest"), F.max("id").alias("end")).filter("earliest.id < end")
        linked = keys.join(earliest, "key").filter("id > earliest.id").withColumn("compared", F.expr("open OR earliest.open"))
        linked = scratch.save(linked.select("key", "id", "first", "last", F.col("earliest.id").alias("other"), "compared"))
        scratch.drop(keys, places)
        pairs = linked.filter("compared").select("id", "other").distinct()
        pairs = scratch.save(pairs if tried is None else pairs.join(tried, ["id", "other"], "left_anti"))
        tried = pairs if tried is None else tried.unionByName(pairs)
        found = found.unionByName(scratch.save(_with_shingles(scratch, pairs, shingles).mapInPandas(_verify, PASSAGE)))
        # A passage settles the keys of ranges whose middle lies in it.
        passages = found.groupBy("id", "other").agg(F.collect_list(F.struct("first_word", "last_word")).alias("passages"))
        middle = F.col("first") + RANGE // 2
        around = F.exists("passages", lambda x: (x["first_word"] <= middle) & (middle + SHINGLE_WORDS <= x["last_word"]))
        open_ = F.col("compared") & ~F.coalesce(around, F.lit(False))
        judged = scratch.save(linked.join(passages, ["id", "other"], "left").select("key", "id", "first", "last", open_.alias("open")))
        # Texts that differ from the first one of their key may still be like each other.
        unsettled = judged.groupBy("key").agg(F.bool_or("open").alias("any"), F.min("id").alias("a"), F.max("id").alias("b")).filter("any AND a < b")
        places = scratch.save(_places(judged.join(unsettled.select("key"), "key", "left_semi").groupBy("id")))
        scratch.drop(linked, judged)
        if places.isEmpty():
            return found.withColumnRenamed("id", id_col)
        joined, agreeing = 3 * joined, 1


def _with_shingles(scratch: Scratch, pairs: DataFrame, shingles: DataFrame) -> DataFrame:
    """Adds the shingles of both texts to each pair; of the second ones, only those asked for are moved."""
    asked = scratch.small(scratch.save(pairs.select(F.col("other").alias("id")).distinct()))
    others = shingles.join(asked, "id", "left_semi").select(F.col("id").alias("other"), F.col("shingles").alias("other_shingles"))
    return scratch.small(pairs).join(shingles, "id").join(others, "other")


def _places(windows) -> DataFrame:
    """The first and the last places of the windows of each text, as two lists, and whether any of them is open."""
    return windows.agg(F.collect_list("first").alias("firsts"), F.collect_list("last").alias("lasts"), F.bool_or("open").alias("open"))
