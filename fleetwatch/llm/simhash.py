"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each the majority over the hashes of all word shingles. Texts that share
most shingles differ in few bits. To find all pairs within three bits, each fingerprint is cut into
two halves: one half of such a pair differs in at most one bit. Every fingerprint is stored under
both halves, and looked up under every half within one bit of its own; whole distances are then
verified. Only distinct fingerprints are compared, so a million copies cost as much as one text.

Defined results: null and empty texts have fingerprint zero and are linked like any other;
repeated rows get equal results; an empty table gives an empty result; columns other than the
named ones are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fleetwatch.llm.components import connected_components
from fleetwatch.llm.tables import Scratch

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
#: Shingles whose bits are counted at once, which bounds the memory for very long texts.
BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of UTF-8 bytes, as a signed 64-bit number. Only A-Z are lower-cased."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [e + i for i, e in enumerate(accumulate(map(len, words)))]
    starts = [0, *(e + 1 for e in ends)]
    spans = list(zip(starts, ends[shingle_words - 1 :])) or [(0, len(joined))]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(spans), BLOCK):
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in spans[at : at + BLOCK]], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(spans), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id, fp``: the fingerprint of every whole text."""

    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t or b"", shingle_words) for t in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col).cast("binary")).alias("fp"))


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of nodes whose fingerprints differ in at most three bits, from distinct ``fp, node``."""
    halves = F.array(F.shiftrightunsigned("fp", 32), F.col("fp").bitwiseAND(0xFFFFFFFF))
    stored = distinct.select("fp", "node", F.posexplode(halves).alias("half", "key"))
    # Of two halves that differ in one bit, one lacks that bit: setting it finds the other.
    ball = F.transform(F.sequence(F.lit(0), F.lit(31)), lambda i: F.col("key").bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), i)))
    near = F.filter(ball, lambda k: k != F.col("key"))
    probes = stored.select("fp", "node", "half", F.col("key").alias("own"), F.explode(F.concat(F.array("key"), near)).alias("key"))
    matches = stored.select(F.col("fp").alias("other_fp"), F.col("node").alias("b"), "half", "key")
    distance = F.bit_count(F.col("fp").bitwiseXOR(F.col("other_fp")))
    found = probes.join(matches, ["half", "key"]).filter(
        (distance <= MAX_DISTANCE) & ((F.col("own") != F.col("key")) | (F.col("fp") < F.col("other_fp")))
    )
    return found.select(F.col("node").alias("a"), "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Per document its ``fingerprint`` (hex) and ``component_id``, the smallest id it is linked to over any steps."""
    scratch = Scratch(docs.sparkSession, "simhash")
    prints = scratch.save(fingerprints(docs, id_col, text_col, shingle_words))
    distinct = scratch.save(prints.groupBy("fp").agg(F.min("id").alias("node")))
    components = connected_components(fingerprint_links(distinct))
    classes = distinct.join(components, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return prints.join(classes, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One document of each group: the one with the smallest id. Rows without an id stay."""
    scratch = Scratch(docs.sparkSession, "simhash")
    groups = near_duplicates(docs, id_col, text_col, shingle_words).groupBy(F.col(id_col).alias("copy")).agg(
        F.count(F.lit(1)).alias("rows"), F.min(F.struct("component_id", "fingerprint")).alias("first")
    )
    repeated = scratch.save(groups.filter("copy IS NOT NULL AND (rows > 1 OR copy <> first.component_id)").select("copy", F.expr("copy = first.component_id").alias("stays")))
    whole = docs.select(F.struct("*").alias("doc")).join(scratch.small(repeated), F.col(f"doc.{id_col}") == F.col("copy"), "left")
    single = whole.filter("stays IS NULL")
    one_of_many = whole.filter("stays").dropDuplicates(["copy"])
    return single.unionByName(one_of_many).select("doc.*")
