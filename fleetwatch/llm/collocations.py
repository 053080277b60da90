"""Phrases whose words stand together more often than chance, from a weighted de Bruijn graph of the corpus.

The nodes of the graph are word sequences, and an edge is a sequence of five words: it leads from its
first four to its last four. Only edges are counted in the texts. Each place in a text starts one edge, or
a shorter one where its piece of text ends. So a phrase occurs as often as edges begin with it: the counts
of shorter phrases are the flow through the nodes, with the short edges correcting for piece ends.

Few places can start a frequent phrase. A first pass therefore counts pairs of neighbouring words by
hash, and pieces also end between words whose pair can't be frequent. Hash collisions only add to a count, so
no frequent phrase is lost. What the first pass hands to the second is a bit field of fixed size; the fuller
it is, the more needless edges are counted, but results stay the same.

A node whose whole flow runs along one edge is no phrase of its own: the path through it is compacted into
the longer phrase. As counts never rise with length, it is enough to compare phrases one word apart.

Defined results: null texts are empty; documents without a language belong to ``und``; repeated rows count
each time; an empty table gives no rows. Columns other than text and language play no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.llm.tables import Scratch
from fleetwatch.llm.words import slices, split_words

#: Words of an edge, and so of the longest phrase.
LONGEST = 5
#: Bits that tell which words and pairs may be frequent, for all languages together.
FILTER_BITS = 27
#: Text whose pairs are counted in one group.
GROUP_BYTES = 32 << 20
#: Hashes that a task collects before it counts them.
HASHES = 4 << 20
#: Different edges that a task adds up before it hands them on.
EDGES = 1 << 20
PIECE_END = r"[.,;:!?\n-\r]"
UNKNOWN = "und"


def _mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit hashes evenly over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Pieces:
    """The words of some texts of one language, as numbers into ``vocabulary``, with the piece ends between them."""

    def __init__(self, lang: str, texts: pa.Array):
        marked = pc.binary_join_element_wise(pc.replace_substring_regex(pc.fill_null(texts, ""), PIECE_END, " \n "), "\n", " ")
        encoded = split_words(marked, "[ \t]+")[0].dictionary_encode()
        self.lang = lang
        self.vocabulary = encoded.dictionary
        places = np.asarray(encoded.indices)
        is_word = np.asarray(pc.not_equal(encoded.dictionary, "\n"))[places]
        at = np.flatnonzero(is_word)
        self.words = places[at]
        #: Whether a word is followed by another of its piece.
        self.followed = np.diff(at, append=at[-1:] + 2) == 1
        salt = pd.util.hash_array(np.array([lang], object), categorize=False)
        self.hashes = _mix(pd.util.hash_array(np.array(encoded.dictionary.to_pylist(), object), categorize=False) + salt)

    def word_hashes(self) -> np.ndarray:
        return self.hashes[self.words]

    def pair_hashes(self) -> np.ndarray:
        """The hash of each word with its follower; of no meaning where it has none."""
        first = self.word_hashes()
        return _mix(first * np.uint64(3) + np.roll(first, -1))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Pieces]:
    for batch in slices(batches, 1):
        langs = batch.column(0)
        for lang in pc.unique(langs).to_pylist():
            pieces = Pieces(lang, batch.column(1).filter(pc.equal(langs, lang)))
            if len(pieces.words):
                yield pieces


def _frequent_filter(texts: DataFrame, min_count: int, total_bytes: int) -> np.ndarray:
    """Bits by hash: set for each word and pair that occurs ``min_count`` times in its language, and for few others."""
    group_bits = min(max(6, (total_bytes // GROUP_BYTES).bit_length()), FILTER_BITS - 3)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            # Sorted by group, so that each group is one run; 32 more bits tell hashes of a group apart.
            hashes, counts = np.unique(np.concatenate(held) >> np.uint64(32 - group_bits), return_counts=True)
            groups = (hashes >> np.uint64(32)).astype(np.int64)
            starts = np.flatnonzero(np.diff(groups, prepend=-1))
            counts = np.minimum(counts, min_count).astype("<u4")
            runs = [slice(a, b) for a, b in zip(starts, [*starts[1:], len(groups)])]
            return pa.RecordBatch.from_arrays(
                [pa.array(groups[starts].astype(np.int32)), pa.array([hashes[r].astype("<u4").tobytes() for r in runs], pa.binary()),
                 pa.array([counts[r].tobytes() for r in runs], pa.binary())],
                names=["part", "hashes", "counts"],
            )

        held, size = [], 0
        for pieces in _pieces(batches):
            held += [pieces.word_hashes(), pieces.pair_hashes()[pieces.followed]]
            size += len(held[-1]) + len(held[-2])
            if size >= HASHES:
                yield counted()
                held, size = [], 0
        if held:
            yield counted()

    def frequent(rows: pa.Table) -> pa.Table:
        hashes = np.concatenate([np.frombuffer(b, "<u4") for b in rows["hashes"].to_pylist()])
        counts = np.concatenate([np.frombuffer(b, "<u4") for b in rows["counts"].to_pylist()])
        order = np.argsort(hashes)
        hashes, counts = hashes[order], counts[order]
        starts = np.flatnonzero(np.diff(hashes.astype(np.int64), prepend=-1))
        kept = hashes[starts][np.add.reduceat(counts.astype(np.int64), starts) >= min_count]
        bits = np.zeros(1 << (FILTER_BITS - group_bits), bool)
        bits[kept >> np.uint32(32 - (FILTER_BITS - group_bits))] = True
        return pa.table({"part": rows["part"][:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    counted = texts.mapInArrow(count, "part int, hashes binary, counts binary")
    field = np.zeros((1 << group_bits, 1 << (FILTER_BITS - group_bits - 3)), np.uint8)
    for row in counted.groupBy("part").applyInArrow(frequent, "part int, bits binary").toLocalIterator():
        field[row.part] = np.frombuffer(row.bits, np.uint8)
    return field.reshape(-1)


def _edges(texts: DataFrame, field: np.ndarray) -> DataFrame:
    """``lang, phrase, weight`` of the edges that start at a frequent word; the empty phrase counts all words."""
    shared = texts.sparkSession.sparkContext.broadcast(field)

    def may_be_frequent(hashes: np.ndarray) -> np.ndarray:
        bit = hashes >> np.uint64(64 - FILTER_BITS)
        return (shared.value[bit >> np.uint64(3)] >> (7 - (bit & np.uint64(7)).astype(np.uint8))) & 1 == 1

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for found in found_edges(batches):
            held.append(found)
            size += found.num_rows
            if size >= EDGES:
                held = [added_up(held)]
                size = held[0].num_rows
                if size >= EDGES / 2:
                    yield from held.pop().to_batches()
                    size = 0
        if held:
            yield from added_up(held).to_batches()

    def added_up(tables: list[pa.Table]) -> pa.Table:
        total = pa.concat_tables(tables).group_by(["lang", "phrase"]).aggregate([("weight", "sum")])
        return total.rename_columns({"weight_sum": "weight"}).select(["lang", "phrase", "weight"])

    def found_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for pieces in _pieces(batches):
            words, size = pieces.words, len(pieces.words)
            goes_on = pieces.followed & may_be_frequent(pieces.pair_hashes())
            steps = {"w0": words}
            reached = may_be_frequent(pieces.hashes)[words]
            starts = np.flatnonzero(reached)
            reached = reached[starts]
            for step in range(1, LONGEST):
                before = np.minimum(starts + step - 1, size - 1)
                reached = reached & goes_on[before]
                steps[f"w{step}"] = np.where(reached, words[np.minimum(before + 1, size - 1)], -1)
            steps["w0"] = words[starts]
            found = pa.table(steps).group_by(list(steps)).aggregate([([], "count_all")])
            taken = [pieces.vocabulary.take(pc.if_else(pc.less(c, 0), None, c).combine_chunks()) for c in found.select(list(steps)).columns]
            phrases = pa.concat_arrays([pc.binary_join_element_wise(*taken, " ", null_handling="skip"), pa.array([""])])
            weights = np.append(np.asarray(found["count_all"]), size)
            yield pa.table({"lang": pa.repeat(pieces.lang, len(weights)), "phrase": phrases, "weight": weights})

    return texts.mapInArrow(edges, "lang string, phrase string, weight long")


def _first(words: str) -> str:
    return f"substring_index(phrase, ' ', {words})"


def frequent_phrases(edges: DataFrame, min_count: int) -> DataFrame:
    """``lang, phrase, size, a``: how often phrases of up to five words occur, from ``min_count`` on, and the words of each language as the empty phrase."""
    size = "if(phrase = '', 0, length(phrase) - length(replace(phrase, ' ', '')) + 1)"
    flow = edges.selectExpr("lang", "phrase", "weight", f"explode(sequence(least(1, {size}), {size})) AS size")
    counts = flow.selectExpr("lang", f"{_first('size')} AS phrase", "size", "weight").groupBy("lang", "phrase", "size").agg(F.sum("weight").alias("a"))
    return counts.filter((F.col("a") >= min_count) | (F.col("size") == 0))


def scored_phrases(counts: DataFrame, words: DataFrame) -> DataFrame:
    """Each phrase of two words or more that no longer phrase replaces, with the cut that explains it best.

    ``words`` has the number ``n`` of words of each language ``_lang``.
    """
    whole = counts.filter("size > 1")
    part = lambda name: counts.select(F.col("lang").alias(f"{name}_lang"), F.col("phrase").alias(f"{name}_phrase"), F.col("a").alias(name))
    matches = lambda name: (F.col("lang") == F.col(f"{name}_lang")) & (F.col(f"{name}_words") == F.col(f"{name}_phrase"))

    cuts = whole.selectExpr("*", "explode(sequence(1, size - 1)) AS cut")
    cuts = cuts.selectExpr("*", f"{_first('cut')} AS l_words", f"{_first('cut - size')} AS r_words")
    cuts = cuts.join(part("l"), matches("l")).join(part("r"), matches("r")).join(words, F.col("lang") == F.col("_lang"))
    # Decimals of 38 digits hold the products exactly.
    scored = cuts.withColumn("score", F.expr("(CAST(1000 AS DECIMAL(38, 0)) * a * n) div (CAST(l AS DECIMAL(38, 0)) * r)"))
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))

    shorter = whole.filter("size > 2").selectExpr(
        "lang", "a", f"explode(array({_first('size - 1')}, {_first('1 - size')})) AS phrase"
    ).distinct()
    kept = best.join(shorter, ["lang", "phrase", "a"], "left_anti")
    return kept.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")


def collocations(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = 100, limit: int = 2000
) -> DataFrame:
    """The ``limit`` highest-scoring phrases of each language.

    ``a``, ``l`` and ``r`` count the phrase and its two parts, ``n`` all words of the language. The score
    is a thousand times what the phrase occurs more often than its parts would meet by chance.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit(UNKNOWN)).alias("lang"), F.col(text_col).alias("text"))
    scratch = Scratch(docs.sparkSession, "collocations")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    edges = scratch.save(_edges(texts, _frequent_filter(texts, min_count, total)).groupBy("lang", "phrase").agg(F.sum("weight").alias("weight")))
    counts = scratch.save(frequent_phrases(edges, min_count))
    scratch.drop(edges)

    best_first = [F.col("score").desc(), F.col("a").desc(), "phrase"]
    words = scratch.small(scratch.save(counts.filter("size = 0").selectExpr("lang AS _lang", "a AS n")))
    scored = scored_phrases(counts, words).withColumn("_share", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    # First the best of each share, so that no task ranks all phrases of a language.
    for group in (["lang", "_share"], ["lang"]):
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*best_first))).filter(F.col("rank") <= limit)
    return scored.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
