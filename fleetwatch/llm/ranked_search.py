"""Ranked lexical search: the best documents for each query of a stated set, by BM25 in whole numbers.

The documents are indexed in blocks, each a row of its own with the lists of those terms that the queries
hold. Queries are scored block by block in two ways at once. Short lists are added up term by term into one
list of partial scores. That list then goes, with the highest of its scores as its bound, into the
document-at-a-time search over the long lists: a document is looked at only if the lists it stands in could
lift it among the best found so far, and dropped as soon as the lists left to look up can't. The best scores
found are carried on to the next blocks of the task, so later blocks skip more.

Defined results: a null or empty text has no terms and is never found; a query without terms finds nothing;
equal scores rank by ascending id; repeated documents are found each for itself, and repeated queries answered
each for itself. Documents without an id are left out, as no result could name them. Other columns play no part.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from fleetwatch.llm.tables import Scratch
from fleetwatch.llm.words import slices, split_words

SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Text of the queries that are answered together; more queries take another pass.
QUERY_BYTES = 4 << 20
#: A list is short if it holds at most this share of a block's documents.
SHORT = 1 / 16


def _index(docs: DataFrame, terms: list[str]) -> DataFrame:
    """One row per block: ids and lengths of its documents, and for each term that occurs, the documents that hold it and how often."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = pa.array(terms, pa.string())
        for block in slices(batches, 1):
            words, lengths = split_words(block.column(1), SEPARATORS)
            places = np.repeat(np.arange(len(lengths)), lengths)
            found = pc.index_in(words, value_set=wanted)
            held = np.asarray(found.is_valid())
            keys, counts = np.unique(np.asarray(found.drop_null()).astype(np.int64) * len(lengths) + places[held], return_counts=True)
            starts = np.flatnonzero(np.diff(keys // len(lengths), prepend=-1))
            sizes = np.diff(starts, append=len(keys))
            columns = {
                "n_docs": int((lengths > 0).sum()), "n_words": int(lengths.sum()), "terms": (keys[starts] // len(lengths)).tolist(), "sizes": sizes.tolist(),
                "ids": np.asarray(block.column(0)).astype("<i8").tobytes(), "lengths": lengths.astype("<i8").tobytes(),
                "places": (keys % len(lengths)).astype("<i4").tobytes(), "counts": counts.astype("<i4").tobytes(),
            }
            yield pa.RecordBatch.from_pylist([columns], schema=types)

    lists = pa.list_(pa.int32())
    types = pa.schema(
        {"n_docs": pa.int64(), "n_words": pa.int64(), "terms": lists, "sizes": lists, **dict.fromkeys(["ids", "lengths", "places", "counts"], pa.binary())}
    )
    columns = "n_docs long, n_words long, terms array<int>, sizes array<int>, ids binary, lengths binary, places binary, counts binary"
    return docs.mapInArrow(index, columns)


def term_weight(n_docs: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))


class BestDocuments:
    """The best documents found for one query, highest score first."""

    def __init__(self, limit: int):
        self.limit = limit
        self.ids = self.scores = np.empty(0, np.int64)

    def needed(self) -> int:
        """The lowest score that can still enter."""
        return int(self.scores[-1]) if len(self.scores) == self.limit else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids, ids]), np.concatenate([self.scores, scores])
        best = np.lexsort([ids, -scores])[: self.limit]
        self.ids, self.scores = ids[best], scores[best]


def search_block(lists: list[tuple[np.ndarray, np.ndarray]], n_docs: int, needed: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the documents that score ``needed`` or more.

    ``lists`` has the ascending places of the documents that hold a term, and what the term adds to each.
    """
    short = [entry for entry in lists if len(entry[0]) <= n_docs * SHORT]
    lists = [entry for entry in lists if len(entry[0]) > n_docs * SHORT]
    if short:
        places, at = np.unique(np.concatenate([p for p, _ in short]), return_inverse=True)
        sums = np.zeros(len(places), np.int64)
        np.add.at(sums, at, np.concatenate([s for _, s in short]))
        lists.append((places, sums))
    bounds = sorted(((int(scores.max()), at) for at, (_, scores) in enumerate(lists)), reverse=True)
    left = sum(bound for bound, _ in bounds)
    places = scores = np.empty(0, np.int64)
    for bound, at in bounds:
        held, added = lists[at]
        # New documents enter only while the lists from here on could lift them high enough.
        if left >= needed:
            merged = np.union1d(places, held)
            grown = np.zeros(len(merged), np.int64)
            grown[np.searchsorted(merged, places)] = scores
            grown[np.searchsorted(merged, held)] += added
            places, scores = merged, grown
        elif len(places):
            near = np.minimum(np.searchsorted(held, places), len(held) - 1)
            scores = scores + np.where(held[near] == places, added[near], 0)
        left -= bound
        hopeful = scores + left >= needed
        places, scores = places[hopeful], scores[hopeful]
    return places, scores


def _search(index: DataFrame, queries: list[Counter], weights: dict[int, int], n_docs: int, n_words: int, limit: int) -> DataFrame:
    """The best documents of each task for each query, by the query's number."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [BestDocuments(limit) for _ in queries]
        for batch in batches:
            for block in batch.to_pylist():
                ids, lengths = np.frombuffer(block["ids"], "<i8"), np.frombuffer(block["lengths"], "<i8")
                places, counts = np.frombuffer(block["places"], "<i4"), np.frombuffer(block["counts"], "<i4").astype(np.int64)
                norm = 75 + 25 * lengths * n_docs // max(n_words, 1)
                gains = 1_000_000_000 * counts // (1000 * counts + 12 * norm[places])
                ends = np.cumsum(block["sizes"]).tolist()
                lists = {t: slice(end - size, end) for t, size, end in zip(block["terms"], block["sizes"], ends)}
                for query, found in zip(queries, best):
                    held = [(places[lists[t]], times * weights[t] * gains[lists[t]]) for t, times in query.items() if t in lists]
                    if held:
                        at, scores = search_block(held, len(ids), found.needed())
                        found.add(ids[at], scores)
        numbers = np.repeat(np.arange(len(best)), [len(b.ids) for b in best])
        none = np.empty(0, np.int64)
        columns = [numbers, np.concatenate([none, *(b.ids for b in best)]), np.concatenate([none, *(b.scores for b in best)])]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query", "doc", "score"])

    return index.mapInArrow(search, "query long, doc long, score long")


def _answer(docs: DataFrame, queries: list[Row], limit: int, scratch: Scratch) -> DataFrame:
    """``query, rank, doc, score`` for queries that fit in memory, by their places in the list."""
    words, counts = split_words(pa.array([q.text for q in queries], pa.string()), SEPARATORS)
    encoded = words.dictionary_encode()
    numbers = iter(encoded.indices.to_pylist())
    asked = [Counter(next(numbers) for _ in range(n)) for n in counts.tolist()]

    index = scratch.save(_index(docs, encoded.dictionary.to_pylist()))
    totals = index.agg(F.sum("n_docs"), F.sum("n_words")).first()
    n_docs, n_words = (total or 0 for total in totals)
    holding = index.select(F.explode(F.arrays_zip("terms", "sizes")).alias("t")).groupBy("t.terms").agg(F.sum("t.sizes").alias("n"))
    weights = {row.terms: term_weight(n_docs, row.n) for row in holding.toLocalIterator()}

    best = _search(index, asked, weights, n_docs, n_words, limit)
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc")
    return best.filter("score > 0").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= limit)


def search(
    docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    query_id_col: str = "item_id", query_text_col: str = "text", limit: int = 20,
) -> DataFrame:
    """``item_id, rank, doc_id, score`` of the ``limit`` best documents for each query. Document ids are whole numbers."""
    spark = docs.sparkSession
    scratch = Scratch(spark, "search")
    texts = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    asked = queries.select(F.col(query_id_col).alias("id"), F.coalesce(query_text_col, F.lit("")).alias("text"))
    total = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // QUERY_BYTES + 1
    asked = scratch.save(asked.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks))))

    answers = []
    for block in range(blocks):
        rows = asked.filter(F.col("block") == block).collect()
        names = spark.createDataFrame([(at, row.id) for at, row in enumerate(rows)], f"number long, {query_id_col} {asked.schema['id'].dataType.simpleString()}")
        found = _answer(texts, rows, limit, scratch)
        answers.append(found.join(names, F.col("query") == F.col("number")).select(query_id_col, "rank", F.col("doc").alias(id_col), "score"))
    return reduce(DataFrame.unionAll, answers)
