"""Find benchmark passages in training documents by winnowed fingerprints.

Ten consecutive words hold seven hashes of four words each. The smallest of them is the window's
fingerprint, so equal windows have equal fingerprints wherever they stand: no shared run of ten
words is missed, and neighbouring windows mostly share one. Documents and benchmark are joined on
fingerprints; each hit is then extended to its whole window and compared word by word. A benchmark
item of fewer words is one window, whose fingerprint is the hash of all its words.

Defined results: null and empty texts have no words; items without an id count as hits but are not
listed; repeated rows get equal results; columns other than the named ones are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.tables import Scratch, join_rows, matched

WINDOW_WORDS = 10
GRAM_WORDS = 4
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _shifted(array: str, by: int, combine) -> Column:
    """Combines each element with the one ``by`` places later."""
    length = F.greatest(F.size(array) - by, F.lit(0))
    return F.zip_with(F.slice(array, F.lit(1), length), F.slice(array, F.lit(by + 1), length), combine)


def with_fingerprints(texts: DataFrame, words: int) -> DataFrame:
    """Adds ``prints``: the fingerprint of each window of ``words`` words of ``text``, in order.

    All letters are lower-cased here, which is quick and never separates equal texts. (Capital
    sigma is replaced first, as its small form depends on the letters around it.)
    """
    folded = F.lower(F.replace("text", F.lit("Σ"), F.lit("σ")))
    split = texts.withColumn("w1", F.array_remove(F.split(folded, SEPARATORS), ""))
    if words < WINDOW_WORDS:
        length = F.greatest(F.size("w1") - (words - 1), F.lit(0))
        grams = F.transform(F.slice("w1", F.lit(1), length), lambda _, i: F.xxhash64(F.slice("w1", i + 1, F.lit(words))))
        return split.withColumn("prints", grams).drop("w1")
    steps = [("w1", 1, F.xxhash64), ("g2", 2, F.xxhash64), ("g4", 1, F.least), ("m2", 2, F.least), ("m4", 3, F.least)]
    for (source, by, combine), name in zip(steps, ["g2", "g4", "m2", "m4", "prints"]):
        split = split.withColumn(name, _shifted(source, by, lambda a, b: combine(a, b))).drop(source)
    return split


def with_windows(texts: DataFrame, words: int, wanted: Column | None = None) -> DataFrame:
    """``window, at, print`` of each window (words joined by a space), where its fingerprint is in ``wanted``."""
    exact = F.array_remove(F.split(F.translate("text", UPPER, UPPER.lower()), SEPARATORS), "")
    split = with_fingerprints(texts, words).withColumn("words", exact).withColumn("n", F.size("words"))
    found = F.transform("prints", lambda p, i: F.struct(p.alias("print"), i.alias("at")))
    if wanted is not None:
        found = F.filter(found, lambda x: F.array_contains(wanted, x["print"]))
    each = split.select("*", F.explode(found).alias("x"))
    return each.select("*", "x.print", "x.at", F.array_join(F.slice("words", F.col("x.at") + 1, words), " ").alias("window")).drop(
        "x", "words", "prints", "text", "n"
    )


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """One row per document: ``n_words``, ``hits`` (positions of words in benchmark windows) and sorted ``items``."""
    scratch = Scratch(docs.sparkSession, "decontamination")
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("content"), text.alias("text"))
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.coalesce(F.col(item_text_col), F.lit("")).alias("text"))
    items = items.withColumn("size", F.least(F.regexp_count("text", F.lit(WORD)), F.lit(WINDOW_WORDS)))
    sizes = [r[0] for r in items.filter("size > 0").select("size").distinct().collect()]  # at most WINDOW_WORDS numbers

    found = []
    for size in sizes:
        windows = scratch.save(with_windows(items.filter(F.col("size") == size).drop("size"), size))
        prints = scratch.save(windows.select("print").distinct())
        sketch = with_fingerprints(texts, size).select("id", "content", F.explode(F.array_distinct("prints")).alias("print"))
        matched = sketch.join(scratch.small(prints), "print", "left_semi")
        candidates = scratch.save(matched.groupBy("id", "content").agg(F.collect_set("print").alias("wanted")))
        suspects = join_rows(texts, scratch.small(candidates)).dropDuplicates(["id", "content"])
        hits = with_windows(suspects, size, F.col("wanted")).select("id", "content", "at", "window")
        found.append(hits.join(scratch.small(windows).select("window", "item"), "window").select("id", "content", "at", F.lit(size).alias("size"), "item"))
    counted = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("content"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"))
    no_hits, no_items = F.expr("CAST(array() AS array<int>)"), F.expr("CAST(array() AS array<string>)")
    if not found:
        return counted.select(F.col("id").alias(id_col), "content", "n_words", no_hits.alias("hits"), no_items.alias("items"))
    spans = reduce(DataFrame.unionByName, found).groupBy("id", "content").agg(
        F.collect_set(F.struct(F.col("at").alias("start"), (F.col("at") + F.col("size")).alias("end"))).alias("spans"),
        F.array_sort(F.collect_set("item")).alias("items"),
    )
    hits = scratch.save(spans.select("id", "content", covered_words("spans").alias("hits"), "items"))
    return join_rows(counted, scratch.small(hits), "left").select(
        F.col("id").alias(id_col), "content", "n_words",
        F.coalesce("hits", no_hits).alias("hits"), F.coalesce("items", no_items).alias("items"),
    )


def covered_words(spans: str) -> Column:
    """Positions of the words inside any of the ranges, each once, in order."""
    each = F.transform(spans, lambda s: F.sequence(s["start"], s["end"] - 1))
    return F.array_sort(F.array_distinct(F.flatten(each)))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without any benchmark passage."""
    scratch = Scratch(docs.sparkSession, "decontamination")
    hits = benchmark_hits(docs, benchmark, id_col, text_col).filter(F.size("hits") > 0)
    found = scratch.save(hits.select(F.col(id_col).alias("id"), "content"))
    return matched(docs, scratch.small(found), id_col, text_col, "left_anti").select("doc.*")
