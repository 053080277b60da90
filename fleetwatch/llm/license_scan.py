"""Find licence notices in documents, also when a few of their words differ.

Notices and texts are cut into shingles of five words. Over each window of ``w`` consecutive
shingles, the smallest hash is the window's MinHash, and each distinct MinHash of a text is one band
to look up. Overlapping windows start at every word. A notice of ``n`` shingles uses the largest
``w`` of 1, 2 and 4 such that a passage with 80 % of its shingles still holds one whole window of
them in a row (a changed word inside a notice breaks four or five neighbouring shingles, not
scattered ones). That window is retrieved with certainty. Retrieved pairs are verified by the exact
share of the notice's shingles that stand together in the text. Some licences share most of their
wording, such as two versions of one. Where several of them fit one place, only the fullest match counts.

Defined results: null and empty texts have no notices; notices of fewer than five words are not
searched; repeated rows get equal results; columns other than the named ones are ignored.
"""

from __future__ import annotations

from functools import reduce
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.llm.tables import Scratch, join_rows

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8

#: Templates that share this part of a notice's shingles compete with it for a place.
MIN_RIVAL_SHARE = 0.5

#: Common short licence notices, by SPDX identifier. ``licenses`` has whole texts and file headers.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
}


def notice_table(spark: SparkSession) -> DataFrame:
    """``license, text`` of the short notices, the whole licence texts and the headers for source files."""
    texts = sorted((f for f in files("fleetwatch.llm").joinpath("licenses").iterdir() if f.name.endswith(".txt")), key=lambda f: f.name)
    rows = [*NOTICES.items(), *((f.name.split("_")[0], f.read_text(encoding="utf-8")) for f in texts)]
    return spark.createDataFrame(rows, "license string, text string")


def _with_rivals(wanted: DataFrame) -> DataFrame:
    """Adds ``rivals``, the templates of other licences that hold much of the same wording."""
    others = wanted.select("shingle", F.col("template").alias("rival"), F.col("license").alias("of"))
    shared = wanted.join(others, "shingle").filter("license <> of").groupBy("template", "n", "rival").count()
    rivals = shared.filter(F.col("count") >= MIN_RIVAL_SHARE * F.col("n")).groupBy("template").agg(F.collect_set("rival").alias("rivals"))
    return wanted.join(rivals, "template", "left").withColumn("rivals", F.coalesce("rivals", F.expr("CAST(array() AS array<long>)")))


def window_of(shingles: Column) -> Column:
    """Shingles in a window, by the number of shingles of a notice."""
    return F.when(shingles >= 9, 4).when(shingles >= 4, 2).otherwise(1)


def _shifted(array: str, by: int, combine) -> Column:
    length = F.greatest(F.size(array) - by, F.lit(0))
    return F.zip_with(F.slice(array, F.lit(1), length), F.slice(array, F.lit(by + 1), length), combine)


def with_shingles(texts: DataFrame) -> DataFrame:
    """Adds ``shingles``, the hash of each five words in a row, without case and punctuation."""
    words = texts.withColumn("w1", F.transform(F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), ""), lambda w: F.xxhash64(w)))
    twos = words.withColumn("w2", _shifted("w1", 1, lambda a, b: F.xxhash64(a, b)))
    fours = twos.withColumn("w4", _shifted("w2", 2, lambda a, b: F.xxhash64(a, b)))
    length = F.greatest(F.size("w1") - (SHINGLE_WORDS - 1), F.lit(0))
    last = F.slice("w1", F.lit(SHINGLE_WORDS), length)
    return fours.withColumn("shingles", F.zip_with(F.slice("w4", F.lit(1), length), last, lambda a, b: F.xxhash64(a, b))).drop("w1", "w2", "w4")


def _bands(shingled: DataFrame, keep: list[str], window: int) -> DataFrame:
    """``band``: each distinct MinHash over ``window`` shingles."""
    size = 1
    while size < window:
        shingled = shingled.withColumn("shingles", _shifted("shingles", size, lambda a, b: F.least(a, b)))
        size *= 2
    return shingled.select(*keep, F.explode(F.array_distinct("shingles")).alias("band"))


def scan_licenses(docs: DataFrame, notices: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and notice found: ``license, containment, first_word, last_word`` of its best place."""
    scratch = Scratch(docs.sparkSession, "license-scan")
    templates = with_shingles(notices.select("license", "text")).withColumn("shingles", F.array_distinct("shingles"))
    templates = scratch.save(templates.select("license", F.xxhash64("license", "text").alias("template"), "shingles", F.size("shingles").alias("n")).filter("n > 0").withColumn("w", window_of(F.col("n"))))
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("content"), text.alias("text"))
    shingled = with_shingles(texts).drop("text")
    pairs = []
    for window in [r[0] for r in templates.select("w").distinct().collect()]:  # at most three numbers
        bands = scratch.save(_bands(templates.filter(F.col("w") == window), ["template"], window))
        pairs.append(_bands(shingled, ["id", "content"], window).join(scratch.small(bands), "band").select("id", "content", "template"))
    candidates = scratch.save(reduce(DataFrame.unionByName, pairs).groupBy("id", "content").agg(F.collect_set("template").alias("templates")))

    wanted = templates.select("template", "license", "n", F.explode("shingles").alias("shingle"))
    suspects = with_shingles(join_rows(texts, scratch.small(candidates)).dropDuplicates(["id", "content"]))
    places = suspects.select("id", "content", "templates", F.posexplode("shingles").alias("at", "shingle"))
    shared = places.join(scratch.small(scratch.save(wanted)), "shingle").filter(F.array_contains("templates", F.col("template")))
    # Blocks of 2 n shingles, one starting every n: each passage of n shingles lies whole in one.
    block = F.floor(F.col("at") / F.col("n"))
    blocks = shared.select("id", "content", "template", "license", "n", "at", "shingle", F.explode(F.array(block, block - 1)).alias("block"))
    found = blocks.groupBy("id", "content", "template", "license", "n", "block").agg(
        F.countDistinct("shingle").alias("shared"), F.min("at").alias("first_word"), (F.max("at") + SHINGLE_WORDS - 1).alias("last_word")
    )
    fits = found.withColumn("containment", F.col("shared") / F.col("n")).filter(F.col("containment") >= MIN_CONTAINMENT)
    fits = fits.join(scratch.small(scratch.save(_with_rivals(wanted).select("template", "rivals").distinct())), "template")
    match = F.struct("template", "license", "rivals", "shared", "containment", "first_word", "last_word")
    each = fits.groupBy("id", "content").agg(F.collect_list(match).alias("all")).select("id", "all", F.explode("all").alias("m")).select("id", "all", "m.*")

    def fuller(other: Column) -> Column:
        overlaps = (other["first_word"] <= F.col("last_word")) & (other["last_word"] >= F.col("first_word"))
        return overlaps & (other["shared"] > F.col("shared")) & F.array_contains("rivals", other["template"])

    best = each.filter(~F.exists("all", fuller))
    place = F.max_by(F.struct("containment", "first_word", "last_word"), F.struct("containment", -F.col("first_word"))).alias("best")
    return best.groupBy("id", "license").agg(place).select(F.col("id").alias(id_col), "license", "best.*")
