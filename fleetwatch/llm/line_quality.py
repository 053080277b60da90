"""Quality rules for documents: repetition inside a text, and lines that a whole host repeats.

Navigation bars, licence notes and cookie banners stand on many pages of one host. Each line is
normalised and hashed, and the documents of its host that carry it are counted. A line above the
limit is boilerplate: it is removed, and a document that keeps too little besides is rejected.

Copies of one page also repeat every line, but choosing among copies is the task of deduplication.
So a document that has next to no lines of its own counts as one with those that repeat the same lines,
and a line is boilerplate only if more documents than the limit are left that carry it.

Defined results: a null text has no words and fails the basic rules; a null host is a host of its
own; repeated rows are judged alike; an empty table gives an empty result; columns other than the
named ones are ignored.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.tables import Scratch, join_rows, matched

#: ASCII white space, which separates words.
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: A line is boilerplate if more documents of its host carry it, copies counted once.
MAX_DOCS_PER_LINE = 20
#: Documents are copies if this share of their lines is repeated, and repeated together.
COPIED_SHARE = 0.8
#: A document is depleted if boilerplate leaves less than this share of its characters.
MIN_REMAINING_SHARE = 0.2


def words_of(text: Column) -> Column:
    """The words of a text: maximal runs without ASCII white space."""
    return F.array_remove(F.split(text, "[ \\t-\\r]+"), "")


def line_hash(line: Column) -> Column:
    """Hash of a line without outer white space and case."""
    return F.xxhash64(F.lower(F.btrim(line, F.lit(SPACES))))


def count_symbols(text: Column) -> Column:
    """Characters of ``SYMBOLS``; the pattern runs only over texts that have one."""
    found = reduce(or_, [F.contains(text, F.lit(c)) for c in SYMBOLS])
    return F.when(found, F.regexp_count(text, F.lit(f"[{SYMBOLS}]"))).otherwise(0)


def _repeated_words(keys: Column) -> Column:
    """Words inside 8-word windows that occur twice or more, from the hashes of all windows."""
    marked = F.array_sort(F.transform(keys, lambda k, i: F.struct(k.alias("k"), i.alias("i"))))

    def starts(m: Column) -> Column:
        twin = F.filter(
            m,
            lambda x, i: ((i > 0) & (F.get(m, i - 1)["k"] == x["k"])) | F.coalesce(F.get(m, i + 1)["k"] == x["k"], F.lit(False)),
        )
        return F.array_sort(F.transform(twin, lambda x: x["i"]))

    def covered(s: Column) -> Column:
        steps = F.transform(s, lambda p, i: F.least(F.lit(REPEAT_WINDOW), F.coalesce(F.get(s, i + 1) - p, F.lit(REPEAT_WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda a, x: a + x)

    return _with(_with(marked, starts), covered)


def _with(value: Column, use) -> Column:
    """``use(value)``, with ``value`` evaluated once although ``use`` reads it for every element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """One row per document: the basic counts, and for each line its hash and visible characters."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(
        F.col(id_col).alias("id"),
        F.col(host_col).cast("string").alias("host"),
        F.xxhash64(text).alias("content"),
        words_of(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "").alias("lines"),
        count_symbols(text).cast("long").alias("n_symbols"),
    )
    pairs = F.zip_with(_first("words", 1), _after("words", 1), lambda a, b: F.xxhash64(a, b))
    hashed = split.select(
        "id", "host", "content", "n_symbols", "lines",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        pairs.alias("h2"),
    )
    # Hashes of 4 and then of 8 consecutive words, each from two of half the length.
    for size in (2, 4):
        joined = F.zip_with(_first(f"h{size}", size), _after(f"h{size}", size), lambda a, b: F.xxhash64(a, b))
        hashed = hashed.withColumn(f"h{size * 2}", joined).drop(f"h{size}")
    repeated = F.when(F.size(F.array_distinct("h8")) < F.size("h8"), _repeated_words(F.col("h8"))).otherwise(0)
    return hashed.select(
        "id", "host", "content", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated.cast("long").alias("n_repeat_words"),
        F.transform("lines", lambda x: F.struct(line_hash(x).alias("hash"), F.length(x).alias("chars"))).alias("lines"),
    )


def _first(array: str, but: int) -> Column:
    """All elements but the last ``but``."""
    return F.slice(array, F.lit(1), F.greatest(F.size(array) - but, F.lit(0)))


def _after(array: str, skip: int) -> Column:
    """All elements but the first ``skip``."""
    return F.slice(array, F.lit(skip + 1), F.greatest(F.size(array) - skip, F.lit(0)))


def frequent_lines(statistics: DataFrame, max_docs: int = MAX_DOCS_PER_LINE, copied_share: float = COPIED_SHARE) -> DataFrame:
    """``host, hash`` of the boilerplate lines, from the rows of ``text_statistics``."""
    hashes = F.array_distinct("lines.hash")
    lines = statistics.select("host", F.xxhash64("id", "content").alias("doc"), F.size(hashes).alias("n"), F.explode(hashes).alias("hash"))
    often = lines.groupBy("host", "hash").agg(F.count(F.lit(1)).alias("docs")).filter(F.col("docs") > max_docs)
    often = often.select(F.col("host").alias("of"), F.col("hash").alias("seen"))
    repeated = lines.join(often, F.col("host").eqNullSafe(F.col("of")) & (F.col("hash") == F.col("seen")))
    documents = repeated.groupBy("host", "doc", "n").agg(F.collect_set("hash").alias("hashes"))
    copied = F.size("hashes") >= copied_share * F.col("n")
    family = F.when(copied, F.xxhash64(F.array_min("hashes"), F.array_max("hashes"))).otherwise(F.col("doc"))
    families = documents.select("host", family.alias("family"), F.explode("hashes").alias("hash")).groupBy("host", "hash")
    return families.agg(F.countDistinct("family").alias("families")).filter(F.col("families") > max_docs).select("host", "hash")


def judge_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    max_docs: int = MAX_DOCS_PER_LINE,
    min_remaining: float = MIN_REMAINING_SHARE,
) -> DataFrame:
    """One row per document with its counts, ``base_failed``, ``removed_chars``, ``kept`` and ``boilerplate``.

    ``boilerplate`` holds the hashes of the document's lines that are to be removed, or null.
    """
    scratch = Scratch(docs.sparkSession, "line-quality")
    statistics = scratch.save(text_statistics(docs, id_col, text_col, host_col))
    frequent = scratch.save(frequent_lines(statistics, max_docs))
    lines = statistics.select("id", "content", "host", F.explode("lines").alias("line"))
    removed = (
        lines.join(scratch.small(frequent), lines.host.eqNullSafe(frequent.host) & (F.col("line.hash") == frequent.hash), "left_semi")
        .groupBy("id", "content")
        .agg(F.sum("line.chars").alias("chars"), F.collect_set("line.hash").alias("boilerplate"), F.count(F.lit(1)).alias("n"))
    )
    # Equal rows share an id and a content hash; their lines were added up together.
    copies = statistics.groupBy("id", "content").agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1")
    removed = scratch.save(join_rows(removed, copies, "left").withColumn("chars", F.col("chars") / F.coalesce("copies", F.lit(1))))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    gone = F.coalesce(F.col("chars"), F.lit(0)).cast("long")
    chars = F.aggregate("lines.chars", F.lit(0), lambda a, x: a + x)
    return (
        statistics.withColumn("all_chars", chars)
        .drop("lines", "host")
        .transform(join_rows, scratch.small(removed).select("id", "content", "chars", "boilerplate"), "left")
        .select(
            F.col("id").alias(id_col), "content", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            failed.alias("base_failed"),
            (~failed & (F.col("all_chars") - gone >= min_remaining * F.col("all_chars"))).alias("kept"),
            gone.alias("removed_chars"), "boilerplate",
        )
    )


def clean_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The documents that pass, without their boilerplate lines."""
    scratch = Scratch(docs.sparkSession, "line-quality")
    judged = judge_documents(docs, id_col, text_col, host_col).filter("NOT kept OR boilerplate IS NOT NULL")
    changes = scratch.save(judged.groupBy(F.col(id_col).alias("id"), "content").agg(F.bool_and("kept").alias("kept"), F.first("boilerplate").alias("lines")))
    joined = matched(docs, scratch.small(changes), id_col, text_col, "left").filter("kept IS NULL OR kept")
    text = F.col(f"doc.{text_col}")
    rest = F.array_join(F.filter(F.split(text, "\n"), lambda x: ~F.array_contains("lines", line_hash(x))), "\n")
    return joined.select(F.col("doc").withField(text_col, F.when(F.col("lines").isNull(), text).otherwise(rest)).alias("doc")).select("doc.*")
