"""Ready-to-run jobs over a folder of corpus tables (``documents``, ``pages``, ``benchmark``).

Each job takes ``(spark, folder)``, applies one operator to the whole table and returns one row per
document or page, with digests in place of long texts so that runs are easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.llm import byte_bpe, collocations, decontamination, license_scan, line_quality, packing, passage_dedup, personal_data, ranked_search, simhash, suffix_dedup, url_filter, web_archive
from fleetwatch.session import scratch_path
from fleetwatch.sources.messages import read_table

VOCABULARY = "byte_bpe_50k.tiktoken"


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts of every document, and whether it passes the quality rules."""
    judged = line_quality.judge_documents(read_table(spark, folder, "documents"))
    return judged.drop("content", "boilerplate")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in a benchmark passage, and of which items."""
    hits = decontamination.benchmark_hits(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return hits.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
    )


def read_vocabulary(tokenizer_dir: str | None = None) -> bytes:
    """The vocabulary in a folder of tokenizer files, by default the one that ``TOKENIZER_DIR`` names."""
    return byte_bpe.read_vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))


def tokenized_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its token ids and of what they decode to."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return byte_bpe.tokenize(docs, read_vocabulary(tokenizer_dir)).select(
        "doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _listed(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, personal_data.KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def documents_with_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds e-mail and IP addresses, card and phone numbers, and learned identifiers."""
    found = personal_data.personal_data(read_table(spark, folder, "documents"))
    kinds = F.col("base.kind")
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, number))).cast("long").alias(f"n_{kind}") for number, kind in enumerate(personal_data.KINDS)
    ]
    return found.select("doc_id", *counts, F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans"))


#: Which parts of the web are wanted: ``action, host, path``.
URL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def filtered_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on the URL of every page, with blocks carried over to its other addresses."""
    pages = read_table(spark, folder, "pages")
    rules = spark.createDataFrame(URL_RULES, "action string, host string, path string")
    judged = url_filter.judge_urls(pages.select("page_id", "url"), url_filter.page_links(pages), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict", "alias_group")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back, with its size, digest and kind of record."""
    archives = scratch_path(spark, "archives")
    web_archive.write_archives(read_table(spark, folder, "pages"), archives)
    return web_archive.page_captures(web_archive.read_archives(spark, archives))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document, with where they stand and how much of them is there."""
    return license_scan.scan_licenses(read_table(spark, folder, "documents"), license_scan.notice_table(spark))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is a long string that also stands elsewhere, and a digest of the rest."""
    cut = suffix_dedup.remove_repeats(read_table(spark, folder, "documents"))
    return cut.select(
        "doc_id", F.col("n_bytes").cast("long").alias("n_bytes"), (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.col("n_spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of fifty words or more that a document shares with an earlier one, exactly or nearly."""
    return passage_dedup.repeated_passages(read_table(spark, folder, "documents")).withColumnRenamed("other", "other_doc_id")


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document in training sequences of 1024 tokens, with a checksum of its token ids."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"), read_vocabulary(tokenizer_dir))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of every language whose words stand together far more often than by chance."""
    return collocations.collocations(read_table(spark, folder, "documents"))


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return ranked_search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
