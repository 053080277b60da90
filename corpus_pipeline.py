"""From raw documents to token ids: the stages that prepare a corpus for training.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the other tables, and returns the
documents that the next one works on. All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.llm import byte_bpe, decontamination, line_quality, personal_data, simhash
from fleetwatch.llm.jobs import read_vocabulary
from fleetwatch.llm.tables import Scratch
from fleetwatch.sources.messages import read_table


def _counted(docs: DataFrame) -> DataFrame:
    """The documents with ``n_chars`` brought up to date, where they have it."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes boilerplate lines, and documents that are repetitive, very short or little else."""
    return _counted(line_quality.clean_documents(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes documents that hold passages of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def redaction(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data by its kind."""
    return _counted(personal_data.redact(docs))


def tokenization(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds ``token_ids``, packed as little-endian unsigned 32-bit numbers, and whether they decode to the text."""
    tokens = byte_bpe.tokenize(docs, read_vocabulary())
    whole = F.col("decoded") == F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return tokens.withColumn("n_tokens", (F.length("token_ids") / 4).cast("long")).withColumn("round_trip", whole).drop("decoded")


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("personal data", redaction),
    ("tokenization", tokenization),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``. Each writes its result, which the next one reads and then drops."""
    scratch = Scratch(spark, "pipeline")
    docs, before = read_table(spark, folder, "documents"), None
    for _, stage in STAGES[:-1]:
        docs = scratch.save(stage(spark, docs, folder))
        if before is not None:
            scratch.drop(before)
        before = docs
    return STAGES[-1][1](spark, docs, folder)
