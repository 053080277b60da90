"""Writers for tables and notification topics, in batch and as streams.

A *table* is a Parquet folder (or a catalog table name): the first write creates it and later
writes append, never touching existing rows. A *topic* is where notification payloads go:
Kafka in deployment, or locally a folder of ``value`` rows (UTF-8 bytes, no attributes) that
the same code path can read back.

Merges never rewrite or remove existing files. :func:`merge_new_keys` (insert if absent) appends
the rows whose key is new, found with an anti-join. :func:`upsert_by_key` appends versioned rows
and :func:`read_upserted` resolves the newest row per key when reading (merge-on-read), which
is what a transactional table format would do with MERGE.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetwatch.sources import live_tables

VERSION = "_version"


def is_path(target: str) -> bool:
    return os.sep in target or "://" in target


def append_table(df: DataFrame, target: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Append rows to a table, creating it when absent."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if is_path(target):
        writer.format(fmt).save(target)
    else:
        writer.saveAsTable(target)


def table_exists(spark: SparkSession, target: str) -> bool:
    if is_path(target):
        try:
            jvm = spark.sparkContext._jvm
        except Exception:
            # A remote (Spark Connect) session: ask the reader whether anything is there.
            try:
                spark.read.format("parquet").load(target).schema
                return True
            except Exception:
                return False
        hadoop_path = jvm.org.apache.hadoop.fs.Path(target)
        fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hadoop_path)
    return spark.catalog.tableExists(target)


def read_table(spark: SparkSession, target: str, schema: T.StructType | str | None = None, fmt: str = "parquet") -> DataFrame:
    """A table by its folder or name; of a live table, the parts that are current."""
    if is_path(target):
        if live_tables.is_live(spark, target):
            return live_tables.read_parts(spark, target, schema, fmt)
        reader = spark.read.format(fmt)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(target)
    return spark.read.table(target)


def topic_rows(payload: Column) -> Column:
    """A payload column as message bytes."""
    return F.encode(payload, "UTF-8").alias("value")


def publish_topic(df: DataFrame, target: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Write the ``value`` column (text payloads) to a topic, payload only.

    ``fmt="kafka"`` sends to Kafka (``target`` is the topic name, ``options`` the connection);
    any file format writes a folder of ``value`` rows.
    """
    out = df.select(topic_rows(F.col("value")))
    if fmt == "kafka":
        out.write.format("kafka").options(**(options or {})).option("topic", target).save()
    else:
        out.write.mode("append").format(fmt).save(target)


def read_topic(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    """Payload texts of a file-backed topic."""
    raw = read_table(spark, target, "value binary", fmt)
    return raw.select(F.col("value").cast("string").alias("value"))


def key_match(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Null-safe equality on all ``keys`` (two null keys are the same key)."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else (cond & c)
    return cond


def merge_new_keys(
    spark: SparkSession, rows: DataFrame, target: str, keys: list[str], partition_col: str | None = None, gather: bool = False
) -> None:
    """MERGE ... WHEN NOT MATCHED INSERT: append the rows whose key is not yet in the table.

    Existing rows are never rewritten, so this is an append of an anti-join; reruns and
    overlapping replays add nothing twice. Rows are first made unique on ``keys``.

    With ``partition_col`` (a column determined by the key, such as the publish date of a
    message), the table is partitioned by it, and existing keys are read only from the partitions
    that the incoming rows fall in. A merge then costs the size of the new data, not of the table.
    With ``gather``, the new rows of a partition share few files, however many tasks made them: for small
    rows in many partitions, where writing the files would take longer than all else.
    """
    incoming = rows.dropDuplicates(keys).persist()
    try:
        fresh = incoming
        if table_exists(spark, target):
            existing = read_table(spark, target, incoming.schema)
            if partition_col is not None:
                touched = incoming.select(partition_col).distinct()
                existing = existing.join(touched, existing[partition_col].eqNullSafe(touched[partition_col]), "left_semi")
            known = existing.select(*keys)
            fresh = incoming.join(known, key_match(incoming, known, keys), "left_anti")
        if partition_col and gather:
            fresh = fresh.hint("rebalance", partition_col)
        append_table(fresh, target, partition_by=[partition_col] if partition_col else None)
    finally:
        incoming.unpersist()


def upsert_by_key(spark: SparkSession, rows: DataFrame, target: str, keys: list[str], version: int | None = None) -> None:
    """MERGE ... WHEN MATCHED UPDATE WHEN NOT MATCHED INSERT on ``keys`` (null-safe), merge-on-read.

    The rows are appended with a ``_version`` number (by default the current time in
    microseconds; a stream passes its micro-batch id). Existing files are never rewritten or
    removed; :func:`read_upserted` returns, per key, the row of the highest version. Appending
    the same rows again under the same version changes nothing, so a replayed micro-batch is
    harmless.
    """
    if version is None:
        version = time.time_ns() // 1000
    incoming = rows.dropDuplicates(keys).withColumn(VERSION, F.lit(version).cast("long"))
    append_table(incoming, target)


def read_upserted(spark: SparkSession, target: str, keys: list[str]) -> DataFrame:
    """The current state of an upserted table: per key, the row of the highest ``_version``.

    One grouped aggregate with a map-side partial step; a key holds one row per version
    written, so no key grows with the data, only with the number of merges.
    """
    table = read_table(spark, target)
    values = [c for c in table.columns if c not in keys and c != VERSION]
    latest = table.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(VERSION)).alias("_row"))
    resolved = latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])
    return resolved.select(*[c for c in table.columns if c != VERSION])


def materialize(spark: SparkSession, df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` once to ``folder`` (Parquet) and return a DataFrame reading it back.

    For intermediates that a plan reads more than once (a per-bucket summary joined back to its
    rows, a union of a table with a shifted copy of itself): without it Spark recomputes the
    whole input, decoding included, for each use. The folder should be on shared storage (such
    as under the checkpoint directory), so the written copy survives the loss of an executor.
    """
    df.write.mode("errorifexists").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
