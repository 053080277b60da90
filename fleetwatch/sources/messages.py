"""Readers of the telemetry message source and of the typed tables.

Messages are read with the declared envelope schema, never inferred, either as a batch (for
backfill and reports) or as a stream (for the live job). A Parquet or file-based source stands
in for the broker locally; a Kafka source maps ``key``/``value``/``timestamp`` onto the same
envelope (see :func:`kafka_envelope`).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.schemas import ARCHIVE, ENVELOPE
from fleetwatch.session import input_bytes

#: A table of this size costs next to nothing to shuffle.
SMALL_INPUT_BYTES = 64 << 20
#: Stored messages whose whole records one task groups; decoded, they take about 15 times as much memory.
RECORD_BYTES = 8 << 20


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return os.path.join(folder, f"{name}.parquet")


def streamed_table_path(folder: str, name: str) -> str:
    """Location of a table for a stream, be the table one file or a folder of files.

    A stream takes a single file only by a pattern, so the name is given as one that matches nothing else.
    """
    return os.path.join(folder, f"{{{name}.parquet}}")


def read_messages(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The message envelope ``message_id, publish_time, data``; every delivered row, repeats kept."""
    if streaming:
        reader = spark.readStream.format(fmt).schema(ENVELOPE)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        df = reader.load(path)
    else:
        df = spark.read.format(fmt).schema(ENVELOPE).load(path)
    df = df.select(*[f.name for f in ENVELOPE.fields])
    return df if streaming else spread_small_input(df, path)


def kafka_envelope(kafka_df: DataFrame) -> DataFrame:
    """Map a Kafka source (``offset``/``timestamp``/``value``) onto the message envelope.

    Kafka assigns no global message id; partition and offset identify a record, so they are
    packed into one BIGINT (partition in the high 20 bits).
    """
    return kafka_df.select(
        (F.col("partition").cast("long") * F.lit(1 << 43) + F.col("offset")).alias("message_id"),
        F.col("timestamp").alias("publish_time"),
        F.col("value").alias("data"),
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """A typed reading archive (``reading_archive``, ``vehicle`` or ``alarm``)."""
    return spark.read.schema(ARCHIVE).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def record_partitions(spark: SparkSession, path: str) -> int:
    """Partitions for grouping whole records of a message table, so that a task's share does not grow with the table."""
    return max(spark.sparkContext.defaultParallelism, -(-input_bytes(spark, path) // RECORD_BYTES))


def spread_small_input(df: DataFrame, path: str) -> DataFrame:
    """Deal a table of at most ``SMALL_INPUT_BYTES`` over all cores; a larger one is left as it is.

    A small table often is a single file, which only one core would decode.
    """
    if input_bytes(df.sparkSession, path) <= SMALL_INPUT_BYTES:
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return df
