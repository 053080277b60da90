"""Reading a message table as a stream, and replaying it in delivery-order chunks.

To replay a stored message table as several micro-batches (to rehearse restarts, lateness and
watermarks), the table is cut into consecutive chunks of its delivery order. Each chunk is
written into the stream's source folder and the stream is run once (``availableNow``) before
the next chunk is written, so each chunk is one micro-batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.schemas import ENVELOPE
from fleetwatch.session import scratch_path
from fleetwatch.sources import live_tables
from fleetwatch.sources.messages import kafka_envelope
from fleetwatch.sources.sinks import table_exists

#: Messages in a file of a chunk, so that all cores share in reading it.
FILE_MESSAGES = 50_000


def stream_messages(
    spark: SparkSession,
    folder: str,
    file_pattern: str | None = None,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    options: dict | None = None,
) -> DataFrame:
    """The message envelope as a stream from the files of ``folder`` (optionally a name pattern).

    With ``fmt="kafka"``, ``options`` are the Kafka source options (``kafka.bootstrap.servers``,
    ``subscribe``, ...) and ``folder`` is ignored; records are mapped onto the envelope.
    """
    if fmt == "kafka":
        return kafka_envelope(spark.readStream.format("kafka").options(**(options or {})).load())
    reader = spark.readStream.format(fmt).schema(ENVELOPE).options(**(options or {}))
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).select(*[f.name for f in ENVELOPE.fields])


def delivery_order(messages: DataFrame) -> DataFrame:
    """Messages with ``_seq``, a number that increases in the order rows are stored (delivered).

    ``messages`` must be a plain scan: the number is deterministic only when the partitioning
    of the scan is, so a later re-scan gives every row the same number.
    """
    return messages.withColumn("_seq", F.monotonically_increasing_id())


class DeliveryReplay:
    """Cut a stored message table into ``chunks`` consecutive parts of its delivery order.

    Chunk bounds are quantiles of the delivery sequence, found by one aggregate. One scan of the source
    then writes all chunks aside, and each is moved to where it is wanted when its turn comes. So the
    cost does not grow with the number of chunks, and no chunk passes through the driver.
    """

    def __init__(self, spark: SparkSession, source_path: str, chunks: int):
        self.chunks = chunks
        self._seq = delivery_order(spark.read.schema(ENVELOPE).parquet(source_path))
        if chunks > 1:
            qs = [i / chunks for i in range(1, chunks)]
            bounds = self._seq.agg(F.percentile_approx("_seq", qs, 100_000)).first()[0]
        else:
            bounds = []
        self._edges = [None, *bounds, None]
        self._aside: str | None = None

    def chunk(self, i: int) -> DataFrame:
        part = self._seq
        lo, hi = self._edges[i], self._edges[i + 1]
        if lo is not None:
            part = part.filter(F.col("_seq") > lo)
        if hi is not None:
            part = part.filter(F.col("_seq") <= hi)
        return part

    def _write_aside(self) -> str:
        number = sum(((F.col("_seq") > edge).cast("int") for edge in self._edges[1:-1]), F.lit(0))
        aside = scratch_path(self._seq.sparkSession, "replay")
        self._seq.withColumn("chunk", number).drop("_seq").write.partitionBy("chunk").option("maxRecordsPerFile", FILE_MESSAGES).parquet(aside)
        return aside

    def write_chunk(self, i: int, target: str) -> str:
        """Put chunk ``i`` as new files under ``target``, once.

        Run the stream (``availableNow``) after each chunk: each chunk then arrives as one
        micro-batch, and every run is also a restart from the checkpoint.
        """
        path = os.path.join(target, f"chunk-{i:05d}")
        self._aside = self._aside or self._write_aside()
        spark, written = self._seq.sparkSession, f"{self._aside}/chunk={i}"
        if table_exists(spark, written):
            live_tables.move(spark, written, path)
        else:
            self.chunk(i).drop("_seq").write.mode("errorifexists").parquet(path)  # a chunk without messages
        return path

    def write_all(self, target: str) -> list[str]:
        return [self.write_chunk(i, target) for i in range(self.chunks)]
