"""Closing the last windows when the whole fleet falls silent.

A window closes when later messages show that its time is over. If none arrive, the alarms of the last minute
would wait for the next message. After a set time without any, a tick is written to the job's ``clock``
folder, which the window query reads like a message: just late enough to close the windows that hold
readings, and no others. Which these are is read from the stored messages, so it holds after a restart too.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetwatch.sources import sinks
from fleetwatch.streaming.branches import DECODED, LIVE, TICK
from fleetwatch.streaming.job_settings import StreamJobSettings

SILENCE_SECONDS = 30.0


class SilenceWatch:
    """Watches the ingest and the window query of a running job. Call :meth:`check` every second or so."""

    def __init__(self, spark: SparkSession, queries: dict[str, StreamingQuery], settings: StreamJobSettings, silence: float = SILENCE_SECONDS):
        self.spark = spark
        self.windows = queries["escalations"]
        self.watched = [queries["decoded"], self.windows]
        self.settings = settings
        self.silence = silence
        self.last_batches: list[int] = []
        self.since = time.monotonic()

    def check(self) -> bool:
        """Write a tick if no message has arrived for long enough and windows are open. Whether it did."""
        batches = [max((p.batchId for p in query.recentProgress if p.numInputRows), default=-1) for query in self.watched]
        if batches != self.last_batches or any(query.status["isDataAvailable"] for query in self.watched):
            self.last_batches, self.since = batches, time.monotonic()
        return time.monotonic() - self.since >= self.silence and self._tick()

    def _tick(self) -> bool:
        s, clock = self.settings, self.settings.checkpoint("clock")
        if not sinks.table_exists(self.spark, s.table("decoded")):
            return False
        delay = F.expr(f"INTERVAL {s.delay}")
        newest = sinks.read_table(self.spark, s.table("decoded"), DECODED).filter(f"outcome = 'reading' AND origin = '{LIVE}'")
        if sinks.table_exists(self.spark, clock):
            ticks = self.spark.read.schema(TICK).option("recursiveFileLookup", "true").parquet(clock)
            closed_until = ticks.agg(F.max("publish_time") - delay).first()[0]
            newest = newest.filter(F.col("publish_time") >= closed_until)
        newest = newest.agg(F.max("publish_time").alias("newest")).filter("newest IS NOT NULL")
        due = newest.select((F.window("newest", s.window).end + delay).alias("publish_time")).collect()
        if due:
            self.spark.createDataFrame(due, TICK).coalesce(1).write.parquet(f"{clock}/{uuid.uuid4().hex}")
        self.since = time.monotonic()
        return bool(due)


def watch_for_silence(
    spark: SparkSession, queries: dict[str, StreamingQuery], settings: StreamJobSettings, silence: float = SILENCE_SECONDS, stop_after_tick: bool = False
) -> None:
    """Keep the watch until a query of the job ends, and raise what ended it; or only until the first tick."""
    watch = SilenceWatch(spark, queries, settings, silence)
    while all(query.isActive for query in queries.values()):
        time.sleep(1)
        if watch.check() and stop_after_tick:
            return
    for query in queries.values():
        if not query.isActive:
            query.awaitTermination()
