"""At most one notification per plate and pause.

Which alarm is notified depends on the one notified before, and so on back to the first: a chain that can't
be cut at will. But what the past means for a stretch of time is one number, the time from which the plate
may be notified again, and it lies less than a pause after the stretch begins. So each stretch is first
summed up on its own: for each alarm that could be its first notified one, when the last one would be. Such
summaries join into those of longer stretches, and back down they tell each stretch its start. No task holds
more than a plate's alarms of one short stretch, or the summaries of one longer one, and a summary
has few entries beyond the alarms of the first pause in its stretch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.session import scratch_path
from fleetwatch.sources.sinks import key_match, materialize

#: Pauses in a short stretch, and short stretches in a longer one.
SHORT, LONGER = 12, 24
SUMMARY = "Matricula string, stretch long, first array<long>, ready array<long>"
READY = "Matricula string, stretch long, ready long"
NOTICES = "Matricula string, at long, message_id long, held_back long"
NEVER_NOTIFIED = -(1 << 62)


def _arrays(column: pa.Array) -> list[np.ndarray]:
    return [np.asarray(value.values) for value in column]


def _possible_firsts(at: np.ndarray, stretch: int, length: int, pause: int) -> np.ndarray:
    """The alarms that the past may leave as the first to be notified: those of the first pause, and the next."""
    return at[: np.searchsorted(at, stretch * length + pause) + 1]


def _pass(ready: np.ndarray, first: np.ndarray, ready_after: np.ndarray) -> np.ndarray:
    """When the plate may be notified again after a stretch, by when it may be at its start."""
    place = np.searchsorted(first, ready)
    return np.where(place < len(first), ready_after[np.minimum(place, len(first) - 1)], ready)


def _rows(batch: pa.RecordBatch, firsts: list[np.ndarray], readies: list[np.ndarray]) -> pa.RecordBatch:
    lists = [pa.array(values, pa.list_(pa.int64())) for values in (firsts, readies)]
    return pa.RecordBatch.from_arrays([batch.column("Matricula"), batch.column("stretch"), *lists], names=["Matricula", "stretch", "first", "ready"])


def _summarize(stretches: DataFrame, pause: int) -> DataFrame:
    """Sums up short stretches: the possible first notifications, and when the plate is ready again after each."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            firsts, readies = [], []
            for stretch, at in zip(batch.column("stretch").to_pylist(), _arrays(batch.column("at"))):
                first = _possible_firsts(at, stretch, SHORT * pause, pause)
                last = first
                for _ in range(SHORT):
                    place = np.searchsorted(at, last + pause)
                    last = np.where(place < len(at), at[np.minimum(place, len(at) - 1)], last)
                firsts.append(first)
                readies.append(last + pause)
            yield _rows(batch, firsts, readies)

    return stretches.select("Matricula", "stretch", "at").mapInArrow(summarize, SUMMARY)


def _together(summaries: DataFrame, longer: str) -> DataFrame:
    parts = F.sort_array(F.collect_list(F.struct("stretch", "first", "ready"))).alias("parts")
    return summaries.groupBy("Matricula", F.expr(longer).alias("longer")).agg(parts)


def _join_stretches(summaries: DataFrame, pause: int) -> DataFrame:
    """Sums up longer stretches from the summaries of short ones."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            firsts, readies = [], []
            for stretch, parts in zip(batch.column("stretch").to_pylist(), batch.column("parts")):
                children = list(zip(_arrays(parts.values.field("first")), _arrays(parts.values.field("ready"))))
                first = _possible_firsts(np.concatenate([f for f, _ in children]), stretch, LONGER * SHORT * pause, pause)
                ready = first
                for child in children:
                    ready = _pass(ready, *child)
                firsts.append(first)
                readies.append(ready)
            yield _rows(batch, firsts, readies)

    return _together(summaries, f"floor(stretch / {LONGER})").withColumnRenamed("longer", "stretch").mapInArrow(join, SUMMARY)


def _starts(together: DataFrame) -> DataFrame:
    """When the plate is ready at the start of each stretch, from when it is at the start of them all."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for plate, ready, parts in zip(batch.column("Matricula").to_pylist(), batch.column("at_start").to_pylist(), batch.column("parts")):
                now = np.array([ready])
                children = parts.values
                for stretch, *child in zip(children.field("stretch").to_pylist(), _arrays(children.field("first")), _arrays(children.field("ready"))):
                    rows.append((plate, stretch, int(now[0])))
                    now = _pass(now, *child)
            columns = zip(*rows) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64()))], names=["Matricula", "stretch", "ready"])

    return together.select("Matricula", "at_start", "parts").mapInArrow(walk, READY)


def _notices(stretches: DataFrame, pause: int) -> DataFrame:
    """The notified alarms of each stretch with those held back after them there.

    What is held back before the first one belongs to an earlier stretch and comes without a message id.
    """

    def notify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            lists = (_arrays(batch.column(name)) for name in ("at", "ids", "alarms"))
            for plate, ready, at, ids, alarms in zip(batch.column("Matricula").to_pylist(), batch.column("ready").to_pylist(), *lists):
                before = np.append(0, np.cumsum(alarms))
                place = np.searchsorted(at, ready)
                rows.append((plate, int(at[0]) - 1, None, int(before[place])))
                while place < len(at):
                    following = np.searchsorted(at, at[place] + pause)
                    rows.append((plate, int(at[place]), int(ids[place]), int(before[following] - before[place] - 1)))
                    place = following
            types = (pa.string(), pa.int64(), pa.int64(), pa.int64())
            columns = zip(*rows) if rows else ([], [], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["Matricula", "at", "message_id", "held_back"])

    return stretches.select("Matricula", "ready", "at", "ids", "alarms").mapInArrow(notify, NOTICES)


def throttled_alarms(alarms: DataFrame, pause_seconds: float = 300) -> DataFrame:
    """``message_id, publish_time, Matricula, held_back`` of the alarms to notify.

    Per plate the first alarm is notified, then each that comes ``pause_seconds`` or more after the last
    notified one. ``held_back`` counts the alarms in between. Alarms of the same instant go by message id.
    """
    pause = round(pause_seconds * 1_000_000)
    if pause == 0:
        return alarms.select("message_id", "publish_time", "Matricula", F.lit(0).cast("long").alias("held_back"))
    spark = alarms.sparkSession
    instants = alarms.groupBy("Matricula", F.unix_micros("publish_time").alias("at")).agg(F.min("message_id").alias("id"), F.count(F.lit(1)).alias("n"))
    listed = F.sort_array(F.collect_list(F.struct("at", "id", "n")))
    stretches = instants.groupBy("Matricula", F.expr(f"floor(at / {SHORT * pause})").alias("stretch")).agg(listed.alias("list"))
    stretches = stretches.select("Matricula", "stretch", F.col("list.at").alias("at"), F.col("list.id").alias("ids"), F.col("list.n").alias("alarms"))
    stretches = materialize(spark, stretches, scratch_path(spark, "alarm-stretches"))
    short = materialize(spark, _summarize(stretches, pause), scratch_path(spark, "alarm-summaries"))

    begin = _starts(_together(_join_stretches(short, pause), "0").withColumn("at_start", F.lit(NEVER_NOTIFIED)))
    begin = begin.withColumnsRenamed({"Matricula": "plate", "stretch": "of", "ready": "at_start"})
    longer = _together(short, f"floor(stretch / {LONGER})")
    ready = _starts(longer.join(begin, F.col("Matricula").eqNullSafe(F.col("plate")) & (F.col("longer") == F.col("of"))))
    notices = _notices(stretches.join(ready, key_match(stretches, ready, ["Matricula", "stretch"])).select(stretches["*"], "ready"), pause)

    # At most one row per pause and one per stretch is left of a plate.
    notified = F.count("message_id").over(Window.partitionBy("Matricula").orderBy("at"))
    whole = notices.withColumn("notice", notified).groupBy("Matricula", "notice").agg(
        F.max("message_id").alias("message_id"), F.max_by("at", F.col("message_id").isNotNull()).alias("at"), F.sum("held_back").alias("held_back")
    )
    return whole.filter("message_id IS NOT NULL").select("message_id", F.timestamp_micros("at").alias("publish_time"), "Matricula", "held_back")
