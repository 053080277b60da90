"""Streaming DataFrames for each branch of the live job.

Redelivered messages are dropped in two different ways, depending on the branch:

* Branches without windows (archives, notifications, rejects) read the ``decoded`` table, into
  which each message id is merged once, however late it or its copies arrive.
* The escalation branch deduplicates on ``(message_id, window)``. The ``window`` column carries
  the watermark, so Spark drops a copy, and forgets the id, exactly when the window has
  closed. That is the moment the count stops accepting rows anyway.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetwatch.functions.rules import STANDARD_RULES, any_rule
from fleetwatch.operators.readings import decode_messages
from fleetwatch.schemas import READING, WIRE_NAMES

WINDOW = "60 seconds"
DELAY = "10 seconds"
#: Where a message came from: the message source, a backfill of missed ones, or the repair of a rejected one.
LIVE, BACKFILL, REPAIR = "live", "backfill", "repair"
#: A time that stands in for a message when none arrives.
TICK = "publish_time timestamp"

DECODED = T.StructType(
    [
        T.StructField("message_id", T.LongType(), True),
        T.StructField("publish_time", T.TimestampType(), True),
        T.StructField("origin", T.StringType(), True),
        T.StructField("outcome", T.StringType(), True),
        T.StructField("data", T.BinaryType(), True),
    ]
    + READING.fields[2:]
)


def decoded_rows(envelope: DataFrame) -> DataFrame:
    """Every delivered message with its ``origin``, outcome and typed wire fields.

    Raw bytes are kept only for rejects (they are quarantined as sent); readings carry their
    typed fields instead, so the table stays about the size of the parsed readings.
    """
    return decode_messages(envelope).select(
        "message_id",
        "publish_time",
        "origin",
        "outcome",
        F.when(F.col("outcome") != "reading", F.col("data")).alias("data"),
        *WIRE_NAMES,
    )


def publish_hour() -> Column:
    """Hours from 1970 to the publication of a message."""
    return F.coalesce(F.floor(F.unix_micros("publish_time") / F.lit(3_600_000_000)), F.lit(-1))


def readings_of(decoded: DataFrame) -> DataFrame:
    """Valid readings of the decoded table."""
    return decoded.filter(F.col("outcome") == "reading").select("message_id", "publish_time", *WIRE_NAMES)


def rejects_of(decoded: DataFrame) -> DataFrame:
    """Messages that are not valid readings, raw bytes kept."""
    return decoded.filter(F.col("outcome") != "reading").select("message_id", "publish_time", "data")


def _windowed_readings(envelope: DataFrame, window: str, delay: str) -> DataFrame:
    decoded = decode_messages(envelope).filter(F.col("outcome") == "reading")
    readings = decoded.select("message_id", "publish_time", *WIRE_NAMES).withWatermark("publish_time", delay)
    windowed = readings.withColumn("window", F.window("publish_time", window))
    return windowed.dropDuplicates(["message_id", "window"])


def _counts(windowed: DataFrame, rules) -> DataFrame:
    # count_if over all readings, not a filter before the count: quiet readings must also
    # move event time forward, or a window would wait for the next alarm to close.
    return windowed.groupBy("window", "Matricula").agg(F.count_if(any_rule(rules)).alias("Numero"))


def closed_window_counts(readings: DataFrame, clock: DataFrame, rules=STANDARD_RULES, window: str = WINDOW, delay: str = DELAY) -> DataFrame:
    """Alarms per plate and window, each once when its window closes, from readings free of copies.

    Rows of ``clock`` only move time on.
    """
    events = readings.select("publish_time", "Matricula", any_rule(rules).alias("is_alarm"))
    events = events.unionByName(clock.select("publish_time"), allowMissingColumns=True)
    windowed = events.withWatermark("publish_time", delay).groupBy(F.window("publish_time", window), "Matricula")
    return windowed.agg(F.count_if("is_alarm").alias("Numero")).filter(F.col("Numero") > 0).select(
        "Numero", "Matricula", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")
    )


def stream_escalations(
    envelope: DataFrame,
    rules=STANDARD_RULES,
    window: str = WINDOW,
    delay: str = DELAY,
    min_count: int = 3,
) -> DataFrame:
    """Escalated (plate, window) rows, each emitted once when its window closes (append mode)."""
    counts = _counts(_windowed_readings(envelope, window, delay), rules)
    return counts.filter(F.col("Numero") >= min_count).select(
        "Numero", "Matricula", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")
    )


def stream_window_counts_updates(
    readings: DataFrame, rules=STANDARD_RULES, window: str = WINDOW, delay: str = DELAY
) -> DataFrame:
    """Running alarm counts per (plate, window), for update mode: each change is emitted.

    From readings free of copies, so that the state holds the counts alone and no message ids.
    """
    timed = readings.withWatermark("publish_time", delay).withColumn("window", F.window("publish_time", window))
    counts = _counts(timed, rules)
    return counts.select(
        "Numero", "Matricula", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")
    )


def latest_per_plate(readings: DataFrame) -> DataFrame:
    """Per plate: the latest reading (publish_time, then message_id) and the reading count."""
    latest = F.max(F.struct("publish_time", "message_id", *[c for c in WIRE_NAMES if c != "Matricula"]))
    agg = readings.groupBy("Matricula").agg(latest.alias("_last"), F.count(F.lit(1)).alias("readings"))
    return agg.select(
        "Matricula",
        F.col("_last.message_id").alias("message_id"),
        F.col("_last.publish_time").alias("publish_time"),
        *[F.col(f"_last.{c}").alias(c) for c in WIRE_NAMES if c != "Matricula"],
        "readings",
    )
