"""The job's outputs as operators: notifications, archives, topics and message replay.

These take DataFrames (batch or the rows of a micro-batch) and a destination; the streaming
job has the same outputs as stream sinks in :mod:`fleetwatch.streaming.job`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.functions import payloads
from fleetwatch.functions.timestamps import ntz_as_utc, utc_date
from fleetwatch.operators.readings import archive_rows, parse_readings
from fleetwatch.schemas import ENVELOPE, READING
from fleetwatch.sources import sinks


def alarm_notifications(alarms: DataFrame) -> DataFrame:
    """One notification payload (``value``) per alarm, no throttling or merging."""
    return alarms.select(payloads.alarm_payload().alias("value"))


def escalation_notifications(escalated: DataFrame) -> DataFrame:
    """One severe-alert payload (``value``) per escalated plate and window."""
    return escalated.select(payloads.escalation_payload().alias("value"))


def archive_readings(readings: DataFrame, target: str) -> None:
    """Append readings to the archive table ``target`` in the archive schema (created if absent)."""
    sinks.append_table(archive_rows(readings), target)


def archive_alarms(alarms: DataFrame, target: str) -> None:
    """Append alarms to the alarm table ``target``, conformed exactly as the reading archive."""
    sinks.append_table(archive_rows(alarms), target)


def publish_notifications(notifications: DataFrame, topic: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Send payloads (``value``) to a topic as UTF-8 bytes, without attributes."""
    sinks.publish_topic(notifications, topic, fmt, options)


def replay_messages(archive: DataFrame, first_id: int = 0) -> DataFrame:
    """Archive rows as wire messages: a message id from ``first_id`` on, a publish time and the JSON bytes.

    The publish time is the vehicle clock read as UTC, so that windows of the replayed stream follow
    the original readings. Rows without a clock are dated 1970: a later time would close the windows
    of all other rows.
    """
    return archive.select(
        (F.monotonically_increasing_id() + first_id).alias("message_id"),
        F.coalesce(ntz_as_utc(F.col("TimeStamp")), F.timestamp_seconds(F.lit(0))).alias("publish_time"),
        payloads.wire_payload_from_archive().alias("data"),
    )


def publish_readings(archive: DataFrame, target: str) -> None:
    """Write archive rows as messages into a message folder the message reader can read.

    Message ids go on from the largest one in the folder, so an archive can be replayed in parts.
    """
    spark = archive.sparkSession
    last = sinks.read_table(spark, target, ENVELOPE).agg(F.max("message_id")).first()[0] if sinks.table_exists(spark, target) else None
    sinks.append_table(replay_messages(archive, 0 if last is None else last + 1), target)


LANDED_PARTITION = "publish_date"


def land_readings(spark: SparkSession, messages: DataFrame, target: str) -> None:
    """Land the valid readings of ``messages`` once, typed and in wire spelling, for reporting.

    Decoding JSON is the main cost of every report over raw messages. Landed readings are kept
    one row per message id (insert if absent), partitioned by UTC publish date; copies of a
    message share its publish time, so a merge only reads the dates the new messages fall on.
    Running it again over overlapping input adds nothing.
    """
    readings = parse_readings(messages).withColumn(LANDED_PARTITION, utc_date(F.col("publish_time")))
    sinks.merge_new_keys(spark, readings, target, ["message_id"], partition_col=LANDED_PARTITION)


def read_landed_readings(spark: SparkSession, target: str, first_day=None, last_day=None) -> DataFrame:
    """Landed readings in the shape :func:`fleetwatch.operators.readings.parse_readings` returns.

    ``first_day``/``last_day`` (dates) prune the scan to those publish-date partitions.
    """
    landed = sinks.read_table(spark, target)
    if first_day is not None:
        landed = landed.filter(F.col(LANDED_PARTITION) >= F.lit(first_day))
    if last_day is not None:
        landed = landed.filter(F.col(LANDED_PARTITION) <= F.lit(last_day))
    return landed.select(*READING.fieldNames())
