"""Payloads sent to notification topics and to the message source.

Notifications carry two string members, ``ProcessingTime`` and ``message``. Despite its name,
``ProcessingTime`` holds the vehicle's own TimeStamp text for an alarm and the alarm count for
an escalation; the names are kept because subscribers already read them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwatch.schemas import TABLE_NAME_OF_WIRE, WIRE_NAMES

# Text appended to the plate in every notification message.
ALARM_SUFFIX = " tiene una alarma por somnolencia."
# How a missing plate or timestamp is written.
MISSING = "None"


def _notification(processing_time: Column, plate: Column) -> Column:
    return F.to_json(
        F.struct(
            F.coalesce(processing_time, F.lit(MISSING)).alias("ProcessingTime"),
            F.concat(F.coalesce(plate, F.lit(MISSING)), F.lit(ALARM_SUFFIX)).alias("message"),
        )
    )


def alarm_payload(timestamp_text: Column | None = None, plate: Column | None = None) -> Column:
    """Notification for one alarm: the vehicle TimeStamp text and the plate."""
    ts = F.col("TimeStamp") if timestamp_text is None else timestamp_text
    return _notification(ts, F.col("Matricula") if plate is None else plate)


def escalation_payload(count: Column | None = None, plate: Column | None = None) -> Column:
    """Notification for one escalated plate and window: the alarm count and the plate."""
    n = F.col("Numero") if count is None else count
    return _notification(n.cast("string"), F.col("Matricula") if plate is None else plate)


def wire_payload_from_archive() -> Column:
    """UTF-8 JSON bytes of an archive row under the wire keys; nulls written as JSON null."""
    members = []
    for wire in WIRE_NAMES:
        col = F.col(TABLE_NAME_OF_WIRE[wire])
        if wire == "TimeStamp":
            col = col.cast("string")
        members.append(col.alias(wire))
    return F.encode(F.to_json(F.struct(*members), {"ignoreNullFields": "false"}), "UTF-8")
