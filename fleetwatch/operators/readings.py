"""From raw messages to readings: decode, validate, deduplicate and conform to the archive.

The broker delivers at least once, so a message can arrive several times under one id. Every
query counts a message once. Decoding is narrow (no shuffle); deduplication is one shuffle on
``message_id`` with map-side partial aggregation. All columns are keys of that aggregation, so a
report names the fields it needs, and only these are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.functions import decode
from fleetwatch.functions.timestamps import vehicle_time
from fleetwatch.schemas import ARCHIVE_NAMES, TABLE_NAME_OF_WIRE, WIRE_NAMES

ENVELOPE_COLS = ["message_id", "publish_time", "data"]


def decode_messages(messages: DataFrame) -> DataFrame:
    """Every delivered row with its validation ``outcome`` and the nine typed wire fields.

    Wire fields are NULL unless the outcome is ``reading``. Repeats are kept, and columns other
    than the envelope are carried through unchanged.
    """
    extra = [c for c in messages.columns if c not in ENVELOPE_COLS]
    keep = ENVELOPE_COLS + extra
    staged = decode.decode_stages(messages.select(*keep))
    return decode.barrier(staged, f"{decode.outcome_sql()} AS outcome").selectExpr(
        *keep,
        "outcome",
        *decode.wire_columns_sql(only_if="outcome = 'reading'"),
        f"{decode.VALUE} AS document",
    )


def dedupe_redeliveries(messages: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per distinct ``message_id``.

    Copies of one id are identical rows (same id, time and bytes), so dropping whole-row
    duplicates is the same as keeping one row per id. Grouping on the whole row needs no
    aggregate buffers, so Spark runs it as a hash aggregate with a map-side partial step.
    Whole records take much memory there: give the number of ``partitions`` to deal them over by id first
    (:func:`fleetwatch.sources.messages.record_partitions`).
    """
    return (messages.repartition(partitions, "message_id") if partitions else messages).distinct()


def parse_readings(messages: DataFrame, fields: Sequence[str | Column] = WIRE_NAMES, partitions: int | None = None) -> DataFrame:
    """Valid readings, one per distinct message id, with envelope keys and wire-spelled fields.

    ``fields`` are the wire fields to keep, or expressions over them.
    """
    decoded = decode_messages(messages)
    readings = decoded.filter(F.col("outcome") == "reading").select(
        "message_id", "publish_time", *fields
    )
    return dedupe_redeliveries(readings, partitions)


def reject_messages(messages: DataFrame) -> DataFrame:
    """Messages that are not valid readings, one per distinct id, raw bytes unchanged."""
    decoded = decode_messages(messages)
    rejects = decoded.filter(F.col("outcome") != "reading").select(*ENVELOPE_COLS)
    return dedupe_redeliveries(rejects)


def split_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(readings, rejects)`` of one message source."""
    return parse_readings(messages), reject_messages(messages)


def conform_columns(keep: list[str] | None = None) -> list[Column]:
    """Wire fields renamed and typed to the archive schema; TimeStamp becomes a local date-time."""
    cols = [F.col(k) for k in (keep or [])]
    for wire in WIRE_NAMES:
        value = vehicle_time(F.col(wire)) if wire == "TimeStamp" else F.col(wire)
        cols.append(value.alias(TABLE_NAME_OF_WIRE[wire]))
    return cols


def conform_to_table(readings: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Readings in the archive schema (envelope columns dropped unless listed in ``keep``)."""
    return readings.select(*conform_columns(keep))


def archive_rows(readings: DataFrame) -> DataFrame:
    return conform_to_table(readings).select(*ARCHIVE_NAMES)
