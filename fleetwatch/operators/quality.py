"""Data-quality reports on the message stream: what units send broken, late, twice or oddly.

Every report is a grouped aggregate; repeated deliveries are collapsed on ``message_id`` first
wherever a report counts messages rather than deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.functions.decode import OUTCOMES
from fleetwatch.functions.timestamps import vehicle_time, vehicle_time_as_utc
from fleetwatch.schemas import WIRE_NAMES

# Standard plate form: four ASCII digits, one space, three ASCII capitals, nothing else.
STANDARD_PLATE = r"^[0-9]{4} [A-Z]{3}\z"
# Most readings one unit can send in a 60 s window (one every 5 s or slower).
UNIT_READINGS_PER_MINUTE = 12


def _stack_counts(totals: DataFrame, labels: list[str], label_col: str, value_col: str) -> DataFrame:
    """Turn a one-row table of counts ``c0..cn`` into one row per label (zeros kept)."""
    rows = [
        F.struct(F.lit(label).alias(label_col), F.coalesce(F.col(f"c{i}"), F.lit(0)).cast("long").alias(value_col))
        for i, label in enumerate(labels)
    ]
    return totals.select(F.inline(F.array(*rows)))


def payload_validation_report(decoded: DataFrame) -> DataFrame:
    """Messages per validation outcome (first failing check), one row per outcome."""
    per_message = decoded.select("message_id", "outcome").distinct()
    totals = per_message.agg(*[F.count_if(F.col("outcome") == o).alias(f"c{i}") for i, o in enumerate(OUTCOMES)])
    return _stack_counts(totals, OUTCOMES, "outcome", "messages")


def unknown_payload_keys(decoded: DataFrame) -> DataFrame:
    """Top-level keys outside the wire schema, with the number of messages carrying each."""
    objects = decoded.filter(F.col("outcome").isin("wrong_type", "reading"))
    keys = objects.select(
        "message_id",
        F.explode(F.map_keys(F.variant_get(F.col("document"), "$", "map<string,variant>"))).alias("json_key"),
    )
    unknown = keys.filter(~F.col("json_key").isin(*WIRE_NAMES)).dropDuplicates(["message_id", "json_key"])
    return unknown.groupBy("json_key").agg(F.count(F.lit(1)).alias("messages"))


def missing_field_counts(decoded: DataFrame) -> DataFrame:
    """Per wire field: readings without the key, and readings with the key set to JSON null."""
    flags = []
    for i, name in enumerate(WIRE_NAMES):
        t = f"schema_of_variant(variant_get(document, '$.{name}', 'variant'))"
        flags.append(f"CAST({t} IS NULL AS INT) AS a{i}")
        flags.append(f"CAST(coalesce({t} = 'VOID', false) AS INT) AS n{i}")
    per_message = decoded.filter(F.col("outcome") == "reading").selectExpr("message_id", *flags).distinct()
    totals = per_message.agg(
        *[F.sum(f"a{i}").alias(f"a{i}") for i in range(len(WIRE_NAMES))],
        *[F.sum(f"n{i}").alias(f"n{i}") for i in range(len(WIRE_NAMES))],
    )
    rows = [
        F.struct(
            F.lit(name).alias("wire_field"),
            F.coalesce(F.col(f"a{i}"), F.lit(0)).cast("long").alias("absent"),
            F.coalesce(F.col(f"n{i}"), F.lit(0)).cast("long").alias("null_value"),
        )
        for i, name in enumerate(WIRE_NAMES)
    ]
    return totals.select(F.inline(F.array(*rows)))


def plate_format_check(readings: DataFrame) -> DataFrame:
    """Plate spellings not in the standard form (and the missing plate), with reading counts."""
    odd = readings.filter(F.col("Matricula").isNull() | ~F.col("Matricula").rlike(STANDARD_PLATE))
    return odd.groupBy("Matricula").agg(F.count(F.lit(1)).alias("readings"))


def unparseable_timestamps(readings: DataFrame) -> DataFrame:
    """Readings whose TimeStamp is present but can not be stored as a date-time."""
    bad = readings.filter(F.col("TimeStamp").isNotNull() & vehicle_time(F.col("TimeStamp")).isNull())
    return bad.select("message_id", "publish_time", "Matricula", "TimeStamp")


def clock_offset_per_plate(readings: DataFrame) -> DataFrame:
    """Per plate: how far the vehicle clock (read as UTC) is from publish time, in seconds."""
    vt = vehicle_time_as_utc(F.col("TimeStamp"))
    offsets = readings.select(
        "Matricula",
        ((F.unix_micros(vt) - F.unix_micros(F.col("publish_time"))) / F.lit(1_000_000.0)).alias("offset"),
    ).filter(F.col("offset").isNotNull())
    return offsets.groupBy("Matricula").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("offset").alias("min_offset_s"),
        F.max("offset").alias("max_offset_s"),
    )


def redelivered_messages(messages: DataFrame) -> DataFrame:
    """Message ids delivered more than once, with their delivery count."""
    per_id = messages.groupBy("message_id").agg(
        F.count(F.lit(1)).alias("deliveries"), F.first("publish_time").alias("publish_time")
    )
    return per_id.filter(F.col("deliveries") > 1).select("message_id", "publish_time", "deliveries")


def duplicate_payloads(valid_messages: DataFrame) -> DataFrame:
    """Payload bytes carried by two or more distinct message ids (publisher retries)."""
    distinct = valid_messages.select("message_id", "publish_time", "data").distinct()
    per_payload = distinct.groupBy("data").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("publish_time").alias("first_publish_time"),
        F.max("publish_time").alias("last_publish_time"),
    )
    return per_payload.filter(F.col("messages") >= 2)


def overactive_plates(valid_messages: DataFrame, per_window_limit: int = UNIT_READINGS_PER_MINUTE) -> DataFrame:
    """Plates with a 60 s window holding more readings than one unit can send.

    A payload counts once however often it was redelivered or retried, in the window of its
    earliest publish time. Payloads are collapsed on their SHA-256 digest, so the shuffle moves
    32 bytes per payload rather than the payload itself.
    """
    # Equal bytes carry an equal plate, so the plate can be part of the key.
    per_payload = valid_messages.groupBy(F.sha2(F.col("data"), 256).alias("_digest"), "Matricula").agg(
        F.min("publish_time").alias("publish_time")
    )
    per_window = per_payload.groupBy("Matricula", F.window("publish_time", "60 seconds").alias("w")).agg(
        F.count(F.lit(1)).alias("n")
    )
    per_plate = per_window.groupBy("Matricula").agg(
        F.max("n").alias("max_per_window"),
        F.count_if(F.col("n") > per_window_limit).alias("windows_over"),
        F.sum("n").alias("readings"),
    )
    return per_plate.filter(F.col("max_per_window") > per_window_limit).select(
        "Matricula", "max_per_window", "windows_over", F.col("readings").cast("long").alias("readings")
    )
