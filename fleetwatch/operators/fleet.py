"""Fleet reports: throughput per minute, alarms per minute, daily per-plate summaries, rankings.

Distinct counts are computed in two grouped steps ((window, plate) then window) rather than with
``countDistinct``; each step aggregates map-side before its shuffle, so a hot plate adds one
partial row per partition instead of one row per reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.functions.rules import any_rule
from fleetwatch.functions.timestamps import utc_date, utc_hour_of_day


def _minute(col: str = "publish_time"):
    return F.window(col, "60 seconds").start.alias("window_start")


def messages_per_minute(decoded: DataFrame) -> DataFrame:
    """Per minute of publish time: deliveries, distinct messages, readings and rejects."""
    # Copies of a message share its publish time and bytes, hence its minute and outcome.
    per_message = decoded.groupBy(_minute(), "message_id", "outcome").agg(F.count(F.lit(1)).alias("_deliveries"))
    return per_message.groupBy("window_start").agg(
        F.sum("_deliveries").cast("long").alias("deliveries"),
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("outcome") == "reading").alias("readings"),
        F.count_if(F.col("outcome") != "reading").alias("rejects"),
    )


def fleet_alarms_per_minute(readings: DataFrame) -> DataFrame:
    """Per minute: readings, alarms, active plates and alarming plates."""
    per_plate = readings.groupBy(_minute(), "Matricula").agg(
        F.count(F.lit(1)).alias("_readings"), F.count_if(any_rule()).alias("_alarms")
    )
    return per_plate.groupBy("window_start").agg(
        F.sum("_readings").cast("long").alias("readings"),
        F.sum("_alarms").cast("long").alias("alarms"),
        F.count("Matricula").alias("active_plates"),
        F.count_if(F.col("Matricula").isNotNull() & (F.col("_alarms") > 0)).alias("alarming_plates"),
    )


def plate_daily_summary(readings: DataFrame, escalated: DataFrame) -> DataFrame:
    """Per plate and UTC day: readings, alarms, escalated windows, first and last reading."""
    daily = readings.groupBy("Matricula", utc_date(F.col("publish_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(any_rule()).alias("alarms"),
        F.min("publish_time").alias("first_seen"),
        F.max("publish_time").alias("last_seen"),
    )
    esc = escalated.groupBy(
        F.col("Matricula").alias("_plate"), utc_date(F.col("window_start")).alias("_day")
    ).agg(F.count(F.lit(1)).alias("escalated_windows"))
    joined = daily.join(
        esc, daily["Matricula"].eqNullSafe(esc["_plate"]) & (daily["day"] == esc["_day"]), "left"
    )
    return joined.select(
        "Matricula",
        "day",
        "readings",
        "alarms",
        F.coalesce("escalated_windows", F.lit(0)).alias("escalated_windows"),
        "first_seen",
        "last_seen",
    )


def stale_units(trips: DataFrame, notices: DataFrame, now: Column, silence_seconds: int = 600) -> DataFrame:
    """Plates silent for longer than ``silence_seconds`` although no notice ended their last trip.

    ``trips`` are the rows of ``trip_sessions``; ``notices`` has ``Matricula, ended_at``.
    """
    last = trips.groupBy("Matricula").agg(F.max(F.struct("trip_end", "trip_start")).alias("_trip"))
    ends = notices.groupBy(F.col("Matricula").alias("_plate")).agg(F.max("ended_at").alias("_ended"))
    silent = (F.unix_micros(now) - F.unix_micros("last_seen")) / F.lit(1_000_000.0)
    return (
        last.select("Matricula", F.col("_trip.trip_start").alias("trip_start"), F.col("_trip.trip_end").alias("last_seen"))
        .withColumn("silent_s", silent)
        .filter(F.col("silent_s") > silence_seconds)
        .join(ends, F.col("Matricula") == F.col("_plate"), "left")
        .filter(F.col("_ended").isNull() | (F.col("_ended") < F.col("last_seen")))
        .drop("_plate", "_ended")
    )


def top_alarm_plates(alarms: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` plates with the most alarms (ties by plate, byte order), ranked 1..n."""
    counts = alarms.filter(F.col("Matricula").isNotNull()).groupBy("Matricula").agg(F.count(F.lit(1)).alias("alarms"))
    order = [F.col("alarms").desc(), F.col("Matricula").asc()]
    top = counts.orderBy(*order).limit(n)
    # The window below sees at most n rows: the limit is applied first.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "Matricula", "alarms")


def alarm_rate_by_hour_of_day(readings: DataFrame) -> DataFrame:
    """Per plate and UTC hour of day (0-23): readings, alarms and the share that alarm.

    Shows vehicles whose drivers tire at particular times of day. Grouped once with a
    map-side partial count, so a busy plate adds at most 24 partial rows per partition.
    """
    per_hour = readings.groupBy("Matricula", utc_hour_of_day(F.col("publish_time")).alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(any_rule()).alias("alarms")
    )
    return per_hour.select(
        "Matricula",
        "hour_of_day",
        "readings",
        "alarms",
        (F.col("alarms") / F.col("readings")).alias("alarm_share"),
    )
