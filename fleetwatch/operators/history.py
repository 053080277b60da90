"""A clean reading history: repaired plates, and vehicle clocks set right by the live stream."""

from __future__ import annotations

from string import ascii_letters, ascii_lowercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.functions.timestamps import vehicle_time_as_utc
from fleetwatch.schemas import ARCHIVE_NAMES

#: Full-width letters and digits stand this far behind their ASCII forms.
FULL_WIDTH = 0xFEE0


def repaired_plate(plate: Column) -> Column:
    """Plates of four digits and three letters in standard form, however they were typed; others as sent."""
    wide = "".join(chr(ord(c) + FULL_WIDTH) for c in digits + ascii_letters)
    capitals = F.translate(plate, wide + ascii_lowercase, (digits + ascii_letters + ascii_lowercase).upper())
    compact = F.regexp_replace(capitals, r"[\p{IsWhite_Space}-]", "")
    form = r"^([0-9]{4})([A-Z]{3})\z"
    return F.when(compact.rlike(form), F.regexp_replace(compact, form, "$1 $2")).otherwise(plate)


def clock_offsets(readings: DataFrame) -> DataFrame:
    """``plate, clock_offset_s``: the median of vehicle clock minus publish time, in whole seconds.

    Offsets are rounded down and counted before they are put in order, so a plate that many units
    share has no more rows to sort than its clocks have seconds of error.
    """
    ahead = F.unix_micros(vehicle_time_as_utc(F.col("TimeStamp"))) - F.unix_micros("publish_time")
    each = readings.select(repaired_plate(F.col("Matricula")).alias("plate"), ahead.alias("us")).filter("plate IS NOT NULL AND us IS NOT NULL")
    counts = each.groupBy("plate", F.expr("(us - pmod(us, 1000000)) div 1000000").alias("offset")).agg(F.count(F.lit(1)).alias("n"))
    plate = Window.partitionBy("plate")
    ranked = counts.select("plate", "offset", F.sum("n").over(plate.orderBy("offset")).alias("upto"), F.sum("n").over(plate).alias("total"))
    return ranked.filter("2 * upto >= total").groupBy("plate").agg(F.min("offset").alias("clock_offset_s"))


def clean_history(archive: DataFrame, offsets: DataFrame) -> DataFrame:
    """Archive rows with repaired plates and corrected clocks. Rows without a known offset keep their time."""
    repaired = archive.withColumn("Matricula", repaired_plate(F.col("Matricula")))
    joined = repaired.join(offsets, F.col("Matricula") == F.col("plate"), "left")
    right = F.expr("TimeStamp - make_dt_interval(0, 0, 0, coalesce(clock_offset_s, 0))")
    return joined.withColumn("TimeStamp", right).select(*ARCHIVE_NAMES, "clock_offset_s")
