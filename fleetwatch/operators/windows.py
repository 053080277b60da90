"""Windowed alarm counts and escalations.

A plate escalates when it raises at least ``min_count`` alarms inside one tumbling window of
publish time (60 s by default, epoch-aligned, half-open). Counting is a grouped aggregate on
(window, plate): Spark does a partial count per input partition before the shuffle, so a hot
plate costs one partial row per partition and window, not one shuffled row per reading.

In a stream the count must be ``count_if(alarm)`` over *all* readings rather than a filter
followed by a count: a filter below the watermark would let only alarms advance event time, and
a window would then stay open until some later alarm arrived. Quiet readings must close it too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.functions.rules import any_rule

WINDOW = "60 seconds"


def window_counts(
    readings: DataFrame,
    keys: list[str] | None = None,
    condition: Column | None = None,
    time_col: str = "publish_time",
    size: str = WINDOW,
    delay: str | None = None,
) -> DataFrame:
    """Per key and tumbling window, ``Numero`` = readings satisfying ``condition`` (alarms by default).

    Rows with a zero count are dropped. ``delay`` sets a watermark (streaming input).
    """
    keys = keys or ["Matricula"]
    cond = any_rule() if condition is None else condition
    source = readings
    if delay is not None:
        source = source.withWatermark(time_col, delay)
    if not readings.isStreaming:
        # Batch: nothing waits for a watermark, so drop non-matching rows before the shuffle.
        source = source.filter(cond & F.col(time_col).isNotNull())
        agg = F.count(F.lit(1))
    else:
        agg = F.count_if(cond)
    counts = source.groupBy(F.window(time_col, size).alias("window"), *keys).agg(agg.alias("Numero"))
    if readings.isStreaming:
        counts = counts.filter(F.col("Numero") > 0)
    return counts.select(
        "Numero",
        *keys,
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
    )


def escalations(counts: DataFrame, min_count: int = 3) -> DataFrame:
    """Window counts of at least ``min_count`` (inclusive)."""
    return counts.filter(F.col("Numero") >= min_count)


def escalation_records(counts: DataFrame) -> DataFrame:
    return counts.select("Numero", "Matricula", "window_start", "window_end")


def any_span_escalations(
    alarms: DataFrame,
    span_seconds: int = 60,
    min_count: int = 3,
    key: str = "Matricula",
    time_col: str = "publish_time",
) -> DataFrame:
    """Alarms that start a span ``[t, t + span)`` holding at least ``min_count`` alarms of the plate.

    A sliding count per plate would put all of a hot plate's alarms in one sorted partition.
    Instead each alarm is placed in its span-sized bucket and copied once into the previous
    bucket, so every span ``[t, t + span)`` lies inside one (plate, bucket) partition. Work
    and partition size stay bounded by the alarms of one plate in two spans; no pairs are formed.
    """
    span_us = span_seconds * 1_000_000
    t_us = F.unix_micros(F.col(time_col))
    base = alarms.filter(F.col(time_col).isNotNull()).select(
        key, "message_id", time_col, t_us.alias("_t"), F.floor(t_us / span_us).alias("_bucket")
    )
    own = base.withColumn("_own", F.lit(True))
    shifted = base.withColumn("_bucket", F.col("_bucket") - 1).withColumn("_own", F.lit(False))
    w = Window.partitionBy(key, "_bucket").orderBy("_t").rangeBetween(0, span_us - 1)
    counted = own.unionByName(shifted).withColumn("Numero", F.count(F.lit(1)).over(w))
    return counted.filter(F.col("_own") & (F.col("Numero") >= min_count)).select(
        key, "message_id", F.col(time_col).alias("span_start"), "Numero"
    )


def most_alarms(counts: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` plates with most alarms in each window, ranked from 1; equal counts by plate, null plates left out."""
    order = Window.partitionBy("window_start", "window_end").orderBy(F.col("Numero").desc(), "Matricula")
    ranked = counts.filter(F.col("Matricula").isNotNull() & (F.col("Numero") > 0)).withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= limit).select("window_start", "window_end", "rank", "Matricula", "Numero")
