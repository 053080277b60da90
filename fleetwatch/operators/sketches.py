"""Approximate dashboards: bounded-memory sketches instead of exact distinct counts and sorts.

* distinct plates per minute: HyperLogLog++ (``approx_count_distinct``), one small register
  set per (partition, window), merged across partitions;
* hourly percentiles: ``percentile_approx`` (a mergeable quantile summary) with rank error
  at most ``1 / accuracy`` of the count, returning actual data values;
* heavy-hitter plates: ``approx_top_k``, a frequent-items sketch with a fixed number of
  tracked items, merged across partitions in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_active_plates_per_minute(readings: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null plates per 60 s window of publish time."""
    return readings.groupBy(F.window("publish_time", "60 seconds").start.alias("window_start")).agg(
        F.approx_count_distinct("Matricula", relative_sd).cast("long").alias("active_plates_est")
    )


def approx_signal_percentiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Hourly p50 and p95 of pulse and blood pressure (rank error <= n / accuracy)."""
    qs = F.array(F.lit(0.5), F.lit(0.95))
    # Epoch-aligned hours are UTC hours, whatever the session time zone.
    hourly = readings.groupBy(F.window("publish_time", "1 hour").start.alias("hour_start")).agg(
        F.percentile_approx(F.col("Pulsacion").cast("double"), qs, accuracy).alias("_pulse"),
        F.percentile_approx(F.col("Tension_arterial").cast("double"), qs, accuracy).alias("_pressure"),
    )
    return hourly.select(
        "hour_start",
        F.col("_pulse")[0].alias("pulse_p50"),
        F.col("_pulse")[1].alias("pulse_p95"),
        F.col("_pressure")[0].alias("pressure_p50"),
        F.col("_pressure")[1].alias("pressure_p95"),
    )


def approx_top_alarm_plates(
    alarms: DataFrame,
    min_share: float = 0.01,
    max_tracked: int = 65_536,
) -> DataFrame:
    """Plates holding more than ``min_share`` of all alarms, with estimated alarm counts.

    The frequent-items sketch tracks at most ``max_tracked`` items; its count error is a small
    multiple of N / max_tracked (about 0.005% of N here). A plate is reported when its estimate
    exceeds 3/4 of the share bound: every plate above the bound is then kept and every plate
    at or below half of it is left out, with room for the sketch error on both sides.
    """
    k = int(1 / (0.75 * min_share)) + 2  # alarms without a plate may take one place
    summary = alarms.agg(
        F.count(F.lit(1)).alias("_n"),
        F.expr(f"approx_top_k(Matricula, {k}, {max_tracked})").alias("_top"),
    )
    items = summary.select("_n", F.explode("_top").alias("_item"))
    items = items.filter(F.col("_item.item").isNotNull())
    return items.filter(F.col("_item.count") > F.col("_n") * F.lit(0.75 * min_share)).select(
        F.col("_item.item").alias("Matricula"), F.col("_item.count").cast("long").alias("alarms_est")
    )
