"""Per-plate sequences: runs of consecutive alarms and trips separated by silence.

Both need each plate's readings in time order. A window partitioned by plate alone would put
every reading of a hot plate (a factory-default plate shared by many units can hold a large
share of all rows) into one task. Instead the time line of each plate is cut into fixed
buckets of publish time:

1. Within a (plate, bucket) partition, a window computes local facts (previous reading, running
   counts) over a bounded number of rows.
2. A summary with one row per (plate, bucket) carries what crosses bucket boundaries (the last
   time of the previous non-empty bucket, counts in earlier buckets). A window over the summary
   is partitioned by plate, but holds one row per active bucket, not per reading.
3. The summary is joined back on (plate, bucket), the partitioning the rows already have.

The result is exact: it is the same as a single ordered scan per plate. Trips need no order within
a bucket, so for them the summary alone is enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.functions.rules import any_rule

BUCKET_SECONDS = 60


def _bucketed(readings: DataFrame, key: str, bucket_seconds: int) -> DataFrame:
    t_us = F.unix_micros(F.col("publish_time"))
    return readings.withColumn("_t", t_us).withColumn("_bucket", F.floor(t_us / F.lit(bucket_seconds * 1_000_000)))


def _join_summary(rows: DataFrame, summary: DataFrame, key: str) -> DataFrame:
    s = summary.withColumnRenamed(key, "_skey").withColumnRenamed("_bucket", "_sbucket")
    cond = rows[key].eqNullSafe(s["_skey"]) & (rows["_bucket"] == s["_sbucket"])
    return rows.join(s, cond, "inner").drop("_skey", "_sbucket")


def annotate_sequences(
    readings: DataFrame,
    gap_seconds: int = 600,
    key: str = "Matricula",
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Each reading with its trip number and its alarm-run key, in one bucketed ordered scan.

    Order is (publish_time, message_id) within a plate.

    * ``_trip``: number of trip starts up to and including the reading. A trip starts at the
      plate's first reading and at each reading more than ``gap_seconds`` after the previous one.
    * ``_run``: number of quiet (non-alarm) readings before the reading. All alarms of one run of
      consecutive alarms share it, so (plate, ``_run``) over alarms identifies the run.

    Both are sums of a local running count within (plate, bucket) and a carry of the same count
    over the plate's earlier buckets, taken from a summary with one row per (plate, bucket).
    """
    gap_us = gap_seconds * 1_000_000
    rows = _bucketed(
        readings.select(
            key, "message_id", "publish_time", "Tiempo_conduccion", any_rule().cast("int").alias("_alarm")
        ),
        key,
        bucket_seconds,
    ).withColumn("_quiet", 1 - F.col("_alarm"))
    local = Window.partitionBy(key, "_bucket").orderBy("_t", "message_id")
    before = local.rowsBetween(Window.unboundedPreceding, -1)
    upto = local.rowsBetween(Window.unboundedPreceding, 0)
    prev = F.lag("_t").over(local)
    rows = rows.withColumn("_start_local", (prev.isNotNull() & (F.col("_t") - prev > gap_us)).cast("int"))
    rows = rows.withColumn("_starts_local", F.sum("_start_local").over(upto)).withColumn(
        "_quiet_before_local", F.coalesce(F.sum("_quiet").over(before), F.lit(0))
    )
    summary = rows.groupBy(key, "_bucket").agg(
        F.min("_t").alias("_first_t"),
        F.max("_t").alias("_last_t"),
        F.sum("_start_local").alias("_inner_starts"),
        F.sum("_quiet").alias("_quiet_in_bucket"),
    )
    by_bucket = Window.partitionBy(key).orderBy("_bucket")
    earlier = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    prev_last = F.lag("_last_t").over(by_bucket)
    summary = summary.withColumn(
        "_first_starts", (prev_last.isNull() | (F.col("_first_t") - prev_last > gap_us)).cast("int")
    )
    summary = summary.select(
        key,
        "_bucket",
        "_first_starts",
        F.coalesce(F.sum(F.col("_first_starts") + F.col("_inner_starts")).over(earlier), F.lit(0)).alias("_starts_carry"),
        F.coalesce(F.sum("_quiet_in_bucket").over(earlier), F.lit(0)).alias("_quiet_carry"),
    )
    joined = _join_summary(rows, summary, key)
    return joined.select(
        key,
        "message_id",
        "publish_time",
        "Tiempo_conduccion",
        "_alarm",
        (F.col("_starts_carry") + F.col("_first_starts") + F.col("_starts_local")).alias("_trip"),
        (F.col("_quiet_carry") + F.col("_quiet_before_local")).alias("_run"),
    )


def consecutive_alarm_runs(
    readings: DataFrame, min_length: int = 3, key: str = "Matricula", bucket_seconds: int = BUCKET_SECONDS
) -> DataFrame:
    """Maximal runs of consecutive alarms per plate (order: publish_time, message_id).

    All alarms of one run have the same number of quiet readings before them, so that number
    (plus the plate) identifies the run, and the runs fall out of one grouped aggregate.
    """
    alarms = annotate_sequences(readings, key=key, bucket_seconds=bucket_seconds).filter(F.col("_alarm") == 1)
    runs = alarms.groupBy(key, "_run").agg(
        F.count(F.lit(1)).alias("alarms"),
        F.min(F.struct("publish_time", "message_id")).alias("_first"),
        F.max(F.struct("publish_time", "message_id")).alias("_last"),
    )
    return runs.filter(F.col("alarms") >= min_length).select(
        key,
        F.col("_first.message_id").alias("first_message_id"),
        F.col("_first.publish_time").alias("run_start"),
        F.col("_last.publish_time").alias("run_end"),
        "alarms",
    )


def trip_sessions(
    readings: DataFrame,
    gap_seconds: int = 600,
    key: str = "Matricula",
    bucket_seconds: int = BUCKET_SECONDS,
    condition: Column | None = None,
) -> DataFrame:
    """Trips per plate: a new trip starts at the first reading and after each silence > gap.

    No silence fits into a bucket that is no longer than the gap, so each (plate, bucket) is first
    added up to one row, and only these rows are put in order. ``condition`` tells alarms (by
    default the standard rules).
    """
    alarm = any_rule() if condition is None else condition
    rows = _bucketed(readings, key, min(bucket_seconds, gap_seconds))
    parts = rows.groupBy(key, "_bucket").agg(
        F.min("publish_time").alias("_first"),
        F.max("publish_time").alias("_last"),
        F.count(F.lit(1)).alias("_readings"),
        F.count_if(alarm).alias("_alarms"),
        F.max("Tiempo_conduccion").alias("_drive"),
    )
    by_bucket = Window.partitionBy(key).orderBy("_bucket")
    silence = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(by_bucket))
    starts = parts.withColumn("_starts", F.coalesce((silence > gap_seconds * 1_000_000).cast("int"), F.lit(1)))
    trips = starts.withColumn("_trip", F.sum("_starts").over(by_bucket)).groupBy(key, "_trip").agg(
        F.min("_first").alias("trip_start"),
        F.max("_last").alias("trip_end"),
        F.sum("_readings").alias("readings"),
        F.sum("_alarms").alias("alarms"),
        F.max("_drive").alias("max_drive"),
    )
    return trips.select(key, "trip_start", "trip_end", "readings", "alarms", "max_drive")


def trip_alarm_summary(
    readings: DataFrame,
    gap_seconds: int = 600,
    key: str = "Matricula",
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Per trip: when drowsiness first shows, and the longest run of consecutive alarms in it.

    Runs are cut at trip boundaries. Two grouped steps: runs (and single quiet readings) per
    trip, then the trip; both aggregate map-side.
    """
    annotated = annotate_sequences(readings, gap_seconds, key, bucket_seconds)
    pieces = annotated.groupBy(key, "_trip", "_run", "_alarm").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("publish_time").alias("_first"),
        F.max("publish_time").alias("_last"),
    )
    is_alarm = F.col("_alarm") == 1
    trips = pieces.groupBy(key, "_trip").agg(
        F.min("_first").alias("trip_start"),
        F.max("_last").alias("trip_end"),
        F.sum("_n").alias("readings"),
        F.sum(F.when(is_alarm, F.col("_n")).otherwise(0)).alias("alarms"),
        F.min(F.when(is_alarm, F.col("_first"))).alias("first_alarm"),
        F.max(F.when(is_alarm, F.col("_n")).otherwise(0)).alias("longest_alarm_run"),
    )
    to_first = (F.unix_micros("first_alarm") - F.unix_micros("trip_start")) / F.lit(1_000_000.0)
    return trips.select(
        key,
        "trip_start",
        "trip_end",
        F.col("readings").cast("long").alias("readings"),
        F.col("alarms").cast("long").alias("alarms"),
        "first_alarm",
        to_first.alias("seconds_to_first_alarm"),
        F.col("longest_alarm_run").cast("long").alias("longest_alarm_run"),
    )
