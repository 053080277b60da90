"""Ready-to-run jobs over a folder of tables (``<folder>/<table>.parquet``).

Each job takes ``(spark, folder)``, reads the tables it needs from that folder and returns a
DataFrame. Jobs that write tables or topics write them into a fresh folder under the shared
checkpoint directory and return what they read back, so a run never touches earlier output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.functions.rules import any_rule
from fleetwatch.functions.timestamps import utc_date, vehicle_time
from fleetwatch.operators import alarms as alarm_ops
from fleetwatch.operators import baseline as baseline_ops
from fleetwatch.operators import drowsiness_model
from fleetwatch.operators import fleet as fleet_ops
from fleetwatch.operators import history as history_ops
from fleetwatch.operators import outputs as output_ops
from fleetwatch.operators import quality as quality_ops
from fleetwatch.operators import readings as reading_ops
from fleetwatch.operators import sequences as sequence_ops
from fleetwatch.operators import sketches as sketch_ops
from fleetwatch.operators import throttle as throttle_ops
from fleetwatch.operators import tuning as tuning_ops
from fleetwatch.operators import windows as window_ops
from fleetwatch.schemas import ARCHIVE, ARCHIVE_NAMES, WIRE_NAMES
from fleetwatch.session import scratch_path
from fleetwatch.sources import sinks
from fleetwatch.sources.messages import read_archive, read_messages, read_table, record_partitions, table_path

MESSAGES = "vehicle_messages"
# Wire fields the drowsiness rules read.
RULE_FIELDS = [
    "Parpadeo", "Inclinacion_cabeza", "Tiempo_conduccion", "Pulsacion", "Tension_arterial",
    "Cambios_velocidad", "Correcciones_volante",
]
ARCHIVE_TABLE = "reading_archive"
RULES_TABLE = "alarm_rules"


# ---------------------------------------------------------------- inputs


def messages(spark: SparkSession, folder: str) -> DataFrame:
    """The message envelope of ``vehicle_messages``, every delivered row."""
    return read_messages(spark, table_path(folder, MESSAGES))


def decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered message with its validation outcome and typed wire fields."""
    return reading_ops.decode_messages(messages(spark, folder))


def readings(spark: SparkSession, folder: str, *fields: str | Column) -> DataFrame:
    """Valid readings, one per distinct message id, with the given fields (by default all)."""
    return reading_ops.parse_readings(messages(spark, folder), fields or WIRE_NAMES)


def flagged_readings(spark: SparkSession, folder: str, *fields: str | Column) -> DataFrame:
    """Valid readings with their plate, the given fields, and ``alarm`` in place of the fields that the rules test."""
    return readings(spark, folder, "Matricula", *fields, any_rule().alias("alarm"))


def alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that break at least one drowsiness rule."""
    return alarm_ops.detect_alarms(readings(spark, folder))


def archive(spark: SparkSession, folder: str) -> DataFrame:
    """The typed reading archive."""
    return read_archive(spark, table_path(folder, ARCHIVE_TABLE))


# ---------------------------------------------------------------- ingest


def read_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered row of the message source, repeats kept, data as raw bytes."""
    return messages(spark, folder)


def parse_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Valid readings, one per distinct message id, in wire spelling."""
    return readings(spark, folder)


def reject_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined messages, written to a rejects folder and read back."""
    target = scratch_path(spark, "rejects")
    sinks.append_table(reading_ops.reject_messages(messages(spark, folder)), target)
    return sinks.read_table(spark, target)


def dedupe_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct message id (redelivered copies dropped)."""
    return reading_ops.dedupe_redeliveries(messages(spark, folder))


def conform_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Readings in the archive schema (table spelling and types)."""
    return reading_ops.archive_rows(readings(spark, folder))


def archive_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Append every reading to table ``vehicle`` (created on first write) and read it back."""
    target = scratch_path(spark, "vehicle")
    output_ops.archive_readings(readings(spark, folder), target)
    return sinks.read_table(spark, target, ARCHIVE)


def archive_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Append every alarm to table ``alarm`` (created on first write) and read it back."""
    target = scratch_path(spark, "alarm")
    output_ops.archive_alarms(alarms(spark, folder), target)
    return sinks.read_table(spark, target, ARCHIVE)


def merge_readings_by_message(spark: SparkSession, folder: str) -> DataFrame:
    """Insert-if-absent by message id; merging the input twice and a subset again changes nothing."""
    target = scratch_path(spark, "vehicle_by_message")

    def by_message(df: DataFrame) -> DataFrame:
        # Copies of a message share its publish time, hence its publish date partition.
        conformed = reading_ops.conform_to_table(df, keep=["message_id", "publish_time"])
        return conformed.withColumn("publish_date", utc_date(F.col("publish_time")))

    decoded = _shared(spark, readings(spark, folder), "merge-input")
    rows = by_message(decoded)
    sinks.merge_new_keys(spark, rows, target, ["message_id"], partition_col="publish_date")
    sinks.merge_new_keys(spark, rows, target, ["message_id"], partition_col="publish_date")
    # An overlapping replay: the alarm readings arrive once more.
    sinks.merge_new_keys(spark, by_message(alarm_ops.detect_alarms(decoded)), target, ["message_id"], partition_col="publish_date")
    return sinks.read_table(spark, target, rows.schema).select("message_id", "publish_time", *ARCHIVE_NAMES)


# ---------------------------------------------------------------- alarms


def detect_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that break any of the seven drowsiness rules."""
    return alarms(spark, folder)


def alarm_rule_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each alarm with the sorted ids of the rules it broke."""
    return alarm_ops.alarm_rule_labels(readings(spark, folder))


def configurable_rule_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Alarms under the enabled rules of the ``alarm_rules`` settings table."""
    settings = read_table(spark, folder, RULES_TABLE)
    return alarm_ops.configurable_rule_alarms(readings(spark, folder), settings)


def fitted_rule_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Alarms under thresholds fitted from the reading archive, to compare with the hand-set rules."""
    fitted = tuning_ops.fitted_rules_table(tuning_ops.fit_thresholds(archive(spark, folder)), read_table(spark, folder, RULES_TABLE))
    return alarm_ops.configurable_rule_alarms(readings(spark, folder), fitted)


def rule_hit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per rule: readings it flags and readings only it flags."""
    return alarm_ops.rule_hit_counts(readings(spark, folder))


def alarm_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """How well each rule agrees with people's judgement of ``labelled_readings``."""
    return alarm_ops.alarm_accuracy(read_table(spark, folder, "labelled_readings"))


def alarm_notifications(spark: SparkSession, folder: str) -> DataFrame:
    """One push-notification payload per alarm."""
    return output_ops.alarm_notifications(alarms(spark, folder))


def backfill_alarms_from_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild table ``alarm`` from the reading archive and read it back."""
    target = scratch_path(spark, "alarm_backfill")
    rebuilt = alarm_ops.alarms_from_archive(archive(spark, folder))
    rebuilt.write.mode("errorifexists").parquet(target)
    return sinks.read_table(spark, target, ARCHIVE)


def dedupe_reading_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the archive without exact duplicate rows (into a new table) and read it back."""
    target = scratch_path(spark, "reading_archive_dedup")
    archive(spark, folder).distinct().write.mode("errorifexists").parquet(target)
    return sinks.read_table(spark, target, ARCHIVE)


def clean_reading_history(spark: SparkSession, folder: str) -> DataFrame:
    """The archive without copies, with plates repaired and unit clocks set right, written to a new table and read back."""
    offsets = history_ops.clock_offsets(readings(spark, folder, "Matricula", "TimeStamp"))
    return _shared(spark, history_ops.clean_history(archive(spark, folder).distinct(), offsets), "reading-history")


def publish_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the archive as wire messages into a message folder, and read the payloads back."""
    target = scratch_path(spark, "replayed_messages")
    output_ops.publish_readings(archive(spark, folder), target)
    return read_messages(spark, target).select("data")


# ---------------------------------------------------------------- windows and escalations


def window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Alarms per plate and 60 s window of publish time."""
    return window_ops.window_counts(flagged_readings(spark, folder), condition=F.col("alarm"))


def escalations(spark: SparkSession, folder: str) -> DataFrame:
    """Plates with at least three alarms in one 60 s window of publish time."""
    return window_ops.escalations(window_counts(spark, folder))


def escalation_notifications(spark: SparkSession, folder: str) -> DataFrame:
    """One severe-alert payload per escalated plate and window."""
    return output_ops.escalation_notifications(escalations(spark, folder))


def escalations_all_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Plates with at least three readings (alarm or not) in one 60 s window."""
    counts = window_ops.window_counts(readings(spark, folder, "Matricula"), condition=F.lit(True))
    return window_ops.escalations(counts)


def escalations_by_whole_record(spark: SparkSession, folder: str) -> DataFrame:
    """Identical readings repeated at least three times in one 60 s window."""
    tasks = record_partitions(spark, table_path(folder, MESSAGES))
    records = reading_ops.parse_readings(messages(spark, folder), partitions=tasks).repartition(tasks, *WIRE_NAMES)
    counts = window_ops.window_counts(records, keys=list(WIRE_NAMES), condition=F.lit(True))
    return window_ops.escalations(counts).select("Numero", *WIRE_NAMES, "window_start", "window_end")


def escalations_five_minute_window(spark: SparkSession, folder: str) -> DataFrame:
    """Plates with at least three alarms in one 300 s window."""
    counts = window_ops.window_counts(flagged_readings(spark, folder), condition=F.col("alarm"), size="300 seconds")
    return window_ops.escalations(counts)


def escalations_any_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Alarms that open a 60 s span holding at least three alarms of their plate."""
    alarm_rows = alarms(spark, folder).select("Matricula", "message_id", "publish_time")
    return window_ops.any_span_escalations(_shared(spark, alarm_rows, "span-input"))


def escalations_vehicle_clock(spark: SparkSession, folder: str) -> DataFrame:
    """Escalations on 60 s windows of the vehicle's own clock."""
    with_clock = flagged_readings(spark, folder, vehicle_time(F.col("TimeStamp")).alias("_vehicle_time"))
    counts = window_ops.window_counts(with_clock, condition=F.col("alarm"), time_col="_vehicle_time")
    return window_ops.escalations(counts)


def upsert_escalations(spark: SparkSession, folder: str) -> DataFrame:
    """Merge escalations into a table keyed by (plate, window_start), twice, and read it back."""
    target = scratch_path(spark, "escalations_table")
    rows = _shared(spark, escalations(spark, folder), "escalations")
    sinks.upsert_by_key(spark, rows, target, ["Matricula", "window_start"])
    sinks.upsert_by_key(spark, rows, target, ["Matricula", "window_start"])
    return sinks.read_upserted(spark, target, ["Matricula", "window_start"])


def publish_notifications(spark: SparkSession, folder: str) -> DataFrame:
    """Write alarm payloads to topic ``alarmas`` and escalation payloads to ``alarmas_top``."""
    base = scratch_path(spark, "topics")
    alarm_topic, top_topic = f"{base}/alarmas", f"{base}/alarmas_top"
    raised = _shared(spark, alarms(spark, folder).select("Matricula", "TimeStamp", "publish_time"), "alarms")
    sinks.publish_topic(output_ops.alarm_notifications(raised), alarm_topic)
    escalated = window_ops.escalations(window_ops.window_counts(raised, condition=F.lit(True)))
    sinks.publish_topic(output_ops.escalation_notifications(escalated), top_topic)
    return sinks.read_topic(spark, alarm_topic).select(F.lit("alarmas").alias("topic"), "value").unionByName(
        sinks.read_topic(spark, top_topic).select(F.lit("alarmas_top").alias("topic"), "value")
    )


def throttled_alarm_notifications(spark: SparkSession, folder: str, pause_seconds: float = 300) -> DataFrame:
    """Alarms notified at most once per plate and pause, published to topic ``alarmas``, with how many were held back."""
    raised = _shared(spark, alarms(spark, folder), "throttle")
    notified = sinks.materialize(spark, throttle_ops.throttled_alarms(raised, pause_seconds), scratch_path(spark, "notified"))
    sinks.publish_topic(output_ops.alarm_notifications(raised.join(notified.select("message_id"), "message_id", "left_semi")), scratch_path(spark, "alarmas"))
    return notified


# ---------------------------------------------------------------- sequences


def _shared(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Materialize an input the plan reads twice, so it is decoded once."""
    return sinks.materialize(spark, df, scratch_path(spark, label))


def consecutive_alarm_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of at least three consecutive alarms of one plate."""
    rows = readings(spark, folder, "Matricula", *RULE_FIELDS)
    return sequence_ops.consecutive_alarm_runs(_shared(spark, rows, "runs-input"))


def trip_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per plate, split by silences over 10 minutes."""
    rows = flagged_readings(spark, folder, "Tiempo_conduccion")
    return sequence_ops.trip_sessions(rows, condition=F.col("alarm"))


def stale_units(spark: SparkSession, folder: str) -> DataFrame:
    """Plates in standard form that fell silent in the middle of a trip."""
    units = flagged_readings(spark, folder, "Tiempo_conduccion").filter(F.col("Matricula").rlike(quality_ops.STANDARD_PLATE))
    now = messages(spark, folder).agg(F.max("publish_time")).scalar()
    return fleet_ops.stale_units(sequence_ops.trip_sessions(units, condition=F.col("alarm")), read_table(spark, folder, "trip_ends"), now)


def trip_alarm_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per trip: first alarm, time to it, and longest run of consecutive alarms."""
    rows = readings(spark, folder, "Matricula", *RULE_FIELDS)
    return sequence_ops.trip_alarm_summary(_shared(spark, rows, "trip-alarms-input"))


# ---------------------------------------------------------------- fleet reports


def messages_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Per minute: deliveries, distinct messages, readings and rejects."""
    return fleet_ops.messages_per_minute(decoded(spark, folder))


def fleet_alarms_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Per minute: readings, alarms, active and alarming plates."""
    return fleet_ops.fleet_alarms_per_minute(readings(spark, folder))


def plate_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per plate and UTC day: readings, alarms, escalated windows, first and last reading."""
    r = _shared(spark, readings(spark, folder, "Matricula", *RULE_FIELDS), "daily-input")
    return fleet_ops.plate_daily_summary(r, window_ops.escalations(window_ops.window_counts(r)))


def alarm_rate_by_hour_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per plate and UTC hour of day: readings, alarms and alarm share."""
    return fleet_ops.alarm_rate_by_hour_of_day(readings(spark, folder))


def top_alarm_plates(spark: SparkSession, folder: str) -> DataFrame:
    """The ten plates with the most alarms."""
    return fleet_ops.top_alarm_plates(alarms(spark, folder))


# ---------------------------------------------------------------- quality


def payload_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per validation outcome."""
    return quality_ops.payload_validation_report(decoded(spark, folder))


def unknown_payload_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level payload keys outside the wire schema, with message counts."""
    return quality_ops.unknown_payload_keys(decoded(spark, folder))


def missing_field_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per wire field: readings without the key and readings with it null."""
    return quality_ops.missing_field_counts(decoded(spark, folder))


def plate_format_check(spark: SparkSession, folder: str) -> DataFrame:
    """Plate spellings not in the standard form, with reading counts."""
    return quality_ops.plate_format_check(readings(spark, folder, "Matricula"))


def unparseable_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose vehicle TimeStamp can not be stored as a date-time."""
    return quality_ops.unparseable_timestamps(readings(spark, folder, "Matricula", "TimeStamp"))


def clock_offset_per_plate(spark: SparkSession, folder: str) -> DataFrame:
    """Per plate: smallest and largest vehicle clock offset from publish time."""
    return quality_ops.clock_offset_per_plate(readings(spark, folder, "Matricula", "TimeStamp"))


def redelivered_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Message ids delivered more than once."""
    return quality_ops.redelivered_messages(messages(spark, folder))


def _valid_messages(spark: SparkSession, folder: str) -> DataFrame:
    return decoded(spark, folder).filter(F.col("outcome") == "reading").select(
        "message_id", "publish_time", "data", "Matricula"
    )


def duplicate_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads published under two or more message ids."""
    return quality_ops.duplicate_payloads(_valid_messages(spark, folder))


def overactive_plates(spark: SparkSession, folder: str) -> DataFrame:
    """Plates sending more readings per minute than one unit can."""
    return quality_ops.overactive_plates(_valid_messages(spark, folder))


# ---------------------------------------------------------------- approximate and learnt


def approx_active_plates_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct active plates per minute (HyperLogLog)."""
    return sketch_ops.approx_active_plates_per_minute(readings(spark, folder, "Matricula"))


def approx_signal_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly p50 and p95 of pulse and blood pressure (quantile sketch)."""
    return sketch_ops.approx_signal_percentiles(readings(spark, folder, "Pulsacion", "Tension_arterial"))


def approx_top_alarm_plates(spark: SparkSession, folder: str) -> DataFrame:
    """Plates holding over 1% of alarms, from a frequent-items sketch."""
    return sketch_ops.approx_top_alarm_plates(alarms(spark, folder))


def pulse_baseline_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose pulse is over three deviations from the plate's archive baseline."""
    baselines = baseline_ops.pulse_baselines(archive(spark, folder))
    return baseline_ops.pulse_baseline_deviation(readings(spark, folder), baselines)


def drowsiness_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of a drowsiness model for judged readings, each learned without the reading's own vehicle."""
    points = _shared(spark, drowsiness_model.points(read_table(spark, folder, "labelled_readings")), "model-input")
    model = drowsiness_model.fit(points)
    if model:
        model.save(scratch_path(spark, "drowsiness-model"))
    return drowsiness_model.scores_of_new_vehicles(points)


def drowsiness_threshold_tuning(spark: SparkSession, folder: str) -> DataFrame:
    """Rule thresholds fitted on the archive, with their separation scores."""
    return tuning_ops.fit_thresholds(archive(spark, folder))

