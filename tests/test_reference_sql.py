"""The Spark jobs return what the DuckDB statements of the same queries return."""

import datetime as dt
import os
from decimal import Decimal

import duckdb
import pytest

from fleetwatch.plans import jobs, reference_sql, streams

CASES = {
    "parse_readings": (jobs.parse_readings, reference_sql.PARSE_READINGS_SQL),
    "reject_messages": (jobs.reject_messages, reference_sql.REJECT_MESSAGES_SQL),
    "dedupe_redeliveries": (jobs.dedupe_redeliveries, reference_sql.DEDUPE_REDELIVERIES_SQL),
    "read_messages": (jobs.read_messages_job, reference_sql.READ_MESSAGES_SQL),
    "conform_to_table": (jobs.conform_to_table, reference_sql.CONFORM_TO_TABLE_SQL),
    "archive_readings": (jobs.archive_readings, reference_sql.CONFORM_TO_TABLE_SQL),
    "archive_alarms": (jobs.archive_alarms, reference_sql.ARCHIVE_ALARMS_SQL),
    "merge_readings_by_message": (jobs.merge_readings_by_message, reference_sql.MERGE_READINGS_BY_MESSAGE_SQL),
    "detect_alarms": (jobs.detect_alarms, reference_sql.DETECT_ALARMS_SQL),
    "alarm_rule_labels": (jobs.alarm_rule_labels, reference_sql.ALARM_RULE_LABELS_SQL),
    "configurable_rule_alarms": (jobs.configurable_rule_alarms, reference_sql.CONFIGURABLE_RULE_ALARMS_SQL),
    "rule_hit_counts": (jobs.rule_hit_counts, reference_sql.RULE_HIT_COUNTS_SQL),
    "alarm_notifications": (jobs.alarm_notifications, reference_sql.ALARM_NOTIFICATIONS_SQL),
    "window_counts": (jobs.window_counts, reference_sql.WINDOW_COUNTS_SQL),
    "escalations": (jobs.escalations, reference_sql.ESCALATIONS_SQL),
    "upsert_escalations": (jobs.upsert_escalations, reference_sql.ESCALATIONS_SQL),
    "escalation_notifications": (jobs.escalation_notifications, reference_sql.ESCALATION_NOTIFICATIONS_SQL),
    "escalations_all_readings": (jobs.escalations_all_readings, reference_sql.ESCALATIONS_ALL_READINGS_SQL),
    "escalations_five_minute_window": (jobs.escalations_five_minute_window, reference_sql.ESCALATIONS_FIVE_MINUTE_WINDOW_SQL),
    "escalations_vehicle_clock": (jobs.escalations_vehicle_clock, reference_sql.ESCALATIONS_VEHICLE_CLOCK_SQL),
    "escalations_by_whole_record": (jobs.escalations_by_whole_record, reference_sql.ESCALATIONS_BY_WHOLE_RECORD_SQL),
    "escalations_any_minute": (jobs.escalations_any_minute, reference_sql.ESCALATIONS_ANY_MINUTE_SQL),
    "fleet_alarms_per_minute": (jobs.fleet_alarms_per_minute, reference_sql.FLEET_ALARMS_PER_MINUTE_SQL),
    "messages_per_minute": (jobs.messages_per_minute, reference_sql.MESSAGES_PER_MINUTE_SQL),
    "plate_daily_summary": (jobs.plate_daily_summary, reference_sql.PLATE_DAILY_SUMMARY_SQL),
    "top_alarm_plates": (jobs.top_alarm_plates, reference_sql.TOP_ALARM_PLATES_SQL),
    "payload_validation_report": (jobs.payload_validation_report, reference_sql.PAYLOAD_VALIDATION_REPORT_SQL),
    "missing_field_counts": (jobs.missing_field_counts, reference_sql.MISSING_FIELD_COUNTS_SQL),
    "unknown_payload_keys": (jobs.unknown_payload_keys, reference_sql.UNKNOWN_PAYLOAD_KEYS_SQL),
    "plate_format_check": (jobs.plate_format_check, reference_sql.PLATE_FORMAT_CHECK_SQL),
    "unparseable_timestamps": (jobs.unparseable_timestamps, reference_sql.UNPARSEABLE_TIMESTAMPS_SQL),
    "clock_offset_per_plate": (jobs.clock_offset_per_plate, reference_sql.CLOCK_OFFSET_PER_PLATE_SQL),
    "redelivered_messages": (jobs.redelivered_messages, reference_sql.REDELIVERED_MESSAGES_SQL),
    "duplicate_payloads": (jobs.duplicate_payloads, reference_sql.DUPLICATE_PAYLOADS_SQL),
    "overactive_plates": (jobs.overactive_plates, reference_sql.OVERACTIVE_PLATES_SQL),
    "consecutive_alarm_runs": (jobs.consecutive_alarm_runs, reference_sql.CONSECUTIVE_ALARM_RUNS_SQL),
    "trip_sessions": (jobs.trip_sessions, reference_sql.TRIP_SESSIONS_SQL),
    "backfill_alarms_from_archive": (jobs.backfill_alarms_from_archive, reference_sql.BACKFILL_ALARMS_FROM_ARCHIVE_SQL),
    "dedupe_reading_archive": (jobs.dedupe_reading_archive, reference_sql.DEDUPE_READING_ARCHIVE_SQL),
    "drowsiness_batch_backfill": (streams.drowsiness_batch_backfill, reference_sql.BATCH_BACKFILL_COUNTS_SQL),
    "last_reading_per_plate": (streams.last_reading_per_plate, reference_sql.LAST_READING_PER_PLATE_SQL),
    "escalations_stream": (streams.escalations_stream, reference_sql.ESCALATIONS_STREAM_SQL),
    "escalations_early_alert": (streams.escalations_early_alert, reference_sql.EARLY_ALERT_SQL),
    "drowsiness_stream_job": (streams.drowsiness_stream_job, reference_sql.STREAM_JOB_COUNTS_SQL),
    "alarm_rate_by_hour_of_day": (jobs.alarm_rate_by_hour_of_day, reference_sql.ALARM_RATE_BY_HOUR_OF_DAY_SQL),
    "trip_alarm_summary": (jobs.trip_alarm_summary, reference_sql.TRIP_ALARM_SUMMARY_SQL),
    "publish_notifications": (jobs.publish_notifications, reference_sql.PUBLISH_NOTIFICATIONS_SQL),
}


@pytest.mark.parametrize("table_set", ["odd", "sf0.01"])
def test_replayed_payloads_equal_reference_sql_as_json(spark, table_set):
    import json

    folder = os.path.join(os.environ["TEST_DATA_DIR"], table_set)
    # Spark writes a zero DECIMAL(38,9) as 0E-9, DuckDB as 0.000000000: compare numbers by value.
    parse = lambda b: json.dumps(json.loads(bytes(b).decode("utf-8"), parse_float=Decimal), sort_keys=True, default=lambda d: format(d.normalize(), "f"))
    got = sorted(parse(r.data) for r in jobs.publish_readings(spark, folder).collect())
    expected = sorted(parse(r[0]) for r in _duck(folder, reference_sql.PUBLISH_READINGS_SQL))
    assert got == expected


def _norm_value(v):
    if isinstance(v, Decimal):
        return format(v.normalize(), "f") if v == v else str(v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm_value(x) for x in v)
    return v


def _norm(rows):
    return sorted((tuple(_norm_value(v) for v in r) for r in rows), key=repr)


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("table_set", ["odd", "sf0.01"])
def test_job_equals_reference_sql(spark, name, table_set):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], table_set)
    job, sql = CASES[name]
    got = _norm(job(spark, folder).collect())
    expected = _norm(_duck(folder, sql))
    assert len(got) == len(expected)
    assert got == expected
