"""Properties of the physical plans that matter at scale."""

import pytest

from fleetwatch.operators.alarms import alarms_from_archive
from fleetwatch.plans import jobs
from fleetwatch.sources.messages import read_archive, table_path

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF", "AggregateInPandas")

BATCH_JOBS = [
    "parse_readings", "detect_alarms", "alarm_rule_labels", "rule_hit_counts", "alarm_notifications", "window_counts",
    "escalations", "escalations_any_minute", "escalations_vehicle_clock", "consecutive_alarm_runs", "trip_sessions",
    "messages_per_minute", "fleet_alarms_per_minute", "plate_daily_summary", "top_alarm_plates",
    "payload_validation_report", "unknown_payload_keys", "missing_field_counts", "plate_format_check",
    "clock_offset_per_plate", "duplicate_payloads", "overactive_plates", "approx_active_plates_per_minute",
    "approx_signal_percentiles", "approx_top_alarm_plates", "pulse_baseline_deviation", "drowsiness_threshold_tuning",
    "alarm_rate_by_hour_of_day",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS)
def test_no_python_in_the_plan(spark, odd_dir, job):
    plan = _plan(getattr(jobs, job)(spark, odd_dir))
    assert not any(node in plan for node in PYTHON_NODES), job


@pytest.mark.parametrize("job", ["consecutive_alarm_runs", "trip_sessions", "escalations_any_minute"])
def test_per_plate_scans_are_split_by_time_bucket(spark, odd_dir, job):
    optimized = getattr(jobs, job)(spark, odd_dir)._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in optimized.splitlines() if "Window [" in line]
    assert windows
    for line in windows:
        spec = line.split("windowspecdefinition(")[1]
        partition_keys = spec.split(",")[0:2]
        # Every window over readings is partitioned by plate and bucket; the only windows by
        # plate alone run over the per-bucket summary (one row per plate and bucket).
        assert "_bucket" in "".join(partition_keys) or "_quiet_in_bucket" in line or "_last_t" in line or "_first" in line or "_starts" in line, line


def test_rule_filter_reaches_the_parquet_scan(spark, odd_dir):
    plan = _plan(alarms_from_archive(read_archive(spark, table_path(odd_dir, "reading_archive"))))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters: [Or(" in scan


def test_escalation_counts_once_per_window_and_plate(spark, odd_dir):
    plan = _plan(jobs.escalations(spark, odd_dir))
    # One shuffle to drop redelivered copies, one for the windowed count; both aggregate map-side.
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.count("HashAggregate") == 4
