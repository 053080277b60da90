"""Notification payloads, the archive replay round trip, and table writes and merges."""

import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fleetwatch.functions.payloads import alarm_payload, escalation_payload, wire_payload_from_archive
from fleetwatch.functions.rules import any_rule
from fleetwatch.operators.alarms import archive_rules
from fleetwatch.operators.readings import archive_rows, parse_readings
from fleetwatch.plans import jobs
from fleetwatch.schemas import ARCHIVE, ENVELOPE, READING
from fleetwatch.session import scratch_path
from fleetwatch.sources import sinks
from fleetwatch.sources.messages import read_archive, table_path


def test_golden_payloads(spark):
    # Made-up alarm and escalation rows, one with no plate and no timestamp.
    df = spark.createDataFrame(
        [(1, "2023-03-01 08:00:00", "1234 BCD"), (3, None, None)], "Numero long, TimeStamp string, Matricula string"
    )
    alarms = [json.loads(r.v) for r in df.select(alarm_payload().alias("v")).collect()]
    assert alarms[0] == {"ProcessingTime": "2023-03-01 08:00:00", "message": "1234 BCD tiene una alarma por somnolencia."}
    assert alarms[1] == {"ProcessingTime": "None", "message": "None tiene una alarma por somnolencia."}
    tops = [json.loads(r.v) for r in df.select(escalation_payload().alias("v")).collect()]
    assert tops[1] == {"ProcessingTime": "3", "message": "None tiene una alarma por somnolencia."}


def test_replayed_archive_conforms_back_to_itself(spark, odd_dir):
    archive = read_archive(spark, table_path(odd_dir, "reading_archive"))
    t0 = dt.datetime(2024, 5, 6)
    messages = archive.select(
        F.monotonically_increasing_id().alias("message_id"), F.lit(t0).alias("publish_time"), wire_payload_from_archive().alias("data")
    )
    back = archive_rows(parse_readings(messages))
    assert back.schema == ARCHIVE
    original = sorted(map(tuple, archive.collect()), key=repr)
    restored = sorted(map(tuple, back.collect()), key=repr)
    assert restored == original
    sample = json.loads(messages.first().data.decode("utf-8"))
    assert list(sample) == ["Matricula", "TimeStamp", "Pulsacion", "Tension_arterial", "Inclinacion_cabeza", "Parpadeo",
                            "Tiempo_conduccion", "Cambios_velocidad", "Correcciones_volante"]


def test_publish_readings_job_keeps_duplicates(spark, odd_dir):
    assert jobs.publish_readings(spark, odd_dir).count() == read_archive(spark, table_path(odd_dir, "reading_archive")).count()


def _rows(spark, n, start=0):
    """Made-up readings with consecutive message ids."""
    t0 = dt.datetime(2024, 5, 6)
    return spark.createDataFrame(
        [(start + i, t0, f"{1000 + i} BCD", None, Decimal(70), None, None, None, None, None, None) for i in range(n)], READING
    )


def test_append_creates_then_appends(spark):
    target = scratch_path(spark, "append-test")
    assert not sinks.table_exists(spark, target)
    sinks.append_table(archive_rows(_rows(spark, 3)), target)
    assert sinks.table_exists(spark, target)
    sinks.append_table(archive_rows(_rows(spark, 3)), target)
    assert sinks.read_table(spark, target, ARCHIVE).count() == 6


def test_merge_new_keys_is_idempotent(spark):
    target = scratch_path(spark, "merge-test")
    sinks.merge_new_keys(spark, _rows(spark, 5), target, ["message_id"])
    sinks.merge_new_keys(spark, _rows(spark, 5), target, ["message_id"])
    sinks.merge_new_keys(spark, _rows(spark, 5, start=3), target, ["message_id"])
    ids = sorted(r.message_id for r in sinks.read_table(spark, target).collect())
    assert ids == list(range(8))


def test_upsert_replaces_matched_keys_null_safe(spark):
    target = scratch_path(spark, "upsert-test")
    schema = "Numero long, Matricula string, window_start timestamp, window_end timestamp"
    t = dt.datetime(2024, 5, 6, 10, 0)
    w = dt.timedelta(seconds=60)
    # Made-up escalations, including one without a plate.
    first = spark.createDataFrame([(3, "A", t, t + w), (3, None, t, t + w)], schema)
    second = spark.createDataFrame([(5, None, t, t + w), (4, "B", t, t + w)], schema)
    sinks.upsert_by_key(spark, first, target, ["Matricula", "window_start"])
    sinks.upsert_by_key(spark, second, target, ["Matricula", "window_start"])
    sinks.upsert_by_key(spark, second, target, ["Matricula", "window_start"])
    got = sorted((r.Matricula or "", r.Numero) for r in sinks.read_upserted(spark, target, ["Matricula", "window_start"]).collect())
    assert got == [("", 5), ("A", 3), ("B", 4)]
    # Merges only append: every version written is still in the table.
    assert sinks.read_table(spark, target).count() == 6


def test_archive_jobs_laws(spark, odd_dir):
    vehicle = jobs.archive_readings(spark, odd_dir)
    alarm = jobs.archive_alarms(spark, odd_dir)
    conformed = jobs.conform_to_table(spark, odd_dir)
    assert vehicle.schema == ARCHIVE and alarm.schema == ARCHIVE
    key = lambda r: repr(tuple(r))
    v = sorted(map(key, vehicle.collect()))
    assert v == sorted(map(key, conformed.collect()))
    from collections import Counter

    cv, ca = Counter(v), Counter(map(key, alarm.collect()))
    assert all(cv[k] >= n for k, n in ca.items())


def test_merge_job_holds_each_message_once(spark, odd_dir):
    merged = jobs.merge_readings_by_message(spark, odd_dir)
    ids = [r.message_id for r in merged.select("message_id").collect()]
    assert len(ids) == len(set(ids)) == jobs.parse_readings(spark, odd_dir).count()


def test_upsert_escalations_job(spark, odd_dir):
    got = sorted(map(tuple, jobs.upsert_escalations(spark, odd_dir).collect()), key=repr)
    assert got == sorted(map(tuple, jobs.escalations(spark, odd_dir).collect()), key=repr)


def test_publish_notifications_job(spark, odd_dir):
    out = jobs.publish_notifications(spark, odd_dir)
    per = {t: sorted(json.dumps(json.loads(r.value), sort_keys=True) for r in out.filter(F.col("topic") == t).collect()) for t in ("alarmas", "alarmas_top")}
    assert per["alarmas"] == sorted(json.dumps(json.loads(r.value), sort_keys=True) for r in jobs.alarm_notifications(spark, odd_dir).collect())
    assert per["alarmas_top"] == sorted(json.dumps(json.loads(r.value), sort_keys=True) for r in jobs.escalation_notifications(spark, odd_dir).collect())


def test_envelope_schema_is_declared(spark, odd_dir):
    assert jobs.read_messages_job(spark, odd_dir).schema == ENVELOPE
    assert os.path.exists(table_path(odd_dir, "vehicle_messages"))


@pytest.mark.parametrize("job", ["dedupe_reading_archive", "backfill_alarms_from_archive"])
def test_archive_rebuilds(spark, odd_dir, job):
    out = getattr(jobs, job)(spark, odd_dir)
    archive = read_archive(spark, table_path(odd_dir, "reading_archive"))
    if job == "dedupe_reading_archive":
        assert out.count() == archive.distinct().count()
    else:
        assert out.count() == archive.filter(any_rule(archive_rules())).count()


def test_replayed_messages_carry_the_vehicle_clock(spark, odd_dir):
    from fleetwatch.operators.outputs import replay_messages

    archive = read_archive(spark, table_path(odd_dir, "reading_archive"))
    replay = replay_messages(archive)
    assert [(f.name, f.dataType) for f in replay.schema] == [(f.name, f.dataType) for f in ENVELOPE]
    ids = [r.message_id for r in replay.select("message_id").collect()]
    assert len(ids) == len(set(ids)) == archive.count()
    with_clock = replay.join(archive.select(F.monotonically_increasing_id().alias("message_id"), "TimeStamp"), "message_id")
    bad = with_clock.filter(F.col("TimeStamp").isNotNull() & (F.col("publish_time").cast("timestamp_ntz") != F.col("TimeStamp")))
    assert bad.count() == 0


def test_landed_readings_serve_reports_without_decoding(spark, odd_dir):
    from fleetwatch.operators.outputs import land_readings, read_landed_readings
    from fleetwatch.operators.windows import escalations, window_counts
    from fleetwatch.sources.messages import read_messages

    target = scratch_path(spark, "landed")
    messages = read_messages(spark, table_path(odd_dir, "vehicle_messages"))
    land_readings(spark, messages, target)
    land_readings(spark, messages, target)  # a rerun over the same input adds nothing
    landed = read_landed_readings(spark, target)
    assert sorted(map(repr, landed.collect())) == sorted(map(repr, jobs.parse_readings(spark, odd_dir).collect()))
    plan = landed._jdf.queryExecution().executedPlan().toString()
    assert "parseJson" not in plan
    got = sorted(map(repr, escalations(window_counts(landed)).collect()))
    assert got == sorted(map(repr, jobs.escalations(spark, odd_dir).collect()))
    day = jobs.parse_readings(spark, odd_dir).agg(F.min("publish_time")).first()[0].date()
    pruned = read_landed_readings(spark, target, first_day=day, last_day=day)
    scan = [line for line in pruned._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line][0]
    assert "PartitionFilters: [" in scan and "publish_date" in scan.split("PartitionFilters: [")[1].split("]")[0]


def test_kafka_records_map_onto_the_envelope(spark):
    from fleetwatch.operators.readings import parse_readings
    from fleetwatch.sources.messages import kafka_envelope

    # Made-up records shaped like a Kafka source: two partitions, offsets, broker timestamps.
    t0 = dt.datetime(2024, 5, 6, 10, 0, 0)
    payload = b'{"Matricula": "1234 BCD", "Parpadeo": 18}'
    kafka = spark.createDataFrame(
        [(0, 5, t0, payload), (1, 5, t0, payload), (0, 5, t0, payload)],
        "partition int, offset long, timestamp timestamp, value binary",
    )
    envelope = kafka_envelope(kafka)
    assert [(f.name, f.dataType) for f in envelope.schema] == [(f.name, f.dataType) for f in ENVELOPE]
    ids = sorted({r.message_id for r in envelope.collect()})
    assert len(ids) == 2  # same partition and offset is the same record, redelivered
    assert parse_readings(envelope).count() == 2
