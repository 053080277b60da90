"""Structured Streaming: window edges, late rows, restarts, and stream-equals-batch laws."""

import dataclasses
import datetime as dt
import json
import os
import time
from collections import Counter

import brute
import pytest
from pyspark.sql import functions as F

from fleetwatch.operators.outputs import publish_readings
from fleetwatch.plans import jobs, streams
from fleetwatch.schemas import ARCHIVE, ENVELOPE, ESCALATION
from fleetwatch.session import scratch_path
from fleetwatch.sources import sinks
from fleetwatch.sources.messages import table_path
from fleetwatch.streaming.alerts import ALERT, early_alert_batch
from fleetwatch.streaming.job import StreamJobSettings, output_counts, run_stream_job, start_ingest
from fleetwatch.streaming.replay import DeliveryReplay

# A made-up quiet reading on the quiet edge of every rule; alarms set Parpadeo to 18.
BASE = {
    "Matricula": "1234 BCD", "TimeStamp": "2023-03-01 08:00:00", "Pulsacion": 66, "Tension_arterial": 80,
    "Inclinacion_cabeza": 15, "Parpadeo": 17, "Tiempo_conduccion": 150, "Cambios_velocidad": False,
    "Correcciones_volante": False,
}


def _msg(mid, plate, at, alarm):
    body = dict(BASE, Matricula=plate, Parpadeo=18 if alarm else 17)
    h, m, s = at.split(":")
    sec = float(s)
    t = dt.datetime(2023, 3, 1, int(h), int(m), int(sec), int(round((sec % 1) * 1_000_000)))
    return (mid, t, json.dumps(body).encode("utf-8"))


# (plate, alarm times, quiet times) per step; times are publish times on 2023-03-01.
STEPS = [
    [("A", ["10:00:00", "10:00:05", "10:00:59.999"], []), ("B", ["10:00:10", "10:00:15"], ["10:00:20", "10:00:25"]),
     ("C", ["10:00:50", "10:00:55"], []), ("D", ["10:00:01", "10:00:02"], [])],
    [("D", ["10:00:03", "10:00:04"], [])],
    [("Z", [], ["10:01:00"])],
    [("B", ["10:00:30"], []), ("C", ["10:01:00"], [])],
    [("Z", [], ["10:05:00"])],
]


def _dropped(query):
    return sum(op.get("numRowsDroppedByWatermark", 0) for p in query.recentProgress for op in p.get("stateOperators", []))


def test_stream_scenario_with_restarts(spark):
    root = scratch_path(spark, "scenario")
    inbox = os.path.join(root, "inbox")
    s = StreamJobSettings(
        source=os.path.join(inbox, "step-*"), output_root=os.path.join(root, "out"), checkpoint_root=os.path.join(root, "ckpt"), delay="0 seconds"
    )
    mid = 0
    escalated_after = []
    dropped = []
    for i, step in enumerate(STEPS):
        rows = []
        for plate, alarms, quiet in step:
            for at in alarms:
                mid += 1
                rows.append(_msg(mid, plate, at, True))
            for at in quiet:
                mid += 1
                rows.append(_msg(mid, plate, at, False))
        spark.createDataFrame(rows, ENVELOPE).write.parquet(os.path.join(inbox, f"step-{i}"))
        queries = run_stream_job(spark, s)  # every run is a restart from the checkpoints
        dropped.append(_dropped(queries["escalations"]))
        top = sinks.read_table(spark, s.table("escalations"), ESCALATION).collect()
        escalated_after.append(sorted((r.Numero, r.Matricula, r.window_start) for r in top))
    w0 = dt.datetime(2023, 3, 1, 10, 0)
    assert escalated_after[0] == [] and escalated_after[1] == []
    assert escalated_after[2] == [(3, "A", w0), (4, "D", w0)]
    assert escalated_after[4] == escalated_after[2]
    assert dropped[3] == 1
    counts = {r.output: r.row_count for r in output_counts(spark, s).collect()}
    assert counts == {"vehicle": 17, "alarm": 13, "alarmas": 13, "rejects": 0, "alarmas_top": 2}


@pytest.fixture(scope="module")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _multiset(df):
    return Counter(repr(tuple(r)) for r in df.collect())


def test_archive_stream_equals_batch(spark, tiny_dir):
    assert _multiset(streams.archive_readings_stream(spark, tiny_dir)) == _multiset(jobs.conform_to_table(spark, tiny_dir))


def test_restarts_write_each_reading_once(spark, tiny_dir):
    got = streams.stream_restart_exactly_once(spark, tiny_dir, chunks=4)
    assert _multiset(got) == _multiset(jobs.conform_to_table(spark, tiny_dir))


def test_alarm_stream_equals_batch(spark, tiny_dir):
    norm = lambda df: Counter(json.dumps(json.loads(r.value), sort_keys=True) for r in df.collect())
    assert norm(streams.alarm_notifications_stream(spark, tiny_dir)) == norm(jobs.alarm_notifications(spark, tiny_dir))


def test_escalation_stream_emits_closed_windows(spark, tiny_dir):
    batch = jobs.escalations(spark, tiny_dir)
    last = jobs.parse_readings(spark, tiny_dir).agg(F.max("publish_time")).first()[0]
    closed = batch.filter(F.col("window_end") <= F.lit(last - dt.timedelta(seconds=10)))
    assert _multiset(streams.escalations_stream(spark, tiny_dir)) == _multiset(closed)


def test_early_alerts_equal_escalation_keys(spark, tiny_dir):
    got = {(r.Matricula, r.window_start) for r in streams.escalations_early_alert(spark, tiny_dir).collect()}
    assert got == {(r.Matricula, r.window_start) for r in jobs.escalations(spark, tiny_dir).collect()}


def test_last_reading_per_plate(spark, tiny_dir):
    import pyarrow.parquet as pq

    rows = pq.read_table(os.path.join(tiny_dir, "vehicle_messages.parquet")).to_pylist()
    valid = brute.valid(brute.readings([(r["message_id"], r["publish_time"], r["data"]) for r in rows]))
    latest, counts = {}, Counter()
    for mid, pt, data, f in valid:
        plate = f["Matricula"]
        counts[plate] += 1
        if plate not in latest or (brute.utc(pt), mid) > latest[plate][:2]:
            latest[plate] = (brute.utc(pt), mid, f)
    got = {r.Matricula: r for r in streams.last_reading_per_plate(spark, tiny_dir).collect()}
    assert got.keys() == latest.keys()
    for plate, (pt, mid, f) in latest.items():
        r = got[plate]
        assert (brute.utc(r.publish_time), r.message_id, r.readings) == (pt, mid, counts[plate])
        assert all(r[n] == f[n] for n, _ in brute.WIRE)


def test_stream_job_laws(spark, tiny_dir):
    stream = {r.output: r.row_count for r in streams.drowsiness_stream_job(spark, tiny_dir).collect()}
    batch = {r.output: r.row_count for r in streams.drowsiness_batch_backfill(spark, tiny_dir).collect()}
    distinct_ids = jobs.dedupe_redeliveries(spark, tiny_dir).count()
    for counts in (stream, batch):
        assert counts["vehicle"] + counts["rejects"] == distinct_ids
        assert counts["alarmas"] == counts["alarm"]
    assert batch["alarmas_top"] >= stream["alarmas_top"]
    assert batch["alarmas_top"] == jobs.escalations(spark, tiny_dir).count()


def test_stop_mid_batch_then_restart_writes_each_reading_once(spark, tiny_dir):
    root = scratch_path(spark, "midbatch")
    inbox = os.path.join(root, "inbox")
    replay = DeliveryReplay(spark, table_path(tiny_dir, "vehicle_messages"), 4)
    replay.write_all(inbox)
    s = StreamJobSettings(
        os.path.join(inbox, "chunk-*"), os.path.join(root, "out"), os.path.join(root, "ckpt"), trigger={"processingTime": "0 seconds"}
    )
    q = start_ingest(spark, s)
    time.sleep(3)  # stopped while a micro-batch may be running
    q.stop()
    run_stream_job(spark, dataclasses.replace(s, trigger={"availableNow": True}))
    assert _multiset(sinks.read_table(spark, s.table("vehicle"), ARCHIVE)) == _multiset(jobs.conform_to_table(spark, tiny_dir))


def test_a_chunk_is_read_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr("fleetwatch.streaming.replay.FILE_MESSAGES", 20)
    root = scratch_path(spark, "chunk-files")
    rows = [_msg(i, "A", "10:00:00", False) for i in range(200)]
    spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.parquet(f"{root}/messages")
    paths = DeliveryReplay(spark, f"{root}/messages", 2).write_all(f"{root}/inbox")
    chunks = [spark.read.parquet(path) for path in paths]
    assert [len(chunk.inputFiles()) for chunk in chunks] == [5, 5]
    assert sorted(r.message_id for chunk in chunks for r in chunk.collect()) == list(range(200))


@pytest.mark.parametrize("chunks", [3, 5])
def test_odd_rows_in_several_batches_lose_nothing(spark, odd_dir, chunks):
    got = streams.stream_restart_exactly_once(spark, odd_dir, chunks=chunks)
    assert _multiset(got) == _multiset(jobs.conform_to_table(spark, odd_dir))


def test_whole_job_in_several_runs_stores_every_message(spark, odd_dir):
    root = scratch_path(spark, "runs")
    replay = DeliveryReplay(spark, table_path(odd_dir, "vehicle_messages"), 3)
    s = StreamJobSettings(os.path.join(root, "inbox", "chunk-*"), os.path.join(root, "out"), os.path.join(root, "ckpt"))
    for i in range(3):
        replay.write_chunk(i, os.path.join(root, "inbox"))
        run_stream_job(spark, s)
    counts = {r.output: r.row_count for r in output_counts(spark, s).collect()}
    assert counts["vehicle"] + counts["rejects"] == jobs.dedupe_redeliveries(spark, odd_dir).count()
    assert counts["alarm"] == counts["alarmas"] == jobs.archive_alarms(spark, odd_dir).count()


def test_early_alerts_after_a_quiet_batch_and_a_replayed_one(spark):
    table = os.path.join(scratch_path(spark, "alerts"), "early")
    handle = early_alert_batch(spark, table)
    start = dt.datetime(2023, 3, 1, 10, 0)
    columns = "Numero bigint, Matricula string, window_start timestamp, window_end timestamp"
    quiet, busy = (spark.createDataFrame([(n, "A", start, start + dt.timedelta(minutes=1))], columns) for n in (2, 3))
    for batch_id, batch in enumerate([quiet, busy, busy]):
        handle(batch, batch_id)
    assert spark.read.schema(ALERT).parquet(table).count() == 1


def test_early_alerts_of_an_hour_share_a_file(spark):
    table = os.path.join(scratch_path(spark, "alerts"), "early")
    start = dt.datetime(2023, 3, 1, 10, 0)
    columns = "Numero bigint, Matricula string, window_start timestamp, window_end timestamp"
    alerts = [(3, f"plate {i}", start + dt.timedelta(hours=i % 3), start) for i in range(300)]
    early_alert_batch(spark, table)(spark.createDataFrame(alerts, columns), 0)
    written = spark.read.schema(ALERT).parquet(table)
    assert written.count() == 300
    assert len(written.inputFiles()) == 3


def test_archive_replayed_in_parts_comes_back_whole(spark, odd_dir):
    root = scratch_path(spark, "replay")
    s = StreamJobSettings(os.path.join(root, "inbox"), os.path.join(root, "out"), os.path.join(root, "ckpt"))
    archive = jobs.archive(spark, odd_dir)
    half = F.pmod(F.xxhash64("Matricula", "TimeStamp"), F.lit(2))
    for part in (1, 0):
        publish_readings(archive.filter(half == part), s.source)
        run_stream_job(spark, s)
    rebuilt = streams.rebuilt_tables(spark, s)
    assert _multiset(rebuilt.filter("table_name = 'vehicle'").drop("table_name")) == _multiset(archive)
    assert _multiset(rebuilt.filter("table_name = 'alarm'").drop("table_name")) == _multiset(jobs.backfill_alarms_from_archive(spark, odd_dir))


def test_command_line_fills_named_tables(spark, odd_dir):
    both = streams.live_job_from_command_line(spark, odd_dir)
    assert _multiset(both.filter("table_name = 'vehicle'").drop("table_name")) == _multiset(jobs.conform_to_table(spark, odd_dir))
    assert _multiset(both.filter("table_name = 'alarm'").drop("table_name")) == _multiset(jobs.archive_alarms(spark, odd_dir))
