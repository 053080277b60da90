"""Consecutive alarm runs and trips, against plain Python, including bucket-boundary cases."""

import datetime as dt
import os
import re
from collections import defaultdict
from decimal import Decimal

import brute
import pyarrow.parquet as pq
import pytest

from fleetwatch.operators.sequences import consecutive_alarm_runs, trip_sessions
from fleetwatch.plans import jobs
from fleetwatch.schemas import READING


def plain_runs(valid, min_length=3):
    by_plate = defaultdict(list)
    for mid, pt, data, f in valid:
        by_plate[f["Matricula"]].append((brute.utc(pt), mid, brute.is_alarm(f)))
    out = {}
    for plate, items in by_plate.items():
        items.sort()
        run = []
        for t, mid, alarm in items + [(None, None, False)]:
            if alarm:
                run.append((t, mid))
                continue
            if len(run) >= min_length:
                out[run[0][1]] = (plate, run[0][0], run[-1][0], len(run))
            run = []
    return out


def plain_trips(valid, gap=dt.timedelta(minutes=10)):
    by_plate = defaultdict(list)
    for mid, pt, data, f in valid:
        by_plate[f["Matricula"]].append((brute.utc(pt), mid, f))
    out = {}
    for plate, items in by_plate.items():
        items.sort(key=lambda x: (x[0], x[1]))
        trip = []
        prev = None
        for t, mid, f in items:
            if prev is not None and t - prev > gap:
                out[(plate, trip[0][0])] = summarize(trip)
                trip = []
            trip.append((t, f))
            prev = t
        out[(plate, trip[0][0])] = summarize(trip)
    return out


def summarize(trip):
    drives = [f["Tiempo_conduccion"] for _, f in trip if f["Tiempo_conduccion"] is not None]
    return (trip[-1][0], len(trip), sum(1 for _, f in trip if brute.is_alarm(f)), max(drives) if drives else None)


def test_runs_match_plain_python(spark, odd_dir, odd_readings):
    got = {
        r.first_message_id: (r.Matricula, brute.utc(r.run_start), brute.utc(r.run_end), r.alarms)
        for r in jobs.consecutive_alarm_runs(spark, odd_dir).collect()
    }
    assert got == plain_runs(brute.valid(odd_readings))


def test_trips_match_plain_python(spark, odd_dir, odd_readings):
    got = {
        (r.Matricula, brute.utc(r.trip_start)): (brute.utc(r.trip_end), r.readings, r.alarms, r.max_drive)
        for r in jobs.trip_sessions(spark, odd_dir).collect()
    }
    assert got == plain_trips(brute.valid(odd_readings))


def _reading(mid, t, plate, alarm, drive=None):
    f = {"Matricula": plate, "TimeStamp": None, "Pulsacion": Decimal(70), "Tension_arterial": Decimal(100),
         "Inclinacion_cabeza": Decimal(1), "Parpadeo": Decimal(20 if alarm else 10),
         "Tiempo_conduccion": drive, "Cambios_velocidad": False, "Correcciones_volante": False}
    return (mid, t, *[f[x.name] for x in READING.fields[2:]])


@pytest.mark.parametrize("bucket_seconds", [1, 7, 60, 3600])
def test_runs_and_trips_do_not_depend_on_bucket_size(spark, bucket_seconds):
    # Made-up readings: alarm runs and silences that cross many bucket edges, ties in time,
    # and a null plate.
    t0 = dt.datetime(2024, 5, 6, 10, 0, 0)
    pattern = [1, 1, 1, 0, 1, 1, 0, 1, 1, 1, 1, 0, 0, 1, 1, 1]
    rows = []
    for plate in ["A", None]:
        for i, a in enumerate(pattern):
            gap = 700 if i == 8 else 4
            t0 = t0 + dt.timedelta(seconds=gap)
            rows.append(_reading(len(rows) + 1, t0, plate, a, Decimal(i)))
        rows.append(_reading(len(rows) + 1, t0, plate, 1, None))  # same time as the previous reading
    df = spark.createDataFrame(rows, READING)
    valid = [(r[0], r[1], None, dict(zip([f.name for f in READING.fields[2:]], r[2:]))) for r in rows]
    runs = {
        r.first_message_id: (r.Matricula, brute.utc(r.run_start), brute.utc(r.run_end), r.alarms)
        for r in consecutive_alarm_runs(df, bucket_seconds=bucket_seconds).collect()
    }
    assert runs == plain_runs(valid)
    trips = {
        (r.Matricula, brute.utc(r.trip_start)): (brute.utc(r.trip_end), r.readings, r.alarms, r.max_drive)
        for r in trip_sessions(df, bucket_seconds=bucket_seconds).collect()
    }
    assert trips == plain_trips(valid)


def plain_trip_alarms(valid, gap=dt.timedelta(minutes=10)):
    by_plate = defaultdict(list)
    for mid, pt, data, f in valid:
        by_plate[f["Matricula"]].append((brute.utc(pt), mid, brute.is_alarm(f)))
    out = {}
    for plate, items in by_plate.items():
        items.sort(key=lambda x: (x[0], x[1]))
        trips, trip, prev = [], [], None
        for t, mid, alarm in items:
            if prev is not None and t - prev > gap:
                trips.append(trip)
                trip = []
            trip.append((t, alarm))
            prev = t
        trips.append(trip)
        for trip in trips:
            alarm_times = [t for t, a in trip if a]
            longest = run = 0
            for _, a in trip:
                run = run + 1 if a else 0
                longest = max(longest, run)
            first = alarm_times[0] if alarm_times else None
            out[(plate, trip[0][0])] = (
                trip[-1][0], len(trip), len(alarm_times), first,
                (first - trip[0][0]).total_seconds() if first else None, longest,
            )
    return out


def test_trip_alarm_summary_matches_plain_python(spark, odd_dir, odd_readings):
    got = {
        (r.Matricula, brute.utc(r.trip_start)): (
            brute.utc(r.trip_end), r.readings, r.alarms, brute.utc(r.first_alarm), r.seconds_to_first_alarm, r.longest_alarm_run,
        )
        for r in jobs.trip_alarm_summary(spark, odd_dir).collect()
    }
    assert got == plain_trip_alarms(brute.valid(odd_readings))


def test_stale_units_match_plain_python(spark, odd_dir, odd_readings, odd_messages):
    now = max(brute.utc(t) for _, t, _ in odd_messages)
    last = {}
    for (plate, start), (end, *_) in plain_trips(brute.valid(odd_readings)).items():
        if plate is not None and re.fullmatch("[0-9]{4} [A-Z]{3}", plate, re.ASCII):
            last[plate] = max(last.get(plate, (end, start)), (end, start))
    ended = defaultdict(list)
    for notice in pq.read_table(os.path.join(odd_dir, "trip_ends.parquet")).to_pylist():
        ended[notice["Matricula"]].append(brute.utc(notice["ended_at"]))
    expected = {
        plate: (start, end, (now - end).total_seconds())
        for plate, (end, start) in last.items()
        if now - end > dt.timedelta(minutes=10) and not any(t >= end for t in ended[plate])
    }
    got = {r.Matricula: (brute.utc(r.trip_start), brute.utc(r.last_seen), r.silent_s) for r in jobs.stale_units(spark, odd_dir).collect()}
    assert got == expected
    assert got
