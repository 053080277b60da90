"""Quality and fleet reports against plain Python over the odd-rows table."""

import hashlib
import os
import json
import re
from collections import Counter, defaultdict

import brute
import pyarrow.parquet as pq
import pytest

from fleetwatch.plans import jobs


@pytest.fixture(scope="module")
def valid(odd_readings):
    return brute.valid(odd_readings)


def test_payload_validation_report(spark, odd_dir, odd_readings):
    got = {r.outcome: r.messages for r in jobs.payload_validation_report(spark, odd_dir).collect()}
    expected = Counter(o for o, *_ in odd_readings.values())
    assert got == {o: expected.get(o, 0) for o in ["invalid_utf8", "blank", "not_json", "not_object", "wrong_type", "reading"]}


def test_unknown_payload_keys(spark, odd_dir, odd_readings):
    got = {r.json_key: r.messages for r in jobs.unknown_payload_keys(spark, odd_dir).collect()}
    wire = {n for n, _ in brute.WIRE}
    expected = Counter()
    for o, pt, data, f in odd_readings.values():
        if o in ("reading", "wrong_type"):
            for k in set(json.loads(data.decode("utf-8"))):
                if k not in wire:
                    expected[k] += 1
    assert got == dict(expected)


def test_missing_field_counts(spark, odd_dir, odd_readings):
    got = {r.wire_field: (r.absent, r.null_value) for r in jobs.missing_field_counts(spark, odd_dir).collect()}
    expected = {}
    for name, _ in brute.WIRE:
        absent = nulls = 0
        for o, pt, data, f in odd_readings.values():
            if o != "reading":
                continue
            obj = json.loads(data.decode("utf-8"))
            absent += name not in obj
            nulls += name in obj and obj[name] is None
        expected[name] = (absent, nulls)
    assert got == expected


def test_plate_format_check(spark, odd_dir, valid):
    got = {r.Matricula: r.readings for r in jobs.plate_format_check(spark, odd_dir).collect()}
    std = re.compile(r"[0-9]{4} [A-Z]{3}", re.ASCII)
    expected = Counter(f["Matricula"] for _, _, _, f in valid if f["Matricula"] is None or not std.fullmatch(f["Matricula"]))
    assert got == dict(expected)


def test_unparseable_timestamps(spark, odd_dir, valid):
    got = {r.message_id: r.TimeStamp for r in jobs.unparseable_timestamps(spark, odd_dir).collect()}
    expected = {mid: f["TimeStamp"] for mid, _, _, f in valid if f["TimeStamp"] is not None and brute.vehicle_time(f["TimeStamp"]) is None}
    assert got == expected


def test_clock_offset_per_plate(spark, odd_dir, valid):
    got = {r.Matricula: (r.readings, r.min_offset_s, r.max_offset_s) for r in jobs.clock_offset_per_plate(spark, odd_dir).collect()}
    offsets = defaultdict(list)
    for _, pt, _, f in valid:
        vt = brute.vehicle_time(f["TimeStamp"])
        if vt is not None:
            offsets[f["Matricula"]].append((brute.utc(vt) - brute.utc(pt)).total_seconds())
    expected = {p: (len(v), min(v), max(v)) for p, v in offsets.items()}
    assert got.keys() == expected.keys()
    for p, (n, lo, hi) in expected.items():
        assert got[p][0] == n and abs(got[p][1] - lo) < 1e-6 and abs(got[p][2] - hi) < 1e-6


def test_redelivered_and_duplicate_payloads(spark, odd_dir, odd_messages, valid):
    got = {r.message_id: r.deliveries for r in jobs.redelivered_messages(spark, odd_dir).collect()}
    c = Counter(m for m, _, _ in odd_messages)
    assert got == {m: n for m, n in c.items() if n > 1}
    dup = {bytes(r.data): (r.messages, brute.utc(r.first_publish_time), brute.utc(r.last_publish_time)) for r in jobs.duplicate_payloads(spark, odd_dir).collect()}
    by_data = defaultdict(list)
    for mid, pt, data, f in valid:
        by_data[data].append(brute.utc(pt))
    assert dup == {d: (len(t), min(t), max(t)) for d, t in by_data.items() if len(t) >= 2}


def test_overactive_plates(spark, odd_dir, valid):
    got = {r.Matricula: (r.max_per_window, r.windows_over, r.readings) for r in jobs.overactive_plates(spark, odd_dir).collect()}
    first = {}
    for mid, pt, data, f in valid:
        d = hashlib.sha256(data).digest()
        if d not in first or brute.utc(pt) < first[d][0]:
            first[d] = (brute.utc(pt), f["Matricula"])
    per = Counter((plate, brute.window_start(t, 60)) for t, plate in first.values())
    plates = defaultdict(list)
    for (plate, _), n in per.items():
        plates[plate].append(n)
    expected = {p: (max(v), sum(1 for n in v if n > 12), sum(v)) for p, v in plates.items() if max(v) > 12}
    assert got == expected


def test_messages_per_minute(spark, odd_dir, odd_messages, odd_readings):
    got = {brute.utc(r.window_start): (r.deliveries, r.messages, r.readings, r.rejects) for r in jobs.messages_per_minute(spark, odd_dir).collect()}
    deliveries = Counter(brute.window_start(brute.utc(pt), 60) for _, pt, _ in odd_messages)
    msgs, reads = Counter(), Counter()
    for mid, (o, pt, data, f) in odd_readings.items():
        w = brute.window_start(brute.utc(pt), 60)
        msgs[w] += 1
        reads[w] += o == "reading"
    assert got == {w: (deliveries[w], msgs[w], reads[w], msgs[w] - reads[w]) for w in deliveries}


def test_fleet_alarms_per_minute(spark, odd_dir, valid):
    got = {brute.utc(r.window_start): (r.readings, r.alarms, r.active_plates, r.alarming_plates) for r in jobs.fleet_alarms_per_minute(spark, odd_dir).collect()}
    acc = defaultdict(lambda: [0, 0, set(), set()])
    for mid, pt, data, f in valid:
        a = acc[brute.window_start(brute.utc(pt), 60)]
        a[0] += 1
        alarm = brute.is_alarm(f)
        a[1] += alarm
        if f["Matricula"] is not None:
            a[2].add(f["Matricula"])
            if alarm:
                a[3].add(f["Matricula"])
    assert got == {w: (a[0], a[1], len(a[2]), len(a[3])) for w, a in acc.items()}


def test_plate_daily_summary(spark, odd_dir, valid):
    got = {(r.Matricula, r.day): (r.readings, r.alarms, r.escalated_windows, brute.utc(r.first_seen), brute.utc(r.last_seen)) for r in jobs.plate_daily_summary(spark, odd_dir).collect()}
    esc = Counter((r.Matricula, brute.utc(r.window_start).date()) for r in jobs.escalations(spark, odd_dir).collect())
    acc = defaultdict(list)
    for mid, pt, data, f in valid:
        acc[(f["Matricula"], brute.utc(pt).date())].append((brute.utc(pt), brute.is_alarm(f)))
    expected = {k: (len(v), sum(a for _, a in v), esc.get(k, 0), min(t for t, _ in v), max(t for t, _ in v)) for k, v in acc.items()}
    assert got == expected


def test_top_alarm_plates(spark, odd_dir, valid):
    got = [(r.rank, r.Matricula, r.alarms) for r in jobs.top_alarm_plates(spark, odd_dir).orderBy("rank").collect()]
    c = Counter(f["Matricula"] for _, _, _, f in valid if f["Matricula"] is not None and brute.is_alarm(f))
    ordered = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
    assert got == [(i + 1, p, n) for i, (p, n) in enumerate(ordered)]


def test_pulse_baseline_deviation(spark, odd_dir, valid):
    archive = pq.read_table(os.path.join(odd_dir, "reading_archive.parquet")).to_pylist()
    stats = defaultdict(list)
    for r in archive:
        if r["Matricula"] is not None and r["Pulsacion"] is not None:
            stats[r["Matricula"]].append(float(r["Pulsacion"]))
    base = {}
    for p, v in stats.items():
        mean = sum(v) / len(v)
        sd = (sum((x - mean) ** 2 for x in v) / len(v)) ** 0.5
        if len(v) >= 30 and sd > 0:
            base[p] = (mean, sd)
    expected = {}
    for mid, pt, data, f in valid:
        if f["Pulsacion"] is None or f["Matricula"] not in base:
            continue
        mean, sd = base[f["Matricula"]]
        z = (float(f["Pulsacion"]) - mean) / sd
        if abs(z) > 3:
            expected[mid] = z
    got = {r.message_id: r.z for r in jobs.pulse_baseline_deviation(spark, odd_dir).collect()}
    assert got.keys() == expected.keys()
    assert all(abs(got[m] - expected[m]) < 1e-6 for m in got)


@pytest.mark.parametrize(
    "job", ["plate_daily_summary", "approx_signal_percentiles", "alarm_rate_by_hour_of_day", "escalations", "trip_sessions"]
)
def test_results_do_not_depend_on_the_session_time_zone(spark, odd_dir, job):
    utc = sorted(map(repr, getattr(jobs, job)(spark, odd_dir).collect()))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        other = sorted(map(repr, getattr(jobs, job)(spark, odd_dir).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
