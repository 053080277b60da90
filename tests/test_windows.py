"""Windowed counts and every escalation variant, against plain Python over the odd-rows table."""

import datetime as dt
from collections import Counter, defaultdict

import brute
import pytest

from fleetwatch.plans import jobs


def _plain_counts(valid, seconds, alarms_only=True, key=lambda f: f["Matricula"], time=lambda pt, f: pt):
    counts = Counter()
    for mid, pt, data, f in valid:
        t = time(pt, f)
        if t is None or (alarms_only and not brute.is_alarm(f)):
            continue
        counts[(key(f), brute.window_start(brute.utc(t), seconds))] += 1
    return counts


def _rows(df):
    return {(r.Matricula, brute.utc(r.window_start)): (r.Numero, brute.utc(r.window_end)) for r in df.collect()}


@pytest.fixture(scope="module")
def valid(odd_readings):
    return brute.valid(odd_readings)


def test_window_counts(spark, odd_dir, valid):
    got = _rows(jobs.window_counts(spark, odd_dir))
    expected = _plain_counts(valid, 60)
    assert {k: v[0] for k, v in got.items()} == dict(expected)
    assert all(end - start == dt.timedelta(seconds=60) for (_, start), (_, end) in got.items())


@pytest.mark.parametrize(
    "job,seconds,alarms_only",
    [("escalations", 60, True), ("escalations_five_minute_window", 300, True), ("escalations_all_readings", 60, False)],
)
def test_escalation_variants(spark, odd_dir, valid, job, seconds, alarms_only):
    got = _rows(getattr(jobs, job)(spark, odd_dir))
    expected = {k: n for k, n in _plain_counts(valid, seconds, alarms_only).items() if n >= 3}
    assert {k: v[0] for k, v in got.items()} == expected
    assert all(end - start == dt.timedelta(seconds=seconds) for (_, start), (_, end) in got.items())


def test_escalations_on_vehicle_clock(spark, odd_dir, valid):
    got = {(r.Matricula, r.window_start): r.Numero for r in jobs.escalations_vehicle_clock(spark, odd_dir).collect()}
    expected = Counter()
    for mid, pt, data, f in valid:
        vt = brute.vehicle_time(f["TimeStamp"])
        if vt is None or not brute.is_alarm(f):
            continue
        expected[(f["Matricula"], vt.replace(second=0, microsecond=0))] += 1
    assert got == {k: n for k, n in expected.items() if n >= 3}


def test_escalations_by_whole_record(spark, odd_dir, valid):
    got = {(tuple(r[n] for n in brute_names()), brute.utc(r.window_start)): r.Numero for r in jobs.escalations_by_whole_record(spark, odd_dir).collect()}
    counts = Counter()
    for mid, pt, data, f in valid:
        counts[(tuple(f[n] for n in brute_names()), brute.window_start(brute.utc(pt), 60))] += 1
    assert got == {k: n for k, n in counts.items() if n >= 3}


def brute_names():
    return [n for n, _ in brute.WIRE]


def test_escalations_any_minute(spark, odd_dir, valid):
    got = {r.message_id: (r.Matricula, brute.utc(r.span_start), r.Numero) for r in jobs.escalations_any_minute(spark, odd_dir).collect()}
    by_plate = defaultdict(list)
    for mid, pt, data, f in valid:
        if brute.is_alarm(f):
            by_plate[f["Matricula"]].append((brute.utc(pt), mid))
    expected = {}
    span = dt.timedelta(seconds=60)
    for plate, items in by_plate.items():
        times = sorted(t for t, _ in items)
        for t, mid in items:
            n = sum(1 for u in times if t <= u < t + span)
            if n >= 3:
                expected[mid] = (plate, t, n)
    assert got == expected
    escalated_plates = {r.Matricula for r in jobs.escalations(spark, odd_dir).collect()}
    assert escalated_plates <= {p for p, _, _ in got.values()}


def test_any_minute_counts_across_bucket_edges(spark):
    from fleetwatch.operators.windows import any_span_escalations

    # Made-up alarms of one plate straddling a minute boundary, with a tie in time.
    t = dt.datetime(2024, 5, 6, 10, 0, 50)
    rows = [
        (1, t, "A"),
        (2, t + dt.timedelta(seconds=5), "A"),
        (3, t + dt.timedelta(seconds=15), "A"),
        (4, t + dt.timedelta(seconds=15), "A"),
        (5, t + dt.timedelta(seconds=60), "A"),
        (6, t, None),
        (7, t, None),
        (8, t + dt.timedelta(seconds=59, microseconds=999999), None),
    ]
    df = spark.createDataFrame(rows, "message_id long, publish_time timestamp, Matricula string")
    got = {r.message_id: r.Numero for r in any_span_escalations(df).collect()}
    assert got == {1: 4, 2: 4, 3: 3, 4: 3, 6: 3, 7: 3}
