import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from fleetwatch.operators.throttle import throttled_alarms
from fleetwatch.plans import jobs

START = datetime(2024, 5, 6)


def one_by_one(alarms, pause):
    """Notified alarms and the number held back after each, in a plain loop over all alarms."""
    last, held = {}, Counter()
    for message, at, plate in sorted(alarms, key=lambda a: (a[1], a[0])):
        if pause and plate in last and at - last[plate][1] < timedelta(seconds=pause):
            held[last[plate][0]] += 1
        else:
            last[plate] = message, at
            held[message] += 0
    return dict(held)


def check(df, rows, pause):
    found = throttled_alarms(df, pause).collect()
    assert {r.message_id: r.held_back for r in found} == one_by_one(rows, pause)
    assert {(r.message_id, r.publish_time, r.Matricula) for r in found} <= set(rows)


@pytest.mark.parametrize("pause", [0, 1, 40, 300])
def test_throttling_equals_a_plain_loop(spark, pause):
    """Made-up alarms: one busy plate without a name, a steady one, bursts, long gaps, ties, and times before 1970."""
    rng = random.Random(5)
    rows = [(i, START + timedelta(seconds=rng.random() * 40_000), None) for i in range(3000)]
    rows += [(5000 + i, START + timedelta(seconds=40 * i), "steady") for i in range(500)]
    rows += [(7000 + i, START + timedelta(seconds=100_000 * (i // 50) + rng.randint(0, 400)), "bursts") for i in range(400)]
    rows += [(9000 + i, datetime(1969, 12, 31, 23, 50) + timedelta(minutes=i), "old") for i in range(30)]
    check(spark.createDataFrame(rows, "message_id long, publish_time timestamp, Matricula string"), rows, pause)


def test_no_alarms(spark):
    assert throttled_alarms(spark.createDataFrame([], "message_id long, publish_time timestamp, Matricula string")).collect() == []


def test_throttled_messages(spark, odd_dir):
    alarms = [(r.message_id, r.publish_time, r.Matricula) for r in jobs.detect_alarms(spark, odd_dir).collect()]
    found = jobs.throttled_alarm_notifications(spark, odd_dir).collect()
    assert {r.message_id: r.held_back for r in found} == one_by_one(alarms, 300)
    assert len(found) + sum(r.held_back for r in found) == len(alarms)
