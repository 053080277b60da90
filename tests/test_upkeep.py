"""Live tables, and the jobs that complete or maintain what the live job stores."""

import dataclasses
import datetime as dt
import json
import os
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetwatch.operators.repair import repaired_messages
from fleetwatch.operators.windows import most_alarms
from fleetwatch.plans import jobs, streams
from fleetwatch.schemas import ARCHIVE, ENVELOPE, ESCALATION
from fleetwatch.session import scratch_path
from fleetwatch.sources import live_tables, sinks
from fleetwatch.streaming.job import StreamJobSettings, output_counts, run_stream_job, start_ingest, start_windows
from fleetwatch.streaming.silence import SilenceWatch
from fleetwatch.streaming.upkeep import add_missed_messages, erase_plate, repair_rejects

START = dt.datetime(2024, 5, 6, 10, 0)


def multiset(df):
    return Counter(repr(tuple(r)) for r in df.collect())


def tables(df):
    return tuple(multiset(df.filter(F.col("table_name") == name).drop("table_name")) for name in ("vehicle", "alarm"))


def message(number, second, plate="1234 BCD", **fields):
    """A made-up message; an alarm unless ``Parpadeo`` is given."""
    body = {"Matricula": plate, "TimeStamp": "2024-05-06 10:00:00", "Pulsacion": 70, "Parpadeo": 18, **fields}
    return number, START + dt.timedelta(seconds=second), json.dumps(body).encode()


@pytest.fixture
def job(spark):
    """A live job over a folder that holds nothing yet, and a way to deliver messages."""
    root = scratch_path(spark, "upkeep")
    settings = StreamJobSettings(f"{root}/inbox/*", f"{root}/out", f"{root}/checkpoints")

    def deliver(*messages):
        spark.createDataFrame(messages, ENVELOPE).coalesce(1).write.parquet(f"{root}/inbox/{time.time_ns()}")

    return settings, deliver


def plates(spark, settings, table="vehicle"):
    return sorted(r.Matricula for r in sinks.read_table(spark, settings.table(table), ARCHIVE).collect())


def test_live_table_holds_each_batch_once_and_only_current_parts(spark):
    table = scratch_path(spark, "table")
    for batch in (0, 1, 1, 2):
        live_tables.append_batch(spark.range(batch * 10, batch * 10 + 3), table, batch)
    before = multiset(sinks.read_table(spark, table))
    live_tables.compact(spark, table)
    assert [p.name for p in live_tables.current_parts(spark, table)] == ["part=000000000000-000000000002-1"]
    live_tables.append_batch(spark.range(5), table, 2)
    live_tables.append_batch(spark.range(90, 91), table, 3)
    expected = before + Counter(["(90,)"])
    assert multiset(sinks.read_table(spark, table)) == multiset(spark.read.parquet(table).select("id")) == expected
    live_tables.remove_rows(spark, table, F.col("id") < 12)
    live_tables.remove_rows(spark, table, spark.range(21, 23))
    assert sorted(r.id for r in sinks.read_table(spark, table).collect()) == [12, 20, 90]


def test_rows_are_removed_by_as_many_tasks_as_wrote_them(spark):
    table = scratch_path(spark, "table")
    live_tables.append_batch(spark.range(0, 100, 1, 4), table, 0)
    live_tables.remove_rows(spark, table, F.col("id") == 7)
    left = sinks.read_table(spark, table)
    assert left.count() == 99
    assert len(left.inputFiles()) == 4


def test_parts_with_a_gap_between_them_are_not_merged(spark):
    table = scratch_path(spark, "table")
    live_tables.append_batch(spark.range(1), table, 0)
    live_tables.add_part(spark.range(1), table)
    live_tables.compact(spark, table)
    live_tables.append_batch(spark.range(1), table, 1)
    assert sinks.read_table(spark, table).count() == 3


def test_stopped_compaction_changes_no_row(spark, monkeypatch):
    table = scratch_path(spark, "table")
    for batch in range(3):
        live_tables.append_batch(spark.range(batch, batch + 2), table, batch)
    before = multiset(sinks.read_table(spark, table))

    def stop(*_):
        raise KeyboardInterrupt

    for step in ("_rename", "set_aside_replaced"):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            if step == "set_aside_replaced":
                patch.setattr(live_tables, "_bytes", lambda *_: 1)
            patch.setattr(live_tables, step, stop)
            live_tables._merge(spark, table, live_tables.current_parts(spark, table))
        assert multiset(sinks.read_table(spark, table)) == before
    live_tables.compact(spark, table)
    assert multiset(sinks.read_table(spark, table)) == multiset(spark.read.parquet(table).select("id")) == before


def test_job_starts_on_an_empty_source(spark, job):
    settings, deliver = job
    run_stream_job(spark, settings)
    deliver(message(1, 0))
    run_stream_job(spark, settings)
    assert {r.output: r.row_count for r in output_counts(spark, settings).collect()}["vehicle"] == 1


def test_backfill_twice_and_the_stream_after_it_add_nothing(spark, job):
    settings, deliver = job
    deliver(message(1, 0, "A"))
    run_stream_job(spark, settings)
    missed = spark.createDataFrame([message(1, 0, "A"), message(2, 1, "B"), message(2, 1, "B"), message(3, 1, "B")], ENVELOPE)
    for _ in range(2):
        add_missed_messages(spark, settings, missed)
        run_stream_job(spark, settings)
    deliver(message(2, 1, "B"), message(4, 2, "C"))
    run_stream_job(spark, settings)
    assert plates(spark, settings) == plates(spark, settings, "alarm") == ["A", "B", "B", "C"]


# Made-up faulty payloads, and what they mean (None: not clear).
FAULTY = [
    (b"{'Matricula': 'A', 'Cambios_velocidad': True}", None),
    (b"{'Matricula': 'A', 'Pulsacion': 70}", ("A", 70, None)),
    (b'{"Matricula": "x NaN, 1", "Pulsacion": NaN, "Cambios_velocidad": 1}', ("x NaN, 1", None, True)),
    (b' [ {"Matricula": "A", "Pulsacion": -Infinity} ] ', ("A", None, None)),
    (b'{"Matricula": "A", "Pulsacion": "n/a", "Cambios_velocidad": 0}', ("A", None, False)),
    (b'{"Matricula": "A", "Cambios_velocidad": 2}', None),
    (b'{"Matricula": 7}', None),
    (b'[{"Matricula": "A"}, {"Matricula": "B"}]', None),
    (b'[[{"Matricula": "A"}]]', None),
    (b'{"Matricula": "A", "Pulsa', None),
    (b"\xff{}", None),
    (b"", None),
]


def test_repair_reads_leniently_but_does_not_guess(spark):
    rejects = spark.createDataFrame([(i, START, data) for i, (data, _) in enumerate(FAULTY)], ENVELOPE)
    assert jobs.reading_ops.parse_readings(rejects).count() == 0
    found = {r.message_id: (r.Matricula, r.Pulsacion, r.Cambios_velocidad) for r in jobs.reading_ops.parse_readings(repaired_messages(rejects)).collect()}
    assert found == {i: meaning for i, (_, meaning) in enumerate(FAULTY) if meaning}


def test_repaired_messages_reach_the_tables_once_and_leave_quarantine(spark, job):
    settings, deliver = job
    deliver(message(100, 0, "fine"), *[(i, START, data) for i, (data, _) in enumerate(FAULTY)])
    run_stream_job(spark, settings)
    for _ in range(2):
        repair_rejects(spark, settings)
        run_stream_job(spark, settings)
    assert plates(spark, settings) == ["A", "A", "A", "fine", "x NaN, 1"]
    left = {r.message_id for r in sinks.read_table(spark, settings.table("rejects"), ENVELOPE).collect()}
    assert left == {i for i, (_, meaning) in enumerate(FAULTY) if not meaning}


def test_erased_vehicle_is_gone_and_stays_so(spark, job):
    settings, deliver = job
    erased = [message(1, 0, "1234 BCD"), message(2, 1, "1234-bcd"), (3, START, b'{"Matricula": "1234 BCD", "Pul')]
    deliver(*erased, message(4, 1, "5678 FGH"), message(5, 1, None), (6, START, b"{"))
    run_stream_job(spark, settings)
    for _ in range(2):
        erase_plate(spark, settings, "1234 BCD")
    deliver(*erased, message(7, 400, "1234 BCD"))
    run_stream_job(spark, settings)
    vehicle = [r.Matricula for r in sinks.read_table(spark, settings.table("vehicle"), ARCHIVE).collect()]
    assert sorted(vehicle, key=str) == ["1234 BCD", "5678 FGH", None]
    assert [r.message_id for r in sinks.read_table(spark, settings.table("rejects"), ENVELOPE).collect()] == [6]


def test_last_window_closes_in_silence_once_and_later_traffic_counts(spark, job):
    settings, deliver = job
    live = dataclasses.replace(settings, trigger={"processingTime": "0 seconds"})
    escalated = lambda: sorted((r.Matricula, r.Numero) for r in sinks.read_table(spark, settings.table("escalations"), ESCALATION).collect())
    deliver(*[message(i, 10 + i, "A") for i in range(3)])
    run_stream_job(spark, settings)  # ends with the window still open
    assert escalated() == []
    for later in (None, [message(10 + i, 60 + i, "B") for i in range(3)]):
        if later:
            deliver(*later)
        queries = {"decoded": start_ingest(spark, live), "escalations": start_windows(spark, live)}
        for query in queries.values():
            query.processAllAvailable()
        watch = SilenceWatch(spark, queries, live, silence=0.2)
        ticks = 0
        for _ in range(12):
            time.sleep(0.3)
            ticks += watch.check()
            queries["escalations"].processAllAvailable()
        for query in queries.values():
            query.stop()
        assert ticks == 1
        assert escalated() == ([("A", 3), ("B", 3)] if later else [("A", 3)])


def closed(spark, folder, counts):
    last = jobs.parse_readings(spark, folder).agg(F.max("publish_time")).first()[0]
    return counts.filter(F.col("window_end") <= F.lit(last - dt.timedelta(seconds=10)))


def test_ranking_keeps_ten_plates(spark):
    counts = spark.createDataFrame([(n % 4, f"P{n:02d}", START, START) for n in range(20)] + [(99, None, START, START)], ESCALATION)
    assert [(r.rank, r.Matricula) for r in most_alarms(counts).orderBy("rank").collect()][:6] == [
        (1, "P03"), (2, "P07"), (3, "P11"), (4, "P15"), (5, "P19"), (6, "P02")
    ]
