"""Rule boundaries, labels, configurable rules and rule counts."""

import datetime as dt
from decimal import Decimal

import brute
import pytest
from pyspark.sql import functions as F

from fleetwatch.functions.rules import rules_from_table
from fleetwatch.operators.alarms import (
    alarm_accuracy,
    alarm_rule_labels,
    alarms_from_archive,
    configurable_rule_alarms,
    detect_alarms,
    rule_hit_counts,
)
from fleetwatch.operators.readings import parse_readings
from fleetwatch.schemas import ARCHIVE, ARCHIVE_NAMES, READING
from fleetwatch.sources.messages import read_archive, read_messages, read_table, table_path

# A made-up quiet reading on the quiet edge of every rule.
BASE = {
    "Matricula": "1234 BCD",
    "TimeStamp": "2023-03-01 08:00:00",
    "Pulsacion": Decimal(66),
    "Tension_arterial": Decimal(80),
    "Inclinacion_cabeza": Decimal(15),
    "Parpadeo": Decimal(17),
    "Tiempo_conduccion": Decimal(150),
    "Cambios_velocidad": False,
    "Correcciones_volante": False,
}
# Made-up changes to the quiet base reading and the rules they should fire.
BOUNDARIES = [
    ({}, []),
    ({"Parpadeo": Decimal(18)}, ["R1"]),
    ({"Inclinacion_cabeza": Decimal(16)}, ["R2"]),
    ({"Tiempo_conduccion": Decimal(151)}, ["R3"]),
    ({"Pulsacion": Decimal(65)}, ["R4"]),
    ({"Tension_arterial": Decimal(79)}, ["R5"]),
    ({"Cambios_velocidad": True}, ["R6"]),
    ({"Correcciones_volante": True}, ["R7"]),
    ({"Parpadeo": Decimal(19), "Pulsacion": Decimal(50)}, ["R1", "R4"]),
    ({"Pulsacion": Decimal("65.5")}, []),
    ({"Parpadeo": Decimal("17.1")}, ["R1"]),
    ({"Cambios_velocidad": None}, []),
    ({"Parpadeo": Decimal(18), "Pulsacion": None}, ["R1"]),
    ({"Parpadeo": None, "Pulsacion": Decimal(60)}, ["R4"]),
    ({"Parpadeo": None}, []),
]


@pytest.fixture(scope="module")
def boundary_readings(spark):
    t0 = dt.datetime(2023, 3, 1, 8, 0, 0)
    rows = []
    for i, (change, _) in enumerate(BOUNDARIES):
        r = dict(BASE, **change)
        rows.append((i, t0, *[r[f.name] for f in READING.fields[2:]]))
    return spark.createDataFrame(rows, READING)


def test_rule_boundaries(boundary_readings):
    alarms = {r.message_id for r in detect_alarms(boundary_readings).collect()}
    labels = {r.message_id: r.rules for r in alarm_rule_labels(boundary_readings).collect()}
    for i, (_, expected) in enumerate(BOUNDARIES):
        assert (i in alarms) == bool(expected), BOUNDARIES[i]
        assert labels.get(i, []) == expected, BOUNDARIES[i]


def test_rules_from_settings_table(spark, odd_dir):
    rules = rules_from_table(read_table(spark, odd_dir, "alarm_rules"))
    assert [r.rule_id for r in rules] == ["R1", "R2", "R3", "R4", "R5", "R6", "R7"]
    assert [(r.wire_field, r.comparison, r.threshold) for r in rules] == [
        (w, c, b) for _, w, c, b in brute.RULES
    ]


def test_settings_rules_equal_builtin_labels(spark, odd_dir):
    readings = parse_readings(read_messages(spark, table_path(odd_dir, "vehicle_messages")))
    settings = read_table(spark, odd_dir, "alarm_rules")
    a = configurable_rule_alarms(readings, settings)
    b = alarm_rule_labels(readings)
    rows_a = sorted((r.message_id, r.publish_time, r.Matricula, tuple(r.rules)) for r in a.collect())
    rows_b = sorted((r.message_id, r.publish_time, r.Matricula, tuple(r.rules)) for r in b.collect())
    assert rows_a == rows_b


def test_disabled_and_changed_settings(spark, odd_dir, odd_readings):
    settings = read_table(spark, odd_dir, "alarm_rules")
    # Only R4 enabled, with a stricter bound.
    changed = settings.select(
        "rule_id", "wire_field", "comparison",
        F.when(F.col("rule_id") == "R4", F.lit(60).cast("decimal(38,9)")).otherwise(F.col("threshold")).alias("threshold"),
        (F.col("rule_id") == "R4").alias("enabled"), "description",
    )
    readings = parse_readings(read_messages(spark, table_path(odd_dir, "vehicle_messages")))
    got = {r.message_id for r in configurable_rule_alarms(readings, changed).collect()}
    expected = {
        mid for mid, pt, data, f in brute.valid(odd_readings)
        if f["Pulsacion"] is not None and f["Pulsacion"] <= 60
    }
    assert got == expected


def test_settings_match_field_names_exactly_and_take_any_rule_id(spark, boundary_readings):
    settings = spark.createDataFrame(
        [("driver's blinks", "Parpadeo", ">", Decimal(17), True), ("R9", "parpadeo", ">", Decimal(0), True)],
        "rule_id string, wire_field string, comparison string, threshold decimal(38,9), enabled boolean",
    )
    labels = {tuple(r.rules) for r in configurable_rule_alarms(boundary_readings, settings).collect()}
    assert labels == {("driver's blinks",)}


def test_labels_and_hit_counts_match_plain_python(spark, odd_dir, odd_readings):
    readings = parse_readings(read_messages(spark, table_path(odd_dir, "vehicle_messages")))
    labels = {r.message_id: r.rules for r in alarm_rule_labels(readings).collect()}
    expected = {mid: brute.rules_fired(f) for mid, pt, data, f in brute.valid(odd_readings)}
    assert labels == {m: r for m, r in expected.items() if r}
    counts = {r.rule_id: (r.readings, r.only_rule) for r in rule_hit_counts(readings).collect()}
    for rid, *_ in brute.RULES:
        hits = sum(1 for r in expected.values() if rid in r)
        only = sum(1 for r in expected.values() if r == [rid])
        assert counts[rid] == (hits, only)


def test_archive_alarms_keep_duplicates(spark, odd_dir):
    archive = read_archive(spark, table_path(odd_dir, "reading_archive"))
    out = alarms_from_archive(archive)
    assert out.schema == ARCHIVE
    rows = archive.collect()
    names = {w: t for w, t in zip(["Parpadeo", "Inclinacion_cabeza", "Tiempo_conduccion", "Pulsacion", "Tension_arterial", "Cambios_velocidad", "Correcciones_volante"], ["Parpadeo", "Inclinacion_Cabeza", "Tiempo_conduccion", "Pulsacion", "Tension_Arterial", "Cambios_Velocidad", "Correcciones_Volante"])}
    expected = sum(1 for r in rows if brute.rules_fired({w: r[t] for w, t in names.items()}))
    assert out.count() == expected


def test_accuracy_counts_readings_that_people_judged(spark):
    # Made-up judgements: blinks over the limit, within it, and unknown.
    judged = [(18, True), (18, True), (10, True), (18, False), (None, False), (18, None)]
    rows = spark.createDataFrame(judged, "Parpadeo int, drowsy boolean")
    for name in ARCHIVE_NAMES:
        if name != "Parpadeo":
            rows = rows.withColumn(name, F.lit(None).cast(ARCHIVE[name].dataType))
    got = {r.detector: tuple(r)[1:] for r in alarm_accuracy(rows).collect()}
    assert got.pop("R1") == got.pop("any") == (2, 1, 1, 1, 2 / 3, 2 / 3)
    assert got == {f"R{i}": (0, 3, 0, 2, None, 0.0) for i in range(2, 8)}
    assert {tuple(r)[1:] for r in alarm_accuracy(rows.limit(0)).collect()} == {(0, 0, 0, 0, None, None)}
