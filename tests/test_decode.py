"""Decoding and validation of raw message bytes."""

import datetime as dt
from decimal import Decimal

import brute
import pytest
from pyspark.sql import functions as F

from fleetwatch.operators.readings import conform_to_table, decode_messages, parse_readings, reject_messages
from fleetwatch.schemas import ENVELOPE, WIRE_NAMES
from fleetwatch.sources.messages import read_messages, table_path

T0 = dt.datetime(2023, 3, 1, 8, 0, 0)

# Made-up payloads for the test: broken, odd and valid messages as units might send them.
CASES = [
    (b"\xff\x41", "invalid_utf8"),
    (b"", "blank"),
    (b"  ", "blank"),
    (b"  \n", "blank"),
    (b'{"Pulsacion":', "not_json"),
    (b"null", "not_object"),
    (b'[{"Pulsacion": 60}]', "not_object"),
    (b"{'Pulsacion': 60}", "not_json"),
    (b'{"Pulsacion": NaN}', "not_json"),
    (b'{"Pulsacion": 60} trailing', "not_json"),
    (b'{"Pulsacion": 60}]', "not_json"),
    (b'{"Pulsacion": 60}}', "not_json"),
    (b'{"Pulsacion": 60},{"a":1}', "not_json"),
    (b'{"Pulsacion": 60}, "b": 1}', "not_json"),
    (b'{"Pulsacion": "x"}', "wrong_type"),
    (b'{"Pulsacion": "n/a"}', "wrong_type"),
    (b'{"Cambios_velocidad": 1}', "wrong_type"),
    (b'{"Cambios_velocidad": "true"}', "wrong_type"),
    (b'{"Matricula": 1234}', "wrong_type"),
    (b'{"Pulsacion": true}', "wrong_type"),
    (b'{"Pulsacion": [60]}', "wrong_type"),
    (b"{}", "reading"),
    (b'  {"Pulsacion": "65"}  ', "reading"),
    (b'{"Pulsacion": 70, "extra": 1}', "reading"),
    (b'{"Tension_Arterial": 70}', "reading"),
    (b'{"TimeStamp": "nope"}', "reading"),
    (b'{"Matricula": "4745 \\u00d1GN", "Parpadeo": 17.1}', "reading"),
    (b'{"Matricula": null, "Pulsacion": null}', "reading"),
    (b'{"Pulsacion": 60, "Pulsacion": 61}', "reading"),
    (b'{"extra": 1, "extra": 2}', "reading"),
]


@pytest.fixture(scope="module")
def decoded_cases(spark):
    rows = [(i, T0, data) for i, (data, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, ENVELOPE)
    return {r.message_id: r for r in decode_messages(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_outcome_of_each_case(decoded_cases, i):
    data, expected = CASES[i]
    assert decoded_cases[i].outcome == expected, data
    assert brute.classify(data)[0] == expected


def test_field_values(decoded_cases):
    by_data = {CASES[i][0]: r for i, r in decoded_cases.items()}
    assert by_data[b'  {"Pulsacion": "65"}  '].Pulsacion == Decimal("65")
    assert by_data[b'{"Pulsacion": 60, "Pulsacion": 61}'].Pulsacion == Decimal("61")
    assert by_data[b'{"Tension_Arterial": 70}'].Tension_arterial is None
    assert by_data[b'{"TimeStamp": "nope"}'].TimeStamp == "nope"
    odd = by_data[b'{"Matricula": "4745 \\u00d1GN", "Parpadeo": 17.1}']
    assert odd.Matricula == "4745 ÑGN"
    assert odd.Parpadeo == Decimal("17.1")
    assert all(getattr(by_data[b"{}"], n) is None for n in WIRE_NAMES)


def test_every_odd_message_matches_plain_python(spark, odd_dir, odd_messages):
    rows = decode_messages(read_messages(spark, table_path(odd_dir, "vehicle_messages"))).drop("document").collect()
    assert len(rows) == len(odd_messages)
    for r in rows:
        outcome, fields, _ = brute.classify(bytes(r.data))
        assert r.outcome == outcome, bytes(r.data)[:120]
        if outcome == "reading":
            for name in WIRE_NAMES:
                assert r[name] == fields[name], (name, bytes(r.data)[:120])


def test_readings_and_rejects_partition_distinct_ids(spark, odd_dir, odd_readings):
    msgs = read_messages(spark, table_path(odd_dir, "vehicle_messages"))
    readings = parse_readings(msgs)
    rejects = reject_messages(msgs)
    ids_r = {r.message_id for r in readings.select("message_id").collect()}
    ids_x = {r.message_id for r in rejects.select("message_id").collect()}
    assert readings.count() == len(ids_r)
    assert rejects.count() == len(ids_x)
    assert not ids_r & ids_x
    expected_r = {m for m, (o, *_rest) in odd_readings.items() if o == "reading"}
    assert ids_r == expected_r
    assert ids_x == set(odd_readings) - expected_r


def test_conform_timestamp_rule(spark):
    # Made-up TimeStamp texts covering the accepted and rejected shapes.
    cases = {
        "2024-05-06 00:06:09": dt.datetime(2024, 5, 6, 0, 6, 9),
        "2024-05-06T00:06:09": dt.datetime(2024, 5, 6, 0, 6, 9),
        "2024-05-06 00:06:09.5": dt.datetime(2024, 5, 6, 0, 6, 9, 500000),
        "2024-05-06 00:06:09.123456": dt.datetime(2024, 5, 6, 0, 6, 9, 123456),
        "2024-05-06 00:06:09.1234567": None,
        "2024-05-06T00:06:09.123Z": None,
        "2024-02-30 00:00:00": None,
        "06/05/2024 00:06": None,
        "nope": None,
        "2024-05-06 00:06:09\n": None,
        "2024-05-06 24:00:00": None,
    }
    df = spark.createDataFrame([(i, T0, t) for i, t in enumerate(cases)], "message_id long, publish_time timestamp, TimeStamp string")
    for name in WIRE_NAMES:
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None))
    out = conform_to_table(df, keep=["message_id"]).collect()
    texts = list(cases)
    for r in out:
        text = texts[r.message_id]
        assert r.TimeStamp == cases[text], text
        assert r.TimeStamp == brute.vehicle_time(text), text


def test_decode_parses_each_message_once_and_stays_in_the_jvm(spark, odd_dir):
    df = parse_readings(read_messages(spark, table_path(odd_dir, "vehicle_messages")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    # The array-wrapped parse, the object-wrapped one for text with ']', and one for numbers with an exponent.
    assert plan.count("parseJson") == 3
    assert "instr(" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("sent, exact", [
    ("12345678901234567.5e0", "12345678901234567.500000000"), ("1E1", "10.000000000"), ("-25e-4", "-0.002500000"), ("1.2345678912345e3", "1234.567891235"),
])
def test_numbers_with_an_exponent_are_exact(spark, sent, exact):
    payload = f'{{"Matricula": "1e5, \\"7E2", "Pulsacion": {sent}, "Parpadeo": 3}}'
    row = parse_readings(spark.createDataFrame([(1, None, payload.encode())], ENVELOPE)).first()
    assert (row.Matricula, str(row.Pulsacion), row.Parpadeo) == ('1e5, "7E2', exact, 3)
