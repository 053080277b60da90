"""Threshold tuning recovers a known cut and generalises to held-out readings."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fleetwatch.functions.rules import Rule
from fleetwatch.operators.tuning import fit_thresholds, fitted_rules_table
from fleetwatch.schemas import ARCHIVE
from fleetwatch.sources.messages import read_archive, read_table, table_path


def _archive_rows(n, seed, blink_cut):
    """Made-up archive rows: drowsy rows break two other rules and blink above ``blink_cut``."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        drowsy = i % 3 == 0
        if drowsy:
            blinks = Decimal(rng.randint(blink_cut + 1, blink_cut + 8))
            pulse, pressure = Decimal(rng.randint(50, 65)), Decimal(rng.randint(60, 79))
        else:
            blinks = Decimal(rng.randint(blink_cut - 8, blink_cut))
            pulse, pressure = Decimal(rng.randint(70, 99)), Decimal(rng.randint(90, 119))
        rows.append((f"{1000 + i % 50} BCD", None, pulse, pressure, Decimal(rng.randint(0, 10)), blinks,
                     Decimal(rng.randint(0, 100)), False, False))
    rows.append((None, None, None, None, None, None, None, None, None))  # a row null in every column
    return rows


def test_fit_recovers_the_separating_blink_threshold(spark):
    train = spark.createDataFrame(_archive_rows(600, 1, blink_cut=20), ARCHIVE)
    fitted = {r.rule_id: r for r in fit_thresholds(train).collect()}
    r1 = fitted["R1"]
    assert r1.comparison == ">" and r1.fitted_threshold == Decimal(20)
    assert r1.tpr == pytest.approx(1.0) and r1.fpr == pytest.approx(0.0)
    # Held-out rows from the same process: the fitted rule separates them as well.
    test = spark.createDataFrame(_archive_rows(300, 2, blink_cut=20), ARCHIVE)
    rule = Rule("R1", "Parpadeo", ">", r1.fitted_threshold)
    drowsy = (F.col("Pulsacion") <= 65) & (F.col("Tension_Arterial") < 80)
    scored = test.filter(F.col("Parpadeo").isNotNull()).select(drowsy.alias("y"), rule.predicate(F.col("Parpadeo")).alias("p"))
    accuracy = scored.agg(F.avg((F.col("y") == F.col("p")).cast("double"))).first()[0]
    assert accuracy == pytest.approx(1.0)


def test_fitted_table_feeds_configurable_rules(spark, odd_dir):
    archive = read_archive(spark, table_path(odd_dir, "reading_archive"))
    fitted = fit_thresholds(archive)
    assert {r.rule_id for r in fitted.collect()} == {"R1", "R2", "R3", "R4", "R5"}
    for r in fitted.collect():
        assert -1.0 <= r.youden_j <= 1.0 and r.fitted_threshold is not None
    table = fitted_rules_table(fitted, read_table(spark, odd_dir, "alarm_rules"))
    assert table.count() == 8
    assert table.filter("rule_id IN ('R6', 'R7') AND threshold IS NOT NULL").count() == 0


def test_fitted_rule_alarms_apply_the_fitted_thresholds(spark, odd_dir, odd_readings):
    import brute

    from fleetwatch.plans import jobs

    fitted = {r.rule_id: r.fitted_threshold for r in fit_thresholds(read_archive(spark, table_path(odd_dir, "reading_archive"))).collect()}
    rules = [(rid, field, cmp, fitted.get(rid, bound)) for rid, field, cmp, bound in brute.RULES]
    expected = {}
    for mid, pt, data, f in brute.valid(odd_readings):
        fired = brute.rules_fired(f, rules)
        if fired:
            expected[mid] = fired
    got = {r.message_id: r.rules for r in jobs.fitted_rule_alarms(spark, odd_dir).collect()}
    assert got == expected


def test_fit_without_any_reading(spark):
    assert fit_thresholds(spark.createDataFrame([], ARCHIVE)).count() == 0
