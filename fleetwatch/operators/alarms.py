"""Alarm detection: which readings break the drowsiness rules, and which rules they break.

All of these are narrow (filter/project) except the rule counts, which are one global
aggregate with map-side partial sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.functions.rules import STANDARD_RULES, Rule, alarm_filter, any_rule, rule_labels
from fleetwatch.schemas import ARCHIVE_NAMES, TABLE_NAME_OF_WIRE


# Wire fields that a rule can test.
RULE_FIELDS = [rule.wire_field for rule in STANDARD_RULES]


def detect_alarms(readings: DataFrame, rules=STANDARD_RULES) -> DataFrame:
    """Readings for which at least one rule fires, unchanged and each listed once."""
    return readings.filter(alarm_filter(rules))


def alarm_rule_labels(readings: DataFrame, rules=STANDARD_RULES) -> DataFrame:
    """Each alarm with the sorted ids of the rules it broke."""
    labelled = readings.select(
        "message_id", "publish_time", "Matricula", rule_labels(rules).alias("rules")
    )
    return labelled.filter(F.size("rules") > 0)


def configurable_rule_alarms(readings: DataFrame, settings: DataFrame) -> DataFrame:
    """Alarms under the enabled rules of a settings table instead of the built-in thresholds.

    The settings stay in the plan as one array, so their number is free and nothing is collected.
    A field is matched by its exact wire name; a rule on any other name never holds.
    """
    columns = ["rule_id", "wire_field", "comparison", F.col("threshold").cast("decimal(38,9)").alias("threshold")]
    enabled = settings.filter("enabled").select(F.struct(*columns).alias("rule"))
    rules = enabled.agg(F.array_sort(F.collect_list("rule"))).scalar()
    values = F.create_map(*[x for name in RULE_FIELDS for x in (F.lit(name), F.col(name).cast("decimal(38,9)"))])

    def holds(rule: Column) -> Column:
        value, bound, how = values[rule["wire_field"]], rule["threshold"], rule["comparison"]
        unknown = F.raise_error(F.concat(F.lit("unknown comparison in rule "), rule["rule_id"]))
        tests = F.when(how == ">", value > bound).when(how == "<", value < bound).when(how == "<=", value <= bound)
        return tests.when(how == ">=", value >= bound).when(how == "is true", value == 1).otherwise(unknown)

    labels = F.transform(F.filter("_settings", holds), lambda rule: rule["rule_id"])
    return readings.withColumn("_settings", rules).select("message_id", "publish_time", "Matricula", labels.alias("rules")).filter(F.size("rules") > 0)


def rule_hit_counts(readings: DataFrame, rules=STANDARD_RULES) -> DataFrame:
    """Per rule: readings it flags, and readings it alone flags. One row per rule, zeros kept."""
    fired = [f"CAST({r.sql()} AS INT)" for r in rules]
    n_fired = " + ".join(fired)
    aggs = []
    for r, f in zip(rules, fired):
        aggs.append(f"coalesce(sum({f}), 0) AS `{r.rule_id}_readings`")
        aggs.append(f"coalesce(sum(CASE WHEN {n_fired} = 1 THEN {f} ELSE 0 END), 0) AS `{r.rule_id}_only`")
    totals = readings.agg(*[F.expr(a) for a in aggs])
    rows = ", ".join(
        f"struct('{r.rule_id}' AS rule_id, CAST(`{r.rule_id}_readings` AS BIGINT) AS readings, "
        f"CAST(`{r.rule_id}_only` AS BIGINT) AS only_rule)"
        for r in rules
    )
    return totals.selectExpr(f"inline(array({rows}))")


def archive_rules(rules=STANDARD_RULES) -> tuple[Rule, ...]:
    """The same rules, addressed by archive column names."""
    return tuple(Rule(r.rule_id, TABLE_NAME_OF_WIRE[r.wire_field], r.comparison, r.threshold) for r in rules)


def alarms_from_archive(archive: DataFrame, rules=STANDARD_RULES) -> DataFrame:
    """Archive rows (duplicates kept) for which any rule holds on the archive columns."""
    return archive.filter(alarm_filter(archive_rules(rules))).select(*ARCHIVE_NAMES)


def alarm_accuracy(judged: DataFrame, rules=STANDARD_RULES) -> DataFrame:
    """How well each rule, and ``any`` of them, agrees with people's judgement of the same readings.

    ``judged`` has the archive columns and ``drowsy``; readings that could not be judged are left out.
    """
    on_archive = archive_rules(rules)
    detectors = {r.rule_id: r.predicate() for r in on_archive} | {"any": any_rule(on_archive)}
    drowsy = F.col("drowsy")
    counts = [
        F.struct(
            F.count_if(drowsy & flagged).alias("drowsy_flagged"),
            F.count_if(drowsy & ~flagged).alias("drowsy_missed"),
            F.count_if(~drowsy & flagged).alias("alert_flagged"),
            F.count_if(~drowsy & ~flagged).alias("alert_quiet"),
        ).alias(name)
        for name, flagged in detectors.items()
    ]
    totals = judged.agg(*counts)
    rows = totals.select(F.inline(F.array(*[F.struct(F.lit(name).alias("detector"), F.col(name).alias("n")) for name in detectors])))
    return rows.select(
        "detector", "n.*",
        F.try_divide("n.drowsy_flagged", F.col("n.drowsy_flagged") + F.col("n.alert_flagged")).alias("precision"),
        F.try_divide("n.drowsy_flagged", F.col("n.drowsy_flagged") + F.col("n.drowsy_missed")).alias("recall"),
    )
