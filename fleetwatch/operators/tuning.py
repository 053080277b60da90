"""Fitting rule thresholds from archived readings.

There is no ground-truth label for drowsiness in the archive, but drowsy spells push several
signals over their limits together. For each numeric rule the label is therefore taken from
the *other* rules: a reading counts as drowsy when at least ``min_other_rules`` of the other
standard rules fire, and as alert when none does (the ambiguous middle is left out). The fitted
threshold is the cut on the rule's own signal that best separates the two groups, measured by
Youden's J = true-positive rate - false-positive rate, keeping the rule's direction.

The work is one pass that builds a histogram per (rule, value, label); the search over cuts is
a running sum over each rule's histogram, which holds one row per distinct signal value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.functions.rules import STANDARD_RULES
from fleetwatch.schemas import TABLE_NAME_OF_WIRE


def fit_thresholds(archive: DataFrame, rules=STANDARD_RULES, min_other_rules: int = 2) -> DataFrame:
    """One row per numeric rule: current and fitted threshold with its TPR, FPR and J."""
    table_rules = [(r, F.col(TABLE_NAME_OF_WIRE[r.wire_field])) for r in rules]
    fired = {r.rule_id: r.predicate(c).cast("int") for r, c in table_rules}
    total = sum(list(fired.values())[1:], list(fired.values())[0])
    numeric = [(r, c) for r, c in table_rules if r.comparison != "is true"]
    entries = []
    for r, c in numeric:
        others = total - fired[r.rule_id]
        label = F.when(others >= min_other_rules, F.lit(1)).when(others == 0, F.lit(0))
        entries.append(F.struct(F.lit(r.rule_id).alias("rule_id"), c.alias("value"), label.alias("drowsy")))
    points = archive.select(F.inline(F.array(*entries))).filter(
        F.col("value").isNotNull() & F.col("drowsy").isNotNull()
    )
    hist = points.groupBy("rule_id", "value").agg(
        F.count_if(F.col("drowsy") == 1).alias("d"), F.count_if(F.col("drowsy") == 0).alias("a")
    )
    per_rule = Window.partitionBy("rule_id")
    asc = Window.partitionBy("rule_id").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    hist = (
        hist.withColumn("d_total", F.sum("d").over(per_rule))
        .withColumn("a_total", F.sum("a").over(per_rule))
        .withColumn("d_le", F.sum("d").over(asc))
        .withColumn("a_le", F.sum("a").over(asc))
    )
    meta = archive.sparkSession.createDataFrame(
        [(r.rule_id, r.wire_field, r.comparison, r.threshold) for r, _ in numeric],
        "rule_id string, wire_field string, comparison string, current_threshold decimal(38,9)",
    )
    scored = hist.join(F.broadcast(meta), "rule_id")
    # Rows flagged by a cut c: "> c" flags values above c; "<= c" flags values up to c;
    # "< c" flags values below c, so the cut is placed just above a value by using the next value.
    cmp = F.col("comparison")
    d_hit = F.when(cmp == ">", F.col("d_total") - F.col("d_le")).otherwise(F.col("d_le"))
    a_hit = F.when(cmp == ">", F.col("a_total") - F.col("a_le")).otherwise(F.col("a_le"))
    nxt = F.lead("value").over(Window.partitionBy("rule_id").orderBy("value"))
    cut = F.when(cmp == "<", nxt).otherwise(F.col("value"))
    scored = scored.select(
        "rule_id",
        "wire_field",
        "comparison",
        "current_threshold",
        cut.alias("fitted_threshold"),
        F.try_divide(d_hit, F.col("d_total")).alias("tpr"),
        F.try_divide(a_hit, F.col("a_total")).alias("fpr"),
        F.col("d_total").alias("drowsy_rows"),
        F.col("a_total").alias("alert_rows"),
    ).filter(F.col("fitted_threshold").isNotNull())
    scored = scored.withColumn("youden_j", F.col("tpr") - F.col("fpr"))
    best = Window.partitionBy("rule_id").orderBy(
        F.col("youden_j").desc(), F.abs(F.col("fitted_threshold") - F.col("current_threshold")).asc()
    )
    return (
        scored.withColumn("_rank", F.row_number().over(best))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
        .select(
            "rule_id",
            "wire_field",
            "comparison",
            "current_threshold",
            F.col("fitted_threshold").cast("decimal(38,9)").alias("fitted_threshold"),
            "tpr",
            "fpr",
            "youden_j",
            "drowsy_rows",
            "alert_rows",
        )
    )


def fitted_rules_table(fitted: DataFrame, settings: DataFrame) -> DataFrame:
    """The settings table with numeric thresholds replaced by fitted ones (flags unchanged)."""
    f = fitted.select("rule_id", F.col("fitted_threshold").alias("_fit"))
    joined = settings.join(f, "rule_id", "left")
    return joined.select(
        "rule_id",
        "wire_field",
        "comparison",
        F.coalesce("_fit", "threshold").alias("threshold"),
        "enabled",
        "description",
    )
