"""A drowsiness model learned from readings that people have judged.

The model is a logistic regression on each signal's distance from its rule's limit and on the rules
themselves, so it starts from what the fixed rules know and weighs it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.operators.alarms import archive_rules

#: Groups of vehicles; each is scored by a model that learned from the others.
FOLDS = 5
#: Larger distances from a limit count as this, since signals hold impossible values.
MAX_DISTANCE = 100


def points(judged: DataFrame) -> DataFrame:
    """``label_id, fold, label, rules, features`` of readings with the archive columns and ``drowsy``.

    A missing signal counts as being at its limit, with its rule not broken.
    """
    rules = archive_rules()
    broken = [r.predicate().cast("double") for r in rules]
    limits = [(F.col(r.wire_field) - F.lit(r.threshold)).cast("double") for r in rules if r.threshold is not None]
    distances = [F.coalesce(F.greatest(F.least(d, F.lit(MAX_DISTANCE)), F.lit(-MAX_DISTANCE)), F.lit(0.0)).cast("double") for d in limits]
    return judged.select(
        "label_id",
        F.pmod(F.xxhash64("Matricula"), F.lit(FOLDS)).cast("int").alias("fold"),
        F.col("drowsy").cast("double").alias("label"),
        (sum(broken[1:], broken[0]) / len(rules)).alias("rules"),
        array_to_vector(F.array(*broken, *distances)).alias("features"),
    )


def fit(known: DataFrame) -> LogisticRegressionModel | None:
    """The model learned from all judged points, or none if they are not of both kinds."""
    known = known.filter("label IS NOT NULL")
    if known.select("label").distinct().count() < 2:
        return None
    return LogisticRegression(regParam=0.01, maxIter=50).fit(known)


def score(model: LogisticRegressionModel | None, readings: DataFrame) -> DataFrame:
    """``label_id, score``, from 0 to 1. Without a model the score is the share of rules that are broken."""
    if model is None:
        return readings.select("label_id", F.col("rules").alias("score"))
    return model.transform(readings).select("label_id", F.get(vector_to_array("probability"), F.lit(1)).alias("score"))


def scores_of_new_vehicles(known: DataFrame) -> DataFrame:
    """Scores of all points, each from a model that has seen no reading of the same plate."""
    parts = [score(fit(known.filter(F.col("fold") != fold)), known.filter(F.col("fold") == fold)) for fold in range(FOLDS)]
    return reduce(DataFrame.unionByName, parts)
