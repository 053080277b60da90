"""Per-vehicle pulse baselines learnt from the archive, and readings far outside them.

The baseline is one aggregate row per plate. The join of readings to baselines is an equi-join
on the plate: Spark's adaptive execution measures the baseline side at run time and broadcasts
it only when it is small enough; otherwise the join shuffles, and the skew-join rule splits the
partition of a hot plate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pulse_baselines(archive: DataFrame, min_rows: int = 30) -> DataFrame:
    """Mean and population standard deviation of pulse per plate (archive rows as they are)."""
    rows = archive.filter(F.col("Matricula").isNotNull() & F.col("Pulsacion").isNotNull())
    stats = rows.groupBy("Matricula").agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg(F.col("Pulsacion").cast("double")).alias("baseline_mean"),
        F.stddev_pop(F.col("Pulsacion").cast("double")).alias("baseline_sd"),
    )
    return stats.filter((F.col("_n") >= min_rows) & (F.col("baseline_sd") > 0)).select(
        "Matricula", "baseline_mean", "baseline_sd"
    )


def pulse_baseline_deviation(readings: DataFrame, baselines: DataFrame, z_limit: float = 3.0) -> DataFrame:
    """Readings whose pulse is more than ``z_limit`` standard deviations from the plate's mean."""
    scored = readings.filter(F.col("Pulsacion").isNotNull()).join(baselines, "Matricula", "inner")
    z = (F.col("Pulsacion").cast("double") - F.col("baseline_mean")) / F.col("baseline_sd")
    out = scored.select("message_id", "Matricula", "Pulsacion", "baseline_mean", "baseline_sd", z.alias("z"))
    return out.filter(F.abs(F.col("z")) > z_limit)
