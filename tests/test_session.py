"""Session helpers: shuffle sizing and the shared checkpoint folder."""

import os

from fleetwatch.session import ensure_checkpoint_dir, input_bytes, scratch_path, size_shuffles


def test_shuffles_sized_from_input(spark, odd_dir):
    before = {k: spark.conf.get(k, None) for k in (
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
        "spark.sql.files.maxPartitionBytes",
    )}
    try:
        size = input_bytes(spark, os.path.join(odd_dir, "vehicle_messages.parquet"))
        assert size > 0
        assert size_shuffles(spark, 10 * (128 << 20)) == max(10, spark.sparkContext.defaultParallelism)
        assert size_shuffles(spark, 1) == spark.sparkContext.defaultParallelism
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_scratch_paths_are_fresh_and_under_the_checkpoint_dir(spark):
    base = ensure_checkpoint_dir(spark)
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(base) and not os.path.exists(a)
