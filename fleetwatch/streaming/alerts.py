"""Stream outputs that are maintained with ``foreachBatch``: early alerts and current state.

Both keep a small keyed table. Each micro-batch merges into it with an anti-join (insert if
absent) or a versioned append (keyed upsert, resolved when read), so replaying a micro-batch
after a failure leaves the table's contents as they were: the merge is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetwatch.functions import payloads
from fleetwatch.sources import sinks

ALERT_KEYS = ["Matricula", "window_start"]
ALERT_PARTITION = "window_hour"


def _hour(ts):
    """Hours since the epoch: the alerts table's partition, so lookups prune to recent hours."""
    return F.floor(F.unix_micros(ts) / F.lit(3_600_000_000))


ALERT = "Matricula string, window_start timestamp, window_end timestamp, Numero bigint, window_hour bigint"


def early_alert_batch(spark: SparkSession, alerts_table: str, min_count: int = 3):
    """A ``foreachBatch`` function: record each (plate, window) the first time it reaches ``min_count``.

    The input is update-mode window counts. A key whose count reached the bound earlier is
    already in the alerts table and is left out, so a replayed micro-batch adds nothing. The topic
    is fed from the table (:func:`early_alert_payloads`), so it repeats nothing either.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        reached = batch.filter(F.col("Numero") >= min_count).select(
            "Matricula", "window_start", "window_end", "Numero", _hour(F.col("window_start")).cast("bigint").alias(ALERT_PARTITION)
        )
        sinks.merge_new_keys(batch.sparkSession, reached, alerts_table, ALERT_KEYS, partition_col=ALERT_PARTITION, gather=True)

    return handle


def start_early_alerts(
    spark: SparkSession, counts: DataFrame, alerts_table: str, checkpoint: str, trigger: dict, min_count: int = 3
) -> StreamingQuery:
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(early_alert_batch(spark, alerts_table, min_count))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def early_alert_payloads(spark: SparkSession, alerts_table: str) -> DataFrame:
    """The notification of each recorded alert, as a stream."""
    return spark.readStream.schema(ALERT).parquet(alerts_table).select(payloads.escalation_payload().alias("value"))


def current_state_batch(spark: SparkSession, table: str, keys: list[str]):
    """A ``foreachBatch`` function upserting the rows of the batch, versioned by the batch id.

    Batch ids only grow, so the newest state of a key wins when the table is read with
    :func:`fleetwatch.sources.sinks.read_upserted`; a replayed batch writes the same version.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        sinks.upsert_by_key(spark, batch, table, keys, version=batch_id)

    return handle


def start_current_state(
    spark: SparkSession, latest: DataFrame, table: str, checkpoint: str, trigger: dict, keys: list[str]
) -> StreamingQuery:
    return (
        latest.writeStream.outputMode("update")
        .foreachBatch(current_state_batch(spark, table, keys))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
