"""The live job's fan-out, run once as a batch over a whole message table.

Used for backfill and reprocessing: every window is complete, nothing waits for a watermark
and no late row is dropped. It writes the same five outputs as the stream, to the same layout,
so :func:`fleetwatch.streaming.job.output_counts` reads either.

The decoded and deduplicated messages are computed once and written to a scratch folder, then
each output is derived from that one copy instead of re-reading and re-parsing the source five
times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.functions import payloads
from fleetwatch.functions.rules import STANDARD_RULES, any_rule
from fleetwatch.operators.readings import archive_rows, dedupe_redeliveries
from fleetwatch.operators.windows import escalations, window_counts
from fleetwatch.session import scratch_path
from fleetwatch.sources import sinks
from fleetwatch.streaming.branches import BACKFILL, decoded_rows, readings_of, rejects_of
from fleetwatch.streaming.job import StreamJobSettings


def run_backfill(spark: SparkSession, messages: DataFrame, settings: StreamJobSettings, partitions: int | None = None) -> None:
    """Write vehicle, alarm, rejects, and topics alarmas and alarmas_top for ``messages``, dealt over ``partitions`` by id."""
    decoded = sinks.materialize(
        spark,
        dedupe_redeliveries(decoded_rows(messages.withColumn("origin", F.lit(BACKFILL))), partitions),
        scratch_path(spark, "backfill"),
    )
    readings, rejects = readings_of(decoded), rejects_of(decoded)
    rules = settings.rules or STANDARD_RULES
    alarms = readings.filter(any_rule(rules))
    sinks.append_table(archive_rows(readings), settings.table("vehicle"))
    sinks.append_table(archive_rows(alarms), settings.table("alarm"))
    sinks.append_table(rejects, settings.table("rejects"))
    sinks.publish_topic(alarms.select(payloads.alarm_payload().alias("value")), settings.table("alarmas"))
    counts = window_counts(readings, condition=any_rule(rules), size=settings.window)
    escalated = escalations(counts, settings.min_count)
    sinks.append_table(escalated, settings.table("escalations"))
    sinks.publish_topic(escalated.select(payloads.escalation_payload().alias("value")), settings.table("alarmas_top"))
