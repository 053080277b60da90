"""Work on the live job's tables besides the stream: backfill, repair, compaction and erasure.

Messages enter the tables through the job's own ingest query: :func:`add_missed_messages` and
:func:`repair_rejects` put them into its backlog, and the running job, or its next run, takes them in. So a
message that reaches the job both ways is stored once, whichever comes first.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.operators.history import repaired_plate
from fleetwatch.operators.repair import repaired_messages
from fleetwatch.schemas import ENVELOPE
from fleetwatch.sources import live_tables, sinks
from fleetwatch.streaming.branches import BACKFILL, REPAIR
from fleetwatch.streaming.job import SEEN, run_stream_job
from fleetwatch.streaming.job_settings import StreamJobSettings

#: Tables with a plate in each row.
PLATE_TABLES = ["decoded", "vehicle", "alarm", "alarm_counts", "escalations", "call_order"]


def _not_seen(spark: SparkSession, settings: StreamJobSettings, messages: DataFrame, repaired: bool) -> DataFrame:
    """Messages whose ids the job has not taken in, which spares the backlog the others."""
    if not sinks.table_exists(spark, settings.table("seen")):
        return messages
    seen = spark.read.schema(f"{SEEN}, hour long").parquet(settings.table("seen")).filter(F.col("repaired") == repaired).select("message_id")
    return messages.join(seen, "message_id", "left_anti")


def _add(spark: SparkSession, settings: StreamJobSettings, messages: DataFrame, origin: str) -> None:
    missed = _not_seen(spark, settings, messages.select(*ENVELOPE.fieldNames()), origin == REPAIR)
    live_tables.add_part(missed.select(*ENVELOPE.fieldNames(), F.lit(origin).alias("origin")), settings.table("backlog"))


def add_missed_messages(spark: SparkSession, settings: StreamJobSettings, messages: DataFrame) -> None:
    """Hand the live job all ``messages`` that it has not stored, such as those of an outage.

    They are archived and notified like others, but not counted in the live windows, whose time is over:
    :func:`fleetwatch.streaming.reconcile.reconcile_escalations` sends the severe alerts they call for.
    """
    _add(spark, settings, messages, BACKFILL)


def repair_rejects(spark: SparkSession, settings: StreamJobSettings) -> None:
    """Hand the live job the repaired form of quarantined messages, then take these out of quarantine.

    Stopped in between, it leaves them in both places, and the next run finishes the work.
    """
    rejects = sinks.read_table(spark, settings.table("rejects"), ENVELOPE)
    repaired = repaired_messages(rejects)
    _add(spark, settings, repaired, REPAIR)
    live_tables.remove_rows(spark, settings.table("rejects"), repaired.select("message_id"))


def erase_plate(spark: SparkSession, settings: StreamJobSettings, plate: str) -> None:
    """Erase a vehicle, in whatever spelling, from all tables the job keeps in folders. Stop the job before, and start it again after.

    Rejected messages go if their bytes hold the plate as given. The ids of erased messages stay, so a copy
    delivered later does not bring them back. Topics belong to their subscribers and are left alone. The replaced
    files are set aside in each table's ``_replaced`` folder: delete these to complete the erasure.
    """
    if not all(sinks.is_path(settings.table(name)) for name in PLATE_TABLES):
        raise ValueError("named tables are erased by the means of their catalog")
    # Nothing must wait in the decoded messages for outputs that have not read them yet.
    run_stream_job(spark, dataclasses.replace(settings, trigger={"availableNow": True}))
    for name in PLATE_TABLES:
        live_tables.remove_rows(spark, settings.table(name), repaired_plate(F.col("Matricula")) == plate)
    for name in ("decoded", "rejects"):
        live_tables.remove_rows(spark, settings.table(name), F.contains(F.col("data"), F.encode(F.lit(plate), "UTF-8")))
    live_tables.remove_rows(spark, settings.table("backlog"), F.lit(True))
