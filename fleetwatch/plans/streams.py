"""Ready-to-run streaming jobs over a folder of tables, returning what they wrote.

Each job streams ``vehicle_messages`` from the folder (in file order), writes its outputs and
checkpoints into a fresh folder under the shared checkpoint directory, waits until the input
is consumed, and returns the output read back. Jobs that rehearse several micro-batches or
restarts replay the table in consecutive chunks of its delivery order.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetwatch.functions import payloads
from fleetwatch.functions.rules import alarm_filter
from fleetwatch.operators.outputs import publish_readings
from fleetwatch.operators.readings import archive_rows
from fleetwatch.plans.backfill import run_backfill
from fleetwatch.plans.jobs import MESSAGES, RULES_TABLE, archive, messages
from fleetwatch.schemas import ARCHIVE, ESCALATION, READING
from fleetwatch.session import scratch_path
from fleetwatch.sources import sinks
from fleetwatch.sources.messages import record_partitions, streamed_table_path, table_path
from fleetwatch.streaming import alerts, branches
from fleetwatch.streaming.job import (
    StreamJobSettings,
    main,
    output_counts,
    run_stream_job,
    start_ingest,
    start_windows,
    stream_decoded,
    table_sink,
    topic_sink,
)
from fleetwatch.streaming.replay import DeliveryReplay

ONCE = {"availableNow": True}
LAST_READING = T.StructType(
    [READING["Matricula"], READING["message_id"], READING["publish_time"]]
    + [f for f in READING.fields[2:] if f.name != "Matricula"]
    + [T.StructField("readings", T.LongType(), True)]
)


def job_settings(spark: SparkSession, folder: str, label: str, **kw) -> StreamJobSettings:
    root = scratch_path(spark, label)
    return StreamJobSettings(
        source=streamed_table_path(folder, MESSAGES),
        output_root=os.path.join(root, "out"),
        checkpoint_root=os.path.join(root, "checkpoints"),
        **kw,
    )


def drowsiness_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole live job over the message table as a stream; row count per output."""
    s = job_settings(spark, folder, "stream_job")
    run_stream_job(spark, s)
    return output_counts(spark, s)


def drowsiness_batch_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The same fan-out as one batch over the whole table; row count per output."""
    s = job_settings(spark, folder, "backfill")
    run_backfill(spark, messages(spark, folder), s, record_partitions(spark, table_path(folder, MESSAGES)))
    return output_counts(spark, s)


def archive_readings_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream readings into table ``vehicle`` (rejects quarantined alongside); read ``vehicle`` back."""
    s = job_settings(spark, folder, "archive_stream")
    _archive(spark, s)
    return sinks.read_table(spark, s.table("vehicle"), ARCHIVE)


def _archive(spark: SparkSession, s: StreamJobSettings) -> None:
    """Take in what has arrived, then archive the readings and quarantine the rejects."""
    start_ingest(spark, s).awaitTermination()
    rows = archive_rows(branches.readings_of(stream_decoded(spark, s)))
    rejects = branches.rejects_of(stream_decoded(spark, s))
    written = [table_sink(df, s, name) for df, name in ((rows, "vehicle"), (rejects, "rejects"))]
    for query in written:
        query.awaitTermination()


def alarm_notifications_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream alarm notifications to topic ``alarmas`` and alarms to table ``alarm``; read the topic back."""
    s = job_settings(spark, folder, "alarm_stream")
    start_ingest(spark, s).awaitTermination()
    alarms = branches.readings_of(stream_decoded(spark, s)).filter(alarm_filter(s.rules))
    q1 = topic_sink(alarms.select(payloads.alarm_payload().alias("value")), s, "alarmas", "alarmas")
    q2 = table_sink(archive_rows(alarms), s, "alarm")
    q1.awaitTermination()
    q2.awaitTermination()
    return sinks.read_topic(spark, s.table("alarmas"))


def escalations_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Windowed escalations as a stream, published to ``alarmas_top``; the escalation rows read back."""
    s = job_settings(spark, folder, "escalation_stream")
    start_ingest(spark, s).awaitTermination()
    start_windows(spark, s).awaitTermination()
    return sinks.read_table(spark, s.table("escalations"), ESCALATION)


def escalations_early_alert(spark: SparkSession, folder: str) -> DataFrame:
    """One alert per (plate, window) as soon as it reaches three alarms; the alerts read back."""
    s = job_settings(spark, folder, "early_alert")
    start_ingest(spark, s).awaitTermination()
    counts = branches.stream_window_counts_updates(branches.readings_of(stream_decoded(spark, s)))
    alerts.start_early_alerts(spark, counts, s.table("early_alerts"), s.checkpoint("early_alerts"), ONCE).awaitTermination()
    topic_sink(alerts.early_alert_payloads(spark, s.table("early_alerts")), s, "alarmas_top_early", "early_topic").awaitTermination()
    recorded = spark.read.schema(alerts.ALERT).parquet(s.table("early_alerts"))
    return recorded.select("Matricula", "window_start", "window_end")


def last_reading_per_plate(spark: SparkSession, folder: str) -> DataFrame:
    """Current-state table: each plate's latest reading and its reading count, upserted per micro-batch."""
    s = job_settings(spark, folder, "last_reading")
    start_ingest(spark, s).awaitTermination()
    q = alerts.start_current_state(
        spark, branches.latest_per_plate(branches.readings_of(stream_decoded(spark, s))), s.table("last_reading"),
        s.checkpoint("last_reading"), ONCE, ["Matricula"],
    )
    q.awaitTermination()
    return sinks.read_upserted(spark, s.table("last_reading"), ["Matricula"]).select(*LAST_READING.fieldNames())


def archive_in_chunks(spark: SparkSession, folder: str, chunks: int) -> StreamJobSettings:
    """Archive the table in ``chunks`` micro-batches, restarting the stream from its checkpoint after each."""
    root = scratch_path(spark, "restart")
    inbox = os.path.join(root, "inbox")
    replay = DeliveryReplay(spark, table_path(folder, MESSAGES), chunks)
    s = StreamJobSettings(os.path.join(inbox, "chunk-*"), os.path.join(root, "out"), os.path.join(root, "checkpoints"))
    for i in range(chunks):
        replay.write_chunk(i, inbox)
        _archive(spark, s)
    return s


def stream_restart_exactly_once(spark: SparkSession, folder: str, chunks: int = 5) -> DataFrame:
    """Deliver the table in chunks, restarting the archive stream from its checkpoint after each."""
    s = archive_in_chunks(spark, folder, chunks)
    return sinks.read_table(spark, s.table("vehicle"), ARCHIVE)


def rebuild_tables_by_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the reading archive through the live job into empty tables; both tables read back."""
    root = scratch_path(spark, "rebuild")
    s = StreamJobSettings(os.path.join(root, "inbox"), os.path.join(root, "out"), os.path.join(root, "checkpoints"))
    publish_readings(archive(spark, folder), s.source)
    run_stream_job(spark, s)
    return rebuilt_tables(spark, s)


def rebuilt_tables(spark: SparkSession, s: StreamJobSettings) -> DataFrame:
    """The rows of tables ``vehicle`` and ``alarm``, each with its ``table_name``."""
    vehicle, alarm = (
        sinks.read_table(spark, s.table(name), ARCHIVE).select(F.lit(name).alias("table_name"), *ARCHIVE.fieldNames()) for name in ("vehicle", "alarm")
    )
    return vehicle.unionByName(alarm)


def live_job_from_command_line(spark: SparkSession, folder: str) -> DataFrame:
    """The live job started by its command line, with rules from a table and outputs in named tables; both read back."""
    root = scratch_path(spark, "command-line")
    database = f"fleet_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{root}/tables'")
    tables = {name: f"{database}.{name}" for name in ("vehicle", "alarm")}
    s = StreamJobSettings(streamed_table_path(folder, MESSAGES), f"{root}/out", f"{root}/checkpoints", tables)
    main([
        "--source", s.source, "--rules-table", table_path(folder, RULES_TABLE),
        "--output-root", s.output_root, "--checkpoint-root", s.checkpoint_root,
        "--vehicle-table", tables["vehicle"], "--alarm-table", tables["alarm"],
    ])
    return rebuilt_tables(spark, s)
