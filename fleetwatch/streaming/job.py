"""The live drowsiness job: one message stream fanned out to tables and topics.

    messages, backlog -> decoded (each message once: outcome + typed fields, raw bytes for rejects)
                          -> readings -> table vehicle
                                      -> alarms -> table alarm
                                                -> topic alarmas
                                      -> alarms per plate and closed 60 s window -> table alarm_counts
                                           -> >= 3 alarms -> table escalations, topic alarmas_top
                                           -> the ten plates with most alarms -> table call_order
                          -> rejects  -> quarantine table

The raw stream is decoded once, by the ingest query, which takes in each message id once; every output
streams from the ``decoded`` table. Messages that other jobs want in the live tables, such as a backfill,
go through the same query by way of the ``backlog`` folder (:mod:`fleetwatch.streaming.upkeep`), so only one
writer decides what is new. Each query has its own checkpoint and is exactly-once on its own: tables in
folders are live tables (:mod:`fleetwatch.sources.live_tables`), which a micro-batch enters once, and a restart
resumes each query from its checkpoint. Sources, sinks and thresholds are settings; run it with
``python -m fleetwatch.streaming.job --help``.
"""

from __future__ import annotations

import argparse
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetwatch.functions import payloads
from fleetwatch.functions.rules import STANDARD_RULES, alarm_filter, rules_from_table
from fleetwatch.operators.readings import archive_rows
from fleetwatch.operators.windows import most_alarms
from fleetwatch.schemas import ARCHIVE, ENVELOPE, ESCALATION
from fleetwatch.sources import live_tables, sinks
from fleetwatch.sources.sinks import topic_rows
from fleetwatch.streaming import branches
from fleetwatch.streaming.branches import DECODED, LIVE, REPAIR
from fleetwatch.streaming.job_settings import StreamJobSettings
from fleetwatch.streaming.replay import stream_messages
from fleetwatch.streaming.silence import SILENCE_SECONDS, watch_for_silence

OUTPUTS = ["vehicle", "alarm", "alarmas", "rejects", "alarmas_top"]


def _unique(name: str) -> str:
    """A query name for monitoring; active queries of one session need distinct names."""
    return f"{name}-{uuid.uuid4().hex[:8]}"


def file_sink(df: DataFrame, target: str, checkpoint: str, trigger: dict, name: str) -> StreamingQuery:
    """Append a stream to a Parquet folder or a named table (created if absent), exactly once.

    The sink's metadata log commits each batch.
    """
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .queryName(_unique(name))
        .trigger(**trigger)
    )
    return writer.start(target) if sinks.is_path(target) else writer.toTable(target)


def table_sink(df: DataFrame, settings: StreamJobSettings, name: str) -> StreamingQuery:
    """Append a stream to one of the job's tables: a live table in a folder, or a named table."""
    target = settings.table(name)
    if not sinks.is_path(target):
        return file_sink(df, target, settings.checkpoint(name), settings.trigger, name)
    return each_batch(df, lambda batch, batch_id: live_tables.append_batch(batch, target, batch_id), settings, name)


def each_batch(df: DataFrame, handle: Callable[[DataFrame, int], None], settings: StreamJobSettings, name: str) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(handle).option("checkpointLocation", settings.checkpoint(name))
    return writer.queryName(_unique(name)).trigger(**settings.trigger).start()


def topic_sink(df: DataFrame, settings: StreamJobSettings, topic: str, name: str) -> StreamingQuery:
    """Publish the ``value`` payloads of a stream to a topic (Kafka, or a file-backed topic folder)."""
    out = df.select(topic_rows(F.col("value")))
    if settings.topic_format == "kafka":
        writer = out.writeStream.format("kafka").options(**settings.topic_options).option("topic", topic)
    else:
        writer = out.writeStream.format(settings.topic_format).option("path", settings.table(topic))
    return (
        writer.outputMode("append")
        .option("checkpointLocation", settings.checkpoint(name))
        .queryName(_unique(name))
        .trigger(**settings.trigger)
        .start()
    )


def _source(spark: SparkSession, settings: StreamJobSettings) -> DataFrame:
    return stream_messages(
        spark, settings.source, settings.source_pattern, settings.source_format, options=settings.source_options
    )


BACKLOG = T.StructType([*ENVELOPE.fields, T.StructField("origin", T.StringType(), True)])
#: Files of the backlog that one micro-batch takes in.
BACKLOG_FILES = 1000

SEEN = "message_id long, repaired boolean"


def start_ingest(spark: SparkSession, settings: StreamJobSettings) -> StreamingQuery:
    """Decode the messages of the source and the backlog once, each message id into the ``decoded`` table once.

    A copy is recognised however late it comes, by the ids kept for its hour of publication, which it
    shares with the first. The repaired form of a rejected message counts as a message of its own.
    Copies go before the rest is decoded, which also deals a few large files over all cores.
    """
    s = settings
    decoded, seen = s.table("decoded"), s.table("seen")

    def take_in(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        keyed = batch.withColumns({"repaired": F.col("origin") == REPAIR, "hour": branches.publish_hour()})
        # Read from one column first, which costs less than keeping whole messages to read them twice.
        hours = {f"hour={row.hour}" for row in keyed.select("hour").distinct().collect()}
        known = live_tables.read_folders(session, seen, hours, SEEN)
        incoming = keyed.dropDuplicates(["message_id", "repaired"])
        new = incoming.join(known, sinks.key_match(incoming, known, ["message_id", "repaired"]), "left_anti")
        rows = branches.decoded_rows(new.select(*BACKLOG.fieldNames()))
        live_tables.append_batch(rows.select(*DECODED.fieldNames()), decoded, batch_id)
        # The ids follow the rows. If this is cut short, the micro-batch is run again and finds its rows in place.
        added = live_tables.read_batch(session, decoded, batch_id, DECODED)
        ids = added.select("message_id", (F.col("origin") == REPAIR).alias("repaired"), branches.publish_hour().alias("hour"))
        # Few files an hour, however many tasks took the messages in.
        ids.hint("rebalance", "hour").write.partitionBy("hour").mode("append").parquet(seen)

    backlog = spark.readStream.schema(BACKLOG).option("maxFilesPerTrigger", BACKLOG_FILES).parquet(f"{s.table('backlog')}/{live_tables.AS_WRITTEN}")
    messages = _source(spark, s).withColumn("origin", F.lit(LIVE)).unionByName(backlog)
    return each_batch(messages, take_in, s, "decoded")


def stream_decoded(spark: SparkSession, settings: StreamJobSettings) -> DataFrame:
    """The rows of the ``decoded`` table as a stream. It may start before the table does."""
    return spark.readStream.schema(DECODED).parquet(f"{settings.table('decoded')}/{live_tables.AS_WRITTEN}")


def start_windows(spark: SparkSession, settings: StreamJobSettings) -> StreamingQuery:
    """Count alarms per plate and window; when a window closes, store its counts, escalate and rank.

    Time also moves on by the ticks of the ``clock`` folder, which stand in for messages when none arrive.
    Messages from the backlog are not counted: they are late, and newer ones would close open windows.
    """
    s = settings
    readings = branches.readings_of(stream_decoded(spark, s).filter(F.col("origin") == LIVE))
    clock = spark.readStream.schema(branches.TICK).parquet(f"{s.checkpoint('clock')}/*")
    counts = branches.closed_window_counts(readings, clock, s.rules, s.window, s.delay)

    def close(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        live_tables.append_batch(batch, s.table("alarm_counts"), batch_id)
        closed = live_tables.read_batch(session, s.table("alarm_counts"), batch_id, ESCALATION)
        escalated = closed.filter(F.col("Numero") >= s.min_count)
        live_tables.append_batch(escalated, s.table("escalations"), batch_id)
        publish_batch(escalated.select(payloads.escalation_payload().alias("value")), s, "alarmas_top", batch_id)
        live_tables.append_batch(most_alarms(closed), s.table("call_order"), batch_id)

    return each_batch(counts, close, s, "escalations")


def publish_batch(notifications: DataFrame, settings: StreamJobSettings, topic: str, batch_id: int) -> None:
    """Send the payloads of a micro-batch: once to a topic in a folder, at least once to Kafka."""
    if settings.topic_format == "kafka":
        sinks.publish_topic(notifications, topic, "kafka", settings.topic_options)
    else:
        live_tables.append_batch(notifications.select(topic_rows(F.col("value"))), settings.table(topic), batch_id, settings.topic_format)


def start_outputs(spark: SparkSession, settings: StreamJobSettings) -> dict[str, StreamingQuery]:
    """Start the outputs that stream from the ``decoded`` table."""
    s = settings

    def readings() -> DataFrame:
        return branches.readings_of(stream_decoded(spark, s))

    def alarms() -> DataFrame:
        return readings().filter(alarm_filter(s.rules))

    return {
        "vehicle": table_sink(archive_rows(readings()), s, "vehicle"),
        "alarm": table_sink(archive_rows(alarms()), s, "alarm"),
        "alarmas": topic_sink(alarms().select(payloads.alarm_payload().alias("value")), s, "alarmas", "alarmas"),
        "rejects": table_sink(branches.rejects_of(stream_decoded(spark, s)), s, "rejects"),
        "escalations": start_windows(spark, s),
    }


def run_stream_job(spark: SparkSession, settings: StreamJobSettings) -> dict[str, StreamingQuery]:
    """Run all queries. With an ``availableNow`` trigger this returns once the input is consumed.

    The outputs stream from what the ingest query has taken in, so with such a trigger they run after it;
    with a processing-time trigger all run continuously.
    """
    finite = "availableNow" in settings.trigger or "once" in settings.trigger
    queries = {"decoded": start_ingest(spark, settings)}
    if finite:
        queries["decoded"].awaitTermination()
    queries.update(start_outputs(spark, settings))
    if finite:
        for query in queries.values():
            query.awaitTermination()
    return queries


def output_counts(spark: SparkSession, settings: StreamJobSettings) -> DataFrame:
    """Row count of each output after a run (one row per output), computed by Spark."""
    frames = {
        "vehicle": sinks.read_table(spark, settings.table("vehicle"), ARCHIVE),
        "alarm": sinks.read_table(spark, settings.table("alarm"), ARCHIVE),
        "alarmas": spark.read.schema("value binary").parquet(settings.table("alarmas")),
        "rejects": sinks.read_table(spark, settings.table("rejects"), ENVELOPE),
        "alarmas_top": sinks.read_table(spark, settings.table("alarmas_top"), "value binary"),
    }
    parts = [frames[n].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("output"), "row_count") for n in OUTPUTS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run the drowsiness streaming job.")
    parser.add_argument("--source", default="", help="folder the message files arrive in (not used with kafka)")
    parser.add_argument("--source-format", default="parquet", help="kafka, or a file format")
    parser.add_argument("--source-option", action="append", default=[], metavar="KEY=VALUE", help="such as subscribe=readings")
    parser.add_argument("--topic-format", default="parquet", help="kafka, or a file format")
    parser.add_argument("--topic-option", action="append", default=[], metavar="KEY=VALUE")
    parser.add_argument("--rules-table", default=None, help="table or Parquet folder of alarm rules; default: the standard rules")
    parser.add_argument("--source-pattern", default=None, help="file name pattern within the folder")
    parser.add_argument("--output-root", required=True)
    parser.add_argument("--vehicle-table", default=None, help="catalog table for readings; default: a folder under the output root")
    parser.add_argument("--alarm-table", default=None, help="catalog table for alarms; default: a folder under the output root")
    parser.add_argument("--checkpoint-root", required=True)
    parser.add_argument("--window", default=branches.WINDOW)
    parser.add_argument("--delay", default=branches.DELAY)
    parser.add_argument("--min-count", type=int, default=3)
    parser.add_argument("--processing-time", default=None, help="e.g. '10 seconds'; default: consume what is there and stop")
    parser.add_argument("--silence", type=float, default=SILENCE_SECONDS, help="seconds without a message after which open windows close")
    parser.add_argument(
        "--shuffle-partitions", type=int, default=None,
        help="state and shuffle partitions; fixed in the checkpoints at the first start, so size it for the cluster",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("fleetwatch-stream").getOrCreate()
    if args.shuffle_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(args.shuffle_partitions))
    trigger = {"processingTime": args.processing_time} if args.processing_time else {"availableNow": True}
    settings = StreamJobSettings(
        source=args.source,
        source_pattern=args.source_pattern,
        output_root=args.output_root,
        tables={"vehicle": args.vehicle_table, "alarm": args.alarm_table},
        checkpoint_root=args.checkpoint_root,
        window=args.window,
        delay=args.delay,
        min_count=args.min_count,
        trigger=trigger,
        source_format=args.source_format,
        source_options=dict(option.split("=", 1) for option in args.source_option),
        topic_format=args.topic_format,
        topic_options=dict(option.split("=", 1) for option in args.topic_option),
        rules=rules_from_table(sinks.read_table(spark, args.rules_table)) if args.rules_table else STANDARD_RULES,
    )
    queries = run_stream_job(spark, settings)
    if "processingTime" in trigger:
        watch_for_silence(spark, queries, settings, args.silence)
    for q in queries.values():
        q.stop()


if __name__ == "__main__":
    main()
