"""The command lines: running a ready-made job, and the live streaming job."""

import os

from fleetwatch.plans import __main__ as plans_cli
from fleetwatch.plans import jobs
from fleetwatch.schemas import ARCHIVE
from fleetwatch.session import scratch_path
from fleetwatch.sources import sinks
from fleetwatch.streaming import job as stream_cli


def test_job_command_line_lists_and_runs_jobs(spark, odd_dir, capsys):
    names = set(plans_cli.available())
    assert {"escalations", "parse_readings", "drowsiness_stream_job", "read_messages", "trip_alarm_summary"} <= names
    assert not names & plans_cli.INPUTS
    plans_cli.main(["--list"])
    assert "escalations" in capsys.readouterr().out
    out = scratch_path(spark, "cli-top")
    plans_cli.main(["top_alarm_plates", odd_dir, "--output", out])
    assert spark.read.parquet(out).count() == 10


def test_stream_command_line_consumes_the_source(spark, odd_dir):
    root = scratch_path(spark, "cli-stream")
    stream_cli.main([
        "--source", odd_dir, "--source-pattern", "vehicle_messages.parquet",
        "--output-root", os.path.join(root, "out"), "--checkpoint-root", os.path.join(root, "ckpt"),
    ])
    vehicle = sinks.read_table(spark, os.path.join(root, "out", "vehicle"), ARCHIVE)
    assert vehicle.count() == jobs.parse_readings(spark, odd_dir).count()
