"""Run one ready-made job over a folder of tables and write or show its result.

    python -m fleetwatch.plans escalations /data/tables --output /reports/escalations
    python -m fleetwatch.plans --list
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from fleetwatch.plans import jobs, streams, upkeep
from fleetwatch.session import ensure_checkpoint_dir, input_bytes, size_shuffles
from fleetwatch.sources.messages import table_path


# Inputs and steps shared by the jobs rather than jobs of their own.
INPUTS = {"messages", "decoded", "readings", "alarms", "archive", "job_settings", "archive_in_chunks"}
# Jobs whose function name differs from the job name (to avoid shadowing an import).
ALIASES = {"read_messages_job": "read_messages"}


def available() -> dict:
    """Jobs by name: every public function of the job modules taking (spark, folder)."""
    found = {}
    for module in (jobs, streams, upkeep):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (
                fn.__module__ == module.__name__
                and not name.startswith("_")
                and name not in INPUTS
                and params[:2] == ["spark", "folder"]
            ):
                found[ALIASES.get(name, name)] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    registry = available()
    parser = argparse.ArgumentParser(description="Run a fleetwatch job over a folder of <table>.parquet files.")
    parser.add_argument("job", nargs="?", choices=sorted(registry))
    parser.add_argument("folder", nargs="?", help="folder holding vehicle_messages.parquet, reading_archive.parquet, ...")
    parser.add_argument("--output", help="write the result here as Parquet (default: show the first rows)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return
    spark = SparkSession.builder.appName(f"fleetwatch-{args.job}").getOrCreate()
    ensure_checkpoint_dir(spark)
    # Size shuffles from the largest input, the message table, before planning the job.
    size_shuffles(spark, input_bytes(spark, table_path(args.folder, jobs.MESSAGES)))
    result = registry[args.job](spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
