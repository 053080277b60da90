"""fleetwatch: drowsy-driver detection on vehicle telemetry with Apache Spark.

Operators work on DataFrames and run the same way in batch and in Structured Streaming;
``fleetwatch.plans`` holds ready-to-run jobs and ``fleetwatch.streaming.job`` the live job.
"""

__version__ = "0.1.0"
