"""Settings of the live job, shared by the job and by what watches and maintains its tables."""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from fleetwatch.functions.rules import STANDARD_RULES
from fleetwatch.streaming import branches


@dataclass
class StreamJobSettings:
    """Where the job reads and writes, and its thresholds."""

    source: str  # folder the message files arrive in
    output_root: str  # folder holding the output tables and topics
    checkpoint_root: str  # shared folder for the per-output checkpoints
    tables: dict = field(default_factory=dict)  # catalog names of outputs that are no folders, such as {"vehicle": "fleet.vehicle"}
    source_pattern: str | None = None  # only files with this name pattern
    source_format: str = "parquet"  # "kafka" to read from Kafka (connection in source_options)
    source_options: dict = field(default_factory=dict)
    topic_format: str = "parquet"  # "kafka" to publish to Kafka
    topic_options: dict = field(default_factory=dict)
    rules: tuple = STANDARD_RULES
    window: str = branches.WINDOW
    delay: str = branches.DELAY
    min_count: int = 3
    trigger: dict = field(default_factory=lambda: {"availableNow": True})

    def table(self, name: str) -> str:
        return self.tables.get(name) or os.path.join(self.output_root, name)

    def checkpoint(self, name: str) -> str:
        return os.path.join(self.checkpoint_root, name)
