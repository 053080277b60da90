"""Rejected messages whose fault has a clear meaning, put right.

Read leniently: single quotes around texts where there are no double ones, the tokens ``NaN`` and
``Infinity`` for a missing number, one object wrapped in an array, flags sent as 1 or 0, and words where a
number belongs. What is still no valid reading then, such as a message cut short, is not repaired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.functions import decode
from fleetwatch.operators.readings import parse_readings
from fleetwatch.schemas import ENVELOPE

NOT_A_NUMBER = r"(?<![\w-])-?(?:NaN|Infinity)(?!\w)"


def repaired_messages(rejects: DataFrame) -> DataFrame:
    """Those rejected messages that can be put right, with payloads in the wire format."""
    text = rejects.selectExpr("message_id", "publish_time", "try_validate_utf8(CAST(data AS STRING)) AS sent").filter("sent IS NOT NULL")
    text = text.withColumn("sent", F.expr("if(contains(sent, '\"'), sent, translate(sent, '\\'', '\"'))"))
    text = text.withColumn("sent", F.expr(decode.outside_strings("sent", NOT_A_NUMBER, "null")))
    unwrapped = F.regexp_replace("sent", r"(?s)^\s*\[(\s*\{.*\}\s*)\]\s*\z", "$1")
    parsed = decode.decode_stages(text.select("message_id", "publish_time", F.encode(unwrapped, "UTF-8").alias("data")))
    objects = parsed.filter(f"{decode.SINGLE} AND {decode.CLOSED} AND {decode.is_object_sql()}")
    mended = objects.selectExpr("message_id", "publish_time", f"encode({decode.repaired_members_sql()}, 'UTF-8') AS data")
    return mended.join(parse_readings(mended, []).select("message_id"), "message_id", "left_semi").select(*ENVELOPE.fieldNames())
