"""Schemas of the telemetry data: the message envelope, the wire reading and the archive table.

A reading travels as a JSON object whose keys use the *wire* spelling. The archive tables store
the same nine values under the *table* spelling, where four names differ only in case. Keeping
both spellings explicit matters: JSON key lookup is case-sensitive, so parsing with the table
spelling would silently null four of the seven rule inputs.
"""

from __future__ import annotations

from pyspark.sql import types as T

DECIMAL = T.DecimalType(38, 9)

# The message envelope as the broker delivers it.
ENVELOPE = T.StructType(
    [
        T.StructField("message_id", T.LongType(), True),
        T.StructField("publish_time", T.TimestampType(), True),
        T.StructField("data", T.BinaryType(), True),
    ]
)

# Wire keys of a reading and their kinds, in wire order.
# kind: "string" (JSON string), "number" (JSON number or a string holding one), "flag" (JSON boolean).
WIRE_FIELDS: list[tuple[str, str]] = [
    ("Matricula", "string"),
    ("TimeStamp", "string"),
    ("Pulsacion", "number"),
    ("Tension_arterial", "number"),
    ("Inclinacion_cabeza", "number"),
    ("Parpadeo", "number"),
    ("Tiempo_conduccion", "number"),
    ("Cambios_velocidad", "flag"),
    ("Correcciones_volante", "flag"),
]
WIRE_NAMES = [name for name, _ in WIRE_FIELDS]

# Archive column name for each wire key (four differ in case only).
TABLE_NAME_OF_WIRE = {
    "Matricula": "Matricula",
    "TimeStamp": "TimeStamp",
    "Pulsacion": "Pulsacion",
    "Tension_arterial": "Tension_Arterial",
    "Inclinacion_cabeza": "Inclinacion_Cabeza",
    "Parpadeo": "Parpadeo",
    "Tiempo_conduccion": "Tiempo_conduccion",
    "Cambios_velocidad": "Cambios_Velocidad",
    "Correcciones_volante": "Correcciones_Volante",
}
WIRE_NAME_OF_TABLE = {v: k for k, v in TABLE_NAME_OF_WIRE.items()}

_SPARK_TYPE_OF_KIND = {"string": T.StringType(), "number": DECIMAL, "flag": T.BooleanType()}

# A parsed reading: envelope keys plus the nine wire fields (TimeStamp kept as the text sent).
READING = T.StructType(
    [
        T.StructField("message_id", T.LongType(), True),
        T.StructField("publish_time", T.TimestampType(), True),
    ]
    + [T.StructField(name, _SPARK_TYPE_OF_KIND[kind], True) for name, kind in WIRE_FIELDS]
)

# The archive table: table spelling, TimeStamp as a local date-time.
ARCHIVE = T.StructType(
    [
        T.StructField(
            TABLE_NAME_OF_WIRE[name],
            T.TimestampNTZType() if name == "TimeStamp" else _SPARK_TYPE_OF_KIND[kind],
            True,
        )
        for name, kind in WIRE_FIELDS
    ]
)
ARCHIVE_NAMES = [f.name for f in ARCHIVE.fields]

# Escalation rows: a count per plate and window.
ESCALATION = T.StructType(
    [
        T.StructField("Numero", T.LongType(), True),
        T.StructField("Matricula", T.StringType(), True),
        T.StructField("window_start", T.TimestampType(), True),
        T.StructField("window_end", T.TimestampType(), True),
    ]
)

# A notification as published to a topic: the JSON text of the payload.
NOTIFICATION = T.StructType([T.StructField("value", T.StringType(), True)])
