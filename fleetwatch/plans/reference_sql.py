"""The jobs' results stated as DuckDB SQL over the same tables (registered as views by name).

These are independent statements of what each job returns, written for a single-node SQL
engine; tests compare the Spark jobs with them. They are not used by the jobs themselves.

The message validation is restated with DuckDB's JSON functions. DuckDB accepts NaN and
Infinity number tokens, so every string literal is blanked first and any bare NaN/Infinity left
over marks the payload as not strict JSON.
"""

from __future__ import annotations

# Drowsiness rules R1-R7 over wire-spelled columns, each never NULL.
RULE_SQL = {
    "R1": "coalesce(Parpadeo > 17, false)",
    "R2": "coalesce(Inclinacion_cabeza > 15, false)",
    "R3": "coalesce(Tiempo_conduccion > 150, false)",
    "R4": "coalesce(Pulsacion <= 65, false)",
    "R5": "coalesce(Tension_arterial < 80, false)",
    "R6": "coalesce(Cambios_velocidad, false)",
    "R7": "coalesce(Correcciones_volante, false)",
}
ALARM_SQL = "(" + " OR ".join(RULE_SQL.values()) + ")"

_NUMBER_TYPES = "('UBIGINT', 'BIGINT', 'HUGEINT', 'UHUGEINT', 'DOUBLE')"
_STRINGS = ["Matricula", "TimeStamp"]
_NUMBERS = ["Pulsacion", "Tension_arterial", "Inclinacion_cabeza", "Parpadeo", "Tiempo_conduccion"]
_FLAGS = ["Cambios_velocidad", "Correcciones_volante"]
_WIRE = _STRINGS + _NUMBERS + _FLAGS


def _ok(name: str) -> str:
    t = f"json_type(j, '$.{name}')"
    base = f"{t} IS NULL OR {t} = 'NULL'"
    if name in _STRINGS:
        return f"({base} OR {t} = 'VARCHAR')"
    if name in _FLAGS:
        return f"({base} OR {t} = 'BOOLEAN')"
    return (
        f"({base} OR (({t} IN {_NUMBER_TYPES} OR {t} = 'VARCHAR') "
        f"AND try_cast(json_extract_string(j, '$.{name}') AS DECIMAL(38,9)) IS NOT NULL))"
    )


def _value(name: str) -> str:
    if name in _STRINGS:
        return f"json_extract_string(j, '$.{name}') AS {name}"
    if name in _FLAGS:
        return f"CAST(json_extract(j, '$.{name}') AS BOOLEAN) AS {name}"
    return f"try_cast(json_extract_string(j, '$.{name}') AS DECIMAL(38,9)) AS {name}"


# Every distinct message with its validation outcome (first failing check) and decoded text.
CHECKED_CTE = f"""
delivered AS (SELECT DISTINCT message_id, publish_time, data FROM vehicle_messages),
decoded AS (SELECT message_id, publish_time, data, try(decode(data)) AS s FROM delivered),
strict AS (
  SELECT *, CASE WHEN s IS NOT NULL AND json_valid(s)
                  AND NOT regexp_matches(regexp_replace(s, '"(\\\\.|[^"\\\\])*"', '""', 'g'), 'NaN|Infinity')
                 THEN s END AS j
  FROM decoded
),
checked AS (
  SELECT message_id, publish_time, data, s, j,
    CASE
      WHEN s IS NULL THEN 'invalid_utf8'
      WHEN regexp_full_match(s, '[ \\t\\n\\r\\x0B\\f]*') THEN 'blank'
      WHEN j IS NULL THEN 'not_json'
      WHEN json_type(j) <> 'OBJECT' THEN 'not_object'
      WHEN NOT ({' AND '.join(_ok(n) for n in _WIRE)}) THEN 'wrong_type'
      ELSE 'reading'
    END AS outcome
  FROM strict
)"""

# Valid readings, one per distinct message id, wire spelling.
READINGS_CTE = f"""{CHECKED_CTE},
readings AS (
  SELECT message_id, make_timestamp(epoch_us(publish_time)) AS publish_time, {', '.join(_value(n) for n in _WIRE)}
  FROM checked WHERE outcome = 'reading'
),
alarms AS (SELECT * FROM readings WHERE {ALARM_SQL})"""

# A vehicle TimeStamp text as a local date-time, NULL unless it has the accepted shape.
VEHICLE_TIME_SQL = (
    "CASE WHEN regexp_full_match(TimeStamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?') "
    "THEN try_cast(replace(TimeStamp, 'T', ' ') AS TIMESTAMP) END"
)

_ARCHIVE_COLS = (
    f"Matricula, {VEHICLE_TIME_SQL} AS TimeStamp, Pulsacion, Tension_arterial AS Tension_Arterial, "
    "Inclinacion_cabeza AS Inclinacion_Cabeza, Parpadeo, Tiempo_conduccion, "
    "Cambios_velocidad AS Cambios_Velocidad, Correcciones_volante AS Correcciones_Volante"
)


def _window(seconds: int, col: str = "publish_time") -> str:
    us = seconds * 1_000_000
    return f"make_timestamp((epoch_us({col}) // {us}) * {us})"


def _escalations(seconds: int, condition: str = ALARM_SQL, min_count: int = 3) -> str:
    return f"""WITH {READINGS_CTE}
SELECT CAST(count(*) AS BIGINT) AS Numero, Matricula, {_window(seconds)} AS window_start,
       {_window(seconds)} + INTERVAL {seconds} SECOND AS window_end
FROM readings WHERE {condition}
GROUP BY Matricula, window_start HAVING count(*) >= {min_count}"""


PARSE_READINGS_SQL = f"WITH {READINGS_CTE} SELECT * FROM readings"
DETECT_ALARMS_SQL = f"WITH {READINGS_CTE} SELECT * FROM alarms"
REJECT_MESSAGES_SQL = f"WITH {CHECKED_CTE} SELECT message_id, publish_time, data FROM checked WHERE outcome <> 'reading'"
DEDUPE_REDELIVERIES_SQL = "SELECT DISTINCT message_id, publish_time, data FROM vehicle_messages"
READ_MESSAGES_SQL = "SELECT message_id, publish_time, data FROM vehicle_messages"
CONFORM_TO_TABLE_SQL = f"WITH {READINGS_CTE} SELECT {_ARCHIVE_COLS} FROM readings"
ARCHIVE_ALARMS_SQL = f"WITH {READINGS_CTE} SELECT {_ARCHIVE_COLS} FROM alarms"
MERGE_READINGS_BY_MESSAGE_SQL = f"WITH {READINGS_CTE} SELECT message_id, publish_time, {_ARCHIVE_COLS} FROM readings"

ALARM_RULE_LABELS_SQL = f"""WITH {READINGS_CTE}
SELECT message_id, publish_time, Matricula,
       list_filter([{', '.join(f"CASE WHEN {c} THEN '{r}' END" for r, c in RULE_SQL.items())}], lambda x: x IS NOT NULL) AS rules
FROM alarms"""

RULE_HIT_COUNTS_SQL = f"""WITH {READINGS_CTE},
fired AS (SELECT {', '.join(f"CAST({c} AS INT) AS {r}" for r, c in RULE_SQL.items())} FROM readings),
hits AS (SELECT *, {' + '.join(RULE_SQL)} AS n FROM fired)
{' UNION ALL '.join(f"SELECT '{r}' AS rule_id, CAST(coalesce(sum({r}), 0) AS BIGINT) AS readings, CAST(coalesce(sum(CASE WHEN n = 1 THEN {r} ELSE 0 END), 0) AS BIGINT) AS only_rule FROM hits" for r in RULE_SQL)}"""

CONFIGURABLE_RULE_ALARMS_SQL = f"""WITH {READINGS_CTE},
checks AS (
  SELECT r.message_id, r.publish_time, r.Matricula, a.rule_id,
    CASE a.comparison
      WHEN 'is true' THEN coalesce(CASE a.wire_field WHEN 'Cambios_velocidad' THEN r.Cambios_velocidad
                                                     WHEN 'Correcciones_volante' THEN r.Correcciones_volante END, false)
      ELSE coalesce(
        CASE a.comparison
          WHEN '>' THEN v > a.threshold WHEN '<' THEN v < a.threshold
          WHEN '<=' THEN v <= a.threshold WHEN '>=' THEN v >= a.threshold END, false)
    END AS hit
  FROM readings r
  CROSS JOIN (SELECT * FROM alarm_rules WHERE enabled) a,
  LATERAL (SELECT CASE a.wire_field WHEN 'Pulsacion' THEN r.Pulsacion WHEN 'Tension_arterial' THEN r.Tension_arterial
                  WHEN 'Inclinacion_cabeza' THEN r.Inclinacion_cabeza WHEN 'Parpadeo' THEN r.Parpadeo
                  WHEN 'Tiempo_conduccion' THEN r.Tiempo_conduccion END AS v)
)
SELECT message_id, publish_time, Matricula, list(rule_id ORDER BY rule_id) AS rules
FROM checks WHERE hit GROUP BY message_id, publish_time, Matricula"""

ALARM_NOTIFICATIONS_SQL = f"""WITH {READINGS_CTE}
SELECT CAST(json_object('ProcessingTime', coalesce(TimeStamp, 'None'),
                        'message', coalesce(Matricula, 'None') || ' tiene una alarma por somnolencia.') AS VARCHAR) AS value
FROM alarms"""

WINDOW_COUNTS_SQL = f"""WITH {READINGS_CTE}
SELECT CAST(count(*) AS BIGINT) AS Numero, Matricula, {_window(60)} AS window_start,
       {_window(60)} + INTERVAL 60 SECOND AS window_end
FROM alarms GROUP BY Matricula, window_start"""
ESCALATIONS_SQL = _escalations(60)
ESCALATIONS_ALL_READINGS_SQL = _escalations(60, condition="true")
ESCALATIONS_FIVE_MINUTE_WINDOW_SQL = _escalations(300)
ESCALATION_NOTIFICATIONS_SQL = f"""WITH e AS ({ESCALATIONS_SQL})
SELECT CAST(json_object('ProcessingTime', CAST(Numero AS VARCHAR),
                        'message', coalesce(Matricula, 'None') || ' tiene una alarma por somnolencia.') AS VARCHAR) AS value
FROM e"""

ESCALATIONS_VEHICLE_CLOCK_SQL = f"""WITH {READINGS_CTE},
clocked AS (SELECT *, {VEHICLE_TIME_SQL} AS vt FROM alarms)
SELECT CAST(count(*) AS BIGINT) AS Numero, Matricula, {_window(60, 'vt')} AS window_start,
       {_window(60, 'vt')} + INTERVAL 60 SECOND AS window_end
FROM clocked WHERE vt IS NOT NULL GROUP BY Matricula, window_start HAVING count(*) >= 3"""

ESCALATIONS_BY_WHOLE_RECORD_SQL = f"""WITH {READINGS_CTE}
SELECT CAST(count(*) AS BIGINT) AS Numero, {', '.join(_WIRE)}, {_window(60)} AS window_start,
       {_window(60)} + INTERVAL 60 SECOND AS window_end
FROM readings GROUP BY {', '.join(_WIRE)}, window_start HAVING count(*) >= 3"""

ESCALATIONS_ANY_MINUTE_SQL = f"""WITH {READINGS_CTE}
SELECT a.Matricula, a.message_id, a.publish_time AS span_start, CAST(count(*) AS BIGINT) AS Numero
FROM alarms a JOIN alarms b
  ON a.Matricula IS NOT DISTINCT FROM b.Matricula
 AND b.publish_time >= a.publish_time AND b.publish_time < a.publish_time + INTERVAL 60 SECOND
GROUP BY a.Matricula, a.message_id, a.publish_time HAVING count(*) >= 3"""

FLEET_ALARMS_PER_MINUTE_SQL = f"""WITH {READINGS_CTE}
SELECT {_window(60)} AS window_start, CAST(count(*) AS BIGINT) AS readings,
       CAST(count(*) FILTER (WHERE {ALARM_SQL}) AS BIGINT) AS alarms,
       CAST(count(DISTINCT Matricula) AS BIGINT) AS active_plates,
       CAST(count(DISTINCT Matricula) FILTER (WHERE {ALARM_SQL}) AS BIGINT) AS alarming_plates
FROM readings GROUP BY window_start"""

MESSAGES_PER_MINUTE_SQL = f"""WITH {CHECKED_CTE},
deliveries AS (SELECT {_window(60)} AS window_start, count(*) AS n FROM vehicle_messages GROUP BY 1)
SELECT d.window_start, CAST(d.n AS BIGINT) AS deliveries, CAST(count(*) AS BIGINT) AS messages,
       CAST(count(*) FILTER (WHERE outcome = 'reading') AS BIGINT) AS readings,
       CAST(count(*) FILTER (WHERE outcome <> 'reading') AS BIGINT) AS rejects
FROM checked c JOIN deliveries d ON {_window(60, 'c.publish_time')} = d.window_start
GROUP BY d.window_start, d.n"""

PLATE_DAILY_SUMMARY_SQL = f"""WITH {READINGS_CTE},
esc AS (SELECT Matricula, {_window(60)} AS window_start FROM alarms GROUP BY 1, 2 HAVING count(*) >= 3),
esc_day AS (SELECT Matricula, CAST(window_start AS DATE) AS day, count(*) AS n FROM esc GROUP BY 1, 2),
daily AS (
  SELECT Matricula, CAST(publish_time AS DATE) AS day, CAST(count(*) AS BIGINT) AS readings,
         CAST(count(*) FILTER (WHERE {ALARM_SQL}) AS BIGINT) AS alarms,
         min(publish_time) AS first_seen, max(publish_time) AS last_seen
  FROM readings GROUP BY 1, 2
)
SELECT d.Matricula, d.day, d.readings, d.alarms, CAST(coalesce(e.n, 0) AS BIGINT) AS escalated_windows,
       d.first_seen, d.last_seen
FROM daily d LEFT JOIN esc_day e ON d.Matricula IS NOT DISTINCT FROM e.Matricula AND d.day = e.day"""

TOP_ALARM_PLATES_SQL = f"""WITH {READINGS_CTE},
c AS (SELECT Matricula, CAST(count(*) AS BIGINT) AS alarms FROM alarms WHERE Matricula IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY alarms DESC, Matricula) AS INTEGER) AS rank, Matricula, alarms
FROM c ORDER BY alarms DESC, Matricula LIMIT 10"""

PAYLOAD_VALIDATION_REPORT_SQL = f"""WITH {CHECKED_CTE},
outcomes(outcome) AS (VALUES ('invalid_utf8'), ('blank'), ('not_json'), ('not_object'), ('wrong_type'), ('reading'))
SELECT o.outcome, CAST(count(c.message_id) AS BIGINT) AS messages
FROM outcomes o LEFT JOIN checked c ON c.outcome = o.outcome GROUP BY o.outcome"""

MISSING_FIELD_COUNTS_SQL = f"""WITH {CHECKED_CTE},
fields(wire_field) AS (VALUES {', '.join(f"('{n}')" for n in _WIRE)})
SELECT f.wire_field,
       CAST(count(*) FILTER (WHERE json_type(c.j, '$.' || f.wire_field) IS NULL) AS BIGINT) AS absent,
       CAST(count(*) FILTER (WHERE json_type(c.j, '$.' || f.wire_field) = 'NULL') AS BIGINT) AS null_value
FROM fields f CROSS JOIN (SELECT j FROM checked WHERE outcome = 'reading') c GROUP BY f.wire_field"""

UNKNOWN_PAYLOAD_KEYS_SQL = f"""WITH {CHECKED_CTE},
keys AS (SELECT DISTINCT message_id, unnest(json_keys(j)) AS json_key FROM checked WHERE outcome IN ('reading', 'wrong_type'))
SELECT json_key, CAST(count(*) AS BIGINT) AS messages FROM keys
WHERE json_key NOT IN ({', '.join(f"'{n}'" for n in _WIRE)}) GROUP BY json_key"""

PLATE_FORMAT_CHECK_SQL = f"""WITH {READINGS_CTE}
SELECT Matricula, CAST(count(*) AS BIGINT) AS readings FROM readings
WHERE Matricula IS NULL OR NOT regexp_full_match(Matricula, '[0-9]{{4}} [A-Z]{{3}}') GROUP BY Matricula"""

UNPARSEABLE_TIMESTAMPS_SQL = f"""WITH {READINGS_CTE}
SELECT message_id, publish_time, Matricula, TimeStamp FROM readings
WHERE TimeStamp IS NOT NULL AND ({VEHICLE_TIME_SQL}) IS NULL"""

CLOCK_OFFSET_PER_PLATE_SQL = f"""WITH {READINGS_CTE},
o AS (SELECT Matricula, (epoch_us({VEHICLE_TIME_SQL}) - epoch_us(publish_time)) / 1000000.0 AS off FROM readings)
SELECT Matricula, CAST(count(*) AS BIGINT) AS readings, CAST(min(off) AS DOUBLE) AS min_offset_s,
       CAST(max(off) AS DOUBLE) AS max_offset_s
FROM o WHERE off IS NOT NULL GROUP BY Matricula"""

REDELIVERED_MESSAGES_SQL = """SELECT message_id, any_value(publish_time) AS publish_time, CAST(count(*) AS BIGINT) AS deliveries
FROM vehicle_messages GROUP BY message_id HAVING count(*) > 1"""

DUPLICATE_PAYLOADS_SQL = f"""WITH {CHECKED_CTE}
SELECT data, CAST(count(*) AS BIGINT) AS messages, min(publish_time) AS first_publish_time,
       max(publish_time) AS last_publish_time
FROM checked WHERE outcome = 'reading' GROUP BY data HAVING count(*) >= 2"""

OVERACTIVE_PLATES_SQL = f"""WITH {CHECKED_CTE},
payloads AS (SELECT data, min(publish_time) AS publish_time, any_value(json_extract_string(j, '$.Matricula')) AS Matricula
             FROM checked WHERE outcome = 'reading' GROUP BY data),
per_window AS (SELECT Matricula, {_window(60)} AS w, count(*) AS n FROM payloads GROUP BY 1, 2)
SELECT Matricula, CAST(max(n) AS BIGINT) AS max_per_window, CAST(count(*) FILTER (WHERE n > 12) AS BIGINT) AS windows_over,
       CAST(sum(n) AS BIGINT) AS readings
FROM per_window GROUP BY Matricula HAVING max(n) > 12"""

CONSECUTIVE_ALARM_RUNS_SQL = f"""WITH {READINGS_CTE},
flagged AS (
  SELECT Matricula, message_id, publish_time, {ALARM_SQL} AS alarm,
         sum(CASE WHEN {ALARM_SQL} THEN 0 ELSE 1 END) OVER (PARTITION BY Matricula ORDER BY publish_time, message_id
                                                            ROWS UNBOUNDED PRECEDING) AS quiet_so_far
  FROM readings
)
SELECT Matricula, arg_min(message_id, (publish_time, message_id)) AS first_message_id,
       min(publish_time) AS run_start, max(publish_time) AS run_end, CAST(count(*) AS BIGINT) AS alarms
FROM flagged WHERE alarm GROUP BY Matricula, quiet_so_far HAVING count(*) >= 3"""

TRIP_SESSIONS_SQL = f"""WITH {READINGS_CTE},
gaps AS (
  SELECT *, CASE WHEN lag(publish_time) OVER w IS NULL OR publish_time - lag(publish_time) OVER w > INTERVAL 600 SECOND
                 THEN 1 ELSE 0 END AS starts
  FROM readings WINDOW w AS (PARTITION BY Matricula ORDER BY publish_time, message_id)
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY Matricula ORDER BY publish_time, message_id ROWS UNBOUNDED PRECEDING) AS trip
  FROM gaps
)
SELECT Matricula, min(publish_time) AS trip_start, max(publish_time) AS trip_end, CAST(count(*) AS BIGINT) AS readings,
       CAST(count(*) FILTER (WHERE {ALARM_SQL}) AS BIGINT) AS alarms, max(Tiempo_conduccion) AS max_drive
FROM numbered GROUP BY Matricula, trip"""

BACKFILL_ALARMS_FROM_ARCHIVE_SQL = """SELECT * FROM reading_archive
WHERE coalesce(Parpadeo > 17, false) OR coalesce(Inclinacion_Cabeza > 15, false) OR coalesce(Tiempo_conduccion > 150, false)
   OR coalesce(Pulsacion <= 65, false) OR coalesce(Tension_Arterial < 80, false)
   OR coalesce(Cambios_Velocidad, false) OR coalesce(Correcciones_Volante, false)"""

DEDUPE_READING_ARCHIVE_SQL = "SELECT DISTINCT * FROM reading_archive"

LAST_READING_PER_PLATE_SQL = f"""WITH {READINGS_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY Matricula ORDER BY publish_time DESC, message_id DESC) AS rn,
         count(*) OVER (PARTITION BY Matricula) AS readings
  FROM readings
)
SELECT Matricula, message_id, publish_time, {', '.join(n for n in _WIRE if n != 'Matricula')}, CAST(readings AS BIGINT) AS readings
FROM ranked WHERE rn = 1"""

BATCH_BACKFILL_COUNTS_SQL = f"""WITH {READINGS_CTE},
esc AS (SELECT Matricula, {_window(60)} AS w FROM alarms GROUP BY 1, 2 HAVING count(*) >= 3)
SELECT 'vehicle' AS output, CAST((SELECT count(*) FROM readings) AS BIGINT) AS row_count
UNION ALL SELECT 'alarm', CAST((SELECT count(*) FROM alarms) AS BIGINT)
UNION ALL SELECT 'alarmas', CAST((SELECT count(*) FROM alarms) AS BIGINT)
UNION ALL SELECT 'rejects', CAST((SELECT count(*) FROM checked WHERE outcome <> 'reading') AS BIGINT)
UNION ALL SELECT 'alarmas_top', CAST((SELECT count(*) FROM esc) AS BIGINT)"""

STREAM_JOB_COUNTS_SQL = BATCH_BACKFILL_COUNTS_SQL.replace(
    "UNION ALL SELECT 'alarmas_top', CAST((SELECT count(*) FROM esc) AS BIGINT)",
    "UNION ALL SELECT 'alarmas_top', CAST((SELECT count(*) FROM esc WHERE w + INTERVAL 60 SECOND <= "
    "(SELECT max(publish_time) FROM readings) - INTERVAL 10 SECOND) AS BIGINT)",
)

ESCALATIONS_STREAM_SQL = f"""WITH {READINGS_CTE}
SELECT CAST(count(*) AS BIGINT) AS Numero, Matricula, {_window(60)} AS window_start,
       {_window(60)} + INTERVAL 60 SECOND AS window_end
FROM alarms GROUP BY Matricula, window_start
HAVING count(*) >= 3 AND {_window(60)} + INTERVAL 60 SECOND <= (SELECT max(publish_time) FROM readings) - INTERVAL 10 SECOND"""

EARLY_ALERT_SQL = f"SELECT Matricula, window_start, window_end FROM ({ESCALATIONS_SQL})"

ALARM_RATE_BY_HOUR_OF_DAY_SQL = f"""WITH {READINGS_CTE}
SELECT Matricula, CAST(hour(publish_time) AS INTEGER) AS hour_of_day, CAST(count(*) AS BIGINT) AS readings,
       CAST(count(*) FILTER (WHERE {ALARM_SQL}) AS BIGINT) AS alarms,
       count(*) FILTER (WHERE {ALARM_SQL}) / count(*) AS alarm_share
FROM readings GROUP BY Matricula, hour_of_day"""

TRIP_ALARM_SUMMARY_SQL = f"""WITH {READINGS_CTE},
flagged AS (
  SELECT Matricula, message_id, publish_time, {ALARM_SQL} AS alarm,
         CASE WHEN lag(publish_time) OVER w IS NULL OR publish_time - lag(publish_time) OVER w > INTERVAL 600 SECOND
              THEN 1 ELSE 0 END AS starts
  FROM readings WINDOW w AS (PARTITION BY Matricula ORDER BY publish_time, message_id)
),
numbered AS (
  SELECT *,
         sum(starts) OVER (PARTITION BY Matricula ORDER BY publish_time, message_id ROWS UNBOUNDED PRECEDING) AS trip,
         sum(CASE WHEN alarm THEN 0 ELSE 1 END) OVER (PARTITION BY Matricula ORDER BY publish_time, message_id
                                                    ROWS UNBOUNDED PRECEDING) AS quiet_so_far
  FROM flagged
),
longest AS (
  SELECT Matricula, trip, max(n) AS longest
  FROM (SELECT Matricula, trip, quiet_so_far, count(*) AS n FROM numbered WHERE alarm GROUP BY 1, 2, 3)
  GROUP BY 1, 2
),
trips AS (
  SELECT Matricula, trip, min(publish_time) AS trip_start, max(publish_time) AS trip_end,
         CAST(count(*) AS BIGINT) AS readings, CAST(count(*) FILTER (WHERE alarm) AS BIGINT) AS alarms,
         min(publish_time) FILTER (WHERE alarm) AS first_alarm
  FROM numbered GROUP BY 1, 2
)
SELECT t.Matricula, t.trip_start, t.trip_end, t.readings, t.alarms, t.first_alarm,
       CAST((epoch_us(t.first_alarm) - epoch_us(t.trip_start)) / 1000000.0 AS DOUBLE) AS seconds_to_first_alarm,
       CAST(coalesce(l.longest, 0) AS BIGINT) AS longest_alarm_run
FROM trips t LEFT JOIN longest l ON t.Matricula IS NOT DISTINCT FROM l.Matricula AND t.trip = l.trip"""

PUBLISH_NOTIFICATIONS_SQL = f"""SELECT 'alarmas' AS topic, value FROM ({ALARM_NOTIFICATIONS_SQL})
UNION ALL
SELECT 'alarmas_top' AS topic, value FROM ({ESCALATION_NOTIFICATIONS_SQL})"""

PUBLISH_READINGS_SQL = """SELECT encode(CAST(json_object(
    'Matricula', Matricula, 'TimeStamp', strftime(TimeStamp, '%Y-%m-%d %H:%M:%S'), 'Pulsacion', Pulsacion,
    'Tension_arterial', Tension_Arterial, 'Inclinacion_cabeza', Inclinacion_Cabeza, 'Parpadeo', Parpadeo,
    'Tiempo_conduccion', Tiempo_conduccion, 'Cambios_velocidad', Cambios_Velocidad,
    'Correcciones_volante', Correcciones_Volante) AS VARCHAR)) AS data
FROM reading_archive"""
