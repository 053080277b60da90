"""Plain-Python reference implementations used to check the Spark jobs on small inputs.

These walk the rows one by one with the standard library, which is slow but obviously
correct; the tests compare the distributed jobs against them.
"""

from __future__ import annotations

import json
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

WIRE = [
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
Q9 = Decimal("0.000000001")
_DEC_TEXT = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")


def _no_constants(_name):
    raise ValueError("non-standard JSON constant")


def _to_decimal(value):
    if isinstance(value, bool):
        return None
    if isinstance(value, (int, float)):
        d = Decimal(str(value)) if isinstance(value, float) else Decimal(value)
    elif isinstance(value, str):
        if not _DEC_TEXT.match(value):
            return None
        try:
            d = Decimal(value.strip())
        except InvalidOperation:
            return None
    else:
        return None
    d = d.quantize(Q9, rounding=ROUND_HALF_UP)
    if len(d.as_tuple().digits) > 38:
        return None
    return d


def classify(data: bytes):
    """(outcome, fields-or-None, parsed object-or-None) for one payload."""
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8", None, None
    if text.strip() == "" and all(ch in " \t\n\r\x0b\x0c" for ch in text):
        return "blank", None, None
    try:
        obj = json.loads(text, parse_constant=_no_constants)
    except ValueError:
        return "not_json", None, None
    if not isinstance(obj, dict):
        return "not_object", None, obj
    fields = {}
    for name, kind in WIRE:
        v = obj.get(name)
        if v is None:
            fields[name] = None
        elif kind == "string":
            if not isinstance(v, str):
                return "wrong_type", None, obj
            fields[name] = v
        elif kind == "flag":
            if not isinstance(v, bool):
                return "wrong_type", None, obj
            fields[name] = v
        else:
            d = _to_decimal(v)
            if d is None:
                return "wrong_type", None, obj
            fields[name] = d
    return "reading", fields, obj


_TS = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?\Z", re.ASCII)


def vehicle_time(text):
    if text is None:
        return None
    m = _TS.match(text)
    if not m:
        return None
    frac = m.group(7) or ""
    micros = int((frac[1:] + "000000")[:6]) if frac else 0
    try:
        return datetime(*(int(m.group(i)) for i in range(1, 7)), micros)
    except ValueError:
        return None


RULES = [
    ("R1", "Parpadeo", ">", Decimal(17)),
    ("R2", "Inclinacion_cabeza", ">", Decimal(15)),
    ("R3", "Tiempo_conduccion", ">", Decimal(150)),
    ("R4", "Pulsacion", "<=", Decimal(65)),
    ("R5", "Tension_arterial", "<", Decimal(80)),
    ("R6", "Cambios_velocidad", "is true", None),
    ("R7", "Correcciones_volante", "is true", None),
]


def rules_fired(fields, rules=RULES):
    out = []
    for rid, field, cmp, bound in rules:
        v = fields.get(field)
        if v is None:
            continue
        if cmp == "is true":
            hit = v is True
        elif cmp == ">":
            hit = v > bound
        elif cmp == "<":
            hit = v < bound
        elif cmp == "<=":
            hit = v <= bound
        else:
            hit = v >= bound
        if hit:
            out.append(rid)
    return sorted(out)


def readings(rows):
    """rows: iterable of (message_id, publish_time, data). Distinct readings by message id."""
    seen = {}
    for mid, pt, data in rows:
        if mid in seen:
            continue
        outcome, fields, _ = classify(bytes(data))
        seen[mid] = (outcome, pt, bytes(data), fields)
    return seen


def valid(readings_by_id):
    """[(message_id, publish_time, data, fields)] of the valid readings."""
    return [(mid, pt, data, f) for mid, (o, pt, data, f) in readings_by_id.items() if o == "reading"]


def is_alarm(fields, rules=RULES):
    return bool(rules_fired(fields, rules))


def minute_start(ts):
    return ts.replace(second=0, microsecond=0)


def window_start(ts, seconds):
    epoch = ts.timestamp()
    start = int(epoch // seconds) * seconds
    from datetime import datetime, timezone

    return datetime.fromtimestamp(start, tz=timezone.utc)


def utc(ts):
    """Comparable UTC-aware datetime for a value Spark or pyarrow returned."""
    from datetime import timezone

    if ts is None:
        return None
    if ts.tzinfo is None:
        return ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc)
