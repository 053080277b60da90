"""Column expressions that validate and decode raw message bytes into wire fields.

Everything here is a built-in Spark expression (UTF-8 validation, the VARIANT JSON parser and
``variant_get``), so decoding runs inside the JVM with no Python worker.

Validation is strict (RFC 8259): the bytes must be UTF-8 holding exactly one JSON value. Spark's
``try_parse_json`` rejects NaN, single quotes and malformed text but stops after the first value,
so trailing text would slip through. Two wrapped parses close that gap: ``[text]`` must parse to
an array of exactly one element, and ``{"k":text}`` must parse at all. Text with something after
its first value fails at least one of them: a stray ``]`` breaks the object wrapper, a stray
``}`` or ``,`` breaks the array wrapper, anything else breaks both. The object wrapper is only
needed when the text contains a ``]``; wire payloads have none, so most messages are parsed once.
"""

from __future__ import annotations

from fleetwatch.schemas import WIRE_FIELDS, WIRE_NAMES

# Outcomes of validation, in the order they are tested.
OUTCOMES = ["invalid_utf8", "blank", "not_json", "not_object", "wrong_type", "reading"]

TEXT = "_text"
DOC = "_doc"
CLOSED = "_closed"
VALUE = "_value"
SINGLE = "_single"
MEMBERS = "_members"
NUMBERS = "_numbers"


def _member_col(name: str) -> str:
    return f"_m_{name}"


def _type_col(name: str) -> str:
    return f"_t_{name}"


def _value_col(name: str) -> str:
    return f"_v_{name}"


def outside_strings(text: str, pattern: str, replacement: str) -> str:
    """SQL that replaces ``pattern`` in a JSON text, but not inside its strings."""
    quoted = lambda value: "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    pieces = f"regexp_extract_all({text}, {quoted(STRING_OR_REST)}, 0)"
    changed = f"if(startswith(piece, '\"'), piece, regexp_replace(piece, {quoted(pattern)}, {quoted(replacement)}))"
    return f"array_join(transform({pieces}, piece -> {changed}), '')"


#: A JSON string, or what stands between two of them.
STRING_OR_REST = r'"(?:[^"\\]|\\.)*+"|[^"]+|"'
NUMBER = r"-?[0-9][0-9.eE+-]*"


def _value_sql(name: str, kind: str) -> str:
    """A member in its wire type. The parser keeps numbers with an exponent as doubles; their text is exact."""
    value = f"try_variant_get({_member_col(name)}, '$', '{_TARGET[kind]}')"
    if kind != "number":
        return value
    exact = f"try_variant_get({NUMBERS}, '$.{name}', '{_TARGET[kind]}')"
    return f"CASE WHEN {_type_col(name)} = 'DOUBLE' THEN {exact} ELSE {value} END"


#: White space that may stand before a JSON value, in a SQL string.
JSON_SPACE = r" \t\n\r"
_TARGET = {"string": "string", "number": "decimal(38,9)", "flag": "boolean"}


def barrier(df, *fields: str):
    """Append struct fields (SQL expressions with aliases) as columns via ``inline(array(struct(...)))``.

    The generator is an optimisation barrier: filters on the new columns are not pushed below
    it, so each expensive expression (UTF-8 check, JSON parse, member lookup) runs once per row
    instead of being copied into every predicate that depends on it. Expressions are given as
    SQL text so that a whole stage is built with one call into the JVM.
    """
    return df.selectExpr("*", f"inline(array(struct({', '.join(fields)})))")


def decode_stages(messages):
    """Add the decoded text, the parsed document and each wire key's VARIANT, type and value."""
    # A repeated key is valid JSON; its last value counts.
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    staged = barrier(messages, f"try_validate_utf8(CAST(data AS STRING)) AS {TEXT}")
    staged = barrier(
        staged,
        f"try_parse_json(concat('[', {TEXT}, ']')) AS {DOC}",
        # Without a ']' in the text, the array-wrapped parse can only have ended at the final
        # bracket, so it already read the whole text; the second parse is needed only otherwise.
        f"(instr({TEXT}, ']') = 0 OR try_parse_json(concat('{{\"k\":', {TEXT}, '}}')) IS NOT NULL) AS {CLOSED}",
    )
    # One pass over the document takes out all wire keys.
    members = ", ".join(f"{name}: variant" for name in WIRE_NAMES)
    staged = barrier(
        staged,
        f"try_variant_get({DOC}, '$[0]', 'struct<{members}>') AS {MEMBERS}",
        f"({DOC} IS NOT NULL AND variant_get({DOC}, '$[1]', 'variant') IS NULL) AS {SINGLE}",
    )
    staged = staged.selectExpr(
        "*",
        f"variant_get({DOC}, '$[0]', 'variant') AS {VALUE}",
        *[f"{MEMBERS}.{name} AS {_member_col(name)}" for name in WIRE_NAMES],
    ).drop(MEMBERS)
    staged = barrier(staged, *[f"schema_of_variant({_member_col(name)}) AS {_type_col(name)}" for name in WIRE_NAMES])
    types = ", ".join(_type_col(name) for name, kind in WIRE_FIELDS if kind == "number")
    staged = barrier(
        staged,
        # The document with its numbers as texts, for the few that hold a number with an exponent.
        f"CASE WHEN 'DOUBLE' IN ({types}) THEN try_parse_json({outside_strings(TEXT, NUMBER, '\"$0\"')}) END AS {NUMBERS}",
    )
    return barrier(staged, *[f"{_value_sql(n, k)} AS {_value_col(n)}" for n, k in WIRE_FIELDS])


def repaired_members_sql() -> str:
    """SQL for a JSON object of the wire keys of a parsed document, with values of a clear meaning in their wire type.

    A flag sent as 1 or 0 is true or false, and a text where a number belongs is null. Others are as sent.
    """
    members = []
    for name, kind in WIRE_FIELDS:
        member, sent = _member_col(name), _type_col(name)
        value = f"to_json({member})"
        if kind == "flag":
            flag = f"try_variant_get({member}, '$', 'decimal(38,9)')"
            value = f"CASE WHEN {sent} NOT IN ('STRING', 'BOOLEAN') AND {flag} IN (0, 1) THEN CAST({flag} = 1 AS STRING) ELSE {value} END"
        elif kind == "number":
            value = f"CASE WHEN {sent} = 'STRING' AND {_value_col(name)} IS NULL THEN 'null' "
            value += f"WHEN {sent} = 'DOUBLE' AND {_value_col(name)} IS NOT NULL THEN CAST({_value_col(name)} AS STRING) ELSE to_json({member}) END"
        members.append(f"CASE WHEN {member} IS NOT NULL THEN concat('\"{name}\":', {value}) END")
    return f"concat('{{', concat_ws(',', {', '.join(members)}), '}}')"


def _field_ok_sql(name: str, kind: str) -> str:
    t = _type_col(name)
    absent_or_null = f"({t} IS NULL OR {t} = 'VOID')"
    if kind == "string":
        return f"({absent_or_null} OR {t} = 'STRING')"
    if kind == "flag":
        return f"({absent_or_null} OR {t} = 'BOOLEAN')"
    # number: a JSON number, or a string holding a decimal number
    numeric = f"({t} <> 'BOOLEAN' AND NOT startswith({t}, 'OBJECT') AND NOT startswith({t}, 'ARRAY'))"
    return f"({absent_or_null} OR ({numeric} AND {_value_col(name)} IS NOT NULL))"


def is_object_sql() -> str:
    """SQL that tells whether a valid JSON text is an object."""
    return f"startswith(ltrim('{JSON_SPACE}', {TEXT}), '{{')"


def outcome_sql() -> str:
    """SQL for the first validation outcome that applies to a decoded message."""
    all_ok = " AND ".join(_field_ok_sql(n, k) for n, k in WIRE_FIELDS)
    return (
        f"CASE WHEN {TEXT} IS NULL THEN 'invalid_utf8' "
        f"WHEN {TEXT} RLIKE '^\\\\s*$' THEN 'blank' "
        f"WHEN NOT ({SINGLE} AND {CLOSED}) THEN 'not_json' "
        f"WHEN NOT {is_object_sql()} THEN 'not_object' "
        f"WHEN NOT ({all_ok}) THEN 'wrong_type' "
        f"ELSE 'reading' END"
    )


def wire_columns_sql(only_if: str | None = None) -> list[str]:
    """SQL for the nine wire fields, typed, in wire spelling (NULL unless ``only_if`` holds)."""
    if only_if is None:
        return [f"{_value_col(n)} AS {n}" for n in WIRE_NAMES]
    return [f"CASE WHEN {only_if} THEN {_value_col(n)} END AS {n}" for n in WIRE_NAMES]
