"""Typed extraction of event fields from parsed JSON documents.

Documents are parsed once into Spark's ``variant`` type; each field is then
read with ``try_variant_get`` and classified as loaded or rejected.  All of it
stays in JVM expressions (no Python UDF), so it runs inside whole-stage
codegen next to the scan.

Field rules:

* text: a JSON string as it is, or the JSON text of a number; at most
  ``limit`` characters.
* int: a JSON integer, a number with a fraction rounded half away from zero,
  or a string holding such a number.
* money: a number or numeric string rounded half away from zero to cents,
  at most 8 digits before the point (``decimal(10,2)``).
* timestamp: an ISO-8601 instant string with ``Z`` or ``+HH:MM``/``-HH:MM``
  and an optional fraction, converted to UTC.
* variant: the value unchanged (JSON null becomes SQL null), never rejected.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Reject reasons, in the order in which they are tested.
UNPARSEABLE = "unparseable"
MISSING_FIELD = "missing_field"
BAD_VALUE = "bad_value"
TOO_LONG = "too_long"
FIELD_REASONS = (MISSING_FIELD, BAD_VALUE, TOO_LONG)
# A field's status is the position of its reason in FIELD_REASONS (1-based), or null when
# it converted; the smallest status over a row's fields is then the reason to report.
_CODE = {r: i + 1 for i, r in enumerate(FIELD_REASONS)}

# ISO-8601 instant with a mandatory zone designator.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"

# Enough decimals that a value is rounded once, by its field rule, and room for every int and amount.
EXACT_DECIMAL = "decimal(38,28)"

_NUMERIC_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


@dataclass(frozen=True)
class Field:
    """One typed column read from a JSON key."""

    column: str
    kind: str  # text | int | money | timestamp | variant
    limit: int | None = None
    required: bool = True
    key: str | None = None

    @property
    def json_key(self) -> str:
        return self.key or self.column

    @property
    def spark_type(self) -> str:
        return {
            "text": "string",
            "int": "int",
            "money": "decimal(10,2)",
            "timestamp": "timestamp",
            "variant": "variant",
        }[self.kind]


def decode_body(body: Column) -> Column:
    """Binary body to UTF-8 text, invalid bytes replaced by U+FFFD."""
    return F.make_valid_utf8(body.cast("string"))


def has_invalid_utf8(body: Column) -> Column:
    return ~F.is_valid_utf8(body.cast("string"))


def parse_document(text: Column) -> Column:
    """The whole text as one JSON value (variant), or null if it is not exactly one."""
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))
    return F.when(F.try_variant_get(both, "$[1]", "bigint") == F.xxhash64(text), F.try_variant_get(both, "$[0]", "variant"))


# The same in SQL text, in two steps.  The parser ignores what follows a value, so the text is parsed as the first
# element of an array that ends with the text's hash; the hash comes second only if the text was one value.
PARSE_BOTH_SQL = "try_parse_json(concat('[', {text}, ',', xxhash64({text}), ']'))"
FIRST_OF_BOTH_SQL = "CASE WHEN try_variant_get({both}, '$[1]', 'bigint') = xxhash64({text}) THEN try_variant_get({both}, '$[0]', 'variant') END"


# SQL text of ``is_json_object`` over a text column and its parsed document.
IS_OBJECT_SQL = "({doc} IS NOT NULL AND regexp_like({text}, '^[ \\t\\r\\n]*[{{]'))"


def is_json_object(text: Column, doc: Column) -> Column:
    """True when ``doc`` parsed and the text's first non-blank character opens an object."""
    return doc.isNotNull() & text.rlike(r"^[ \t\r\n]*\{")


def json_top_level_type(text: Column, doc: Column) -> Column:
    """object, array, string, number, boolean, null; null when unparseable."""
    first = F.regexp_extract(text, r"^[ \t\r\n]*(.)", 1)
    return (
        F.when(doc.isNull(), F.lit(None))
        .when(first == "{", "object")
        .when(first == "[", "array")
        .when(first == '"', "string")
        .when(first.isin("t", "f"), "boolean")
        .when(first == "n", "null")
        .otherwise("number")
    )


def _is_number(vtype: Column) -> Column:
    return vtype.isin(*_NUMERIC_TYPES) | vtype.startswith("DECIMAL")


def _is_text_or_number(vtype: Column) -> Column:
    return (vtype == "STRING") | _is_number(vtype)


def convert(raw: Column, vtype: Column, kind: str) -> Column:
    """Convert one variant value by a field rule; null when it does not convert."""
    if kind == "variant":
        return raw
    if kind == "text":
        return F.when(_is_text_or_number(vtype), F.try_variant_get(raw, "$", "string"))
    if kind in ("int", "money"):
        scale, target = (0, "int") if kind == "int" else (2, "decimal(10,2)")
        number = F.try_variant_get(raw, "$", EXACT_DECIMAL)
        return F.when(_is_text_or_number(vtype), F.round(number, scale).try_cast(target))
    if kind == "timestamp":
        text = F.when(vtype == "STRING", F.try_variant_get(raw, "$", "string"))
        return F.when(text.rlike(ISO_INSTANT), text.try_cast("timestamp"))
    raise ValueError(f"unknown field kind {kind!r}")


# The same rules as SQL text.  Jobs with many fields build their projections
# from these strings: one call into the JVM per column instead of one per
# operator keeps planning fast.
ISO_INSTANT_SQL = "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$"
_NUMERIC_SQL = ", ".join(f"'{t}'" for t in _NUMERIC_TYPES)


def _q(name: str) -> str:
    return f"`{name}`"


#: A number after a key; inside a string, the quote before the colon would follow a backslash.
NUMBER_MEMBER_SQL = r"""(?<!\\\\)"(\\s*:\\s*)(-?[0-9][-+.0-9eE]*)"""


def number_text_sql(text: str, key: str) -> str:
    """SQL text of a number as the document ``text`` writes it: ``1.50`` and ``1e3`` stay as sent.

    A parsed number has lost its spelling, so this one member is read again, from the text with its numbers in quotes.
    """
    quoted = f"""regexp_replace({text}, '{NUMBER_MEMBER_SQL}', '"$1"$2"')"""
    return f"get_json_object({quoted}, '$.{key}')"


def convert_sql(raw: str, vtype: str, kind: str, text: str | None = None, key: str = "") -> str:
    """SQL text of ``convert`` for variant column ``raw`` with type-name column ``vtype``.

    With the document's ``text`` and the field's ``key``, numbers in text fields keep their spelling.
    """
    texty = f"({vtype} = 'STRING' OR {vtype} IN ({_NUMERIC_SQL}) OR startswith({vtype}, 'DECIMAL'))"
    if kind == "variant":
        return raw
    if kind == "text" and text:
        return f"CASE WHEN {vtype} = 'STRING' THEN try_variant_get({raw}, '$', 'string') WHEN {texty} THEN {number_text_sql(text, key)} END"
    if kind == "text":
        return f"CASE WHEN {texty} THEN try_variant_get({raw}, '$', 'string') END"
    if kind in ("int", "money"):
        scale, target = (0, "int") if kind == "int" else (2, "decimal(10,2)")
        number = f"try_variant_get({raw}, '$', '{EXACT_DECIMAL}')"
        return f"CASE WHEN {texty} THEN try_cast(round({number}, {scale}) AS {target}) END"
    if kind == "timestamp":
        text = f"try_variant_get({raw}, '$', 'string')"
        return (
            f"CASE WHEN {vtype} = 'STRING' AND regexp_like({text}, '{ISO_INSTANT_SQL}') "
            f"THEN try_cast({text} AS timestamp) END"
        )
    raise ValueError(f"unknown field kind {kind!r}")


def with_fields(df: DataFrame, doc: str, fields: Sequence[Field], text: str | None = None) -> DataFrame:
    """Add each field's typed value (named by its column) and its status ``_st_<column>``.

    ``text`` names the column with the document's JSON text; without it, a number in a text field is written anew.

    The work is split over several projections so that a variant member is
    read once and reused; Catalyst keeps such projections apart rather than
    repeating a non-trivial expression, which keeps generated code small.
    """
    distinct: dict[str, Field] = {}
    for f in fields:
        distinct.setdefault(f.column, f)
    fs = list(distinct.values())
    raw = {f.column: _q(f"_raw_{f.column}") for f in fs}
    df = df.selectExpr("*", *[f"try_variant_get({_q(doc)}, '$.{f.json_key}', 'variant') AS {raw[f.column]}" for f in fs])
    df = df.selectExpr(
        "*",
        *[f"schema_of_variant({raw[f.column]}) AS `_ty_{f.column}`" for f in fs],
        *[f"({raw[f.column]} IS NULL OR is_variant_null({raw[f.column]})) AS `_miss_{f.column}`" for f in fs],
    )
    df = df.selectExpr(
        "*", *[f"{convert_sql(raw[f.column], _q('_ty_' + f.column), f.kind, text, f.json_key)} AS `_val_{f.column}`" for f in fs]
    )
    outs = []
    for f in fs:
        miss, val = _q(f"_miss_{f.column}"), _q(f"_val_{f.column}")
        if f.kind == "variant":
            status = "CAST(NULL AS int)"
        else:
            on_missing = str(_CODE[MISSING_FIELD]) if f.required else "CAST(NULL AS int)"
            too_long = f" WHEN length({val}) > {f.limit} THEN {_CODE[TOO_LONG]}" if (f.kind == "text" and f.limit) else ""
            status = f"CASE WHEN {miss} THEN {on_missing} WHEN {val} IS NULL THEN {_CODE[BAD_VALUE]}{too_long} END"
        outs.append(f"CAST(CASE WHEN NOT {miss} THEN {val} END AS {f.spark_type}) AS {_q(f.column)}")
        outs.append(f"{status} AS `_st_{f.column}`")
    helper = [c for c in df.columns if c.startswith(("_raw_", "_ty_", "_miss_", "_val_"))]
    return df.selectExpr("*", *outs).drop(*helper)


def first_failure(columns: Sequence[str], is_object: Column) -> tuple[Column, Column]:
    """Reason and field of the first failing check, by reason and then column order.

    Reads the ``_st_<column>`` statuses added by ``with_fields``.
    """
    reason_sql, field_sql = first_failure_sql(columns)
    reason = F.when(~is_object, F.lit(UNPARSEABLE)).otherwise(F.expr(reason_sql))
    field = F.when(is_object, F.expr(field_sql))
    return reason, field


def first_failure_sql(columns: Sequence[str]) -> tuple[str, str]:
    """SQL text of the first failing reason and field over ``_st_<column>`` statuses."""
    statuses = [_q(f"_st_{c}") for c in columns]
    worst = f"least({', '.join(statuses)})" if len(statuses) > 1 else statuses[0]
    reason = "CASE " + " ".join(f"WHEN {worst} = {_CODE[r]} THEN '{r}'" for r in FIELD_REASONS) + " END"
    field = "CASE " + " ".join(f"WHEN {st} = {worst} THEN '{c}'" for c, st in zip(columns, statuses)) + " END"
    return reason, field
