"""JSON helpers on top of Spark's VARIANT type.

``json_object`` parses text that is, as a whole, one JSON object and gives
null otherwise (plain text, truncated JSON, arrays, scalars).  Values are
then read with ``jstr`` / ``jint`` without a fixed schema, so a field's JSON
type can be checked (``jtype``) rather than silently coerced.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes; Java's \s alone misses some.
WS_CLASS = r"[\s\x1c-\x1f\x85\p{Z}]"
INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def strip_ws(col: Column) -> Column:
    return F.regexp_replace(col, rf"^{WS_CLASS}+|{WS_CLASS}+$", "")


def json_object(text: Column) -> Column:
    """VARIANT of ``text`` when the whole (stripped) text is a JSON object."""
    t = strip_ws(text)
    v = F.try_parse_json(t)
    framed = t.startswith("{") & t.endswith("}")
    return F.when(framed & F.schema_of_variant(v).startswith("OBJECT"), v)


def jpath(key: str) -> str:
    escaped = key.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def jfield(v: Column, *keys: str) -> Column:
    return F.try_variant_get(v, "$" + "".join(jpath(k)[1:] for k in keys), "variant")


def jtype(v: Column, *keys: str) -> Column:
    """Variant type name of a field (STRING, BIGINT, OBJECT<...>, ...); null when absent."""
    return F.schema_of_variant(jfield(v, *keys))


def jstr(v: Column, *keys: str) -> Column:
    """Field as text: strings as-is, numbers and booleans rendered, objects as JSON."""
    return F.try_variant_get(v, "$" + "".join(jpath(k)[1:] for k in keys), "string")


def jstr_strict(v: Column, *keys: str) -> Column:
    """Field only when it is a JSON string."""
    return F.when(jtype(v, *keys) == "STRING", jstr(v, *keys))


def is_json_int(v: Column, *keys: str) -> Column:
    return jtype(v, *keys).isin(INTEGER_TYPES)


def jint(v: Column, *keys: str) -> Column:
    """Field as int when it is a JSON integer that fits, else null."""
    return F.when(is_json_int(v, *keys),
                  F.try_variant_get(v, "$" + "".join(jpath(k)[1:] for k in keys), "int"))


def is_json_object(v: Column, *keys: str) -> Column:
    return F.coalesce(jtype(v, *keys).startswith("OBJECT"), F.lit(False))
