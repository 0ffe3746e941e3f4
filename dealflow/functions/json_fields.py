"""Typed reads of JSON values held as Spark ``VARIANT``.

A page body or record is parsed once with ``try_parse_json``; fields are then
read with ``try_variant_get``. Each reader checks the JSON type first, so a
string is never turned into a number or a boolean, and a value of the wrong
type gives null. All of it runs JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def field(v: Column, path: str) -> Column:
    """The sub-value at ``path`` (``$.a.b``) as a variant; null when absent."""
    return F.try_variant_get(v, path, "variant")


def json_type(sub: Column) -> Column:
    """The JSON type name of a variant: ``BIGINT``, ``STRING``, ``OBJECT<...>``, ``VOID``..."""
    return F.schema_of_variant(sub)


def _is_integral(sub: Column) -> Column:
    return json_type(sub) == F.lit("BIGINT")


def _is_object(sub: Column) -> Column:
    return json_type(sub).startswith("OBJECT")


def json_long(v: Column, path: str, object_id: bool = False) -> Column:
    """An integral JSON number as bigint; with ``object_id``, an object gives its ``id`` field."""
    sub = field(v, path)
    plain = F.when(_is_integral(sub), F.try_variant_get(sub, "$", "bigint"))
    if not object_id:
        return plain
    inner = field(sub, "$.id")
    return F.when(_is_object(sub), F.when(_is_integral(inner), F.try_variant_get(inner, "$", "bigint"))).otherwise(
        plain
    )


def json_double(v: Column, path: str) -> Column:
    """Any JSON number as double; other types give null."""
    sub = field(v, path)
    t = json_type(sub)
    numeric = (t == "BIGINT") | (t == "DOUBLE") | (t == "FLOAT") | t.startswith("DECIMAL")
    return F.when(numeric, F.try_variant_get(sub, "$", "double"))


def json_string(v: Column, path: str) -> Column:
    """A JSON string exactly as decoded; other types give null."""
    sub = field(v, path)
    return F.when(json_type(sub) == "STRING", F.try_variant_get(sub, "$", "string"))


def json_boolean(v: Column, path: str) -> Column:
    """A JSON boolean; other types give null."""
    sub = field(v, path)
    return F.when(json_type(sub) == "BOOLEAN", F.try_variant_get(sub, "$", "boolean"))


def json_flag(v: Column, path: str) -> Column:
    """True for JSON ``true`` or the number 1, false for ``false`` or 0, null otherwise."""
    sub = field(v, path)
    t = json_type(sub)
    b = F.try_variant_get(sub, "$", "boolean")
    n = F.try_variant_get(sub, "$", "bigint")
    return (
        F.when(t == "BOOLEAN", b)
        .when((t == "BIGINT") & (n == 1), F.lit(True))
        .when((t == "BIGINT") & (n == 0), F.lit(False))
    )


def json_string_array(v: Column, path: str) -> Column:
    """A JSON list of strings as ``array<string>``; an empty list stays empty, absent is null."""
    sub = field(v, path)
    return F.when(json_type(sub).startswith("ARRAY"), F.try_variant_get(sub, "$", "array<string>"))


def json_text(v: Column) -> Column:
    """The value rendered as compact JSON text."""
    return F.to_json(v)
