"""JSON request bodies read the way a JavaScript handler reads them.

Bodies are parsed into Spark's VARIANT type (no schema inference, no UDF);
the JavaScript coercions the handlers apply are written as column
expressions over the variant's runtime type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMERIC = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_json_strict(body) -> tuple[Column, Column]:
    """``(value, ok)`` for a raw body: ``ok`` is true when the text is exactly
    one JSON value, surrounded by white space at most. Spark's parser stops
    after the first value, so the text is also parsed wrapped as ``[body]``
    (must hold one element) and, when it contains ']', as ``[body,0]`` (must
    hold two): together these reject any trailing text. Duplicate keys keep
    the last value (``spark.sql.variant.allowDuplicateKeys``)."""
    b = _c(body)
    one = F.try_parse_json(F.concat(F.lit("["), b, F.lit("]")))
    one_arr = F.try_variant_get(one, "$", "array<variant>")
    two = F.try_parse_json(F.concat(F.lit("["), b, F.lit(",0]")))
    two_ok = F.when(F.instr(b, "]") == 0, F.lit(True)) \
              .otherwise(F.coalesce(F.size(F.try_variant_get(two, "$", "array<variant>")) == 2, F.lit(False)))
    ok = b.isNotNull() & F.coalesce(F.size(one_arr) == 1, F.lit(False)) & two_ok
    value = F.when(ok, F.try_variant_get(one, "$[0]", "variant"))
    return value, ok


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_numeric(kind: Column) -> Column:
    return kind.isin(*_NUMERIC) | kind.startswith("DECIMAL")


def js_truthy(v, kind=None) -> Column:
    """JavaScript truthiness of a member value: false for absent, null, false,
    zero and ''; true otherwise (so ' ', '0', [] and {} are true). ``kind`` is
    the value's ``schema_of_variant``, when already computed."""
    v = _c(v)
    k = _kind(v) if kind is None else _c(kind)
    return (F.when(v.isNull() | (k == "VOID"), F.lit(False))
            .when(k == "BOOLEAN", F.coalesce(F.try_variant_get(v, "$", "boolean"), F.lit(False)))
            .when(k == "STRING", F.try_variant_get(v, "$", "string") != "")
            .when(_is_numeric(k), F.coalesce(F.try_variant_get(v, "$", "double") != 0, F.lit(True)))
            .otherwise(F.lit(True)))


def _scalar_text(v: Column, k: Column) -> Column:
    """String(x) of a non-array value (numbers and booleans: their JSON text)."""
    return (F.when(k == "STRING", F.try_variant_get(v, "$", "string"))
            .when(k.startswith("OBJECT"), F.lit("[object Object]"))
            .otherwise(F.to_json(v)))


def _element_text(e: Column) -> Column:
    """String(x) of an array element: null is ''. Nested arrays flatten with
    commas; their string elements are taken from the JSON text."""
    k = _kind(e)
    return (F.when(e.isNull() | (k == "VOID"), F.lit(""))
            .when(k.startswith("ARRAY"), F.regexp_replace(F.to_json(e), r'"((?:[^"\\]|\\.)*)"|null|[\[\]]', "$1"))
            .otherwise(_scalar_text(e, k)))


def js_text(v, kind=None, falsy_empty: bool = True) -> Column:
    """``String(value || "")``: falsy values give ''; strings as they are;
    arrays join their elements' text with commas; objects give
    '[object Object]'; numbers and booleans their JSON text. With
    ``falsy_empty=False`` only absent and null give ''."""
    v = _c(v)
    k = _kind(v) if kind is None else _c(kind)
    arr = F.array_join(F.transform(F.try_variant_get(v, "$", "array<variant>"), _element_text), ",")
    text = F.when(k.startswith("ARRAY"), arr).otherwise(_scalar_text(v, k))
    empty = ~js_truthy(v, k) if falsy_empty else (v.isNull() | (k == "VOID"))
    return F.when(empty, F.lit("")).otherwise(text)
