"""Typed access to JSON text columns.

The trading tables keep semi-structured data as JSON text: stock item custom fields,
returned delivery data and the bodies of purchase-order files. The reports need
*typed* reads: a key's value counts as a string only when it is a JSON string, and an
object or array at that key must read as null rather than as its text. Spark's
``get_json_object`` cannot tell the two apart, so the text is parsed once into a
``VARIANT`` (``try_parse_json`` gives null for invalid or truncated text) and the
variant's own type is checked.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: "str | Column") -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_doc(text: "str | Column") -> Column:
    """Parse JSON text into a variant; null for null, invalid or truncated text."""
    return F.try_parse_json(_col(text))


def json_kind(value: "str | Column") -> Column:
    """The top-level JSON type of a variant: OBJECT, ARRAY, STRING, BIGINT, VOID, ..."""
    return F.regexp_extract(F.schema_of_variant(_col(value)), r"^([A-Z]+)", 1)


def _at(doc: Column, path: str) -> Column:
    return F.try_variant_get(doc, path, "variant")


def json_string(doc: "str | Column", path: str) -> Column:
    """The value at ``path`` if it is a JSON string, else null.

    Absent keys, JSON null, numbers, objects and arrays all give null.
    """
    d = _col(doc)
    v = _at(d, path)
    return F.when(json_kind(v) == "STRING", F.try_variant_get(d, path, "string"))


def json_fragment(doc: "str | Column", path: str) -> Column:
    """The value at ``path`` as JSON text if it is an object or array, else null."""
    d = _col(doc)
    v = _at(d, path)
    return F.when(json_kind(v).isin("OBJECT", "ARRAY"), F.to_json(v))
