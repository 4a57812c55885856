"""Parsing the JSON message history of a question.

``messages`` is JSON text, usually an array of objects with a ``text`` member.
It is parsed JVM-side into a ``VARIANT`` (no Python), which keeps the
difference between a string, a number and an object for every element:

* NULL, invalid JSON or anything but a top-level array gives no elements;
* an element that is not an object, or has no ``text`` member, has NULL text.

Spark's parser stops after the first complete value.  A text is therefore taken only if it
still parses as the one element of an array and as the member of an object: text behind the value, or
a second value, breaks one of the two.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parsed(messages: Column | str = "messages") -> Column:
    """The messages as a VARIANT, NULL when not one complete JSON value."""
    col = F.col(messages) if isinstance(messages, str) else messages
    in_array = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), col, F.lit("]"))), "$", "array<variant>")
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), col, F.lit("}")))
    return F.when((F.size(in_array) == 1) & in_object.isNotNull(), F.try_parse_json(col))


def elements(messages: Column | str = "messages") -> Column:
    """The top-level array elements as ``array<variant>``, NULL for non-arrays."""
    return F.try_variant_get(parsed(messages), "$", "array<variant>")


def element_text(element: Column | str) -> Column:
    """The ``text`` member of an element as a string, NULL if absent or not an object."""
    col = F.col(element) if isinstance(element, str) else element
    return F.try_variant_get(col, "$.text", "string")


def json_kind(v: Column) -> Column:
    """Top-level JSON type of a parsed VARIANT."""
    sch = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None))
        .when(sch.startswith("ARRAY"), "array")
        .when(sch.startswith("OBJECT"), "object")
        .when(sch == "STRING", "string")
        .when(sch == "BOOLEAN", "boolean")
        .when(sch == "VOID", "null_value")
        .otherwise("number")
    )
