"""Typed reading of JSON trip request bodies, entirely in Spark SQL expressions.

A body is parsed once into a ``VARIANT`` (``try_parse_json``: malformed text
gives NULL); each field is then looked up in the variant and coerced by the
kind of JSON value it holds, which ``schema_of_variant`` reports:

* integer fields take a JSON integer, an integral number (``2.0``) or a string
  holding an integer (``"2"``, optionally with a zero fraction such as
  ``"2.0"``); ``2.5``, ``"2.5"``, ``"two"`` and booleans give NULL;
* decimal fields take a number or a numeric string;
* the flag takes any JSON string, kept exactly;
* times take ISO-8601 text with ``T`` or a space and an optional fraction; a
  trailing UTC offset is dropped and the wall-clock time kept.

A field that is missing, JSON ``null`` or not coercible yields NULL, which
is how the caller tells a rejected request from an accepted one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMBER_KIND = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"
_INTEGER_TEXT = r"^[+-]?[0-9]+(\.0*)?$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# ISO-8601 date and time with 'T' or a space, optional fraction and optional
# UTC offset; groups 1 and 2 are the wall-clock date and time.
_TIMESTAMP_TEXT = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def parse_body(body: str | Column) -> Column:
    """The first value of the body as a VARIANT; NULL for NULL, empty or malformed text."""
    return F.try_parse_json(F.col(body) if isinstance(body, str) else body)


def is_single_value(body: str) -> Column:
    """Whether the body is one JSON value and nothing else.

    The parser stops after the first value, so text that follows it would go
    unnoticed. The body is therefore parsed as a member of an array and of an
    object, which only end as expected if it is exactly one value.
    """
    in_array = F.try_parse_json(F.concat(F.lit("["), body, F.lit(",0]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"body":'), body, F.lit(',"end":0}')))
    alone = (
        (F.try_variant_get(in_array, "$[1]", "int") == 0)
        & F.try_variant_get(in_array, "$[2]", "variant").isNull()
        & (F.try_variant_get(in_object, "$.end", "int") == 0)
    )
    return F.coalesce(alone, F.lit(False))


def is_json_object(v: Column) -> Column:
    """True when the parsed body is a JSON object (not an array, scalar or null)."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))


def field_value(v: Column, name: str) -> Column:
    """The field's value as a VARIANT; NULL when the field is absent."""
    return F.try_variant_get(v, f"$['{name}']", "variant")


def _kind(x: Column) -> Column:
    return F.schema_of_variant(x)


def _text(x: Column) -> Column:
    return F.try_variant_get(x, "$", "string")


def as_int(x: Column) -> Column:
    """An INT from a JSON integer, integral number or integer text; else NULL."""
    kind = _kind(x)
    num = F.try_variant_get(x, "$", "double")
    from_number = F.when(
        (num == F.floor(num)) & num.between(INT_MIN, INT_MAX), num.cast("int")
    )
    text = F.trim(_text(x))
    from_text = F.when(
        text.rlike(_INTEGER_TEXT), F.regexp_replace(text, r"\.0*$", "").try_cast("bigint")
    )
    from_text_int = F.when(from_text.between(INT_MIN, INT_MAX), from_text.cast("int"))
    return (
        F.when(kind.rlike(_NUMBER_KIND), from_number)
        .when(kind == "STRING", from_text_int)
        .cast(T.IntegerType())
    )


def as_double(x: Column) -> Column:
    """A DOUBLE from a JSON number or numeric text; else NULL."""
    kind = _kind(x)
    text = F.trim(_text(x))
    return (
        F.when(kind.rlike(_NUMBER_KIND), F.try_variant_get(x, "$", "double"))
        .when((kind == "STRING") & text.rlike(_DECIMAL_TEXT), text.try_cast("double"))
        .cast(T.DoubleType())
    )


def as_string(x: Column) -> Column:
    """The exact text of a JSON string; NULL for any other kind of value."""
    return F.when(_kind(x) == "STRING", _text(x)).cast(T.StringType())


def as_timestamp_ntz(x: Column) -> Column:
    """A zone-less timestamp from ISO-8601 text; an offset is dropped."""
    text = _text(x)
    wall = F.concat_ws(
        " ",
        F.regexp_extract(text, _TIMESTAMP_TEXT, 1),
        F.regexp_extract(text, _TIMESTAMP_TEXT, 2),
    )
    return F.when(
        (_kind(x) == "STRING") & text.rlike(_TIMESTAMP_TEXT), wall.try_cast(T.TimestampNTZType())
    )


def coerce(x: Column, dtype: T.DataType) -> Column:
    """The field value coerced to ``dtype`` by the rules of this module."""
    if isinstance(dtype, T.IntegerType):
        return as_int(x)
    if isinstance(dtype, T.DoubleType):
        return as_double(x)
    if isinstance(dtype, T.StringType):
        return as_string(x)
    if isinstance(dtype, T.TimestampNTZType):
        return as_timestamp_ntz(x)
    raise TypeError(f"no request coercion for {dtype}")
