"""Shop event message payloads: JSON text fields, event time and day."""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql.types import ArrayType, MapType, StringType

from clickstack.functions.clock import epoch_seconds, seconds_to_timestamp, utc_day_text

# Payload fields every shop event job reads, in output order.
EVENT_FIELDS = ("event_type", "category", "item_id", "item_price", "uid", "timestamp")

_TEXT_MAP = MapType(StringType(), StringType())
# A number outside of strings, with all that comes before it since the last one.
_BARE_NUMBER = r'\G((?:[^"0-9\-]|"(?:[^"\\]|\\.)*+")*+)(-?[0-9][0-9.eE+\-]*)'
# Numbers that the JSON reader would write in another way: 12.50, 1e5.
_REWRITTEN_NUMBER = r"[:\[,]\s*-?[0-9]+[.eE]"
_INTEGER_TEXT = r"^-?[0-9]+$"
_NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def payload_map(value: Column) -> Column:
    """Message value (UTF-8 bytes) as a map of text fields.

    A JSON string field gives its content, a number its text as written, JSON
    null or a missing key NULL. The map itself is NULL when the value is not
    exactly one JSON object in valid UTF-8 (truncated, followed by other text,
    single-quoted, an array, a bare literal).
    """
    text = value.cast("string")
    # Within an array, anything after the object spoils the parse or adds an element.
    objects = F.filter(F.array(_objects(text)), lambda found: F.size(found) == 1)

    def as_written(found: Column) -> Column:
        fields, exact = found[0], F.get(_objects(F.regexp_replace(text, _BARE_NUMBER, '$1"$2"')), F.lit(0))
        nested = lambda v: v.startswith("{") | v.startswith("[")
        kept = F.transform_values(fields, lambda k, v: F.when(nested(v), v).otherwise(exact[k]))
        return F.when(text.rlike(_REWRITTEN_NUMBER), kept).otherwise(fields)

    return F.when(F.is_valid_utf8(text), F.get(F.transform(objects, as_written), F.lit(0)))


def _objects(text: Column) -> Column:
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), ArrayType(_TEXT_MAP), strict)


def payload_fields(payload: Column) -> list[Column]:
    """The six event fields of a payload map, as named text columns."""
    return [payload.getItem(name).alias(name) for name in EVENT_FIELDS]


def integer_or_null(text: Column) -> Column:
    """Text holding an integer as BIGINT, else NULL."""
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("long"))


def number_or_null(text: Column) -> Column:
    """Text holding a decimal number as DOUBLE, else NULL (no NaN or Infinity)."""
    return F.when(text.rlike(_NUMBER_TEXT), text.try_cast("double"))


def event_time(timestamp_text: Column) -> Column:
    """Epoch-millisecond text cut to whole seconds, as a TIMESTAMP; else NULL."""
    return seconds_to_timestamp(epoch_seconds(integer_or_null(timestamp_text)))


def event_day(timestamp_text: Column) -> Column:
    """UTC day of an epoch-millisecond text as 'yyyyMMdd'; NULL if not an integer."""
    return utc_day_text(epoch_seconds(integer_or_null(timestamp_text)))
