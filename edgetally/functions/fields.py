"""Column expressions that read log fields.

Everything here is a built-in Spark expression, so it runs inside the JVM and
whole-stage code generation; no Python touches a record.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Top-level JSON fields a log message may carry and the column each becomes.
# ``@timestamp`` is not a valid column name, hence ``at_timestamp``.
LOG_FIELDS = {
    "cqtq": "cqtq",
    "@timestamp": "at_timestamp",
    "type": "type",
    "phn": "phn",
    "shn": "shn",
    "pssc": "pssc",
    "crc": "crc",
    "cachegroup": "cachegroup",
    "cdn": "cdn",
    "b": "b",
    "ttms": "ttms",
}

# Follows every message in the text that is parsed, so anything after the message's object shows.
END_FIELD = "_edgetally_end"

# Largest epoch millisecond a Spark TIMESTAMP can hold (microseconds in a long).
MAX_EPOCH_MS = 9_223_372_036_854_775

ISO_MILLIS_UTC = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z$"
ISO_MILLIS_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSX"


def column_name(field: str) -> str:
    """Column name of a log field (``@timestamp`` -> ``at_timestamp``)."""
    return LOG_FIELDS.get(field, field.replace("@", "at_").replace(".", "_"))


def parse_object(value: Column, fields) -> Column:
    """The message as an array: its object, then an end mark.

    Every field is read as text: strings come back unchanged, numbers and booleans as text, arrays and objects as
    compact JSON, and a repeated key keeps its last value.  Only plain JSON is accepted: no single quotes, no NaN."""
    row = T.StructType([T.StructField(f, T.StringType()) for f in [*fields, END_FIELD]])
    marked = F.concat(F.lit("["), value, F.lit(f',{{"{END_FIELD}":"1"}}]'))
    return F.from_json(marked, T.ArrayType(row), {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def is_object(parsed: Column) -> Column:
    """True when the message is one JSON object and nothing else."""
    return F.coalesce((F.size(parsed) == 2) & parsed[0].isNotNull() & parsed[1][END_FIELD].isNotNull(), F.lit(False))


def _depth(text: Column) -> Column:
    """Objects and arrays that a piece of JSON opens and doesn't close, brackets inside strings aside."""
    bare = F.regexp_replace(text, F.lit(r'"(?:[^"\\]|\\.)*+"'), F.lit(""))
    return F.regexp_count(bare, F.lit(r"[{\[]")) - F.regexp_count(bare, F.lit(r"[}\]]"))


def field_text(parsed: Column, value: Column, field: str) -> Column:
    """A field's text, numbers as the message writes them.

    The JSON reader prints fractional numbers anew (``1.50`` as 1.5, ``1e3`` as 1000.0, ``-0`` as 0).  For text of that
    form only, the last value of the field at the message's top level is looked up: a string stays as it is, a number
    gets the text it has there."""
    text = parsed[0][field]
    key = '"' + re.escape(field) + r'"\s*:\s*'
    pattern = key + r'("(?:[^"\\]|\\.)*+"|-?[0-9][0-9.eE+-]*)'
    between = F.transform(F.split(value, pattern), _depth)  # the message around the values found
    level = lambda i: F.aggregate(F.slice(between, F.lit(1), i + 1), F.lit(0), lambda total, depth: total + depth)
    written = F.filter(F.regexp_extract_all(value, F.lit(pattern), F.lit(1)), lambda found, i: F.when(
        found.startswith('"'), found == F.concat(F.lit('"'), text, F.lit('"'))).otherwise(
        found.try_cast("double") == text.try_cast("double")) & (level(i) == 1))
    last = F.try_element_at(written, F.lit(-1))
    printed = text.rlike(r"^-?[0-9]+(\.[0-9]+)?(E-?[0-9]+)?$") & text.rlike("[.E]") | (text == "0") & value.contains("-0")
    return F.when(printed & ~F.coalesce(last.startswith('"'), F.lit(True)), last).otherwise(text)


def to_long(text: Column) -> Column:
    """A field's text as a signed 64-bit integer, truncated toward zero.

    Numbers and numeric strings alike: ``12.9`` -> 12, ``"50"`` -> 50,
    ``-1`` -> -1.  Empty, ``-``, other text and values outside the 64-bit
    range give null.  Two casts: a direct cast to BIGINT would refuse
    ``"12.9"``, and a cast to an integral decimal would round it.
    """
    # Integers take the direct cast; only fractional or exponent text needs
    # the slower decimal route.
    return F.coalesce(text.try_cast("bigint"), text.try_cast("decimal(38,18)").try_cast("bigint"))


def has_key(value: Column, key: str) -> Column:
    """True when the JSON object in ``value`` has ``key`` at the top level."""
    return F.array_contains(F.json_object_keys(value), F.lit(key))


def iso_millis_to_epoch_ms(text: Column) -> Column:
    """Epoch ms of ``yyyy-MM-ddTHH:mm:ss.SSSZ`` text; any other form is null."""
    ts = F.try_to_timestamp(text, F.lit(ISO_MILLIS_PATTERN))
    return F.when(text.rlike(ISO_MILLIS_UTC), F.unix_millis(ts))


def event_ms(value: Column, cqtq: Column, at_timestamp: Column) -> tuple[Column, Column]:
    """Event time in epoch ms and which field gave it.

    ``cqtq`` wins whenever the key is present, even when its value is null or
    not a number (then the record has no time).  ``@timestamp`` is read only
    when ``cqtq`` is absent.  Negative times and times past the timestamp
    range are invalid (null).  The key test re-reads the message only for the
    few records whose ``cqtq`` text is null.
    """
    cqtq_present = F.when(cqtq.isNotNull(), F.lit(True)).otherwise(F.coalesce(has_key(value, "cqtq"), F.lit(False)))
    raw = F.when(cqtq_present, to_long(cqtq)).otherwise(iso_millis_to_epoch_ms(at_timestamp))
    ms = F.when((raw >= 0) & (raw <= MAX_EPOCH_MS), raw)
    source = F.when(cqtq_present, F.lit("cqtq")).otherwise(F.lit("@timestamp"))
    return ms, source


def floor_ms(ms: Column, step_ms: int) -> Column:
    """Floor a non-negative epoch ms to a multiple of ``step_ms``."""
    return ms - F.pmod(ms, F.lit(step_ms))


def json_contains(text: Column, needle: str) -> Column:
    """Prefilter test: substring of a string field, or exact element of an array field.

    Null or missing fields never match.
    """
    arr = F.when(text.startswith("["), F.from_json(text, T.ArrayType(T.StringType())))
    return F.coalesce(
        F.when(arr.isNotNull(), F.array_contains(arr, F.lit(needle))).otherwise(text.contains(needle)),
        F.lit(False),
    )
