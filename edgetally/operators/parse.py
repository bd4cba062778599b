"""Parsing, routing and event time of raw log messages.

Every message is parsed once, against a schema of only the fields the job
reads, all as text.  Later steps work on those columns.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgetally.functions import fields as FF

PARSED = "_msg"
# Prefilter rule: a message goes on to aggregation when its type contains
# the first text and its cachegroup contains the second.
ROUTE_TYPE = "custom_ats_2"
ROUTE_CACHEGROUP = "us-ga-atlanta"
TIME_FIELDS = ("cqtq", "@timestamp")


def with_fields(logs: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Add one text column per field and ``_is_object``; nothing is dropped.

    Numbers keep their JSON text (``200`` and ``"200"`` are both ``200``),
    arrays and objects become compact JSON, missing or null fields are null.
    """
    wanted = list(dict.fromkeys(fields))
    parsed = logs.withColumn(PARSED, FF.parse_object(F.col("value"), wanted))
    cols = [FF.field_text(F.col(PARSED), F.col("value"), f).alias(FF.column_name(f)) for f in wanted]
    # The fields leave through a one-element generator.  Filters on them
    # cannot be pushed below it, so the optimizer never copies the JSON parse
    # into a filter condition: every message is parsed exactly once.
    once = F.inline(F.array(F.struct(*cols, FF.is_object(F.col(PARSED)).alias("_is_object"))))
    return parsed.select(*logs.columns, once)


def parse_logs(logs: DataFrame, fields: Iterable[str] = tuple(FF.LOG_FIELDS)) -> DataFrame:
    """Messages that are JSON objects, with their fields as text."""
    wanted = list(dict.fromkeys(fields))
    out = with_fields(logs, wanted).filter(F.col("_is_object"))
    return out.select("topic_partition", "msg_offset", "broker_time", *[FF.column_name(f) for f in wanted])


def route_column(type_text: Column, cachegroup_text: Column,
                 type_needle: str = ROUTE_TYPE, cachegroup_needle: str = ROUTE_CACHEGROUP) -> Column:
    """``include`` when both prefilter tests pass, else ``exclude``."""
    ok = FF.json_contains(type_text, type_needle) & FF.json_contains(cachegroup_text, cachegroup_needle)
    return F.when(ok, F.lit("include")).otherwise(F.lit("exclude"))


def may_be_included(value: Column) -> Column:
    """False for messages that the prefilter rule surely excludes, judged by their raw text alone.

    JSON can write the letters of the rule's two texts only as they are or as a ``\\u`` escape."""
    escaped = value.contains("\\u")
    return (value.contains(ROUTE_TYPE) & value.contains(ROUTE_CACHEGROUP)) | escaped


def route_logs(logs: DataFrame, type_needle: str = ROUTE_TYPE,
               cachegroup_needle: str = ROUTE_CACHEGROUP) -> DataFrame:
    """Every message marked include or exclude; non-objects are excluded."""
    parsed = with_fields(logs, ["type", "cachegroup"])
    route = route_column(F.col("type"), F.col("cachegroup"), type_needle, cachegroup_needle)
    route = F.when(F.col("_is_object"), route).otherwise(F.lit("exclude"))
    return parsed.select("topic_partition", "msg_offset", route.alias("route"))


def with_event_time(parsed: DataFrame) -> DataFrame:
    """Add ``event_ms``, ``event_time`` and ``time_source`` to parsed messages.

    Like the fields, the time leaves through a one-element generator, so a
    filter on it is not re-evaluated below (and the time computed twice).
    """
    ms, source = FF.event_ms(F.col("value"), F.col("cqtq"), F.col("at_timestamp"))
    once = F.inline(F.array(F.struct(ms.alias("event_ms"), source.alias("time_source"))))
    return parsed.select("*", once).withColumn("event_time", F.timestamp_millis(F.col("event_ms")))


def timed_records(logs: DataFrame, fields: Iterable[str] = ()) -> DataFrame:
    """Parsed messages with a valid event time, and the given fields as text.

    Adds ``window_ms`` (event time floored to the minute) for the aggregations.
    """
    wanted = list(dict.fromkeys([*TIME_FIELDS, *fields]))
    out = with_event_time(with_fields(logs, wanted).filter(F.col("_is_object")))
    out = out.filter(F.col("event_ms").isNotNull())
    return out.withColumn("window_ms", FF.floor_ms(F.col("event_ms"), 60_000))


def routed_timed_records(logs: DataFrame, fields: Iterable[str] = ()) -> DataFrame:
    """Messages the prefilter includes that have a valid event time, with ``window_ms``."""
    wanted = list(dict.fromkeys([*TIME_FIELDS, "type", "cachegroup", *fields]))
    parsed = with_fields(logs, wanted).filter(F.col("_is_object"))
    routed = parsed.filter(route_column(F.col("type"), F.col("cachegroup")) == "include")
    return timed_only(with_event_time(routed))


def timed_only(parsed: DataFrame) -> DataFrame:
    """Parsed messages that have a valid event time, with ``window_ms``."""
    return parsed.filter(F.col("event_ms").isNotNull()).withColumn("window_ms", FF.floor_ms(F.col("event_ms"), 60_000))


def event_time(logs: DataFrame) -> DataFrame:
    """``topic_partition, msg_offset, broker_time, event_time, time_source`` per timed record."""
    return timed_records(logs).select("topic_partition", "msg_offset", "broker_time", "event_time", "time_source")
