"""Topic messages of the aggregator, read back as tables.

A metric message's key is the series text followed by the window start, its value a number; both numbers take 8 bytes,
big-endian, the value as an integer or, for a mean, as a double.  A lookup's keys and values are plain text.  A message
without a value deletes its key.  Keys and values come as hexadecimal text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgetally import specs as S
from edgetally.functions.fields import MAX_EPOCH_MS

METRIC_ITEMS = ("topic_name string, item string, window_start_ms bigint, long_value bigint, double_value double, "
                "deleted boolean, msg_offset bigint")
LOOKUP_ITEMS = "topic_name string, item string, text_value string, deleted boolean, msg_offset bigint"
_NUMBER = 16  # hexadecimal digits of 8 bytes


def _is_hex(text: Column) -> Column:
    return (F.length(text) % 2 == 0) & text.rlike(r"\A[0-9a-fA-F]*\z")


def _text(digits: Column) -> Column:
    """The UTF-8 text of hexadecimal bytes; null if they are none."""
    return F.try_validate_utf8(F.unhex(digits).cast("string"))


def _long(digits: Column) -> Column:
    """The signed 64-bit integer of 16 hexadecimal digits."""
    return F.conv(digits, 16, -10).cast("bigint")


def _double(digits: Column) -> Column:
    """The IEEE double of 16 hexadecimal digits."""
    return F.java_method(F.lit("java.lang.Double"), F.lit("longBitsToDouble"), _long(digits)).cast("double")


def read_messages(messages: DataFrame, metrics: Sequence[S.Metric], lookups: Sequence[S.Lookup]) -> DataFrame:
    """Each message of a configured topic with what it says, or in ``unreadable`` why it says nothing.

    Adds ``is_metric, item`` (the series or lookup key), ``window_start_ms, long_value, double_value, text_value`` and
    ``deleted``."""
    means = [m.name for m in metrics if m.action == "mean"]
    topic, key, value = F.col("topic_name"), F.col("message_key"), F.col("message_value")
    is_metric = topic.isin([m.name for m in metrics])
    rows = messages.where(topic.isin([*(m.name for m in metrics), *(lk.name for lk in lookups)])).withColumn("is_metric", is_metric)
    long_enough = F.length(key) >= _NUMBER
    key_text = F.when(is_metric, F.substring(key, F.lit(1), F.length(key) - _NUMBER)).otherwise(key)
    unreadable = (
        F.when(~_is_hex(key), "the key is not hexadecimal")
        .when(is_metric & ~long_enough, "the key has no window")
        .when(_text(key_text).isNull(), "the key is not UTF-8")
        .when(value.isNotNull() & ~_is_hex(value), "the value is not hexadecimal")
        .when(is_metric & (F.length(value) != _NUMBER), "the value is not a number of 8 bytes")
        .when(~is_metric & value.isNotNull() & _text(value).isNull(), "the value is not UTF-8"))
    rows = rows.withColumn("unreadable", unreadable)
    good, is_mean = F.col("unreadable").isNull(), topic.isin(means)
    return (rows.withColumn("item", F.when(good, _text(key_text)))
            .withColumn("window_start_ms", F.when(good & is_metric, _long(F.right(key, F.lit(_NUMBER)))))
            .withColumn("long_value", F.when(good & is_metric & ~is_mean, _long(value)))
            .withColumn("double_value", F.when(good & is_metric & is_mean & value.isNotNull(), _double(value)))
            .withColumn("text_value", F.when(good & ~is_metric, _text(value)))
            .withColumn("deleted", value.isNull()))


def newest_metric_items(items: DataFrame) -> DataFrame:
    """The newest message per topic, series and window, deletions included; offsets order the messages of a key."""
    return items.groupBy("topic_name", "item", "window_start_ms").agg(
        *[F.max_by(c, "msg_offset").alias(c) for c in ("long_value", "double_value", "deleted")], F.max("msg_offset").alias("msg_offset"))


def newest_lookup_items(items: DataFrame) -> DataFrame:
    """The newest message per topic and lookup key, deletions included."""
    last = items.groupBy("topic_name", "item").agg(F.max_by(F.struct("text_value", "deleted", "msg_offset"), "msg_offset").alias("last"))
    return last.select("topic_name", "item", "last.*")


def current_metrics(items: DataFrame) -> DataFrame:
    """Metric items as the current metric table: ``measurement, series, window_start, window_start_ms`` and the value."""
    in_range = F.abs("window_start_ms") <= MAX_EPOCH_MS
    return items.where("not deleted").select(
        F.col("topic_name").alias("measurement"), F.col("item").alias("series"),
        F.when(in_range, F.timestamp_millis(F.when(in_range, F.col("window_start_ms")))).alias("window_start"),
        "window_start_ms", "long_value", "double_value")


def current_lookups(items: DataFrame) -> DataFrame:
    """Lookup items as ``lookup_name, lookup_key, lookup_value``."""
    return items.where("not deleted").select(
        F.col("topic_name").alias("lookup_name"), F.col("item").alias("lookup_key"), F.col("text_value").alias("lookup_value"))
