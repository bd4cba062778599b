"""Small log tables for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

LOG_SCHEMA = "topic_partition int, msg_offset bigint, broker_time timestamp, msg_key string, value string"
T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def at(seconds: float = 0, ms: int = 0) -> datetime:
    return T0 + timedelta(seconds=seconds, milliseconds=ms)


def log_rows(values, start: datetime = T0, step_ms: int = 1000, partition: int = 0):
    """``(partition, offset, broker_time, value)`` rows in arrival order."""
    return [(partition, i, start + timedelta(milliseconds=i * step_ms), v) for i, v in enumerate(values)]


def logs_df(spark, rows):
    return spark.createDataFrame([(p, o, t, None, v) for p, o, t, v in rows], LOG_SCHEMA).drop("msg_key")
