"""A lasting archive of the raw log topic, by event hour, that holds every message once.

The topic's messages expire and may be delivered again.  Every run goes on where the last one stopped and adds only
messages that the archive lacks, so a replay after a stop, or a run from the start, changes nothing.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgetally.operators import parse as P
from edgetally.session import new_folder, use_utc
from edgetally.sinks.files import read_committed, write_once
from edgetally.sources import tables as TB
from edgetally.streaming.jobs import _run, table_stream

MESSAGE = ("topic_partition", "msg_offset")
COLUMNS = (*MESSAGE, "broker_time", "msg_key", "value")
ARCHIVE_SCHEMA = ("topic_partition int, msg_offset bigint, broker_time timestamp, msg_key string, value string, "
                  "version bigint, event_hour bigint")


def with_event_hour(logs: DataFrame) -> DataFrame:
    """Add ``event_hour``, the hours from 1970 to a message's event time; null when it has no valid one."""
    timed = P.with_event_time(P.with_fields(logs, P.TIME_FIELDS))
    hour = F.when(F.col("_is_object"), F.expr("event_ms div 3600000"))
    return timed.select(*logs.columns, hour.alias("event_hour"))


def add_messages(logs: DataFrame, folder: str) -> None:
    """Add the messages that the archive lacks, in one write that counts only when complete.

    Deliveries of a message have the same arrival time, so only archived files of the batch's time span are searched
    for them.  One run at a time may write to an archive."""
    spark = logs.sparkSession
    micros = F.unix_micros("broker_time")
    first, last = logs.agg(F.min(micros), F.max(micros)).first()
    if first is None:
        return
    held = read_committed(spark, folder, ARCHIVE_SCHEMA).where(
        F.col("broker_time").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last))))
    new = logs.select(*COLUMNS).dropDuplicates(list(MESSAGE)).join(held.select(*MESSAGE), list(MESSAGE), "left_anti")
    # Rebalancing puts small hours' messages into few files and splits large hours.
    rows = with_event_hour(new).hint("rebalance", F.col("event_hour"))
    write_once(spark, f"{folder}/version={time.time_ns()}", lambda w, to: w.parquet(to), rows.write.partitionBy("event_hour"))


def start_archive(logs: DataFrame, folder: str, checkpoint: str, available_now: bool = True,
                  processing_time: str = "10 minutes"):
    """Archive a stream of ``COLUMNS``: what is there now, or continuously."""
    writer = logs.writeStream.foreachBatch(lambda batch, _: add_messages(batch, folder))
    return _run(writer, checkpoint, available_now, processing_time)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The archived messages with their ``event_hour``; a filter on it reads only the files of those hours."""
    return read_committed(spark, folder, ARCHIVE_SCHEMA).select(*COLUMNS, "event_hour")


def archive_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the log topic and read all of it back, with the hour of each message's event time."""
    use_utc(spark)
    root = new_folder(spark, "log-archive")
    start_archive(table_stream(spark, tables_dir, COLUMNS), f"{root}/messages", f"{root}/checkpoint")
    hour = F.timestamp_seconds(F.col("event_hour") * 3600)
    return read_archive(spark, f"{root}/messages").select(*COLUMNS, hour.alias("hour"))
