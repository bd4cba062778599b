"""Live alerts for aggregators that stall or fall silent.

Each host's heartbeats are followed in streaming state.  A heartbeat whose message count has moved, or is zero after a
restart, is progress; a span without progress that lasts longer than the patience is an outage.  A timer per host goes
off when nothing comes at all.  Heartbeats may be read in any order: an outage that a late one shortens or disproves is
corrected.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from edgetally.session import new_folder, use_utc
from edgetally.sinks.keyed import KeyedTable
from edgetally.sources import tables as TB
from edgetally.streaming import jobs as J

HEARTBEATS = "hostname string, reported_at timestamp, message_count bigint"
PATIENCE_SECONDS = 30  # three report intervals
KEEP_DAYS = 7          # heartbeats that come later than this are left out
STATE = "times array<bigint>, counts array<bigint>"
# Times in microseconds.  Every host has one open span, from its last progress on; ``alerted_at`` says since when it counts as an outage.
SPAN = ("hostname string, last_progress_at bigint, message_count bigint, recovered_at bigint, flat_reports bigint, "
        "seen_at bigint, alerted_at bigint, gone boolean")
Span = tuple[int, int | None, int]


def merged(times: np.ndarray, counts: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """Reports in order of time, one for each time, the one with the largest count; those older than ``keep`` go.

    The progress report before the oldest one kept stays as well, as the start of what follows."""
    order = np.lexsort((counts, times))
    times, counts = times[order], counts[order]
    last = np.r_[times[1:] != times[:-1], True]
    times, counts = times[last], counts[last]
    starts = np.flatnonzero(_progress(counts) & (times <= times[-1] - keep))
    return (times, counts) if not len(starts) else (times[starts[-1]:], counts[starts[-1]:])


def _progress(counts: np.ndarray) -> np.ndarray:
    return np.r_[True, (counts[1:] != counts[:-1]) | (counts[1:] == 0)]


def spans(times: np.ndarray, counts: np.ndarray, patience: int) -> dict[int, Span]:
    """Spans without progress by their start: those longer than ``patience``, and the last one, which is still open."""
    if not len(times):
        return {}
    at = np.flatnonzero(_progress(counts))
    flat = np.diff(np.r_[at, len(times)]) - 1
    starts, ends = times[at], np.r_[times[at[1:]], 0]
    found = {int(starts[i]): (int(counts[at[i]]), int(ends[i]), int(flat[i])) for i in np.flatnonzero(ends[:-1] - starts[:-1] > patience)}
    return found | {int(starts[-1]): (int(counts[at[-1]]), None, int(flat[-1]))}


def changed_spans(beats: DataFrame, patience_seconds: int = PATIENCE_SECONDS, timers: bool = True) -> DataFrame:
    """A stream of heartbeats as a stream of spans that are new, have changed or are gone (``SPAN``)."""
    patience, keep = patience_seconds * 1_000_000, KEEP_DAYS * 86_400_000_000

    def follow(key: tuple[str], frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        old = [np.array(x, np.int64) for x in (state.get if state.exists else ([], []))]
        before = spans(*old, patience)
        if state.hasTimedOut:
            now, alerted = old, state.getCurrentProcessingTimeMs() * 1000
            changed = dict([max(before.items())])
        else:
            came = pd.concat(frames)
            new = [came[c].to_numpy(np.int64) for c in ("time", "message_count")]
            now, alerted = merged(*(np.concatenate(pair) for pair in zip(old, new)), keep), None
            state.update(tuple(x.tolist() for x in now))
            after = spans(*now, patience)
            changed = {start: span for start, span in after.items() if before.get(start) != span}
            changed |= {start: None for start in before if start not in after and start >= now[0][0]}
            if timers:
                state.setTimeoutDuration(patience_seconds * 1000)
        seen, rows = int(now[0][-1]), []
        for start, span in changed.items():
            count, end, flat = span or (0, None, 0)
            until = end or seen
            since = alerted or (start + patience if until - start > patience else None)
            rows.append((key[0], start, count, end, flat, seen, since, span is None))
        frame = pd.DataFrame(rows, columns=[c.split()[0] for c in SPAN.split(", ")])
        yield frame.astype({"recovered_at": "Int64", "alerted_at": "Int64"})

    timed = beats.select("hostname", F.unix_micros("reported_at").alias("time"), "message_count")
    return timed.groupBy("hostname").applyInPandasWithState(
        follow, SPAN, STATE, "update", GroupStateTimeout.ProcessingTimeTimeout if timers else GroupStateTimeout.NoTimeout)


def newest_spans(rows: DataFrame) -> DataFrame:
    rest = ("message_count", "recovered_at", "flat_reports", "seen_at", "alerted_at", "gone")
    return rows.groupBy("hostname", "last_progress_at").agg(
        *[F.max_by(c, "version").alias(c) for c in rest], F.max("version").alias("version"))


def span_table(root: str) -> KeyedTable:
    return KeyedTable(root, f"{SPAN}, version bigint", newest_spans)


def start_outage_alerts(beats: DataFrame, root: str, checkpoint: str, patience_seconds: int = PATIENCE_SECONDS,
                        available_now: bool = True, processing_time: str = "10 seconds"):
    """Keep the spans of all hosts under ``root``.  A live job has timers; a bounded read ends before they could go off."""
    J.use_rocksdb(beats.sparkSession)
    table, columns = span_table(root), [c.split()[0] for c in SPAN.split(", ")]

    def publish(batch: DataFrame, batch_id: int) -> None:
        if not table.write(batch.select(*columns, F.lit(batch_id).cast("bigint").alias("version")), batch_id):
            J.commit_state(batch)

    writer = changed_spans(beats, patience_seconds, timers=not available_now).writeStream.outputMode("update")
    return J._run(writer.foreachBatch(publish), checkpoint, available_now, processing_time)


def outages(spark: SparkSession, root: str, now: datetime | None = None, patience_seconds: int = PATIENCE_SECONDS) -> DataFrame:
    """All outages up to ``now``, by default the latest heartbeat of any host: ``recovered_at`` is null while one lasts."""
    held = span_table(root).read(spark).where("not gone")
    latest = held.agg(F.max("seen_at")).first()[0] if now is None else int(now.timestamp() * 1_000_000)
    if latest is None:
        latest = 0
    long = F.coalesce("recovered_at", F.lit(latest)) - F.col("last_progress_at") > patience_seconds * 1_000_000
    return held.where(long).select(
        "hostname", F.timestamp_micros("last_progress_at").alias("last_progress_at"), "message_count",
        F.timestamp_micros("recovered_at").alias("recovered_at"), "flat_reports")


def heartbeat_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored heartbeats read as a stream."""
    path = TB.table_path(tables_dir, "host_heartbeats")
    return spark.readStream.schema(HEARTBEATS).parquet(path[:-1] + "[" + path[-1] + "]")


def outage_alerts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the heartbeats through the alerts; returns every outage, recovered or not."""
    use_utc(spark)
    root = new_folder(spark, "outages")
    start_outage_alerts(heartbeat_reports(spark, tables_dir), f"{root}/spans", f"{root}/checkpoint")
    return outages(spark, f"{root}/spans")
