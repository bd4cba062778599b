"""Throughput and health monitors: message counts, stalls, meters, lateness.

All of them first aggregate the records into fixed ticks (a shuffle of a few
partial rows per task), and only then run window functions over the tick
series, whose length depends on the time span and not on the data volume.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgetally.functions import fields as FF
from edgetally.functions.scan import ewma
from edgetally.operators.export import epoch_ns_text, escape_tag

HEARTBEAT_TICK_MS = 10_000
METER_TICK_MS = 5_000
METER_ALPHA = 1.0 - math.exp(-5.0 / 60.0)
DAY_MS = 86_400_000


def broker_ms():
    return F.unix_millis(F.col("broker_time"))


def message_count(timed: DataFrame, host: str = "topic_partition", tick_ms: int = HEARTBEAT_TICK_MS) -> DataFrame:
    """Cumulative timed records per host at the end of every tick that holds records."""
    ticks = (timed.select(host, FF.floor_ms(broker_ms(), tick_ms).alias("tick_ms"))
             .groupBy(host, "tick_ms").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy(host).orderBy("tick_ms").rowsBetween(Window.unboundedPreceding, 0)
    return ticks.select(host, F.timestamp_millis("tick_ms").alias("tick"), F.sum("n").over(w).alias("value"),
                        "tick_ms")


def heartbeat_lines(counts: DataFrame, host: str = "topic_partition") -> DataFrame:
    """``messageCount,hostname=<host> value=<n> <tick ns>`` per count row."""
    line = F.concat(F.lit("messageCount,hostname="), escape_tag(F.col(host).cast("string")), F.lit(" value="),
                    F.col("value").cast("string"), F.lit(" "), epoch_ns_text(F.col("tick_ms")))
    return counts.select(host, "tick", line.alias("line"))


def fill_ticks(counts: DataFrame, host: str = "topic_partition", tick_ms: int = HEARTBEAT_TICK_MS) -> DataFrame:
    """Every tick from a host's first to its last, empty ticks carrying the previous value.

    Each row expands into itself and the empty ticks up to the next row, so
    no join against a tick grid is needed.
    """
    w = Window.partitionBy(host).orderBy("tick_ms")
    nxt = F.lead("tick_ms").over(w)
    spans = counts.select(host, "tick_ms", "value", nxt.alias("_next"))
    last = F.coalesce(F.col("_next") - F.lit(tick_ms), F.col("tick_ms"))
    filled = spans.select(host, "value", F.explode(F.sequence("tick_ms", last, F.lit(tick_ms))).alias("tick_ms"))
    return filled


def partition_stalls(counts: DataFrame, host: str = "topic_partition",
                     tick_ms: int = HEARTBEAT_TICK_MS) -> DataFrame:
    """Ticks where the cumulative count is non-zero and equal to the previous tick's."""
    filled = fill_ticks(counts, host, tick_ms)
    prev = F.lag("value").over(Window.partitionBy(host).orderBy("tick_ms"))
    stalled = F.coalesce((F.col("value") != 0) & (F.col("value") == prev), F.lit(False))
    return filled.select(host, F.timestamp_millis("tick_ms").alias("tick"), "value", stalled.alias("stalled"))


def stall_detect(heartbeats: DataFrame) -> DataFrame:
    """Reports whose count is non-zero and unchanged since the host's previous report.

    Repeated reports count once; two counts at one time keep the larger.
    Missing reports are not filled, and a falling count is a restart.
    """
    reports = heartbeats.groupBy("hostname", "reported_at").agg(F.max("message_count").alias("message_count"))
    prev = F.lag("message_count").over(Window.partitionBy("hostname").orderBy("reported_at"))
    stalled = F.coalesce((F.col("message_count") != 0) & (F.col("message_count") == prev), F.lit(False))
    return reports.select("hostname", "reported_at", "message_count", stalled.alias("stalled"))


def restart_detect(heartbeats: DataFrame) -> DataFrame:
    """Reports where a host's cumulative count fell below its previous report: a process restart.

    ``lost`` is the previous count, the messages counted before the restart
    that the new process no longer reports.
    """
    reports = heartbeats.groupBy("hostname", "reported_at").agg(F.max("message_count").alias("message_count"))
    w = Window.partitionBy("hostname").orderBy("reported_at")
    prev = F.lag("message_count").over(w)
    prev_at = F.lag("reported_at").over(w)
    out = reports.select("hostname", "reported_at", "message_count", prev.alias("previous_count"),
                         prev_at.alias("previous_at"))
    return out.filter(F.col("message_count") < F.col("previous_count"))


def duplicate_deliveries(logs: DataFrame) -> DataFrame:
    """Messages delivered more than once, per partition and hour of first arrival.

    A copy has the partition and offset of the original and arrives later;
    every copy counts again in the metrics, so this reports how much
    at-least-once delivery inflates them.
    """
    per_msg = logs.groupBy("topic_partition", "msg_offset").agg(
        F.count(F.lit(1)).alias("deliveries"), F.min("broker_time").alias("first_at"))
    dup = per_msg.filter(F.col("deliveries") > 1)
    return dup.groupBy("topic_partition", F.date_trunc("hour", "first_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"), F.sum(F.col("deliveries") - 1).alias("extra_deliveries"))


def series_cardinality(current: DataFrame) -> DataFrame:
    """Distinct series and current windows per metric and hour of window start.

    The number of series a time-series store holds is its main cost; this
    shows which metric's tags make it grow.  Input is the current metric
    table (``measurement, series, window_start``).
    """
    hour = F.date_trunc("hour", F.col("window_start"))
    return current.groupBy("measurement", hour.alias("hour")).agg(
        F.count_distinct("series").alias("series"), F.count(F.lit(1)).alias("windows"))


def tick_grid(bounds: DataFrame, tick_ms: int, block: int = 4096) -> DataFrame:
    """All ticks from ``lo_ms`` to ``hi_ms`` of a one-row bounds frame, as ``(idx, tick_ms)``.

    Generated block by block, so no single row expands into the whole range.
    """
    n = (F.col("hi_ms") - F.col("lo_ms")) / F.lit(tick_ms)
    blocks = bounds.select("lo_ms", n.cast("bigint").alias("_last"),
                           F.explode(F.sequence(F.lit(0), F.floor(n / block).cast("bigint"))).alias("_b"))
    blocks = blocks.repartition("_b")
    idx = F.explode(F.sequence(F.col("_b") * block, F.least((F.col("_b") + 1) * block - 1, F.col("_last"))))
    grid = blocks.select("lo_ms", idx.alias("idx"))
    return grid.select("idx", (F.col("lo_ms") + F.col("idx") * tick_ms).alias("tick_ms"))


def meter_counts(routed: DataFrame, tick_ms: int = METER_TICK_MS) -> DataFrame:
    """Messages per meter (``processed`` = include, ``dropped`` = exclude) and tick."""
    meter = F.when(F.col("route") == "include", F.lit("processed")).otherwise(F.lit("dropped"))
    return (routed.select(meter.alias("meter"), FF.floor_ms(broker_ms(), tick_ms).alias("tick_ms"))
            .groupBy("meter", "tick_ms").agg(F.count(F.lit(1)).alias("messages")))


def tick_bounds(messages: DataFrame, tick_ms: int = METER_TICK_MS) -> DataFrame:
    """One row ``(lo_ms, hi_ms)``: the ticks of the earliest and latest ``broker_time``.

    Reads only the arrival-time column, so it costs a column scan, not a parse.
    """
    tick = FF.floor_ms(broker_ms(), tick_ms)
    return messages.agg(F.min(tick).alias("lo_ms"), F.max(tick).alias("hi_ms"))


def meter_rates(counts: DataFrame, tick_ms: int = METER_TICK_MS, alpha: float = METER_ALPHA,
                bounds: DataFrame | None = None) -> DataFrame:
    """Exponentially weighted rate per meter over every tick of a range.

    ``counts`` is ``(meter, tick_ms, messages)``, possibly with several rows
    per tick (they are added).  Both meters cover the same range, empty ticks
    included: ``bounds`` (see ``tick_bounds``), or else the earliest to the
    latest counted tick.
    """
    if bounds is None:
        bounds = counts.agg(F.min("tick_ms").alias("lo_ms"), F.max("tick_ms").alias("hi_ms"))
    grid = tick_grid(bounds, tick_ms)
    zeros = grid.select(F.explode(F.array(F.lit("processed"), F.lit("dropped"))).alias("meter"), "idx", "tick_ms",
                        F.lit(0).cast("bigint").alias("messages"))
    # Ticks with messages and the zero grid meet in one aggregation, no join.
    dense = (zeros.unionByName(counts.select("meter", F.lit(None).cast("bigint").alias("idx"), "tick_ms",
                                             F.col("messages").cast("bigint").alias("messages")))
             .groupBy("meter", "tick_ms").agg(F.max("idx").alias("idx"), F.sum("messages").alias("messages")))
    dense = dense.filter(F.col("idx").isNotNull())
    rated = ewma(dense.withColumn("x", F.col("messages") / F.lit(tick_ms / 1000.0)), ["meter"], "idx", "x", alpha)
    return rated.select("meter", F.timestamp_millis("tick_ms").alias("tick"), "messages", "rate")


def route_rate(routed: DataFrame, tick_ms: int = METER_TICK_MS, alpha: float = METER_ALPHA,
               messages: DataFrame | None = None) -> DataFrame:
    """One-minute exponentially weighted rate of processed and dropped messages per tick.

    ``routed`` has ``broker_time`` and ``route``; ``messages``, when given,
    is the raw message table whose arrival times set the tick range.
    """
    bounds = tick_bounds(messages, tick_ms) if messages is not None else None
    return meter_rates(meter_counts(routed, tick_ms), tick_ms, alpha, bounds)


def lateness_summary(timed: DataFrame, allowed_ms: int = DAY_MS) -> DataFrame:
    """Timed records per hour of arrival: on time, late but accepted, and too late.

    On time means arriving before the window closed; too late means more than
    ``allowed_ms`` after it.  ``max_lateness_ms`` is the largest lateness seen.
    """
    lateness = broker_ms() - (F.col("window_ms") + F.lit(60_000))
    hour = F.date_trunc("hour", F.col("broker_time"))
    return timed.select(hour.alias("hour"), lateness.alias("lateness")).groupBy("hour").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("lateness") <= 0, 1)).alias("on_time"),
        F.count(F.when((F.col("lateness") > 0) & (F.col("lateness") <= allowed_ms), 1)).alias("late"),
        F.count(F.when(F.col("lateness") > allowed_ms, 1)).alias("too_late"),
        F.max("lateness").alias("max_lateness_ms"))


def accepted_records(timed: DataFrame, allowed_ms: int = DAY_MS) -> DataFrame:
    """Timed records arriving at most ``allowed_ms`` after their window ends."""
    lateness = broker_ms() - (F.col("window_ms") + F.lit(60_000))
    return timed.filter(lateness <= F.lit(allowed_ms))


def late_data(timed: DataFrame, allowed_ms: int = DAY_MS) -> DataFrame:
    """Whether each timed record still updates its one-minute window.

    Lateness is the arrival time minus the window end; a record is accepted
    unless it arrives more than ``allowed_ms`` after its window closed.
    """
    lateness = broker_ms() - (F.col("window_ms") + F.lit(60_000))
    return timed.select("topic_partition", "msg_offset", F.timestamp_millis("window_ms").alias("window_start"),
                        lateness.alias("lateness_ms"), (lateness <= F.lit(allowed_ms)).alias("accepted"))
