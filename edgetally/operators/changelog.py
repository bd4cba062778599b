"""Reading the metric and lookup changelogs as current tables.

A changelog holds every update; the current table keeps, per key, the update
with the highest offset.  ``max_by`` aggregates partially before the shuffle,
and range filters on ``window_start_ms`` are applied before it, so they reach
the Parquet scan.  All updates of one key share a partition, so the offset
alone orders them; taking each fixed-width column by the offset keeps the
aggregation buffers fixed-width, and Spark hash-aggregates them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgetally import specs as S

METRIC_KEY = ("topic_name", "series", "window_start_ms")


def window_filter(updates: DataFrame, lo_ms: int | None = None, hi_ms: int | None = None) -> DataFrame:
    """Updates whose window start lies in ``[lo_ms, hi_ms]`` (closed)."""
    if lo_ms is not None:
        updates = updates.filter(F.col("window_start_ms") >= F.lit(lo_ms))
    if hi_ms is not None:
        updates = updates.filter(F.col("window_start_ms") <= F.lit(hi_ms))
    return updates


def latest_updates(updates: DataFrame) -> DataFrame:
    """The current update per ``(topic_name, series, window_start_ms)``, all columns kept."""
    rest = [c for c in updates.columns if c not in METRIC_KEY and c != "msg_offset"]
    latest = updates.groupBy(*METRIC_KEY).agg(
        F.max("msg_offset").alias("msg_offset"), *[F.max_by(c, "msg_offset").alias(c) for c in rest])
    return latest.select(*updates.columns)


def changelog_read(updates: DataFrame, lo_ms: int | None = None, hi_ms: int | None = None) -> DataFrame:
    """Current metric table: ``measurement, series, window_start, long_value, double_value, updated_at``."""
    cols = ["long_value", "double_value", "broker_time"]
    latest = window_filter(updates, lo_ms, hi_ms).groupBy(*METRIC_KEY).agg(
        *[F.max_by(c, "msg_offset").alias(c) for c in cols])
    return latest.select(
        F.col("topic_name").alias("measurement"), "series",
        F.timestamp_millis("window_start_ms").alias("window_start"),
        "long_value", "double_value", F.col("broker_time").alias("updated_at"),
        "window_start_ms",
    )


def current_lookups(updates: DataFrame) -> DataFrame:
    """Current mapping per lookup and key: ``lookup_name, lookup_key, lookup_value, updated_at``."""
    order = F.struct("msg_offset", "topic_partition", "broker_time")
    latest = updates.groupBy("topic_name", "lookup_key").agg(
        F.max_by(F.struct("lookup_value", "broker_time"), order).alias("_u"))
    return latest.select(F.col("topic_name").alias("lookup_name"), "lookup_key",
                         F.col("_u.lookup_value").alias("lookup_value"),
                         F.col("_u.broker_time").alias("updated_at"))


def _series_pattern(metric: S.Metric) -> str:
    """Java regex of ``name,tag=value,...,`` for one metric, one group per tag value."""
    parts = [r"\Q" + metric.name + r"\E"]
    for i, t in enumerate(metric.tags):
        lazy = "(.*?)" if i < len(metric.tags) - 1 else "(.*)"
        parts.append(r",\Q" + t + r"\E=" + lazy)
    return "(?s)^" + "".join(parts) + ",$"


def raw_series(measurement: Column, tags: Column) -> Column:
    """``name,tag=value,...,``: a row's series string in the changelog, nothing escaped."""
    pairs = F.transform(tags, lambda t: F.concat(t["key"], F.lit("="), t["value"], F.lit(",")))
    return F.concat(measurement, F.lit(","), F.array_join(pairs, ""))


def series_measurement(series: Column) -> Column:
    return F.substring_index(series, ",", 1)


def series_tags(series: Column, metrics: Sequence[S.Metric]) -> Column:
    """Tag pairs of a series string by its metric's tag list; null when malformed.

    A value runs up to the comma followed by the next tag name and ``=``, so
    values may hold commas, ``=`` and spaces.
    """
    meas = series_measurement(series)
    expr = None
    for m in metrics:
        pat = _series_pattern(m)
        pairs = F.array(*[
            F.struct(F.lit(t).alias("key"), F.regexp_extract(series, pat, i + 1).alias("value"))
            for i, t in enumerate(m.tags)
        ])
        branch = F.when(series.rlike(pat), pairs)
        expr = F.when(meas == m.name, branch) if expr is None else expr.when(meas == m.name, branch)
    return expr


def series_columns(updates: DataFrame, metrics: Sequence[S.Metric]) -> DataFrame:
    """One row per distinct series of a known metric: ``series, measurement, tags``."""
    names = [m.name for m in metrics]
    distinct = updates.select("series").distinct()
    meas = series_measurement(F.col("series"))
    return distinct.filter(meas.isin(names)).select(
        "series", meas.alias("measurement"), series_tags(F.col("series"), metrics).alias("tags"))


def time_range(current: DataFrame, lo: Column, hi: Column) -> DataFrame:
    return current.filter(F.col("window_start").between(lo, hi))
