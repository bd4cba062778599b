"""Publishing current metric windows to the point and document stores.

A publish reads both changelogs as they are now, keeps the windows of a time
range (the filter reaches the Parquet scan), labels them with the current
lookups and renders points and documents.  Renders are idempotent: the same
window always gets the same point time and document id, so publishing again
replaces rather than duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgetally import specs as S
from edgetally.operators import changelog as C
from edgetally.operators.enrich import enrich_tags
from edgetally.operators.export import document_id, render, series_key
from edgetally.operators.quality import lookup_periods
from edgetally.session import checkpoint_root
from edgetally.sinks.http import HttpDocuments, HttpPoints
from edgetally.sinks.stores import DocumentStore, PointStore, next_version

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
PUBLISH_COLUMNS = ("measurement", "series", "window_start", "series_key", "line", "doc_id", "doc")


def epoch_ms(t: datetime | str | int) -> int:
    """Epoch milliseconds of a datetime (naive means UTC), ISO text or int."""
    if isinstance(t, int):
        return t
    if isinstance(t, str):
        t = datetime.fromisoformat(t.replace("Z", "+00:00"))
    if t.tzinfo is None:
        t = t.replace(tzinfo=timezone.utc)
    return int(t.timestamp() * 1000)


def floor_minute(ms: int) -> int:
    return ms - ms % MINUTE_MS


def current_with_tags(updates: DataFrame, metrics: Sequence[S.Metric],
                      lo_ms: int | None = None, hi_ms: int | None = None) -> DataFrame:
    """Current metric rows of known metrics in a window range, with their tag pairs."""
    return with_series_tags(C.changelog_read(updates, lo_ms, hi_ms), metrics)


def with_series_tags(cur: DataFrame, metrics: Sequence[S.Metric]) -> DataFrame:
    """Rows ``(measurement, series, ...)`` of known metrics with the tag pairs of their series."""
    names = [m.name for m in metrics]
    cur = cur.filter(C.series_measurement(F.col("series")).isin(names) & F.col("measurement").isin(names))
    return cur.withColumn("tags", C.series_tags(F.col("series"), metrics))


def enriched_current(updates: DataFrame, lookup_updates: DataFrame, metrics: Sequence[S.Metric],
                     lookups: Sequence[S.Lookup], lo_ms: int | None = None, hi_ms: int | None = None) -> DataFrame:
    rows = current_with_tags(updates, metrics, lo_ms, hi_ms)
    return enrich_tags(rows, metrics, {lk.name: lk for lk in lookups}, C.current_lookups(lookup_updates))


def publish_rows(updates: DataFrame, lookup_updates: DataFrame, metrics: Sequence[S.Metric],
                 lookups: Sequence[S.Lookup], lo_ms: int, hi_ms: int) -> DataFrame:
    """Rendered rows of the windows whose start lies in ``[lo_ms, hi_ms]``."""
    rendered = render(enriched_current(updates, lookup_updates, metrics, lookups, lo_ms, hi_ms))
    return rendered.select(*PUBLISH_COLUMNS, "window_start_ms")


def rows_with_past_labels(updates: DataFrame, lookup_updates: DataFrame, metrics: Sequence[S.Metric],
                          lookups: Sequence[S.Lookup]) -> DataFrame:
    """Rendered rows of all windows, each with the lookup values in force when it ended."""
    rows = current_with_tags(updates, metrics)
    periods = lookup_periods(lookup_updates)
    # Periods move back by a window's length, so that they compare with its start.
    moved = periods.withColumn("since", F.col("since") - MINUTE_MS * 1000).withColumn("until", F.col("until") - MINUTE_MS * 1000)
    labelled = enrich_tags(rows, metrics, {lk.name: lk for lk in lookups}, moved, F.unix_micros("window_start"))
    return render(labelled).select(*PUBLISH_COLUMNS, "long_value", "double_value")


def recent_range(now_ms: int, lookback_ms: int = 10 * MINUTE_MS) -> tuple[int, int]:
    """``[floor(now - lookback), floor(now)]``: with 10 minutes, 11 windows including the open one."""
    return floor_minute(now_ms - lookback_ms), floor_minute(now_ms)


def write_sinks(rows: DataFrame, points: PointStore | HttpPoints | None, documents: DocumentStore | HttpDocuments | None,
                version: int | None = None) -> None:
    """Write the rows to each enabled sink; the two writes run as concurrent Spark jobs."""
    tasks = []
    if points is not None:
        tasks.append(lambda: points.write(rows.select("line"), version))
    if documents is not None:
        tasks.append(lambda: documents.write(rows.select(F.col("doc_id").alias("id"), "doc"), version))
    if len(tasks) < 2:
        for task in tasks:
            task()
        return
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        for future in [pool.submit(task) for task in tasks]:
            future.result()


def publish_recent(spark: SparkSession, updates: DataFrame, lookup_updates: DataFrame,
                   metrics: Sequence[S.Metric], lookups: Sequence[S.Lookup], now_ms: int,
                   points: PointStore | HttpPoints | None = None, documents: DocumentStore | HttpDocuments | None = None,
                   lookback_ms: int = 10 * MINUTE_MS) -> DataFrame:
    """One periodic publish at ``now_ms``: render the recent windows and send them.

    The rows are checkpointed first, so both sinks and the caller see one
    computation.  Each run writes a version of its own, so a later publish wins,
    also one for the same ``now_ms`` after a correction.
    """
    lo, hi = recent_range(now_ms, lookback_ms)
    checkpoint_root(spark)
    rows = publish_rows(updates, lookup_updates, metrics, lookups, lo, hi).checkpoint()
    write_sinks(rows, points, documents, version=next_version())
    return rows.select(*PUBLISH_COLUMNS)


def backfill(spark: SparkSession, updates: DataFrame, lookup_updates: DataFrame,
             metrics: Sequence[S.Metric], lookups: Sequence[S.Lookup], now_ms: int,
             points: PointStore | HttpPoints | None = None, documents: DocumentStore | HttpDocuments | None = None,
             span_ms: int = 24 * HOUR_MS, chunk_ms: int = HOUR_MS, stage: str | None = None) -> DataFrame:
    """Republish ``[floor(now) - span, floor(now)]`` once, chunk by chunk, newest first.

    Every window belongs to exactly one chunk ``floor((floor(now) - start) / chunk)``.
    Stored aggregates are read and rendered once.  With a ``stage`` folder the
    rendered rows are written there partitioned by chunk, so each chunk's
    writes read only that chunk; without one they are checkpointed.
    """
    hi = floor_minute(now_ms)
    lo = hi - span_ms
    rows = publish_rows(updates, lookup_updates, metrics, lookups, lo, hi)
    chunk = F.floor((F.lit(hi) - F.col("window_start_ms")) / F.lit(chunk_ms)).cast("int")
    rows = rows.withColumn("chunk", chunk)
    if stage is not None:
        rows.write.partitionBy("chunk").parquet(stage)
        rows = spark.read.schema(rows.schema).parquet(stage)
    else:
        checkpoint_root(spark)
        rows = rows.checkpoint()
    if points is not None or documents is not None:
        for c in range(0, span_ms // chunk_ms + 1):
            write_sinks(rows.filter(F.col("chunk") == c), points, documents, version=next_version())
    return rows.select(*PUBLISH_COLUMNS, "chunk")


def multi_sink(spark: SparkSession, rows: DataFrame, points: PointStore | HttpPoints | None,
               documents: DocumentStore | HttpDocuments | None, version: int | None = None) -> DataFrame:
    """Send one computed result to the enabled sinks; report rows sent per sink."""
    checkpoint_root(spark)
    rows = rows.checkpoint()
    n = rows.count()
    write_sinks(rows, points, documents, version)
    sent = [(name, n) for name, sink in (("points", points), ("documents", documents)) if sink is not None]
    return spark.createDataFrame(sent, "sink string, records bigint")


def delivered(sent: DataFrame, published: DataFrame) -> DataFrame:
    """Operations of an HTTP log (``sent_operations``) with the published window that each one carried.

    Windows that render alike are told apart by number, so each stands for one operation."""
    window = ("measurement", "series", "window_start")
    point = published.select(
        *window, F.lit("point").alias("operation"), F.lit("").alias("id"), F.replace("line", F.lit("\n"), F.lit("\\n")).alias("sent"),
        F.col("series_key").alias("item"), F.col("line").alias("content"))
    document = published.select(*window, F.lit("document").alias("operation"), F.col("doc_id").alias("id"),
                                F.col("doc").alias("sent"), F.col("doc_id").alias("item"), F.col("doc").alias("content"))
    alike = Window.partitionBy("operation", "id", "sent")
    carried = point.unionByName(document).withColumn("nth", F.row_number().over(alike.orderBy(*window)))
    found = sent.select("request", "path", "operation", "target", F.coalesce("item", F.lit("")).alias("id"),
                        F.coalesce("content", F.lit("")).alias("sent"))
    found = found.withColumn("nth", F.row_number().over(alike.orderBy("request")))
    return found.join(carried, ["operation", "id", "sent", "nth"], "left").select(
        "operation", *window, "request", "path", "target", "item", "content")


def stale_labels(updates: DataFrame, lookup_updates: DataFrame, metrics: Sequence[S.Metric],
                 lookups: Sequence[S.Lookup]) -> DataFrame:
    """Identities under which current windows may still be stored from before a lookup mapping changed.

    Every value that a lookup key ever had gives a labelling of a series, a later lookup starting from the value taken.
    Labellings are worked out once per series, and only series with a stale one are joined with their windows."""
    by_name, names = {lk.name: lk for lk in lookups}, [m.name for m in metrics]
    series = updates.select(F.col("topic_name").alias("measurement"), "series").distinct()
    series = series.where(C.series_measurement(F.col("series")).isin(names) & F.col("measurement").isin(names))
    series = series.withColumn("tags", C.series_tags(F.col("series"), metrics))

    def keys(values: DataFrame) -> DataFrame:
        labelled = enrich_tags(series, metrics, by_name, values).where("not lookup_miss")
        tags = F.coalesce("tags", F.array().cast("array<struct<key:string,value:string>>"))
        return labelled.select("measurement", "series", series_key(F.col("measurement"), tags).alias("stale_series_key"))

    ever = lookup_updates.select(F.col("topic_name").alias("lookup_name"), "lookup_key", "lookup_value").distinct()
    stale = keys(ever).subtract(keys(C.current_lookups(lookup_updates)))
    rows = render(enriched_current(updates, lookup_updates, metrics, lookups))
    return rows.select("measurement", "series", "window_start", "window_start_ms").join(
        stale, ["measurement", "series"]).withColumn(
        "stale_doc_id", document_id(F.col("stale_series_key"), F.col("window_start_ms")))


def purge(stale: DataFrame, points: PointStore, documents: DocumentStore) -> None:
    """Delete the points and documents that ``stale_labels`` lists."""
    time_ns = F.col("window_start_ms") * 1_000_000
    points.delete(stale.select(F.col("stale_series_key").alias("series_key"), time_ns.alias("time_ns")).distinct())
    documents.delete(stale.select(F.col("stale_doc_id").alias("id")).distinct())


def changelog_rows(rows: DataFrame) -> DataFrame:
    """Rows of an engine changelog (``read_metric_changelog``) in the shape the renderer takes.

    Counts and sums become ``long_value``, means ``double_value``; ``series``
    is the raw ``name,tag=value,...,`` identity of the row.
    """
    ms = F.unix_millis("window_start")
    series = C.raw_series(F.col("measurement"), F.col("tags"))
    return rows.select(
        "measurement", series.alias("series"), "tags", "window_start", ms.alias("window_start_ms"),
        F.when(F.col("action") == "count", F.col("n")).when(F.col("action") == "sum", F.col("total"))
        .alias("long_value"),
        F.when(F.col("action") == "mean", F.col("value")).alias("double_value"))


def publish_from_changelogs(spark: SparkSession, changelog_root: str, metrics: Sequence[S.Metric],
                            lookups: Sequence[S.Lookup], lo_ms: int | None = None, hi_ms: int | None = None) -> DataFrame:
    """Rendered rows of all windows, or those in ``[lo_ms, hi_ms]``, from the engine's own metric and lookup changelogs.

    Besides the published columns they have the values and the metric's own ``tags``, without the lookups' labels."""
    from edgetally.sinks import changelog as CL

    start, end = (None if ms is None else datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(milliseconds=ms)
                  for ms in (lo_ms, hi_ms))
    rows = changelog_rows(CL.read_metric_changelog(spark, changelog_root, start, end))
    current = CL.read_lookup_changelog(spark, changelog_root)
    rendered = render(enrich_tags(rows, metrics, {lk.name: lk for lk in lookups}, current))
    own = F.slice("tags", F.lit(1), F.size("tags") - F.size("appended"))
    return rendered.select(*PUBLISH_COLUMNS, "window_start_ms", own.alias("tags"), "long_value", "double_value")
