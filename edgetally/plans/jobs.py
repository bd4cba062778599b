"""Batch jobs over a folder of tables, one function per job.

Each job takes a ``SparkSession`` and the folder holding the tables
(``edge_logs``, ``metric_updates``, ``lookup_updates``, ``host_heartbeats``,
``metric_specs``, ``lookup_specs``) and returns a DataFrame.  Jobs that write
(changelogs, stores, quarantine) write into a fresh folder under the
session's checkpoint folder and return what reads back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgetally import specs as S
from edgetally.operators import changelog as C
from edgetally.operators import metrics as M
from edgetally.operators import monitor as MON
from edgetally.operators import parse as P
from edgetally.operators import quality as Q
from edgetally.operators import upkeep as U
from edgetally.operators.enrich import enrich_columns, enrich_tags
from edgetally.operators.export import render, series_key
from edgetally.plans import publish as PUB
from edgetally.session import checkpoint_root, new_folder, use_utc
from edgetally.sinks import changelog as CL
from edgetally.sinks.pointer import TablePointer
from edgetally.sinks.http import DryRun, HttpDocuments, HttpPoints, Transport, sent_operations
from edgetally.sinks.stores import DocumentStore, PointStore, forward_logs, read_forwarded, version_at
from edgetally.sources import tables as TB

# Times at which the publishing jobs are evaluated over the stored changelogs.
PUBLISH_NOW = "2025-05-13T12:00:30Z"
BACKFILL_NOW = "2025-05-14T00:00:30Z"
RANGE_FROM = "2025-05-13T11:50:00Z"
RANGE_TO = "2025-05-13T12:00:00Z"


def _logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return TB.edge_logs(spark, tables_dir)


def _timed(spark, tables_dir, metrics=(), lookups=()) -> DataFrame:
    fields = [*M.metric_fields(metrics), *M.lookup_fields(lookups)]
    return P.timed_records(_logs(spark, tables_dir), fields)


# -- parsing and projections ------------------------------------------------

def parse_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that are JSON objects, with their top-level fields as text."""
    return P.parse_logs(_logs(spark, tables_dir))


def route_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message marked include or exclude by the prefilter rule on type and cachegroup."""
    return P.route_logs(_logs(spark, tables_dir))


def event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event time of every parsed message that has a valid one, and the field it came from."""
    return P.event_time(_logs(spark, tables_dir))


def tag_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each timed record's tag texts per configured metric, skipping metrics with a missing tag."""
    metrics = TB.metric_specs(spark, tables_dir)
    return M.tag_projection(_timed(spark, tables_dir, metrics), metrics)


def measure_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each timed record's measure as a 64-bit integer per sum or mean metric it feeds."""
    metrics = TB.metric_specs(spark, tables_dir)
    return M.measure_projection(_timed(spark, tables_dir, metrics), metrics)


def metric_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One keyed row per timed record and configured metric it feeds."""
    metrics = TB.metric_specs(spark, tables_dir)
    return M.metric_fanout(_timed(spark, tables_dir, metrics), metrics)


def metric_select(spark: SparkSession, tables_dir: str, name: str = "sum_b") -> DataFrame:
    """The fanned-out rows of exactly one metric (default sum_b)."""
    return M.metric_select(metric_fanout(spark, tables_dir), name)


def lookup_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One (key, value) pair per configured lookup from every timed record."""
    lookups = TB.lookup_specs(spark, tables_dir)
    return M.lookup_pairs(_timed(spark, tables_dir, lookups=lookups), lookups)


def rejected_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every parse, time, tag, measure or lookup failure with its raw message to a quarantine table, and read it."""
    logs = _logs(spark, tables_dir)
    rejects = Q.rejected_records(logs, TB.metric_specs(spark, tables_dir), TB.lookup_specs(spark, tables_dir))
    rejects = rejects.select(*Q.REJECT_COLUMNS)
    folder = new_folder(spark, "quarantine")
    rejects.write.parquet(folder)
    return spark.read.schema(rejects.schema).parquet(folder)


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejects per arrival hour, stage and metric or lookup, for data-quality monitoring."""
    logs = _logs(spark, tables_dir)
    rejects = Q.rejected_records(logs, TB.metric_specs(spark, tables_dir), TB.lookup_specs(spark, tables_dir))
    return Q.reject_summary(rejects)


# -- windowed metrics -------------------------------------------------------

def _single(spark, tables_dir, metric: S.Metric, columns) -> DataFrame:
    return M.windowed_metric(_timed(spark, tables_dir, [metric]), metric).select(*columns)


def windowed_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per minute by status, edge host and origin host."""
    return _single(spark, tables_dir, S.COUNT_PSSC, ["window_start", "pssc", "phn", "shn", "value"])


def windowed_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes sent per minute by edge host and origin host (exact 64-bit sum)."""
    return _single(spark, tables_dir, S.SUM_B, ["window_start", "phn", "shn", "n", "value"])


def windowed_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean time taken per minute by edge host and origin host."""
    return _single(spark, tables_dir, S.MEAN_TTMS, ["window_start", "phn", "shn", "n", "total", "value"])


def windowed_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes per request per minute by edge host and origin host."""
    timed = _timed(spark, tables_dir, [S.SUM_B])
    return M.windowed_ratio(timed, ["phn", "shn"], "b")


def multi_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every configured metric per minute from one read of the logs and one shuffle."""
    metrics = TB.metric_specs(spark, tables_dir)
    return M.multi_metric(_timed(spark, tables_dir, metrics), metrics)


def latest_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lookup's current mapping learned from the logs: last value per key by arrival."""
    lookups = TB.lookup_specs(spark, tables_dir)
    pairs = M.lookup_pairs(_timed(spark, tables_dir, lookups=lookups), lookups)
    return M.latest_lookup(pairs)


def _enriched(spark, tables_dir, metric: S.Metric, columns) -> DataFrame:
    """A metric labelled with lookups learned from all timed records."""
    lookups = TB.lookup_specs(spark, tables_dir)
    timed = _timed(spark, tables_dir, [metric], lookups)
    current = M.latest_lookup(M.lookup_pairs(timed, lookups))
    table = M.windowed_metric(timed, metric)
    return enrich_columns(table, metric, {lk.name: lk for lk in lookups}, current).select(*columns)


def enriched_count_pssc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per minute by status, edge and origin, labelled with cachegroup and cdn."""
    return _enriched(spark, tables_dir, S.COUNT_PSSC,
                     ["window_start", "pssc", "phn", "shn", "cachegroup", "cdn", "value"])


def enriched_count_crc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per minute by cache result, edge and origin, labelled with cachegroup and cdn."""
    return _enriched(spark, tables_dir, S.COUNT_CRC,
                     ["window_start", "crc", "phn", "shn", "cachegroup", "cdn", "value"])


def enriched_sum_b(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes per minute by edge and origin, labelled with cachegroup and cdn."""
    return _enriched(spark, tables_dir, S.SUM_B,
                     ["window_start", "phn", "shn", "cachegroup", "cdn", "n", "value"])


def enriched_mean_ttms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean time taken per minute by edge and origin, labelled with cachegroup and cdn."""
    return _enriched(spark, tables_dir, S.MEAN_TTMS,
                     ["window_start", "phn", "shn", "cachegroup", "cdn", "n", "total", "value"])


def downsample_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every metric's hourly figures per cachegroup and cdn, without the single hosts, to a table, and read it."""
    metrics, lookups = TB.metric_specs(spark, tables_dir), TB.lookup_specs(spark, tables_dir)
    timed = _timed(spark, tables_dir, metrics, lookups)
    current = M.latest_lookup(M.lookup_pairs(timed, lookups))
    hourly = U.downsample(timed, metrics, {lk.name: lk for lk in lookups}, current)
    folder = new_folder(spark, "hourly-metrics")
    hourly.write.parquet(folder)
    return spark.read.schema(hourly.schema).parquet(folder)


def service_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly service quality per cachegroup and cdn: requests, errors, cache hits, bytes and slow response times."""
    return M.service_report(P.timed_records(_logs(spark, tables_dir), M.REPORT_FIELDS))


# -- monitors ---------------------------------------------------------------

def message_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative timed records per topic partition at each 10-second tick with records."""
    return MON.message_count(_timed(spark, tables_dir)).select("topic_partition", "tick", "value")


def partition_stalls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10-second ticks where a partition's cumulative count stopped rising, gaps filled."""
    return MON.partition_stalls(MON.message_count(_timed(spark, tables_dir)))


def stall_detect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heartbeats whose non-zero cumulative count equals the host's previous report."""
    use_utc(spark)
    return MON.stall_detect(TB.host_heartbeats(spark, tables_dir))


def restart_detect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heartbeats whose cumulative count fell: an aggregator restart."""
    use_utc(spark)
    return MON.restart_detect(TB.host_heartbeats(spark, tables_dir))


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages delivered more than once, per partition and hour of first arrival."""
    use_utc(spark)
    return MON.duplicate_deliveries(TB.edge_logs(spark, tables_dir))


def route_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute exponentially weighted rates of processed and dropped messages on 5-second ticks."""
    logs = _logs(spark, tables_dir)
    routed = P.with_fields(logs, ["type", "cachegroup"]).select(
        "broker_time",
        F.when(F.col("_is_object"), P.route_column(F.col("type"), F.col("cachegroup")))
        .otherwise(F.lit("exclude")).alias("route"))
    return MON.route_rate(routed, messages=logs.select("broker_time"))


def lateness_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timed records per arrival hour: on time, late but accepted, too late."""
    return MON.lateness_summary(_timed(spark, tables_dir))


def late_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each timed record still updates its window under the 24-hour lateness rule."""
    return MON.late_data(_timed(spark, tables_dir))


def heartbeat_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative message counts as messageCount points, also written to a point store."""
    counts = MON.message_count(_timed(spark, tables_dir))
    lines = MON.heartbeat_lines(counts).checkpoint()
    PointStore(new_folder(spark, "heartbeat-points")).write(lines.select("line"))
    return lines


# -- changelogs -------------------------------------------------------------

def _current(spark, tables_dir) -> DataFrame:
    use_utc(spark)
    return C.changelog_read(TB.metric_updates(spark, tables_dir))


def series_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct series and current windows per metric and hour."""
    return MON.series_cardinality(_current(spark, tables_dir))


def changelog_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current metric table: the latest update of every series and window."""
    return _current(spark, tables_dir).drop("window_start_ms")


def current_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current lookup tables: the last value written per lookup and key."""
    use_utc(spark)
    return C.current_lookups(TB.lookup_updates(spark, tables_dir))


def time_range(spark: SparkSession, tables_dir: str, start: str = RANGE_FROM, end: str = RANGE_TO) -> DataFrame:
    """Current metric windows starting in a closed time range."""
    use_utc(spark)
    lo, hi = PUB.epoch_ms(start), PUB.epoch_ms(end)
    return C.changelog_read(TB.metric_updates(spark, tables_dir), lo, hi).drop("window_start_ms")


def series_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series strings split back into measurement and ordered tag pairs."""
    use_utc(spark)
    return C.series_columns(TB.metric_updates(spark, tables_dir), TB.metric_specs(spark, tables_dir))


def _lookup_enriched(spark, tables_dir) -> DataFrame:
    use_utc(spark)
    return PUB.enriched_current(TB.metric_updates(spark, tables_dir), TB.lookup_updates(spark, tables_dir),
                                TB.metric_specs(spark, tables_dir), TB.lookup_specs(spark, tables_dir))


def lookup_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current metric rows with lookup values appended as tags, chains included."""
    return _lookup_enriched(spark, tables_dir).select(
        "measurement", "series", "window_start", "tags", "long_value", "double_value")


def series_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The escaped series identity of every enriched metric row."""
    rows = _lookup_enriched(spark, tables_dir)
    tags = F.coalesce(F.col("tags"), F.array().cast("array<struct<key:string,value:string>>"))
    return rows.select("measurement", "series", "window_start",
                       series_key(F.col("measurement"), tags).alias("series_key"))


def export_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched metric rows rendered as line-protocol points."""
    return render(_lookup_enriched(spark, tables_dir)).select("measurement", "series", "window_start", "line")


def export_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched metric rows rendered as documents with stable ids."""
    return render(_lookup_enriched(spark, tables_dir)).select(
        "measurement", "series", "window_start", F.col("doc_id").alias("id"), "doc")


def lookup_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of a lookup mapping in the lookup changelog."""
    use_utc(spark)
    return Q.lookup_history(TB.lookup_updates(spark, tables_dir))


def lookup_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series whose appended lookup tags are missing, with the windows affected."""
    return Q.lookup_misses(_lookup_enriched(spark, tables_dir))


def remapped_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series whose lookup key had several values, so republishing splits their identity."""
    return Q.remapped_series(_lookup_enriched(spark, tables_dir), TB.lookup_updates(spark, tables_dir))


def stale_published_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows whose last periodic publish missed a later correction."""
    use_utc(spark)
    return Q.stale_published_windows(TB.metric_updates(spark, tables_dir))


def compact_metric_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the current update of every key to a new location, then switch readers to it."""
    use_utc(spark)
    updates = TB.metric_updates(spark, tables_dir)
    pointer = TablePointer(spark, new_folder(spark, "metric-changelog"))
    pointer.publish(C.latest_updates(updates))
    return pointer.read().select(*updates.columns)


def reconcile_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recount the routed logs, list windows where the metric changelog differs, and write its corrections.

    The corrections are changelog updates in a folder of their own; readers take them together with the changelog."""
    metrics, updates = TB.metric_specs(spark, tables_dir), TB.metric_updates(spark, tables_dir)
    return reconcile(_logs(spark, tables_dir), updates, metrics, new_folder(spark, "metric-corrections"))


def reconcile(logs: DataFrame, updates: DataFrame, metrics: list[S.Metric], corrections_folder: str) -> DataFrame:
    """The differences between a recount of ``logs`` and the changelog ``updates``; writes the updates that mend them."""
    checkpoint_root(logs.sparkSession)
    timed = MON.accepted_records(P.routed_timed_records(logs, M.metric_fields(metrics)))
    found = U.differences(timed, updates, metrics).checkpoint()
    last = updates.agg(F.max("msg_offset")).first()[0]
    U.corrections(found, -1 if last is None else last).write.parquet(corrections_folder)
    return found.select(*U.DIFFERENCE_COLUMNS)


# -- publishing ---------------------------------------------------------------

def _publish_inputs(spark, tables_dir):
    use_utc(spark)
    return (TB.metric_updates(spark, tables_dir), TB.lookup_updates(spark, tables_dir),
            TB.metric_specs(spark, tables_dir), TB.lookup_specs(spark, tables_dir))


def publish_recent(spark: SparkSession, tables_dir: str, now: str = PUBLISH_NOW) -> DataFrame:
    """One periodic publish: the last ten minutes of windows, to the point and document stores."""
    updates, lk_updates, metrics, lookups = _publish_inputs(spark, tables_dir)
    root = new_folder(spark, "publish")
    return PUB.publish_recent(spark, updates, lk_updates, metrics, lookups, PUB.epoch_ms(now),
                              PointStore(f"{root}/points"), DocumentStore(f"{root}/documents"))


def publish_historical_labels(spark: SparkSession, tables_dir: str, points: PointStore | None = None,
                              documents: DocumentStore | None = None) -> DataFrame:
    """Publish all windows under the labels in force at their time, to stores of their own.

    Traffic from before a host moved stays with its old cachegroup and cdn."""
    inputs, root = _publish_inputs(spark, tables_dir), new_folder(spark, "publish-history")
    rows = PUB.rows_with_past_labels(*inputs).checkpoint()
    PUB.write_sinks(rows, points or PointStore(f"{root}/points"), documents or DocumentStore(f"{root}/documents"))
    return rows.select("measurement", "series", "window_start", "series_key", "doc_id", "long_value", "double_value")


def _held(spark: SparkSession, points: PointStore, documents: DocumentStore) -> DataFrame:
    """What both stores hold: ``store, item, window_start, value, content``."""
    time_us = (F.col("time_ns") / 1000).cast("bigint")
    lines = points.read(spark).select(
        F.lit("points").alias("store"), F.col("series_key").alias("item"), F.timestamp_micros(time_us).alias("window_start"),
        F.regexp_extract("line", r" value=([^ ]*) [0-9]+$", 1).cast("double").alias("value"), F.col("line").alias("content"))
    fields = F.from_json("doc", "`@timestamp` timestamp, value double")
    return lines.unionByName(documents.read(spark).select(
        F.lit("documents").alias("store"), F.col("id").alias("item"), fields["@timestamp"].alias("window_start"),
        fields["value"].alias("value"), F.col("doc").alias("content")))


def publish_twice(spark: SparkSession, tables_dir: str, now: str = PUBLISH_NOW) -> DataFrame:
    """Publish the same recent windows twice into the same stores and return what these hold; a change is an error."""
    inputs, root = _publish_inputs(spark, tables_dir), new_folder(spark, "publish-twice")
    points, documents = PointStore(f"{root}/points"), DocumentStore(f"{root}/documents")
    held = []
    for k in (1, 2):
        PUB.publish_recent(spark, *inputs, PUB.epoch_ms(now), points, documents)
        held.append(_held(spark, points, documents).checkpoint())
    first, second = held
    if not (first.exceptAll(second).isEmpty() and second.exceptAll(first).isEmpty()):
        raise RuntimeError("publishing again changed what the stores hold")
    return second


def purge_remapped_series(spark: SparkSession, tables_dir: str, points: PointStore | None = None,
                          documents: DocumentStore | None = None) -> DataFrame:
    """Delete points and documents stored under labels from before a lookup mapping changed, and list them."""
    inputs, root = _publish_inputs(spark, tables_dir), new_folder(spark, "purge")
    stale = PUB.stale_labels(*inputs).checkpoint()
    PUB.purge(stale, points or PointStore(f"{root}/points"), documents or DocumentStore(f"{root}/documents"))
    return stale.select("measurement", "series", "window_start", "stale_series_key", "stale_doc_id")


def backfill(spark: SparkSession, tables_dir: str, now: str = BACKFILL_NOW) -> DataFrame:
    """One backfill: the last 24 hours of windows, hour chunks newest first, each window once."""
    updates, lk_updates, metrics, lookups = _publish_inputs(spark, tables_dir)
    root = new_folder(spark, "backfill")
    return PUB.backfill(spark, updates, lk_updates, metrics, lookups, PUB.epoch_ms(now),
                        PointStore(f"{root}/points"), DocumentStore(f"{root}/documents"), stage=f"{root}/stage")


def publish_over_http(spark: SparkSession, tables_dir: str, now: str = BACKFILL_NOW, url: str = "http://localhost",
                      transport: Transport | None = None) -> DataFrame:
    """One backfill sent to both databases as HTTP requests, and what each request held.

    Unless a ``transport`` is given, this is a dry run: requests are made and noted, but not sent."""
    updates, lk_updates, metrics, lookups = _publish_inputs(spark, tables_dir)
    root, send = new_folder(spark, "http"), transport or DryRun()
    points = HttpPoints(url, "aTimeSeries", "autogen", send, log=f"{root}/sent-points")
    documents = HttpDocuments(url, "snafu", send, "doc", log=f"{root}/sent-documents")
    rows = PUB.backfill(spark, updates, lk_updates, metrics, lookups, PUB.epoch_ms(now), points, documents, stage=f"{root}/stage")
    sent = sent_operations(spark, points.log).unionByName(sent_operations(spark, documents.log))
    return PUB.delivered(sent, rows)


def multi_sink(spark: SparkSession, tables_dir: str, points_on: bool = True, documents_on: bool = True,
               now: str = PUBLISH_NOW) -> DataFrame:
    """One computed publish sent to the enabled sinks, with the rows each received."""
    updates, lk_updates, metrics, lookups = _publish_inputs(spark, tables_dir)
    lo, hi = PUB.recent_range(PUB.epoch_ms(now))
    rows = PUB.publish_rows(updates, lk_updates, metrics, lookups, lo, hi)
    root = new_folder(spark, "multi-sink")
    return PUB.multi_sink(spark, rows, PointStore(f"{root}/points") if points_on else None,
                          DocumentStore(f"{root}/documents") if documents_on else None,
                          version=version_at(PUB.epoch_ms(now)))


def point_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rendered points written to a point store and read back, one per series and time."""
    lines = render(_lookup_enriched(spark, tables_dir)).select("line")
    store = PointStore(new_folder(spark, "points"))
    store.write(lines)
    return store.read(spark)


def document_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rendered documents upserted by id into a document store and read back."""
    docs = render(_lookup_enriched(spark, tables_dir)).select(F.col("doc_id").alias("id"), "doc")
    store = DocumentStore(new_folder(spark, "documents"))
    store.write(docs)
    return store.read(spark)


def forward_logs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forward included messages as gzip JSON lines and read the target back."""
    logs = _logs(spark, tables_dir)
    routed = P.with_fields(logs, ["type", "cachegroup"])
    included = routed.filter(F.col("_is_object") & (P.route_column(F.col("type"), F.col("cachegroup")) == "include"))
    folder = new_folder(spark, "forwarded")
    forward_logs(included.select("value"), folder)
    return read_forwarded(spark, folder)


def changelog_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish metrics and lookups as versioned changelogs and read the metrics back."""
    metrics, lookups = TB.metric_specs(spark, tables_dir), TB.lookup_specs(spark, tables_dir)
    root = new_folder(spark, "changelogs")
    # Metrics and lookups both read the records; the messages are parsed once.
    _timed(spark, tables_dir, metrics, lookups).drop("value").write.parquet(f"{root}/records")
    timed = spark.read.parquet(f"{root}/records")
    version = 1
    CL.write_metric_changelog(M.multi_metric(timed, metrics), root, version)
    CL.write_lookup_changelog(M.latest_pairs(M.lookup_pairs(timed, lookups)), root, version)
    return CL.read_metric_changelog(spark, root).select(*CL.METRIC_COLUMNS)


def recompute_metrics_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute every metric from the routed logs, label it, and rewrite the changelogs."""
    metrics, lookups = TB.metric_specs(spark, tables_dir), TB.lookup_specs(spark, tables_dir)
    return recompute(spark, _logs(spark, tables_dir), metrics, lookups, new_folder(spark, "recompute"))


def recompute(spark: SparkSession, logs: DataFrame, metrics, lookups, root: str) -> DataFrame:
    """Metrics, lookups and quarantine of the routed logs, written under ``root``; returns labelled metrics.

    Three results need the parsed messages.  The logs are parsed once into a
    narrow stage table under ``root`` (field texts and times; the raw message
    is kept only for records that fail a check), and all three read it:
    ``root/metrics`` and ``root/lookups`` (changelogs, version 1) and
    ``root/quarantine``.
    """
    Q.parsed_records(logs, metrics, lookups).write.parquet(f"{root}/stage")
    staged = spark.read.parquet(f"{root}/stage")
    timed = P.timed_only(staged)
    version = 1
    table = M.multi_metric(timed, metrics).checkpoint()
    pairs = M.latest_pairs(M.lookup_pairs(timed, lookups)).checkpoint()
    CL.write_metric_changelog(table, root, version)
    CL.write_lookup_changelog(pairs, root, version)
    Q.failures_of(staged, metrics, lookups).select(*Q.REJECT_COLUMNS, "broker_time").write.parquet(
        f"{root}/quarantine")
    current = pairs.select("lookup_name", "lookup_key", "lookup_value")
    enriched = enrich_tags(table, metrics, {lk.name: lk for lk in lookups}, current)
    return enriched.select("measurement", "window_start", "tags", "n", "total", "value")
