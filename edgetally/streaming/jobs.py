"""Continuous jobs on Structured Streaming.

The log topic is read as a stream (Kafka in production, or files standing in
for it).  Jobs that run on it:

* the prefilter forwards included messages to the aggregation topic and
  meters both routes;
* the parser reads the topic once into a narrow table of records for the
  jobs below;
* the aggregator keeps one-minute windows of every metric open in state and
  writes each micro-batch's updated running totals to the metric changelog,
  with a quarantine query beside it for rejected records;
* the lookup learner writes every (key, value) pair to the lookup changelog;
* the raw reader copies the topic exactly once into a table.

A publisher ticks every minute and republishes recent windows from the
changelogs, and a query listener turns the aggregator's observed record
counts into heartbeat points.

Every job checkpoints its read position and state, and every sink is
idempotent per micro-batch (its id is the changelog version), so a job
stopped at any point resumes from its checkpoint without changing a result.

Lateness.  A record is accepted unless it arrives more than 24 hours after
its window ends, judged by its own arrival time, so acceptance does not
depend on micro-batch boundaries.  State is dropped by a watermark that
follows arrival, not event time, so a broken clock years ahead cannot expire
open windows.  It trails by as long as the source keeps messages, so a
partition that lags loses nothing; should Spark ever report rows dropped by
the watermark, the job fails.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgetally import specs as S
from edgetally.functions import fields as FF
from edgetally.functions.numeric import exact_total
from edgetally.operators import metrics as M
from edgetally.operators import monitor as MON
from edgetally.operators import parse as P
from edgetally.operators import quality as Q
from edgetally.session import checkpoint_root, new_folder, use_utc
from edgetally.sinks import changelog as CL
from edgetally.sinks.files import read_committed, write_once
from edgetally.sources import tables as TB

LOG_SCHEMA = "topic_partition int, msg_offset bigint, broker_time timestamp, msg_key string, value string"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DAY_MS = 86_400_000
# How long the source keeps messages: no partition can lag by more.
RETENTION_HOURS = 7 * 24
FILES_PER_BATCH = 1000
MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def use_rocksdb(spark: SparkSession) -> None:
    """RocksDB state, checkpointed as per-batch changes rather than full snapshots.

    Both settings take effect for queries started without a checkpoint; a
    restarted query keeps the provider recorded in its checkpoint.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


# -- sources ------------------------------------------------------------------

def file_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int = FILES_PER_BATCH,
                    columns: Sequence[str] = TB.LOG_COLUMNS) -> DataFrame:
    """Log messages from Parquet files appearing under ``path`` (a folder or glob), so many files a micro-batch."""
    reader = spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).select(*columns)


def kafka_log_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                     starting_offsets: str = "latest", max_offsets_per_trigger: int | None = None,
                     min_partitions: int | None = None, columns: Sequence[str] = TB.LOG_COLUMNS) -> DataFrame:
    """Log messages from a Kafka topic; a new job starts at the latest offset.

    ``min_partitions`` splits large topic partitions into more tasks without
    a shuffle.  Needs the Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    if min_partitions:
        reader = reader.option("minPartitions", min_partitions)
    return reader.load().select(
        F.col("partition").alias("topic_partition"), F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("broker_time"), F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value")).select(*columns)


def table_stream(spark: SparkSession, tables_dir: str, columns: Sequence[str] = TB.LOG_COLUMNS) -> DataFrame:
    """The stored ``edge_logs`` table read as a stream, in file order."""
    path = TB.table_path(tables_dir, "edge_logs")
    # A glob rather than the file itself: a file stream source wants a
    # folder or a pattern as its base.
    return file_log_stream(spark, path[:-1] + "[" + path[-1] + "]", columns=columns)


def _run(writer, checkpoint: str, available_now: bool = True, processing_time: str | None = None):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
        refuse_drops(query)
    return query


def refuse_drops(query) -> None:
    """Raise if the watermark made a query drop rows: its result would be incomplete."""
    dropped = sum(int(op["numRowsDroppedByWatermark"]) for p in query.recentProgress for op in p["stateOperators"])
    if dropped:
        raise RuntimeError(f"{dropped} records came later than the watermark allows; raise the retention")


def refuse_own_drops(spark: SparkSession) -> None:
    """``refuse_drops`` for the query whose micro-batch calls this; other queries of the session are not looked at.

    ``spark`` is the session that started it: a micro-batch's own session knows no queries."""
    own = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    for query in spark.streams.active:
        if query.id == own:
            refuse_drops(query)


def stop_checked(query) -> None:
    """Stop a continuous query; raises the error that ended it, if it had failed."""
    failure = query.exception()
    query.stop()
    if failure is not None:
        raise failure


def _publish_metrics(spark: SparkSession, metrics: Sequence[S.Metric], changelog_root: str):
    """Write each micro-batch's running totals as one version; a batch after dropped rows fails the job."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        refuse_own_drops(spark)
        if not CL.write_metric_changelog(as_changelog_rows(batch, metrics), changelog_root, batch_id):
            commit_state(batch)

    return publish


def commit_state(batch: DataFrame) -> None:
    """Compute a micro-batch that an earlier run has written already: its state is only kept once every row is read."""
    batch.write.format("noop").mode("append").save()


# -- transformations shared with batch ------------------------------------------

def stateful_metrics(timed: DataFrame, metrics: Sequence[S.Metric],
                     retention_hours: int = RETENTION_HOURS,
                     identity: Callable[[S.Metric], list[Column]] | None = None) -> DataFrame:
    """Running count and exact-sum halves per metric, window and tags (or another identity), in streaming state.

    The watermark runs on ``clock``, the earlier of arrival and window start.  The window column carries the same
    delay, which tells Spark to drop the state of windows that the watermark has passed."""
    hours = retention_hours + 25  # a window takes records for 24 hours after its minute
    window_time = F.timestamp_millis("window_ms")
    clocked = timed.withColumn("clock", F.least("broker_time", window_time)).withWatermark("clock", f"{hours} hours")
    clocked = clocked.withColumn("window_time", window_time.alias(
        "window_time", metadata={"spark.watermarkDelayMs": hours * 3_600_000}))
    return M.summed(clocked, metrics, identity or M.by_slots(metrics), "window_time")


def as_changelog_rows(batch: DataFrame, metrics: Sequence[S.Metric]) -> DataFrame:
    return batch.select(
        "measurement", "action", M.slots_to_tags(metrics).alias("tags"), F.col("window_time").alias("window_start"), "n",
        F.when(F.col("action") != "count", exact_total(F.col("m_hi"), F.col("m_lo"))).alias("total"))


# -- jobs -----------------------------------------------------------------------

def start_parsing(logs: DataFrame, metrics: Sequence[S.Metric], lookups: Sequence[S.Lookup], folder: str, checkpoint: str,
                  available_now: bool = True, processing_time: str = "10 seconds") -> DataFrame:
    """Read, route and parse the log stream once, into a narrow table of records; returns that table as a stream.

    The aggregator, the lookup learner and the quarantine all read the records, not the topic."""
    records = Q.parsed_records(logs, metrics, lookups)
    _run(records.writeStream.format("parquet").option("path", folder).outputMode("append"), checkpoint, available_now, processing_time)
    return logs.sparkSession.readStream.schema(records.schema).option("maxFilesPerTrigger", FILES_PER_BATCH).parquet(folder)


def start_aggregator(logs: DataFrame, metrics: Sequence[S.Metric], changelog_root: str, checkpoint: str,
                     available_now: bool = True, processing_time: str = "10 seconds"):
    """Aggregate the routed log stream into the metric changelog, one version per micro-batch."""
    timed = P.routed_timed_records(logs, M.metric_fields(metrics))
    return aggregate_records(timed, metrics, changelog_root, checkpoint, available_now, processing_time)


def aggregate_records(timed: DataFrame, metrics: Sequence[S.Metric], changelog_root: str, checkpoint: str,
                      available_now: bool = True, processing_time: str = "10 seconds"):
    """Aggregate a stream of timed records into the metric changelog, one version per micro-batch."""
    spark = timed.sparkSession
    use_rocksdb(spark)
    state = stateful_metrics(observe_messages(MON.accepted_records(timed)), metrics)
    writer = state.writeStream.outputMode("update").foreachBatch(_publish_metrics(spark, metrics, changelog_root))
    return _run(writer, checkpoint, available_now, processing_time)


def quarantine_records(records: DataFrame, metrics: Sequence[S.Metric], lookups: Sequence[S.Lookup], folder: str,
                       checkpoint: str, available_now: bool = True, processing_time: str = "10 seconds"):
    """Append every failure of a stream of parsed records to the quarantine table (exactly once)."""
    writer = Q.failures_of(records, metrics, lookups).writeStream.format("parquet").option("path", folder).outputMode("append")
    return _run(writer, checkpoint, available_now, processing_time)


def start_lookup_learner(logs: DataFrame, lookups: Sequence[S.Lookup], changelog_root: str, checkpoint: str,
                         available_now: bool = True, processing_time: str = "10 seconds"):
    """Write every lookup pair of the routed log stream to the lookup changelog; readers take the last per key."""
    timed = P.routed_timed_records(logs, M.lookup_fields(lookups))
    return learn_from_records(timed, lookups, changelog_root, checkpoint, available_now, processing_time)


def learn_from_records(timed: DataFrame, lookups: Sequence[S.Lookup], changelog_root: str, checkpoint: str,
                       available_now: bool = True, processing_time: str = "10 seconds"):
    """Write every lookup pair of a stream of timed records to the lookup changelog."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        CL.write_lookup_changelog(batch, changelog_root, batch_id)

    writer = M.lookup_pairs(timed, lookups).writeStream.outputMode("append").foreachBatch(publish)
    return _run(writer, checkpoint, available_now, processing_time)


def start_prefilter(logs: DataFrame, forward_folder: str, meter_folder: str, checkpoint: str,
                    available_now: bool = True, processing_time: str = "10 seconds"):
    """Forward included messages as gzip JSON lines and record meter counts per micro-batch."""
    spark = logs.sparkSession
    parsed = P.with_fields(logs, ["type", "cachegroup"])
    route = F.when(F.col("_is_object"), P.route_column(F.col("type"), F.col("cachegroup"))).otherwise(
        F.lit("exclude"))
    routed = parsed.select(*TB.LOG_COLUMNS, route.alias("route"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        forward, meters = f"{forward_folder}/batch={batch_id}", f"{meter_folder}/batch={batch_id}"
        # Both read the topic: kept messages would take many times the room that they have there.
        write_once(spark, forward, lambda w, to: w.json(to),
                   batch.filter(F.col("route") == "include").select(*TB.LOG_COLUMNS)
                   .write.options(compression="gzip", timestampFormat=MICROS))
        write_once(spark, meters, lambda w, to: w.parquet(to), MON.meter_counts(batch).write)

    writer = routed.writeStream.outputMode("append").foreachBatch(publish)
    return _run(writer, checkpoint, available_now, processing_time)


def start_raw_copy(logs: DataFrame, folder: str, checkpoint: str, available_now: bool = True,
                   processing_time: str = "10 seconds"):
    writer = logs.writeStream.format("parquet").option("path", folder).outputMode("append")
    return _run(writer, checkpoint, available_now, processing_time)


def start_sum_windows(logs: DataFrame, metric: S.Metric, changelog_root: str, checkpoint: str,
                      available_now: bool = True, processing_time: str = "10 seconds"):
    """One metric over all routes, with running totals written per micro-batch."""
    spark = logs.sparkSession
    use_rocksdb(spark)
    parsed = P.with_fields(logs, [*P.TIME_FIELDS, *M.metric_fields([metric])]).filter(F.col("_is_object"))
    timed = P.with_event_time(parsed).filter(F.col("event_ms").isNotNull())
    timed = MON.accepted_records(timed.withColumn("window_ms", FF.floor_ms(F.col("event_ms"), 60_000)))
    state = stateful_metrics(timed, [metric])
    writer = state.writeStream.outputMode("update").foreachBatch(_publish_metrics(spark, [metric], changelog_root))
    return _run(writer, checkpoint, available_now, processing_time)


# -- readers of what the jobs wrote -----------------------------------------------

def read_forwarded_records(spark: SparkSession, forward_folder: str) -> DataFrame:
    schema = "topic_partition int, msg_offset bigint, broker_time timestamp, value string, batch bigint"
    return read_committed(spark, forward_folder, schema, "json", timestampFormat=MICROS).select(*TB.LOG_COLUMNS)


def read_meter_rates(spark: SparkSession, meter_folder: str) -> DataFrame:
    return MON.meter_rates(read_committed(spark, meter_folder, "meter string, tick_ms bigint, messages bigint"))


# -- jobs over a folder of tables --------------------------------------------------

def log_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the log stream into a table exactly once and read it back."""
    use_utc(spark)
    root = new_folder(spark, "log-source")
    start_raw_copy(table_stream(spark, tables_dir), f"{root}/data", f"{root}/checkpoint")
    return spark.read.schema(LOG_SCHEMA).parquet(f"{root}/data").select(*TB.LOG_COLUMNS)


def prefilter_logs_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the log table, forward included messages as gzip JSON and meter both routes.

    Returns the forwarded messages.
    """
    use_utc(spark)
    root = new_folder(spark, "prefilter")
    start_prefilter(table_stream(spark, tables_dir), f"{root}/forward", f"{root}/meters", f"{root}/checkpoint")
    return read_forwarded_records(spark, f"{root}/forward")


def aggregate_logs_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the routed logs into every configured metric under the lateness rule.

    Rejected records go to a quarantine table; returns the final metric table.
    """
    use_utc(spark)
    metrics, lookups = TB.metric_specs(spark, tables_dir), TB.lookup_specs(spark, tables_dir)
    root = new_folder(spark, "aggregate")
    records = start_parsing(table_stream(spark, tables_dir), metrics, lookups, f"{root}/records", f"{root}/checkpoint-records")
    aggregate_records(P.timed_only(records), metrics, f"{root}/changelogs", f"{root}/checkpoint-metrics")
    quarantine_records(records, metrics, lookups, f"{root}/quarantine", f"{root}/checkpoint-quarantine")
    return CL.read_metric_changelog(spark, f"{root}/changelogs").select(*CL.METRIC_COLUMNS)


def learn_lookups_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the routed logs into the lookup changelog; returns the current mapping per lookup and key."""
    use_utc(spark)
    lookups = TB.lookup_specs(spark, tables_dir)
    root = new_folder(spark, "lookups")
    start_lookup_learner(table_stream(spark, tables_dir), lookups, f"{root}/changelogs", f"{root}/checkpoint")
    return CL.read_lookup_changelog(spark, f"{root}/changelogs")


def stream_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream all logs into running sum_b windows (lateness rule applied); returns the final totals per key."""
    use_utc(spark)
    root = new_folder(spark, "sum-windows")
    start_sum_windows(table_stream(spark, tables_dir), S.SUM_B, f"{root}/changelogs", f"{root}/checkpoint")
    table = CL.read_metric_changelog(spark, f"{root}/changelogs")
    return table.select("window_start", F.col("tags")[0]["value"].alias("phn"),
                        F.col("tags")[1]["value"].alias("shn"), "n", "total")


# -- periodic publication -----------------------------------------------------------

def start_publishing(spark: SparkSession, rendered: Callable[[int, int], DataFrame], points, documents, checkpoint: str,
                     every: str = "60 seconds", lookback_ms: int = 10 * 60_000):
    """Every ``every``, send what ``rendered(lo_ms, hi_ms)`` gives for the recent windows, ``now`` being the trigger time.

    A rate source provides the ticks, so a tick with nothing new still fires.  ``points`` and ``documents`` are stores
    or databases behind HTTP, or None."""
    from edgetally.plans import publish as PUB
    from edgetally.sinks.stores import next_version

    use_utc(spark)
    checkpoint_root(spark)
    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()

    def publish(batch: DataFrame, batch_id: int) -> None:
        row = batch.agg(F.max(F.unix_millis("timestamp")).alias("now")).first()
        if row is None or row.now is None:
            return
        rows = rendered(*PUB.recent_range(row.now, lookback_ms)).checkpoint()
        PUB.write_sinks(rows, points, documents, version=next_version())

    return _run(ticks.writeStream.foreachBatch(publish), checkpoint, available_now=False, processing_time=every)


def start_publisher(spark: SparkSession, tables_dir: str, points_folder: str, documents_folder: str,
                    checkpoint: str, every: str = "60 seconds", lookback_ms: int = 10 * 60_000,
                    changelog_root: str | None = None):
    """Every ``every``, republish the recent windows into file stores.

    Each micro-batch reads both changelogs again, so corrections and new lookup values are picked up.  The changelogs
    are the tables in ``tables_dir``, or with ``changelog_root`` the ones this package's stream jobs write."""
    from edgetally.plans import publish as PUB
    from edgetally.sinks.stores import DocumentStore, PointStore

    metrics, lookups = TB.metric_specs(spark, tables_dir), TB.lookup_specs(spark, tables_dir)

    def rendered(lo: int, hi: int) -> DataFrame:
        if changelog_root is not None:
            return PUB.publish_from_changelogs(spark, changelog_root, metrics, lookups, lo, hi)
        return PUB.publish_rows(TB.metric_updates(spark, tables_dir), TB.lookup_updates(spark, tables_dir), metrics, lookups, lo, hi)

    return start_publishing(spark, rendered, PointStore(points_folder), DocumentStore(documents_folder), checkpoint, every, lookback_ms)


# -- live heartbeat ---------------------------------------------------------------

HEARTBEAT_METRIC = "heartbeat"


def observe_messages(timed: DataFrame) -> DataFrame:
    """Count the timed records of every micro-batch as an observed metric, at no extra pass."""
    return timed.observe(HEARTBEAT_METRIC, F.count(F.lit(1)).alias("messages"))


class HeartbeatListener:
    """Turns each micro-batch's observed count into a cumulative ``messageCount`` point.

    Register with ``spark.streams.addListener(HeartbeatListener(...).listener())``;
    every progress event adds the batch's count to the running total and
    writes one point for this process's host name, stamped with the batch
    time, to the point store.
    """

    def __init__(self, spark: SparkSession, points_folder: str, hostname: str):
        self.spark = spark
        self.points_folder = points_folder
        self.hostname = hostname
        self.total = 0

    def record(self, messages: int, at_ms: int) -> str:
        from edgetally.operators.export import escape
        from edgetally.sinks.stores import PointStore, version_at

        self.total += int(messages)
        line = f"messageCount,hostname={escape(self.hostname, ',= ')} value={self.total} {at_ms * 1_000_000}"
        PointStore(self.points_folder).write(self.spark.createDataFrame([(line,)], "line string"),
                                             version=version_at(at_ms))
        return line

    def listener(self):
        from datetime import datetime

        from pyspark.sql.streaming import StreamingQueryListener

        outer = self

        class _Listener(StreamingQueryListener):
            def onQueryStarted(self, event):
                pass

            def onQueryProgress(self, event):
                row = event.progress.observedMetrics.get(HEARTBEAT_METRIC)
                if row is None:
                    return
                stamp = datetime.fromisoformat(event.progress.timestamp.replace("Z", "+00:00"))
                outer.record(row["messages"], int(stamp.timestamp() * 1000))

            def onQueryIdle(self, event):
                pass

            def onQueryTerminated(self, event):
                pass

        return _Listener()
