"""The publisher beside an aggregator: reads its topics and sends labelled metrics to both databases over HTTP.

One stream keeps two tables of the newest message per key, metrics and lookups, and sets unreadable messages aside.
Every minute the last ten minutes are published from those tables; once a bounded stream is read, every window is.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgetally import specs as S
from edgetally.operators import messages as MSG
from edgetally.operators.enrich import enrich_tags
from edgetally.operators.export import render
from edgetally.plans import publish as PUB
from edgetally.session import checkpoint_root, new_folder, use_utc
from edgetally.sinks.files import read_committed, write_once
from edgetally.sinks.http import DryRun, HttpDocuments, HttpPoints, Transport, sent_operations
from edgetally.sinks.keyed import KeyedTable
from edgetally.sources import tables as TB
from edgetally.streaming import jobs as J

TOPIC_SCHEMA = ("topic_name string, topic_partition int, msg_offset bigint, broker_time timestamp, message_key string, "
                "message_value string")


@dataclass(frozen=True)
class TopicTables:
    """What the aggregator's topics say now, kept under a folder."""

    root: str
    metrics: Sequence[S.Metric]
    lookups: Sequence[S.Lookup]

    @cached_property
    def metric_items(self) -> KeyedTable:
        return KeyedTable(f"{self.root}/metrics", MSG.METRIC_ITEMS, MSG.newest_metric_items)

    @cached_property
    def lookup_items(self) -> KeyedTable:
        return KeyedTable(f"{self.root}/lookups", MSG.LOOKUP_ITEMS, MSG.newest_lookup_items)

    def add(self, messages: DataFrame, version: int) -> None:
        """Take in messages; a version that was taken in before, in part or whole, is completed and changes nothing."""
        spark, read = messages.sparkSession, MSG.read_messages(messages, self.metrics, self.lookups).persist()
        columns = lambda schema: [field.split()[0] for field in schema.split(", ")]
        try:
            write_once(spark, f"{self.root}/unreadable/version={int(version)}", lambda w, to: w.parquet(to),
                       read.where("unreadable is not null").select(*columns(TOPIC_SCHEMA), "unreadable").write)
            good = read.where("unreadable is null")
            self.metric_items.write(MSG.newest_metric_items(good.where("is_metric")).select(*columns(MSG.METRIC_ITEMS)), version)
            self.lookup_items.write(MSG.newest_lookup_items(good.where("not is_metric")).select(*columns(MSG.LOOKUP_ITEMS)), version)
        finally:
            read.unpersist()

    def unreadable(self, spark: SparkSession) -> DataFrame:
        return read_committed(spark, f"{self.root}/unreadable", f"{TOPIC_SCHEMA}, unreadable string")

    def rendered(self, spark: SparkSession, lo_ms: int | None = None, hi_ms: int | None = None) -> DataFrame:
        """Points and documents of all windows, or those that start in ``[lo_ms, hi_ms]``, under the current labels."""
        current = MSG.current_metrics(self.metric_items.read(spark))
        for bound, inside in ((lo_ms, F.col("window_start_ms") >= lo_ms), (hi_ms, F.col("window_start_ms") <= hi_ms)):
            current = current if bound is None else current.where(inside)
        labels = MSG.current_lookups(self.lookup_items.read(spark))
        rows = enrich_tags(PUB.with_series_tags(current, self.metrics), self.metrics, {lk.name: lk for lk in self.lookups}, labels)
        return render(rows).select(*PUB.PUBLISH_COLUMNS, "long_value", "double_value")


def topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored topic messages read as a stream."""
    path = TB.table_path(tables_dir, "topic_messages")
    return spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", J.FILES_PER_BATCH).parquet(path[:-1] + "[" + path[-1] + "]")


def kafka_topic_stream(spark: SparkSession, bootstrap_servers: str, metrics: Sequence[S.Metric], lookups: Sequence[S.Lookup]) -> DataFrame:
    """The aggregator's topics from their beginning, in the same form.  Needs the Kafka connector on the classpath."""
    names = ",".join([*(m.name for m in metrics), *(lk.name for lk in lookups)])
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("subscribe", names)
    return reader.option("startingOffsets", "earliest").load().select(
        F.col("topic").alias("topic_name"), F.col("partition").alias("topic_partition"), F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("broker_time"), F.lower(F.hex("key")).alias("message_key"), F.lower(F.hex("value")).alias("message_value"))


def start_topic_tables(messages: DataFrame, tables: TopicTables, checkpoint: str, available_now: bool = True,
                       processing_time: str = "10 seconds"):
    """Keep the tables current from a stream of topic messages."""
    return J._run(messages.writeStream.foreachBatch(tables.add), checkpoint, available_now, processing_time)


def run(messages: DataFrame, tables: TopicTables, checkpoints: str, points: HttpPoints, documents: HttpDocuments) -> DataFrame:
    """Read a bounded stream of topic messages, publishing meanwhile; then publish every window and return them.

    A call with the same folders goes on where the last one stopped.  A request or document that a database refuses,
    at any time, fails the job."""
    spark = messages.sparkSession
    publisher = J.start_publishing(spark, lambda lo, hi: tables.rendered(spark, lo, hi), points, documents, f"{checkpoints}/publisher")
    try:
        start_topic_tables(messages, tables, f"{checkpoints}/topics")
    finally:
        J.stop_checked(publisher)
    rows = tables.rendered(spark).checkpoint()
    PUB.write_sinks(rows, points, documents)
    return rows


def received(rows: DataFrame, points: HttpPoints, documents: HttpDocuments) -> DataFrame:
    """Those of the published rows whose point and document both stand in the databases' request logs."""
    spark = rows.sparkSession
    lines = sent_operations(spark, points.log).where("operation = 'point'").select(F.col("content").alias("sent_line")).distinct()
    docs = sent_operations(spark, documents.log).select(F.col("item").alias("sent_id"), F.col("content").alias("sent_doc")).distinct()
    line = F.replace(F.col("line"), F.lit("\n"), F.lit("\\n"))
    return (rows.join(lines, line == F.col("sent_line"), "left_semi")
            .join(docs, (F.col("doc_id") == F.col("sent_id")) & (F.col("doc") == F.col("sent_doc")), "left_semi"))


def _tables(spark: SparkSession, tables_dir: str, root: str) -> TopicTables:
    return TopicTables(root, TB.metric_specs(spark, tables_dir), TB.lookup_specs(spark, tables_dir))


def changelog_topics_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the stored topic messages into the current metric and lookup tables; returns the rows of both."""
    use_utc(spark)
    tables = _tables(spark, tables_dir, new_folder(spark, "topic-tables"))
    tables.add(TB.read_table(spark, tables_dir, "topic_messages"), version=0)
    metrics, lookups = tables.metric_items.read(spark), tables.lookup_items.read(spark)
    return metrics.unionByName(lookups, allowMissingColumns=True).where("not deleted").select(
        "topic_name", "item", "window_start_ms", "long_value", "double_value", "text_value")


def topics_to_databases(spark: SparkSession, tables_dir: str, url: str = "http://localhost", transport: Transport | None = None) -> DataFrame:
    """Stream the stored topic messages to both databases; returns the windows that their requests held.

    Unless a ``transport`` is given, this is a dry run: requests are made and noted, but not sent."""
    use_utc(spark)
    checkpoint_root(spark)
    root, send = new_folder(spark, "publisher"), transport or DryRun()
    points = HttpPoints(url, "aTimeSeries", "autogen", send, log=f"{root}/sent-points")
    documents = HttpDocuments(url, "snafu", send, "doc", log=f"{root}/sent-documents")
    rows = run(topic_stream(spark, tables_dir), _tables(spark, tables_dir, f"{root}/tables"), f"{root}/checkpoints", points, documents)
    return received(rows, points, documents).select(
        "measurement", "series", "window_start", "series_key", "long_value", "double_value", "doc_id")
