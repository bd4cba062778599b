"""All stages as one job: raw log topic, routed logs, metrics and lookups, labelled points and documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgetally.operators import parse as P
from edgetally.plans import publish as PUB
from edgetally.session import new_folder, use_utc
from edgetally.sinks.stores import DocumentStore, PointStore, next_version
from edgetally.sources import tables as TB
from edgetally.streaming import jobs as J


def start_forwarding(logs: DataFrame, folder: str, checkpoint: str, available_now: bool = True,
                     processing_time: str = "10 seconds"):
    """Forward included messages, each exactly once, to a folder that ``forwarded_stream`` reads as the next topic."""
    parsed = P.with_fields(logs.where(P.may_be_included(F.col("value"))), ["type", "cachegroup"])
    included = parsed.where(F.col("_is_object") & (P.route_column(F.col("type"), F.col("cachegroup")) == "include"))
    writer = included.select(*TB.LOG_COLUMNS).writeStream.format("json").outputMode("append").options(
        path=folder, compression="gzip", timestampFormat=J.MICROS)
    return J._run(writer, checkpoint, available_now, processing_time)


def forwarded_stream(spark: SparkSession, folder: str) -> DataFrame:
    reader = spark.readStream.schema(J.LOG_SCHEMA).options(timestampFormat=J.MICROS, maxFilesPerTrigger=J.FILES_PER_BATCH)
    return reader.json(folder).select(*TB.LOG_COLUMNS)


def run(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Run every stage over the stored log topic under ``root``, where a later call resumes them.

    While they run, the last ten minutes are published every minute; once the topic is read, every window is."""
    use_utc(spark)
    metrics, lookups = TB.metric_specs(spark, tables_dir), TB.lookup_specs(spark, tables_dir)
    points, documents = f"{root}/points", f"{root}/documents"
    publisher = J.start_publisher(spark, tables_dir, points, documents, f"{root}/checkpoint-publisher",
                                  changelog_root=f"{root}/changelogs")
    try:
        start_forwarding(J.table_stream(spark, tables_dir), f"{root}/forwarded", f"{root}/checkpoint-forwarding")
        records = J.start_parsing(forwarded_stream(spark, f"{root}/forwarded"), metrics, lookups, f"{root}/records",
                                  f"{root}/checkpoint-records")
        J.aggregate_records(P.timed_only(records), metrics, f"{root}/changelogs", f"{root}/checkpoint-metrics")
        J.quarantine_records(records, metrics, lookups, f"{root}/quarantine", f"{root}/checkpoint-quarantine")
        J.learn_from_records(P.timed_only(records), lookups, f"{root}/changelogs", f"{root}/checkpoint-lookups")
    finally:
        J.stop_checked(publisher)
    rows = PUB.publish_from_changelogs(spark, f"{root}/changelogs", metrics, lookups).checkpoint()
    PUB.write_sinks(rows, PointStore(points), DocumentStore(documents), version=next_version())
    return rows


def logs_to_databases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From the raw log topic to both databases; returns what was published for every window."""
    return run(spark, tables_dir, new_folder(spark, "platform")).select(
        "measurement", "tags", "window_start", "series_key", "long_value", "double_value", "doc_id")
