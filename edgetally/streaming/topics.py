"""The aggregator's results as topic messages: bytes that publishers outside Spark read.

A metric has a topic of its own name.  A message's key is the series text followed by the window start, its value the
current figure; both numbers take 8 bytes, big-endian.  A lookup's topic holds its keys and values as plain text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgetally import specs as S
from edgetally.functions.numeric import exact_total
from edgetally.operators import metrics as M
from edgetally.operators import monitor as MON
from edgetally.operators import parse as P
from edgetally.session import new_folder, use_utc
from edgetally.sinks import changelog as CL
from edgetally.sinks.files import read_committed, write_once
from edgetally.sources import tables as TB
from edgetally.streaming import jobs as J

MESSAGE_SCHEMA = "topic string, key binary, value binary, version bigint"


def long_bytes(number: Column) -> Column:
    """A BIGINT as 8 bytes, big-endian."""
    return F.unhex(F.lpad(F.hex(number), 16, "0"))


def double_bytes(number: Column) -> Column:
    """A DOUBLE as its 8 IEEE bytes, big-endian."""
    bits = F.java_method(F.lit("java.lang.Double"), F.lit("doubleToLongBits"), number)
    return F.when(number.isNotNull(), long_bytes(bits.cast("bigint")))


def metric_messages(totals: DataFrame) -> DataFrame:
    """Running totals by series text as ``topic, key, value``; a sum outside 64 bits gives a null value, a deletion."""
    total = exact_total(F.col("m_hi"), F.col("m_lo"))
    action = F.col("action")
    value = (F.when(action == "count", long_bytes(F.col("n"))).when(action == "sum", long_bytes(total))
             .otherwise(double_bytes(M.metric_value(action, F.col("n"), total))))
    return totals.select(F.col("measurement").alias("topic"), F.concat(
        F.encode("series", "UTF-8"), long_bytes(F.unix_millis("window_time"))).alias("key"), value.alias("value"))


def lookup_messages(pairs: DataFrame) -> DataFrame:
    """Lookup pairs as ``topic, key, value``."""
    return pairs.select(F.col("lookup_name").alias("topic"), F.encode("lookup_key", "UTF-8").alias("key"),
                        F.encode("lookup_value", "UTF-8").alias("value"))


def start_metric_topics(logs: DataFrame, metrics: Sequence[S.Metric], folder: str, checkpoint: str,
                        send: Callable[[DataFrame], None] | None = None, available_now: bool = True,
                        processing_time: str = "10 seconds"):
    """Publish every running metric update of the routed log stream as a message, one version per micro-batch.

    ``send`` may pass the messages on as well, to Kafka for instance (``sinks.http.write_kafka``)."""
    spark = logs.sparkSession
    J.use_rocksdb(spark)
    timed = MON.accepted_records(P.routed_timed_records(logs, M.metric_fields(metrics)))
    totals = J.stateful_metrics(timed, metrics, identity=M.by_series)

    def publish(batch: DataFrame, batch_id: int) -> None:
        J.refuse_own_drops(spark)
        messages, path = metric_messages(batch), f"{folder}/version={batch_id}"
        if not write_once(spark, path, lambda w, to: w.parquet(to), messages.write):
            J.commit_state(batch)
        if send is not None:
            send(read_committed(spark, folder, MESSAGE_SCHEMA).where(F.col("version") == batch_id))

    writer = totals.writeStream.outputMode("update").foreachBatch(publish)
    return J._run(writer, checkpoint, available_now, processing_time)


def last_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The last message per topic and key; a key whose last value is null is deleted."""
    messages = read_committed(spark, folder, MESSAGE_SCHEMA)
    last = messages.groupBy("topic", "key").agg(F.max_by("value", "version").alias("value"))
    return last.where("value is not null")


def aggregator_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the logs into metric and lookup topics; returns the last message per key, its bytes as hex."""
    use_utc(spark)
    metrics, lookups = TB.metric_specs(spark, tables_dir), TB.lookup_specs(spark, tables_dir)
    root, logs = new_folder(spark, "topics"), J.table_stream(spark, tables_dir)
    start_metric_topics(logs, metrics, f"{root}/metrics", f"{root}/checkpoint-metrics")
    J.start_lookup_learner(logs, lookups, root, f"{root}/checkpoint-lookups")
    messages = last_messages(spark, f"{root}/metrics").unionByName(lookup_messages(CL.read_lookup_changelog(spark, root)))
    return messages.select("topic", F.lower(F.hex("key")).alias("message_key"), F.lower(F.hex("value")).alias("message_value"))
