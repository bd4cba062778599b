"""Live heartbeats: how many messages each aggregator has processed, reported even while none arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgetally.operators import monitor as MON
from edgetally.operators import parse as P
from edgetally.session import new_folder, use_utc
from edgetally.sinks.stores import PointStore
from edgetally.streaming import jobs as J

AGGREGATORS = 4


def start_heartbeat(logs: DataFrame, points: PointStore, checkpoint: str, aggregators: int = AGGREGATORS,
                    available_now: bool = True, processing_time: str = "10 seconds"):
    """Report each aggregator's running count of routed, timed messages as a ``messageCount`` point per micro-batch.

    Aggregator ``i`` reads the partitions whose number leaves ``i`` when divided by the number of aggregators.  A live
    job also listens to a clock, so a stalled aggregator keeps reporting the same count."""
    spark = logs.sparkSession
    J.use_rocksdb(spark)
    counted = P.routed_timed_records(logs).select(
        F.pmod("topic_partition", F.lit(aggregators)).alias("aggregator"), F.lit(1).alias("n"))
    if not available_now:
        clock = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
        counted = counted.unionByName(clock.select(F.lit(None).cast("int").alias("aggregator"), F.lit(0).alias("n")))

    def report(batch: DataFrame, batch_id: int) -> None:
        held = {r.aggregator: r.value for r in batch.collect()}  # one row per aggregator
        counts = spark.createDataFrame([(f"aggregator-{i}", held.get(i, 0)) for i in range(aggregators)],
                                       "hostname string, value bigint")
        counts = counts.withColumn("tick", F.current_timestamp()).withColumn("tick_ms", F.unix_millis("tick"))
        points.write(MON.heartbeat_lines(counts, "hostname").select("line"), version=batch_id)

    totals = counted.groupBy("aggregator").agg(F.sum("n").alias("value"))
    return J._run(totals.writeStream.outputMode("complete").foreachBatch(report), checkpoint, available_now, processing_time)


def last_reports(spark: SparkSession, points: PointStore, aggregators: int = AGGREGATORS) -> DataFrame:
    """``hostname, value``: each aggregator's last report, 0 before its first."""
    reports = points.read(spark).select(
        F.regexp_extract("series_key", "hostname=(.*)$", 1).alias("hostname"), "time_ns",
        F.regexp_extract("line", r" value=(\d+) \d+$", 1).cast("bigint").alias("value"))
    last = reports.groupBy("hostname").agg(F.max_by("value", "time_ns").alias("value"))
    hostnames = spark.range(aggregators).select(F.concat(F.lit("aggregator-"), F.col("id").cast("string")).alias("hostname"))
    return hostnames.join(last, "hostname", "left").select(
        "hostname", F.coalesce("value", F.lit(0)).alias("value"))


def heartbeat_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the logs through four aggregators' message counters; returns the last report of each."""
    use_utc(spark)
    root = new_folder(spark, "heartbeat")
    points = PointStore(f"{root}/points")
    start_heartbeat(J.table_stream(spark, tables_dir), points, f"{root}/checkpoint")
    return last_reports(spark, points)
