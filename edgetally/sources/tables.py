"""Batch readers for the stored tables.

``edge_logs`` stands in for the raw log topic: one row per message with its
partition, offset and arrival (broker) time.  ``metric_updates`` and
``lookup_updates`` are the changelog topics the aggregator publishes.  All
readers only name a folder; column pruning and filters reach the Parquet scan
through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgetally import specs as S

LOG_COLUMNS = ("topic_partition", "msg_offset", "broker_time", "value")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def edge_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw log messages: ``topic_partition, msg_offset, broker_time, value``."""
    return read_table(spark, tables_dir, "edge_logs").select(*LOG_COLUMNS)


def metric_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "metric_updates")


def lookup_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lookup_updates")


def host_heartbeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "host_heartbeats")


def metric_specs(spark: SparkSession, tables_dir: str) -> list[S.Metric]:
    return S.load_metrics(spark, table_path(tables_dir, "metric_specs"))


def lookup_specs(spark: SparkSession, tables_dir: str) -> list[S.Lookup]:
    return S.load_lookups(spark, table_path(tables_dir, "lookup_specs"))
