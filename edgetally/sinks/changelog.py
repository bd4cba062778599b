"""Versioned metric and lookup changelogs on Parquet.

Every version is its own folder and written once: a micro-batch replayed after
a restart finds it complete and skips it (see ``sinks.files``).  Metrics lie in
a folder per name inside, so a reader can prune to one metric, and readers keep
the highest version per key.  Lookups come with snapshots (see ``sinks.keyed``).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgetally.operators.metrics import latest_pairs, newest_pairs
from edgetally.sinks.files import read_committed, write_once
from edgetally.sinks.keyed import KeyedTable
from edgetally.specs import ACTIONS

METRIC_COLUMNS = ("measurement", "action", "tags", "window_start", "n", "total", "value")
METRIC_SCHEMA = ("action string, tags array<struct<key:string,value:string>>, window_start timestamp, n bigint, "
                 "total bigint, version bigint, attempt bigint, window_date date, measurement string")
PAIR_COLUMNS = ("lookup_name", "lookup_key", "lookup_value", "broker_time", "topic_partition", "msg_offset")
PAIR_SCHEMA = ("lookup_name string, lookup_key string, lookup_value string, broker_time timestamp, topic_partition int, "
               "msg_offset bigint")


def _write(df: DataFrame, path: str, names: list[str], version: int) -> bool:
    return write_once(df.sparkSession, f"{path}/version={int(version)}", lambda w, to: w.parquet(to), df.write.partitionBy(*names))


def write_metric_changelog(metrics: DataFrame, root: str, version: int) -> bool:
    """Write metric rows ``(measurement, action, tags, window_start, n, total, ...)`` as one version; True when written.

    Rows lie in a folder per window date and metric, so a reader of recent windows opens only theirs."""
    rows = metrics.select("measurement", "action", "tags", "window_start", "n", "total",
                          F.to_date("window_start").alias("window_date"))
    return _write(rows, f"{root.rstrip('/')}/metrics", ["window_date", "measurement"], version)


def _latest(spark: SparkSession, root: str, start: datetime | None = None, end: datetime | None = None) -> DataFrame:
    rows = read_committed(spark, f"{root.rstrip('/')}/metrics", METRIC_SCHEMA)
    if start is not None:
        rows = rows.where((F.col("window_date") >= F.to_date(F.lit(start))) & (F.col("window_start") >= F.lit(start)))
    if end is not None:
        rows = rows.where((F.col("window_date") <= F.to_date(F.lit(end))) & (F.col("window_start") <= F.lit(end)))
    # Numbers only, so that Spark aggregates by hash; with a text or struct among them it would sort all rows.
    actions = F.array(*map(F.lit, ACTIONS))
    latest = rows.withColumn("action", F.array_position(actions, F.col("action")).cast("int")) \
        .groupBy("measurement", "tags", "window_start").agg(
            *[F.max_by(c, "version").alias(c) for c in ("action", "n", "total")], F.max("version").alias("version"))
    return latest.withColumn("action", F.get(actions, F.col("action") - 1))


def read_metric_changelog(spark: SparkSession, root: str, start: datetime | None = None,
                          end: datetime | None = None) -> DataFrame:
    """Current metric table, the ``multi_metric`` columns, of all windows or those that start in ``[start, end]``."""
    latest = _latest(spark, root, start, end)
    total = F.when(F.col("action") != "count", F.col("total"))
    value = (F.when(F.col("action") == "count", F.col("n").cast("double"))
             .when(F.col("action") == "sum", total.cast("double"))
             .otherwise(F.try_divide(total.cast("double"), F.col("n").cast("double"))))
    return latest.select("measurement", "action", "tags", "window_start", "n", total.alias("total"), value.alias("value"))


def lookup_changelog(root: str) -> KeyedTable:
    """The changelog of all lookups: every pair as written, and snapshots of the few that can still be the last of a key."""
    return KeyedTable(f"{root.rstrip('/')}/lookups", PAIR_SCHEMA, lambda pairs: newest_pairs(pairs).select(*PAIR_COLUMNS))


def write_lookup_changelog(pairs: DataFrame, root: str, version: int) -> None:
    """Write lookup pairs ``(lookup_name, lookup_key, lookup_value, broker_time, topic_partition, msg_offset)``."""
    lookup_changelog(root).write(pairs.select(*PAIR_COLUMNS), version)


def read_lookup_changelog(spark: SparkSession, root: str) -> DataFrame:
    """Current lookups: the last pair per key by arrival order, from the last snapshot and the versions after it."""
    return latest_pairs(lookup_changelog(root).read(spark)).select("lookup_name", "lookup_key", "lookup_value")


def compact_metric_changelog(spark: SparkSession, root: str, target_root: str) -> int:
    """Write the current rows of a metric changelog as one version under ``target_root``.

    Streaming writes one version folder per micro-batch; readers of the compacted changelog scan one version instead
    of all of them and get the same table.  It carries the highest version read, so any later version written to the
    new root still wins.  The old root is left as it is.  Returns that version."""
    latest = _latest(spark, root)
    top = latest.agg(F.max("version")).first()[0]
    if top is None:
        raise ValueError(f"no versions under {root}")
    write_metric_changelog(latest, target_root, top)
    return int(top)
