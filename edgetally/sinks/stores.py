"""File-backed point and document stores, and the forwarded-log target.

Each write goes to its own ``batch=<version>`` folder, once (see
``sinks.files``); readers keep, per identity, the record of the highest
version.  That gives replace-on-write (points with the same series and time,
documents with the same id) without rewriting or deleting what is stored.
Versions grow with write order: publish times, micro-batch ids, or the wall
clock when none is given.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgetally.sinks.files import read_committed, write_once

DEFAULT_BATCH_SIZE = 25_000

# series key, value and nanosecond time of one point line; the series key
# may hold escaped spaces, the value and time never do.
_LINE = r"^(?s)(.*) value=([^ ]*) ([0-9]+)$"


def next_version() -> int:
    """A version from the wall clock, in microseconds."""
    return time.time_ns() // 1_000


def version_at(ms: int, seq: int = 0) -> int:
    """The version of a write made at epoch ``ms``: microseconds, ``seq`` telling apart writes of one ms."""
    if not 0 <= seq < 1_000:
        raise ValueError("seq must lie in [0, 1000)")
    return ms * 1_000 + seq


def _batch_path(folder: str, version: int) -> str:
    return f"{folder.rstrip('/')}/batch={int(version)}"


class PointStore:
    """Time-series points as gzip JSON rows of one line each, so a line break in a tag stays; same series and time replaces."""

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def write(self, lines: DataFrame, version: int | None = None) -> int:
        version = next_version() if version is None else version
        path = _batch_path(self.folder, version)
        write_once(lines.sparkSession, path, lambda w, to: w.json(to),
                   lines.select("line").write.option("compression", "gzip"))
        return version

    def delete(self, points: DataFrame, version: int | None = None) -> int:
        """Delete the points at ``(series_key, time_ns)``: rows without a line, which win over earlier versions."""
        version = next_version() if version is None else version
        write_once(points.sparkSession, _batch_path(self.folder, version), lambda w, to: w.json(to),
                   points.select("series_key", "time_ns").write.option("compression", "gzip"))
        return version

    def read(self, spark: SparkSession) -> DataFrame:
        """Current points: ``series_key, time_ns, line``."""
        raw = read_committed(spark, self.folder, "line string, series_key string, time_ns bigint, batch bigint", "json")
        parsed = raw.select(
            F.coalesce("series_key", F.regexp_extract("line", _LINE, 1)).alias("series_key"),
            F.coalesce("time_ns", F.regexp_extract("line", _LINE, 3).cast("bigint")).alias("time_ns"), "line", "batch")
        return parsed.groupBy("series_key", "time_ns").agg(
            F.max_by("line", F.struct("batch", "line")).alias("line")).where("line is not null")


class DocumentStore:
    """Documents by id as gzip JSON lines; writing an id again replaces its document.

    Documents are sent in files of at most ``batch_size`` documents (then the
    remainder), and the whole write fails when any document is refused: one
    without an id, or whose body is not a JSON object.
    """

    def __init__(self, folder: str, batch_size: int = DEFAULT_BATCH_SIZE):
        if batch_size <= 0:
            raise ValueError("batch_size must be positive")
        self.folder = folder.rstrip("/")
        self.batch_size = batch_size

    @staticmethod
    def checked(docs: DataFrame) -> DataFrame:
        ok = (F.col("id").isNotNull() & F.col("doc").isNotNull()
              & F.col("doc").startswith("{") & F.json_object_keys("doc").isNotNull())
        refused = F.raise_error(F.concat(F.lit("document refused: "), F.coalesce(F.col("id"), F.lit("<no id>"))))
        return docs.select(F.when(ok, F.col("id")).otherwise(refused).alias("id"), "doc")

    def write(self, docs: DataFrame, version: int | None = None) -> int:
        version = next_version() if version is None else version
        path = _batch_path(self.folder, version)
        writer = (self.checked(docs).write.option("compression", "gzip")
                  .option("maxRecordsPerFile", self.batch_size))
        write_once(docs.sparkSession, path, lambda w, to: w.json(to), writer)
        return version

    def delete(self, ids: DataFrame, version: int | None = None) -> int:
        """Delete documents by ``id``: rows without a document, which win over earlier versions."""
        version = next_version() if version is None else version
        write_once(ids.sparkSession, _batch_path(self.folder, version), lambda w, to: w.json(to),
                   ids.select("id").write.option("compression", "gzip"))
        return version

    def read(self, spark: SparkSession) -> DataFrame:
        """Current documents: ``id, doc``."""
        raw = read_committed(spark, self.folder, "id string, doc string, batch bigint", "json")
        return raw.groupBy("id").agg(F.max_by("doc", F.struct("batch", "doc")).alias("doc")).where("doc is not null")


def forward_logs(messages: DataFrame, folder: str, version: int | None = None) -> str:
    """Write messages as gzip-compressed JSON lines with one field, ``value``: the message's text, line breaks included."""
    version = next_version() if version is None else version
    path = _batch_path(folder, version)
    write_once(messages.sparkSession, path, lambda w, to: w.json(to),
               messages.select("value").write.option("compression", "gzip"))
    return path


def read_forwarded(spark: SparkSession, folder: str) -> DataFrame:
    return read_committed(spark, folder, "value string, batch bigint", "json").select("value")
