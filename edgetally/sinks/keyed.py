"""Tables of the newest row per key, kept as changes by version and a snapshot every so many versions.

A reader takes the last snapshot and the versions after it, so what a read costs depends on the number of keys and the
latest changes, not on all messages ever written.  Nothing is deleted or overwritten: a read that has begun finds its
files until an operator clears old versions.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from edgetally.sinks.files import committed, write_once

SNAPSHOT_EVERY = 20
_VERSION = re.compile(r"version=(\d+)/attempt=\d+/?$")


@dataclass(frozen=True)
class KeyedTable:
    """``newest`` keeps the rows that count.  It may be applied to any part of the rows first, with the same outcome,
    and must keep what marks a key as deleted."""

    root: str
    schema: str
    newest: Callable[[DataFrame], DataFrame]
    snapshot_every: int = SNAPSHOT_EVERY

    def _versions(self, spark: SparkSession, kind: str) -> dict[int, str]:
        return {int(_VERSION.search(path)[1]): path for path in committed(spark, f"{self.root}/{kind}/*")}

    def write(self, rows: DataFrame, version: int) -> bool:
        """Write one version of changes; True unless it was complete already.  Some versions also get a snapshot."""
        spark = rows.sparkSession
        written = write_once(spark, f"{self.root}/changes/version={int(version)}", lambda w, to: w.parquet(to), rows.write)
        if (version + 1) % self.snapshot_every == 0:
            self.snapshot(spark, version)
        return written

    def read(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """The newest rows of all versions, or of those up to one."""
        wanted = lambda version: upto is None or version <= upto
        snapshots = {v: path for v, path in self._versions(spark, "snapshots").items() if wanted(v)}
        last = max(snapshots, default=-1)
        paths = [path for v, path in self._versions(spark, "changes").items() if v > last and wanted(v)]
        paths += [snapshots[last]] if snapshots else []
        if not paths:
            return spark.createDataFrame([], self.schema)
        return self.newest(spark.read.schema(self.schema).parquet(*paths))

    def snapshot(self, spark: SparkSession, version: int) -> None:
        """Fold everything up to a version into one snapshot."""
        write_once(spark, f"{self.root}/snapshots/version={int(version)}", lambda w, to: w.parquet(to), self.read(spark, version).write)
