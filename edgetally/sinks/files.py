"""Write-once batch folders.

Every sink write goes to an attempt folder of its own under the folder of its version
(``version=<v>/attempt=<n>``).  Only attempts with a success marker count.  A version that has one was completed
before (a micro-batch replayed after a restart) and is not written again; what a broken attempt left behind is never
read, so nothing has to be deleted.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def committed(spark: SparkSession, pattern: str) -> list[str]:
    """Completed attempt folders under the version folders that a path pattern matches."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    markers = jvm.org.apache.hadoop.fs.Path(f"{pattern.rstrip('/')}/attempt=*/_SUCCESS")
    found = markers.getFileSystem(conf).globStatus(markers) or []
    return [status.getPath().getParent().toString() for status in found]


def write_once(spark: SparkSession, path: str, write: Callable[[DataFrameWriter, str], None],
               writer: DataFrameWriter) -> bool:
    """Run ``write(writer, folder)`` into a new attempt unless ``path`` was completed; True when written."""
    if committed(spark, path):
        return False
    write(writer, f"{path.rstrip('/')}/attempt={time.time_ns()}")
    return True


def read_committed(spark: SparkSession, root: str, schema: str, source: str = "parquet", **options) -> DataFrame:
    """Rows of all completed attempts of all versions under ``root``; none if nothing was written."""
    paths = committed(spark, f"{root.rstrip('/')}/*")
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).options(basePath=root, **options).format(source).load(paths)
