"""A table location that readers resolve through pointer files.

A rewrite (such as compacting a changelog) goes to a new folder; only when
the write has finished is a new pointer file added, written under a
temporary name and renamed to a name no earlier pointer has.  Readers take
the pointer with the greatest sequence, so they see the old table or the new
one, never a half-written one.  Nothing is deleted: old folders stay until
their owner removes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

POINTER_PREFIX = "_POINTER-"


class TablePointer:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return jvm, jvm.org.apache.hadoop.fs.Path(self.root).getFileSystem(conf)

    def current(self) -> str | None:
        """Folder name the newest pointer names, or None before the first publish."""
        jvm, fs = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        if not fs.exists(root):
            return None
        names = [st.getPath().getName() for st in fs.listStatus(root)]
        pointers = sorted(n for n in names if n.startswith(POINTER_PREFIX))
        if not pointers:
            return None
        stream = fs.open(jvm.org.apache.hadoop.fs.Path(f"{self.root}/{pointers[-1]}"))
        try:
            reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
            return reader.readLine().strip()
        finally:
            stream.close()

    def publish(self, df: DataFrame) -> str:
        """Write ``df`` to a new folder, then add a pointer to it."""
        name = f"v-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(f"{self.root}/{name}")
        jvm, fs = self._fs()
        path = jvm.org.apache.hadoop.fs.Path
        tmp = path(f"{self.root}/.{name}.pointer")
        out = fs.create(tmp, False)
        try:
            out.write(bytearray(name.encode("utf-8")))
        finally:
            out.close()
        target = path(f"{self.root}/{POINTER_PREFIX}{time.time_ns():020d}-{name}")
        if not fs.rename(tmp, target):
            raise RuntimeError(f"could not add pointer {target}")
        return name

    def read(self) -> DataFrame:
        name = self.current()
        if name is None:
            raise FileNotFoundError(f"no table published under {self.root}")
        return self.spark.read.parquet(f"{self.root}/{name}")
