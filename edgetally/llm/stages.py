"""Tables written between the steps of a job, so that later steps reread them instead of recomputing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgetally.session import new_folder

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write a table under the session's checkpoint folder and read it back.

    A lost executor then costs the tasks it was running, not the steps before."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(spark: SparkSession, size: int = 2 << 20) -> None:
    """Hand Python two megabytes at a time: texts can be very long."""
    spark.conf.set(BATCH_BYTES, size)
