"""Number the rows of a table in a given order, without any task seeing more than its share of them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgetally.llm.stages import stage

_PART_BITS = 33  # monotonically_increasing_id puts the partition above these


def numbered(rows: DataFrame, order: Sequence[str | Column], within: Sequence[str] = ()) -> DataFrame:
    """``rows`` with their ``position``, from 0, by ``order``; counted anew for each value of the columns ``within``.

    ``order`` must begin with those columns, which must not be null.  Rows are dealt to partitions by range and sorted
    there; the partitions' counts then say how many come before each.  Rows that tie in ``order`` come in any order."""
    ordered = stage(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("_at", F.monotonically_increasing_id()), "ordered")
    ordered = ordered.withColumn("_part", F.shiftright("_at", _PART_BITS))
    counts = ordered.groupBy(*within, "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    before = Window.partitionBy(*within).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(*within, "_part", "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    return ordered.join(counts, [*within, "_part"]).select(
        *rows.columns, (F.col("_before") + F.col("_at") - F.col("_first")).alias("position"))
