"""Exact 64-bit sums that stay on the fast aggregation path.

A sum of longs can overflow part-way even when the exact total fits, and a
sum of wide decimals leaves the primitive-long aggregation buffer.  Splitting
each value into a signed high half and an unsigned low 32-bit half keeps two
plain long sums that cannot overflow (for fewer than 2^31 rows per group) and
are exact; the total is rebuilt once per group, null when it leaves the
64-bit range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOW_MASK = 0xFFFFFFFF


def sum_parts(measure: Column, name: str) -> list[Column]:
    """Aggregate expressions ``<name>_hi`` and ``<name>_lo`` for an exact sum."""
    hi = F.shiftright(measure, 32)
    lo = measure.bitwiseAND(F.lit(_LOW_MASK))
    return [F.sum(hi).alias(f"{name}_hi"), F.sum(lo).alias(f"{name}_lo")]


def exact_total(hi: Column, lo: Column) -> Column:
    """The exact sum from its halves as BIGINT; null out of range or when empty."""
    wide = hi.cast("decimal(20,0)") * F.lit(4294967296).cast("decimal(10,0)") + lo.cast("decimal(20,0)")
    return wide.try_cast("bigint")
