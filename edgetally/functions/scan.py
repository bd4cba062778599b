"""Exact exponentially weighted rates as a blocked parallel scan.

The meter recurrence ``r_k = r_(k-1) + a * (x_k - r_(k-1))`` with ``r_(-1) = 0``
unrolls to ``r_k = a * sum_(j<=k) q^(k-j) x_j`` with ``q = 1 - a``.  Factoring
``q^k`` out of a running sum overflows for long series, so ticks are cut into
blocks of ``block`` ticks:

* inside a block (a window partitioned by key and block, so at most
  ``block`` rows per group) the running sum uses ``q^-(j - start)``, which
  stays finite;
* each block's own end value is carried to later blocks with weight
  ``q^(block * distance)``.  Those weights underflow to zero after a few
  blocks, exactly as they do in the sequential recurrence, so only the last
  few block ends are needed (a fixed number of ``lag`` calls).

All terms are non-negative, so the result equals the sequential recurrence to
rounding, and no group holds more than ``block`` rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# exp(-745) is below the smallest positive double.
_UNDERFLOW = 745.0
_MAX_CARRIES = 4


def ewma(dense: DataFrame, keys: Sequence[str], index: str, x: str, alpha: float,
         block: int = 4096, out: str = "rate") -> DataFrame:
    """Add column ``out`` to a dense series: one row per key and consecutive ``index``.

    ``index`` must run 0, 1, 2, ... without gaps for every key.
    """
    if not 0.0 < alpha < 1.0:
        raise ValueError("alpha must lie in (0, 1)")
    lam = -math.log1p(-alpha)  # q = exp(-lam)
    # Keep q^-(block-1) times any count finite (block * lam well below 700),
    # and blocks long enough that a few carried block ends reach underflow.
    block = min(max(block, math.ceil(_UNDERFLOW / (lam * _MAX_CARRIES))), int(300.0 / lam))
    carries = max(1, math.ceil(_UNDERFLOW / (lam * block)))

    df = (dense.withColumn("_blk", F.floor(F.col(index) / block))
          .withColumn("_i", F.col(index) - F.col("_blk") * block))
    w_in = Window.partitionBy(*keys, "_blk").orderBy("_i").rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumn("_p", F.sum(F.col(x).cast("double") * F.exp(F.lit(lam) * F.col("_i"))).over(w_in))
    inner = F.lit(alpha) * F.exp(F.lit(-lam) * F.col("_i")) * F.col("_p")

    # Each block's end value on its own, then the end value with history.
    ends = (df.groupBy(*keys, "_blk")
            .agg(F.max_by("_p", "_i").alias("_pend"), F.max("_i").alias("_iend"))
            .withColumn("_own", F.lit(alpha) * F.exp(F.lit(-lam) * F.col("_iend")) * F.col("_pend")))
    w_b = Window.partitionBy(*keys).orderBy("_blk")
    total = F.col("_own")
    for d in range(1, carries + 1):
        total = total + F.coalesce(F.lag("_own", d).over(w_b), F.lit(0.0)) * F.lit(math.exp(-lam * block * d))
    ends = ends.withColumn("_end", total)
    prev = ends.select(*keys, (F.col("_blk") + 1).alias("_blk"), F.col("_end").alias("_carry"))

    df = df.join(prev, [*keys, "_blk"], "left")
    carried = F.coalesce(F.col("_carry"), F.lit(0.0)) * F.exp(F.lit(-lam) * (F.col("_i") + 1))
    return df.withColumn(out, inner + carried).drop("_blk", "_i", "_p", "_carry")
