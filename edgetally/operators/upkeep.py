"""Keeping stored metrics right and small: recounts against the changelog, and hourly roll-ups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgetally import specs as S
from edgetally.functions import fields as FF
from edgetally.functions.numeric import exact_total
from edgetally.operators import changelog as C
from edgetally.operators import metrics as M
from edgetally.operators.enrich import enrich_tags

HOUR_MS = 3_600_000
DIFFERENCE_COLUMNS = ("measurement", "series", "window_start", "status", "expected_long", "expected_double",
                      "stored_long", "stored_double")


def downsample(timed: DataFrame, metrics: Sequence[S.Metric], lookups: Mapping[str, S.Lookup], current: DataFrame,
               dropped: Sequence[str] = ("phn", "shn"), step_ms: int = HOUR_MS) -> DataFrame:
    """All metrics per hour, labelled by the ``current`` lookups and then added up over the ``dropped`` tags.

    Records are first summed per hour and full tag list, so the lookup joins and the second aggregation see one row
    for a host's hour.  ``total`` is exact, and null for counts and for sums outside 64 bits; a mean is the hour's
    total over its records.  A lookup without a value keeps its tag, with null."""
    hours = M.summed(timed.withColumn("window_ms", FF.floor_ms(F.col("window_ms"), step_ms)), metrics, M.by_slots(metrics))
    # Carry the low halves' excess into the high ones, so that adding up many hosts cannot overflow either.
    parts = hours.select("measurement", "action", "window_ms", M.slots_to_tags(metrics).alias("tags"), "n",
                         (F.col("m_hi") + F.shiftright("m_lo", 32)).alias("m_hi"),
                         F.col("m_lo").bitwiseAND(F.lit(0xFFFFFFFF)).alias("m_lo"))
    kept = F.filter("tags", lambda t: ~t["key"].isin(*dropped))
    rows = enrich_tags(parts, metrics, lookups, current).withColumn("tags", kept)
    sums = rows.groupBy("measurement", "action", "window_ms", "tags").agg(
        *[F.sum(c).alias(c) for c in ("n", "m_hi", "m_lo")])
    total = F.when(F.col("action") != "count", exact_total(F.col("m_hi"), F.col("m_lo")))
    return sums.select("measurement", F.timestamp_millis("window_ms").alias("hour"), "tags", "n", total.alias("total"),
                       M.metric_value(F.col("action"), F.col("n"), total).alias("value"))


def differences(timed: DataFrame, updates: DataFrame, metrics: Sequence[S.Metric]) -> DataFrame:
    """Windows where a recount of the records and the metric changelog disagree.

    ``status`` is ``missing`` (not in the changelog), ``extra`` (only there) or ``different``.  Means may deviate by a
    relative 1e-9.  ``topic_partition`` is where the changelog keeps the window, null for a missing one."""
    total = exact_total(F.col("m_hi"), F.col("m_lo"))
    action = F.col("action")
    expected = M.summed(timed, metrics, M.by_series).select(
        "measurement", "series", F.col("window_ms").alias("window_start_ms"), F.lit(True).alias("counted"),
        F.when(action == "count", F.col("n")).when(action == "sum", total).alias("expected_long"),
        F.when(action == "mean", M.metric_value(action, F.col("n"), total)).alias("expected_double"))
    stored = C.latest_updates(updates).select(
        F.col("topic_name").alias("measurement"), "series", "window_start_ms", F.lit(True).alias("stored"),
        "topic_partition", F.col("long_value").alias("stored_long"), F.col("double_value").alias("stored_double"))
    both = expected.join(stored, ["measurement", "series", "window_start_ms"], "full")
    off = F.abs(F.col("expected_double") - F.col("stored_double")) > 1e-9 * F.abs("expected_double")
    differs = (~F.col("expected_long").eqNullSafe(F.col("stored_long"))
               | F.coalesce(off, ~F.col("expected_double").eqNullSafe(F.col("stored_double"))))
    status = (F.when(F.col("stored").isNull(), "missing").when(F.col("counted").isNull(), "extra")
              .when(differs, "different"))
    found = both.withColumn("status", status).where("status is not null")
    return found.withColumn("window_start", F.timestamp_millis("window_start_ms")).select(
        *DIFFERENCE_COLUMNS, "window_start_ms", "topic_partition")


def corrections(found: DataFrame, last_offset: int) -> DataFrame:
    """Changelog updates that give missing and different windows their recounted values.

    Their offsets are unique and lie above ``last_offset``, the highest in the changelog.  Extra windows stay: their
    records may be gone from the logs."""
    return found.where("status != 'extra'").select(
        F.col("measurement").alias("topic_name"), F.coalesce("topic_partition", F.lit(0)).alias("topic_partition"),
        (F.lit(last_offset + 1) + F.monotonically_increasing_id()).alias("msg_offset"),
        F.current_timestamp().alias("broker_time"), "series", "window_start_ms",
        F.col("expected_long").alias("long_value"), F.col("expected_double").alias("double_value"))
