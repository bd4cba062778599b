"""Data-quality reports: rejected records, lookup changes and gaps, stale publishes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgetally import specs as S
from edgetally.functions import fields as FF
from edgetally.operators import metrics as M
from edgetally.operators import parse as P

REJECT_COLUMNS = ("stage", "name", "reason", "raw", "topic_partition", "msg_offset")


def _first_missing(fields: Sequence[str]) -> Column:
    expr = None
    for f in fields:
        c = F.col(FF.column_name(f))
        expr = F.when(c.isNull(), F.lit(f)) if expr is None else expr.when(c.isNull(), F.lit(f))
    return expr


def _reject(stage: str, name: str | None, reason: Column) -> Column:
    return F.struct(F.lit(stage).alias("stage"), F.lit(name).cast("string").alias("name"), reason.alias("reason"))


def rejected_records(logs: DataFrame, metrics: Sequence[S.Metric], lookups: Sequence[S.Lookup],
                     routed_only: bool = False) -> DataFrame:
    """Every failure to parse, time, tag, measure or look up a record, with its payload.

    One scan: each message yields an array of its failures, which ``inline``
    turns into rows.  Stages: ``parse`` (not a JSON object), ``time`` (no
    valid event time), then per timed record ``tag`` per metric lacking a
    tag, ``measure`` per sum or mean metric with its tags but an invalid
    measure, and ``lookup`` per lookup lacking its key or value.  With
    ``routed_only``, only messages the prefilter includes are checked (so
    there are no parse failures).
    """
    route = ["type", "cachegroup"] if routed_only else []
    fields = [*P.TIME_FIELDS, *route, *M.metric_fields(metrics), *M.lookup_fields(lookups)]
    parsed = P.with_fields(logs, fields)
    if routed_only:
        parsed = parsed.filter(F.col("_is_object")
                               & (P.route_column(F.col("type"), F.col("cachegroup")) == "include"))
    return failures_of(P.with_event_time(parsed), metrics, lookups)


def failure_checks(metrics: Sequence[S.Metric], lookups: Sequence[S.Lookup]) -> Column:
    """Array of ``(stage, name, reason)`` structs, null where a check passes.

    Over parsed and timed columns: ``_is_object``, ``event_ms``,
    ``time_source`` and the field texts.
    """
    timed = F.col("_is_object") & F.col("event_ms").isNotNull()
    checks = [
        F.when(~F.col("_is_object"), _reject("parse", None, F.lit("not a JSON object"))),
        F.when(F.col("_is_object") & F.col("event_ms").isNull(),
               _reject("time", None, F.concat(F.lit("no valid event time from "), F.col("time_source")))),
    ]
    for m in metrics:
        checks.append(F.when(timed & ~M.tags_present(m),
                             _reject("tag", m.name, F.concat(F.lit("missing tag "), _first_missing(m.tags)))))
    for m in metrics:
        if m.measure_field is None:
            continue
        bad = timed & M.tags_present(m) & M.measure_of(m).isNull()
        checks.append(F.when(bad, _reject("measure", m.name, F.concat(
            F.lit(f"invalid {m.measure_field}: "),
            F.coalesce(F.col(FF.column_name(m.measure_field)), F.lit("missing"))))))
    for lk in lookups:
        k, v = F.col(FF.column_name(lk.key_field)), F.col(FF.column_name(lk.value_field))
        checks.append(F.when(timed & (k.isNull() | v.isNull()), _reject(
            "lookup", lk.name, F.concat(F.lit("missing "), _first_missing([lk.key_field, lk.value_field])))))
    return F.array(*checks)


def failures_of(parsed: DataFrame, metrics: Sequence[S.Metric], lookups: Sequence[S.Lookup]) -> DataFrame:
    """Reject rows of messages already parsed and timed (``_is_object``, ``event_ms``, fields, ``value``)."""
    failures = F.filter(failure_checks(metrics, lookups), lambda x: x.isNotNull())
    out = parsed.select(F.col("value").alias("raw"), "topic_partition", "msg_offset", "broker_time",
                        F.inline(failures))
    return out.select(*REJECT_COLUMNS, "broker_time")


def parsed_records(logs: DataFrame, metrics: Sequence[S.Metric], lookups: Sequence[S.Lookup]) -> DataFrame:
    """Messages the prefilter includes, parsed once for every later use: field texts and times.

    The raw message, in ``value``, is kept only for records that fail a check; ``failures_of`` lists why."""
    own = [*P.TIME_FIELDS, *M.metric_fields(metrics), *M.lookup_fields(lookups)]
    parsed = P.with_fields(logs, [*own, "type", "cachegroup"]).filter(F.col("_is_object"))
    routed = P.with_event_time(parsed.filter(P.route_column(F.col("type"), F.col("cachegroup")) == "include"))
    failing = F.size(F.filter(failure_checks(metrics, lookups), lambda x: x.isNotNull())) > 0
    return routed.select("topic_partition", "msg_offset", "broker_time", "_is_object", "event_ms", "time_source",
                         *[FF.column_name(f) for f in dict.fromkeys(own)], F.when(failing, F.col("value")).alias("value"))


def reject_summary(rejects: DataFrame) -> DataFrame:
    """Rejects per arrival hour, stage and metric or lookup name."""
    hour = F.date_trunc("hour", F.col("broker_time"))
    return rejects.groupBy(hour.alias("hour"), "stage", "name").agg(F.count(F.lit(1)).alias("rejects"))


def with_previous(df: DataFrame, keys: Sequence[str], order: str, value: str,
                  bucket_width: int = 1 << 20) -> DataFrame:
    """Add ``prev_value``: ``value`` of the previous row of the same key by ``order``.

    A key may hold a large share of all rows, so rows are first cut into
    buckets of ``bucket_width`` consecutive ``order`` values: ``lag`` runs
    per (key, bucket), and the first row of a bucket takes the last value of
    the key's previous non-empty bucket, found from one summary row per
    bucket.  No task ever holds more than one bucket of one key.
    """
    df = df.withColumn("_bkt", F.floor(F.col(order) / F.lit(bucket_width)))
    w = Window.partitionBy(*keys, "_bkt").orderBy(order)
    df = df.withColumn("_lag", F.lag(value).over(w)).withColumn("_rn", F.row_number().over(w))
    last = df.groupBy(*keys, "_bkt").agg(F.max_by(value, order).alias("_last"))
    carry = last.select(*keys, "_bkt", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_bkt")).alias("_carry"))
    df = df.join(carry, [*keys, "_bkt"], "left")
    prev = F.when(F.col("_rn") == 1, F.col("_carry")).otherwise(F.col("_lag"))
    return df.withColumn("prev_value", prev).drop("_bkt", "_lag", "_rn", "_carry")


def lookup_history(updates: DataFrame) -> DataFrame:
    """Every change of a lookup mapping, in offset order per key."""
    cols = updates.select("topic_name", "lookup_key", "lookup_value", "msg_offset", "broker_time")
    prev = with_previous(cols, ["topic_name", "lookup_key"], "msg_offset", "lookup_value")
    changed = prev.filter(F.col("prev_value").isNotNull() & (F.col("prev_value") != F.col("lookup_value")))
    return changed.select(F.col("topic_name").alias("lookup_name"), "lookup_key",
                          F.col("prev_value").alias("old_value"), F.col("lookup_value").alias("new_value"),
                          F.col("broker_time").alias("changed_at"), "msg_offset")


def lookup_periods(updates: DataFrame) -> DataFrame:
    """When each lookup value was in force: ``lookup_name, lookup_key, lookup_value``, ``since`` and ``until`` in epoch microseconds.

    A value is in force after its message's arrival, up to and including the arrival of the next one with another
    value.  The first message's value also holds for all time before it.  Of messages that arrive together, the one
    with the highest offset counts."""
    key = ["topic_name", "lookup_key"]
    order = F.struct("broker_time", "msg_offset")
    ever = F.lit(1 << 62)
    first = updates.groupBy(*key).agg(F.min_by("lookup_value", order).alias("lookup_value")).withColumn("since", -ever)
    values = updates.groupBy(*key, F.unix_micros("broker_time").alias("since")).agg(
        F.max_by("lookup_value", "msg_offset").alias("lookup_value"))
    changes = with_previous(values, key, "since", "lookup_value", bucket_width=3_600_000_000).where(
        "prev_value is null or prev_value != lookup_value")
    periods = first.unionByName(changes.select(first.columns))
    until = F.lead("since").over(Window.partitionBy(*key).orderBy("since"))
    return periods.select(F.col("topic_name").alias("lookup_name"), "lookup_key", "lookup_value", "since",
                          F.coalesce(until, ever).alias("until"))


def lookup_misses(enriched: DataFrame) -> DataFrame:
    """Series whose appended lookup tags are null, with the number of such windows."""
    missing = enriched.select("measurement", "series", F.explode(
        F.filter("appended", lambda t: t["value"].isNull())).alias("t"))
    return missing.groupBy("measurement", "series", F.col("t.key").alias("tag")).agg(
        F.count(F.lit(1)).alias("windows"))


def remapped_series(enriched: DataFrame, lookup_changelog: DataFrame) -> DataFrame:
    """Series whose lookup key had two or more distinct values in the lookup changelog."""
    used = (enriched.select("measurement", "series", F.explode("lookups_used").alias("u"))
            .select("measurement", "series", F.col("u.lookup").alias("lookup_name"), F.col("u.key").alias("key"))
            .filter(F.col("key").isNotNull()).distinct())
    values = (lookup_changelog.groupBy(F.col("topic_name").alias("lookup_name"), F.col("lookup_key").alias("key"))
              .agg(F.count_distinct("lookup_value").alias("values")).filter(F.col("values") >= 2))
    return used.join(values, ["lookup_name", "key"]).select("measurement", "series", "lookup_name", "values")


def stale_published_windows(updates: DataFrame, lookback_ms: int = 600_000) -> DataFrame:
    """Windows whose last periodic publish missed a later correction.

    A window is last published by the minute job before
    ``window_start + lookback + 1 minute``.  One aggregation finds both the
    last update before that cutoff and the current update.
    """
    cutoff = F.timestamp_millis(F.col("window_start_ms") + F.lit(lookback_ms + 60_000))
    before = F.when(F.col("broker_time") < cutoff, F.col("msg_offset"))
    # One column per max_by keeps the buffers fixed-width (hash aggregation).
    agg = updates.groupBy("topic_name", "series", "window_start_ms").agg(
        F.max_by("long_value", "msg_offset").alias("cur_long"),
        F.max_by("double_value", "msg_offset").alias("cur_double"),
        F.max_by("long_value", before).alias("pub_long"), F.max_by("double_value", before).alias("pub_double"),
        F.max(before).alias("pub_offset"))
    pub_long = F.when(F.col("pub_offset").isNotNull(), F.col("pub_long"))
    pub_double = F.when(F.col("pub_offset").isNotNull(), F.col("pub_double"))
    same = pub_long.eqNullSafe(F.col("cur_long")) & pub_double.eqNullSafe(F.col("cur_double"))
    stale = F.col("pub_offset").isNull() | ~same
    return agg.filter(stale).select(
        F.col("topic_name").alias("measurement"), "series",
        F.timestamp_millis("window_start_ms").alias("window_start"),
        pub_long.alias("published_long"), pub_double.alias("published_double"),
        F.col("cur_long").alias("current_long"), F.col("cur_double").alias("current_double"))
