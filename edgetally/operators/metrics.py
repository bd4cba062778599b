"""Per-metric projections and one-minute windowed aggregations.

Every metric reads the same parsed records.  Rather than one scan per metric,
each record fans out into one row per metric it feeds (an array of structs
and ``inline``), so all metrics share one scan and one shuffle.  Aggregations
use built-in ``count`` and exact long sums, with partial aggregation before
the shuffle, so a hot host only ever sends one partial row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgetally import specs as S
from edgetally.functions import fields as FF
from edgetally.functions.numeric import exact_total, sum_parts
from edgetally.operators.changelog import raw_series


def metric_fields(metrics: Sequence[S.Metric]) -> list[str]:
    """Log fields the metrics read: their tags and measures."""
    out: list[str] = []
    for m in metrics:
        out.extend(m.tags)
        if m.measure_field:
            out.append(m.measure_field)
    return list(dict.fromkeys(out))


def lookup_fields(lookups: Sequence[S.Lookup]) -> list[str]:
    out: list[str] = []
    for lk in lookups:
        out.extend([lk.key_field, lk.value_field])
    return list(dict.fromkeys(out))


def _tag(field: str) -> Column:
    return F.col(FF.column_name(field))


def tags_present(metric: S.Metric) -> Column:
    cond = F.lit(True)
    for t in metric.tags:
        cond = cond & _tag(t).isNotNull()
    return cond


def measure_of(metric: S.Metric) -> Column:
    """The metric's measure as BIGINT (null for a count or an invalid value)."""
    if metric.measure_field is None:
        return F.lit(None).cast("bigint")
    return FF.to_long(_tag(metric.measure_field))


def feeds(metric: S.Metric) -> Column:
    """True when a record contributes to the metric."""
    if metric.measure_field is None:
        return tags_present(metric)
    return tags_present(metric) & measure_of(metric).isNotNull()


def tag_pairs(metric: S.Metric) -> Column:
    return F.array(*[F.struct(F.lit(t).alias("key"), _tag(t).alias("value")) for t in metric.tags])


def slot_count(metrics: Sequence[S.Metric]) -> int:
    return max(len(m.tags) for m in metrics)


# Log fields that the service report reads.
REPORT_FIELDS = ("cachegroup", "cdn", "pssc", "crc", "b", "ttms")


def fan_out(timed: DataFrame, metrics: Sequence[S.Metric], keep: Sequence[str], cond, payload) -> DataFrame:
    """One output row per record and metric for which ``cond(metric)`` holds."""
    elems = [F.when(cond(m), F.struct(*payload(m))) for m in metrics]
    arr = F.filter(F.array(*elems), lambda x: x.isNotNull())
    return timed.select(*keep, F.inline(arr))


def tag_projection(timed: DataFrame, metrics: Sequence[S.Metric]) -> DataFrame:
    """One row per timed record and metric whose tags are all present."""
    return fan_out(
        timed, metrics, ["topic_partition", "msg_offset", "event_time"], tags_present,
        lambda m: [F.lit(m.name).alias("metric_name"), F.array(*[_tag(t) for t in m.tags]).alias("tag_values")],
    ).select("metric_name", "topic_partition", "msg_offset", "event_time", "tag_values")


def measure_projection(timed: DataFrame, metrics: Sequence[S.Metric]) -> DataFrame:
    """One row per timed record and sum/mean metric with its tags and a valid measure."""
    measured = [m for m in metrics if m.measure_field is not None]
    return fan_out(
        timed, measured, ["topic_partition", "msg_offset", "event_time"], feeds,
        lambda m: [F.lit(m.name).alias("metric_name"), measure_of(m).alias("measure")],
    ).select("metric_name", "topic_partition", "msg_offset", "event_time", "measure")


def metric_fanout(timed: DataFrame, metrics: Sequence[S.Metric]) -> DataFrame:
    """One keyed row per timed record and metric it feeds."""
    return fan_out(
        timed, metrics, ["event_time", "window_ms"], feeds,
        lambda m: [F.lit(m.name).alias("measurement"), F.lit(m.action).alias("action"),
                   tag_pairs(m).alias("tags"), measure_of(m).alias("measure")],
    ).select("measurement", "action", "tags", "event_time",
             F.timestamp_millis("window_ms").alias("window_start"), "measure")


def metric_select(fanned: DataFrame, name: str) -> DataFrame:
    """Rows of exactly one metric; a name that is only a prefix never matches."""
    return fanned.filter(F.col("measurement") == F.lit(name)).select(
        "measurement", "tags", "event_time", "window_start", "measure")


def lookup_pairs(timed: DataFrame, lookups: Sequence[S.Lookup]) -> DataFrame:
    """One ``(lookup_name, lookup_key, lookup_value)`` per record and lookup with both fields."""
    def cond(lk):
        return _tag(lk.key_field).isNotNull() & _tag(lk.value_field).isNotNull()

    return fan_out(
        timed, lookups, ["topic_partition", "msg_offset", "broker_time"], cond,
        lambda lk: [F.lit(lk.name).alias("lookup_name"), _tag(lk.key_field).alias("lookup_key"),
                    _tag(lk.value_field).alias("lookup_value")],
    ).select("lookup_name", "lookup_key", "lookup_value", "topic_partition", "msg_offset", "broker_time")


def metric_value(action: Column, n: Column, total: Column) -> Column:
    """The value as DOUBLE: ``n`` for a count, ``total`` for a sum, their quotient for a mean."""
    return (
        F.when(action == "count", n.cast("double"))
        .when(action == "sum", total.cast("double"))
        .otherwise(F.try_divide(total.cast("double"), n.cast("double")))
    )


def windowed_metric(timed: DataFrame, metric: S.Metric) -> DataFrame:
    """One metric per window and series: ``window_start, *tags, n, total, value``.

    ``value`` is BIGINT for count and sum and DOUBLE for mean.
    """
    tags = [FF.column_name(t) for t in metric.tags]
    rows = timed.filter(feeds(metric)).select("window_ms", *tags, measure_of(metric).alias("measure"))
    agg = rows.groupBy("window_ms", *tags).agg(F.count(F.lit(1)).alias("n"), *sum_parts(F.col("measure"), "m"))
    total = exact_total(F.col("m_hi"), F.col("m_lo"))
    if metric.action == "count":
        value = F.col("n")
    elif metric.action == "sum":
        value = total
    else:
        value = F.try_divide(total.cast("double"), F.col("n").cast("double"))
    return agg.select(F.timestamp_millis("window_ms").alias("window_start"), *tags, "n",
                      total.alias("total"), value.alias("value"))


def by_slots(metrics: Sequence[S.Metric]) -> Callable[[S.Metric], list[Column]]:
    """Identify series by tag values in fixed columns ``t0..tK``, null past a metric's tag count.

    The grouping key is then flat strings rather than an array."""
    k = slot_count(metrics)
    return lambda m: [(_tag(m.tags[i]) if i < len(m.tags) else F.lit(None).cast("string")).alias(f"t{i}")
                      for i in range(k)]


def by_series(metric: S.Metric) -> list[Column]:
    """Identify series by their changelog text, so tag lists that give the same text are one series."""
    return [raw_series(F.lit(metric.name), tag_pairs(metric)).alias("series")]


def summed(timed: DataFrame, metrics: Sequence[S.Metric], identity: Callable[[S.Metric], list[Column]],
           window: str = "window_ms") -> DataFrame:
    """All metrics in one shuffle: ``measurement, action``, the window, the identity, ``n`` and the sum's two halves."""
    rows = fan_out(timed, metrics, [window], feeds, lambda m: [
        F.lit(m.name).alias("measurement"), F.lit(m.action).alias("action"), *identity(m), measure_of(m).alias("measure")])
    keys = [c for c in rows.columns if c not in (window, "measure", "measurement", "action")]
    return rows.groupBy("measurement", "action", window, *keys).agg(
        F.count(F.lit(1)).alias("n"), *sum_parts(F.col("measure"), "m"))


def slots_to_tags(metrics: Sequence[S.Metric]) -> Column:
    """``tags`` array of a slot row, built from the metric's tag names."""
    expr = None
    for m in metrics:
        pairs = F.array(*[F.struct(F.lit(t).alias("key"), F.col(f"t{i}").alias("value"))
                          for i, t in enumerate(m.tags)])
        expr = (F.when(F.col("measurement") == m.name, pairs) if expr is None
                else expr.when(F.col("measurement") == m.name, pairs))
    return expr


def multi_metric(timed: DataFrame, metrics: Sequence[S.Metric]) -> DataFrame:
    """``measurement, action, tags, window_start, n, total, value`` for every metric."""
    S.check_unique(metrics)
    slots = summed(timed, metrics, by_slots(metrics))
    total = F.when(F.col("action") != "count", exact_total(F.col("m_hi"), F.col("m_lo")))
    return slots.select(
        "measurement", "action", slots_to_tags(metrics).alias("tags"),
        F.timestamp_millis("window_ms").alias("window_start"), "n", total.alias("total"),
        metric_value(F.col("action"), F.col("n"), total).alias("value"),
    )


def windowed_ratio(timed: DataFrame, tags: Sequence[str], field: str) -> DataFrame:
    """Sum of ``field`` divided by the records per window and series.

    Both sides share the grouping, so one aggregation gives the sum (records
    with a valid measure) and the request count (all records with the tags):
    no join is needed.
    """
    cols = [FF.column_name(t) for t in tags]
    present = F.lit(True)
    for c in cols:
        present = present & F.col(c).isNotNull()
    measure = FF.to_long(F.col(FF.column_name(field)))
    agg = (
        timed.filter(present).select("window_ms", *cols, measure.alias("measure"))
        .groupBy("window_ms", *cols)
        .agg(F.count(F.lit(1)).alias("requests"), F.count("measure").alias("measured"),
             *sum_parts(F.col("measure"), "m"))
        .filter(F.col("measured") > 0)
    )
    total = exact_total(F.col("m_hi"), F.col("m_lo"))
    return agg.select(
        F.timestamp_millis("window_ms").alias("window_start"), *cols, total.alias("total"), "requests",
        F.try_divide(total.cast("double"), F.col("requests").cast("double")).alias("value"),
    )


def service_report(timed: DataFrame) -> DataFrame:
    """Requests, errors, cache hits, bytes and response times per hour, cachegroup and cdn.

    ``timed`` has the fields of ``REPORT_FIELDS``.  Each message counts once, however often it was delivered.  Response
    times are exact percentiles: the records are counted per time first, and only those counts are put in order, so
    a group's size doesn't matter."""
    pssc, error = FF.to_long(F.col("pssc")), F.lit(False)
    once = timed.select(
        "topic_partition", "msg_offset", FF.floor_ms(F.col("event_ms"), 3_600_000).alias("hour_ms"), "cachegroup", "cdn",
        F.coalesce(pssc.between(500, 599), error).alias("error"), F.coalesce(F.col("crc").rlike("(?i)hit"), error).alias("hit"),
        FF.to_long(F.col("b")).alias("b"), FF.to_long(F.col("ttms")).alias("ttms")).distinct()
    group = ["hour_ms", "cachegroup", "cdn"]
    counts = once.groupBy(*group, "ttms").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if("error").alias("errors"), F.count_if("hit").alias("hits"),
        *sum_parts(F.col("b"), "b"))
    timings = F.when(F.col("ttms").isNotNull(), F.col("requests"))
    whole = Window.partitionBy(*group)
    upto = whole.orderBy("ttms").rowsBetween(Window.unboundedPreceding, 0)
    counts = counts.withColumn("upto", F.sum(timings).over(upto)).withColumn("all", F.sum(timings).over(whole))
    percentile = lambda p: F.min(F.when(F.col("upto") * 100 >= F.col("all") * p, F.col("ttms"))).alias(f"ttms_p{p}")
    report = counts.groupBy(*group).agg(
        *[F.sum(c).alias(c) for c in ("requests", "errors", "hits", "b_hi", "b_lo")], *map(percentile, (50, 95, 99)))
    return report.select(F.timestamp_millis("hour_ms").alias("hour"), "cachegroup", "cdn", "requests", "errors", "hits",
                         exact_total(F.col("b_hi"), F.col("b_lo")).alias("bytes"), "ttms_p50", "ttms_p95", "ttms_p99")


def newest_pairs(pairs: DataFrame) -> DataFrame:
    """The newest pair per lookup, key, value and partition, with its first arrival.

    Inside a partition the highest offset is the newest message.  One number holds both, the offset in the high digits,
    less the arrival, so pairs are hash-aggregated.  Nothing else can be the last pair of a key, now or once more pairs
    are added."""
    scale = F.lit(10**17).cast("decimal(18,0)")
    place = F.col("msg_offset").cast("decimal(19,0)") * scale - F.unix_micros("broker_time").cast("decimal(19,0)")
    newest = pairs.groupBy("lookup_name", "lookup_key", "lookup_value", "topic_partition").agg(
        F.max("msg_offset").alias("msg_offset"), F.max(place).alias("place"))
    arrival = (F.col("msg_offset").cast("decimal(19,0)") * scale - F.col("place")).cast("bigint")
    return newest.withColumn("broker_time", F.timestamp_micros(arrival)).drop("place")


def latest_pairs(pairs: DataFrame) -> DataFrame:
    """Per ``(lookup_name, lookup_key)``, the last pair by arrival order with its position.

    Order is ``(broker_time, topic_partition, msg_offset)`` of a message's first arrival, so a repeated delivery
    changes nothing.  The last pair is chosen among the few rows of ``newest_pairs``.  The name is returned from an
    aggregate output: a filter on it (one lookup per enrichment hop) stays above the aggregation, and every hop reuses
    the same exchange."""
    newest = newest_pairs(pairs)
    order = F.struct("broker_time", "topic_partition", "msg_offset")
    latest = newest.groupBy("lookup_name", "lookup_key").agg(
        F.max_by(F.struct("lookup_value", "broker_time", "topic_partition", "msg_offset"), order).alias("p"),
        F.max("lookup_name").alias("_name"))
    return latest.select(F.col("_name").alias("lookup_name"), "lookup_key", "p.*")


def latest_lookup(pairs: DataFrame) -> DataFrame:
    """``(lookup_name, lookup_key, lookup_value)``: the last value per key; see ``latest_pairs``."""
    return latest_pairs(pairs).select("lookup_name", "lookup_key", "lookup_value")
