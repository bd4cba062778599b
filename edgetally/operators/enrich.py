"""Appending lookup values to aggregated metric rows.

Enrichment happens after aggregation and never merges or splits rows: each
hop is a left join against a lookup table that is unique on its key.  Lookup
tables hold one row per edge host or cachegroup, so adaptive execution turns
these joins into broadcast joins from the measured size of the lookup side;
past the broadcast threshold they stay shuffle joins.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgetally import specs as S
from edgetally.functions import fields as FF


def lookup_plan(metric: S.Metric, lookups: Mapping[str, S.Lookup]) -> list[S.Lookup]:
    """The lookups that apply to a metric, in order.

    A lookup applies when its key field is among the tags so far (including
    tags appended by earlier lookups) and its value field is not yet a tag.
    """
    names = list(metric.tags)
    out = []
    for name in metric.lookups:
        lk = lookups.get(name)
        if lk is None:
            raise ValueError(f"metric {metric.name!r} uses unknown lookup {name!r}")
        if lk.key_field in names and lk.value_field not in names:
            out.append(lk)
            names.append(lk.value_field)
    return out


def enrich_columns(df: DataFrame, metric: S.Metric, lookups: Mapping[str, S.Lookup],
                   current: DataFrame) -> DataFrame:
    """Flat form: append one column per applicable lookup.

    ``current`` is ``(lookup_name, lookup_key, lookup_value)``, unique on
    its first two columns.  A missing or null key gives a null value.
    """
    for lk in lookup_plan(metric, lookups):
        key_col, value_col = FF.column_name(lk.key_field), FF.column_name(lk.value_field)
        side = current.filter(F.col("lookup_name") == lk.name).select(
            F.col("lookup_key").alias("_lk_key"), F.col("lookup_value").alias(value_col))
        df = df.join(side, df[key_col] == side["_lk_key"], "left").drop("_lk_key")
    return df


def enrich_tags(df: DataFrame, metrics: Sequence[S.Metric], lookups: Mapping[str, S.Lookup],
                current: DataFrame, at: Column | None = None) -> DataFrame:
    """Long form: append ``(value_field, value)`` pairs to the ``tags`` array.

    All metrics are enriched together: hop ``h`` applies, per measurement,
    the ``h``-th applicable lookup, so the number of joins is the longest
    chain, not the number of metrics.  Adds ``appended`` (the pairs added),
    ``lookups_used`` (lookup name and key text per hop) and ``lookup_miss``
    (an appended value is null).

    With ``at``, a row takes the value whose period holds that number: ``current`` then has several values per key,
    with periods ``(since, until]`` that don't overlap.
    """
    period = [] if at is None else [F.col("since").alias("_lk_since"), F.col("until").alias("_lk_until")]
    plans = {m.name: lookup_plan(m, lookups) for m in metrics}
    hops = max((len(p) for p in plans.values()), default=0)
    df = (df.withColumn("appended", F.array().cast("array<struct<key:string,value:string>>"))
          .withColumn("lookups_used", F.array().cast("array<struct<lookup:string,key:string>>")))
    for h in range(hops):
        name_expr = key_expr = value_field_expr = None
        for m, plan in plans.items():
            if h >= len(plan):
                continue
            lk = plan[h]
            is_m = F.col("measurement") == m
            if name_expr is None:
                name_expr = F.when(is_m, F.lit(lk.name))
                key_expr = F.when(is_m, F.lit(lk.key_field))
                value_field_expr = F.when(is_m, F.lit(lk.value_field))
            else:
                name_expr = name_expr.when(is_m, F.lit(lk.name))
                key_expr = key_expr.when(is_m, F.lit(lk.key_field))
                value_field_expr = value_field_expr.when(is_m, F.lit(lk.value_field))
        all_tags = F.concat(F.col("tags"), F.col("appended"))
        key_value = F.try_element_at(
            F.filter(all_tags, lambda t: t["key"] == F.col("_hop_key_field")), F.lit(1))["value"]
        # A series whose tags could not be read gets no lookups.
        name_expr = F.when(F.col("tags").isNotNull(), name_expr)
        df = (df.withColumn("_hop_lookup", name_expr)
              .withColumn("_hop_key_field", key_expr)
              .withColumn("_hop_value_field", value_field_expr)
              .withColumn("_hop_key", F.when(F.col("_hop_lookup").isNotNull(), key_value)))
        side = current.select(F.col("lookup_name").alias("_lk_name"), F.col("lookup_key").alias("_lk_key"),
                              F.col("lookup_value").alias("_lk_value"), *period)
        match = (df["_hop_lookup"] == side["_lk_name"]) & (df["_hop_key"] == side["_lk_key"])
        if at is not None:
            match = match & (at > side["_lk_since"]) & (at <= side["_lk_until"])
        df = df.join(side, match, "left")
        pair = F.struct(F.col("_hop_value_field").alias("key"), F.col("_lk_value").alias("value"))
        used = F.struct(F.col("_hop_lookup").alias("lookup"), F.col("_hop_key").alias("key"))
        applies = F.col("_hop_lookup").isNotNull()
        df = (
            df.withColumn("appended", F.when(applies, F.concat(F.col("appended"), F.array(pair)))
                          .otherwise(F.col("appended")))
            .withColumn("lookups_used", F.when(applies, F.concat(F.col("lookups_used"), F.array(used)))
                        .otherwise(F.col("lookups_used")))
        ).drop("_hop_lookup", "_hop_key_field", "_hop_value_field", "_hop_key", "_lk_name", "_lk_key", "_lk_value",
               "_lk_since", "_lk_until")
    return (df.withColumn("lookup_miss", F.exists("appended", lambda t: t["value"].isNull()))
            .withColumn("tags", F.concat(F.col("tags"), F.col("appended"))))
