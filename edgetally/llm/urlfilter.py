"""Evaluate page captures against dated URL lists as they stood when each page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FOREVER = "9999-12-31"


def intervals(changes: DataFrame) -> DataFrame:
    """``(pattern, action, valid_from, valid_to)`` from dated ``changes (pattern, action, changed_on)``.

    An action holds from its day until the day of the pattern's next change; ``remove`` ends it.  Of several changes of
    a pattern on one day, ``block`` counts before ``allow`` before ``remove``.  Changes with a null are left out."""
    rank = F.expr("case action when 'block' then 3 when 'allow' then 2 when 'remove' then 1 end")
    daily = (changes.select(F.lower("pattern").alias("pattern"), "action", F.col("changed_on").cast("date").alias("valid_from"))
             .where("pattern is not null and valid_from is not null").where(rank.isNotNull())
             .groupBy("pattern", "valid_from").agg(F.max_by("action", rank).alias("action")))  # one row a day at most
    until = F.lead("valid_from").over(Window.partitionBy("pattern").orderBy("valid_from"))
    return daily.withColumn("valid_to", F.coalesce(until, F.lit(FOREVER).cast("date"))).where("action != 'remove'") \
        .select("pattern", "action", "valid_from", "valid_to")


def url_patterns(url: Column) -> Column:
    """All patterns that cover a URL: its host and each parent domain, and the host with each leading part of the path.

    Scheme, user, port, query and fragment don't count, nor do upper-case letters."""
    bare = F.regexp_replace(F.lower(url), r"^[a-z][a-z0-9+.-]*://|[?#].*$", "")
    host = F.regexp_replace(F.regexp_extract(bare, r"^(?:[^/@]*@)?([^/]*)", 1), r":\d*$|\.$", "")
    labels = F.split(host, r"\.")
    folders = F.filter(F.split(F.regexp_extract(bare, r"^[^/]*(/.*)$", 1), "/"), lambda part: part != "")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.when(F.size(folders) > 0, F.transform(
        F.sequence(F.lit(1), F.size(folders)), lambda i: F.concat(host, F.lit("/"), F.array_join(F.slice(folders, F.lit(1), i), "/"))))
    return F.when(host != "", F.array_distinct(F.concat(domains, F.coalesce(paths, F.array().cast("array<string>")))))


def filter_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``(page_id, url, fetched_at, verdict, pattern, listed_on)`` for every capture ``(page_id, url, fetched_at)``.

    Of the entries that were valid on the day of the fetch and cover the URL, the longest pattern decides.  The verdict
    is ``allow`` where none does, also for a null URL or fetch time.  Repeated captures give one row.  URLs are turned
    into the patterns that could cover them, so the lists are joined by equality and no capture meets every entry."""
    day = F.to_date("fetched_at")
    keys = captures.select("page_id", "url", "fetched_at", F.explode_outer(url_patterns(F.col("url"))).alias("key"))
    listed = intervals(changes)
    valid = (F.col("key") == F.col("pattern")) & (day >= F.col("valid_from")) & (day < F.col("valid_to"))
    found = F.max(F.when(F.col("pattern").isNotNull(), F.struct(F.length("pattern"), "pattern", "action", "valid_from")))
    return (keys.join(listed, valid, "left").groupBy("page_id", "url", "fetched_at").agg(found.alias("found"))
            .select("page_id", "url", "fetched_at", F.coalesce("found.action", F.lit("allow")).alias("verdict"),
                    "found.pattern", F.col("found.valid_from").alias("listed_on")))
