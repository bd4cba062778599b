"""Rendering enriched metric rows as series keys, points and documents.

The series key is the identity of a series in the sinks: the measurement,
then every tag with a non-empty value, in order, with separators escaped.
Points are line-protocol text with one ``value`` field and the window start
in nanoseconds; documents are flat JSON objects whose id is the SHA-1 of the
series key followed by the window start in milliseconds, so republishing a
window replaces it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def escape(text: str, chars: str) -> str:
    """Backslash-escape ``chars`` in a plain string (for texts built on the driver)."""
    return "".join("\\" + c if c in chars else c for c in text)


def escape_measurement(c: Column) -> Column:
    return F.regexp_replace(c, "([, ])", r"\\$1")


def escape_tag(c: Column) -> Column:
    return F.regexp_replace(c, "([,= ])", r"\\$1")


def _shown(tags: Column) -> Column:
    return F.filter(tags, lambda t: t["value"].isNotNull() & (t["value"] != F.lit("")))


def series_key(measurement: Column, tags: Column) -> Column:
    """``measurement,tag=value,...`` over the tags with non-null, non-empty values."""
    parts = F.transform(_shown(tags), lambda t: F.concat(F.lit(","), escape_tag(t["key"]), F.lit("="),
                                                           escape_tag(t["value"])))
    return F.concat(escape_measurement(measurement), F.coalesce(F.array_join(parts, ""), F.lit("")))


def value_text(long_value: Column, double_value: Column) -> Column:
    """Integers print plainly; a mean prints as a decimal number."""
    return F.coalesce(long_value.cast("string"), double_value.cast("string"))


def epoch_ns_text(ms: Column) -> Column:
    """Nanosecond text of an epoch ms, exact for any timestamp."""
    return (ms.cast("decimal(20,0)") * F.lit(1_000_000).cast("decimal(7,0)")).cast("string")


def point_line(key: Column, value: Column, ms: Column) -> Column:
    return F.concat(key, F.lit(" value="), value, F.lit(" "), epoch_ns_text(ms))


def iso_millis(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSZ``; the session time zone must be UTC."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def document(measurement: Column, tags: Column, value: Column, ts: Column) -> Column:
    """Flat JSON document: measurement, shown tags as text, numeric value, @timestamp."""
    entries = F.concat(
        F.array(F.struct(F.lit("measurement").alias("key"), measurement.alias("value"))),
        _shown(tags),
        F.array(F.struct(F.lit("@timestamp").alias("key"), iso_millis(ts).alias("value"))),
    )
    text = F.to_json(F.map_from_entries(entries))
    return F.concat(text.substr(F.lit(1), F.length(text) - 1), F.lit(',"value":'), value, F.lit("}"))


def document_id(key: Column, ms: Column) -> Column:
    return F.sha1(F.concat(key, ms.cast("string")))


def render(enriched: DataFrame) -> DataFrame:
    """Add ``series_key``, ``line``, ``doc_id`` and ``doc`` to enriched rows that can be exported.

    A row is exported when it has a value and no lookup left an appended tag
    null.  Expects ``measurement, tags, window_start, window_start_ms,
    long_value, double_value, lookup_miss``.
    """
    tags = F.coalesce(F.col("tags"), F.array().cast("array<struct<key:string,value:string>>"))
    key = series_key(F.col("measurement"), tags)
    val = value_text(F.col("long_value"), F.col("double_value"))
    ok = val.isNotNull() & ~F.coalesce(F.col("lookup_miss"), F.lit(False))
    out = enriched.filter(ok).withColumn("series_key", key).withColumn("_val", val)
    return (
        out.withColumn("line", point_line(F.col("series_key"), F.col("_val"), F.col("window_start_ms")))
        .withColumn("doc_id", document_id(F.col("series_key"), F.col("window_start_ms")))
        .withColumn("doc", document(F.col("measurement"), tags, F.col("_val"), F.col("window_start")))
        .drop("_val")
    )
