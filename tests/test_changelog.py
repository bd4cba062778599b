"""Changelog readers, series strings, enrichment over the changelog and exports."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from logs import at
from edgetally import specs as S
from edgetally.operators import changelog as C
from edgetally.operators import quality as Q
from edgetally.operators.export import escape_measurement, series_key
from edgetally.plans import publish as PUB
from edgetally.session import new_folder
from edgetally.sinks import changelog as CL

UPDATES = ("topic_name string, topic_partition int, msg_offset bigint, broker_time timestamp, series string, "
           "window_start_ms bigint, long_value bigint, double_value double")
LOOKUP_UPDATES = ("topic_name string, topic_partition int, msg_offset bigint, broker_time timestamp, "
                  "lookup_key string, lookup_value string")
W = 1704067200000  # 2024-01-01 00:00 UTC


def updates(spark, rows):
    return spark.createDataFrame(rows, UPDATES)


def test_latest_update_wins_even_when_smaller(spark):
    df = updates(spark, [
        ("sum_b", 0, 1, at(1), "sum_b,phn=a,shn=b,", W, 10, None),
        ("sum_b", 0, 2, at(2), "sum_b,phn=a,shn=b,", W, 30, None),
        ("sum_b", 0, 5, at(9), "sum_b,phn=a,shn=b,", W, 4, None),   # after a restart
        ("sum_b", 0, 6, at(10), "sum_b,phn=a,shn=b,", W, 4, None),  # written twice
        ("sum_b", 0, 3, at(3), "sum_b,phn=a,shn=b,", W + 60000, 7, None),
    ])
    got = {(B_ms(r.window_start)): r.long_value for r in C.changelog_read(df).collect()}
    assert got == {W: 4, W + 60000: 7}


def B_ms(ts):
    import brute
    return brute.epoch_ms_of(ts)


def test_time_range_is_closed_and_pushed_to_scan(spark, tmp_path):
    rows = [("sum_b", 0, i, at(i), "sum_b,phn=a,shn=b,", W + 60000 * i, i, None) for i in range(20)]
    path = str(tmp_path / "metric_updates.parquet")
    updates(spark, rows).write.parquet(path)
    df = C.changelog_read(spark.read.parquet(path), W + 60000 * 5, W + 60000 * 15)
    assert df.count() == 11
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(window_start_ms), GreaterThanOrEqual(window_start_ms" in plan


def test_series_columns_values_with_separators(spark):
    metrics = [S.Metric("mean_ttms", "mean", "ttms", ("phn", "shn")),
               S.Metric("count_crc", "count", None, ("crc", "phn", "shn"))]
    df = updates(spark, [
        ("mean_ttms", 0, 1, at(1), "mean_ttms,phn=a,shn=org-1, org-2,", W, None, 1.0),
        ("count_crc", 0, 2, at(1), "count_crc,crc=TCP_HIT ,phn=x=y,shn=,", W, 1, None),
        ("count_crc", 0, 3, at(1), "count_crc,broken", W, 1, None),
        ("other", 0, 4, at(1), "other,a=b,", W, 1, None),
    ])
    got = {r.series: (r.measurement, None if r.tags is None else [(t.key, t.value) for t in r.tags])
           for r in C.series_columns(df, metrics).collect()}
    assert got == {
        "mean_ttms,phn=a,shn=org-1, org-2,": ("mean_ttms", [("phn", "a"), ("shn", "org-1, org-2")]),
        "count_crc,crc=TCP_HIT ,phn=x=y,shn=,": ("count_crc", [("crc", "TCP_HIT "), ("phn", "x=y"), ("shn", "")]),
        "count_crc,broken": ("count_crc", None),
    }


def test_series_key_escaping(spark):
    tags = F.array(F.struct(F.lit("a b").alias("key"), F.lit("x,y=z").alias("value")),
                   F.struct(F.lit("e").alias("key"), F.lit("").alias("value")),
                   F.struct(F.lit("n").alias("key"), F.lit(None).cast("string").alias("value")),
                   F.struct(F.lit("k").alias("key"), F.lit("v").alias("value")))
    row = spark.range(1).select(series_key(F.lit("m e,a=s"), tags).alias("k"),
                                escape_measurement(F.lit("a,b c")).alias("m")).first()
    assert row.k == r"m\ e\,a=s,a\ b=x\,y\=z,k=v"
    assert row.m == r"a\,b\ c"


def test_publish_recent_window_range_and_enrichment(spark):
    metrics = [S.SUM_B]
    lookups = list(S.DEFAULT_LOOKUPS)
    now = PUB.epoch_ms("2024-01-01T00:20:30Z")
    rows = [("sum_b", 0, i, at(i), "sum_b,phn=e1,shn=o1,", W + 60000 * i, 100 + i, None) for i in range(25)]
    rows.append(("sum_b", 0, 100, at(100), "sum_b,phn=e9,shn=o1,", W + 60000 * 15, 5, None))
    lk = spark.createDataFrame([
        ("phn_to_cachegroup", 0, 1, at(1), "e1", "west"),
        ("phn_to_cachegroup", 0, 2, at(2), "e1", "east"),
        ("cachegroup_to_cdn", 1, 1, at(1), "east", "alpha"),
    ], LOOKUP_UPDATES)
    lo, hi = PUB.recent_range(now)
    out = PUB.publish_rows(updates(spark, rows), lk, metrics, lookups, lo, hi).collect()
    assert len(out) == 11
    assert {B_ms(r.window_start) for r in out} == {W + 60000 * i for i in range(10, 21)}
    first = min(out, key=lambda r: r.window_start)
    assert first.line == "sum_b,phn=e1,shn=o1,cachegroup=east,cdn=alpha value=110 1704067800000000000"
    assert json.loads(first.doc)["@timestamp"] == "2024-01-01T00:10:00.000Z"


def test_stale_published_windows(spark):
    df = updates(spark, [
        ("sum_b", 0, 1, at(30), "sum_b,phn=a,shn=b,", W, 1, None),
        ("sum_b", 0, 2, at(60 * 12), "sum_b,phn=a,shn=b,", W, 2, None),      # after the cutoff
        ("sum_b", 0, 3, at(30), "sum_b,phn=c,shn=b,", W, 1, None),           # never corrected
        ("sum_b", 0, 4, at(60 * 30), "sum_b,phn=d,shn=b,", W, 1, None),      # only after the cutoff
        ("sum_b", 0, 5, at(30), "sum_b,phn=e,shn=b,", W, 3, None),
        ("sum_b", 0, 6, at(60 * 12), "sum_b,phn=e,shn=b,", W, 3, None),      # same value again
    ])
    got = {r.series: (r.published_long, r.current_long) for r in Q.stale_published_windows(df).collect()}
    assert got == {"sum_b,phn=a,shn=b,": (1, 2), "sum_b,phn=d,shn=b,": (None, 1)}


def test_lookup_history_across_buckets(spark):
    import random

    random.seed(7)
    rows, last, expect = [], {}, []
    for off in range(400):
        key = random.choice(["h1", "h2", "h3"])
        val = random.choice(["a", "b"]) if key != "h3" else "same"
        rows.append(("phn_to_cachegroup", 0, off, at(off), key, val))
        if key in last and last[key] != val:
            expect.append((key, last[key], val, off))
        last[key] = val
    df = spark.createDataFrame(rows, LOOKUP_UPDATES)
    prev = Q.with_previous(df, ["topic_name", "lookup_key"], "msg_offset", "lookup_value", bucket_width=16)
    changed = prev.filter(F.col("prev_value").isNotNull() & (F.col("prev_value") != F.col("lookup_value")))
    got = sorted((r.lookup_key, r.prev_value, r.lookup_value, r.msg_offset) for r in changed.collect())
    assert got == sorted(expect)


def test_later_publish_beats_earlier_backfill(spark, tmp_path):
    from edgetally.sinks.stores import DocumentStore, PointStore

    metrics, lookups = [S.Metric("sum_b", "sum", "b", ("phn", "shn"))], list(S.DEFAULT_LOOKUPS)
    lk = spark.createDataFrame([], LOOKUP_UPDATES)
    points, docs = PointStore(str(tmp_path / "p")), DocumentStore(str(tmp_path / "d"))
    first = updates(spark, [("sum_b", 0, 1, at(1), "sum_b,phn=a,shn=b,", W, 1, None)])
    PUB.backfill(spark, first, lk, metrics, lookups, W + 90_000, points, docs)
    corrected = updates(spark, [("sum_b", 0, 1, at(1), "sum_b,phn=a,shn=b,", W, 1, None),
                                ("sum_b", 0, 2, at(2), "sum_b,phn=a,shn=b,", W, 7, None)])
    PUB.publish_recent(spark, corrected, lk, metrics, lookups, W + 120_000, points, docs)
    assert [r.line for r in points.read(spark).collect()] == ["sum_b,phn=a,shn=b value=7 1704067200000000000"]
    assert [json.loads(r.doc)["value"] for r in docs.read(spark).collect()] == [7]


def test_publishing_twice_equals_publishing_once(spark, tmp_path):
    from edgetally.sinks.stores import DocumentStore, PointStore

    metrics, lookups = [S.Metric("sum_b", "sum", "b", ("phn", "shn"))], list(S.DEFAULT_LOOKUPS)
    lk = spark.createDataFrame([("phn_to_cachegroup", 0, 1, at(1), "a", "g"),
                                ("cachegroup_to_cdn", 0, 2, at(1), "g", "c")], LOOKUP_UPDATES)
    rows = updates(spark, [("sum_b", 0, i, at(i), f"sum_b,phn=a,shn=s{i % 3},", W + 60_000 * (i % 5), i, None)
                           for i in range(20)])

    def stores(name):
        return PointStore(str(tmp_path / name / "p")), DocumentStore(str(tmp_path / name / "d"))

    once, twice = stores("once"), stores("twice")
    PUB.publish_recent(spark, rows, lk, metrics, lookups, W + 300_000, *once)
    PUB.publish_recent(spark, rows, lk, metrics, lookups, W + 300_000, *twice)
    PUB.publish_recent(spark, rows, lk, metrics, lookups, W + 310_000, *twice)
    for a, b in zip(once, twice):
        assert sorted(tuple(r) for r in a.read(spark).collect()) == sorted(tuple(r) for r in b.read(spark).collect())


def test_series_string_round_trip(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    metric = S.Metric("count_crc", "count", None, ("crc", "phn", "shn"))
    # Made-up tag texts, with the separators a series string does not escape.
    text = st.text(alphabet=st.sampled_from(list("ab ,=é-_.")), max_size=8)

    @settings(max_examples=40, deadline=None)
    @given(st.lists(st.tuples(text, text, text), min_size=1, max_size=5))
    def check(cases):
        cases = [c for c in cases if not any(f",{t}=" in v for v in c for t in ("phn", "shn"))]
        if not cases:
            return
        series = ["count_crc," + "".join(f"{k}={v}," for k, v in zip(metric.tags, c)) for c in cases]
        df = spark.createDataFrame([(s,) for s in series], "series string")
        got = [[(t.key, t.value) for t in r.tags]
               for r in df.select(C.series_tags(F.col("series"), [metric]).alias("tags")).collect()]
        assert got == [list(zip(metric.tags, c)) for c in cases]

    check()


def test_reading_the_metric_changelog_sorts_no_rows(spark, capsys):
    root = new_folder(spark, "changelog-test")
    schema = "measurement string, action string, tags array<struct<key:string,value:string>>, window_start timestamp, n long, total long"
    for version, (n, total) in enumerate([(1, 5), (3, None)]):
        rows = [("mean_b", "mean", [("phn", "a")], at(1), n, total), ("count_b", "count", [("phn", "a")], at(1), n, None)]
        CL.write_metric_changelog(spark.createDataFrame(rows, schema), root, version)
    current = CL.read_metric_changelog(spark, root)
    assert {(r.measurement, r.action, r.n, r.total, r.value) for r in current.collect()} == {
        ("mean_b", "mean", 3, None, None), ("count_b", "count", 3, None, 3.0)}
    current.explain()
    assert "SortAggregate" not in capsys.readouterr().out
