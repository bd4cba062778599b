"""Message counts, stalls, meters and lateness."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

import brute as B
from logs import at, log_rows, logs_df
from edgetally.functions.scan import ewma
from edgetally.operators import monitor as MON
from edgetally.operators import parse as P


def test_stalls_fill_and_flag(spark):
    # Made-up cumulative counts on consecutive ticks: 0, 0, 5, 9, 9, 12.
    counts = spark.createDataFrame([(0, i * 10000, v) for i, v in enumerate([0, 0, 5, 9, 9, 12])],
                                   "topic_partition int, tick_ms bigint, value bigint")
    got = [r.stalled for r in MON.partition_stalls(counts).orderBy("tick").collect()]
    assert got == [False, False, False, False, True, False]


def test_partition_stalls_fill_gaps(spark):
    rows = log_rows(['{"cqtq":1}'] * 3, step_ms=35000)
    counts = MON.message_count(P.timed_records(logs_df(spark, rows)))
    got = [(B.epoch_ms_of(r.tick), r.value, r.stalled) for r in MON.partition_stalls(counts).orderBy("tick").collect()]
    base = B.epoch_ms_of(at(0))
    assert got == [(base, 1, False), (base + 10000, 1, True), (base + 20000, 1, True), (base + 30000, 2, False),
                   (base + 40000, 2, True), (base + 50000, 2, True), (base + 60000, 2, True), (base + 70000, 3, False)]


def test_stall_detect_dedup_and_restart(spark):
    hb = spark.createDataFrame([
        ("h", at(0), 0), ("h", at(10), 5), ("h", at(10), 5), ("h", at(20), 5), ("h", at(40), 5),
        ("h", at(50), 1), ("h", at(60), 1), ("g", at(0), 3), ("g", at(10), 2), ("g", at(10), 3), ("g", at(20), 3),
    ], "hostname string, reported_at timestamp, message_count bigint")
    got = [(r.hostname, r.message_count, r.stalled) for r in MON.stall_detect(hb).orderBy("hostname", "reported_at").collect()]
    assert got == [("g", 3, False), ("g", 3, True), ("g", 3, True),
                   ("h", 0, False), ("h", 5, False), ("h", 5, True), ("h", 5, True), ("h", 1, False), ("h", 1, True)]


def test_ewma_equals_sequential_recurrence(spark):
    random.seed(3)
    alpha = 1 - math.exp(-5 / 60)
    xs = {"a": [random.choice([0, 1, 7, 300]) for _ in range(9000)],
          "b": [0] * 7000 + [5] + [0] * 3000}
    df = spark.createDataFrame([(k, i, float(x)) for k, v in xs.items() for i, x in enumerate(v)],
                               "key string, idx long, x double")
    got = {(r.key, r.idx): r.rate for r in ewma(df, ["key"], "idx", "x", alpha).collect()}
    for k, v in xs.items():
        for i, e in enumerate(B.ewma(v, alpha, 1.0)):
            assert math.isclose(got[(k, i)], e, rel_tol=1e-9, abs_tol=1e-300), (k, i)


def test_route_rate_covers_both_meters(spark):
    # Arrivals at 0 s, 12 s and 24 s: ticks 0, 2 and 4 of five 5-second ticks.
    rows = log_rows(['{"type":"custom_ats_2","cachegroup":"us-ga-atlanta"}', "junk",
                     '{"type":"custom_ats_2","cachegroup":"us-ga-atlanta"}'], step_ms=12000)
    routed = P.with_fields(logs_df(spark, rows), ["type", "cachegroup"]).select(
        "broker_time", F.when(F.col("_is_object"), P.route_column(F.col("type"), F.col("cachegroup")))
        .otherwise(F.lit("exclude")).alias("route"))
    got = {(r.meter, (B.epoch_ms_of(r.tick) - B.epoch_ms_of(at(0))) // 5000): (r.messages, r.rate)
           for r in MON.route_rate(routed).collect()}
    alpha = 1 - math.exp(-5 / 60)
    series = {"processed": [1, 0, 0, 0, 1], "dropped": [0, 0, 1, 0, 0]}
    assert set(got) == {(m, i) for m in series for i in range(5)}
    for meter, counts in series.items():
        for i, (c, rate) in enumerate(zip(counts, B.ewma(counts, alpha, 5.0))):
            assert got[(meter, i)][0] == c
            assert math.isclose(got[(meter, i)][1], rate, rel_tol=1e-12)


def test_late_data_boundary(spark):
    w = 1704067200000
    rows = [(0, 0, at(0, ms=60000 + 86400000), f'{{"cqtq":{w}}}'),
            (0, 1, at(0, ms=60000 + 86400001), f'{{"cqtq":{w}}}'),
            (0, 2, at(0), f'{{"cqtq":{w + 10**9}}}')]
    got = {r.msg_offset: (r.lateness_ms, r.accepted) for r in MON.late_data(P.timed_records(logs_df(spark, rows))).collect()}
    assert got[0] == (86400000, True) and got[1] == (86400001, False) and got[2][1] is True


def test_tick_grid_covers_range_in_blocks(spark):
    bounds = spark.createDataFrame([(1000, 1000 + 5000 * 9999)], "lo_ms long, hi_ms long")
    grid = MON.tick_grid(bounds, 5000, block=64)
    rows = grid.collect()
    assert len(rows) == 10000
    assert sorted(r.idx for r in rows) == list(range(10000))
    assert {r.tick_ms - 5000 * r.idx for r in rows} == {1000}
