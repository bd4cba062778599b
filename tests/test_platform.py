"""Topic messages, live heartbeats and the whole platform, compared with batch results and plain-Python rules."""

from __future__ import annotations

import struct
import time
from collections import Counter, defaultdict

from pyspark.sql import functions as F

import brute as B
from logs import log_rows, logs_df
from edgetally.operators import metrics as M
from edgetally.operators import monitor as MON
from edgetally.operators import parse as P
from edgetally.operators.enrich import enrich_tags
from edgetally.operators.export import render
from edgetally.plans import publish as PUB
from edgetally.sinks.stores import DocumentStore, PointStore
from edgetally.sources import tables as TB
from edgetally.streaming import heartbeat, platform, topics
from edgetally.streaming import jobs as SJ


def _batch(spark, folder):
    """Accepted metrics and learned lookups of the routed logs."""
    metrics, lookups = TB.metric_specs(spark, folder), TB.lookup_specs(spark, folder)
    timed = P.routed_timed_records(TB.edge_logs(spark, folder), [*M.metric_fields(metrics), *M.lookup_fields(lookups)])
    return metrics, lookups, M.multi_metric(MON.accepted_records(timed), metrics), M.latest_lookup(M.lookup_pairs(timed, lookups))


def test_topic_messages_are_the_bytes_of_the_batch_result(spark, odd):
    metrics, _, table, current = _batch(spark, odd)
    actions, sums = {m.name: m.action for m in metrics}, defaultdict(lambda: [0, 0])
    for r in table.withColumn("ms", F.unix_millis("window_start")).collect():
        series = r.measurement + "," + "".join(f"{t.key}={t.value}," for t in r.tags)
        sums[r.measurement, series.encode() + struct.pack(">q", r.ms)][0] += r.n
        sums[r.measurement, series.encode() + struct.pack(">q", r.ms)][1] += r.total or 0
    expected = {(r.lookup_name, r.lookup_key.encode().hex()): r.lookup_value.encode().hex() for r in current.collect()}
    for (name, key), (n, total) in sums.items():
        value = {"count": lambda: struct.pack(">q", n), "sum": lambda: struct.pack(">q", total),
                 "mean": lambda: struct.pack(">d", float(total) / float(n))}[actions[name]]()
        expected[name, key.hex()] = value.hex()
    got = topics.aggregator_topics(spark, odd).collect()
    assert len(got) == len(expected) and {(r.topic, r.message_key): r.message_value for r in got} == expected


def test_number_bytes(spark):
    rows = [(150, -2.5), (-1, 0.0), (-2**63, 1e300), (None, None)]
    got = spark.createDataFrame(rows, "n bigint, x double").select(
        topics.long_bytes(F.col("n")).alias("n"), topics.double_bytes(F.col("x")).alias("x")).collect()
    assert [(r.n and bytes(r.n), r.x and bytes(r.x)) for r in got] == [
        (None if n is None else struct.pack(">q", n), None if x is None else struct.pack(">d", x)) for n, x in rows]


def test_heartbeats_count_routed_timed_messages(spark, odd):
    records = B.timed([tuple(r) for r in TB.edge_logs(spark, odd).collect()])
    counts = Counter(r["tp"] % 4 for r in records if B.route(r["f"]) == "include")
    got = {r.hostname: r.value for r in heartbeat.heartbeat_stream(spark, odd).collect()}
    assert got == {f"aggregator-{i}": counts[i] for i in range(4)}


def test_idle_aggregators_keep_reporting(spark, tmp_path):
    (tmp_path / "src").mkdir()
    points = PointStore(f"{tmp_path}/points")
    query = heartbeat.start_heartbeat(SJ.file_log_stream(spark, f"{tmp_path}/src"), points, f"{tmp_path}/ck",
                                      aggregators=2, available_now=False, processing_time="1 second")
    try:
        deadline = time.time() + 60
        while points.read(spark).count() < 4 and time.time() < deadline:
            time.sleep(0.5)
    finally:
        query.stop()
    assert points.read(spark).count() >= 4
    assert {(r.hostname, r.value) for r in heartbeat.last_reports(spark, points, 2).collect()} == {
        ("aggregator-0", 0), ("aggregator-1", 0)}


def test_forwarding_keeps_included_messages_however_written(spark, tmp_path):
    # Made-up messages: the rule's texts as they are, escaped, in a list, in the wrong field and missing.
    included = ['{"type":"custom_ats_2","cachegroup":"us-ga-atlanta"}', '{"type":"\\u0063ustom_ats_2","cachegroup":"us-ga-\\u0061tlanta"}',
                '{"type":["x","custom_ats_2"],"cachegroup":"us-ga-atlanta-2"}']
    excluded = ['{"type":"us-ga-atlanta","cachegroup":"custom_ats_2"}', '{"type":"other","cachegroup":"us-ga-atlanta"}',
                'custom_ats_2 us-ga-atlanta', '{"type":"\\u0078"}', None]
    logs_df(spark, log_rows(included + excluded)).select(*TB.LOG_COLUMNS).write.parquet(f"{tmp_path}/logs")
    platform.start_forwarding(SJ.file_log_stream(spark, f"{tmp_path}/logs"), f"{tmp_path}/forwarded", f"{tmp_path}/ck")
    forwarded = spark.read.schema(SJ.LOG_SCHEMA).json(f"{tmp_path}/forwarded")
    assert sorted(r.value for r in forwarded.collect()) == sorted(included)
    # Most of the others are ruled out by their raw text, before any is parsed.
    kept = logs_df(spark, log_rows(included + excluded)).where(P.may_be_included(F.col("value")))
    assert {r.value for r in kept.collect()} == {*included, excluded[0], excluded[2], excluded[3]}


def test_platform_publishes_the_batch_result_and_resumes(spark, odd, tmp_path):
    metrics, lookups, table, current = _batch(spark, odd)
    exported = render(enrich_tags(PUB.changelog_rows(table), metrics, {lk.name: lk for lk in lookups}, current))
    expected = {(r.line, r.doc_id) for r in exported.collect()}
    for _ in range(2):
        rows = platform.run(spark, odd, f"{tmp_path}/root").collect()
        assert {(r.line, r.doc_id) for r in rows} == expected
    own = {m.name: list(m.tags) for m in metrics}
    assert all([t.key for t in r.tags] == own[r.measurement] for r in rows)
    assert {r.id for r in DocumentStore(f"{tmp_path}/root/documents").read(spark).collect()} >= {i for _, i in expected}
