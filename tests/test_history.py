"""The log archive, the service report and labels of their time, compared with plain-Python rules."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

import brute as B
from edgetally.plans import jobs
from edgetally.sinks.stores import DocumentStore, PointStore
from edgetally.sources import tables as TB
from edgetally.streaming import archive
from edgetally.streaming.jobs import file_log_stream

HOUR = 3_600_000


def test_archive_holds_every_message_once_however_many_runs(spark, odd, tmp_path):
    logs = TB.read_table(spark, odd, "edge_logs").select(*archive.COLUMNS)
    rows = [tuple(r) for r in logs.collect()]
    hours = {(r["tp"], r["off"]): r["ms"] // HOUR for r in B.timed([(*r[:3], r[4]) for r in rows])}
    expected = sorted(((*r, hours.get(r[:2])) for r in set(rows)), key=lambda r: r[:2])

    def held(folder):
        return sorted((tuple(r) for r in archive.read_archive(spark, folder).collect()), key=lambda r: r[:2])

    # Two runs whose messages overlap, and then all again without the first runs' checkpoint.
    topic, folder = f"{tmp_path}/topic", f"{tmp_path}/archive"
    stream = lambda: file_log_stream(spark, topic, columns=archive.COLUMNS)
    for part in (F.col("msg_offset") < 700, F.col("msg_offset") > 500):
        logs.where(part).write.mode("append").parquet(topic)
        archive.start_archive(stream(), folder, f"{tmp_path}/checkpoint")
    assert held(folder) == expected
    archive.start_archive(stream(), folder, f"{tmp_path}/fresh")
    assert held(folder) == expected
    one = archive.read_archive(spark, folder).where(F.col("event_hour") == max(h for h in hours.values() if h < 10**6))
    assert "PartitionFilters: [isnotnull(event_hour" in one._jdf.queryExecution().toString()


def test_service_report_equals_counting_each_message_once(spark, odd):
    records = {(r["tp"], r["off"]): r for r in B.timed([tuple(r) for r in TB.edge_logs(spark, odd).collect()])}
    groups = defaultdict(list)
    for r in records.values():
        groups[r["ms"] // HOUR * HOUR, r["f"].get("cachegroup"), r["f"].get("cdn")].append(r["f"])
    got = jobs.service_report(spark, odd).withColumn("hour", F.unix_millis("hour")).collect()
    assert len(got) == len(groups) and sum(r.requests for r in got) == len(records)
    for row in got:
        fields = groups[row.hour, row.cachegroup, row.cdn]
        sizes = [b for f in fields if (b := B.to_long(f.get("b"))) is not None]
        times = sorted(t for f in fields if (t := B.to_long(f.get("ttms"))) is not None)
        total = sum(sizes) if sizes and -2**63 <= sum(sizes) < 2**63 else None
        slow = [times[-(-len(times) * p // 100) - 1] if times else None for p in (50, 95, 99)]
        errors = sum(500 <= (B.to_long(f.get("pssc")) or 0) <= 599 for f in fields)
        hits = sum("hit" in (f.get("crc") or "").lower() for f in fields)
        assert tuple(row)[3:] == (len(fields), errors, hits, total, *slow), row


def test_windows_keep_the_labels_of_their_time(spark, odd, tmp_path):
    metrics, lookups = TB.metric_specs(spark, odd), TB.lookup_specs(spark, odd)
    specs, used = {m.name: {"tags": m.tags} for m in metrics}, {m.name: m.lookups for m in metrics}
    by_name = {lk.name: {"key_field": lk.key_field, "value_field": lk.value_field} for lk in lookups}
    history = defaultdict(list)
    for r in TB.lookup_updates(spark, odd).withColumn("at", F.unix_micros("broker_time")).collect():
        history[r.topic_name, r.lookup_key].append((r["at"], r.msg_offset, r.lookup_value))
    for messages in history.values():
        messages.sort()

    class InForce:
        def __init__(self, end):
            self.end = end

        def get(self, key):
            messages = history.get(key, [])
            return next((v for at, _, v in reversed(messages) if at < self.end), messages[0][2] if messages else None)

    expected = {}
    for r in jobs._current(spark, odd).collect():
        _, tags, known = B.parse_series(r.series, specs)
        if not known or r.measurement not in specs or (r.long_value is None and r.double_value is None):
            continue
        appended, _ = B.enrich(tags, used[r.measurement], by_name, InForce((r.window_start_ms + 60_000) * 1000))
        if all(v is not None for _, v in appended):
            expected[r.measurement, r.series, r.window_start_ms] = B.series_key(r.measurement, [*(tags or []), *appended])
    points, documents = PointStore(f"{tmp_path}/points"), DocumentStore(f"{tmp_path}/documents")
    rows = jobs.publish_historical_labels(spark, odd, points, documents).withColumn("ms", F.unix_millis("window_start"))
    got = {(r.measurement, r.series, r.ms): r.series_key for r in rows.collect()}
    assert got == expected and rows.count() == len(expected)
    now = {(r.measurement, r.series, r.ms): r.series_key
           for r in jobs.series_keys(spark, odd).withColumn("ms", F.unix_millis("window_start")).collect()}
    assert any(now[k] != v for k, v in got.items())
    assert {r.id for r in documents.read(spark).collect()} == {r.doc_id for r in rows.collect()}
    assert {r.series_key for r in points.read(spark).collect()} == set(got.values())
