"""Streaming jobs: late data, restart from a checkpoint, and stream equals batch."""

from __future__ import annotations

import json
import time
from datetime import datetime, timedelta, timezone

from pyspark.sql import Window
from pyspark.sql import functions as F

from logs import LOG_SCHEMA, at
from edgetally import specs as S
from edgetally.operators import metrics as M
from edgetally.operators import monitor as MON
from edgetally.operators import parse as P
from edgetally.sinks import changelog as CL
from edgetally.sinks.stores import PointStore
from edgetally.streaming import jobs as SJ

HOUR = 3_600_000
START = 1704067200000  # 2024-01-01 00:00 UTC


def _write_batch(spark, folder, i, rows):
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={i:03d}")


def _msg(t_ms, b, phn="e1"):
    return f'{{"cqtq":{START + t_ms},"phn":"{phn}","shn":"o1","b":{b},"type":"custom_ats_2","cachegroup":"us-ga-atlanta"}}'


# Made-up micro-batches: (event offset ms, b, arrival offset ms).
LATE_CASE = [
    [(1000, 1, 1000), (2000, 2, 2000)],
    [(2 * HOUR, 3, 2 * HOUR)],
    [(3000, 4, 2 * HOUR + 1000)],                 # late, accepted
    [(30 * HOUR, 5, 30 * HOUR)],
    [(30 * HOUR + 1, 6, 30 * HOUR + 1)],
    [(4000, 7, 30 * HOUR + 2)],                   # more than 24 h after its window: ignored
]


def _batches():
    out, off = [], 0
    for batch in LATE_CASE:
        rows = []
        for t, b, arrival in batch:
            rows.append((0, off, at(0, ms=arrival), None, _msg(t, b)))
            off += 1
        out.append(rows)
    return out


def _run_windows(spark, src, root, name):
    logs = SJ.file_log_stream(spark, src, max_files_per_trigger=1)
    SJ.start_sum_windows(logs, S.SUM_B, f"{root}/{name}", f"{root}/{name}-checkpoint")
    return {(r.window_start, r.n, r.total) for r in CL.read_metric_changelog(spark, f"{root}/{name}").select(
        F.unix_millis("window_start").alias("window_start"), "n", "total").collect()}


def test_late_data_and_restart(spark, tmp_path):
    src, root = str(tmp_path / "src"), str(tmp_path / "out")
    batches = _batches()
    for i, rows in enumerate(batches[:3]):
        _write_batch(spark, src, i, rows)
    first = _run_windows(spark, src, root, "cl")
    assert first == {(START, 3, 7), (START + 2 * HOUR, 1, 3)}
    for i, rows in enumerate(batches[3:], start=3):
        _write_batch(spark, src, i, rows)
    final = _run_windows(spark, src, root, "cl")  # resumes from the checkpoint
    assert final == {(START, 3, 7), (START + 2 * HOUR, 1, 3), (START + 30 * HOUR, 2, 11)}
    # Five micro-batches updated a window; the last one only held a too-late record.
    versions = spark.read.parquet(f"{root}/cl/metrics").select("version").distinct().count()
    assert versions == 5


def test_stream_equals_batch_on_odd_rows(spark, tmp_path, odd):
    metrics = S.load_metrics(spark, f"{odd}/metric_specs.parquet")
    src = f"{tmp_path}/src"
    logs = spark.read.parquet(f"{odd}/edge_logs.parquet")
    # Three files in arrival order, streamed one per micro-batch.
    ordered = logs.withColumn("_part", F.ntile(3).over(
        Window.orderBy("broker_time", "topic_partition", "msg_offset")))
    for p in (1, 2, 3):
        ordered.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{src}/part={p}")
    root = f"{tmp_path}/agg"
    SJ.start_aggregator(SJ.file_log_stream(spark, src, max_files_per_trigger=1), metrics, f"{root}/cl",
                        f"{root}/checkpoint")
    got = {(r.measurement, tuple((t.key, t.value) for t in r.tags), r.window_start, r.n, r.total)
           for r in CL.read_metric_changelog(spark, f"{root}/cl").collect()}
    batch_logs = logs.select("topic_partition", "msg_offset", "broker_time", "value")
    timed = MON.accepted_records(P.routed_timed_records(batch_logs, M.metric_fields(metrics)))
    exp = {(r.measurement, tuple((t.key, t.value) for t in r.tags), r.window_start, r.n, r.total)
           for r in M.multi_metric(timed, metrics).collect()}
    assert got == exp and len(exp) > 1000


def test_drops_concern_their_own_query_only(spark, tmp_path, monkeypatch):
    """While another stream of the session drops rows, a batch asks about its own query alone."""
    asked = []
    monkeypatch.setattr(SJ, "refuse_drops", lambda query: asked.append(query.id))
    other = spark.readStream.format("rate").load().writeStream.format("noop").start()
    try:
        own = spark.readStream.format("rate").load().writeStream.option("checkpointLocation", str(tmp_path)).foreachBatch(
            lambda batch, _: SJ.refuse_own_drops(spark)).trigger(processingTime="1 second").start()
        own_id = own.id
        for _ in range(100):
            if asked or own.awaitTermination(0.3):
                break
        own.stop()
    finally:
        other.stop()
    assert set(asked) == {own_id}


def test_publisher_fires_on_its_schedule(spark, tmp_path, sf001):
    import time

    query = SJ.start_publisher(spark, sf001, str(tmp_path / "points"), str(tmp_path / "docs"),
                               str(tmp_path / "checkpoint"), every="1 second")
    try:
        deadline = time.time() + 60
        while time.time() < deadline and len(list((tmp_path / "points").glob("batch=*"))) < 2:
            time.sleep(0.5)
    finally:
        query.stop()
    assert len(list((tmp_path / "points").glob("batch=*"))) >= 2


def test_lookup_learner_equals_batch(spark, tmp_path, odd):
    from edgetally.operators import metrics as M2

    lookups = S.load_lookups(spark, f"{odd}/lookup_specs.parquet")
    src = f"{tmp_path}/src"
    logs = spark.read.parquet(f"{odd}/edge_logs.parquet")
    ordered = logs.withColumn("_part", F.ntile(4).over(Window.orderBy("broker_time", "topic_partition", "msg_offset")))
    for p in (1, 2, 3, 4):
        ordered.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{src}/part={p}")
    root = f"{tmp_path}/lk"
    SJ.start_lookup_learner(SJ.file_log_stream(spark, src, max_files_per_trigger=1), lookups, f"{root}/cl",
                            f"{root}/checkpoint")
    got = {tuple(r) for r in CL.read_lookup_changelog(spark, f"{root}/cl").collect()}
    batch_logs = logs.select("topic_partition", "msg_offset", "broker_time", "value")
    timed = P.routed_timed_records(batch_logs, M2.lookup_fields(lookups))
    exp = {tuple(r) for r in M2.latest_lookup(M2.lookup_pairs(timed, lookups)).collect()}
    assert got == exp and len(exp) > 10


def test_heartbeat_listener_counts_records(spark, tmp_path):
    import time

    src = str(tmp_path / "src")
    batches = _batches()
    for i, rows in enumerate(batches[:2]):
        _write_batch(spark, src, i, rows)
    beat = SJ.HeartbeatListener(spark, str(tmp_path / "beats"), "agg-1")
    listener = beat.listener()
    spark.streams.addListener(listener)
    try:
        SJ.start_aggregator(SJ.file_log_stream(spark, src, max_files_per_trigger=1), [S.SUM_B],
                            str(tmp_path / "cl"), str(tmp_path / "ck"))
        deadline = time.time() + 30
        while beat.total < 3 and time.time() < deadline:
            time.sleep(0.2)
    finally:
        spark.streams.removeListener(listener)
    assert beat.total == 3
    lines = [r.line for r in PointStore(str(tmp_path / "beats")).read(spark).collect()]
    assert lines[-1].startswith("messageCount,hostname=agg-1 value=")


def test_far_future_record_does_not_expire_open_windows(spark, tmp_path):
    src, root = str(tmp_path / "src"), str(tmp_path / "out")
    year = 365 * 24 * HOUR
    # Made-up arrivals: a normal record, one from a clock five years ahead,
    # then a second record for the first window an hour later.
    batches = [[(0, 0, at(0, ms=2000), None, _msg(1000, 1))],
               [(0, 1, at(0, ms=3000), None, _msg(5 * year, 2))],
               [(0, 2, at(0, ms=HOUR), None, _msg(1500, 4))]]
    for i, rows in enumerate(batches):
        _write_batch(spark, src, i, rows)
    got = _run_windows(spark, src, root, "cl")
    assert got == {(START, 2, 5), (START + 5 * year, 1, 2)}


def test_prefilter_forwards_and_meters_like_batch(spark, tmp_path, odd):
    import math

    from edgetally.plans import jobs

    src = f"{tmp_path}/src"
    logs = spark.read.parquet(f"{odd}/edge_logs.parquet")
    ordered = logs.withColumn("_part", F.ntile(3).over(Window.orderBy("broker_time", "topic_partition", "msg_offset")))
    for p in (1, 2, 3):
        ordered.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{src}/part={p}")
    root = f"{tmp_path}/pre"
    SJ.start_prefilter(SJ.file_log_stream(spark, src, max_files_per_trigger=1), f"{root}/fwd", f"{root}/meters",
                       f"{root}/checkpoint")
    forwarded = sorted(tuple(r) for r in SJ.read_forwarded_records(spark, f"{root}/fwd").collect())
    routes = {(r.topic_partition, r.msg_offset): r.route for r in jobs.route_logs(spark, odd).collect()}
    expected = sorted(tuple(r) for r in logs.select("topic_partition", "msg_offset", "broker_time", "value").collect()
                      if routes[(r.topic_partition, r.msg_offset)] == "include")
    assert forwarded == expected
    got = {(r.meter, r.tick): (r.messages, r.rate) for r in SJ.read_meter_rates(spark, f"{root}/meters").collect()}
    exp = {(r.meter, r.tick): (r.messages, r.rate) for r in jobs.route_rate(spark, odd).collect()}
    assert got.keys() == exp.keys()
    assert all(got[k][0] == exp[k][0] and math.isclose(got[k][1], exp[k][1], rel_tol=1e-9, abs_tol=1e-300)
               for k in exp)


def test_prefilter_keeps_no_messages_in_memory(spark, tmp_path, monkeypatch):
    kept = []
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda df, *level: kept.append(df) or df)
    # Messages made up for the test.
    wanted = '{"type":"custom_ats_2","cachegroup":"us-ga-atlanta"}'
    spark.range(4).selectExpr("0 topic_partition", "id msg_offset", "timestamp_millis(id) broker_time", "'' msg_key",
                              f"if(id < 3, '{wanted}', '{{}}') value").write.parquet(f"{tmp_path}/src")
    SJ.start_prefilter(SJ.file_log_stream(spark, f"{tmp_path}/src"), f"{tmp_path}/fwd", f"{tmp_path}/meters", f"{tmp_path}/checkpoint")
    assert [r.value for r in SJ.read_forwarded_records(spark, f"{tmp_path}/fwd").collect()] == [wanted] * 3
    assert not kept


def test_publish_from_stream_changelogs(spark, tmp_path, odd):
    from edgetally.operators.enrich import enrich_tags
    from edgetally.operators.export import render
    from edgetally.plans import publish as PUB

    metrics = S.load_metrics(spark, f"{odd}/metric_specs.parquet")
    lookups = S.load_lookups(spark, f"{odd}/lookup_specs.parquet")
    src, root = f"{tmp_path}/src", f"{tmp_path}/cl"
    logs = spark.read.parquet(f"{odd}/edge_logs.parquet")
    logs.coalesce(1).write.parquet(f"{src}/part=1")
    stream = SJ.file_log_stream(spark, src)
    SJ.start_aggregator(stream, metrics, root, f"{tmp_path}/ck-agg")
    SJ.start_lookup_learner(stream, lookups, root, f"{tmp_path}/ck-lk")
    lo, hi = PUB.epoch_ms("2025-05-13T00:00:00Z"), PUB.epoch_ms("2025-05-13T06:00:00Z")
    got = {(r.series_key, r.line, r.doc_id) for r in PUB.publish_from_changelogs(spark, root, metrics, lookups, lo, hi).collect()}
    batch_logs = logs.select("topic_partition", "msg_offset", "broker_time", "value")
    timed = MON.accepted_records(P.routed_timed_records(batch_logs, [*M.metric_fields(metrics), *M.lookup_fields(lookups)]))
    current = M.latest_lookup(M.lookup_pairs(P.routed_timed_records(batch_logs, M.lookup_fields(lookups)), lookups))
    rows = PUB.changelog_rows(M.multi_metric(timed, metrics)).where(F.col("window_start_ms").between(lo, hi))
    exp = {(r.series_key, r.line, r.doc_id)
           for r in render(enrich_tags(rows, metrics, {lk.name: lk for lk in lookups}, current)).collect()}
    assert got == exp and len(exp) > 100


def test_lagging_partition_and_far_future_windows_equal_the_batch(spark, tmp_path):
    """A partition days behind the others loses nothing, and a far-future window fed on two days has one total."""
    def message(offset, arrival_h, event_h):
        t = datetime(2025, 5, 1, tzinfo=timezone.utc)
        ms = int((t + timedelta(hours=event_h)).timestamp() * 1000)
        return 0, offset, t + timedelta(hours=arrival_h), None, json.dumps({"cqtq": ms, "phn": "e", "shn": "o", "b": 1})

    far = 24 * 400
    batches = [[message(1, 100, 100), message(2, 100, far)], [message(3, 130, 130), message(4, 130, far)],
               [message(5, 0, 0), message(6, 30, 10), message(7, 131, far)]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SJ.LOG_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/src/part={i}")
        time.sleep(1.1)
    SJ.start_sum_windows(SJ.file_log_stream(spark, f"{tmp_path}/src", max_files_per_trigger=1), S.SUM_B,
                         f"{tmp_path}/cl", f"{tmp_path}/ck")
    totals = sorted(r.total for r in SJ.CL.read_metric_changelog(spark, f"{tmp_path}/cl").collect())
    assert totals == [1, 1, 1, 1, 3]


def test_batch_written_before_a_stop_is_replayed(spark, tmp_path):
    """A job stopped after it wrote a batch, but before it noted so, resumes with the same totals."""
    for i, rows in enumerate(_batches()[:2]):
        _write_batch(spark, f"{tmp_path}/src", i, rows)
    before = _run_windows(spark, f"{tmp_path}/src", str(tmp_path), "cl")
    commits = tmp_path / "cl-checkpoint" / "commits"
    last = max(int(p.name) for p in commits.iterdir() if p.name.isdigit())
    for name in (str(last), f".{last}.crc"):
        (commits / name).unlink(missing_ok=True)
    assert _run_windows(spark, f"{tmp_path}/src", str(tmp_path), "cl") == before


def test_topic_is_parsed_once_for_metrics_and_quarantine(spark, odd, tmp_path):
    """One read of the topic feeds both, with the results that separate reads give."""
    from edgetally.operators import quality as Q
    from edgetally.sources import tables as TB

    metrics, lookups = TB.metric_specs(spark, odd), TB.lookup_specs(spark, odd)
    records = SJ.start_parsing(SJ.table_stream(spark, odd), metrics, lookups, f"{tmp_path}/records", f"{tmp_path}/c0")
    SJ.aggregate_records(P.timed_only(records), metrics, f"{tmp_path}/cl", f"{tmp_path}/c1")
    SJ.quarantine_records(records, metrics, lookups, f"{tmp_path}/quarantine", f"{tmp_path}/c2")
    assert "from_json" not in records._jdf.queryExecution().logical().toString()
    logs = TB.edge_logs(spark, odd)
    rejected = Q.rejected_records(logs, metrics, lookups, routed_only=True)
    found = spark.read.parquet(f"{tmp_path}/quarantine").select(*rejected.columns)
    assert found.exceptAll(rejected).count() == rejected.exceptAll(found).count() == 0 < found.count()
    columns = ["measurement", "tags", "window_start", "n", "total"]
    batch = M.multi_metric(MON.accepted_records(P.routed_timed_records(logs, M.metric_fields(metrics))), metrics).select(*columns)
    table = CL.read_metric_changelog(spark, f"{tmp_path}/cl").select(*columns)
    assert table.exceptAll(batch).count() == batch.exceptAll(table).count() == 0 < table.count()
