"""Changelog reading, enrichment and rendering against brute force over whole tables."""

from __future__ import annotations

import hashlib
import json
import math
import re
from collections import Counter
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

import brute as B
from edgetally.plans import jobs


@pytest.fixture(scope="module")
def expected(odd):
    mu = pq.read_table(f"{odd}/metric_updates.parquet").to_pylist()
    lu = pq.read_table(f"{odd}/lookup_updates.parquet").to_pylist()
    specs = {r["metric_name"]: r for r in pq.read_table(f"{odd}/metric_specs.parquet").to_pylist()}
    lspecs = {r["lookup_name"]: r for r in pq.read_table(f"{odd}/lookup_specs.parquet").to_pylist()}
    current = {k: r["lookup_value"] for k, r in B.current_by_offset(lu, ["topic_name", "lookup_key"]).items()}
    rows = {}
    for (topic, series, w), r in B.current_by_offset(mu, ["topic_name", "series", "window_start_ms"]).items():
        meas, tags, known = B.parse_series(series, specs)
        if not known or meas != topic:
            continue
        appended, used = B.enrich(tags, specs[meas]["group_by"], lspecs, current)
        value = r["long_value"] if r["long_value"] is not None else r["double_value"]
        rows[(meas, series, w)] = {"tags": tags, "appended": appended, "used": used, "value": value,
                                   "key": B.series_key(meas, (tags or []) + appended),
                                   "ok": value is not None and all(v is not None for _, v in appended)}
    values = {}
    for r in lu:
        values.setdefault((r["topic_name"], r["lookup_key"]), set()).add(r["lookup_value"])
    return rows, values


def _key(r):
    return r.measurement, r.series, B.epoch_ms_of(r.window_start)


def test_lookup_enrich_and_keys(spark, odd, expected):
    rows, _ = expected
    got = {_key(r): None if r.tags is None else [(t.key, t.value) for t in r.tags]
           for r in jobs.lookup_enrich(spark, odd).collect()}
    assert got == {k: None if v["tags"] is None else v["tags"] + v["appended"] for k, v in rows.items()}
    keys = {_key(r): r.series_key for r in jobs.series_keys(spark, odd).collect()}
    assert keys == {k: v["key"] for k, v in rows.items()}


def test_points_and_documents(spark, odd, expected):
    rows, _ = expected
    ok = {k: v for k, v in rows.items() if v["ok"]}
    lines = {_key(r): r.line for r in jobs.export_points(spark, odd).collect()}
    assert set(lines) == set(ok)
    for k, v in ok.items():
        m = re.match(r"^(.*) value=([^ ]*) ([0-9]+)$", lines[k])
        assert m.group(1) == v["key"] and int(m.group(3)) == k[2] * 1_000_000
        assert math.isclose(float(m.group(2)), v["value"], rel_tol=1e-9)
    docs = {_key(r): (r.id, json.loads(r.doc)) for r in jobs.export_documents(spark, odd).collect()}
    assert set(docs) == set(ok)
    for k, v in ok.items():
        doc_id, doc = docs[k]
        assert doc_id == hashlib.sha1((v["key"] + str(k[2])).encode()).hexdigest()
        stamp = datetime.fromtimestamp(k[2] / 1000, timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z"
        want = {"measurement": k[0], **{t: x for t, x in (v["tags"] or []) + v["appended"] if x},
                "@timestamp": stamp}
        assert {a: b for a, b in doc.items() if a != "value"} == want
        assert math.isclose(doc["value"], v["value"], rel_tol=1e-9)


def test_misses_and_remaps(spark, odd, expected):
    rows, values = expected
    misses = Counter()
    remaps = {}
    for (meas, series, _), v in rows.items():
        for tag, x in v["appended"]:
            if x is None:
                misses[(meas, series, tag)] += 1
        for name, key in v["used"]:
            if key is not None and len(values.get((name, key), ())) >= 2:
                remaps[(meas, series, name)] = len(values[(name, key)])
    got = {(r.measurement, r.series, r.tag): r.windows for r in jobs.lookup_misses(spark, odd).collect()}
    assert got == dict(misses)
    got = {(r.measurement, r.series, r.lookup_name): r.values for r in jobs.remapped_series(spark, odd).collect()}
    assert got == remaps


def test_publish_and_backfill_ranges(spark, odd, expected):
    rows, _ = expected
    now = 1747137630000  # 2025-05-13T12:00:30Z
    lo, hi = (now - 600_000) // 60_000 * 60_000, now // 60_000 * 60_000
    got = {_key(r): r.series_key for r in jobs.publish_recent(spark, odd).collect()}
    assert got == {k: v["key"] for k, v in rows.items() if v["ok"] and lo <= k[2] <= hi}
    now = 1747180830000  # 2025-05-14T00:00:30Z
    hi = now // 60_000 * 60_000
    got = {_key(r): r.chunk for r in jobs.backfill(spark, odd).collect()}
    assert got == {k: (hi - k[2]) // 3_600_000 for k, v in rows.items() if v["ok"] and hi - 86_400_000 <= k[2] <= hi}


def test_rejects_count_by_stage(spark, odd):
    table = pq.read_table(f"{odd}/edge_logs.parquet").to_pylist()
    specs = pq.read_table(f"{odd}/metric_specs.parquet").to_pylist()
    lspecs = pq.read_table(f"{odd}/lookup_specs.parquet").to_pylist()
    exp = Counter()
    for r in table:
        f = B.parse(r["value"])
        if f is None:
            exp[("parse", None)] += 1
            continue
        if B.event_ms(f)[0] is None:
            exp[("time", None)] += 1
            continue
        for m in specs:
            if any(f.get(t) is None for t in m["tags"]):
                exp[("tag", m["metric_name"])] += 1
            elif m["action"] != "count" and B.to_long(f.get(m["action_field"])) is None:
                exp[("measure", m["metric_name"])] += 1
        for lk in lspecs:
            if f.get(lk["key_field"]) is None or f.get(lk["value_field"]) is None:
                exp[("lookup", lk["lookup_name"])] += 1
    got = Counter((r.stage, r.name) for r in jobs.rejected_records(spark, odd).select("stage", "name").collect())
    assert got == exp


def test_recompute_writes_changelogs_and_quarantine(spark, odd, tmp_path):
    from edgetally import specs as S
    from edgetally.operators import quality as Q
    from edgetally.sinks import changelog as CL

    metrics = S.load_metrics(spark, f"{odd}/metric_specs.parquet")
    lookups = S.load_lookups(spark, f"{odd}/lookup_specs.parquet")
    logs = spark.read.parquet(f"{odd}/edge_logs.parquet").select("topic_partition", "msg_offset", "broker_time", "value")
    root = str(tmp_path / "recompute")
    out = jobs.recompute(spark, logs, metrics, lookups, root)
    quarantine = Counter(tuple(r) for r in spark.read.parquet(f"{root}/quarantine").collect())
    direct = Counter(tuple(r) for r in Q.rejected_records(logs, metrics, lookups, routed_only=True).collect())
    assert quarantine == direct and sum(direct.values()) > 100
    assert CL.read_metric_changelog(spark, root).count() == out.count()
    assert CL.read_lookup_changelog(spark, root).count() > 10
