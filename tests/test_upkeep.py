"""Roll-ups, reconciliation and purges, compared with plain-Python rules over the same tables."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

import brute as B
from edgetally.operators import metrics as M
from edgetally.operators import monitor as MON
from edgetally.operators import parse as P
from edgetally.plans import jobs
from edgetally.plans import publish as PUB
from edgetally.sinks.stores import DocumentStore, PointStore
from edgetally.sources import tables as TB


def _specs(spark, folder):
    metrics, lookups = TB.metric_specs(spark, folder), TB.lookup_specs(spark, folder)
    return metrics, lookups, {lk.name: {"key_field": lk.key_field, "value_field": lk.value_field} for lk in lookups}


def test_downsampled_metrics_equal_an_hourly_recount(spark, odd):
    metrics, lookups, by_name = _specs(spark, odd)
    records = B.timed([tuple(r) for r in TB.edge_logs(spark, odd).collect()])
    current = B.latest_lookup(records, [(lk.name, lk.key_field, lk.value_field) for lk in lookups])
    expected = defaultdict(lambda: [0, 0])
    for m in metrics:
        for r in records:
            tags = [(t, r["f"].get(t)) for t in m.tags]
            measure = B.to_long(r["f"].get(m.measure_field)) if m.measure_field else 0
            if measure is None or any(v is None for _, v in tags):
                continue
            appended, _ = B.enrich(tags, m.lookups, by_name, current)
            kept = tuple(t for t in [*tags, *appended] if t[0] not in ("phn", "shn"))
            sums = expected[m.name, r["ms"] // 3_600_000 * 3_600_000, kept]
            sums[0] += 1
            sums[1] += measure
    got = jobs.downsample_metrics(spark, odd).withColumn("hour", F.unix_millis("hour")).collect()
    assert len(got) == len(expected)
    actions = {m.name: m.action for m in metrics}
    for r in got:
        n, total = expected[r.measurement, r.hour, tuple((t.key, t.value) for t in r.tags)]
        total = total if -2**63 <= total < 2**63 else None
        if actions[r.measurement] == "count":
            total, value = None, n
        else:
            value = total if actions[r.measurement] == "sum" or total is None else total / n
        assert (r.n, r.total) == (n, total) and B.close(r.value, None if value is None else float(value)), r


def test_reconciling_lists_and_mends_what_differs(spark, odd, tmp_path):
    metrics, _, _ = _specs(spark, odd)
    logs, updates = TB.edge_logs(spark, odd), TB.metric_updates(spark, odd)
    counted = defaultdict(lambda: [0, 0])
    recount = M.multi_metric(MON.accepted_records(P.routed_timed_records(logs, M.metric_fields(metrics))), metrics)
    actions = {m.name: m.action for m in metrics}
    for r in recount.withColumn("ms", F.unix_millis("window_start")).collect():
        series = r.measurement + "," + "".join(f"{t.key}={t.value}," for t in r.tags)
        counted[r.measurement, series, r.ms][0] += r.n
        counted[r.measurement, series, r.ms][1] += r.total or 0
    stored = {(r.measurement, r.series, r.window_start_ms): (r.long_value, r.double_value)
              for r in jobs._current(spark, odd).collect()}
    expected = {}
    for key in counted.keys() | stored.keys():
        n, total = counted.get(key, (None, None))
        action = actions.get(key[0])
        want = (None, None) if n is None else (n, None) if action == "count" else (total, None) if action == "sum" else (None, total / n)
        have = stored.get(key, (None, None))
        if key not in stored or key not in counted:
            expected[key] = ("extra" if key in stored else "missing", *want, *have)
        elif want[0] != have[0] or not B.close(want[1], have[1]):
            expected[key] = ("different", *want, *have)

    def rows(df):
        return {(r[0], r[1], r.ms): tuple(r)[3:8] for r in df.withColumn("ms", F.unix_millis("window_start")).collect()}

    folder = f"{tmp_path}/corrections"
    got = rows(jobs.reconcile(logs, updates, metrics, folder))
    assert got == expected and {v[0] for v in got.values()} == {"missing", "extra", "different"}
    mended = updates.unionByName(spark.read.parquet(folder))
    again = rows(jobs.reconcile(logs, mended, metrics, f"{tmp_path}/again"))
    assert again == {k: v for k, v in expected.items() if v[0] == "extra"}


def test_purge_deletes_old_labels_and_nothing_else(spark, odd, tmp_path):
    metrics, lookups, by_name = _specs(spark, odd)
    specs, ever = {m.name: {"tags": m.tags} for m in metrics}, defaultdict(set)
    for r in TB.lookup_updates(spark, odd).collect():
        ever[r.topic_name, r.lookup_key].add(r.lookup_value)

    def labellings(pairs, names):
        if not names:
            return [pairs]
        spec, held = by_name[names[0]], dict(pairs)
        if spec["key_field"] not in held or spec["value_field"] in held:
            return labellings(pairs, names[1:])
        return [x for v in ever[names[0], held[spec["key_field"]]]
                for x in labellings([*pairs, (spec["value_field"], v)], names[1:])]

    inputs = jobs._publish_inputs(spark, odd)
    rows = PUB.render(PUB.enriched_current(*inputs)).select(
        "measurement", "series", "window_start", "series_key", "line", F.col("doc_id").alias("id"), "doc").cache()
    applied, expected = {m.name: list(m.lookups) for m in metrics}, set()
    for r in rows.collect():
        tags = B.parse_series(r.series, specs)[1]
        keys = {B.series_key(r.measurement, x) for x in (labellings(tags, applied[r.measurement]) if tags else [])}
        expected |= {(r.measurement, r.series, r.window_start, k) for k in keys - {r.series_key}}

    points, documents = PointStore(f"{tmp_path}/points"), DocumentStore(f"{tmp_path}/documents")
    stale = PUB.stale_labels(*inputs)
    old = stale.select(F.concat("stale_series_key", F.lit(" value=1 "), F.col("window_start_ms") * 1_000_000).alias("line"),
                       F.col("stale_doc_id").alias("id"), F.lit("{}").alias("doc"))
    for part in (old, rows):
        points.write(part.select("line"))
        documents.write(part.select("id", "doc"))
    got = jobs.purge_remapped_series(spark, odd, points, documents).collect()
    assert len(got) == len(expected) > 0 and {tuple(r)[:4] for r in got} == expected
    assert {r.line for r in points.read(spark).collect()} == {r.line for r in rows.collect()}
    assert {r.id for r in documents.read(spark).collect()} == {r.id for r in rows.collect()}
