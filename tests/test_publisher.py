"""Topic messages read back as tables, and the live publisher that works from them, against plain Python."""

from __future__ import annotations

import struct

import pytest
from pyspark.sql import functions as F

from edgetally import specs as S
from edgetally.operators import messages as MSG
from edgetally.operators import metrics as M
from edgetally.operators.enrich import enrich_tags
from edgetally.operators.export import render
from edgetally.plans import publish as PUB
from edgetally.sinks import changelog as CL
from edgetally.sinks.http import DryRun, HttpDocuments, HttpPoints
from edgetally.sources import tables as TB
from edgetally.streaming import jobs as SJ
from edgetally.streaming import publisher as P

METRICS, LOOKUPS = [S.COUNT_PSSC, S.MEAN_TTMS], list(S.DEFAULT_LOOKUPS)


def plain_tables(rows, metrics, lookups):
    """The newest readable message per topic and key."""
    actions, names, last = {m.name: m.action for m in metrics}, {lk.name for lk in lookups}, {}
    for r in rows:
        try:
            key = bytes.fromhex(r.message_key)
            value = None if r.message_value is None else bytes.fromhex(r.message_value)
            if r.topic_name in actions:
                item = key[:-8].decode(), struct.unpack(">q", key[-8:])[0]
                kind = "d" if actions[r.topic_name] == "mean" else "q"
                value = None if value is None else (kind, struct.unpack(f">{kind}", value)[0])
            elif r.topic_name in names:
                item = key.decode(), None
                value = None if value is None else ("t", value.decode())
            else:
                continue
        except (ValueError, struct.error):
            continue
        place = (r.topic_name, *item)
        if place not in last or last[place][0] < r.msg_offset:
            last[place] = r.msg_offset, value
    return {place: value for place, (_, value) in last.items() if value is not None}


def as_dict(rows):
    return {(r.topic_name, r.item, r.window_start_ms): next((kind, v) for kind, v in (
        ("q", r.long_value), ("d", r.double_value), ("t", r.text_value)) if v is not None) for r in rows}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_topics_read_back(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = P.changelog_topics_read(spark, path).collect()
    rows = TB.read_table(spark, path, "topic_messages").collect()
    expected = plain_tables(rows, TB.metric_specs(spark, path), TB.lookup_specs(spark, path))
    assert len(got) == len(expected) > 100 and as_dict(got) == expected


def message(topic, key, value, offset, window=None):
    key = key.encode() if isinstance(key, str) else key
    return topic, 0, offset, None, (key + (b"" if window is None else struct.pack(">q", window))).hex(), value


def test_odd_messages(spark, tmp_path):
    """Made up: messages that can't be read are set aside, and the numbers keep every bit."""
    long, double = lambda n: struct.pack(">q", n).hex(), lambda x: struct.pack(">d", x).hex()
    rows = [message("count_pssc", "count_pssc,a,", long(-2**63), 1, -60_000), message("mean_ttms", "m,é,", double(-0.1), 1, 2**62),
            message("mean_ttms", "m,small,", double(5e-324), 1, 0), message("count_pssc", "gone,", long(1), 1, 0), message("count_pssc", "gone,", None, 2, 0),
            message("phn_to_cachegroup", "", "", 1), message("phn_to_cachegroup", "long", b"x".hex() * 9000, 1), message("other", "k", "00", 1)]
    bad = [message("count_pssc", "short", long(1), 9), message("count_pssc", "count_pssc,a,", "3132", 9, -60_000),
           message("phn_to_cachegroup", b"\xff", "61", 9), message("phn_to_cachegroup", "", "ff", 9),
           ("phn_to_cachegroup", 0, 9, None, "abc", "61"), ("phn_to_cachegroup", 0, 9, None, "zz\n", "61")]
    tables = P.TopicTables(str(tmp_path), METRICS, LOOKUPS)
    messages = spark.createDataFrame(rows + bad, P.TOPIC_SCHEMA)
    for version in (0, 0, 1):  # again after a stop, and archived twice
        tables.add(messages, version)
    found = tables.metric_items.read(spark).unionByName(tables.lookup_items.read(spark), allowMissingColumns=True).where("not deleted")
    expected = plain_tables(messages.collect(), METRICS, LOOKUPS)
    assert as_dict(found.collect()) == expected and len(expected) == 5
    assert tables.unreadable(spark).count() == 2 * len(bad)
    assert MSG.current_metrics(tables.metric_items.read(spark)).where("window_start is null").count() == 1  # beyond any timestamp


def test_snapshots_bound_what_a_reader_opens(spark, tmp_path):
    """A lookup that moves and moves back: current labels come from one snapshot and the versions after it."""
    root, pairs = str(tmp_path), []
    for version in range(45):
        new = [("l", f"k{i}", f"v{(i + version) % 3}", f"2025-01-01 00:{version:02}:{i:02}", i % 2, 100 * version + i) for i in range(5)]
        new.append(("l", "k0", "old", "2025-01-01 00:59:00", 0, -1))  # a late copy of a message before all others
        pairs += new
        rows = spark.createDataFrame(new, "lookup_name string, lookup_key string, lookup_value string, t string, topic_partition int, msg_offset bigint")
        CL.write_lookup_changelog(rows.withColumn("broker_time", F.to_timestamp("t")), root, version)
    first = [*pairs, ("l", "k0", "old", "2024-12-31 00:00:00", 0, -1)]
    rows = spark.createDataFrame(first[-1:], "lookup_name string, lookup_key string, lookup_value string, t string, topic_partition int, msg_offset bigint")
    CL.write_lookup_changelog(rows.withColumn("broker_time", F.to_timestamp("t")), root, 45)
    schema = "lookup_name string, lookup_key string, lookup_value string, t string, topic_partition int, msg_offset bigint"
    every = M.latest_lookup(spark.createDataFrame(first, schema).withColumn("broker_time", F.to_timestamp("t")))
    table = CL.lookup_changelog(root).read(spark)
    assert {tuple(r) for r in CL.read_lookup_changelog(spark, root).collect()} == {tuple(r) for r in every.collect()}
    opened = {f.split("/lookups/")[1].split("/attempt")[0] for f in table.inputFiles()}
    assert opened == {"snapshots/version=39", *(f"changes/version={v}" for v in range(40, 46))}


def _published(tables, spark, path):
    metrics, lookups = TB.metric_specs(spark, path), TB.lookup_specs(spark, path)
    current = plain_tables(TB.read_table(spark, path, "topic_messages").collect(), metrics, lookups)
    names = {m.name for m in metrics}
    rows = [(t, s, ms, v if k == "q" else None, v if k == "d" else None) for (t, s, ms), (k, v) in current.items() if t in names]
    rows = spark.createDataFrame(rows, "measurement string, series string, window_start_ms long, long_value long, double_value double")
    labels = spark.createDataFrame([(t, s, v) for (t, s, _), (_, v) in current.items() if t not in names], "lookup_name string, lookup_key string, lookup_value string")
    rows = PUB.with_series_tags(rows.withColumn("window_start", F.timestamp_millis("window_start_ms")), metrics)
    return {(r.measurement, r.series, r.window_start, r.series_key, r.doc_id) for r in render(
        enrich_tags(rows, metrics, {lk.name: lk for lk in lookups}, labels)).collect()}


def test_topics_reach_both_databases_and_resume(spark, odd, tmp_path):
    expected = _published(None, spark, odd)
    got = P.topics_to_databases(spark, odd).collect()
    assert {(r.measurement, r.series, r.window_start, r.series_key, r.doc_id) for r in got} == expected and len(got) == len(expected) > 50
    points, documents = HttpPoints("u", "d", transport=DryRun(), log=f"{tmp_path}/p"), HttpDocuments("u", "i", DryRun(), log=f"{tmp_path}/d")
    tables = P._tables(spark, odd, f"{tmp_path}/t")
    for _ in range(2):
        rows = P.run(P.topic_stream(spark, odd), tables, f"{tmp_path}/c", points, documents)
        assert {(r.measurement, r.series, r.window_start, r.series_key, r.doc_id) for r in P.received(rows, points, documents).collect()} == expected


def refused(url, body, headers):
    return 500, "full"


def test_failed_publisher_fails_the_job(spark):
    """An error of the live publisher is raised when it is stopped."""
    rows = spark.createDataFrame([("m x=1 1", "1", "{}")], "line string, doc_id string, doc string")
    query = SJ.start_publishing(spark, lambda lo, hi: rows, HttpPoints("u", "d", transport=refused), None, f"{PUB.checkpoint_root(spark)}/failing", "1 second")
    with pytest.raises(Exception, match="refused"):
        query.awaitTermination(60)
    with pytest.raises(Exception, match="refused"):
        SJ.stop_checked(query)
