"""Stores and changelogs: replace-on-write, upserts, versions and pointer switches."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from edgetally.sinks import changelog as CL
from edgetally.sinks.pointer import TablePointer
from edgetally.sinks.stores import DocumentStore, PointStore, forward_logs, read_forwarded


def test_point_store_replaces_same_series_and_time(spark, tmp_path):
    store = PointStore(str(tmp_path / "points"))
    a = spark.createDataFrame([(r"m,t=a\ b value=1 1000",), ("m,t=c value=2 1000",)], "line string")
    store.write(a, version=1)
    store.write(a, version=2)
    assert store.read(spark).count() == 2
    b = spark.createDataFrame([(r"m,t=a\ b value=5 1000",), (r"m,t=a\ b value=6 2000",)], "line string")
    store.write(b, version=3)
    got = {(r.series_key, r.time_ns): r.line for r in store.read(spark).collect()}
    assert got == {(r"m,t=a\ b", 1000): r"m,t=a\ b value=5 1000", ("m,t=c", 1000): "m,t=c value=2 1000",
                   (r"m,t=a\ b", 2000): r"m,t=a\ b value=6 2000"}
    files = [p for p in (tmp_path / "points").rglob("part-*")]
    assert files and all(p.suffix == ".gz" for p in files)


def test_document_store_upserts_in_batches(spark, tmp_path):
    store = DocumentStore(str(tmp_path / "docs"), batch_size=2)
    docs = spark.createDataFrame([(f"id{i}", json.dumps({"v": i})) for i in range(5)], "id string, doc string")
    store.write(docs.coalesce(1), version=1)
    batch_files = list((tmp_path / "docs" / "batch=1").rglob("part-*"))
    assert len(batch_files) == 3
    store.write(spark.createDataFrame([("id0", '{"v":100}')], "id string, doc string"), version=2)
    got = {r.id: json.loads(r.doc)["v"] for r in store.read(spark).collect()}
    assert got == {"id0": 100, "id1": 1, "id2": 2, "id3": 3, "id4": 4}


def test_document_store_refuses_bad_documents(spark, tmp_path):
    store = DocumentStore(str(tmp_path / "bad"))
    bad = spark.createDataFrame([("ok", '{"v":1}'), (None, '{"v":2}')], "id string, doc string")
    with pytest.raises(Exception):
        store.write(bad, version=1)


def test_metric_changelog_versions_and_replay(spark, tmp_path):
    root = str(tmp_path / "cl")
    rows = [("sum_b", "sum", [("phn", "a")], 1, 10), ("count_x", "count", [("k", "v")], 2, None)]
    schema = "measurement string, action string, tags array<struct<key:string,value:string>>, n bigint, total bigint"

    def frame(data):
        return spark.createDataFrame(data, schema).withColumn("window_start", F.timestamp_millis(F.lit(0)))

    CL.write_metric_changelog(frame(rows), root, 0)
    CL.write_metric_changelog(frame([("sum_b", "sum", [("phn", "a")], 3, 30)]), root, 1)
    CL.write_metric_changelog(frame([("sum_b", "sum", [("phn", "a")], 3, 30)]), root, 1)  # replayed batch
    got = {(r.measurement, r.n, r.total, r.value) for r in CL.read_metric_changelog(spark, root).collect()}
    assert got == {("sum_b", 3, 30, 30.0), ("count_x", 2, None, 2.0)}


def test_pointer_switches_after_write(spark, tmp_path):
    pointer = TablePointer(spark, str(tmp_path / "t"))
    with pytest.raises(FileNotFoundError):
        pointer.read()
    first = pointer.publish(spark.range(3))
    assert pointer.read().count() == 3
    second = pointer.publish(spark.range(5))
    assert first != second and pointer.current() == second and pointer.read().count() == 5


def test_forward_round_trip(spark, tmp_path):
    msgs = spark.createDataFrame([('{"a":1}',), ('{"b":"x y"}',)], "value string")
    path = forward_logs(msgs, str(tmp_path / "fwd"), version=7)
    assert path.endswith("batch=7")
    assert sorted(r.value for r in read_forwarded(spark, str(tmp_path / "fwd")).collect()) == ['{"a":1}', '{"b":"x y"}']


def test_replayed_version_is_written_once(spark, tmp_path):
    store = PointStore(str(tmp_path / "points"))
    lines = spark.createDataFrame([("m,t=a value=1 1000",)], "line string")
    store.write(lines, version=5)
    store.write(spark.createDataFrame([("m,t=a value=9 1000",)], "line string"), version=5)
    assert [r.line for r in store.read(spark).collect()] == ["m,t=a value=1 1000"]


def test_compacted_changelog_reads_the_same(spark, tmp_path):
    root, target = str(tmp_path / "cl"), str(tmp_path / "compacted")
    schema = ("measurement string, action string, tags array<struct<key:string,value:string>>, n bigint, "
              "total bigint")

    def frame(data):
        return spark.createDataFrame(data, schema).withColumn("window_start", F.timestamp_millis(F.lit(60_000)))

    CL.write_metric_changelog(frame([("s", "sum", [("k", "a")], 1, 5), ("c", "count", [("k", "b")], 1, None)]), root, 0)
    CL.write_metric_changelog(frame([("s", "sum", [("k", "a")], 3, 9)]), root, 1)
    CL.write_metric_changelog(frame([("s", "sum", [("k", "a")], 2, 4)]), root, 2)
    top = CL.compact_metric_changelog(spark, root, target)
    assert top == 2
    before = sorted(tuple(r) for r in CL.read_metric_changelog(spark, root).collect())
    after = sorted(tuple(r) for r in CL.read_metric_changelog(spark, target).collect())
    assert before == after
    assert [r[5] for r in after if r[0] == "s"] == [4]
    assert spark.read.parquet(f"{target}/metrics").select("version").distinct().count() == 1


def test_a_later_publish_replaces_and_a_broken_attempt_is_not_read(spark, tmp_path):
    """A correction published later wins; files of an attempt without a success marker never count."""
    store = PointStore(str(tmp_path / "points"))
    frame = lambda *lines: spark.createDataFrame([(x,) for x in lines], "line string")
    store.write(frame("m,t=a value=1 1000"))
    store.write(frame("m,t=a value=7 1000", "m,t=x\\ny value=2 1000"))
    attempt = next((tmp_path / "points").glob("batch=*/attempt=*"))
    broken = attempt.parent / "attempt=1"
    broken.mkdir()
    for part in attempt.glob("part-*"):
        (broken / part.name).write_bytes(part.read_bytes())
    assert sorted(r.line for r in store.read(spark).collect()) == ["m,t=a value=7 1000", "m,t=x\\ny value=2 1000"]


def test_sinks_keep_line_breaks_and_read_back_empty(spark, tmp_path):
    points, forwarded = PointStore(str(tmp_path / "p")), str(tmp_path / "f")
    assert points.read(spark).count() == 0 and CL.read_metric_changelog(spark, str(tmp_path / "none")).count() == 0
    points.write(spark.createDataFrame([("m,t=a\nb value=1 1000",)], "line string"))
    assert [tuple(r) for r in points.read(spark).collect()] == [("m,t=a\nb", 1000, "m,t=a\nb value=1 1000")]
    forward_logs(spark.createDataFrame([('{"a":1,\n"b":2}',)], "value string"), forwarded)
    assert [r.value for r in read_forwarded(spark, forwarded).collect()] == ['{"a":1,\n"b":2}']


def test_changelog_keeps_metric_names_that_look_like_numbers(spark, tmp_path):
    row = spark.createDataFrame([("0404", "count", [("k", "a")], 1, None)], "measurement string, action string, "
                                "tags array<struct<key:string,value:string>>, n bigint, total bigint")
    CL.write_metric_changelog(row.withColumn("window_start", F.timestamp_millis(F.lit(60_000))), str(tmp_path), 0)
    assert [r.measurement for r in CL.read_metric_changelog(spark, str(tmp_path)).collect()] == ["0404"]


def test_publishing_twice_holds_each_window_once(spark, sf001):
    from edgetally.plans import jobs

    published = jobs.publish_recent(spark, sf001)
    held = jobs.publish_twice(spark, sf001)
    wanted = published.select("series_key", "window_start").distinct().count()
    assert {r["store"]: r["count"] for r in held.groupBy("store").count().collect()} == {"points": wanted, "documents": wanted}
    assert held.where("value is null or window_start is null").count() == 0


def test_publishing_over_http_creates_the_database_and_sends_every_row(spark, tmp_path):
    from edgetally.sinks.http import HttpPoints

    folder = str(tmp_path)

    def recorded(url, body, headers):
        import os
        import uuid
        with open(os.path.join(folder, uuid.uuid4().hex), "w") as f:
            f.write(url)
        return 200, "{}"

    lines = spark.createDataFrame([("m,t=a value=1 1000",)], "line string")
    HttpPoints("http://db.invalid", "metrics", transport=recorded).write(lines)
    urls = sorted(p.read_text() for p in tmp_path.iterdir())
    assert [u.split("/")[3].split("&")[0] for u in urls] == [
        "query?q=CREATE%20DATABASE%20%22metrics%22", "query?q=SHOW%20DATABASES", "write?db=metrics"]
