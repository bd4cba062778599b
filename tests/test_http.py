"""HTTP delivery, checked through a transport that records request bodies."""

from __future__ import annotations

import gzip
import json
import os
import uuid

import pytest

from edgetally.plans import jobs
from edgetally.sinks.http import DryRun, HttpPoints, bulk_failures, sent_operations, upsert_documents_http, write_points_http


class Recorder:
    """Stands in for a server: stores every request body in a folder."""

    def __init__(self, folder: str, reply: str = '{"errors": false, "items": []}', status: int = 200):
        self.folder, self.reply, self.status = folder, reply, status

    def __call__(self, url, body, headers):
        name = f"{uuid.uuid4().hex}.req"
        with open(os.path.join(self.folder, name), "wb") as fh:
            fh.write(json.dumps({"url": url, "headers": headers}).encode() + b"\n" + body)
        return self.status, self.reply


def _requests(folder):
    out = []
    for name in os.listdir(folder):
        with open(os.path.join(folder, name), "rb") as fh:
            meta, body = fh.read().split(b"\n", 1)
        out.append((json.loads(meta), body))
    return out


def test_points_sent_in_gzip_batches(spark, tmp_path):
    lines = spark.createDataFrame([(f"m,t=a value={i} {i}",) for i in range(5)], "line string").coalesce(1)
    write_points_http(lines, "http://db.invalid:8086", "metrics", "autogen", batch_size=2,
                      transport=Recorder(str(tmp_path)))
    reqs = _requests(tmp_path)
    assert len(reqs) == 3
    assert all("db=metrics" in m["url"] and "rp=autogen" in m["url"] for m, _ in reqs)
    sent = sorted(line for _, b in reqs for line in gzip.decompress(b).decode().split("\n") if line)
    assert sent == sorted(f"m,t=a value={i} {i}" for i in range(5))


def test_documents_bulk_upserted(spark, tmp_path):
    docs = spark.createDataFrame([(f"id{i}", json.dumps({"v": i})) for i in range(3)], "id string, doc string")
    upsert_documents_http(docs.coalesce(1), "http://es.invalid:9200", "metrics", batch_size=2,
                          transport=Recorder(str(tmp_path)))
    reqs = _requests(tmp_path)
    assert len(reqs) == 2
    lines = [json.loads(x) for _, b in reqs for x in b.decode().split("\n") if x]
    actions = [x["update"]["_id"] for x in lines if "update" in x]
    assert sorted(actions) == ["id0", "id1", "id2"]
    assert sorted(x["doc"]["v"] for x in lines if "doc" in x and x["upsert"] == x["doc"]) == [0, 1, 2]


def test_refused_document_fails_the_write(spark, tmp_path):
    reply = json.dumps({"errors": True, "items": [{"update": {"_id": "id0", "status": 400, "error": {"type": "x"}}}]})
    docs = spark.createDataFrame([("id0", '{"v":1}')], "id string, doc string")
    with pytest.raises(Exception):
        upsert_documents_http(docs, "http://es.invalid:9200", "metrics", transport=Recorder(str(tmp_path), reply))
    assert bulk_failures(reply) == ["id0"]


def test_database_is_created_only_when_missing_and_a_line_break_keeps_its_point(spark, tmp_path):
    server, log = DryRun(), str(tmp_path / "log")
    database = HttpPoints("http://db.invalid", "metrics", transport=server, log=log)
    database.write(spark.createDataFrame([("m,t=a\nb value=1 1000",), ("m,t=c value=2 1000",)], "line string"))
    database.write(spark.createDataFrame([("m,t=a value=3 2000",)], "line string"))
    sent = [tuple(r) for r in sent_operations(spark, log).select("operation", "target", "content").collect()]
    assert sorted(sent, key=str) == [
        ("create", "metrics", None), ("point", "metrics", "m,t=a value=3 2000"),
        ("point", "metrics", "m,t=a\\nb value=1 1000"), ("point", "metrics", "m,t=c value=2 1000")]
    assert server.databases == ["metrics"]


def test_publishing_over_http_carries_every_window_once(spark, sf001):
    sent = jobs.publish_over_http(spark, sf001).cache()
    rows = jobs.backfill(spark, sf001).cache()
    assert [tuple(r) for r in sent.where("operation = 'create'").drop("request").collect()] == [
        ("create", None, None, None, "/query", "aTimeSeries", None, None)]
    for operation, path, target, item, content in (("point", "/write", "aTimeSeries", "series_key", "line"),
                                                   ("document", "/_bulk", "snafu", "doc_id", "doc")):
        found = sent.where(f"operation = '{operation}' and path = '{path}' and target = '{target}'").select(
            "measurement", "series", "window_start", "item", "content")
        wanted = rows.select("measurement", "series", "window_start", item, content)
        assert found.count() == wanted.count() > 0
        assert found.exceptAll(wanted).isEmpty()


def test_refused_points_fail_the_publish(spark, sf001):
    with pytest.raises(Exception, match="refused with 500"):
        jobs.publish_over_http(spark, sf001, transport=lambda url, body, headers: (200 if "/query" in url else 500, "{}"))
