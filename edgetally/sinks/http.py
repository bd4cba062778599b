"""Delivery to a time-series database and a search index over HTTP.

Rows are sent from the executors with ``foreachPartition``, in batches, so
the driver never holds them.  Points go as gzip-compressed line protocol;
documents go as bulk ``update`` actions that insert a missing document, so a
republished one replaces what is stored.  A batch that the server
refuses, or a bulk response that reports any failed item, raises and fails
the task, and Spark retries it; since every write is a replace by identity,
a retried batch does no harm.

The transport is a plain callable ``(url, body, headers) -> (status, text)``
and can be swapped, for instance to record request bodies.  A sink with a
``log`` folder also notes every accepted request there; ``sent_operations``
lists what a log's requests held.
"""

from __future__ import annotations

import base64
import gzip
import json
import urllib.request
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import parse_qs, quote, urlsplit

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

Transport = Callable[[str, bytes, dict], tuple[int, str]]

POINT_BATCH = 2_000
DOCUMENT_BATCH = 25_000
LOG_SCHEMA = "request bigint, path string, body binary"


class DryRun:
    """Accepts every request without sending it, like a server that holds no database at first."""

    def __init__(self):
        self.databases: list[str] = []

    def __call__(self, url: str, body: bytes, headers: dict) -> tuple[int, str]:
        name = created_database(url)
        if name is not None:
            self.databases.append(name)
        held = {"name": "databases", "columns": ["name"], "values": [[n] for n in self.databases]}
        return 200, json.dumps({"errors": False, "items": [], "results": [{"series": [held]}]})


class UrllibTransport:
    """POST with the standard library; optional basic authentication."""

    def __init__(self, username: str | None = None, password: str | None = None, timeout: float = 60.0):
        self.auth = None
        if username is not None:
            token = base64.b64encode(f"{username}:{password or ''}".encode()).decode()
            self.auth = f"Basic {token}"
        self.timeout = timeout

    def __call__(self, url: str, body: bytes, headers: dict) -> tuple[int, str]:
        headers = dict(headers)
        if self.auth:
            headers["Authorization"] = self.auth
        req = urllib.request.Request(url, data=body, headers=headers, method="POST")
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")


def batches(rows: Iterable, size: int) -> Iterator[list]:
    batch = []
    for r in rows:
        batch.append(r)
        if len(batch) == size:
            yield batch
            batch = []
    if batch:
        yield batch


def point_request(lines: list[str]) -> tuple[bytes, dict]:
    """Points as text, one a line: a line break inside a tag is sent as ``\\n``, or it would split the point."""
    body = gzip.compress("".join(line.replace("\n", "\\n") + "\n" for line in lines).encode("utf-8"))
    return body, {"Content-Type": "text/plain; charset=utf-8", "Content-Encoding": "gzip"}


def bulk_request(index: str, docs: list[tuple[str, str]], doc_type: str | None = None) -> tuple[bytes, dict]:
    """Two lines per document; servers that keep types in an index need ``doc_type``."""
    target = {"_index": index} if doc_type is None else {"_index": index, "_type": doc_type}
    out = []
    for doc_id, doc in docs:
        out.append(json.dumps({"update": {**target, "_id": doc_id}}))
        out.append(f'{{"doc":{doc},"upsert":{doc}}}')
    return ("\n".join(out) + "\n").encode("utf-8"), {"Content-Type": "application/x-ndjson"}


def bulk_failures(text: str) -> list[str]:
    """Ids of the items a bulk response reports as failed."""
    try:
        reply = json.loads(text)
    except ValueError:
        return ["<unreadable bulk response>"]
    if not reply.get("errors"):
        return []
    failed = []
    for item in reply.get("items", []):
        for result in item.values():
            if result.get("error") or int(result.get("status", 200)) >= 300:
                failed.append(str(result.get("_id")))
    return failed or ["<unknown item>"]


def _log_rows(path: str, body: bytes) -> pd.DataFrame:
    return pd.DataFrame({"request": [uuid.uuid4().int >> 65], "path": [path], "body": [body]})


def _deliver(rows: DataFrame, send_all: Callable[[Iterator], Iterator[bytes]], path: str, log: str | None) -> None:
    """Run ``send_all`` on every partition's rows; it gives back the bodies that were accepted."""
    if log is None:
        rows.foreachPartition(lambda part: deque(send_all(part), maxlen=0))
        return

    def noted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for body in send_all(row for frame in frames for row in frame.itertuples(index=False)):
            yield _log_rows(path, body)

    rows.mapInPandas(noted, LOG_SCHEMA).write.mode("append").parquet(log)


def write_points_http(lines: DataFrame, url: str, database: str, retention_policy: str | None = None,
                      batch_size: int = POINT_BATCH, transport: Transport | None = None, log: str | None = None) -> None:
    """Send ``line`` rows to ``{url}/write`` in gzip batches of ``batch_size`` points."""
    path = f"/write?db={quote(database)}&precision=ns"
    if retention_policy:
        path += f"&rp={quote(retention_policy)}"
    server, send = url.rstrip("/"), transport or UrllibTransport()

    def send_all(rows: Iterator) -> Iterator[bytes]:
        for batch in batches((r.line for r in rows), batch_size):
            body, headers = point_request(batch)
            status, text = send(server + path, body, headers)
            if status >= 300:
                raise IOError(f"point write refused with {status}: {text[:200]}")
            yield body

    _deliver(lines.select("line"), send_all, path, log)


def upsert_documents_http(docs: DataFrame, url: str, index: str, batch_size: int = DOCUMENT_BATCH,
                          transport: Transport | None = None, doc_type: str | None = None, log: str | None = None) -> None:
    """Bulk-upsert ``(id, doc)`` rows, ``batch_size`` documents per request, then the remainder."""
    server, send = url.rstrip("/"), transport or UrllibTransport()

    def send_all(rows: Iterator) -> Iterator[bytes]:
        for batch in batches(((r.id, r.doc) for r in rows), batch_size):
            body, headers = bulk_request(index, batch, doc_type)
            status, text = send(f"{server}/_bulk", body, headers)
            if status >= 300:
                raise IOError(f"bulk request refused with {status}: {text[:200]}")
            failed = bulk_failures(text)
            if failed:
                raise IOError(f"{len(failed)} documents refused, first {failed[0]}")
            yield body

    _deliver(docs.select("id", "doc"), send_all, "/_bulk", log)


def created_database(path: str) -> str | None:
    """The name in a request that creates a database; null for any other request."""
    asked, start = parse_qs(urlsplit(path).query).get("q", [""])[0], 'CREATE DATABASE "'
    return asked[len(start):-1] if asked.startswith(start) else None


def _operations(path: str, body: bytes) -> list[tuple]:
    url = urlsplit(path)
    if url.path == "/query":
        return [("create", created_database(path), None, None)]
    if url.path == "/write":
        database = parse_qs(url.query)["db"][0]
        return [("point", database, None, line) for line in gzip.decompress(body).decode("utf-8").split("\n")[:-1]]
    lines, out = body.decode("utf-8").split("\n"), []
    for action, document in zip(lines[::2], lines[1::2]):
        update = json.loads(action)["update"]
        length = (len(document) - len('{"doc":,"upsert":}')) // 2  # the document stands there twice
        out.append(("document", update["_index"], update["_id"], document[len('{"doc":'):][:length]))
    return out


def sent_operations(spark: SparkSession, log: str) -> DataFrame:
    """``request, path, operation, target, item, content``: each database created, point and document in a log's requests.

    ``item`` is a document's id; ``content`` is the point's line or the document as it was sent."""
    names = ["operation", "target", "item", "content"]

    def listed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for request, path, body in frame.itertuples(index=False):
                found = pd.DataFrame(_operations(path, body), columns=names)
                found.insert(0, "request", request)
                found.insert(1, "path", urlsplit(path).path)
                yield found

    return spark.read.schema(LOG_SCHEMA).parquet(log).mapInPandas(
        listed, "request bigint, path string, operation string, target string, item string, content string")


def write_kafka(df: DataFrame, bootstrap_servers: str, topic: str | None = None, compression: str = "gzip") -> None:
    """Write ``value`` (and ``key`` when present) rows to a Kafka topic, or each to the one its ``topic`` column names.

    Needs the Kafka connector on the classpath.
    """
    cols = [c for c in ("topic", "key", "value") if c in df.columns and (c != "topic" or topic is None)]
    writer = (df.select(*cols).write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("kafka.compression.type", compression))
    (writer if topic is None else writer.option("topic", topic)).save()


@dataclass(frozen=True)
class HttpPoints:
    """A point database behind HTTP, in place of a ``PointStore`` in the publishing jobs."""

    url: str
    database: str
    retention_policy: str | None = None
    transport: Transport | None = None
    log: str | None = None

    def _query(self, text: str) -> tuple[str, str]:
        path, send = f"/query?q={quote(text)}", self.transport or UrllibTransport()
        status, reply = send(self.url.rstrip("/") + path, b"", {})
        if status >= 300:
            raise IOError(f"{text} refused with {status}: {reply[:200]}")
        return path, reply

    def create_if_missing(self, spark: SparkSession) -> None:
        """Create the database unless the server lists it."""
        results = json.loads(self._query("SHOW DATABASES")[1]).get("results", [])
        held = [row[0] for result in results for series in result.get("series", []) for row in series.get("values") or []]
        if self.database not in held:
            path, _ = self._query(f'CREATE DATABASE "{self.database}"')
            if self.log is not None:
                spark.createDataFrame(_log_rows(path, b""), LOG_SCHEMA).write.mode("append").parquet(self.log)

    def write(self, lines: DataFrame, version: int | None = None) -> None:
        """Send the points; the server replaces those of the same series and time."""
        self.create_if_missing(lines.sparkSession)
        write_points_http(lines, self.url, self.database, self.retention_policy, transport=self.transport, log=self.log)


@dataclass(frozen=True)
class HttpDocuments:
    """A document index behind HTTP, in place of a ``DocumentStore`` in the publishing jobs."""

    url: str
    index: str
    transport: Transport | None = None
    doc_type: str | None = None
    log: str | None = None

    def write(self, docs: DataFrame, version: int | None = None) -> None:
        upsert_documents_http(docs, self.url, self.index, transport=self.transport, doc_type=self.doc_type, log=self.log)
