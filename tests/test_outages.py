"""Outages of aggregators against plain Python, whatever order heartbeats are read in, and live timers."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from edgetally.sources import tables as TB
from edgetally.streaming import outages as O


def plain_outages(rows, patience=timedelta(seconds=30)):
    hosts, latest = {}, max(r.reported_at for r in rows)
    for r in rows:
        held = hosts.setdefault(r.hostname, {})
        held[r.reported_at] = max(held.get(r.reported_at, 0), r.message_count)
    found = set()
    for host, reports in hosts.items():
        last = count = before = None
        flat = 0
        for at, n in sorted(reports.items()):
            if last is None or n == 0 or n != before:
                if last is not None and at - last > patience:
                    found.add((host, last, count, at, flat))
                last, count, flat = at, n, 0
            else:
                flat += 1
            before = n
        if latest - last > patience:
            found.add((host, last, count, None, flat))
    return found


def test_outages_do_not_depend_on_the_reading_order(spark, sf001, odd, tmp_path):
    for folder in (sf001, odd, sf001.replace("sf0.01", "sf0.1")):
        beats = TB.host_heartbeats(spark, folder)
        expected = plain_outages(beats.collect())
        assert {tuple(r) for r in O.outage_alerts_stream(spark, folder).collect()} == expected
    assert len(expected) > 1
    # Five files in random order, read one at a time over two runs.
    for part in range(5):
        beats.where(F.abs(F.hash("reported_at")) % 5 == part).coalesce(1).write.parquet(f"{tmp_path}/in/part={part}")
        if part in (2, 4):
            stream = spark.readStream.schema(O.HEARTBEATS).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/in/*")
            O.start_outage_alerts(stream, f"{tmp_path}/spans", f"{tmp_path}/checkpoint")
    assert {tuple(r) for r in O.outages(spark, f"{tmp_path}/spans").collect()} == expected


def test_silent_host_raises_an_alert(spark, tmp_path):
    """A host that sends one heartbeat and nothing more is reported while the stream runs."""
    now = datetime.now(timezone.utc)
    spark.createDataFrame([("h", now, 5)], O.HEARTBEATS).write.parquet(f"{tmp_path}/in/one")
    stream = spark.readStream.schema(O.HEARTBEATS).parquet(f"{tmp_path}/in/*")
    query = O.start_outage_alerts(stream, f"{tmp_path}/spans", f"{tmp_path}/checkpoint", 2, False, "1 second")
    try:
        for _ in range(100):
            alerts = O.span_table(f"{tmp_path}/spans").read(spark).where("alerted_at is not null").count()
            if alerts or query.awaitTermination(0.3):
                break
    finally:
        query.stop()
    assert alerts == 1
    assert O.outages(spark, f"{tmp_path}/spans", now + timedelta(seconds=5), 2).first().flat_reports == 0
