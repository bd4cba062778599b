from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from edgetally.llm import urlfilter

CHANGES = "pattern string, action string, changed_on date"


def test_patterns_cover_host_parents_and_folders(spark):
    url = "HTTPS://me@News.Example.com:80/a/b//c.html?x=/y#z"
    found = spark.range(1).select(urlfilter.url_patterns(F.lit(url))).first()[0]
    assert found == ["news.example.com", "example.com", "com", "news.example.com/a", "news.example.com/a/b", "news.example.com/a/b/c.html"]


def test_every_capture_meets_the_list_of_its_day(spark):
    r = random.Random(16)
    hosts, start = ["a.com", "b.a.com", "c.org", "a.com/x", "a.com/x/y"], date(2024, 1, 1)
    changes = [(r.choice(hosts), r.choice(["block", "allow", "remove", "other"]), start + timedelta(r.randrange(40))) for _ in range(60)]
    captures = [(i, f"http://{r.choice(['a.com', 'b.a.com', 'c.org', 'd.net'])}/{r.choice(['', 'x', 'x/y/z', 'xy'])}",
                 datetime(2024, 1, 1, 5) + timedelta(r.randrange(45)), "n") for i in range(200)]
    captures += [(500, None, datetime(2024, 1, 3), "n"), (501, "http://a.com/", None, "n"), (None, "", datetime(2024, 1, 3), "n"), captures[0]]
    frame = spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp, pattern string")
    listed = spark.createDataFrame(changes + [(None, "block", start), ("a.com", "block", None)], CHANGES)
    found = {x["page_id"]: (x["verdict"], x["pattern"]) for x in urlfilter.filter_captures(frame, listed).collect()}
    rank = ["other", "remove", "allow", "block"]
    for i, url, at, _ in captures:
        bare, best = (url or "").removeprefix("http://").strip("/"), ("allow", None)
        for pattern in sorted(hosts, key=len):
            host = bare.split("/")[0]
            covers = (bare + "/").startswith(pattern + "/") or "/" not in pattern and host.endswith("." + pattern)
            past = [(day, rank.index(a)) for p, a, day in changes if p == pattern and a != "other" and at and day <= at.date()]
            if bare and covers and past and rank[max(past)[1]] != "remove":
                best = rank[max(past)[1]], pattern
        assert found[i] == best
    assert len(found) == len(captures) - 1


def test_no_lists_and_no_captures(spark):
    pages = spark.createDataFrame([(1, "http://a.com", datetime(2024, 1, 1))], "page_id long, url string, fetched_at timestamp")
    none = spark.createDataFrame([], CHANGES)
    assert [x["verdict"] for x in urlfilter.filter_captures(pages, none).collect()] == ["allow"]
    assert urlfilter.filter_captures(pages.where("page_id = 0"), none).count() == 0
