from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from edgetally.llm import search


def test_best_documents_equal_sorting_all_sums():
    for seed in range(300):
        r = random.Random(seed)
        terms, docs, scores = [], [], []
        for term in range(r.randint(1, 6)):
            held = r.sample(range(3000), r.choice([1, 5, 200, 1500]))
            terms += [term] * len(held)
            docs += held
            scores += [r.choice([0.5, 1.0, r.random()]) for _ in held]
        index = search.Index(np.array(terms), np.array(docs), np.array(scores), 7)
        asked = r.sample(range(7), r.randint(1, 7))
        weights, k, parts = [r.choice([1.0, 2.0, r.random()]) for _ in asked], r.choice([1, 3, 10]), {}
        for term, weight in zip(asked, weights):
            for t, doc, score in zip(terms, docs, scores):
                if t == term:
                    parts.setdefault(doc, []).append(score * weight)
        wanted = sorted(((sum(s), d) for d, s in parts.items()), key=lambda x: (-x[0], x[1]))[:k]
        found = index.best(np.array(asked), np.array(weights), k)
        assert [d for _, d in found] == [d for _, d in wanted] and [s for s, _ in found] == pytest.approx([s for s, _ in wanted])


def test_blocks_that_cannot_reach_the_best_are_skipped(monkeypatch):
    docs = np.arange(80_000)
    index = search.Index(np.zeros(80_000, int), docs, np.where(docs < 400, 9.0, 1.0), 1)
    most, ranges = [], search._ranges
    monkeypatch.setattr(search, "_ranges", lambda a, b: most.append(len(a)) or ranges(a, b))
    assert index.best(np.array([0]), np.array([1.0]), 10) == [(9.0, d) for d in range(10)]
    assert max(most) == 400 / search.BLOCK_DOCS


def test_similar_documents_match_brute_force(spark, monkeypatch, no_docs):
    monkeypatch.setattr(search, "SHARD_TERMS", 900)
    monkeypatch.setattr(search, "QUERY_BLOCK", 4)
    r = random.Random(9)
    words = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join(r.choice(words[:r.choice([20, 300])]) for _ in range(r.randint(0, 40))), 1) for i in range(200)]
    rows += [(200, None, 1), (201, "", 1), (202, rows[3][1], 1), (None, "w1 w2", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part int").repartition(5)
    asked = docs.where("doc_id % 20 = 0").selectExpr("doc_id query_id", "text")
    found = {(x["query_id"], x["rank"]): (x["doc_id"], x["score"]) for x in search.similar_documents(docs, asked, 5).collect()}

    held = {i: Counter(search.terms_of(t)) for i, t, _ in rows if i is not None}
    df = Counter(t for _, text, _ in rows for t in set(search.terms_of(text)))
    n, mean = len(rows), sum(len(search.terms_of(t)) for _, t, _ in rows) / len(rows)
    idf = {t: math.log1p((n - c + 0.5) / (c + 0.5)) for t, c in df.items()}
    wanted = {}
    for query in range(0, 201, 20):
        terms = sorted(t for t in held[query] if df[t] > 1)
        scores = []
        for doc, counts in held.items():
            length = sum(counts.values())
            score = sum(idf[t] * counts[t] * 2.2 / (counts[t] + 1.2 * (0.25 + 0.75 * length / mean)) for t in terms if t in counts)
            if score:
                scores.append((-score, doc))
        wanted |= {(query, k + 1): (doc, -s) for k, (s, doc) in enumerate(sorted(scores)[:5])}
    assert {k: round(s, 9) for k, (_, s) in found.items()} == pytest.approx({k: round(s, 9) for k, (_, s) in wanted.items()})
    assert {k: d for k, (d, _) in found.items()} == {k: d for k, (d, _) in wanted.items()}
    assert search.similar_documents(no_docs, no_docs.selectExpr("doc_id query_id", "text")).count() == 0


def test_a_shared_passage_of_common_words_is_found(spark):
    passage = " ".join(f"common{i}" for i in range(12))
    rows = [(0, passage + " " + " ".join(f"rare{i}" for i in range(20))), (1, passage)]
    rows += [(2 + i, f"rare{i} common{i % 12} filler") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = search.similar_documents(docs, docs.where("doc_id = 0").selectExpr("doc_id query_id", "text"), 2)
    assert [x["doc_id"] for x in found.orderBy("rank").collect()] == [0, 1]


def test_queries_are_sent_to_tasks_and_not_to_every_shard(spark, monkeypatch, capsys):
    monkeypatch.setattr(search, "SHARD_TERMS", 20)
    docs = spark.createDataFrame([(i, f"some words and number {i % 50}") for i in range(600)], "doc_id long, text string")
    found = search.similar_documents(docs, docs.where("doc_id < 3").selectExpr("doc_id query_id", "text"), 3)
    found.explain()
    copies = max(int(n) for n in re.findall(r"Exchange .*, (\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out))
    assert copies <= 3 * spark.sparkContext.defaultParallelism  # of 150 shards
    assert [(x["query_id"], x["doc_id"]) for x in found.orderBy("query_id", "rank").collect()] == [
        (query, query + 50 * i) for query in range(3) for i in range(3)]
