"""Importance resampling against plain counting, document by document."""

from __future__ import annotations

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from edgetally.llm import resampling as R


def features(text, longest, buckets):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return words, [crc32(" ".join(words[i:i + n]).encode()) % buckets for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def brute_force(docs, target, percent, min_words, longest, buckets, seed):
    corpus, wanted = Counter(), Counter()
    for _, text in docs:
        corpus.update(features(text, longest, buckets)[1])
    for text in target:
        wanted.update(features(text, longest, buckets)[1])
    s, t = sum(corpus.values()), sum(wanted.values())
    found = []
    for doc_id, text in docs:
        words, held = features(text, longest, buckets)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1.0) * (s + buckets) / ((corpus[b] + 1.0) * (t + buckets)))) for b in held)
        h = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        found.append((doc_id, len(words), len(held), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    ranked = sorted((r for r in found if r[1] >= min_words), key=lambda r: (-r[4], r[0] is not None, r[0]))
    ranks = {id(r): i + 1 for i, r in enumerate(ranked[:len(ranked) * percent // 100])}
    return Counter((i, n, w, x, ranks.get(id(r))) for r in found for i, _, n, w, x in [r])


@pytest.mark.parametrize("longest, part", [(1, 4 << 20), (3, 7)])
def test_equals_plain_counting(spark, odd_docs, monkeypatch, longest, part):
    monkeypatch.setattr(R, "_PART", part)
    texts = [f"Word{i % 7} and étude {i % 5} words; WORD{i % 3}\nnew line {i}" * (i % 4 + 1) for i in range(60)]
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()] + [(100 + i, t) for i, t in enumerate(texts)]
    target = ["Étude and words", None, "word1 word2 new", "a line"]
    docs, wanted = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(t,) for t in target], "text string")
    options = dict(percent=30, min_words=4, longest=longest, buckets=500, seed=5)
    found = R.resample(docs.withColumn("weight", F.lit("x")).repartition(3), wanted, **options)
    assert Counter(map(tuple, found.collect())) == brute_force(rows, target, **options)


def test_ngrams_do_not_cross_documents():
    pairs = [docs.tolist() for n, docs, _ in R.hashed_ngrams(["a b", "c", None, "d e f"], 2) if n == 2]
    assert sum(pairs, []) == [0, 3, 3]


def test_empty_tables(spark, no_docs):
    assert R.resample(no_docs, no_docs).count() == 0
    docs = spark.createDataFrame([(1, "one word")], "doc_id long, text string")
    assert R.resample(docs, no_docs).first()["n_features"] == 2
