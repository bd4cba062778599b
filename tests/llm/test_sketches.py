from __future__ import annotations

import random

import pytest

from edgetally.llm import sketches


def text(r, words):
    return " ".join(str(r.randrange(10**6)) for _ in range(words))


def shingles(text):
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def test_estimates_are_close_to_the_truth():
    r = random.Random(14)
    for share in (0.1, 0.5, 0.9):
        common = text(r, int(3000 * share))
        a, b = common + " " + text(r, 3000 - int(3000 * share)), common + " " + text(r, 1000)
        x, y = shingles(a), shingles(b)
        sa, sb = sketches.sketch(a), sketches.sketch(b)
        assert sketches.resemblance(sa, sb) == pytest.approx(len(x & y) / len(x | y), abs=0.15)
        assert sketches.containment(sa, sb) == pytest.approx(len(x & y) / len(x), abs=0.25)
        assert sketches.distinct_shingles(sa) == pytest.approx(len(x), rel=0.3)


def test_small_sets_are_exact():
    a, b = "a b c d e f g h", "a b c d e f g x"
    assert sketches.resemblance(sketches.sketch(a), sketches.sketch(b)) == 3 / 5
    assert sketches.containment(sketches.sketch(a), sketches.sketch(b)) == pytest.approx(3 / 4)
    assert sketches.distinct_shingles(sketches.sketch(a)) == 4
    assert sketches.sketch(None) == sketches.sketch(" ") == "" and sketches.resemblance("", "") == 1


def test_merged_parts_equal_the_whole(spark, odd_docs, no_docs):
    r = random.Random(15)
    parts = [text(r, 400) for _ in range(6)]
    docs = spark.createDataFrame([(i, i % 2, t) for i, t in enumerate(parts)], "doc_id long, kind int, text string").repartition(3)
    held = sketches.with_sketches(docs, {"print": "text"})
    merged = dict(sketches.merged_sketches(held, "kind", "print").collect())
    for kind in (0, 1):
        every = [h for t in parts[kind::2] for h in sketches.shingle_hashes(t).tolist()]
        assert sketches.unpack(merged[kind]).tolist() == sorted(set(every))[:sketches.SIZE]
    odd = sketches.with_sketches(odd_docs, {"length": "text"})
    assert odd.count() == odd_docs.count() and odd.where("length is null").count() == 0
    assert sketches.merged_sketches(odd, "doc_id", "length").count() == odd.select("doc_id").distinct().count()
    assert sketches.with_sketches(no_docs, {"print": "text"}).count() == 0
