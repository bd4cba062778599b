from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from edgetally.llm import mixing


def split(node, budget, weights, path=()):
    """Budgets of all leaves below a node, filling siblings by weight until the budget or their supply is used."""
    if not isinstance(node, dict):
        return {path: budget}
    supply = {k: total(v, weights, path + (k,)) for k, v in node.items()}
    given, left = dict.fromkeys(node, 0.0), budget
    open_ = {k for k in node if supply[k] > 0}
    while left > 1e-9 and open_:
        weight = sum(weights.get(path + (k,), 1.0) for k in open_)
        step = min(left / weight, min((supply[k] - given[k]) / weights.get(path + (k,), 1.0) for k in open_))
        for k in open_:
            given[k] += step * weights.get(path + (k,), 1.0)
        left -= step * weight
        open_ = {k for k in open_ if supply[k] - given[k] > 1e-9}
    return {p: b for k, v in node.items() for p, b in split(v, given[k], weights, path + (k,)).items()}


def total(node, weights, path):
    if path and weights.get(path, 1.0) == 0:
        return 0.0
    return sum(total(v, weights, path + (k,)) for k, v in node.items()) if isinstance(node, dict) else node


def test_budgets_match_step_by_step_filling(spark):
    for seed in range(6):
        r = random.Random(seed)
        tree = {d: {lang: {s: 4.0 * r.randint(1, 300) for s in "xyz"[:r.randint(1, 3)]} for lang in "pq"} for d in "ab"}
        weights = {(d,): r.choice([0.5, 1.0, 3.0]) for d in "ab"} | {("a", "p"): 2.0, ("b", "q", "x"): 5.0}
        budget = r.choice([50, 600, 2500])
        leaves = [(d, lang, s, int(v / 4)) for d, t in tree.items() for lang, u in t.items() for s, v in u.items()]
        found = mixing.leaf_budgets(spark.createDataFrame(leaves, "domain string, lang string, source string, tokens long"), weights, budget)
        got = {(x["domain"], x["lang"], x["source"]): x["budget"] for x in found.collect()}
        assert got == pytest.approx(split(tree, budget, weights), abs=1e-6)


def test_budget_of_a_domain_whose_only_source_has_weight_0_goes_to_the_others(spark):
    weights = {("b", "p", "x"): 0.0}
    leaves = spark.createDataFrame([("a", "p", "x", 100), ("b", "p", "x", 100)], "domain string, lang string, source string, tokens long")
    got = {x["domain"]: x["budget"] for x in mixing.leaf_budgets(leaves, weights, 200).collect()}
    assert got == pytest.approx({"a": 200.0, "b": 0.0})


def test_leaves_read_whole_epochs_then_a_prefix(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKET_DOCS", 7)
    r = random.Random(1)
    rows = [(i, "w " * r.randint(1, 9), "en", "big" if i % 4 else "small", 5) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, epoch int")
    levels = [F.lit("all"), F.col("lang"), F.col("source")]
    picked = mixing.mix(docs, {("all", "en", "small"): 1.5}, levels, budget=2000.0)
    assert picked.columns == [*[c for c in docs.columns if c != "epoch"], "epoch"]
    tokens = {i: len(t.split()) for i, t, *_ in rows}
    supply = sum(tokens[i] for i in range(0, 400, 4))
    got, epochs = Counter(), Counter()
    for x in picked.collect():
        got[x["source"]] += tokens[x["doc_id"]]
        epochs[x["source"], x["epoch"]] += 1
    small = min(1200, 4 * supply)
    assert small - 9 < got["small"] <= small and 2000 - small - 9 < got["big"] <= 2000 - small
    assert [epochs["small", e] for e in range(small // supply)] == [100] * (small // supply)
    assert sorted(picked.collect()) == sorted(mixing.mix(docs, {("all", "en", "small"): 1.5}, levels, budget=2000.0).collect())


def test_odd_rows(odd_docs, no_docs):
    levels = [F.col("lang"), F.col("length")]
    everything = mixing.mix(odd_docs, {}, levels, max_epochs=1)
    assert everything.drop("epoch").count() == odd_docs.count()
    assert mixing.mix(no_docs, {}, [F.col("lang"), F.col("source")]).count() == 0
