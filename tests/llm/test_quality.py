"""Quality measures against plain Python, and hosts judged by their documents."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from edgetally.llm import quality as Q

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    text = text or ""
    words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen, repeated = set(), set()
    for run in runs:
        (repeated if run in seen else seen).add(run)
    covered = {i + k for i, run in enumerate(runs) if run in repeated for k in range(5)}
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed)


def test_measures_equal_plain_python(spark, odd_docs):
    random.seed(3)
    texts = [" ".join(random.choices(["a", "b\n", "c\r", "#d", "é|\x0b"], k=n)) for n in (4, 5, 6, 7, 30, 200, 900)]
    texts += ["same line\nsame line\n same line\n\n\n", "a b c d e a b c d e", "a b c d e " * 4, "x" * 4 + " y z"]
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()] + [(100 + i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("source", F.lit(None).cast("string")).withColumn("kept", F.lit(1))
    found = Q.judge(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    key = lambda r: (r[0] is None, r)
    assert sorted(map(tuple, found.collect()), key=key) == sorted(((i, *measures(t)) for i, t in rows), key=key)


def test_hosts_are_judged_with_a_prior(spark):
    """A host of mostly bad documents goes, one with a single bad document stays, as do good hosts."""
    good = " ".join(f"word{i}" for i in range(30))
    bad = good + "".join(f" #{i}" for i in range(20))  # symbols are a rule for hosts only
    rows = [(h * 1000 + i, f"host{h}", good) for h in range(12) for i in range(40)]
    rows += [(50_000 + i, "bad", bad if i % 10 else good) for i in range(300)] + [(90_000, "tiny", bad), (90_001, None, good)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = {r.host: (r.low, r.high) for r in Q.judge(docs).groupBy("host").agg(F.min("kept").alias("low"), F.max("kept").alias("high")).collect()}
    assert found.pop("bad") == (False, False)
    assert set(found.values()) == {(True, True)} and len(found) == 14


def test_empty_table(no_docs):
    assert Q.judge(no_docs).count() == 0
