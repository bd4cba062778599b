from __future__ import annotations

import random

import numpy as np

from edgetally.llm import language

# Invented languages: words drawn from different syllables.
SYLLABLES = {"aa": ["ba", "ke", "lo", "mi"], "bb": ["sch", "ung", "ei", "ach"], "cc": ["ção", "nh", "es", "ba"]}


def text(r, lang, words):
    return " ".join("".join(r.choice(SYLLABLES[lang]) for _ in range(r.randint(1, 3))) for _ in range(words))


def test_learns_languages_and_leaves_odd_texts_open(spark, odd_docs, no_docs):
    r = random.Random(7)
    rows = [(i, text(r, lang, r.randint(3, 80)), lang, 0.5) for i, lang in enumerate(list(SYLLABLES) * 100)]
    rows += [(900, "some text", None, 0.5), (901, None, "aa", 0.5), (902, "123 !?", "bb", 0.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    model = language.fit(docs.where("doc_id % 5 != 0"))
    assert model.languages == ("aa", "bb", "cc")
    found = {x["doc_id"]: x for x in language.identify(docs, model).collect()}
    held_out = [x for i, x in found.items() if i % 5 == 0 and i < 900]
    assert np.mean([x["lang_pred"] == x["lang"] for x in held_out]) > 0.95
    assert all(0 <= x["score"] <= 1 for x in found.values())
    assert [found[i]["lang_pred"] for i in (901, 902)] == ["und", "und"]
    odd = language.identify(odd_docs, model)
    assert odd.count() == odd_docs.count() and odd.columns == [*odd_docs.columns, "lang_pred", "score"]
    nothing = language.fit(no_docs)
    assert nothing.languages == () and nothing.predict("text") == ("und", 0.0)


def test_counts_do_not_depend_on_the_parts_a_long_text_is_hashed_in(monkeypatch):
    whole = "".join(random.Random(8).choice("abc é") for _ in range(1000))
    counts = language.ngram_counts(whole)
    monkeypatch.setattr(language, "_PART", 64)
    assert (language.ngram_counts(whole) == counts).all() and counts.sum() == 3 * len(whole) - 3


def test_penalty_keeps_weights_sparse():
    rows = [(np.array([k % 2, 2 + k]), np.array([1.0, 0.001]), k % 2) for k in range(200)]
    weights = language.fit_ftrl(rows, 2)
    assert weights[0].argmax() == 0 and weights[1].argmax() == 1 and (weights[2:] == 0).all()


def test_copies_count_once_in_the_sample(spark):
    """A language with one text is learnt, however often another's copies come."""
    copies = spark.range(100_000).selectExpr("'the same words' text", "'aa' lang")
    rows = copies.union(spark.createDataFrame([("schung eiach ung", "bb"), ("ei ach", "cc")], "text string, lang string"))
    assert len(language._sample(rows, 1)) == 3
    model = language.fit(rows)
    assert [model.predict(t)[0] for t in ("the same words", "schung eiach ung", "ei ach")] == ["aa", "bb", "cc"]


def test_numbers_are_no_letters():
    assert [language.has_letters(t) for t in ("½ ² 3 _", "½ x", "é", "", None)] == [False, True, True, False, False]
