"""Language identification: multinomial logistic regression on TF-IDF weights of character n-grams.

N-grams of one to three characters are hashed to a fixed number of features.  Document frequencies cover all
labelled texts.  The weights are fitted on a bounded sample with follow-the-regularised-leader, whose elastic-net
penalty keeps them sparse, and a temperature fitted on rows set aside makes the scores honest probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgetally.llm.stages import small_batches

FEATURES = 1 << 15
SAMPLE_PER_LANGUAGE = 400
UNKNOWN = "und"
_WORDLIKE = re.compile(r"[^\W\d_]")
_MIX = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
_PART = 1 << 20  # characters hashed at a time


def ngram_counts(text: str) -> np.ndarray:
    """How often each hashed character n-gram occurs in the whole text, letters in lower case."""
    codes, total = np.frombuffer(text.lower().encode("utf-32-le"), "<u4"), np.zeros(FEATURES)
    for at in range(0, len(codes), _PART):
        part = codes[at:at + _PART + 2]  # two more, for n-grams across the cut
        own = min(len(part), _PART)
        one = part * _MIX[0]
        two = (one[:-1] ^ (one[:-1] >> np.uint32(15))) * _MIX[1] + part[1:]
        three = (two[:-1] ^ (two[:-1] >> np.uint32(13))) * _MIX[2] + part[2:]
        for grams in (one[:own], two[:own], three[:own]):
            mixed = grams * _MIX[0]
            total += np.bincount((mixed ^ (mixed >> np.uint32(16))) & np.uint32(FEATURES - 1), minlength=FEATURES)
    return total


def has_letters(text: str | None) -> bool:
    """Whether a text has a letter; numbers like ½ are word characters, but no letters."""
    return isinstance(text, str) and any(found[0].isalpha() for found in _WORDLIKE.finditer(text))


def _softmax(scores: np.ndarray) -> np.ndarray:
    odds = np.exp(scores - scores.max(-1, keepdims=True))
    return odds / odds.sum(-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    idf: np.ndarray          # per feature
    weights: np.ndarray      # feature x language, idf not included
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text that is null or has no letter."""
        if not self.languages or not has_letters(text):
            return UNKNOWN, 0.0
        tfidf = ngram_counts(text) * self.idf
        odds = _softmax(tfidf @ self.weights / np.linalg.norm(tfidf) / self.temperature)
        best = int(odds.argmax())
        return self.languages[best], float(odds[best])


def fit_ftrl(rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, passes: int = 3, alpha: float = 0.5,
             beta: float = 1.0, l1: float = 0.002, l2: float = 0.01) -> np.ndarray:
    """Weights (feature x class) of multinomial logistic regression by follow-the-regularised-leader.

    A row holds the positions and values of its non-zero features, and its class."""
    z, n = np.zeros((FEATURES, classes)), np.zeros((FEATURES, classes))

    def solved(z, n):
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    for _ in range(passes):
        for at, value, label in rows:
            zs, ns = z[at], n[at]
            w = solved(zs, ns)
            error = _softmax(value @ w)
            error[label] -= 1
            step = value[:, None] * error
            grown = ns + step**2
            z[at] = zs + step - (np.sqrt(grown) - np.sqrt(ns)) / alpha * w
            n[at] = grown
    return solved(z, n)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature, among steps of a tenth of an octave, under which the right classes are likeliest."""
    if not len(labels):
        return 1.0
    def loss(t):
        return -np.log(np.maximum(_softmax(scores / t)[np.arange(len(labels)), labels], 1e-12)).mean()
    return min((2 ** (k / 10) for k in range(-60, 41)), key=loss)


def _document_frequencies(labelled: DataFrame) -> tuple[int, np.ndarray]:
    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, texts = np.zeros(FEATURES, np.int64), 0
        for frame in frames:
            for text in frame["text"]:
                held += ngram_counts(text) > 0
                texts += 1
        yield pd.DataFrame({"feature": np.arange(-1, FEATURES), "texts": [texts, *held]})

    sums = labelled.select("text").mapInPandas(counted, "feature int, texts long").groupBy("feature").sum("texts")
    held = dict(sums.collect())  # one row per feature
    return held.get(-1, 0), np.array([held.get(i, 0) for i in range(FEATURES)])


def _sample(labelled: DataFrame, per_language: int) -> pd.DataFrame:
    """N-gram counts of ``per_language`` different texts of each language, those with the lowest hashes.

    Copies of a text count once, so the sample has that many rows at most however often texts repeat."""
    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = set()
        for frame in frames:
            new = [key not in seen and not seen.add(key) for key in zip(frame["lang"], frame["place"])]
            frame = frame.loc[np.array(new, bool)]
            counts = [ngram_counts(t) for t in frame["text"]]
            yield pd.DataFrame({"lang": frame["lang"], "place": frame["place"],
                                "at": [np.flatnonzero(c).astype("<i4").tobytes() for c in counts],
                                "n": [c[c > 0].astype("<f4").tobytes() for c in counts]})

    place = F.xxhash64("text")
    lowest = F.row_number().over(Window.partitionBy("lang").orderBy("place"))
    texts = labelled.select("lang", place.alias("place")).distinct().withColumn("nth", lowest).where(F.col("nth") <= per_language)
    limits = texts.groupBy(F.col("lang").alias("known")).agg(F.max("place").alias("limit"))  # one row per language
    return (labelled.withColumn("place", place).join(F.broadcast(limits), labelled["lang"] == limits["known"])
            .where("place <= limit").select("text", "lang", "place")
            .mapInPandas(counted, "lang string, place long, at binary, n binary").dropDuplicates(["lang", "place"]).toPandas())


def fit(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``labelled (text, lang)``; rows with a null label or a text without letters teach nothing.

    Document frequencies come from all rows; the weights from up to ``per_language`` different texts of each language,
    every fifth of which only sets the temperature.  Without any usable row, the model knows no language."""
    small_batches(labelled.sparkSession)
    labelled = labelled.select("text", "lang").where("lang is not null and text rlike '\\\\p{L}'")
    texts, held = _document_frequencies(labelled)
    idf = np.log((1 + texts) / (1 + held)) + 1
    sample = _sample(labelled, per_language).sort_values(["place", "lang", "at"]) if texts else pd.DataFrame()
    if sample.empty:
        return LanguageModel((), idf, np.zeros((FEATURES, 0)), 1.0)
    languages = tuple(sorted(sample["lang"].unique()))
    rows, aside = [], []
    for lang, nth, at, n in zip(sample["lang"], sample.groupby("lang").cumcount(), sample["at"], sample["n"]):
        at = np.frombuffer(at, "<i4")
        value = np.frombuffer(n, "<f4") * idf[at]
        (aside if nth % 5 == 4 else rows).append((at, value / np.linalg.norm(value), languages.index(lang)))
    weights = fit_ftrl(rows, len(languages))
    scores = np.array([value @ weights[at] for at, value, _ in aside]).reshape(-1, len(languages))
    return LanguageModel(languages, idf, weights, fit_temperature(scores, np.array([k for *_, k in aside], int)))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) of every whole text; columns of these names are replaced.

    A null text, or one without letters, gets ``und`` and 0.  Repeated rows come back as often as they came, an empty
    table stays empty.  The model is sent to each task; its size depends on
    the number of languages only."""
    small_batches(docs.sparkSession)
    kept = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("struct<lang_pred string, score double>")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    return kept.withColumn("_found", predicted("text")).select(*kept.columns, "_found.*")
