"""Draw the documents that look most like a target corpus, by importance resampling over hashed word n-grams.

A document's weight is the sum of its n-grams' log odds between the target and the corpus; Gumbel noise from its id
turns the highest weights into a random draw without replacement.  The texts of a batch are joined and searched for
words once; n-grams that run from one document into the next are masked out before they are counted.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from hashlib import sha256
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgetally.llm.ordering import numbered
from edgetally.llm.stages import small_batches, stage

BUCKETS = 10_000
NGRAM_WORDS = 1
MIN_WORDS = 20
PERCENT = 10
SEED = 2024
_SEPARATOR = b"\n"
# Digits, letters and everything beyond ASCII, of which all UTF-8 bytes are 0x80 or more.
_WORD, _GAP = re.compile(rb"([0-9a-z\x80-\xff]+)"), re.compile(rb"[^0-9a-z\x80-\xff]")
_PART = 4 << 20  # bytes searched at a time


def hashed_ngrams(texts: Sequence[str | None], longest: int = NGRAM_WORDS,
                  buckets: int = BUCKETS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(n, documents, buckets)`` of all runs of n = 1 to ``longest`` words of a batch of texts, repeats included.

    ``documents`` are positions in ``texts``.  A-Z count as a-z; a null text has no words."""
    parts = [(text or "").encode().lower() for text in texts]
    ends = np.cumsum([len(part) + len(_SEPARATOR) for part in parts])
    joined, at = _SEPARATOR.join(parts), 0
    held, held_in = [], np.zeros(0, np.int64)  # words whose n-grams may go on in the next part
    while at < len(joined):
        gap = _GAP.search(joined, at + _PART)
        stop = gap.start() if gap else len(joined)
        pieces = _WORD.split(joined[at:stop])  # gaps and words in turn
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        starts = at + (np.cumsum(sizes) - sizes)[1::2]
        words = held + pieces[1::2]
        document = np.concatenate([held_in, np.searchsorted(ends, starts, "right")])
        sums, old = list(map(crc32, words)), len(held)
        for n in range(1, longest + 1):
            if n > 1:
                sums = [crc32(b" " + word, sofar) for word, sofar in zip(words[n - 1:], sums)]
            first, last = document[:len(sums)], document[n - 1:]
            whole = (first == last) & (np.arange(len(sums)) + n > old)
            yield n, first[whole], np.array(sums, np.int64)[whole] % buckets
        keep = len(words) - min(len(words), longest - 1)
        held, held_in, at = words[keep:], document[keep:], stop


def bucket_counts(texts: DataFrame, longest: int = NGRAM_WORDS, buckets: int = BUCKETS) -> np.ndarray:
    """How many n-grams of all ``texts (text)`` fall into each bucket."""
    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros(buckets, np.int64)
        for frame in frames:
            for _, _, bucket in hashed_ngrams(frame["text"].tolist(), longest, buckets):
                sums += np.bincount(bucket, minlength=buckets)
        held = np.flatnonzero(sums)
        yield pd.DataFrame({"bucket": held, "n": sums[held]})

    small_batches(texts.sparkSession)
    found = texts.select("text").mapInPandas(counted, "bucket int, n long").groupBy("bucket").agg(F.sum("n"))
    sums = np.zeros(buckets, np.int64)
    for bucket, n in found.collect():  # one row per bucket
        sums[bucket] = n
    return sums


def log_odds(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Each bucket's gain: a thousand times the log of its share in the target over that in the corpus, rounded down.

    Every bucket counts once more than it was seen, so none has a share of zero."""
    all_target, all_corpus, buckets = int(target.sum()), int(corpus.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log(float(t + 1) * (all_corpus + buckets) / (float(s + 1) * (all_target + buckets))))
                     for t, s in zip(target.tolist(), corpus.tolist())], np.int64)


def noise(doc_id: int | None, seed: int = SEED) -> int:
    """A thousand times a standard Gumbel number that depends on the id and the seed alone, rounded down."""
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return math.floor(-1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 4294967296)))


def weighted(docs: DataFrame, gains: np.ndarray, longest: int = NGRAM_WORDS, seed: int = SEED) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` of every row of ``docs (doc_id, text)``."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)  # one number per bucket

    def weighed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gain = shared.value
        for frame in frames:
            size = len(frame)
            words, features, weight = (np.zeros(size, np.int64) for _ in range(3))
            for n, document, bucket in hashed_ngrams(frame["text"].tolist(), longest, len(gain)):
                counts = np.bincount(document, minlength=size)
                words += counts if n == 1 else 0
                features += counts
                weight += np.bincount(document, gain[bucket], size).astype(np.int64)
            ids = [None if pd.isna(i) else int(i) for i in frame["doc_id"]]
            yield pd.DataFrame({"doc_id": pd.array(ids, "Int64"), "n_words": words, "n_features": features,
                                "weight": weight, "score": weight + np.array([noise(i, seed) for i in ids], np.int64)})

    small_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        weighed, "doc_id long, n_words long, n_features long, weight long, score long")


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS,
             longest: int = NGRAM_WORDS, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, those most like ``target (text)``.

    Returns ``doc_id, n_features, weight, score, rank`` for every row of ``docs (doc_id, text)``; ``rank`` counts the
    drawn from 1 by falling score, ties by smaller id, and is null for the others.  Null, empty and wordless texts
    have no features and weight 0.  Repeated rows are documents of their own, with equal scores; rows without an id
    share one noise and come first among ties.  Without a target, frequent words weigh less than rare ones.  An empty
    table gives no rows.  Both corpora are read whole, the documents once to count and once to weigh."""
    gains = log_odds(bucket_counts(target, longest, buckets), bucket_counts(docs, longest, buckets))
    rows = stage(weighted(docs, gains, longest, seed), "weighted")
    eligible = F.col("n_words") >= min_words
    drawn = rows.where(eligible).count() * percent // 100
    ranked = numbered(rows.where(eligible), [F.desc("score"), F.asc("doc_id")])
    rank = F.when(F.col("position") < drawn, F.col("position") + 1)
    others = rows.where(~eligible).withColumn("position", F.lit(None).cast("long"))
    return ranked.unionByName(others).select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
