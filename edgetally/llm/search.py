"""Exact top-k search: BM25 over an inverted index in shards, with block-max WAND.

Each shard holds a part of the documents and scores them with the statistics of all, so the best of the shards' best
are the best of all.  A shard knows each term's highest score in every block of neighbouring documents.  Where the
sum of a query's highest scores can't reach the k-th best document found so far, the block's postings are never read.

A task keeps its queries as lists of term numbers and indexes its documents one shard after the other.  How often the
queries are sent thus depends on the number of tasks, not on the number of shards, and the best documents of one shard
rule out most blocks of the next.
"""

from __future__ import annotations

import math
import re
from array import array
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgetally.llm.ordering import numbered
from edgetally.llm.stages import small_batches, stage

K1, B = 1.2, 0.75
TOP = 10
SHARD_TERMS = 4_000_000  # words of the texts that are indexed at a time
TASK_SHARDS = 16  # from here on more documents mean more tasks
QUERY_BLOCK = 150_000  # queries that a task keeps, with about a kilobyte each
BLOCK_DOCS = 2
FIRST_BLOCKS = 32  # scored before any is skipped
COMMON = 0.08  # share of the documents from which a term's scores are kept for every document
ASKED_AT_ONCE = 64
FLUSH_TERMS = 400_000
_TERM = re.compile(r"\w+")
_WORDS_A_ROW = 1 << 16


def terms_of(text: str | None) -> list[str]:
    """The terms of a whole text: runs of letters, digits and underscores in lower case."""
    return _TERM.findall(text.lower()) if text else []


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers of the ranges ``[start, end)``, one range after the other."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class Index:
    """Numbered documents with their numbered terms, and each term's highest score by block of documents."""

    def __init__(self, terms: np.ndarray, docs: np.ndarray, scores: np.ndarray, n_terms: int):
        """One posting per row; of several for the same term and document the highest score counts."""
        place = docs.astype(np.int64) * n_terms + terms
        order = np.argsort(place, kind="stable")
        place = place[order]
        first = np.flatnonzero(np.diff(place, prepend=-1))
        self.scores = np.maximum.reduceat(scores[order], first) if len(first) else np.zeros(0)
        doc, term = np.divmod(place[first], n_terms)
        self.docs, self.terms = doc.astype(np.int32), term.astype(np.int32)
        n_blocks = int(doc[-1]) // BLOCK_DOCS + 1 if len(doc) else 0
        self.starts = np.searchsorted(doc, np.arange(n_blocks + 1) * BLOCK_DOCS)  # where each block's postings begin
        # Lists of the documents of each term.
        order = np.argsort(self.terms, kind="stable")
        self.listed, self.listed_scores = self.docs[order], self.scores[order]
        self.lists = np.searchsorted(self.terms[order], np.arange(n_terms + 1))
        # Common terms have a score for every document instead, and the highest for every block.
        common = np.flatnonzero(np.diff(self.lists) > COMMON * n_blocks * BLOCK_DOCS)
        self.row = np.full(n_terms, -1)
        self.row[common] = np.arange(len(common))
        self.common = np.zeros((n_blocks * BLOCK_DOCS, len(common)), np.float32)
        held = np.flatnonzero(self.row[self.terms] >= 0)
        self.common[self.docs[held], self.row[self.terms[held]]] = self.scores[held]
        self.highest = np.ascontiguousarray(self.common.reshape(n_blocks, BLOCK_DOCS, len(common)).max(1).T)
        self.weights = np.zeros(n_terms)  # of the query that is being answered

    def _sums(self, blocks: np.ndarray) -> np.ndarray:
        """Weighted sums of the documents in some blocks, added up in the order of the terms: equal texts get equal sums."""
        postings = _ranges(self.starts[blocks], self.starts[blocks + 1])
        return np.bincount(self.docs[postings], self.weights[self.terms[postings]] * self.scores[postings])

    def best_of_each(self, asked: Sequence[tuple[np.ndarray, np.ndarray]], floors: Sequence[float],
                     k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``scores, documents`` for each query ``(terms, weights)``: the k documents with the highest weighted sums.

        The best come first, of equals the smaller number.  Documents below the query's floor may be missing."""
        def kth(found: np.ndarray) -> float:
            return np.partition(found, -k)[-k] if len(found) > k else 0.0

        common = np.zeros((len(asked), self.common.shape[1]), np.float32)
        for query, (terms, weights) in enumerate(asked):
            rows = self.row[terms]
            common[query, rows[rows >= 0]] = weights[rows >= 0]
        rounding = 1 + (common.shape[1] + 8) * 2.0 ** -23  # the most that single precision may have lost
        for (terms, weights), floor, row, highest in zip(asked, floors, common, common @ self.highest):
            rare = self.row[terms] < 0
            first, last = self.lists[terms[rare]], self.lists[terms[rare] + 1]
            listed = _ranges(first, last)
            sums = np.bincount(self.listed[listed], self.listed_scores[listed] * np.repeat(weights[rare], last - first),
                               minlength=len(self.common)).reshape(-1, BLOCK_DOCS)
            bounds = (highest + sums.max(1)) * rounding

            def nearly(blocks: np.ndarray) -> np.ndarray:
                """Sums of the blocks' documents before the exact ones, by block."""
                docs = (blocks[:, None] * BLOCK_DOCS + np.arange(BLOCK_DOCS)).ravel()
                return (self.common[docs] @ row).reshape(-1, BLOCK_DOCS) + sums[blocks]

            if len(bounds) > FIRST_BLOCKS:
                # The most promising blocks give a k-th best score, which rules out most of the others.
                promising = np.argpartition(bounds, -FIRST_BLOCKS)[-FIRST_BLOCKS:]
                floor = max(floor, kth(nearly(promising).ravel()) / rounding)
            blocks = np.flatnonzero((bounds >= floor) & (bounds > 0))
            near = nearly(blocks)
            floor = max(floor, kth(near.ravel()) / rounding)
            self.weights[terms] = weights
            found = self._sums(blocks[near.max(1) * rounding >= floor])
            self.weights[terms] = 0
            docs = np.flatnonzero((found >= max(floor, kth(found))) & (found > 0))
            best = docs[np.lexsort((docs, -found[docs]))[:k]]
            yield found[best], best

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int) -> list[tuple[float, int]]:
        """``(score, document)`` of the k best documents for one query; see ``best_of_each``."""
        scores, docs = next(self.best_of_each([(terms, weights)], [0.0], k))
        return list(zip(scores.tolist(), docs.tolist()))


def document_frequencies(docs: DataFrame) -> DataFrame:
    """``(term, df, length)``: in how many texts each term occurs; the row of the null term counts texts and their terms."""
    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, texts, length = Counter(), 0, 0
        for frame in frames:
            for text in frame["text"]:
                terms = terms_of(text)
                texts, length = texts + 1, length + len(terms)
                seen.update(set(terms))
            if len(seen) > FLUSH_TERMS:
                yield pd.DataFrame({"term": list(seen), "df": list(seen.values()), "length": 0})
                seen.clear()
        yield pd.DataFrame({"term": [None, *seen], "df": [texts, *seen.values()], "length": [length] + [0] * len(seen)})

    small_batches(docs.sparkSession)
    return docs.select("text").mapInPandas(counted, "term string, df long, length long") \
        .groupBy("term").agg(F.sum("df").alias("df"), F.sum("length").alias("length"))


def weighted_terms(texts: DataFrame, frequencies: DataFrame, n_docs: int) -> DataFrame:
    """Queries made of whole texts: all terms of each, as ``(query_id, term, weight)``.

    ``weight`` is the term's idf.  Terms that no other text has can't find anything and are left out."""
    def listed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [(i, t) for i, text in zip(frame["query_id"], frame["text"]) for t in set(terms_of(text))]
            yield pd.DataFrame(rows, columns=["query_id", "term"])

    idf = F.log1p((F.lit(float(n_docs)) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    small_batches(texts.sparkSession)
    terms = texts.select("query_id", "text").mapInPandas(listed, "query_id long, term string")
    return terms.join(frequencies.where("df > 1").select("term", "df"), "term").select("query_id", "term", idf.alias("weight"))


def _hash(term: str) -> int:
    """Spark's ``xxhash64`` of a term, unsigned."""
    from xxhash import xxh64_intdigest

    return xxh64_intdigest(term, 42)


class _Numbers(dict):
    """Numbers terms in the order in which they are first asked for."""

    def __missing__(self, term: str) -> int:
        number = self[term] = len(self)
        return number


class _Shard:
    """Documents that are indexed together."""

    def __init__(self):
        self.numbers, self.words = _Numbers(), 0
        self.ids, self.sizes, self.lengths = array("q"), array("i"), array("i")  # by row
        self.terms, self.counts = array("i"), array("i")  # by posting

    def add(self, doc_id: int, text: str | None) -> None:
        terms = terms_of(text)
        counts = Counter(terms)
        self.terms.extend(map(self.numbers.__getitem__, counts))
        self.counts.extend(counts.values())
        self.ids.append(doc_id)
        self.sizes.append(len(counts))
        self.lengths.append(len(terms))
        self.words += len(terms)

    def index(self, hashes: np.ndarray, mean_length: float) -> tuple[np.ndarray, np.ndarray, Index]:
        """The documents' ids, the vocabulary's terms that occur here, and the index of those.

        ``hashes`` are the vocabulary's in ascending order; a term's number is its place there."""
        ids, docs = np.unique(np.array(self.ids, np.int64), return_inverse=True)
        own = np.fromiter(map(_hash, self.numbers), np.uint64, len(self.numbers)).view(np.int64)
        place = np.minimum(np.searchsorted(hashes, own), len(hashes) - 1)
        wanted = hashes[place] == own
        held, number = np.unique(place[wanted], return_inverse=True)
        numbers = np.full(len(own), -1)
        numbers[wanted] = number
        terms, sizes = numbers[np.array(self.terms, np.int32)], np.array(self.sizes, np.int64)
        tf, damping = np.array(self.counts, np.float64), K1 * (1 - B + B * np.array(self.lengths, np.float64) / mean_length)
        scores = tf * (K1 + 1) / (tf + np.repeat(damping, sizes))
        known = terms >= 0
        return ids, held, Index(terms[known], np.repeat(docs, sizes)[known], scores[known], max(len(held), 1))


class _Queries:
    """A task's queries with the best documents found so far."""

    def __init__(self, hashes: list[np.ndarray], weights: list[np.ndarray], ids: array, terms: list[np.ndarray], k: int):
        self.hashes, self.weights, self.ids, self.k = np.concatenate(hashes), np.concatenate(weights), ids, k
        self.ends = np.cumsum([len(t) for t in terms])
        self.terms = np.concatenate(terms)
        self.scores, self.docs = np.zeros((len(ids), k)), np.zeros((len(ids), k), np.int64)

    def ask(self, shard: _Shard, mean_length: float) -> None:
        ids, held, index = shard.index(self.hashes, mean_length)
        number = np.full(len(self.hashes), -1, np.int32)
        number[held] = np.arange(len(held))
        for start in range(0, len(self.ids), ASKED_AT_ONCE):
            asked = []
            for query in range(start, min(start + ASKED_AT_ONCE, len(self.ids))):
                terms = self.terms[self.ends[query - 1] if query else 0:self.ends[query]]
                asked.append((number[terms][number[terms] >= 0], self.weights[terms[number[terms] >= 0]]))
            for query, (scores, docs) in enumerate(index.best_of_each(asked, self.scores[start:start + ASKED_AT_ONCE, -1], self.k), start):
                if len(docs):
                    scores, docs = np.append(self.scores[query], scores), np.append(self.docs[query], ids[docs])
                    best = np.lexsort((docs, -scores))[:self.k]
                    self.scores[query], self.docs[query] = scores[best], docs[best]

    def best(self) -> Iterator[pd.DataFrame]:
        for start in range(0, len(self.ids), 10_000):
            scores, ids = self.scores[start:start + 10_000], np.array(self.ids[start:start + 10_000], np.int64)
            query, place = np.nonzero(scores)
            yield pd.DataFrame({"query_id": ids[query], "doc_id": self.docs[start + query, place], "score": scores[query, place]})


def search(docs: DataFrame, queries: DataFrame, n_docs: int, mean_length: float, k: int = TOP) -> DataFrame:
    """The k best documents of ``docs (doc_id, text)`` for each of ``queries (query_id, term, weight)`` by BM25.

    A term has the same weight in every query.  Returns ``query_id, rank, doc_id, score``; of equal scores the smaller
    id is first.  Documents without any of the terms are never results.  Rows that repeat an id are one document that
    scores by the best row for each term; rows without an id are left out.

    Terms are told apart by 64-bit hashes and numbered in their order.  Documents are dealt to tasks by their id and
    queries to blocks of about ``QUERY_BLOCK``; a task answers one block from its documents."""
    spark, shard_terms = docs.sparkSession, SHARD_TERMS
    queries = stage(queries, "queries")
    words = numbered(queries.groupBy("term").agg(F.max("weight").alias("weight"))
                     .select("term", "weight", F.xxhash64("term").alias("hash")), ["hash"])
    asked = stage(queries.join(words.select("term", F.col("position").cast("int").alias("number")), "term")
                  .groupBy(F.col("query_id").alias("id")).agg(F.array_sort(F.collect_set("number")).alias("terms")), "asked")
    chunk = F.array_sort(F.collect_list(F.struct("hash", "weight")))
    words = words.groupBy(F.expr(f"position div {_WORDS_A_ROW}").alias("id")).agg(chunk.alias("chunk")) \
        .select("id", F.col("chunk.hash").alias("hashes"), F.col("chunk.weight").alias("weights"))
    shards, blocks = max(1, math.ceil(n_docs * mean_length / shard_terms)), max(1, math.ceil(asked.count() / QUERY_BLOCK))
    tasks = min(shards, max(math.ceil(3 * spark.sparkContext.defaultParallelism / blocks), math.ceil(shards / TASK_SHARDS)))
    all_of = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    held = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("id"), "text")
    parts = [words.withColumn("task", all_of(tasks)).withColumn("block", all_of(blocks)),
             asked.withColumn("task", all_of(tasks)).withColumn("block", dealt(blocks)),
             held.withColumn("task", dealt(tasks)).withColumn("block", all_of(blocks))]
    words, asked, held = (part.withColumn("step", F.lit(step)) for step, part in enumerate(parts))
    rows = held.unionByName(asked, allowMissingColumns=True).unionByName(words, allowMissingColumns=True)

    def answered(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, weights, ids, terms = [], [], array("q"), []
        queries, shard, last = None, _Shard(), None
        for frame in frames:  # the vocabulary comes first, then the queries, then the documents
            for row in frame[frame["step"] == 0].itertuples():
                hashes.append(row.hashes)
                weights.append(row.weights)
            found = frame[frame["step"] == 1]
            ids.extend(found["id"].tolist())
            terms.extend(found["terms"])
            found = frame[frame["step"] == 2]
            if not len(found):
                continue
            if not ids:
                return
            if queries is None:
                queries, terms = _Queries(hashes, weights, ids, terms, k), []
            for doc_id, text in zip(found["id"].tolist(), found["text"]):
                if shard.words >= shard_terms and doc_id != last:
                    queries.ask(shard, mean_length)
                    shard = _Shard()
                shard.add(doc_id, text)
                last = doc_id
        if queries is not None:
            queries.ask(shard, mean_length)
            yield from queries.best()

    small_batches(spark)
    found = rows.repartitionById(tasks * blocks, F.col("block") * tasks + F.col("task")).sortWithinPartitions("step", "id") \
        .select("step", "id", "text", "terms", "hashes", "weights").mapInPandas(answered, "query_id long, doc_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")


def similar_documents(docs: DataFrame, texts: DataFrame, k: int = TOP) -> DataFrame:
    """The k documents most like each of ``texts (query_id, text)`` by all its terms; see ``search``.

    A text without terms gives no rows, as does an empty table."""
    frequencies = stage(document_frequencies(docs).where("df > 1 or term is null"), "frequencies")
    totals = frequencies.where("term is null").first()
    if totals is None or not totals["length"]:
        return docs.sparkSession.createDataFrame([], "query_id long, rank int, doc_id long, score double")
    queries = weighted_terms(texts, frequencies, totals["df"])
    return search(docs, queries, totals["df"], totals["length"] / totals["df"], k)
