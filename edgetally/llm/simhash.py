"""Near-duplicate documents by SimHash fingerprints a few bits apart.

The fingerprints of all documents form a binary trie.  Joining the trie with itself walks pairs of nodes
together, adds up the bits in which their paths differ, and gives up a pair once they are too many.  The trie is
cut into nodes of a bounded number of fingerprints; each pair of cut nodes near enough is one unit of work.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgetally.llm.components import components
from edgetally.llm.stages import small_batches, stage

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
NODE_VALUES = 16_384   # fingerprints in a cut node, up to MOST_NODES nodes; beyond that nodes grow
MOST_NODES = 2_000
FRONTIER = 1 << 18     # node pairs expanded at a time
BITS = 64


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit integer: a bit is set if it is set in over half the shingles' hashes.

    Words are runs of anything but ASCII white space, with A-Z in lower case; a text of fewer words is one
    shingle, and one without words has fingerprint zero."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    n = max(1, len(words) - shingle_words + 1)
    starts = [0, *(ends[: n - 1] + 1).tolist()]
    stops = ends[min(shingle_words, len(words)) - 1:].tolist()
    hashes = np.array([xxh64_intdigest(joined[i:j], HASH_SEED) for i, j in zip(starts, stops)], ">u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row's whole text."""
    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"],
                                "fingerprint": [fingerprint(t, shingle_words) for t in frame["text"]]})

    small_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(hashed, "doc_id long, fingerprint long")


def close_pairs(a: np.ndarray, b: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs of values at most ``max_bits`` bits apart, walking the tries of ``a`` and ``b`` together.

    Both hold sorted distinct unsigned 64-bit values.  If they are the same array, each pair comes once."""
    def zeros(values, depth):
        return np.concatenate([[0], np.cumsum((values >> np.uint64(BITS - 1 - depth)) & np.uint64(1) == 0)])

    if not len(a) or not len(b):
        return
    same, counts = a is b, {}
    stack = [(0, np.array([[0], [len(a)], [0], [len(b)], [max_bits]]))]
    while stack:
        depth, nodes = stack.pop()
        if nodes.shape[1] > FRONTIER:
            stack.append((depth, nodes[:, FRONTIER:]))
            nodes = nodes[:, :FRONTIER]
        sizes = (nodes[1] - nodes[0]) * (nodes[3] - nodes[2])
        few = (sizes <= 16) | (depth == BITS)
        if few.any():
            lo, _, blo, bhi, _ = nodes[:, few]
            pair = np.repeat(np.arange(len(lo)), sizes[few])
            place = np.arange(len(pair)) - np.repeat(np.cumsum(sizes[few]) - sizes[few], sizes[few])
            wide = (bhi - blo)[pair]
            i, j = lo[pair] + place // wide, blo[pair] + place % wide
            near = np.bitwise_count(a[i] ^ b[j]) <= max_bits
            near = near & (i < j) if same else near
            if near.any():
                yield i[near], j[near]
            nodes = nodes[:, ~few]
        if not nodes.shape[1]:
            continue
        if depth not in counts:
            counts[depth] = zeros(a, depth), zeros(b, depth)
        (za, zb), (alo, ahi, blo, bhi, left) = counts[depth], nodes
        amid, bmid = alo + za[ahi] - za[alo], blo + zb[bhi] - zb[blo]
        own = same & (alo == blo) & (ahi == bhi)  # such a node meets its other half once
        children = np.concatenate([
            np.stack([alo, amid, blo, bmid, left]), np.stack([amid, ahi, bmid, bhi, left]),
            np.stack([alo, amid, bmid, bhi, left - 1]),
            np.stack([amid, ahi, blo, bmid, np.where(own, -1, left - 1)])], axis=1)
        alive = (children[0] < children[1]) & (children[2] < children[3]) & (children[4] >= 0)
        if alive.any():
            stack.append((depth + 1, children[:, alive]))


def merge_roots(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Join the sets of each pair; ``root`` leads from every member to the smallest position of its set."""
    while True:
        a, b = root[i], root[j]
        apart = a != b
        if not apart.any():
            return
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (up := root[root]).tobytes() != root.tobytes():
            root[:] = up


def cut_trie(values: DataFrame, most: int) -> list[tuple[int, int]]:
    """Nodes ``(depth, prefix)`` that cover all fingerprints, each with at most ``most`` of them, in trie order.

    Only counts of prefixes reach the driver: 4,096 at first, then 16 for each node that is still too large."""
    cut, large, depth = [], [(0, 0)], 12
    while large:
        prefix = F.shiftrightunsigned("fingerprint", BITS - depth)
        found = values if large == [(0, 0)] else values.where(
            F.shiftrightunsigned("fingerprint", BITS - large[0][0]).isin([p for _, p in large]))
        counts = {p % (1 << depth): n for p, n in found.groupBy(prefix.alias("p")).count().collect()}
        keys = sorted(counts)
        sums = np.concatenate([[0], np.cumsum([counts[p] for p in keys])])
        todo, large = large, []
        while todo:
            d, p = todo.pop()
            lo, hi = bisect_left(keys, p << (depth - d)), bisect_left(keys, (p + 1) << (depth - d))
            if lo == hi:
                continue
            if sums[hi] - sums[lo] <= most:
                cut.append((d, p))
            elif d == depth:
                large.append((d, p))
            else:
                todo += [(d + 1, 2 * p), (d + 1, 2 * p + 1)]
        depth = min(depth + 4, BITS)
    return sorted(cut, key=lambda node: node[1] << (BITS - node[0]))


def near_links(values: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints at most ``max_bits`` apart, directly or over others.

    Each pair of cut nodes returns at most one link per fingerprint it holds, however many pairs are close."""
    n = values.count()
    cut = cut_trie(values, max(NODE_VALUES, n // MOST_NODES)) if n else []
    depths = np.array([d for d, _ in cut], np.int64)
    first = np.array([p << (BITS - d) for d, p in cut], np.uint64)
    partners = []
    for i in range(len(cut)):
        shared = np.minimum(depths, depths[i])
        apart = (first ^ first[i]) >> np.minimum(BITS - shared, 63).astype(np.uint64)
        apart[shared == 0] = 0
        partners.append(np.flatnonzero(np.bitwise_count(apart) <= max_bits))

    def dealt(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            held = frame["fingerprint"].to_numpy(np.int64)
            node = np.searchsorted(first, held.view(np.uint64), "right") - 1
            for own in np.unique(node):
                mine, other = held[node == own], partners[own]
                yield pd.DataFrame({"low": np.minimum(other, own), "high": np.maximum(other, own), "own": own,
                                    "held": mine.tobytes()})

    def joined(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        low, high = key
        sides = [np.sort(np.frombuffer(b"".join(frame.loc[frame["own"] == k, "held"]), np.uint64))
                 for k in dict.fromkeys((low, high))]
        a, b = sides[0], sides[-1]
        every = np.concatenate(sides)
        root, shift = np.arange(len(every)), len(every) - len(b)
        for i, j in close_pairs(a, b, max_bits):
            merge_roots(root, i, j + shift)
        linked = np.flatnonzero(root != np.arange(len(every)))
        return pd.DataFrame({"a": every[linked].view(np.int64), "b": every[root[linked]].view(np.int64)})

    return (values.select("fingerprint").mapInPandas(dealt, "low int, high int, own int, held binary")
            .groupBy("low", "high").applyInPandas(joined, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` per row of ``docs (doc_id, text)``; other columns are ignored.

    Documents link when their fingerprints differ in at most ``max_bits`` bits; ``component_id`` is the smallest
    id reachable over links.  Texts that are null, empty or only white space have fingerprint zero and link like
    any other.  A repeated row comes back as often as it came.  A row without an id takes part in links and gets
    its component's smallest id, or null if there is none.  An empty table gives an empty result."""
    hashed = stage(fingerprints(docs, shingle_words), "fingerprints")
    groups = stage(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "groups")
    roots = stage(components(near_links(groups, max_bits)), "roots")
    rooted = groups.join(roots, groups["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return hashed.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each component the document with the smallest id stays.

    Rows that repeat an id are one document, of which one row stays.  Rows without an id all stay."""
    found = near_duplicates(docs, shingle_words, max_bits).where("doc_id is not null")
    decided = stage(found.groupBy("doc_id").agg(F.count("*").alias("rows_of_id"), F.min("component_id").alias("kept_id")),
                    "decided")
    # The list of copies grows with the corpus, so it is merged with the documents at every size, never broadcast.
    gone = decided.where("doc_id != kept_id").select(F.col("doc_id").alias("gone_id")).hint("merge")
    kept = docs.join(gone, docs["doc_id"] == gone["gone_id"], "left_anti")
    repeated = decided.where("doc_id = kept_id and rows_of_id > 1").select(F.col("doc_id").alias("repeated_id"))
    if repeated.isEmpty():
        return kept
    again = kept.join(repeated, kept["doc_id"] == repeated["repeated_id"], "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, kept["doc_id"] == repeated["repeated_id"], "left_anti").unionByName(again)
