"""The Merkle tree against one built in a single list, with small blocks so that many rounds are needed."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from edgetally.llm import merkle as M
from edgetally.llm.stages import stage


def H(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return H(*["-" if row[f] is None else f"{len(str(row[f]).encode())}:{row[f]}" for f in M.FIELDS])


def climb(nodes, paths):
    """The root of a list of nodes; adds to each path the siblings of its node."""
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            lo = i // 16 * 16
            for p in path:
                p += [*nodes[lo:i], *nodes[i + 1:lo + 16]]
        groups = {}
        for path, i in zip(paths, at):
            groups.setdefault(i // 16, []).extend(path)
        nodes = [H(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
        paths, at = list(groups.values()), list(groups)
    return nodes[0]


def brute_force(rows):
    sources = {}
    for row in rows:
        sources.setdefault(row["source"], []).append(row)
    subroots, paths, out = [], [], []
    for source in sorted(sources, key=lambda s: (s is not None, (s or "").encode())):
        held = sorted(((r["doc_id"] is not None, r["doc_id"] or 0, leaf(r)) for r in sources[source]))
        own = [[] for _ in held]
        subroots.append(climb([x[2] for x in held], [[p] for p in own]))
        paths.append(own)
        out += [(i if known else None, digest, subroots[-1], p) for (known, i, digest), p in zip(held, own)]
    root = climb(subroots, paths)
    return sorted(((i, digest, sub, root, H(*p)) for i, digest, sub, p in out), key=str)


def documents(spark, sizes):
    rows, at = [], 0
    for source, n in sizes.items():
        for i in range(n):
            rows.append((at * 7 % 10_007, source, None if i % 5 else "en", i, None if i % 11 == 3 else f"Text É {i}"))
            at += 1
    rows += [(None, "s1", None, None, None), (None, "s1", None, None, None), (5, "s1", "x", 1, ""), (5, "s1", "x", 1, "")]
    return spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")


@pytest.mark.parametrize("levels", [1, 3])
def test_equals_one_list(spark, levels):
    sizes = {None: 3, "s1": 300, "s0": 1, "é": 17, "z": 16} | {f"t{i}": 2 for i in range(20)}
    docs = documents(spark, sizes)
    held = stage(M.manifest(docs.withColumn("block", F.lit(1)), block_levels=levels), "manifest")
    found = M.verify(held, docs, block_levels=levels).cache()
    assert found.where("not verified or folded_root != root").count() == 0
    got = [(r.doc_id, r.leaf, r.subroot, r.root, H(*r.proof)) for r in found.collect()]
    assert sorted(got, key=str) == brute_force([r.asDict() for r in docs.collect()])


def test_changes_are_found(spark):
    docs = documents(spark, {"a": 40, "b": 1})
    held = stage(M.manifest(docs), "manifest")
    changed = docs.where("doc_id is null or doc_id != 7").withColumn("text", F.when(F.col("doc_id") == 14, "other").otherwise(F.col("text")))
    found = {r.doc_id: r for r in M.verify(held, changed).where("not verified").collect()}
    assert set(found) == {7, 14} and found[7].folded_root is None and found[14].folded_root != found[14].root


def test_empty_and_single(spark):
    none = documents(spark, {}).where("false")
    assert M.verify(stage(M.manifest(none), "manifest"), none).count() == 0
    one = documents(spark, {}).where("text is not null").limit(1)
    row = M.verify(stage(M.manifest(one), "manifest"), one).first()
    assert row.verified and row.root == row.subroot == row.leaf
