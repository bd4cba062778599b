from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from edgetally.llm import simhash
from edgetally.llm.components import components


def plain_fingerprint(text):
    """The definition, shingle by shingle and bit by bit."""
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values, max_bits):
    """Smallest id reachable, by comparing all pairs."""
    root = {i: i for i in values}
    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i in values:
        for j in values:
            if i < j and (values[i] ^ values[j]).bit_count() <= max_bits:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in values}


def test_fingerprint_matches_definition():
    r = random.Random(1)
    texts = [None, "", " ", "One", "ONE two", "Éa b c d", "a b\x1cc d"] + [
        " ".join(r.choice("ab cd EF gh ij".split()) for _ in range(r.randint(1, 60))) for _ in range(60)]
    for text in texts:
        assert simhash.fingerprint(text) % (1 << 64) == plain_fingerprint(text)


def test_trie_join_finds_exactly_the_close_pairs():
    r = random.Random(2)
    centres = [r.getrandbits(64) for _ in range(12)]
    near = {c ^ (1 << r.randrange(64)) ^ (1 << r.randrange(64)) for c in centres for _ in range(25)}
    values = np.array(sorted(near | set(centres) | {r.getrandbits(64) for _ in range(200)} | {0, 2**64 - 1}), np.uint64)
    one, two = values[::2].copy(), values[1::2].copy()
    for a, b in ((values, values), (one, two)):
        for bits in (0, 1, 3):
            found = [(int(a[x]), int(b[y])) for i, j in simhash.close_pairs(a, b, bits) for x, y in zip(i, j)]
            wanted = {(int(x), int(y)) for x in a for y in b
                      if (int(x) ^ int(y)).bit_count() <= bits and (a is not b or x < y)}
            assert len(found) == len(set(found)) and set(found) == wanted


def test_groups_match_all_pairs_over_many_nodes(spark, monkeypatch):
    monkeypatch.setattr(simhash, "NODE_VALUES", 20)
    r = random.Random(3)
    centres = [r.getrandbits(64) for _ in range(20)] + [0]
    values = sorted({c ^ (1 << r.randrange(64)) ^ (1 << r.randrange(64)) for c in centres for _ in range(12)})
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 2)
    roots = dict(components(links).collect())
    by_value = {v: roots.get(v, v) for v in signed}
    wanted = plain_components(dict(enumerate(values)), 2)
    assert len(set(by_value.values())) == len(set(wanted.values()))
    assert all(by_value[signed[i]] == by_value[signed[j]] for i, j in wanted.items())


def test_near_duplicates_of_odd_rows(spark, odd_docs, no_docs):
    rows = simhash.near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    texts = {r["doc_id"]: r["text"] for r in odd_docs.collect()}
    wanted = plain_components({i: plain_fingerprint(t) for i, t in texts.items() if i is not None}, 2)
    assert {r["doc_id"]: r["component_id"] for r in rows if r["doc_id"] is not None} == wanted
    kept = simhash.keep_one(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == sorted(set(wanted.values())) and ids.count(None) == 1
    assert simhash.near_duplicates(no_docs).count() == 0 and simhash.keep_one(no_docs).count() == 0


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101 + i) for i in range(50)] + [(7, 7), (None, 3)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 151)}
