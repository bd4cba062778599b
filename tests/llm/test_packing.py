from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from edgetally.llm.packing import pack_documents, plan_slots
from edgetally.llm.tokens import TextEncoder


def best_fit(histogram, capacity):
    """Best-fit decreasing, one piece at a time."""
    rooms = []
    for length in sorted((k for k, n in histogram.items() for _ in range(n)), reverse=True):
        fits = [i for i, room in enumerate(rooms) if room >= length]
        if fits:
            rooms[min(fits, key=lambda i: rooms[i])] -= length
        else:
            rooms.append(capacity - length)
    return len(rooms)


def test_plan_uses_as_many_sequences_as_best_fit_and_leaves_no_gap():
    for seed in range(150):
        r = random.Random(seed)
        capacity = r.choice([5, 10, 37, 100])
        histogram = {r.randint(1, capacity): r.randint(1, 50) for _ in range(r.randint(0, 12))}
        held, places = defaultdict(list), defaultdict(list)
        for length, first, past, sequence, each, offset in plan_slots(histogram, capacity):
            for k in range(first, past):
                held[sequence + (k - first) // each].append((offset + (k - first) % each * length, length))
                places[length].append(k)
        assert {k: sorted(v) for k, v in places.items()} == {k: list(range(n)) for k, n in histogram.items()}
        assert len(held) == best_fit(histogram, capacity)
        for slots in held.values():
            end = 0
            for offset, length in sorted(slots):
                assert offset == end
                end += length
            assert end <= capacity


def test_encoder_gives_the_ids_of_the_whole_text(tokenizer):
    plain, memo = Tokenizer.from_file(tokenizer), TextEncoder(tokenizer, memo_pieces=50)
    r = random.Random(4)
    parts = [" ", "  ", "\n", "\t", " ", "　", "word", "Don't", "'s", "é", "ß,", "12", "½", "中文", "x.", "-", "\x1c", "🙂"]
    for _ in range(400):
        text = "".join(r.choice(parts) for _ in range(r.randint(0, 20)))
        assert np.frombuffer(memo.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_packs_whole_documents(spark, odd_docs, no_docs, tokenizer):
    plain = Tokenizer.from_file(tokenizer)
    rows = pack_documents(odd_docs.repartition(3), tokenizer, 64).collect()
    wanted = []
    for doc in odd_docs.collect():
        ids = np.array(plain.encode(doc["text"] or "", add_special_tokens=False).ids + [2], "<u4")
        first = (len(ids) - 1) % 64 + 1
        cuts = [0, *range(first, len(ids) + 1, 64)]
        wanted += [(doc["doc_id"], k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    key = lambda row: tuple(-1 if x is None else x for x in row)
    assert sorted((tuple(r)[:5] for r in rows), key=key) == sorted(wanted, key=key)
    held = defaultdict(list)
    for r in rows:
        held[r["sequence_id"]].append((r["offset"], r["length"]))
    for slots in held.values():
        ends = np.cumsum([n for _, n in sorted(slots)])
        assert [o for o, _ in sorted(slots)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert pack_documents(no_docs, tokenizer).count() == 0
