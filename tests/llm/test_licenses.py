from __future__ import annotations

import math
import random
import re

import pytest

from edgetally.llm import licenses


def grams(text):
    words = [w for w in re.split(r"[^\w]+|_", text.lower()) if w]
    return list(zip(words, words[1:]))


def stretches(text, name, notice):
    """The best stretch from each place of a text that holds a word pair of the notice."""
    held, known = grams(text), grams(notice)
    for start, gram in enumerate(held):
        if gram in known:
            tried = []
            for size in range(math.ceil(len(known) * 2 / 3 - 1e-9), int(len(known) * 3 / 2 + 1e-9) + 1):
                a, b = set(held[start:start + size]), set(known)
                tried.append((2 * len(a & b) / (len(a) + len(b)), -min(size, len(held) - start)))
            dice, size = max(tried)
            if dice >= 0.8:
                yield dice, start, start - size, name


def test_scan_matches_comparing_every_stretch_with_every_notice(spark, odd_docs, no_docs):
    r = random.Random(13)
    notices = [(k, n) for k, ns in licenses.NOTICES.items() for n in ns]
    rows = []
    for i in range(150):
        words = r.choice(notices)[1].split()
        for _ in range(r.randint(0, 2)):
            words[r.randrange(len(words))] = r.choice(["other", "the", "LICENSE"])
        rows.append((i, "\n".join(["Some first line.", " ".join(words), "and the end of it"] * r.randint(1, 2)), 1))
    docs = spark.createDataFrame(rows, "doc_id long, text string, line int")
    found = {(x["doc_id"], x["license"]): (x["line"], x["dice"]) for x in licenses.scan(docs, licenses.known_notices(spark)).collect()}
    wanted = {}
    for i, text, _ in rows:
        line_of = [at for at, line in enumerate(text.split("\n")) for _ in re.findall(r"\w+", line)]
        found_here = [m for name, notice in notices for m in stretches(text, name, notice)]
        for dice, start, end, name in found_here:
            closer = any(d > dice and n != name and s < end and start < e for d, s, e, n in found_here)
            if not closer and (dice, -line_of[start]) > wanted.get((i, name), (0, 0)):
                wanted[i, name] = dice, -line_of[start]
    assert len(wanted) > 50 and found.keys() == wanted.keys()
    assert all(found[k] == (-at, pytest.approx(dice)) for k, (dice, at) in wanted.items())
    assert licenses.scan(odd_docs, licenses.known_notices(spark)).count() == 0
    assert licenses.scan(no_docs, licenses.known_notices(spark)).count() == 0


def test_texts_wrapped_notices_and_notices_inside_a_line(spark):
    gpl3, mit = licenses.NOTICES["GPL-3.0"][0], licenses.TEXTS["MIT"]
    docs = spark.createDataFrame([
        (1, "A library.\n\n" + mit), (2, "Intro\n# Released under\n# the MIT License."),
        (3, "Released under the MIT License. See the LICENSE file for details."), (4, gpl3),
        (5, "Code.\n" + licenses.TEXTS["BSD-3-Clause"]), (6, gpl3 + "\nand\n" + licenses.NOTICES["GPL-2.0"][0]),
    ], "doc_id long, text string")
    found = {(x["doc_id"], x["license"], x["line"], x["dice"]) for x in licenses.scan(docs, licenses.known_notices(spark)).collect()}
    assert found == {(1, "MIT", 2, 1.0), (2, "MIT", 1, 1.0), (3, "MIT", 0, 1.0), (4, "GPL-3.0", 0, 1.0),
                     (5, "BSD-3-Clause", 1, 1.0), (6, "GPL-3.0", 0, 1.0), (6, "GPL-2.0", 2, 1.0)}
