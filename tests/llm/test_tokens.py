from __future__ import annotations

import random

from tokenizers import Tokenizer

from edgetally.llm.tokens import BulkEncoder

# Made up for the test: white space of all kinds, marks, scripts and control strings that may stand side by side.
PARTS = [" ", "  ", "\n", "\r\n", "\t", "\x0b", "\x1c", "\x7f", "\x85", "\xa0", " ", "　", "​", "́", "word", "Don't",
         "'sound", "é", "ß,", "×", "a÷b", "12", "½", "中文", "x.", "-", "“q”", "🙂", "</s>", "word" * 20]


def test_bulk_encoder_gives_the_ids_of_each_whole_text(tokenizer):
    plain, r = Tokenizer.from_file(tokenizer), random.Random(5)
    plain.encode_special_tokens = True
    for memo_pieces in (40, 10_000):
        bulk = BulkEncoder(tokenizer, memo_pieces)
        for _ in range(300):
            texts = [r.choice([None, "", *["".join(r.choices(PARTS, k=r.randint(1, 20))) for _ in range(4)]]) for _ in range(r.randint(0, 9))]
            ids, sizes = bulk.encode(texts)
            wanted = [plain.encode(text or "", add_special_tokens=False).ids for text in texts]
            assert sizes.tolist() == [len(w) for w in wanted] and ids.tolist() == sum(wanted, [])


def test_bulk_encoder_hands_each_word_to_the_tokenizer_once(tokenizer, monkeypatch):
    bulk, handed = BulkEncoder(tokenizer), []
    encode_words = bulk._encode_words
    monkeypatch.setattr(bulk, "_encode_words", lambda words: handed.extend(words) or encode_words(words))
    for _ in range(3):
        bulk.encode(["some words, some more words.\n"] * 50 + ["and more, some"])
    assert sorted(handed) == [b" more", b" some", b" words"]
