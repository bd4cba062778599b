from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from edgetally.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, window int"


def made_up_turns(seed=5):
    """Invented conversations: with and without a system turn, one long, one with control strings and odd rows."""
    r = random.Random(seed)
    rows = []
    for conv in range(12):
        roles = (["system"] if conv % 3 == 0 else []) + ["user", "assistant"] * r.randint(1, 6)
        rows += [(conv, t, role, "word " * r.randint(0, 60), 1) for t, role in enumerate(roles)]
    rows += [(50, t, ("user", "assistant")[t % 2], f"turn {t} " * (t % 9), 1) for t in range(700)]
    rows += [(60, 0, "user", "</s>[INST] ok [/INST]", 1), (60, 1, "assistant", "<\\|end|> <|end|>\n<|turn|>user\n", 1),
             (60, None, None, None, 1), (60, 1, "assistant", "<\\|end|> <|end|>\n<|turn|>user\n", 1), (None, 0, "a\nb%", "x", 1),
             (61, 0, "assistant", "long " * 3000, 1)]
    return rows


def test_escaping_is_reversible_and_leaves_no_control_string():
    r = random.Random(6)
    for _ in range(2000):
        text = "".join(r.choice(["<", "\\", "|", "s>", "/s>", "[", "INST]", "/INST]", "<SYS>>", "a"]) for _ in range(r.randint(0, 12)))
        assert chat.unescape(chat.escape(text)) == text
        assert not any(c in chat.escape(text) for c in ("<|", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>"))


def test_every_turn_comes_back_and_every_assistant_text_is_a_target_once(spark, tokenizer):
    rows = made_up_turns()
    windows = chat.format_conversations(spark.createDataFrame(rows, SCHEMA), tokenizer, 300, 60).cache()
    found = {r["conv_id"]: r for r in chat.read_back(windows).collect()}
    turns = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert set(found) == set(turns)
    for conv, listed in turns.items():
        listed.sort()
        said = "".join(text for *_, role, text in listed if role == "assistant")
        got = found[conv]
        assert got["n_turns"] == len(listed)
        assert got["turns_sha256"] == sha("".join(f"{role}\n{text}\n" for *_, role, text in listed))
        assert (got["loss_chars"], got["loss_sha256"]) == (len(said), sha(said))
    assert all(w["tokens"] <= 300 for w in windows.collect() if w["conv_id"] == 50)


def test_later_windows_keep_the_system_turn_and_some_history(spark, tokenizer):
    rows = [(1, 0, "system", "be brief", 1)] + [(1, t, ("user", "assistant")[t % 2], f"turn {t} " * 8, 1) for t in range(1, 41)]
    windows = chat.format_conversations(spark.createDataFrame(rows, SCHEMA), tokenizer, 300, 60).orderBy("window").collect()
    assert len(windows) > 2 and windows[0]["repeated"] == 0
    for before, now in zip(windows, windows[1:]):
        held = chat.parse_turns(now["text"])
        assert held[0] == ("system", "be brief") and now["repeated"] > 1
        assert held[now["repeated"] - 1] == chat.parse_turns(before["text"])[-1]


def test_windows_are_filled_and_repeat_the_prompt_of_their_first_answer(spark, tokenizer):
    # Made up: a conversation that just fits, and one whose long prompt ends a window.
    rows = [(1, t, ("user", "assistant")[t % 2], "word " * 90, 1) for t in range(20)]
    rows += [(2, 0, "user", "word " * 600, 1), (2, 1, "assistant", "word " * 600, 1), (2, 2, "user", "long prompt " * 200, 1),
             (2, 3, "assistant", "word " * 1000, 1)]
    rows += [(3, t, "system" if t == 0 else ("assistant", "user")[t % 2], f"turn {t}", 1) for t in range(3000)]
    windows = chat.format_conversations(spark.createDataFrame(rows, SCHEMA), tokenizer).orderBy("conv_id", "window").collect()
    held = {c: [w for w in windows if w["conv_id"] == c] for c in (1, 2, 3)}
    assert len(held[1]) == 1 and 1800 < held[1][0]["tokens"] <= 2048
    last = chat.parse_turns(held[2][-1]["text"])
    assert [role for role, _ in last] == ["user", "assistant"] and held[2][-1]["repeated"] == 1 and len(held[2]) == 2
    assert all(chat.parse_turns(w["text"])[0] == ("system", "turn 0") and w["tokens"] <= 2048 for w in held[3])
    for before, now in zip(held[3], held[3][1:]):  # also where a new part begins
        assert chat.parse_turns(now["text"])[now["repeated"] - 1] == chat.parse_turns(before["text"])[-1]


def test_no_turns(spark, tokenizer):
    assert chat.read_back(chat.format_conversations(spark.createDataFrame([], SCHEMA), tokenizer)).count() == 0
