"""Format conversations as training windows of a token budget, with a loss mask over assistant texts.

Running sums of the turns' tokens choose where windows begin, so no turn is cut, and texts are shuffled once.  A
conversation of any length is worked on in parts.  Each window starts with the conversation's system turn and repeats a limited history; repeated
turns are context only, so each assistant text is a target once.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Callable, Iterator
from typing import NamedTuple
from urllib.parse import quote, unquote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgetally.llm.stages import small_batches
from edgetally.llm.tokens import with_encoder

WINDOW_TOKENS = 2048
HISTORY_TOKENS = 256
TURNS_A_PART = 1024
TURNS_BEFORE = 32  # of the part before, as history
TURN, END = "<|turn|>", "<|end|>\n"
# Strings by which common chat templates steer a model; inside texts a backslash after the first character disarms them.
_CONTROL = r"(?:\||/?s>|<SYS>>|</SYS>>|/?INST\])"
_PLAIN, _ESCAPED = re.compile(rf"([<\[]\\*)(?={_CONTROL})"), re.compile(rf"([<\[]\\*)\\(?={_CONTROL})")
_TURN = re.compile(r"<\|turn\|>(.*)\n((?s:.*?))<\|end\|>\n")


def escape(text: str) -> str:
    """A text in which no control string is left; ``unescape`` gives back the original."""
    return _PLAIN.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def format_turns(turns: list[tuple[str | None, str | None, bool]]) -> tuple[str, list[int]]:
    """The text of a window and its loss spans as flat character offsets ``[start, end, start, end, ...]``.

    Each turn is ``(role, text, is_target)``."""
    parts, spans, at = [], [], 0
    for role, text, target in turns:
        head, body = f"{TURN}{quote(role or '', safe=' ')}\n", escape(text or "")
        if target:
            spans += [at + len(head), at + len(head) + len(body)]
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def parse_turns(text: str) -> list[tuple[str, str]]:
    """``(role, text)`` of every turn in a formatted window."""
    return [(unquote(role), unescape(body)) for role, body in _TURN.findall(text)]


def _in_parts(turns: DataFrame) -> DataFrame:
    """The turns of each ``part`` of a conversation, with what its windows need from before.

    ``kind`` is 2 for a part's own turns and 1 for the last ones of the part before.  Later parts also get a row of
    kind 0: the conversation's system turn, or nulls if it has none."""
    number = F.coalesce(F.col("turn").cast("int"), F.lit(0))
    turns = turns.select(F.col("conv_id").cast("long"), F.coalesce(F.col("conv_id").cast("long"), F.lit(-(1 << 62))).alias("conv_key"),
                         F.floor(number / TURNS_A_PART).alias("part"), F.lit(2).alias("kind"), number.alias("number"),
                         F.col("turn").isNotNull().alias("numbered"), F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                         F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    last = F.pmod("number", F.lit(TURNS_A_PART)) >= TURNS_A_PART - TURNS_BEFORE
    before = turns.where(last).withColumn("part", F.col("part") + 1).withColumn("kind", F.lit(1))
    long = turns.groupBy("conv_key").agg(F.collect_set("part").alias("parts"), F.min(F.struct("number", "numbered", "role")).alias("first")) \
        .where(F.size("parts") > 1)
    system = turns.where("role = 'system'").join(long, "conv_key").where(F.struct("number", "numbered", "role") == F.col("first")) \
        .groupBy("conv_key").agg(F.min("text").alias("text"))
    heads = long.join(system, "conv_key", "left").select(
        "conv_key", F.explode(F.filter("parts", lambda p: p > F.array_min("parts"))).alias("part"), F.lit(0).alias("kind"),
        F.when(F.col("text").isNotNull(), "system").alias("role"), "text")
    return turns.unionByName(before).unionByName(heads, allowMissingColumns=True)


class _Turn(NamedTuple):
    role: str
    text: str
    tokens: int


class _Filler:
    """Fills the windows of one part of a conversation, turn by turn."""

    def __init__(self, window_tokens: int, history_tokens: int):
        self.budget, self.history = window_tokens, history_tokens
        self.system: _Turn | None = None
        self.first = True  # the next turn is the conversation's first
        self.recent: deque[_Turn] = deque()
        self.repeated: list[_Turn] = []
        self.own: list[_Turn] = []
        self.tokens = 0

    def remember(self, turn: _Turn) -> None:
        """Keep a turn as history, and forget those that no window could still repeat."""
        self.recent.append(turn)
        held = sum(t.tokens for t in self.recent)
        while held - self.recent[0].tokens >= self.budget:
            held -= self.recent.popleft().tokens

    def _begin(self, turn: _Turn) -> None:
        """Start a window at a turn: the system turn, the turn before, and more history as far as both budgets go."""
        head = [self.system] if self.system else []
        room = self.budget - turn.tokens - sum(t.tokens for t in head)
        history, used = [], 0
        for past in reversed(self.recent):
            used += past.tokens
            if used > room or (history and used > self.history):
                break
            history.insert(0, past)
        self.repeated, self.own = head + history, []
        self.tokens = sum(t.tokens for t in self.repeated)

    def add(self, turn: _Turn) -> tuple[str, list[int], int, int] | None:
        """Add a turn; returns the window before if the turn no longer fits there."""
        done = None
        if self.own and self.tokens + turn.tokens > self.budget:
            done = self.window()
        if done or not self.own:
            self._begin(turn)
        self.own.append(turn)
        self.tokens += turn.tokens
        if self.first and turn.role == "system":
            self.system = turn
        else:
            self.remember(turn)
        self.first = False
        return done

    def window(self) -> tuple[str, list[int], int, int] | None:
        """``text, loss, repeated, tokens`` of the window being filled."""
        if not self.own:
            return None
        turns = [(t.role, t.text, False) for t in self.repeated] + [(t.role, t.text, t.role == "assistant") for t in self.own]
        return *format_turns(turns), len(self.repeated), self.tokens


def format_conversations(turns: DataFrame, tokenizer: str, window_tokens: int = WINDOW_TOKENS,
                         history_tokens: int = HISTORY_TOKENS) -> DataFrame:
    """Windows of ``turns (conv_id, turn, role, text)``: ``conv_id, window, text, loss, repeated, tokens``.

    A window takes turns until the next one would exceed the budget.  It begins with the system turn, the turn before
    its first own one if there is room, and more history up to ``history_tokens``.  ``loss`` holds the character
    offsets of the masked-in assistant texts, ``repeated`` the number of turns at the start that earlier windows hold
    too.  Windows of a conversation are in order, with gaps in their numbers.

    Conversations of more than ``TURNS_A_PART`` turn numbers are worked on in parts, and each part begins a window.
    Turns go by turn number (null counts as 0 and comes before it), then role and text; repeated rows are turns of
    their own, a null text is empty, a null role is the empty role, and a null ``conv_id`` is a conversation.  A window
    exceeds the budget only where the system turn and a single turn do.  An empty table gives no windows."""
    def filled(encode: Callable[[str | None], bytes], frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, conv_id, number, filler, rows = None, None, 0, None, []

        def note(window: tuple[str, list[int], int, int] | None) -> None:
            nonlocal number
            if window:
                rows.append((conv_id, (now[1] << 32) + number, *window))
                number += 1

        def taken() -> pd.DataFrame:
            frame = pd.DataFrame(rows, columns=["conv_id", "window", "text", "loss", "repeated", "tokens"]).astype({"conv_id": "Int64"})
            rows.clear()
            return frame

        for frame in frames:
            for key, part, kind, role, text in zip(*(frame[c].tolist() for c in ("conv_key", "part", "kind", "role", "text"))):
                if (key, part) != now:
                    if filler:
                        note(filler.window())
                    now, number, filler = (key, part), 0, _Filler(window_tokens, history_tokens)
                    conv_id = None if key == -(1 << 62) else key
                if kind < 2:
                    filler.first = False
                if role is None:
                    continue
                turn = _Turn(role, text, len(encode(text)) // 4 + 4)  # and the turn's marks
                if kind == 0:
                    filler.system = turn
                elif kind == 1:
                    filler.remember(turn)
                else:
                    note(filler.add(turn))
            yield taken()
        if filler:
            note(filler.window())
            yield taken()

    small_batches(turns.sparkSession)
    parts = _in_parts(turns).repartition("conv_key", "part").sortWithinPartitions(
        "conv_key", "part", "kind", "number", "numbered", "role", "text")
    return parts.select("conv_key", "part", "kind", "role", "text").mapInPandas(
        with_encoder(tokenizer, filled), "conv_id long, window long, text string, loss array<long>, repeated int, tokens long")


def read_back(windows: DataFrame) -> DataFrame:
    """Digests of each conversation, read from its formatted windows.

    ``n_turns`` and ``turns_sha256`` (role, newline, text, newline of each turn) cover every turn once; ``loss_chars``
    and ``loss_sha256`` all text under the loss mask, unescaped; ``formatted_chars`` is the length of the windows.
    Windows are read in order, one batch at a time, so a long conversation is never held as a whole."""
    def digested(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, sums = None, None

        def done() -> pd.DataFrame:
            key, n, turns, chars, loss, size = sums
            return pd.DataFrame({"conv_id": pd.array([key], "Int64"), "n_turns": n, "turns_sha256": turns.hexdigest(),
                                 "loss_chars": chars, "loss_sha256": loss.hexdigest(), "formatted_chars": size})

        for frame in frames:
            for row in frame.itertuples():
                if sums is None or row.conv_key != now:
                    if sums:
                        yield done()
                    key = None if pd.isna(row.conv_id) else int(row.conv_id)
                    now, sums = row.conv_key, [key, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in parse_turns(row.text)[row.repeated:]:
                    sums[1] += 1
                    sums[2].update(f"{role}\n{text}\n".encode())
                for start, end in zip(row.loss[::2], row.loss[1::2]):
                    text = unescape(row.text[start:end])
                    sums[3] += len(text)
                    sums[4].update(text.encode())
                sums[5] += len(row.text)
        if sums:
            yield done()

    keyed = windows.withColumn("conv_key", F.coalesce("conv_id", F.lit(-(1 << 62))))
    return keyed.repartition("conv_key").sortWithinPartitions("conv_key", "window").mapInPandas(
        digested, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
