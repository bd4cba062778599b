"""Token id files: adaptive context-mixing range coding in independently reset, checksummed blocks.

A file is a Parquet file whose rows are blocks.  A block holds whole documents, a header with their ids and lengths,
a checksum, and the ids' code.  The coder runs many lanes of a block in step.  For each lane, the id last seen after
the two ids before (order 2), the id last seen after the one before (order 1) and the frequencies so far (order 0)
each predict the next id; how often each of them was right lately, given their agreement and record, sets their
shares of the interval that the range coder divides.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgetally.llm.stages import small_batches
from edgetally.llm.tokens import END_ID, bulk_encoder

TEXT_AT_ONCE = 20_000_000  # characters to encode together: the more, the fewer pieces are new
BLOCK_IDS = 1 << 21
LANES = 8192
IDS = 1 << 16          # ids must be below
SHARE_BITS, FREQUENCY_BITS = 10, 18
_MAGIC = b"TOKB"
_HEAD = struct.Struct("<4sIIII")
_WORD = np.uint64(32)
_LOW = np.uint64(0xFFFFFFFF)


class _Model:
    """What encoder and decoder both know before each step.

    The tables of orders 1 and 2 hold, for each context, four times the id last seen plus how often in a row (3 at
    most) it was right."""

    def __init__(self, lanes: int):
        self.one, self.two = np.zeros(IDS, np.int32), np.zeros(IDS << 2, np.int32)
        self.last, self.before = np.zeros(lanes, np.intp), np.zeros(lanes, np.intp)
        self.hits = np.tile([1.0, 1.0, 6.0], (32, 1))
        self.counts, self.fresh, self.steps = np.zeros(IDS, np.int64), [], 0
        self._spread()
        self._divide()

    def _spread(self) -> None:
        """Order-0 frequencies: one for every id, the rest by what was seen."""
        total, rest = self.counts.sum(), (1 << FREQUENCY_BITS) - IDS
        frequency = 1 + (self.counts * rest // total if total else np.full(IDS, rest // IDS))
        self.below = (np.cumsum(frequency) - frequency).astype(np.int32)
        self.frequency = frequency.astype(np.int32)

    def _divide(self) -> None:
        share = self.hits / self.hits.sum(1, keepdims=True)
        self.shares = 1 + (share[:, :2].T * ((1 << SHARE_BITS) - 3)).astype(np.int32)  # none may be empty

    def predict(self) -> None:
        self.context = (self.before * 40503 + self.last * 30011) & ((IDS << 2) - 1)
        self.held_two, self.held_one = self.two.take(self.context), self.one.take(self.last)
        self.by_two, self.by_one = self.held_two >> 2, self.held_one >> 2
        self.state = (((self.held_two & 3) * 4 + (self.held_one & 3)) * 2 + (self.by_two == self.by_one)).astype(np.intp)
        self.share_two, self.share_one = (share.take(self.state) for share in self.shares)
        self.share_zero = (1 << SHARE_BITS) - self.share_two - self.share_one

    def learn(self, ids: np.ndarray) -> None:
        hit_two, hit_one = ids == self.by_two, ids == self.by_one
        fresh = ids << 2
        self.two[self.context] = np.where(hit_two, np.minimum(self.held_two + 1, fresh | 3), fresh)
        self.one[self.last] = np.where(hit_one, np.minimum(self.held_one + 1, fresh | 3), fresh)
        if self.steps < 16 or self.steps % 4 == 0:  # later on, one step in four tells enough
            outcome = np.where(hit_two, 0, 2 - hit_one)
            self.hits = self.hits * 0.95 + np.bincount(self.state * 3 + outcome, minlength=96).reshape(32, 3)
            self._divide()
        self.before, self.last = self.last, ids.astype(np.intp)
        self.fresh.append(ids)
        self.steps += 1
        if self.steps & (self.steps - 1) == 0 or self.steps % 16 == 0:
            self.counts += np.bincount(np.concatenate(self.fresh), minlength=IDS)
            self.fresh = []
            self._spread()

    def keep(self, lanes: int) -> None:
        """From the step on that only the first lanes take part in."""
        self.last, self.before = self.last[:lanes], self.before[:lanes]


def _layout(n: int) -> tuple[int, int]:
    """Lanes and steps of a block of n ids; only the last step may leave lanes out."""
    lanes = max(1, min(LANES, n // 64))
    return lanes, -(-n // lanes)


def _narrow(low, size, part, start, width):
    """Take the part ``[start, start + width)`` of each lane's interval; lanes below 32 bits then give up a word."""
    low, size = low + part * start, part * width
    short = size <= _LOW
    size = np.where(short, np.minimum(size, (_LOW + np.uint64(1)) - (low & _LOW)), size)
    return low, size, short


def encode_ids(ids: np.ndarray) -> bytes:
    """The code of a block's ids, which must be below 65,536."""
    n = len(ids)
    if not n:
        return b""
    lanes, steps = _layout(n)
    spare = np.zeros(lanes * steps, np.int32)
    # Lane i holds a run of neighbouring ids; lanes that are one shorter come last.
    longer = n - lanes * (steps - 1)
    spare.reshape(lanes, steps)[:longer] = ids[:longer * steps].reshape(longer, steps)
    spare.reshape(lanes, steps)[longer:, :steps - 1] = ids[longer * steps:].reshape(lanes - longer, steps - 1)
    by_step = np.ascontiguousarray(spare.reshape(lanes, steps).T)
    model, shift = _Model(lanes), np.uint64(SHARE_BITS + FREQUENCY_BITS)
    low, size = np.zeros(lanes, np.uint64), np.full(lanes, ~np.uint64(0))
    words, filled, order = np.zeros((lanes, steps + 2), np.uint32), np.zeros(lanes, np.int64), []
    for step in range(steps):
        if step == steps - 1 and longer < lanes:
            model.keep(longer)
        now = by_step[step, :len(model.last)]
        model.predict()
        two, one, zero = model.share_two, model.share_one, model.share_zero
        is_two, is_one = now == model.by_two, now == model.by_one
        start = np.where(is_two, 0, np.where(is_one, two << FREQUENCY_BITS,
                                             ((two + one) << FREQUENCY_BITS) + zero * model.below.take(now)))
        width = np.where(is_two, two << FREQUENCY_BITS, np.where(is_one, one << FREQUENCY_BITS, zero * model.frequency.take(now)))
        k = len(now)
        low[:k], size[:k], short = _narrow(low[:k], size[:k], size[:k] >> shift, start.astype(np.uint64), width.astype(np.uint64))
        at = np.flatnonzero(short)
        words[at, filled[at]] = low[at] >> _WORD
        order.append((at, filled[at] + 2))
        filled[at] += 1
        low[at], size[at] = (low[at] & _LOW) << _WORD, size[at] << _WORD
        model.learn(now)
    every = np.arange(lanes)
    words[every, filled], words[every, filled + 1] = low >> _WORD, low & _LOW
    # In the order in which the decoder asks for them.
    lane, place = (np.concatenate(x) for x in zip(*order))
    return np.concatenate([words[:, 0], words[:, 1], words[lane, place]]).astype("<u4").tobytes()


def decode_ids(code: bytes, n: int) -> np.ndarray:
    """The n ids of a block."""
    if not n:
        return np.zeros(0, np.int32)
    lanes, steps = _layout(n)
    longer = n - lanes * (steps - 1)
    words = np.frombuffer(code, "<u4").astype(np.uint64)
    window, at = (words[:lanes] << _WORD) | words[lanes:2 * lanes], 2 * lanes
    model, shift = _Model(lanes), np.uint64(SHARE_BITS + FREQUENCY_BITS)
    low, size = np.zeros(lanes, np.uint64), np.full(lanes, ~np.uint64(0))
    out, known, symbols = np.zeros((steps, lanes), np.int32), None, None
    for step in range(steps):
        if step == steps - 1 and longer < lanes:
            model.keep(longer)
        k = len(model.last)
        model.predict()
        if known is not model.frequency:
            known, symbols = model.frequency, np.repeat(np.arange(IDS, dtype=np.uint16), model.frequency)
        two, one, zero = model.share_two, model.share_one, model.share_zero
        part = size[:k] >> shift
        value = ((window[:k] - low[:k]) // part).astype(np.int32)
        rest = value - ((two + one) << FREQUENCY_BITS)
        is_two, coded = value < two << FREQUENCY_BITS, rest >= 0
        now = np.where(coded, symbols.take(rest // zero, mode="clip"), np.where(is_two, model.by_two, model.by_one))
        start = np.where(is_two, 0, two << FREQUENCY_BITS)
        width = np.where(is_two, two, one) << FREQUENCY_BITS
        start = np.where(coded, ((two + one) << FREQUENCY_BITS) + zero * model.below.take(now), start)
        width = np.where(coded, zero * model.frequency.take(now), width)
        low[:k], size[:k], short = _narrow(low[:k], size[:k], part, start.astype(np.uint64), width.astype(np.uint64))
        moved = np.flatnonzero(short)
        window[moved] = ((window[moved] & _LOW) << _WORD) | words[at:at + len(moved)]
        at += len(moved)
        low[moved], size[moved] = (low[moved] & _LOW) << _WORD, size[moved] << _WORD
        out[step, :k] = now
        model.learn(now)
    by_lane = out.T
    return np.concatenate([by_lane[:longer].ravel(), by_lane[longer:, :steps - 1].ravel()])


def write_block(doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """Whole documents as one block that can be read on its own."""
    index = zlib.compress(doc_ids.astype("<i8").tobytes() + lengths.astype("<u4").tobytes())
    check = zlib.crc32(ids.astype("<u4").tobytes())
    return _HEAD.pack(_MAGIC, len(doc_ids), len(index), len(ids), check) + index + encode_ids(ids)


def read_block(block: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``doc_ids, lengths, ids`` of a block; raises ValueError if it is damaged."""
    magic, docs, size, n, check = _HEAD.unpack_from(block)
    if magic != _MAGIC:
        raise ValueError("not a block of token ids")
    index = zlib.decompress(block[_HEAD.size:_HEAD.size + size])
    ids = decode_ids(block[_HEAD.size + size:], n).astype("<u4")
    if zlib.crc32(ids.tobytes()) != check:
        raise ValueError("checksum of a block of token ids does not match")
    return np.frombuffer(index, "<i8", docs), np.frombuffer(index, "<u4", docs, 8 * docs), ids


def _gathered(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Frames put together until they hold enough text to encode at once."""
    held, size = [], 0
    for frame in frames:
        held.append(frame)
        size += sum(map(len, filter(None, frame["text"])))
        if size >= TEXT_AT_ONCE:
            yield pd.concat(held)
            held, size = [], 0
    if held:
        yield pd.concat(held)


def write_token_files(docs: DataFrame, tokenizer: str, path: str, block_ids: int = BLOCK_IDS) -> None:
    """Write the ids of every text of ``docs (doc_id, text)``, each with an end id, in ascending order of ids.

    A null or empty text is the end id alone.  Rows that repeat an id follow each other; rows without an id are
    refused with an error, as files name documents by id.  An empty table gives files without blocks."""
    def blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, start = bulk_encoder(tokenizer), 0
        names, lengths, ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, "<u4")

        def closed(docs: int, size: int) -> pd.DataFrame:
            return pd.DataFrame({"first_doc": names[:1], "start": start, "n_ids": size,
                                 "block": [write_block(names[:docs], lengths[:docs], ids[:size])]})

        for frame in _gathered(frames):
            more, sizes = encoder.encode(frame["text"])
            ids = np.concatenate([ids, np.insert(more, np.cumsum(sizes), END_ID)])
            names, lengths = np.concatenate([names, frame["doc_id"]]), np.concatenate([lengths, sizes + 1])
            while len(ids) >= block_ids:
                docs = int(np.searchsorted(np.cumsum(lengths), block_ids)) + 1
                size = int(lengths[:docs].sum())
                yield closed(docs, size)
                names, lengths, ids, start = names[docs:], lengths[docs:], ids[size:], start + size
        if len(names):
            yield closed(len(names), len(ids))

    small_batches(docs.sparkSession)
    part = F.spark_partition_id()
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.raise_error(F.lit("a document without an id")).cast("long"))
                       .alias("doc_id"), "text")
    (docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInPandas(blocks, "first_doc long, start long, n_ids long, block binary")
     .select(part.alias("part"), "*").write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The blocks of token files with ``start`` counted from the first id of all files."""
    blocks = spark.read.schema("part int, first_doc long, start long, n_ids long, block binary").parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")) \
        .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return blocks.join(F.broadcast(parts), "part").withColumn("start", F.col("base") + F.col("start")).drop("base")


def documents_in(blocks: DataFrame) -> DataFrame:
    """Decode blocks: ``doc_id, start, n_tokens, ids_crc32`` of each document; damaged blocks raise an error."""
    def listed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start, block in zip(frame["start"], frame["block"]):
                names, lengths, ids = read_block(block)
                ends = np.cumsum(lengths.astype(np.int64))
                data = memoryview(ids.tobytes())
                yield pd.DataFrame({"doc_id": names, "start": start + ends - lengths, "n_tokens": lengths.astype(np.int64),
                                    "ids_crc32": [zlib.crc32(data[4 * (e - n):4 * e]) for e, n in zip(ends.tolist(), lengths.tolist())]})

    return blocks.select("start", "block").mapInPandas(listed, "doc_id long, start long, n_tokens long, ids_crc32 long")
