"""Pack documents into as few sequences of a fixed number of tokens as best-fit finds.

Best-fit decreasing only looks at lengths, so it runs over the histogram of lengths: its work and its plan have a
size bound that depends on the sequence length, not on the number of documents.  The plan is a list of runs of
equal slots; the n-th piece of a length takes the n-th slot of that length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgetally.llm.stages import small_batches, stage
from edgetally.llm.tokens import END_ID, with_encoder

SEQUENCE_TOKENS = 1024
RUN = "length long, first long, past long, sequence long, per_sequence long, offset long"


def plan_slots(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over ``length: pieces``.

    Returns runs ``(length, first, past, sequence, per_sequence, offset)``: pieces ``first`` to ``past`` (exclusive)
    of a length go to sequences from ``sequence`` on, ``per_sequence`` to each, from ``offset`` in it.

    Best-fit keeps filling the fullest sequence that still has room, which after a piece is the same one, so each
    sequence takes as many pieces of the length at hand as fit."""
    runs, sequences = [], 0
    open_: dict[int, list[tuple[int, int]]] = {}  # room left -> (first sequence, how many)
    rooms: list[int] = []

    def add(room, first, n):
        if room and n:
            if room not in open_:
                open_[room] = []
                insort(rooms, room)
            open_[room].append((first, n))

    for length in sorted((k for k in histogram if k > 0), reverse=True):
        placed, count = 0, histogram[length]
        while placed < count:
            at = bisect_left(rooms, length)
            room = rooms[at] if at < len(rooms) else capacity
            each = room // length
            if at < len(rooms):
                first, n = open_[room].pop()
                if not open_[room]:
                    del open_[room], rooms[at]
            else:
                first, n = sequences, -(-(count - placed) // each)
                sequences += n
            full = min(n, (count - placed) // each)
            if full:
                runs.append((length, placed, placed + full * each, first, each, capacity - room))
                placed += full * each
                add(room - each * length, first, full)
            if full < n and placed < count:  # the last pieces of this length fill one sequence in part
                rest = count - placed
                runs.append((length, placed, count, first + full, each, capacity - room))
                placed, full = count, full + 1
                add(room - rest * length, first + full - 1, 1)
            add(room, first + full, n - full)
    return runs


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of every document ``(doc_id, text)``: its token ids and an end id, cut only where longer than ``capacity``.

    Returns ``doc_id, piece, start, length, ids_crc32`` and the columns that number pieces of a length: ``part`` and
    ``place``.  The first piece of a long document takes what is over, so all others are full.  A null or empty text
    is the end id alone; repeated rows are packed as often as they come; a row without an id is packed as well."""
    end = END_ID.to_bytes(4, "little")

    def cut(encode: Callable[[str | None], bytes], frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, seen = TaskContext.get().partitionId(), {}
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                ids = encode(text) + end
                n, start, piece = len(ids) // 4, 0, 0
                while start < n:
                    length = (n - start - 1) % capacity + 1
                    place = seen[length] = seen.get(length, -1) + 1
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]), part, place))
                    start, piece = start + length, piece + 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "part", "place"]).astype(
                {"doc_id": "Int64"})

    small_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        with_encoder(tokenizer, cut), "doc_id long, piece int, start long, length long, ids_crc32 long, part int, place long")


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give each piece of a written table its ``sequence_id`` and ``offset``; the rows of a sequence leave no gap.

    ``place`` counts the pieces of a length within each ``part``; the parts' counts make it a rank over all pieces.
    Lengths must be 1 to ``capacity``."""
    counts = stage(pieces.groupBy("part", "length").count(), "counts")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("part", "length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    runs = pieces.sparkSession.createDataFrame(plan_slots(histogram, capacity), RUN)
    rank = F.col("before") + F.col("place")
    ranked = pieces.join(firsts, ["part", "length"]).withColumn("rank", rank)
    return (ranked.join(F.broadcast(runs), "length")  # its size is bounded by the sequence length
            .where("rank >= first and rank < past").withColumn("nth", F.col("rank") - F.col("first"))
            .select(*[c for c in pieces.columns if c not in ("part", "place")],
                    F.expr("sequence + nth div per_sequence").alias("sequence_id"),
                    F.expr("offset + nth % per_sequence * length").alias("offset")))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place of every piece of every document; see ``token_pieces`` for the cases, an empty table gives no rows."""
    return pack(stage(token_pieces(docs, tokenizer, capacity), "pieces"), capacity)
