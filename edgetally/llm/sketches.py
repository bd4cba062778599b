"""Document fingerprints: bottom-k sketches of word shingle hashes.

A sketch keeps the k smallest hashes of a set of shingles.  Sketches of parts merge into the sketch of the whole, and
two sketches estimate how alike their sets are, how far one holds the other, and how many shingles a set has.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgetally.llm.stages import small_batches

SHINGLE_WORDS = 5
SIZE = 128
_BITS = 48
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)


def shingle_hashes(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """A 48-bit hash of every run of ``words`` lower-case words; a shorter text is one shingle, an empty one none."""
    from xxhash import xxh64_intdigest

    found = (text or "").lower().encode().split()
    if not found:
        return np.zeros(0, np.uint64)
    each = np.fromiter(map(xxh64_intdigest, found), np.uint64, len(found))
    size = min(words, len(each))
    mixed = each[:len(each) - size + 1]
    for k in range(1, size):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _FACTORS[k % 4] + each[k:len(each) - size + 1 + k]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * _FACTORS[0]
    return mixed >> np.uint64(64 - _BITS)


def smallest(hashes: np.ndarray, size: int = SIZE) -> np.ndarray:
    """The ``size`` smallest distinct hashes in ascending order."""
    if len(hashes) > 8 * size:  # a threshold that most surely leaves enough of them
        few = hashes[hashes <= np.partition(hashes, 4 * size)[4 * size]]
        found = np.unique(few)
        if len(found) >= size:
            return found[:size]
    return np.unique(hashes)[:size]


def pack(hashes: np.ndarray) -> str:
    """A sketch as text; equal sets of shingles give equal text."""
    return base64.b64encode(hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode()


def unpack(sketch: str) -> np.ndarray:
    held = np.frombuffer(base64.b64decode(sketch), np.uint8).reshape(-1, _BITS // 8)
    return np.pad(held, ((0, 0), (2, 0))).view(">u8").ravel().astype(np.uint64)


@lru_cache(maxsize=16)
def sketch(text: str | None, words: int = SHINGLE_WORDS, size: int = SIZE) -> str:
    """The sketch of a whole text; null and empty texts have the empty sketch."""
    return pack(smallest(shingle_hashes(text, words), size))


def merge(sketches: Iterable[str], size: int = SIZE) -> str:
    """The sketch of all shingles that the sketched parts have."""
    held = [unpack(s) for s in sketches if s]
    return pack(smallest(np.concatenate(held), size)) if held else ""


def distinct_shingles(held: str, size: int = SIZE) -> float:
    """Estimated number of distinct shingles; exact below ``size``."""
    values = unpack(held)
    return float(len(values)) if len(values) < size else (size - 1) * 2.0**_BITS / float(values[-1] + np.uint64(1))


def resemblance(a: str, b: str, size: int = SIZE) -> float:
    """Estimated share of the shingles of either set that both have, 0 to 1; 1 for two empty sets."""
    if a == b:
        return 1.0
    x, y = unpack(a), unpack(b)
    union = np.unique(np.concatenate([x, y]))[:size]
    return float(np.isin(np.intersect1d(x, y, assume_unique=True), union, assume_unique=True).sum() / len(union))


def containment(a: str, b: str, size: int = SIZE) -> float:
    """Estimated share of the shingles of ``a`` that ``b`` has too, 0 to 1; 1 for an empty ``a``."""
    if not a:
        return 1.0
    both = resemblance(a, b, size) * distinct_shingles(merge([a, b], size), size)
    return min(1.0, both / distinct_shingles(a, size))


def with_sketches(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``df`` with a sketch column for each ``new name: text column``; the texts are read row by row.

    Columns of these names are replaced.  Repeated rows get equal sketches; an empty table stays empty."""
    small_batches(df.sparkSession)
    names = list(columns)

    @F.pandas_udf(", ".join(f"`{n}` string" for n in names))
    def sketched(*texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([[sketch(t) for t in row] for row in zip(*texts)], columns=names)

    kept = [c for c in df.columns if c not in columns]
    return df.withColumn("_sketches", sketched(*columns.values())).select(*kept, "_sketches.*")


def likeness(a: str, b: str) -> Column:
    """The resemblance of two sketch columns."""
    @F.pandas_udf("double")
    def compared(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([resemblance(x, y) for x, y in zip(a, b)])

    return compared(a, b)


def merged_sketches(df: DataFrame, key: str, held: str) -> DataFrame:
    """``(key, sketch)``: one sketch for all sketches of a key, merged within each task first."""
    def partly(frames):
        so_far: dict = {}
        for frame in frames:
            for k, part in frame.groupby(key, dropna=False)[held]:
                k = None if pd.isna(k) else k
                so_far[k] = merge([so_far.get(k, ""), *part.dropna()])
        yield pd.DataFrame({key: list(so_far), "sketch": list(so_far.values())})

    kind = df.schema[key].dataType.simpleString()
    parts = df.select(key, held).mapInPandas(partly, f"`{key}` {kind}, sketch string")
    return parts.groupBy(key).applyInPandas(
        lambda k, frame: pd.DataFrame({key: [k[0]], "sketch": [merge(frame["sketch"])]}), f"`{key}` {kind}, sketch string")
