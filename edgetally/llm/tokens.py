"""Token ids of whole texts, from a byte-level BPE tokenizer file.

Encoding a text in one call costs about a CPU second per megabyte.  Byte-level
BPE never merges across the boundary before a space that a non-space follows,
so a text is cut there, and each distinct piece is encoded once per task, as
far as a memo of bounded size holds them.  The ids equal those of the whole
text encoded in one call.

Where only the ids of many texts matter, ``BulkEncoder`` cuts them together,
finds their distinct pieces and hands new words to the tokenizer in bulk.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator, Sequence
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex

END_ID = 2
MEMO_PIECES = 500_000  # of up to 64 characters each: 75 MB of common words, 125 MB at most
_CUT = re.compile(r" (?=\S)")
# The split pattern of byte-level BPE; below this code point all versions of Unicode agree on letters and numbers.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_SETTLED = "\u0370"


def _byte_letters() -> dict[int, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: 256 + i for i, b in enumerate(hidden)}


_LETTERS = _byte_letters()


class _Unsafe(Exception):
    """A piece that starts with white space: the plain split is not exact for this text."""


class _Memo(dict):
    """Little-endian 32-bit ids per piece.  A full memo becomes the old one and a new one starts with what is used
    again, so memory stays bounded and frequent pieces stay at hand."""

    def __init__(self, encode, most: int):
        super().__init__()
        self.encode, self.most, self.old = encode, most, {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.old.get(piece)
        if ids is None:
            ids = self.encode(piece)
        if len(piece) <= 64:
            if len(self) >= self.most:
                self.old = dict(self)
                self.clear()
            self[piece] = ids
        return ids

    def forget(self) -> None:
        self.clear()
        self.old = {}


class TextEncoder:
    """Encodes texts with the tokenizer in ``path``; special token strings in a text are ordinary text."""

    def __init__(self, path: str, memo_pieces: int = MEMO_PIECES):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        self._tokenizer, self._tokenize = tokenizer, tokenizer.model.tokenize
        tokenizer.encode_special_tokens = True
        self._words = _Memo(self._encode_word, memo_pieces)
        self._spaced = _Memo(self._encode_spaced, memo_pieces)

    def _encode_word(self, word: str) -> bytes:
        if word.isascii() and word.isprintable():
            letters = word.replace(" ", chr(_LETTERS[32]))
        else:
            letters = word.encode().decode("latin-1").translate(_LETTERS)
        return array("I", [token.id for token in self._tokenize(letters)]).tobytes()

    def _encode(self, piece: str) -> bytes:
        if piece and max(piece) >= _SETTLED:
            return array("I", self._tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        return b"".join([self._words[word] for word in _PIECES.findall(piece)])

    def _encode_spaced(self, piece: str) -> bytes:
        if not piece or piece[0].isspace():
            raise _Unsafe
        if piece.isalpha() and max(piece) < _SETTLED:
            return self._encode_word(" " + piece)
        if piece[:-1].isalpha() and max(piece) < _SETTLED:  # a word and the mark after it
            return self._spaced[piece[:-1]] + self._words[piece[-1]]
        return self._encode(" " + piece)

    def encode(self, text: str | None) -> bytes:
        """Ids of the text as little-endian unsigned 32-bit integers; none for a null or empty text."""
        if not text:
            return b""
        first, *rest = text.split(" ")
        try:
            return self._encode(first) + b"".join(map(self._spaced.__getitem__, rest))
        except _Unsafe:
            first, *rest = _CUT.split(text)
            return self._encode(first) + b"".join(map(self._spaced.__getitem__, rest))


    def forget(self) -> None:
        """Free the memos."""
        self._words.forget()
        self._spaced.forget()


_WHITE, _LINE, _INK, _LETTER, _MARK = 1, 2, 4, 8, 16
_WORD = re.compile(" [A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+")
_LETTER_CODES = np.array([_LETTERS.get(b, b) for b in range(256)], "<u2")


def _byte_kinds() -> bytes:
    """What each byte tells about the character it begins: white space, white space but no space, surely none,
    a letter of ASCII, another character of ASCII."""
    kinds = bytearray(256)
    for b in range(256):
        white, letter = b in b" \t\n\v\f\r", b < 128 and chr(b).isalpha()
        ink = 32 < b < 127 or b > 127 and b not in b"\xc2\xe1\xe2\xe3"  # these four begin white space, too
        kinds[b] = white * _WHITE | (white and b != 32) * _LINE | ink * _INK | letter * _LETTER | (b < 128 and not letter) * _MARK
    return bytes(kinds)


_KINDS = _byte_kinds()


def _cuts(data: bytes, starts: np.ndarray) -> np.ndarray:
    """Where pieces begin in texts that begin at ``starts``: only where byte-level BPE never merges across.

    That is after a letter that no letter follows, and on both sides of the last white space before other characters,
    except between a space and what follows it."""
    kinds = np.frombuffer(data.translate(_KINDS), np.uint8)
    left, right = kinds[:-1], kinds[1:]
    inked = (right & _INK) > 0
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = ((left & _LETTER) > 0) & ((right & _MARK) > 0) | ((left & _LINE) > 0) & inked
    last = ((left & _WHITE) > 0) & inked
    last[starts[(starts > 0) & (starts < len(data))] - 1] = False  # what follows is another text
    cut[:-2] |= last
    cut[starts] = True
    return np.flatnonzero(cut[:-1])


def _runs(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of runs that begin and are as long as told, one run after another."""
    at = np.repeat(begins - np.cumsum(sizes) + sizes, sizes)
    at += np.arange(len(at))
    return at


class BulkEncoder:
    """Encodes many texts at once; remembers the ids of frequent pieces, as many as ``memo_pieces``."""

    def __init__(self, path: str, memo_pieces: int = 2 * MEMO_PIECES):
        from tokenizers import Tokenizer, pre_tokenizers

        self._single, self._most = TextEncoder(path, MEMO_PIECES // 10), memo_pieces
        tokenizer = Tokenizer.from_file(path)
        vocabulary = tokenizer.get_vocab()
        space = chr(_LETTERS[32])
        self._begins_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._begins_word[[i for token, i in vocabulary.items() if token.startswith(space)]] = True
        self._words = Tokenizer(tokenizer.model)
        self._words.pre_tokenizer = pre_tokenizers.Split(space, "merged_with_next")
        self._pieces, self._uses = pa.array([], pa.large_binary()), np.zeros(0, np.int64)
        self._ids, self._sizes = np.zeros(0, "<u4"), np.zeros(0, np.int64)

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words that each begin with a space, and how many each has."""
        found = [np.zeros(0, "<u4")]
        for k in range(0, len(words), 20_000):
            letters = _LETTER_CODES[np.frombuffer(b"".join(words[k:k + 20_000]), np.uint8)].tobytes().decode("utf-16-le")
            found.append(np.array(self._words.encode(letters, add_special_tokens=False).ids, "<u4"))
        ids = np.concatenate(found)
        return ids, np.diff(np.flatnonzero(self._begins_word[ids]), append=len(ids))

    def _learn(self, pieces: np.ndarray) -> None:
        """Add the ids of new pieces, in their order."""
        is_word = np.array([_WORD.fullmatch(piece.decode()) is not None for piece in pieces], bool)
        ids, sizes = self._encode_words(pieces[is_word].tolist())
        others = [self._single.encode(piece.decode()) for piece in pieces[~is_word]]
        new = np.zeros(len(pieces), np.int64)
        new[is_word], new[~is_word] = sizes, [len(other) // 4 for other in others]
        of_word, both = np.repeat(is_word, new), np.zeros(new.sum(), "<u4")
        both[of_word], both[~of_word] = ids, np.frombuffer(b"".join(others), "<u4")
        self._ids, self._sizes = np.concatenate([self._ids, both]), np.concatenate([self._sizes, new])

    def _forget(self) -> None:
        """Drop long pieces and, if there are too many, all but the most used."""
        kept = pc.binary_length(self._pieces).to_numpy() <= 64
        if kept.sum() > self._most:
            kept[np.argsort(-self._uses * kept, kind="stable")[self._most // 2:]] = False
            self._uses //= 2
        self._ids = self._ids[np.repeat(kept, self._sizes)]
        self._pieces, self._uses, self._sizes = self._pieces.filter(pa.array(kept)), self._uses[kept], self._sizes[kept]

    def encode(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one text after another, and how many each has; none for a null or empty text."""
        raw = [text.encode() if text else b"" for text in texts]
        data, ends = b"".join(raw), np.cumsum([0, *map(len, raw)])
        if not data:
            return np.zeros(0, "<u4"), np.zeros(len(raw), np.int64)
        cuts = _cuts(data, ends[:-1])
        pieces = pa.Array.from_buffers(pa.large_binary(), len(cuts), [None, pa.py_buffer(np.append(cuts, len(data))), pa.py_buffer(data)])
        known = len(self._pieces)
        coded = pa.concat_arrays([self._pieces, pieces]).dictionary_encode()  # known pieces keep their places
        self._pieces, used = coded.dictionary, coded.indices.to_numpy()[known:]
        self._learn(self._pieces.slice(known).to_numpy(zero_copy_only=False))
        self._uses = np.bincount(used, minlength=len(self._pieces)) + np.pad(self._uses, (0, len(self._pieces) - known))
        begins = np.cumsum(self._sizes) - self._sizes
        ids = np.concatenate([self._ids[_runs(begins[some], self._sizes[some])]
                              for some in np.array_split(used, len(used) // 500_000 + 1)])  # to use less memory
        before = np.concatenate([[0], np.cumsum(self._sizes[used])])
        self._forget()
        return ids, np.diff(before[np.searchsorted(cuts, ends)])


@cache
def bulk_encoder(path: str) -> BulkEncoder:
    """The one of this process: later tasks of a Python worker find the pieces of earlier ones."""
    return BulkEncoder(path)


_ENCODERS: dict[tuple[str, int], TextEncoder] = {}


def with_encoder(path: str, work: Callable[[Callable[[str | None], bytes], Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
                 memo_pieces: int = MEMO_PIECES) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """``work(encode, frames)`` as a function of ``frames``, to run in tasks.

    A Python worker loads the tokenizer once and frees the memo after each task, so idle workers stay small."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if (path, memo_pieces) not in _ENCODERS:
            _ENCODERS[path, memo_pieces] = TextEncoder(path, memo_pieces)
        held = _ENCODERS[path, memo_pieces]
        try:
            yield from work(held.encode, frames)
        finally:
            held.forget()

    return run
