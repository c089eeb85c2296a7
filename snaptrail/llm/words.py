"""Words, word hashes and shingles of whole Arrow text columns, computed with numpy.

A word is a longest run of digits, ASCII letters and non-ASCII characters;
ASCII letters compare without case.  In UTF-8 all these are bytes 0x30-0x39,
0x41-0x5A, 0x61-0x7A and 0x80-0xFF, so words are found on the raw bytes of
many rows at once.  Hashes are 64-bit and equal on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text handled at once; a longer single text is handled whole.
SLICE_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_WORD = np.zeros(256, dtype=bool)
IS_WORD[48:58] = IS_WORD[65:91] = IS_WORD[97:123] = IS_WORD[128:] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))[LOWER]


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest slice seen."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, SLICE_BYTES + 1)
            step = np.full(size, _BASE, dtype=np.uint64)
            step[0] = 1
            cls.up = np.multiply.accumulate(step)
            step[1:] = _INVERSE
            cls.down = np.multiply.accumulate(step)
        return cls.up, cls.down


@dataclass
class Words:
    """The words of consecutive texts: byte range, text number and hash of each."""

    data: np.ndarray
    n_texts: int
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray

    def first(self) -> np.ndarray:
        """Position of each text's first word, and the number of words at the end."""
        return np.searchsorted(self.text, np.arange(self.n_texts + 1))

    def spelled(self, i: int, n: int) -> bytes:
        """``n`` words from word ``i`` in lower case, separated by blanks."""
        return b" ".join(
            LOWER[self.data[a:b]].tobytes() for a, b in zip(self.start[i : i + n], self.end[i : i + n])
        )


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; NULL is the empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]] if len(at) else raw, at - at[0] if len(at) else np.zeros(1, np.int64)


def slices(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows ``[a, b)`` of the column with their bytes and offsets, at most ``SLICE_BYTES`` at a time."""
    data, at = text_bytes(column)
    a, rows = 0, len(at) - 1
    while a < rows:
        b = max(a + 1, int(np.searchsorted(at, at[a] + SLICE_BYTES, "right")) - 1)
        yield a, b, data[at[a] : at[b]], at[a : b + 1] - at[a]
        a = b


def find_words(data: np.ndarray, offsets: np.ndarray, members: np.ndarray = IS_WORD) -> Words:
    """All words of the texts whose bytes lie between consecutive offsets.

    ``members`` tells for each byte value whether words consist of it.
    """
    n = len(data)
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = members[data]
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[(offsets > 0) & (offsets < n)]
    begins[edges] = inside[edges + 1]
    ends[edges - 1] = inside[edges]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    up, down = _Powers.upto(n + 1)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up[:n], out=total[1:])
    hashes = mix((total[end] - total[start]) * down[start])
    text = np.searchsorted(offsets, start, "right") - 1
    return Words(data, len(offsets) - 1, start, end, text, hashes)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every ``n`` consecutive entries (across text edges too)."""
    if len(hashes) < n:
        return np.zeros(0, dtype=np.uint64)
    last = len(hashes) - n + 1
    out = hashes[:last].copy()
    for j in range(1, n):
        out *= np.uint64(_BASE)
        out += hashes[j : last + j]
    return mix(out)


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's ``n``-word shingles, and each text's offsets into them.

    A text of fewer words, but not none, has one shingle of all its words.
    """
    first = words.first()
    count = np.diff(first)
    short = np.flatnonzero((count > 0) & (count < n))
    grams = ngram_hashes(words.hash, n)
    whole = words.text[: len(grams)] == words.text[n - 1 :] if len(grams) else np.zeros(0, bool)
    out, owner = grams[whole], words.text[: len(grams)][whole]
    if len(short):
        extra = np.empty(len(short), dtype=np.uint64)
        for k in range(1, n):
            sel = count[short] == k
            at = first[short[sel]]
            h = words.hash[at].copy()
            for j in range(1, k):
                h = h * np.uint64(_BASE) + words.hash[at + j]
            extra[sel] = mix(h)
        where = np.searchsorted(owner, short)
        out, owner = np.insert(out, where, extra), np.insert(owner, where, short)
    return out, np.searchsorted(owner, np.arange(words.n_texts + 1))
