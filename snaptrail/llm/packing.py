"""Token ids of documents packed into rows of equal length for training.

Each task tokenizes its documents with a byte-level BPE vocabulary, ends each
with the separator token, cuts documents longer than a row into whole rows and
a rest, and packs the rests by best fit, longest first.  The row with the
least sufficient room is found in a segment tree over the possible amounts of
room.  Nothing is dropped or shortened: a document's segments in order of
``part`` are exactly its tokens.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROW_TOKENS = 2048
# Tokens that are packed together; a task holds about this many.
POOL_TOKENS = 3_000_000

# How the vocabulary's tokenizer splits text.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PACKED = (
    "tokens binary, positions binary, cu_seqlens array<int>, doc_ids array<long>, parts array<int>, n_tokens int"
)


class Room:
    """Rows by free room; finds one with the least room that suffices."""

    def __init__(self, most: int) -> None:
        self.leaves = 1 << most.bit_length()
        self.number = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def add(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        self._count(room, 1)

    def _count(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.number[node] += change
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return a row with the least room of at least ``need``, and its room."""
        node = self.leaves + need
        while not self.number[node]:
            # Go up until a right neighbour exists, then look there.
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.number[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return self.rows[room].pop(), room


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Item numbers by row, packed by best fit in order of falling length; items are at most ``size`` long."""
    rows: list[list[int]] = []
    room = Room(size)
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = room.take(lengths[item])
        row, free = found or (len(rows), size)
        if found is None:
            rows.append([])
        rows[row].append(item)
        if free > lengths[item]:
            room.add(row, free - lengths[item])
    return rows


def _pack(docs: list[tuple[int | None, np.ndarray]], size: int, padding: int) -> Iterator[pa.RecordBatch]:
    segments = [(i, k, t[a : a + size]) for i, t in docs for k, a in enumerate(range(0, len(t), size))]
    rows = best_fit([len(s[2]) for s in segments], size)
    for first in range(0, len(rows), 500):
        columns: tuple[list, ...] = ([], [], [], [], [], [])
        for row in rows[first : first + 500]:
            own = [segments[i] for i in row]
            lengths = np.array([len(s[2]) for s in own])
            ends = np.cumsum(lengths)
            tokens, positions = np.full(size, padding, "<u2"), np.zeros(size, "<u2")
            tokens[: ends[-1]] = np.concatenate([s[2] for s in own])
            positions[: ends[-1]] = np.arange(ends[-1]) - np.repeat(ends - lengths, lengths)
            names, parts = [s[0] for s in own], [s[1] for s in own]
            values = (tokens.tobytes(), positions.tobytes(), [0, *ends.tolist()], names, parts, int(ends[-1]))
            for column, value in zip(columns, values):
                column.append(value)
        kinds = [pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int32()]
        names = ["tokens", "positions", "cu_seqlens", "doc_ids", "parts", "n_tokens"]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file with one token in base64 and its id on each line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())}


def pack_tokens(
    docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text", row_tokens: int = ROW_TOKENS
) -> DataFrame:
    """Rows of ``row_tokens`` token ids each.

    ``tokens`` is a row of the id matrix and ``positions`` each token's place in
    its segment, both as little-endian unsigned 16-bit integers.
    ``cu_seqlens`` has the segments' borders, from 0 to ``n_tokens``; what
    follows is padding with the separator token.  ``doc_ids`` and ``parts`` name
    each segment's document and its place in it.

    Every document ends with the separator, so NULL and empty texts give one
    token.  Repeated documents are packed one by one; an empty table gives no rows.
    """
    ranks = read_ranks(vocabulary)
    separator = len(ranks)
    if separator > 0xFFFF:
        raise ValueError("token ids must fit 16 bits")
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=shared.value, special_tokens={})
        pool, held = [], 0
        for batch in batches:
            for a in range(0, batch.num_rows, 500):
                for i, t in zip(*[c.to_pylist() for c in batch.slice(a, 500).columns]):
                    pool.append((i, np.array([*coder.encode_ordinary(t or ""), separator], "<u2")))
                    held += len(pool[-1][1])
                    if held >= POOL_TOKENS:
                        yield from _pack(pool, row_tokens, separator)
                        pool, held = [], 0
        yield from _pack(pool, row_tokens, separator)

    return docs.select(F.col(doc_id).cast("bigint"), F.col(text)).mapInArrow(run, PACKED)
