"""Find passages of evaluation items in training documents, and remove them.

The items' word windows are sent to every task as sorted hashes.  Each task
scans all word windows of its documents against them, compares the words
of every hash match, and marks the words that lie in a match.  Documents are
neither shuffled nor cut.

A benchmark larger than ``block_bytes`` is worked off in blocks of that size,
each with a pass of its own that adds to the marks of the passes before.  The
marks are written to the shared checkpoint folder between passes, so a task
holds the windows of one block only.
"""

from __future__ import annotations

import math
from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaptrail.llm.rows import use_shared_checkpoints, with_results
from snaptrail.llm.words import Words, find_words, ngram_hashes, slices

WINDOW = 13
BLOCK_BYTES = 16_000_000
# Windows found in documents whose spelling and items a task keeps at hand.
REMEMBERED = 50_000

_MARKS = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("n_hit", T.LongType()),
        T.StructField("hits", T.BinaryType()),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)


class WindowSet:
    """The word windows of some items: their sorted hashes, and where each stands in the items' text.

    Takes a few dozen bytes for each word of the items.
    """

    def __init__(self, items: list[tuple[str | None, str | None]], window: int) -> None:
        self.names = [name for name, _ in items]
        self.parts: list[Words] = []
        self.rows: list[int] = []  # the first item of each part
        self.begins: list[int] = []  # the number of words before each part
        found: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        total = 0
        for row, _, data, offsets in slices(pa.array([text for _, text in items], pa.large_string())):
            words = find_words(data, offsets)
            lengths = np.minimum(np.diff(words.first()), window)
            for n in np.unique(lengths[lengths > 0]).tolist():
                grams = ngram_hashes(words.hash, n)
                owner = words.text[: len(grams)]
                at = np.flatnonzero((lengths[owner] == n) & (owner == words.text[n - 1 :]))
                found.setdefault(n, []).append((grams[at], (at + total).astype(np.uint32)))
            self.parts.append(
                Words(data.copy(), words.n_texts, *[x.astype(np.uint32) for x in (words.start, words.end, words.text)], words.hash[:0])
            )
            self.rows.append(row)
            self.begins.append(total)
            total += len(words.hash)
        self.keys, self.places, self.maybe = {}, {}, {}
        for n, pieces in found.items():
            keys, places = (np.concatenate(x) for x in zip(*pieces))
            order = np.argsort(keys, kind="stable")
            self.keys[n], self.places[n] = keys[order], places[order]
            self.maybe[n] = np.zeros(1 << 22, dtype=bool)
            self.maybe[n][keys >> np.uint64(42)] = True
        self.looked_up: dict[tuple[int, int], dict[bytes, set[str]]] = {}

    def owners(self, n: int, key: np.uint64) -> dict[bytes, set[str]]:
        """The windows of ``n`` words with this hash as they are spelled, each with the named items that hold it."""
        known = self.looked_up.get((n, int(key)))
        if known is None:
            known = {}
            low, high = (np.searchsorted(self.keys[n], key, side) for side in ("left", "right"))
            for place in self.places[n][low:high].tolist():
                k = bisect_right(self.begins, place) - 1
                words, i = self.parts[k], place - self.begins[k]
                name = self.names[self.rows[k] + int(words.text[i])]
                known.setdefault(words.spelled(i, n), set()).update(() if name is None else (name,))
            if len(self.looked_up) >= REMEMBERED:
                self.looked_up.clear()
            self.looked_up[n, int(key)] = known
        return known

    def scan(self, words: Words, hit: np.ndarray, items: list[set[str]]) -> None:
        """Mark the words inside any window's occurrence, and note the items found in each text."""
        edges = np.zeros(len(hit) + 1, dtype=np.int32)
        for n, keys in self.keys.items():
            grams = ngram_hashes(words.hash, n)
            at = np.flatnonzero(self.maybe[n][grams >> np.uint64(42)])
            near = np.minimum(np.searchsorted(keys, grams[at]), len(keys) - 1)
            at = at[(keys[near] == grams[at]) & (words.text[at] == words.text[at + n - 1])]
            for i in at.tolist():
                owners = self.owners(n, grams[i]).get(words.spelled(i, n))
                if owners is not None:
                    edges[i] += 1
                    edges[i + n] -= 1
                    items[words.text[i]] |= owners
        hit |= np.cumsum(edges[:-1]) > 0


def _mark(windows: WindowSet, texts: pa.Array, earlier: pa.Array | None = None) -> list[pa.Array]:
    counts, n_hit, hits, found = [], [], [], []
    for a, b, data, offsets in slices(texts):
        words = find_words(data, offsets)
        first = words.first()
        hit = np.zeros(len(words.hash), dtype=bool)
        items: list[set[str]] = [set() for _ in range(b - a)]
        windows.scan(words, hit, items)
        for k in range(b - a):
            own = hit[first[k] : first[k + 1]]
            if earlier is not None:
                before = earlier[a + k].as_py()
                own = own | np.unpackbits(np.frombuffer(before["hits"], np.uint8), count=len(own)).astype(bool)
                items[k] |= set(before["items"])
            counts.append(len(own))
            n_hit.append(int(own.sum()))
            hits.append(np.packbits(own).tobytes())
            found.append(sorted(items[k]))
    return [pa.array(counts, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(hits, pa.binary()), pa.array(found, pa.list_(pa.string()))]


def mark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """One row per document: its columns in ``row`` and the marks in ``found``.

    ``found.n_words`` counts the document's words and ``found.n_hit`` those that
    lie in an occurrence of a window; ``found.hits`` has a bit for each word,
    set for the latter.  ``found.items`` lists the items with occurring windows,
    as sorted strings.

    A window is ``window`` consecutive words of an item; an item of fewer
    words is one window, and an item without words has none.  NULL text has no
    words.  Items with a NULL id mark words but are not listed.  Repeated
    documents or items are treated one by one; an empty benchmark marks nothing.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text")).distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, math.ceil(size / block_bytes))
    marked, context = None, docs.sparkSession.sparkContext
    if blocks > 1:
        use_shared_checkpoints(docs.sparkSession)
    for k in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k) if blocks > 1 else items
        rows = [(r["item"], r["text"]) for r in part.collect()]
        shared = context.broadcast(WindowSet(rows, window))
        if marked is None:
            marked = with_results(docs, text, lambda t, s=shared: _mark(s.value, t), _MARKS)
        else:
            nested = with_results(
                marked.checkpoint().select("row.*", F.col("found").alias("__marks")),
                text,
                lambda t, m, s=shared: _mark(s.value, t, m),
                _MARKS,
                also=["__marks"],
            )
            marked = nested.select(F.struct(*[F.col(f"row.`{c}`") for c in docs.columns]).alias("row"), "found")
    return marked


def cut_passages(marked: DataFrame, text: str = "text") -> DataFrame:
    """The documents of :func:`mark_passages` with every marked passage cut from column ``text``.

    A passage reaches from its first marked word to its last; what stands
    before and after it stays.  NULL text becomes the empty text.
    """
    columns = [c for c in marked.schema["row"].dataType.names if c != text]
    flat = marked.select("row.*", F.col("found.hits").alias("__hits"))
    cut = with_results(flat, text, _cut, T.StructType([T.StructField("text", T.StringType())]), also=["__hits"])
    return cut.select(*[F.col(f"row.`{c}`") for c in columns], F.col("found.text").alias(text))


def _cut(texts: pa.Array, hits: pa.Array) -> list[pa.Array]:
    out = []
    for a, b, data, offsets in slices(texts):
        words = find_words(data, offsets)
        first = words.first()
        for k in range(b - a):
            lo, hi = first[k], first[k + 1]
            hit = np.unpackbits(np.frombuffer(hits[a + k].as_py(), np.uint8), count=hi - lo).astype(np.int8)
            turns = np.diff(hit, prepend=0, append=0)
            pieces, at = [], offsets[k]
            for s, e in zip(np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)):
                pieces.append(data[at : words.start[lo + s]].tobytes())
                at = words.end[lo + e - 1]
            pieces.append(data[at : offsets[k + 1]].tobytes())
            out.append(b"".join(pieces).decode("utf-8", "replace"))
    return [pa.array(out, pa.string())]


def contaminated(n_hit, n_words, share: int = 20):
    """True where at least one word in ``share`` was found in the benchmark."""
    return (n_hit > 0) & (n_hit * share >= n_words)
