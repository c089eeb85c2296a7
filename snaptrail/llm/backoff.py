"""Language-model scores of documents under the collection's own bigram counts with stupid back-off.

A word scores the logarithm of ``count(previous, word) / count(previous)`` if
the pair occurs at least ``SEEN`` times in the collection, and otherwise of
``DISCOUNT * count(word) / words``.  Since a pair's first occurrence is the
document's own, pairs seen once don't count as known.

Words and pairs are counted exactly, in partitions by their hash.  Each slice of
documents sends every distinct word and pair once, with its count in the
slice, so frequent ones are as small as rare ones.  The partitions sum the
counts and return the sums to the slice in the order in which it sent them.
The slice's texts travel along and are scored once all sums are there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptrail.llm.words import IS_WORD, Words, find_words, mix, ngram_hashes, slices

DISCOUNT = 0.4
SEEN = 2
# Words of text whose counts one partition holds, about.
PARTITION_WORDS = 2_000_000


def count_words(docs: DataFrame, text: str) -> int:
    """Number of words in the collection."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for _, _, data, offsets in slices(batch.column(0)):
                inside = IS_WORD[data]
                begins = inside.copy()
                begins[1:] &= ~inside[:-1]
                edges = offsets[(offsets > 0) & (offsets < len(data))]
                begins[edges] = inside[edges]
                total += int(begins.sum())
        yield pa.RecordBatch.from_arrays([pa.array([total])], names=["n"])

    return docs.select(text).mapInArrow(count, "n long").agg(F.sum("n")).first()[0] or 0


def _distinct(words: Words, parts: int) -> tuple[np.ndarray, ...]:
    """The slice's distinct words and pairs, ordered by partition.

    Returns their hashes and counts, the edges of the partitions, the place of
    each word, the place of each pair, and the positions of the pairs' second words.
    """
    follows = np.flatnonzero(words.text[1:] == words.text[:-1]) + 1
    # Mixed once more, so that a pair never has the hash of a word by construction.
    pairs = mix(ngram_hashes(words.hash, 2)[follows - 1] ^ np.uint64(1)) if len(follows) else np.zeros(0, np.uint64)
    hashes, place, counts = np.unique(np.concatenate([words.hash, pairs]), return_inverse=True, return_counts=True)
    part = (hashes >> np.uint64(20)) % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    moved = np.empty(len(order), dtype=np.int64)
    moved[order] = np.arange(len(order))
    edges = np.searchsorted(part[order], np.arange(parts + 1))
    place = moved[place]
    return hashes[order], counts[order], edges, place[: len(words.hash)], place[len(words.hash) :], follows


def _packed(values: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bytes of 64-bit values, all first bytes first, which compresses small numbers well."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _unpacked(data: bytes, width: int) -> np.ndarray:
    """The values that :func:`_packed` wrote."""
    out = np.zeros((len(data) // width, 8), dtype=np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8).reshape(width, -1).T
    return out.view("<u8").ravel()


# Bytes of a hash that tell apart the words and pairs of one partition.
HASH_BYTES = 6
_TEXTS = "doc_ids array<long>, offsets array<long>, texts binary"
_SENT = f"part long, slice long, hashes binary, counts binary, {_TEXTS}"
_RETURNED = f"part long, slice long, counts binary, {_TEXTS}"


def _sent(parts: int):
    """Each slice's distinct words and pairs by partition, and its documents in a row of their own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids, texts = batch.columns
            for a, b, data, offsets in slices(texts):
                hashes, counts, edges, *_ = _distinct(find_words(data, offsets), parts)
                slice_id = (task << 32) | number
                number += 1
                filled = np.flatnonzero(np.diff(edges)).tolist()
                ranges = [slice(edges[p], edges[p + 1]) for p in filled]
                columns = [
                    pa.array([*filled, slice_id % parts], pa.int64()),
                    pa.array([slice_id] * (len(filled) + 1), pa.int64()),
                    pa.array([*[_packed(hashes[r], HASH_BYTES) for r in ranges], None], pa.binary()),
                    pa.array([*[_packed(counts[r], 8) for r in ranges], None], pa.binary()),
                    pa.array([*[None] * len(filled), ids.slice(a, b - a).to_pylist()], pa.list_(pa.int64())),
                    pa.array([*[None] * len(filled), offsets.tolist()], pa.list_(pa.int64())),
                    pa.array([*[None] * len(filled), pa.compress(data.tobytes(), "zstd", asbytes=True)], pa.binary()),
                ]
                names = ["part", "slice", "hashes", "counts", "doc_ids", "offsets", "texts"]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return run


def _summed(table: pa.Table) -> pa.Table:
    """Replace each slice's own counts by those of all slices, for one partition's words and pairs."""
    none = np.zeros(0, np.uint64)
    own = [_unpacked(x, 8) if x else none for x in table["counts"].to_pylist()]
    hashes = np.concatenate([_unpacked(x, HASH_BYTES) if x else none for x in table["hashes"].to_pylist()])
    _, place = np.unique(hashes, return_inverse=True)
    total = np.bincount(place, np.concatenate(own))[place].astype(np.uint64) if len(place) else none
    edges = np.cumsum([0, *map(len, own)])
    back = [_packed(total[a:b], 8) if b > a else None for a, b in zip(edges, edges[1:])]
    kept = {c: table[c] for c in ("doc_ids", "offsets", "texts")}
    return pa.table({"part": table["part"], "slice": table["slice"], "counts": pa.array(back, pa.binary())} | kept)


def _scores(parts: int, total: int):
    """Score the documents of one slice by the counts that the partitions returned."""

    def score(table: pa.Table) -> pa.Table:
        whole = table.filter(table["doc_ids"].is_valid())
        ids, offsets = (whole[c].combine_chunks().flatten() for c in ("doc_ids", "offsets"))
        offsets = offsets.to_numpy()
        data = pa.decompress(whole["texts"][0].as_py(), int(offsets[-1]), "zstd", asbytes=True) if offsets[-1] else b""
        words = find_words(np.frombuffer(data, np.uint8), offsets)
        _, _, _, word, pair, follows = _distinct(words, parts)
        returned = sorted((p, x) for p, x in zip(table["part"].to_pylist(), table["counts"].to_pylist()) if x)
        count = np.concatenate([np.zeros(0, np.uint64), *[_unpacked(x, 8) for _, x in returned]])
        log = np.log(np.maximum(count, 1))
        scores = log[word] - math.log(max(total, 1))
        known = count[pair] >= SEEN
        scores[follows] = np.where(known, log[pair] - log[word[follows - 1]], scores[follows] + math.log(DISCOUNT))
        size = np.bincount(words.text, minlength=len(ids))
        summed = np.bincount(words.text, scores, minlength=len(ids)).astype(np.float64)
        return pa.table([ids, pa.array(size, pa.int64()), pa.array(summed)], names=["doc_id", "n_words", "log_score"])

    return score


def backoff_scores(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``log_score`` and ``mean_log_score`` of every document.

    ``log_score`` sums the words' logarithmic scores; the first word has no
    predecessor and scores its share of all words.  The mean is per word, and
    NULL for texts without words, NULL and empty ones included, which score 0.
    Repeated rows are scored one by one and count in the model like others.
    """
    plain = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    total = count_words(plain, "text")
    parts = max(1, math.ceil(total / PARTITION_WORDS))
    summed = plain.mapInArrow(_sent(parts), _SENT).groupBy("part").applyInArrow(_summed, _RETURNED)
    scores = summed.groupBy("slice").applyInArrow(_scores(parts, total), "doc_id long, n_words long, log_score double")
    return scores.withColumn("mean_log_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")))
