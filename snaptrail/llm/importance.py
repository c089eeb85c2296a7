"""Choose the documents that resemble a target text, by importance resampling.

Two generative models over hashed n-grams are fitted: one of the target, the
documents labelled good, and one of the raw text, all documents.  A
document's log weight is the sum of the models' log ratios over its n-grams,
and the documents are sampled without replacement by Gumbel top-k: noise from
the standard Gumbel distribution is added to each log weight and the k largest
sums stay.

N-grams are those of words, of runs of punctuation and of two marks for the
shape of text: a word in capitals and a word that repeats the one before.
All count as often as they occur, per word of text, so a text that repeats one
word weighs as its repetitions do.  Words without a mark count too: a long
text with few repetitions is not taken for one that consists of them.
A ratio counts only where the occurrences differ clearly from what the raw
text leads to expect, so the many rare words of ordinary text weigh nothing.
Where the whole text shows no clear difference, the labelled documents alone
may: among them, bad ones are told from good ones and not only from the mixture.
Occurrences in one document depend on each other; the chance that a count
differs is reckoned for whole documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaptrail.llm.rows import use_shared_checkpoints, with_results
from snaptrail.llm.words import IS_WORD, find_words, slices

CELL_BITS = 22
# Labelled documents that the target model is fitted on at most, chosen by a hash of their ids.
LABELLED = 200_000
# Standard deviations by which a count must differ from the expected one.
SURE = 3.0
# Least factor between the two; slighter ones would add up in long texts.
FACTOR = 1.5
# How much sharper than the plain ratio the sampling weighs documents; the noise then only decides close calls.
SHARPNESS = 4.0
# How many times worse it is to lose a share of the good documents than to keep that share of the bad ones.
CARE = 8.0
_BINS = 4096

# Cells behind those of the hashed n-grams: words in capitals, words that repeat the one before, and all words.
_CAPITALS, _REPEATED, _WORDS = range(1 << CELL_BITS, (1 << CELL_BITS) + 3)
_CELLS = _WORDS + 1
_IS_SIGN = ~IS_WORD
_IS_SIGN[:33] = _IS_SIGN[127] = False


def _ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cell and text number of every n-gram in the texts."""
    words, signs = find_words(data, offsets), find_words(data, offsets, _IS_SIGN)
    capital = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum((data >= 65) & (data <= 90), out=capital[1:])
    length = words.end - words.start
    shouted = (capital[words.end] - capital[words.start] == length) & (length > 1)
    again = np.zeros(len(words.hash), dtype=bool)
    again[1:] = (words.hash[1:] == words.hash[:-1]) & (words.text[1:] == words.text[:-1])
    hashed = np.concatenate([words.hash, signs.hash]) >> np.uint64(64 - CELL_BITS)
    marks = [(_CAPITALS, words.text[shouted]), (_REPEATED, words.text[again]), (_WORDS, words.text)]
    cells = np.concatenate([hashed.astype(np.int64), *[np.full(len(texts), mark) for mark, texts in marks]])
    return cells, np.concatenate([words.text, signs.text, *[texts for _, texts in marks]])


_COUNTS = ("raw", "raw_squares", "labelled", "labelled_squares", "target")
# Counts that a task holds before it hands them on to be summed.
HELD_CELLS = 400_000


def _summed(counts: np.ndarray) -> np.ndarray:
    """Columns of cell and counts with each cell once."""
    cells, place = np.unique(counts[0], return_inverse=True)
    return np.stack([cells, *[np.bincount(place, row, minlength=len(cells)) for row in counts[1:]]])


def _rows(counts: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(counts[0].astype(np.int32)), *[pa.array(row) for row in counts[1:]]]
    return pa.RecordBatch.from_arrays(columns, names=["cell", *_COUNTS])


def ngram_counts(docs: DataFrame, text: str, good: str) -> DataFrame:
    """Per n-gram cell, how often it occurs in all documents, in labelled ones and in those with a true ``good``.

    ``good`` is NULL for documents without a label.  The squares are sums of each document's squared occurrences.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            labelled = batch.column(1).is_valid().to_numpy(zero_copy_only=False)
            chosen = batch.column(1).fill_null(False).to_numpy(zero_copy_only=False)
            for a, b, data, offsets in slices(batch.column(0)):
                cells, owner = _ngrams(data, offsets)
                pairs, n = np.unique(owner * _CELLS + cells, return_counts=True)
                owner, cells = np.divmod(pairs, _CELLS)
                n = n.astype(np.float64)
                known, target = labelled[a:b][owner], chosen[a:b][owner]
                held.append(_summed(np.stack([cells, n, n * n, n * known, n * n * known, n * target])))
                if sum(part.shape[1] for part in held) > HELD_CELLS:
                    yield _rows(_summed(np.concatenate(held, axis=1)))
                    held = []
        if held:
            yield _rows(_summed(np.concatenate(held, axis=1)))

    counted = docs.select(text, good).mapInArrow(count, "cell int, " + ", ".join(f"{c} double" for c in _COUNTS))
    return counted.groupBy("cell").agg(*[F.sum(c).alias(c) for c in _COUNTS])


def log_ratios(counts: DataFrame, sure: float = SURE) -> DataFrame:
    """The cells whose rate in the target differs from the raw rate by more than chance, with the log ratio.

    ``absent`` is the log ratio of a word without the mark, and 0 for other n-grams.
    """
    words = counts.where(F.col("cell") == _WORDS).first()
    n_target, target = words["target"] if words else 0.0, F.col("target")

    def against(kind: str) -> Column:
        """Both log ratios against one kind of documents, or NULL if there is no clear difference."""
        share = n_target / max(words[kind] if words else 0.0, 1.0)
        expected, spread = F.col(kind) * share, F.sqrt(F.col(f"{kind}_squares") * share * (1 - share) + 0.25)
        ratio = F.log((target + 0.5) / (expected + 0.5))
        absent = F.log((n_target - target + 0.5) / (n_target - expected + 0.5))
        telling = (F.abs(target - expected) > sure * spread) & (F.abs(ratio) > math.log(FACTOR))
        absent = F.when(F.col("cell") >= _CAPITALS, absent).otherwise(0.0)
        return F.when(telling, F.struct(ratio.alias("ratio"), absent.alias("absent")))

    found = counts.where(F.col("cell") != _WORDS).select("cell", F.coalesce(against("raw"), against("labelled")).alias("log"))
    return found.where("log is not null").select("cell", "log.*")


def with_weights(docs: DataFrame, ratios: DataFrame, text: str = "text") -> DataFrame:
    """One row per document: its columns in ``row`` and its log weight in ``found.weight``.

    Texts without n-grams, NULL and empty ones included, weigh 0, like a text
    that resembles the target as much as the raw text does.
    """
    table = np.zeros(_CELLS, dtype=np.float32)
    for r in ratios.toLocalIterator():  # at most one row per cell
        table[r["cell"]] = r["ratio"] - r["absent"]
        table[_WORDS] += r["absent"]
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def weigh(texts: pa.Array) -> list[pa.Array]:
        out = np.zeros(len(texts))
        for a, b, data, offsets in slices(texts):
            cells, owner = _ngrams(data, offsets)
            out[a:b] = np.bincount(owner, shared.value[cells], minlength=b - a)
        return [pa.array(out)]

    return with_results(docs, text, weigh, T.StructType([T.StructField("weight", T.DoubleType())]))


def gumbel(key: Column, seed: int = 0) -> Column:
    """Noise from the standard Gumbel distribution, the same whenever a row is computed again."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) + 0.5) / float(1 << 53)
    return -F.log(-F.log(uniform))


def kth_largest(values: DataFrame, column: str, k: int) -> float:
    """The ``k``-th largest value, found by counting in ever finer bins instead of sorting."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    if low is None or k <= 0:
        return math.inf
    above = 0
    while high > low and (high - low) / _BINS > 1e-12 * max(1.0, abs(high), abs(low)):
        width = (high - low) / _BINS
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(_BINS - 1)).alias("bin")
        inside = values.where((F.col(column) >= low) & (F.col(column) <= high))
        for r in sorted(inside.groupBy(place).count().collect(), reverse=True):
            if above + r["count"] >= k:
                low, high = low + r["bin"] * width, min(high, low + (r["bin"] + 1) * width)
                break
            above += r["count"]
        else:
            break
        if r["count"] <= 1:
            break
    return low


def best_cut(scored: DataFrame, weight: str = "weight", good: str = "good") -> float:
    """The log weight that best parts labelled good from bad documents.

    Losing a share of the good ones counts ``CARE`` times as much as keeping the same share of the bad ones.
    """
    step = 0.25
    rows = (
        scored.where(F.col(good).isNotNull())
        .groupBy(F.floor(F.greatest(F.least(F.col(weight), F.lit(500.0)), F.lit(-500.0)) / step).alias("bin"))
        .agg(F.count_if(F.col(good)).alias("good"), F.count_if(~F.col(good)).alias("bad"))
        .orderBy("bin")
        .collect()
    )
    n_good, n_bad = (max(1, sum(r[c] for r in rows)) for c in ("good", "bad"))
    best, cut, lost, caught = 0.0, -math.inf, 0, 0
    for r in rows:
        lost, caught = lost + r["good"], caught + r["bad"]
        if caught / n_bad - CARE * lost / n_good > best:
            best, cut = caught / n_bad - CARE * lost / n_good, (r["bin"] + 1) * step
    return cut


def resample(
    docs: DataFrame, labels: DataFrame, good: Column, doc_id: str = "doc_id", text: str = "text", k: int | None = None
) -> DataFrame:
    """The sampled documents: their columns in ``row`` and ``found.weight``.

    ``labels`` has ``doc_id`` and the columns that ``good`` tells the target
    documents by.  At most ``LABELLED`` labels are used.  ``k`` is the number of
    documents to keep; by default as many as weigh more than the border that
    best parts good from bad labelled documents.  Without any labels, or with
    labels of one kind only, every document stays.  Rows that repeat an id share
    their noise; rows without an id are sampled like others.
    """
    use_shared_checkpoints(docs.sparkSession)
    chosen = (
        labels.where(F.col(doc_id).isNotNull())
        .select(F.col(doc_id).alias("__id"), F.coalesce(good, F.lit(False)).alias("__good"))
        .groupBy("__id")
        .agg(F.min("__good").alias("__good"))
        .orderBy(F.xxhash64("__id"))
        .limit(LABELLED)
    )
    marked = docs.select(doc_id, text).join(F.broadcast(chosen), F.col(doc_id) == F.col("__id"), "left")
    ratios = log_ratios(ngram_counts(marked, text, "__good").checkpoint())
    weighed = with_weights(docs, ratios, text)
    key = F.col("found.weight") * SHARPNESS + gumbel(F.col(f"row.`{doc_id}`"))
    scored = weighed.select(F.col(f"row.`{doc_id}`").alias("__doc"), "found.weight", key.alias("key"))
    scored = scored.join(F.broadcast(chosen), F.col("__doc") == F.col("__id"), "left").checkpoint()
    if k is None:
        k = scored.where(F.col("weight") >= best_cut(scored, good="__good")).count()
    return weighed.where(key >= kth_largest(scored, "key", k))
