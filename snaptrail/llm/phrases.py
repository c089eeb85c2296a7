"""Collocations of two and more words, mined by dynamic itemset counting.

The documents are dealt into shards, which are scanned in turn, again and
again.  Single words are counted from the start.  A longer phrase is activated
at the end of the scan by which both its subphrases (without the last and
without the first word) have been found often enough, and is then counted for
exactly one cycle of shards.  So all lengths are counted interleaved, and
most phrases are never counted at all.

What a scan must know about the subphrases is in which scan each reached the
least frequency.  This is sent to the tasks as one table of fixed size per
length, by the hash of the phrase.  Phrases that share a cell are activated
together with the earliest of them: that may count a phrase in vain, but each
is still counted for one whole cycle, so all frequencies are exact.

Phrases are told apart by 64-bit hashes of their words and language.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaptrail.llm.words import Words, find_words, mix, ngram_hashes, slices
from snaptrail.sources.sinks import output_root

MOST_WORDS = 3
LEAST = 10
# A candidate goes if a longer one around it has at least this percentage of its occurrences.
INSIDE_PERCENT = 50
SHARDS = 2

CELL_BITS = 24
# Parts that documents are dealt into; each shard consists of several.
_PARTS = 16
_NOT_YET = 255
_ENDS_PIECE = np.zeros(256, dtype=bool)
_ENDS_PIECE[[*b".,;:!?\n\x0b\x0c\r"]] = True
_IN_WORD = ~_ENDS_PIECE
_IN_WORD[[*b" \t"]] = False

_COUNTS = "size int, since int, key long, n long"
_SPELLED = "key long, size int, lang_key long, phrase string, cuts array<long>, inside array<long>"


def _cell(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _phrases(data: np.ndarray, offsets: np.ndarray, langs: np.ndarray, most: int) -> tuple[Words, list, list]:
    """The texts' words; and per phrase length the key at each word, and whether a phrase of one piece starts there."""
    words = find_words(data, offsets, _IN_WORD)
    ends = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum(_ENDS_PIECE[data], out=ends[1:])
    piece = ends[words.start] + words.text  # neither ever falls, so the sum tells both apart
    single = mix(words.hash ^ langs[words.text].astype(np.uint64))
    keys, whole = [single], [np.ones(len(single), dtype=bool)]
    for size in range(2, most + 1):
        keys.append(ngram_hashes(single, size))
        whole.append(piece[size - 1 :] == piece[: len(keys[-1])] if len(keys[-1]) else np.zeros(0, dtype=bool))
    return words, keys, whole


def _count(shared, scan: int, shards: int, most: int):
    """Counts of the phrases that are active in this scan, by length, activating scan and key; size 0 counts all words."""

    def rows(size: int, since: np.ndarray, keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        columns = [pa.array(np.full(len(keys), size, np.int32)), pa.array(since.astype(np.int32)), pa.array(keys.view(np.int64))]
        return pa.RecordBatch.from_arrays([*columns, pa.array(n.astype(np.int64))], names=["size", "since", "key", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang = batch.column(1).to_numpy(zero_copy_only=False)
            for a, b, data, offsets in slices(batch.column(0)):
                words, keys, whole = _phrases(data, offsets, lang[a:b], most)
                if scan < shards:
                    for kind, found in ((0, lang[a:b][words.text].astype(np.int64).view(np.uint64)), (1, keys[0])):
                        found, n = np.unique(found, return_counts=True)
                        yield rows(kind, np.full(len(found), -1), found, n)
                for size in range(2, most + 1):
                    reached = shared.value[size - 2][_cell(keys[size - 2])].astype(np.int32)
                    since = np.maximum(reached[:-1], reached[1:])[: len(keys[size - 1])]
                    active = np.flatnonzero(whole[size - 1] & (since < scan) & (scan <= since + shards))
                    found, at, n = np.unique(keys[size - 1][active], return_index=True, return_counts=True)
                    yield rows(size, since[active][at], found, n)

    return run


def _spell(shared, most: int):
    """Words and subphrases of the phrases whose cell is set, once per task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = np.zeros(0, dtype=np.uint64)
        for batch in batches:
            lang = batch.column(1).to_numpy(zero_copy_only=False)
            for a, b, data, offsets in slices(batch.column(0)):
                words, keys, whole = _phrases(data, offsets, lang[a:b], most)
                signed = [k.view(np.int64) for k in keys]
                for size in range(2, most + 1):
                    wanted = np.flatnonzero(whole[size - 1] & shared.value[_cell(keys[size - 1])])
                    found, first = np.unique(keys[size - 1][wanted], return_index=True)
                    new = ~np.isin(found, done, assume_unique=True)
                    found, at = found[new], wanted[first[new]]
                    done = np.union1d(done, found)
                    cuts = [signed[n - 1][at + i] for k in range(1, size) for i, n in ((0, k), (k, size - k))]
                    inside = [signed[n - 1][at + i] for n in range(2, size) for i in range(size - n + 1)]
                    columns = [
                        pa.array(found.view(np.int64)),
                        pa.array(np.full(len(at), size, np.int32)),
                        pa.array(lang[a:b][words.text[at]].astype(np.int64)),
                        pa.array([words.spelled(i, size).decode() for i in at.tolist()], pa.string()),
                        _lists(cuts, len(at)),
                        _lists(inside, len(at)),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, names=["key", "size", "lang_key", "phrase", "cuts", "inside"])

    return run


def _lists(columns: list[np.ndarray], n: int) -> pa.Array:
    """One list per row with the row's value from each column."""
    values = np.stack(columns, axis=1).ravel() if columns else np.zeros(0, dtype=np.int64)
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * len(columns)), pa.array(values))


def _set_cells(keys: DataFrame) -> np.ndarray:
    """Which cells the keys fall into.  The answer has a fixed size, however many keys there are."""
    cell = F.shiftrightunsigned("key", 64 - CELL_BITS) + 1
    bits = F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("bits")
    out = np.zeros(1 << CELL_BITS, dtype=bool)
    for bucket, packed in keys.groupBy(F.bitmap_bucket_number(cell).alias("bucket")).agg(bits).collect():
        held = np.unpackbits(np.frombuffer(packed, dtype=np.uint8), bitorder="little").astype(bool)
        out[(bucket - 1) * len(held) : bucket * len(held)] = held
    return out


def _frequent(docs: DataFrame, out: str, most: int, least: int, shards: int) -> DataFrame:
    """``size``, ``key`` and ``n`` of all phrases with ``n >= least``; and as size 0 each language's number of words."""
    spark = docs.sparkSession
    reached = [np.full(1 << CELL_BITS, _NOT_YET, dtype=np.uint8) for _ in range(most - 1)]
    scan, last = 0, shards - 1
    enough = (F.col("n") >= least) | (F.col("size") == 0)
    while scan <= last:
        shared = spark.sparkContext.broadcast(reached)
        shard = docs.where(F.col("part") % shards == scan % shards).select("text", "lang_key")
        counts = shard.mapInArrow(_count(shared, scan, shards, most), _COUNTS)
        ending = F.col("since") == scan - shards
        if scan:  # phrases whose cycle ends with this scan are summed up with their earlier counts
            counts = counts.unionByName(spark.read.parquet(f"{out}/counts").where(ending).drop("scan"))
        counts = counts.groupBy("size", "since", "key").agg(F.sum("n").alias("n"))
        counts.where(~ending | enough).write.parquet(f"{out}/counts/scan={scan}")
        found = spark.read.parquet(f"{out}/counts/scan={scan}").where(enough)
        for size in range(1, most):
            new = _set_cells(found.where(F.col("size") == size)) & (reached[size - 1] == _NOT_YET)
            if new.any():
                reached[size - 1][new] = scan
                last = max(last, scan + shards)
        shared.unpersist()
        scan += 1
    return spark.read.parquet(f"{out}/counts").where(F.col("scan") == F.col("since") + shards).select("size", "key", "n")


def _spelled(docs: DataFrame, candidates: DataFrame, out: str, most: int) -> DataFrame:
    """The candidates with their text and subphrases.

    Most are found in a small part of the documents; only those that are not are searched for in larger ones.
    """
    spark, missing = docs.sparkSession, candidates
    for low, high in ((0, 1), (1, 4), (4, _PARTS)):
        shared = spark.sparkContext.broadcast(_set_cells(missing))
        texts = docs.where((F.col("part") >= low) & (F.col("part") < high)).select("text", "lang_key")
        found = texts.mapInArrow(_spell(shared, most), _SPELLED).distinct().join(missing.select("key", "n"), "key")
        found.write.parquet(f"{out}/spelled/part={low}")
        shared.unpersist()
        missing = missing.join(spark.read.parquet(f"{out}/spelled/part={low}").select("key"), "key", "left_anti")
    return spark.read.parquet(f"{out}/spelled").drop("part")


def association(a: Column, left: Column, right: Column) -> Column:
    """``floor(1000000 * a * a / (left * right))``, exact for counts of up to 15 digits."""
    a, left, right = (c.cast("decimal(15,0)") for c in (a, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left * right)


def mine_phrases(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    most_words: int = MOST_WORDS,
    least: int = LEAST,
    shards: int = SHARDS,
) -> DataFrame:
    """``lang``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score`` of every collocation.

    Texts are cut into pieces at punctuation and line breaks and these into
    words at blanks and tabs; ASCII letters compare without case.  Per
    language, phrases of 2 to ``most_words`` words within a piece that occur
    ``a >= least`` times are candidates.  Cut in two, a candidate has the
    frequencies ``l`` and ``r`` of its parts; of all cuts the one with the
    lowest :func:`association` counts, the earliest on ties.  Candidates mostly
    found inside a longer candidate are left out.  ``n`` is the number of words
    in the language.

    NULL texts are empty and NULL languages are ``und``.  Repeated rows count
    each time.  Without any candidate the result is empty.
    """
    out = f"{output_root(docs.sparkSession)}/phrases-{uuid.uuid4().hex}"
    named = F.coalesce(F.col(lang).cast("string"), F.lit("und"))
    sharded = docs.select(
        F.col(text).alias("text"),
        named.alias("lang"),
        F.xxhash64(named).alias("lang_key"),
        F.pmod(F.xxhash64(F.length(text), F.substring(text, 1, 64)), F.lit(_PARTS)).alias("part"),
    )
    frequent = _frequent(sharded, out, most_words, least, shards)
    spelled = _spelled(sharded, frequent.where("size >= 2"), out, most_words)

    counts = frequent.where("size >= 1").select("key", "n")
    halves = spelled.select("key", F.posexplode(F.expr("transform(sequence(1, size - 1), k -> struct(cuts[2 * k - 2] as lk, cuts[2 * k - 1] as rk))")))
    halves = halves.select("key", "pos", "col.*")
    left, right = counts.select(F.col("key").alias("lk"), F.col("n").alias("l")), counts.select(F.col("key").alias("rk"), F.col("n").alias("r"))
    cut = halves.join(left, "lk").join(right, "rk").join(counts.withColumnRenamed("n", "a"), "key")
    cut = cut.withColumn("score", association(F.col("a"), F.col("l"), F.col("r")))
    lowest = cut.groupBy("key").agg(F.min(F.struct("score", "pos", "l", "r")).alias("cut"))

    around = spelled.select(F.explode("inside").alias("key"), "n").groupBy("key").agg(F.max("n").alias("longer"))
    totals = frequent.where("size = 0").select(F.col("key").alias("lang_key"), F.col("n").alias("n_words"))
    names = sharded.select("lang_key", "lang").distinct()
    kept = spelled.join(around, "key", "left").where(f"longer is null or 100 * longer < {INSIDE_PERCENT} * n")
    return (
        kept.join(lowest, "key")
        .join(totals, "lang_key")
        .join(names, "lang_key")
        .select("lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", F.col("n_words").alias("n"), "cut.score")
    )


def ranked(phrases: DataFrame, most: int) -> DataFrame:
    """Each language's first ``most`` phrases by score, frequency and spelling, with their ``rank`` from 1."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    top = phrases.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return top.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
