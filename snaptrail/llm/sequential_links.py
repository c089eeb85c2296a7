"""Near-duplicate documents by banded MinHash candidates and sequential Bayesian verification.

1. Documents with equal sets of shingles become one node, so copies cost nothing further.
2. The MinHash signature of each node is cut into bands.  Nodes that agree in a
   band share a bucket and are candidates; a pair is looked at in its first common band only.
3. Candidates compare their signatures batch by batch.  After each batch a pair
   goes if the posterior probability that it reaches the threshold, given the
   hashes that agreed so far, is below the chosen miss probability.
4. Survivors are verified on their whole sets of shingles, the most similar
   first, unless earlier links of the bucket already join them.  So a bucket
   gives at most one link for each of its nodes.

A bucket of more than ``BLOCK`` nodes is cut into blocks.  At first nodes meet
within their block, which joins most that belong together.  Then the bucket's
largest component stays dealt over the blocks, and the nodes outside it visit
every block.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaptrail.llm.components import connected_components
from snaptrail.llm.rows import with_results
from snaptrail.llm.words import find_words, mix, shingles, slices
from snaptrail.sources.sinks import output_root

SHINGLE_WORDS = 4
THRESHOLD_PERCENT = 80
BANDS, ROWS = 24, 6
# Hashes compared at once, and the posterior probability of a true link below which a pair is given up.
BATCH = 24
MISS = 0.001
BLOCK = 2048

_HASHES = BANDS * ROWS
_FACTORS = mix(np.arange(101, 101 + _HASHES, dtype=np.uint64)) | np.uint64(1)
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[*b" \t\n\x0b\x0c\r"]] = False

_SKETCH = T.StructType(
    [T.StructField("n", T.LongType()), T.StructField("node", T.BinaryType()), T.StructField("sign", T.BinaryType())]
)


def _sets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each slice of texts their distinct shingles, sorted within each text, and the texts' offsets into them."""
    for _, _, data, offsets in slices(texts):
        hashes, first = shingles(find_words(data, offsets, _IN_WORD), SHINGLE_WORDS)
        owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
        order = np.lexsort((hashes, owner))
        hashes, new = hashes[order], np.ones(len(order), dtype=bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        yield hashes[new], np.searchsorted(owner[new], np.arange(len(first)))


def _sketch(texts: pa.Array) -> list[pa.Array]:
    """Size, 128-bit digest and signature of each text's set; digest and signature are NULL for empty sets."""
    sizes, nodes, signs = [], [], []
    for hashes, first in _sets(texts):
        n = np.diff(first)
        some = np.flatnonzero(n)
        digest = np.zeros((len(n), 2), dtype="<u8")
        sign = np.zeros((len(n), _HASHES), dtype="<u2")
        if len(some):
            for k in range(2):
                digest[some, k] = np.add.reduceat(mix(hashes + np.uint64(k)), first[some])
            for k, factor in enumerate(_FACTORS):
                sign[some, k] = mix(np.minimum.reduceat(hashes * factor, first[some])) >> np.uint64(48)
        sizes.append(n)
        nodes += [row.tobytes() if size else None for row, size in zip(digest, n)]
        signs += [row.tobytes() if size else None for row, size in zip(sign, n)]
    n = np.concatenate(sizes) if sizes else np.zeros(0, dtype=np.int64)
    return [pa.array(n.astype(np.int64)), pa.array(nodes, pa.binary()), pa.array(signs, pa.binary())]


def least_matches(threshold: float, miss: float = MISS) -> list[int]:
    """Per batch, the fewest agreeing hashes with which a pair may still reach the threshold.

    With a uniform prior, the similarity given ``m`` agreeing hashes of ``n`` has
    a beta distribution; its tail above the threshold is a binomial sum.
    """
    out = []
    for n in range(BATCH, _HASHES + 1, BATCH):
        tail = 0.0
        for m in range(n + 1):
            tail += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
            if tail >= miss:
                break
        out.append(m)
    return out


def _compare(sign: np.ndarray, group: np.ndarray, least: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Surviving pairs of rows from different groups, with their number of agreeing hashes."""
    found = []
    for low in range(0, len(sign), 64):
        part = sign[low : low + 64]
        matches = np.zeros((len(part), len(sign)), dtype=np.int16)
        for k in range(BATCH):
            matches += part[:, k, None] == sign[None, :, k]
        later = np.arange(len(sign))[None, :] > np.arange(low, low + len(part))[:, None]
        i, j = np.nonzero((matches >= least[0]) & later & (group[low : low + 64, None] != group[None, :]))
        n, i = matches[i, j].astype(np.int64), i + low
        for k, enough in enumerate(least[1:], 1):
            batch = slice(k * BATCH, (k + 1) * BATCH)
            n = n + (sign[i, batch] == sign[j, batch]).sum(axis=1)
            alive = n >= enough
            i, j, n = i[alive], j[alive], n[alive]
        found.append((i, j, n))
    return tuple(np.concatenate(column) for column in zip(*found))


def _links(least: list[int], percent: int):
    """Links that join the nodes of each block; rows ``(band, bucket, block, node, component, sign, text)`` come sorted."""

    def links(rows: list[tuple]) -> tuple[list[bytes], list[bytes]]:
        numbers = {c: k for k, c in enumerate(dict.fromkeys(r[4] for r in rows))}
        group = np.array([numbers[r[4]] for r in rows])
        sign = np.frombuffer(b"".join([r[5] for r in rows]), dtype="<u2").reshape(len(rows), _HASHES)
        i, j, n = _compare(sign, group, least)
        common = (sign[i] == sign[j]).reshape(-1, BANDS, ROWS).all(axis=2).argmax(axis=1)
        order = np.argsort(-n, kind="stable")
        order = order[common[order] == rows[0][0]]
        i, j = i[order], j[order]
        needed = np.union1d(i, j)
        texts = pa.array([rows[k][6] for k in needed.tolist()], pa.large_string())
        sets = dict(zip(needed.tolist(), (h[x:y] for h, f in _sets(texts) for x, y in zip(f[:-1], f[1:]))))
        up, out = list(range(len(numbers))), ([], [])

        def root(x: int) -> int:
            while up[x] != x:
                up[x] = x = up[up[x]]
            return x

        for x, y in zip(i.tolist(), j.tolist()):
            a, b = root(group[x]), root(group[y])
            if a != b:
                both = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
                if 100 * both >= percent * (len(sets[x]) + len(sets[y]) - both):
                    up[a] = b
                    out[0].append(rows[x][3])
                    out[1].append(rows[y][3])
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def done() -> Iterator[pa.RecordBatch]:
            if len(held) > 1:
                yield pa.RecordBatch.from_arrays([pa.array(side, pa.binary()) for side in links(held)], names=["a", "b"])

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                for row in zip(*[c.to_pylist() for c in batch.slice(at, 500).columns]):
                    if held and held[-1][:3] != row[:3]:
                        yield from done()
                        held = []
                    held.append(row)
        yield from done()

    return run


def link_documents(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = THRESHOLD_PERCENT, miss: float = MISS
) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    Words are what stands between white space; ASCII letters compare without
    case.  Two documents are linked if ``percent`` of the four-word shingles in
    either are in both.  A text of fewer words is one shingle.  A text without
    words, NULL included, is linked with nothing.  ``component_id`` is the
    smallest id among the documents connected by links, and ``kept`` marks it.

    Rows that repeat an id are judged by their own texts.  Rows without an id
    are linked like others, and kept only if no document connected has an id.
    """
    spark = docs.sparkSession
    out = f"{output_root(spark)}/links-{uuid.uuid4().hex}"

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    plain = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("mark"))
    sketches = stored(with_results(plain, "text", _sketch, _SKETCH).select("row.doc_id", "row.mark", "found.*"), "sketches")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "mark", "sign")).alias("first")
    nodes = stored(sketches.where("node is not null").groupBy("node").agg(first).select("node", "first.*"), "nodes")

    band = [F.xxhash64(F.substring("sign", 1 + 2 * ROWS * k, 2 * ROWS)) for k in range(BANDS)]
    banded = nodes.select("node", F.posexplode(F.array(*band)).alias("band", "bucket"))
    sizes = banded.groupBy("band", "bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = stored(banded.join(sizes, ["band", "bucket"]), "shared")
    members = shared.select("node").distinct().join(nodes, "node")
    source = plain.join(members.select("node", "doc_id", "mark"), ["mark"]).where(plain["doc_id"].eqNullSafe(members["doc_id"]))
    held = stored(source.select("node", "text").dropDuplicates(["node"]).join(nodes.select("node", "sign"), "node"), "held")

    least, keys = least_matches(percent / 100, miss), ["band", "bucket", "block"]

    def verified(rows: DataFrame, name: str) -> DataFrame:
        blocks = rows.join(held, "node").select(*keys, "node", "component", "sign", "text")
        blocks = blocks.repartition(*keys).sortWithinPartitions(*keys, "node")
        return stored(blocks.mapInArrow(_links(least, percent), "a binary, b binary"), name)

    blocks = F.ceil(F.col("size") / BLOCK)
    own_block = F.pmod(F.xxhash64("node"), blocks)
    links = verified(shared.select("band", "bucket", own_block.alias("block"), "node", F.col("node").alias("component")), "links")
    classes = connected_components(links)
    large = shared.where(F.col("size") > BLOCK)
    if not large.isEmpty():
        placed = large.join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
        parts = placed.groupBy("band", "bucket", "component").agg(F.count(F.lit(1)).alias("n"))
        main = parts.groupBy("band", "bucket").agg(F.max(F.struct("n", "component")).alias("main"), F.count(F.lit(1)).alias("parts"))
        visits = F.when(F.col("component") == F.col("main.component"), F.array(own_block)).otherwise(
            F.sequence(F.lit(0).cast("long"), blocks - 1)
        )
        apart = placed.join(main.where("parts > 1"), ["band", "bucket"])
        rest = verified(apart.select("band", "bucket", F.explode(visits).alias("block"), "node", "component"), "rest")
        classes = connected_components(links.union(rest))
    labelled = nodes.join(classes, "node", "left").select("node", "doc_id", F.coalesce("component", "node").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = labelled.join(smallest, "component").select("node", "component_id")
    return sketches.join(named, "node", "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
