"""Documents whose five-word shingles overlap by at least a given Jaccard similarity.

1. Equal texts become one text with a count, so copies cost nothing further.
2. Each text gets a MinHash signature.  An LSH forest of ``TREES`` prefix tries
   holds it under ``TREES`` labels of ``DEPTH`` hashes.  A trie is its labels in
   sorted order, cut into even ranges: neighbours share the longest prefixes,
   and the shared prefix shortens with the distance.  From each text the search
   goes back neighbour by neighbour until the shared prefix is shorter than the
   depth at which a pair at the threshold is found in some tree with
   probability ``RECALL``, or ``NEIGHBOURS`` texts have been compared.
   Neighbours with alike signatures join clusters.
3. Texts that share a prefix of that depth but still belong to different
   clusters are then all compared, however many share it: those outside the
   prefix's largest cluster meet every other one, in blocks of bounded size.
4. Within a cluster all pairs are verified on their exact shingle sets, in
   blocks as well.  Only the number of links of each text and a spanning forest
   leave a block, never all pairs.
5. Verified links connect texts to classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaptrail.llm.components import connected_components
from snaptrail.llm.rows import use_shared_checkpoints, with_results
from snaptrail.llm.words import find_words, mix, shingles, slices

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TREES, DEPTH = 12, 8
RECALL = 0.998
NEIGHBOURS = 16
# Further hashes, of one byte each, by which neighbours are compared but not searched.
COMPARED = 96
# How many standard deviations below the threshold the share of equal hashes may lie for neighbours to
# join a cluster: one pair in 30,000 at the threshold falls below, and texts of half that likeness never reach it.
DEVIATIONS = 4.0
# Texts of one cluster that meet in one block.
BLOCK = 256
# Signatures on either side of a block in which texts of different clusters meet.
SIGNATURE_BLOCK = 2048

_HASHES = TREES * DEPTH
_FACTORS = mix(np.arange(1, _HASHES + COMPARED + 1, dtype=np.uint64)) | np.uint64(1)


def prefix_depth(threshold: float = THRESHOLD, recall: float = RECALL) -> int:
    """Longest prefix at which pairs at the threshold still meet in some tree with the wanted probability."""
    for depth in range(DEPTH, 1, -1):
        if 1 - (1 - threshold**depth) ** TREES >= recall:
            return depth
    return 1


def least_alike(threshold: float = THRESHOLD) -> float:
    """Share of equal hashes from which neighbours are taken for one cluster."""
    return threshold - DEVIATIONS * (threshold * (1 - threshold) / len(_FACTORS)) ** 0.5


def _sign(texts: pa.Array) -> list[pa.Array]:
    """Signature of each text: two bytes for each hash of the tries, one for each further one; NULL without words."""
    out: list[bytes | None] = []
    for a, b, data, offsets in slices(texts):
        hashes, first = shingles(find_words(data, offsets), SHINGLE_WORDS)
        some = np.flatnonzero(np.diff(first))
        least = np.zeros((b - a, len(_FACTORS)), dtype=">u2")
        if len(some):
            for k, factor in enumerate(_FACTORS):
                smallest = np.minimum.reduceat(hashes * factor, first[some])
                least[some, k] = mix(smallest) >> np.uint64(48)
        filled = np.diff(first) > 0
        searched, compared = least[:, :_HASHES], least[:, _HASHES:].astype(np.uint8)
        out += [x.tobytes() + y.tobytes() if ok else None for x, y, ok in zip(searched, compared, filled)]
    return [pa.array(out, pa.binary())]


class _Forest:
    """Joins items to groups and remembers the joins that were new."""

    def __init__(self) -> None:
        self.up: dict[int, int] = {}
        self.links: list[tuple[int, int]] = []

    def root(self, x: int) -> int:
        while (up := self.up.get(x, x)) != x:
            self.up[x] = self.up.get(up, up)
            x = up
        return x

    def join(self, x: int, y: int) -> None:
        a, b = self.root(x), self.root(y)
        if a != b:
            self.up[max(a, b)] = min(a, b)
            self.links.append((x, y))


def _neighbour_links(depth: int, alike: float):
    """Links between neighbours of the sorted labels; one range of one trie at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail_label, tail_sign, tail_node = None, None, None
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            label = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint8).reshape(n, -1)
            sign = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(n, -1)
            node = np.array(batch.column(2).to_pylist(), dtype=np.int64)
            if tail_node is not None:
                label, sign = np.concatenate([tail_label, label]), np.concatenate([tail_sign, sign])
                node = np.concatenate([tail_node, node])
            groups = _Forest()
            for back in range(1, min(NEIGHBOURS, len(node) - 1) + 1):
                # A label begins with its tree's number and has two bytes for each hash.
                near = np.flatnonzero((label[back:, : 1 + 2 * depth] == label[:-back, : 1 + 2 * depth]).all(axis=1))
                if not len(near):
                    break
                near = near[(sign[near + back] == sign[near]).mean(axis=1) >= alike]
                for i in near.tolist():
                    groups.join(int(node[i]), int(node[i + back]))
            tail_label, tail_sign, tail_node = label[-NEIGHBOURS:], sign[-NEIGHBOURS:], node[-NEIGHBOURS:]
            links = np.array(groups.links, dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])

    return run


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows that agree in the first three columns, which come in sorted order."""
    held: list[tuple] = []
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            for row in zip(*[c.to_pylist() for c in batch.slice(at, 500).columns]):
                if held and held[-1][:3] != row[:3]:
                    yield held
                    held = []
                held.append(row)
    if held:
        yield held


def _cluster_links(alike: float):
    """Links between clusters with alike texts; rows ``(prefix, block_a, block_b, outside, cluster, sign)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _blocks(batches):
            outside = np.array([r[3] for r in rows])
            cluster = np.array([r[4] for r in rows], dtype=np.int64)
            sign = np.frombuffer(b"".join([r[5] for r in rows]), np.uint8).reshape(len(rows), -1)
            others, other_sign, groups = cluster[~outside], sign[~outside], _Forest()
            for own, own_sign in zip(cluster[outside].tolist(), sign[outside]):
                near = np.flatnonzero(others != own)
                near = near[(other_sign[near] == own_sign).mean(axis=1) >= alike]
                for other in np.unique(others[near]).tolist():
                    groups.join(own, other)
            links = np.array(groups.links, dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])

    return run


def _similar(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which pairs of shingle sets are at least as similar as the threshold, as a square matrix."""
    n, sizes = len(sets), np.array([len(s) for s in sets], dtype=np.float64)
    if n == 2:
        common = np.array([[0, len(np.intersect1d(*sets, assume_unique=True))]] * 2, dtype=np.float64)
        common = np.maximum(common, common[::-1, ::-1])
    else:
        _, column = np.unique(np.concatenate(sets), return_inverse=True)
        row = np.repeat(np.arange(n), sizes.astype(np.int64))
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        common, step = np.zeros((n, n)), 8192
        for low in range(0, int(column[-1]) + 1, step):
            a, b = np.searchsorted(column, [low, low + step])
            member = np.zeros((n, step), dtype=np.float32)
            member[row[a:b], column[a:b] - low] = 1
            common += member @ member.T
    # Compared without division, so that a pair exactly at the threshold counts.
    found = common * (1 + threshold) >= threshold * (sizes[:, None] + sizes[None, :]) - 1e-9
    np.fill_diagonal(found, False)
    return found


def _verify(threshold: float):
    """Links within the blocks of rows ``(cluster, block_a, block_b, block, node, copies, text)`` in sorted order."""

    def block(rows: list[tuple]) -> tuple[list[int], list[int], list[int]]:
        _, first, second, *_ = rows[0]
        sets = []
        for _, _, data, offsets in slices(pa.array([r[6] for r in rows], pa.large_string())):
            hashes, at = shingles(find_words(data, offsets), SHINGLE_WORDS)
            sets += [np.unique(hashes[a:b]) for a, b in zip(at[:-1], at[1:])]
        found = _similar(sets, threshold) if len(rows) > 1 else np.zeros((1, 1), dtype=bool)
        if first != second:  # pairs inside a block are found where it meets itself
            side = np.array([r[3] == first for r in rows])
            found &= side[:, None] != side[None, :]
        links = found @ np.array([r[5] for r in rows], dtype=np.int64)
        groups, nodes = _Forest(), [r[4] for r in rows]
        for i in np.flatnonzero(links):
            for j in np.flatnonzero(found[i, :i]):
                groups.join(nodes[j], nodes[i])
        return nodes, links.tolist(), groups.links

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _blocks(batches):
            nodes, links, joins = block(rows)
            a = nodes + [x for x, _ in joins]
            b = [None] * len(nodes) + [y for _, y in joins]
            n = links + [0] * len(joins)
            yield pa.RecordBatch.from_arrays(
                [pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(n, pa.int64())], names=["a", "b", "links"]
            )

    return run


def _one_text_per_id(plain: DataFrame, single: DataFrame) -> DataFrame:
    """``plain`` without rows that lack an id or repeat one; of each repeated id the text that ``single`` names stays.

    Only the rows of repeated ids are grouped, and only if there are any.
    """
    known = plain.where("doc_id is not null")
    repeated = single.where("n > 1").select("doc_id", "key")
    if repeated.isEmpty():
        return known
    chosen = known.withColumn("key", F.md5(F.col("text").cast("binary"))).join(repeated, ["doc_id", "key"], "left_semi")
    one = chosen.groupBy("doc_id").agg(F.first("text").alias("text"))  # equal texts
    return known.join(repeated, "doc_id", "left_anti").unionByName(one)


def _labels(signs: DataFrame, *keep: str) -> DataFrame:
    """Each text's label in every trie, with the bytes by which signatures are compared."""
    tree, width = F.col("tree"), 2 * DEPTH
    return signs.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1)))).select(
        F.concat(F.unhex(F.lpad(F.hex(tree), 2, "0")), F.substring("sign", tree * width + 1, F.lit(width))).alias("label"),
        # One byte of each hash is enough to compare signatures.
        F.concat(
            F.unhex(F.regexp_replace(F.hex(F.substring("sign", 1, 2 * _HASHES)), "..(..)", "$1")),
            F.substring("sign", 2 * _HASHES + 1, COMPARED),
        ).alias("sign"),
        "node",
        *keep,
    )


def _join_clusters(signs: DataFrame, clusters: DataFrame, depth: int, alike: float) -> DataFrame:
    """``clusters``, joined where texts of different ones share a prefix of a trie and have alike signatures."""
    partitions = int(signs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tagged = signs.join(clusters, "node", "left").withColumn("cluster", F.coalesce("component", "node"))
    prefix = F.xxhash64(F.substring("label", 1, 1 + 2 * depth)).alias("prefix")
    sharing = _labels(tagged, "cluster").select(prefix, "node", "cluster")
    mixed = sharing.groupBy("prefix").agg(F.min("cluster").alias("low"), F.max("cluster").alias("high")).where("low != high")
    members = sharing.join(mixed.select("prefix"), "prefix").checkpoint()
    if members.isEmpty():
        return clusters

    parts = members.groupBy("prefix", "cluster").agg(F.count(F.lit(1)).alias("n"))
    largest = parts.groupBy("prefix").agg(F.sum("n").alias("size"), F.max(F.struct("n", "cluster")).alias("main"))
    placed = members.join(largest, "prefix").select(
        "prefix",
        "node",
        "cluster",
        (F.col("cluster") != F.col("main.cluster")).alias("outside"),
        F.ceil(F.col("size") / SIGNATURE_BLOCK).alias("blocks_a"),
        F.ceil((F.col("size") - F.col("main.n")) / SIGNATURE_BLOCK).alias("blocks_b"),
    )

    def own(blocks: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(blocks))

    def every(blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(blocks) - 1))

    visited = placed.select("prefix", own("blocks_a").alias("a"), every("blocks_b").alias("b"), F.lit(False).alias("outside"), "node", "cluster")
    visitors = placed.where("outside").select("prefix", every("blocks_a").alias("a"), own("blocks_b").alias("b"), "outside", "node", "cluster")
    compared = _labels(signs).where(F.substring("label", 1, 1) == F.unhex(F.lit("00"))).select("node", "sign")
    rows = visited.union(visitors).join(compared, "node").select("prefix", "a", "b", "outside", "cluster", "sign")
    keys = ["prefix", "a", "b"]
    links = rows.repartition(partitions, *keys).sortWithinPartitions(*keys).mapInArrow(_cluster_links(alike), "a long, b long").checkpoint()
    if links.isEmpty():
        return clusters
    return connected_components(clusters.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links))


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = THRESHOLD, recall: float = RECALL
) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` of every document.

    Two documents are linked if the sets of their five-word shingles have a
    Jaccard similarity of at least ``threshold``, or if their texts are equal.
    ``n_links`` is the number of other documents a document is linked to.
    ``class_id`` is the smallest id of the documents connected by links.

    A text of fewer than five words, but not none, is one shingle.  Texts
    without words, NULL included, are linked only to equal texts; NULL counts
    as empty.  Rows without an id have a NULL class and no links.  Rows that
    repeat an id count as copies of one text, the smallest.
    """
    spark = docs.sparkSession
    use_shared_checkpoints(spark)
    plain = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    keyed = plain.select("doc_id", F.md5(F.col("text").cast("binary")).alias("key"))
    known = keyed.where("doc_id is not null")
    single = known.groupBy("doc_id").agg(F.min("key").alias("key"), F.count(F.lit(1)).alias("n")).checkpoint()
    copies = single.groupBy("key").agg(F.min("doc_id").alias("node"), F.sum("n").alias("copies")).checkpoint()

    signature = T.StructType([T.StructField("sign", T.BinaryType())])
    signed = with_results(_one_text_per_id(plain, single), "text", _sign, signature)
    signs = (
        signed.select(F.col("row.doc_id").alias("node"), "found.sign")
        .join(copies.select("node"), "node", "left_semi")
        .where("sign is not null")
        .groupBy("node")
        .agg(F.min("sign").alias("sign"))
        .checkpoint()
    )
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    depth, alike = prefix_depth(threshold, recall), least_alike(threshold)
    tries = _labels(signs).repartitionByRange(partitions, "label", "node").sortWithinPartitions("label", "node")
    neighbours = tries.mapInArrow(_neighbour_links(depth, alike), "a long, b long")
    clusters = _join_clusters(signs, connected_components(neighbours), depth, alike)

    size = clusters.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    members = clusters.join(size, "component").join(copies, "node")
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    others = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    placed = members.withColumn("block", block).withColumn("other", others)
    meetings = placed.select(
        F.col("component").alias("cluster"),
        F.least("block", "other").alias("block_a"),
        F.greatest("block", "other").alias("block_b"),
        "block",
        "node",
        "copies",
    )
    texts = _one_text_per_id(plain, single).withColumnRenamed("doc_id", "node")
    keys = ["cluster", "block_a", "block_b"]
    rows = meetings.join(texts, "node").select(*keys, "block", "node", "copies", "text")
    blocks = rows.repartition(partitions, *keys).sortWithinPartitions(*keys, "node")
    verified = blocks.mapInArrow(_verify(threshold), "a long, b long, links long").checkpoint()
    classes = connected_components(verified.where("b is not null").select("a", "b"))
    links = verified.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))

    found = (
        copies.join(links, "node", "left")
        .join(classes, "node", "left")
        .select(
            "key",
            F.coalesce("component", "node").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    return (
        keyed.join(single.withColumnRenamed("key", "own").select("doc_id", "own"), "doc_id", "left")
        .join(found.withColumnRenamed("key", "own"), "own", "left")
        .select("doc_id", "class_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
    )
