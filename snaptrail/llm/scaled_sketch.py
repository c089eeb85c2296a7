"""Fingerprints that keep every word-shingle hash below a fixed share of the hash range.

The share is the same for every text, so sketches grow with their texts, the
sketch of a union is the union of the sketches, and a short text's share
inside a very long one can be estimated as well as the likeness of two equals.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SHARE = 1 / 8

# Texts that stand together in one window; ids are unique, so a group has at most this many.
GROUP_BITS = 8


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def sketch(text: Column, share: float = SHARE, n: int = SHINGLE_WORDS) -> Column:
    """Sorted distinct hashes of the text's ``n``-word shingles that fall below ``share`` of the hash range.

    A text of fewer words is one shingle; NULL, empty and wordless texts have
    none.  Words are runs of digits, letters and non-ASCII characters in lower
    case.  The same rule holds for every text, so a short one may have an empty
    sketch: one of ``k`` shingles does with probability ``(1 - share) ** k``.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")
    limit, nothing = min(int(share * (1 << 63)), (1 << 63) - 1), F.array().cast("array<bigint>")

    # Without their lowest bit the hashes are never negative.
    def of_hashes(hashes: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.size(hashes) - n + 1, F.lit(1)))
        shingles = F.transform(places, lambda i: F.shiftrightunsigned(F.xxhash64(F.slice(hashes, i, n)), 1))
        return F.when(F.size(hashes) == 0, nothing).otherwise(of_shingles(shingles))

    def of_shingles(shingles: Column) -> Column:
        return F.array_sort(F.array_distinct(F.filter(shingles, lambda h: h < limit)))

    return _with(F.transform(words, lambda w: F.xxhash64(w)), of_hashes)


def spelled(sketched: Column) -> Column:
    """A sketch as text: 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(sketched, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of the two texts' shingles that both have; NULL for two empty sketches, which tell nothing."""
    common = F.size(F.array_intersect(a, b))
    return F.when(F.size(a) + F.size(b) > 0, common / (F.size(a) + F.size(b) - common))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of ``a``'s shingles that ``b`` has too; NULL for an empty ``a``, which tells nothing."""
    return F.when(F.size(a) > 0, F.size(F.array_intersect(a, b)) / F.size(a))


def _next_lower(ids: DataFrame, low: int, high: int) -> DataFrame:
    """For distinct values ``id`` between ``low`` and ``high``: the next lower one as ``below``, NULL for the lowest.

    Values that share all but their last bits are looked up in one window; the
    lowest of such a group continues with the top of the next lower group,
    which the same search over the groups finds.
    """
    if high - low < 1 << 12:
        return ids.withColumn("below", F.lead("id").over(Window.orderBy(F.desc("id"))))
    group = F.shiftright("id", 10)
    inside = ids.select("id", group.alias("grp")).withColumn(
        "below", F.lead("id").over(Window.partitionBy("grp").orderBy(F.desc("id")))
    )
    tops = ids.groupBy(group.alias("id")).agg(F.max("id").alias("top"))
    groups = _next_lower(tops.select("id"), low >> 10, high >> 10)
    across = groups.join(tops.select(F.col("id").alias("below"), "top"), "below").select(F.col("id").alias("grp"), "top")
    return inside.join(across, "grp", "left").select("id", F.coalesce("below", "top").alias("below"))


def with_next_text(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``text`` and ``next_text``: the text of the document with the next lower id, after the last the first's.

    NULL texts count as empty.  Rows that repeat an id follow one another; rows
    without an id stand before the others in a group of their own.
    """
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    low, high = rows.agg(F.min("doc_id"), F.max("doc_id")).first()
    group = F.shiftright("doc_id", GROUP_BITS)
    order = Window.partitionBy("grp").orderBy(F.desc("doc_id"))
    inside = rows.withColumn("grp", group).select("*", F.lead("text").over(order).alias("next_text"))
    if low is None:
        return inside.select("doc_id", "text", F.coalesce("next_text", "text").alias("next_text"))
    tops = rows.where("doc_id is not null").groupBy(group.alias("grp")).agg(F.max_by("text", "doc_id").alias("top_text"))
    low, high = low >> GROUP_BITS, high >> GROUP_BITS
    chain = _next_lower(tops.select(F.col("grp").alias("id")), low, high).select(
        F.col("id").alias("grp"), F.coalesce("below", F.lit(high)).alias("below")
    )
    across = chain.join(tops.withColumnRenamed("grp", "below"), "below").select("grp", "top_text")
    # The groups stand together already, so this join moves only the tops.
    return inside.join(across, "grp", "left").select(
        "doc_id", "text", F.coalesce("next_text", "top_text", "text").alias("next_text")
    )
