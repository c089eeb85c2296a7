"""Data-quality checks on a keyed log and its dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptrail.operators.dimensions import small_enough_to_broadcast

# Hashes of repeated rows up to this many are broadcast.
MARK_BROADCAST_ROWS = 5_000_000


def varying_within_key(df: DataFrame, key: str, column: str, name: str) -> DataFrame:
    """Keys (NULL one group) where a column meant to be constant has over one distinct non-NULL value.

    Distinct pairs are found first and counted second, two aggregations that
    both combine on the map side, so one large key is never held in a task.
    """
    pairs = df.where(F.col(column).isNotNull()).select(key, column).distinct()
    return (
        pairs.groupBy(key)
        .agg(F.count(F.lit(1)).cast("bigint").alias(name))
        .where(F.col(name) > 1)
    )


def order_violations(df: DataFrame, earlier: str, later: str) -> DataFrame:
    """Rows where ``later`` is strictly before ``earlier``; a NULL is never a violation."""
    return df.where(F.col(later) < F.col(earlier))


def _marked(df: DataFrame) -> DataFrame:
    return df.withColumn("__mark", F.xxhash64(*df.columns))


def repeated_marks(df: DataFrame) -> DataFrame:
    """Hashes that two or more rows share."""
    return _marked(df).groupBy("__mark").agg(F.count(F.lit(1)).alias("__n")).where("__n > 1").select("__mark")


def repeated_rows(df: DataFrame, count_name: str = "copies", marks: DataFrame | None = None) -> DataFrame:
    """Each distinct row occurring twice or more, with its number of copies.

    Rows are first counted by a hash, which takes far less memory than whole
    rows.  Only rows whose hash repeats are then grouped by every column, which
    treats NULL as equal to NULL.  ``marks`` are the ``repeated_marks`` of
    ``df`` where they are stored already.
    """
    cols = df.columns
    marks = repeated_marks(df) if marks is None else marks
    if small_enough_to_broadcast(marks, MARK_BROADCAST_ROWS):
        marks = F.broadcast(marks)
    return (
        _marked(df).join(marks, "__mark", "left_semi")
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).cast("bigint").alias(count_name))
        .where(F.col(count_name) > 1)
    )


def duplicate_keys(dim: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values listed on two or more rows of a dimension."""
    return (
        dim.groupBy(key)
        .agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
        .where(F.col("copies") > 1)
        .select(F.lit(table_name).alias("table_name"), F.col(key).alias("code"), "copies")
    )


def orphan_codes(
    facts: DataFrame, column: str, dim: DataFrame, dim_key: str, count_name: str
) -> DataFrame:
    """Non-NULL codes of ``facts[column]`` that match no dimension key, with their row counts.

    The anti-join is against the distinct dimension keys only.
    """
    keys = dim.select(F.col(dim_key).alias(column)).where(F.col(column).isNotNull()).distinct()
    used = facts.where(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).cast("bigint").alias(count_name)
    )
    return used.join(keys, on=column, how="left_anti")


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows over ``columns`` (all by default), NULL equal to NULL."""
    return df.dropDuplicates(list(columns) if columns else None)


def tied_latest_versions(df: DataFrame, key: str, version: str) -> DataFrame:
    """Non-NULL keys whose greatest non-NULL version is carried by two or more distinct rows.

    Rows are told apart by a 64-bit hash.  The greatest and the smallest hash
    among a key's rows of its greatest version differ if there are two such
    rows, so only keys, versions and hashes are shuffled.
    """
    # The hash itself skips NULLs, so it also covers where they stand.
    mark = F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])
    dated = df.where(F.col(key).isNotNull() & F.col(version).isNotNull()).select(key, version, mark.alias("__mark"))
    top = dated.groupBy(key).agg(
        F.max(F.struct(version, "__mark")).getField("__mark").alias("__greatest"),
        F.max(F.struct(F.col(version), F.bitwise_not("__mark").alias("__not"))).getField("__not").alias("__not_smallest"),
    )
    return top.where(F.col("__greatest") != F.bitwise_not("__not_smallest")).select(key)
