"""Keep the newest row of each key.

The top-1 ``row_number`` filter is planned by Spark as a ``WindowGroupLimit``
that already runs before the shuffle: each map task keeps only its newest row
per key, so a key holding a large share of the log sends at most one row per
input partition across the network.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaptrail.functions.order import newest_first, tiebreak_columns


def latest_per_key(
    df: DataFrame,
    key: str,
    version: str,
    tiebreak: Sequence[str] | None = None,
    rank_column: str | None = None,
) -> DataFrame:
    """The last row of each key in history order, whole and unchanged.

    ``tiebreak`` defaults to every other column in table order, which makes the
    winner independent of partitioning; pass ``[]`` when (key, version) is
    known to be unique so that Spark can prune unread columns.  NULL keys form
    one group.  With ``rank_column`` the result carries that column, always 1.
    """
    ties = tiebreak_columns(df, key, version) if tiebreak is None else list(tiebreak)
    window = Window.partitionBy(key).orderBy(*newest_first(version, ties))
    ranked = df.withColumn("__rn", F.row_number().over(window)).where(F.col("__rn") == 1)
    if rank_column is None:
        return ranked.drop("__rn")
    return ranked.withColumn(rank_column, F.col("__rn").cast("bigint")).drop("__rn")


def newest_rows(df: DataFrame, key: str, version: str, rows: int) -> DataFrame:
    """The last ``rows`` rows of each key in history order, or all of a key that has fewer.

    As above, a task passes on at most that many rows of a key.
    """
    window = Window.partitionBy(key).orderBy(*newest_first(version, tiebreak_columns(df, key, version)))
    return df.withColumn("__rn", F.row_number().over(window)).where(F.col("__rn") <= rows).drop("__rn")


def with_latest_values(df: DataFrame, key: str, version: str, columns: Mapping[str, str]) -> DataFrame:
    """All rows, each with the given columns of its key's latest row under new names; rows with a NULL key get NULLs.

    The side joined has one row per key, so the adaptive skew join can split
    the rows of a very large key over many tasks.
    """
    latest = latest_per_key(df.where(F.col(key).isNotNull()), key, version)
    side = latest.select(F.col(key).alias("__latest_key"), *[F.col(c).alias(name) for c, name in columns.items()])
    return df.join(side, df[key] == F.col("__latest_key"), "left").drop("__latest_key")


def latest_as_of(
    df: DataFrame,
    key: str,
    version: str,
    moment: Column,
    tiebreak: Sequence[str] | None = None,
) -> DataFrame:
    """State of every key as known at ``moment``: its latest row among rows versioned no later.

    Rows with a NULL version are not known at any moment and are left out.
    The filter runs before the reduction and reaches the Parquet scan.
    """
    known = df.where(F.col(version).isNotNull() & (F.col(version) <= moment))
    return latest_per_key(known, key, version, tiebreak)
