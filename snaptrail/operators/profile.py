"""Profiles of a keyed log: sizes, versions per key and overactive keys.

All of these reduce each key before the shuffle, so a key holding a large share
of the rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def key_counts(df: DataFrame, key: str, name: str = "n") -> DataFrame:
    """Rows per key, NULL keys forming one group."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def log_profile(
    df: DataFrame,
    key: str,
    names: tuple[str, str, str] = ("total_rows", "distinct_keys", "repeated_keys"),
) -> DataFrame:
    """Exactly one row: all rows, distinct non-NULL keys, non-NULL keys on two or more rows.

    Returns zeros on an empty input.
    """
    total, distinct, repeated = names
    per_key = key_counts(df, key)
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias(total),
        F.count(key).cast("bigint").alias(distinct),
        F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).cast("bigint").alias(repeated),
    )


def rows_with_n_versions(df: DataFrame, key: str, n: int) -> DataFrame:
    """Every row whose non-NULL key occurs on exactly ``n`` rows; copies count separately.

    ``n + 1`` rows of a key are enough to rule it out.  Spark applies that limit
    in each task before the shuffle, so a key that holds a large share of the
    log costs no more than any other.
    """
    of_key = Window.partitionBy(key)
    some = df.where(F.col(key).isNotNull()).withColumn("__row", F.row_number().over(of_key.orderBy(key)))
    counted = some.where(F.col("__row") <= n + 1).withColumn("__rows", F.count(F.lit(1)).over(of_key))
    return counted.where(F.col("__rows") == n).select(*df.columns)


def versions_histogram(df: DataFrame, key: str, size_name: str, keys_name: str) -> DataFrame:
    """How many non-NULL keys have each number of rows."""
    per_key = key_counts(df.where(F.col(key).isNotNull()), key, size_name)
    return per_key.groupBy(size_name).agg(F.count(F.lit(1)).alias(keys_name)).select(
        F.col(size_name).cast("bigint"), F.col(keys_name).cast("bigint")
    )


def overactive_keys(df: DataFrame, key: str, version: str, min_rows: int) -> DataFrame:
    """Non-NULL keys with more than ``min_rows`` rows, with their first and last version."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("snapshots"),
            F.min(version).alias("first_update"),
            F.max(version).alias("last_update"),
        )
        .where(F.col("snapshots") > min_rows)
    )


