"""Grouped counts and means of fact rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaptrail.functions.numeric import mean_half_away


def group_summary(
    df: DataFrame,
    by: Sequence[str],
    count_name: str,
    count_of: str | None = None,
    mean_of: str | None = None,
    mean_name: str = "mean",
    scale: int = 2,
) -> DataFrame:
    """Per group (NULL a value of each column): a count and optionally a rounded mean.

    ``count_of`` counts non-NULL values of that column; by default all rows.
    The mean skips NULLs and is rounded half away from zero to ``scale`` places.
    """
    count: Column = F.count(F.col(count_of) if count_of else F.lit(1)).cast("bigint")
    aggs = [count.alias(count_name)]
    if mean_of is not None:
        aggs.append(mean_half_away(mean_of, scale).alias(mean_name))
    return df.groupBy(*by).agg(*aggs)


def pivot_counts(
    df: DataFrame,
    by: str,
    column: str,
    values: Sequence[tuple[str, str]],
    null_name: str | None = None,
) -> DataFrame:
    """One row per ``by`` value and one count column per listed value of ``column``.

    ``values`` pairs a value with its output column.  ``null_name`` adds a
    column counting NULLs.  Absent pairs are 0 and other values are ignored.
    The columns are conditional counts in a single aggregation.
    """
    aggs = [
        F.count_if(F.col(column) == F.lit(v)).cast("bigint").alias(name) for v, name in values
    ]
    if null_name:
        aggs.append(F.count_if(F.col(column).isNull()).cast("bigint").alias(null_name))
    return df.groupBy(by).agg(*aggs)
