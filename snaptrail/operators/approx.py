"""Approximate aggregates that stay cheap on very large groups.

``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx``
(Greenwald-Khanna summaries) are partial aggregates: each task builds a
fixed-size sketch and only sketches cross the shuffle, so one group holding a
third of the log costs no more memory than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct counts: 1%, well inside a 5% bound.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantiles: an error of at most n / 10000 positions.
QUANTILE_ACCURACY = 10_000


def approx_distinct_by(df: DataFrame, by: Sequence[str], column: str, name: str) -> DataFrame:
    """Approximate number of distinct non-NULL values of ``column`` per group."""
    return df.groupBy(*by).agg(F.approx_count_distinct(column, DISTINCT_RSD).cast("bigint").alias(name))


def approx_quantiles_by(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    quantiles: Sequence[tuple[float, str]],
    count_name: str,
) -> DataFrame:
    """Per group with non-NULL values: their exact count and approximate quantiles."""
    qs = [q for q, _ in quantiles]
    rows = df.where(F.col(column).isNotNull())
    agg = rows.groupBy(*by).agg(
        F.count(F.lit(1)).cast("bigint").alias(count_name),
        F.percentile_approx(column, qs, QUANTILE_ACCURACY).alias("__q"),
    )
    return agg.select(*by, count_name, *[F.col("__q")[i].alias(name) for i, (_, name) in enumerate(quantiles)])


def heavy_hitters(df: DataFrame, by: Sequence[str], share: float, count_name: str) -> DataFrame:
    """Groups holding at least ``share`` of all rows, with their row counts.

    Rows are counted per group with a map-side-combined aggregation.  The
    grand total is a scalar subquery, a row count that Spark plans as its own
    partial aggregate, so no task sees all the groups.
    """
    counts = df.groupBy(*by).agg(F.count(F.lit(1)).alias(count_name))
    total = df.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col(count_name) >= F.lit(share) * total).select(*by, F.col(count_name).cast("bigint"))
