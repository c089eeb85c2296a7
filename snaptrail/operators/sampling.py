"""Stratified sampling of keys, keeping each chosen key's whole history.

Every key gets a pseudo-random number from a hash of the key and the seed, so
a key's chance does not depend on partitioning and the same seed gives the
same sample.  Within a stratum of ``m`` keys the ``k = max(1, round(f * m))``
keys with the smallest numbers are chosen.  They are found without ranking a
whole stratum: keys are counted per stratum and narrow bin of their number,
bins are taken whole up to the cut, and only the bin with the cut is ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaptrail.operators.dimensions import small_enough_to_broadcast

# Bins of the keys' numbers; even a stratum of billions has few keys in one bin.
BINS = 1 << 16
_MASK = (1 << 53) - 1


def key_uniform(key: str, seed: int):
    """A number in [0, 1) from a 64-bit hash of the key and the seed."""
    return (F.xxhash64(F.col(key), F.lit(seed)).bitwiseAND(F.lit(_MASK))).cast("double") / float(1 << 53)


def choose_keys(keys: DataFrame, key: str, stratum: str, fraction: float, seed: int) -> DataFrame:
    """Chosen keys from a table of (key, stratum), one row per key."""
    scored = keys.withColumn("__u", key_uniform(key, seed)).withColumn("__bin", F.floor(F.col("__u") * BINS))
    counts = scored.groupBy(F.col(stratum).alias("__stratum"), F.col("__bin").alias("__at")).agg(
        F.count(F.lit(1)).alias("__n")
    )
    whole = Window.partitionBy("__stratum")
    upto = whole.orderBy("__at").rowsBetween(Window.unboundedPreceding, 0)
    k = F.greatest(F.lit(1), F.round(F.sum("__n").over(whole) * F.lit(fraction))).cast("bigint")
    # How many keys the bins below leave to choose: all of a bin, or some of the one with the cut.
    left = counts.withColumn("__left", k - F.sum("__n").over(upto) + F.col("__n")).where("__left > 0").drop("__n")
    if small_enough_to_broadcast(left):
        left = F.broadcast(left)
    near = scored.join(left, F.col(stratum).eqNullSafe(F.col("__stratum")) & (F.col("__bin") == F.col("__at")))
    rank = F.row_number().over(Window.partitionBy(stratum, "__bin").orderBy("__u", key))
    return near.withColumn("__rank", rank).where(F.col("__rank") <= F.col("__left")).select(key)


def rows_of_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """All rows of ``df`` whose key is among ``keys``, unchanged."""
    return df.join(keys.select(F.col(key).alias("__sk")), F.col(key) == F.col("__sk"), "left_semi")
