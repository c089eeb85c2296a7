"""Match events to the next one that follows in time, and follow such links to their ends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaptrail.functions.timeparts import epoch_micros
from snaptrail.sources.sinks import VersionedTable


def next_within(
    events: DataFrame, candidates: DataFrame, keys: Sequence[str], name: str, time: str, carry: Sequence[str], span_us: int
) -> DataFrame:
    """Each event with the first candidate of equal ``keys`` from its ``time`` to ``span_us`` later, both included.

    Both tables have ``keys``, ``name`` and ``time``; names are unique in
    each, and none of these may be NULL.  Candidates of one time are taken in
    the order of their names, and an event never follows itself.  Returns the
    event as the struct ``event`` and the candidate's ``name``, ``time`` and
    ``carry`` columns as the struct ``next``; events without one are left out.

    Time is cut into slots of ``span_us``.  A candidate is put into its own
    slot and the one before, so a task holds two slots of one key at most,
    never a key's whole history, and no pairs are formed but those returned.
    """
    clock = epoch_micros(time)
    slot = clock - F.pmod(clock, F.lit(span_us))
    place = [F.col(k).alias(f"k{i}") for i, k in enumerate(keys)]
    asked = events.select(
        *place, F.col(name).alias("id"), clock.alias("at"), slot.alias("slot"), F.struct(*events.columns).alias("event")
    )
    offered = candidates.select(
        *place,
        F.col(name).alias("id"),
        clock.alias("at"),
        F.explode(F.array(slot, slot - span_us)).alias("slot"),
        F.struct(name, time, *carry).alias("candidate"),
    )
    rows = asked.unionByName(offered, allowMissingColumns=True)
    # From the latest time to the earliest, so that the row before is the one that follows in time.
    is_event = F.col("event").isNotNull()
    backwards = Window.partitionBy(*[f"k{i}" for i in range(len(keys))], "slot").orderBy(
        F.desc("at"), is_event.asc(), F.desc("id")
    )
    passed = backwards.rowsBetween(Window.unboundedPreceding, -1)
    own = F.when(~is_event, F.struct("id", "at", "candidate"))
    rows = rows.withColumn("after", F.last(own, ignorenulls=True).over(passed))
    # The second candidate serves an event that is its own first one.
    both = F.when(~is_event, F.struct(F.struct("id", "at", "candidate").alias("first"), F.col("after").alias("second")))
    rows = rows.withColumn("found", F.last(both, ignorenulls=True).over(passed)).where(is_event)
    chosen = F.when(F.col("found.first.id") == F.col("id"), F.col("found.second")).otherwise(F.col("found.first"))
    near = rows.withColumn("chosen", chosen).where(F.col("chosen.at") - F.col("at") <= span_us)
    return near.select("event", F.col("chosen.candidate").alias("next"))


def follow_links(spark: SparkSession, path: str, links: DataFrame) -> DataFrame:
    """Every chain of links from its first ``start``, to which no link leads, to its last ``end``.

    Returns both with the chain's number of ``links`` and their summed
    ``amount``.  Chains may merge; each then counts the shared links.

    ``links`` holds ``start``, ``end`` and a bigint ``amount``, with one row
    for each start and no circles.  Each round joins every chain to the one
    that begins at its end, which doubles its length, so the rounds grow with
    the logarithm of the longest chain.  Each is written as a version of the
    table at ``path``.
    """
    table = VersionedTable(spark, path)
    single = table.write(links.select("start", "end", F.lit(1).cast("bigint").alias("links"), "amount", F.lit(True).alias("grew")))
    chains = single
    while not chains.where("grew").isEmpty():
        further = chains.select(F.col("start").alias("end"), F.struct("end", "links", "amount").alias("more"))
        grew = F.col("more").isNotNull()
        chains = table.write(
            chains.join(further, "end", "left").select(
                "start",
                F.when(grew, F.col("more.end")).otherwise(F.col("end")).alias("end"),
                (F.col("links") + F.coalesce("more.links", F.lit(0))).alias("links"),
                (F.col("amount") + F.coalesce("more.amount", F.lit(0))).alias("amount"),
                grew.alias("grew"),
            )
        )
    return chains.drop("grew").join(single.select(F.col("end").alias("start")), "start", "left_anti")
