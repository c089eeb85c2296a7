"""Publish the flights that meet the quality rules and quarantine the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrail.columns import FLIGHT_KEY as KEY
from snaptrail.columns import FLIGHT_VERSION as VERSION
from snaptrail.columns import SNAPSHOT_COLUMNS
from snaptrail.functions.order import order_key, tiebreak_columns
from snaptrail.plans.flights import with_identifier_check
from snaptrail.sources.sinks import write_table

RULES = ["created_at_conflict", "updated_before_created", "inconsistent_identifier"]


def judge_flights(flights: DataFrame) -> DataFrame:
    """Each flight's latest row, a flag per broken rule, and ``published`` where none is broken.

    One aggregation finds the latest row and checks the whole history, so a
    flight with very many snapshots is reduced before the shuffle.
    """
    rows = flights.select(*SNAPSHOT_COLUMNS)
    order = order_key(VERSION, tiebreak_columns(rows, KEY, VERSION))
    judged = rows.groupBy(F.col(KEY).alias("__flight")).agg(
        F.max(F.struct(order.alias("o"), F.struct(*SNAPSHOT_COLUMNS).alias("row"))).getField("row").alias("row"),
        F.coalesce(F.min("created_at") < F.max("created_at"), F.lit(False)).alias("created_at_conflict"),
        F.coalesce(F.bool_or(F.col(VERSION) < F.col("created_at")), F.lit(False)).alias("updated_before_created"),
    )
    checked = with_identifier_check(judged.select("row.*", *RULES[:2]))
    flagged = checked.withColumn("inconsistent_identifier", F.col("is_consistent") == 0)
    broken = F.col(RULES[0]) | F.col(RULES[1]) | F.col(RULES[2])
    return flagged.select(*SNAPSHOT_COLUMNS, *RULES, (~broken).alias("published"))


def flight_quality_gate(spark: SparkSession, out: str, flights: DataFrame) -> DataFrame:
    """Write the tables ``published`` and ``quarantine`` under ``out``; returns every flight with its flags."""
    judged = write_table(spark, f"{out}/judged", judge_flights(flights))
    write_table(spark, f"{out}/published", judged.where("published").select(*SNAPSHOT_COLUMNS))
    write_table(spark, f"{out}/quarantine", judged.where("not published").select(*SNAPSHOT_COLUMNS, *RULES))
    return judged.select(KEY, *RULES, "published")
