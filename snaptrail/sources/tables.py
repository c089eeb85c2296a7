"""Read the snapshot log and its dimensions from a folder of Parquet tables.

Each table is ``<folder>/<name>.parquet``.  Reads are lazy, so Spark prunes
unused columns and pushes filters into the scan.  Columns are selected by name
in the declared order and cast to the declared types, so extra columns in the
files are ignored and a type drift fails early instead of changing results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaptrail.columns import (
    AIRLINES_SCHEMA,
    AIRPORTS_SCHEMA,
    EVENTS_SCHEMA,
    FEED_LINES_SCHEMA,
    SNAPSHOT_SCHEMA,
)

SCHEMAS: dict[str, T.StructType] = {
    "flight_snapshots": SNAPSHOT_SCHEMA,
    "snapshot_delta": SNAPSHOT_SCHEMA,
    "feed_lines": FEED_LINES_SCHEMA,
    "airports": AIRPORTS_SCHEMA,
    "airlines": AIRLINES_SCHEMA,
    "events": EVENTS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder, conformed to its declared schema when it has one."""
    df = spark.read.parquet(table_path(folder, name))
    schema = SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df


def flights(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flight_snapshots")


def delta(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "snapshot_delta")


def airports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "airports")


def airlines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "airlines")


def feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_lines")


def events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "events")
