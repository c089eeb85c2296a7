"""Small inputs built by the tests and comparison helpers.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
from pyspark.sql import DataFrame, SparkSession

from snaptrail.columns import AIRLINES_SCHEMA, AIRPORTS_SCHEMA, SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA

TABLES = ["flight_snapshots", "snapshot_delta", "feed_lines", "airports", "airlines", "events"]


def ts(text: str | None):
    return dt.datetime.fromisoformat(text) if text else None


def snapshot(**values) -> tuple:
    """One snapshot row; unnamed columns are NULL."""
    unknown = set(values) - set(SNAPSHOT_COLUMNS)
    assert not unknown, unknown
    row = []
    for f in SNAPSHOT_SCHEMA.fields:
        v = values.get(f.name)
        if isinstance(v, str) and f.dataType.typeName() == "timestamp_ntz":
            v = ts(v)
        row.append(v)
    return tuple(row)


def snapshots(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)


# Ten invented snapshots of six flights; rows are numbered 1 to 10 in this order.
HAND_ROWS = [
    ("XA-1-20240115-AAA-BBB", "XA", "AAA", "BBB", "2024-01-15 10:00:00", None, "2024-01-15 12:00:00", None, None, None, "2024-01-15 00:00:00", "2024-01-15 00:00:00"),
    ("XA-1-20240115-AAA-BBB", "XA", "AAA", "BBB", "2024-01-15 10:00:00", None, "2024-01-15 12:00:00", None, 5, "OT", "2024-01-15 00:00:00", "2024-01-15 06:00:00"),
    ("XA-1-20240115-AAA-BBB", "XA", "AAA", "BBB", "2024-01-15 10:00:00", "2024-01-15 10:20:00", "2024-01-15 12:00:00", "2024-01-15 12:20:00", 20, "DY", "2024-01-15 00:00:00", "2024-01-15 13:00:00"),
    ("XA-2-20240410-AAA-CCC", "XA", "AAA", "CCC", None, None, None, None, None, "CX", "2024-04-10 01:00:00", "2024-04-10 01:00:00"),
    ("XB-3-20240720-BBB-AAA", "XB", "BBB", "AAA", "2024-07-20 08:00:00", None, "2024-07-20 10:00:00", None, None, None, "2024-07-20 00:00:00", "2024-07-20 00:00:00"),
    ("XB-3-20240720-BBB-AAA", "XB", "BBB", "CCC", "2024-07-20 08:00:00", "2024-07-20 07:55:00", "2024-07-20 10:00:00", "2024-07-20 09:45:00", -15, "EY", "2024-07-20 01:00:00", "2024-07-20 12:00:00"),
    ("XZ-4-20241005-ZZZ-AAA", "XZ", "ZZZ", "AAA", "2024-10-06 00:30:00", "2024-10-06 00:30:00", "2024-10-06 02:30:00", "2024-10-06 02:30:00", 0, "OT", "2024-10-06 04:00:00", "2024-10-06 03:00:00"),
    ("XA-5-20241201-AAA-BBB", "XA", "AAA", "BBB", "2024-12-01 09:00:00", "2024-12-01 09:45:00", "2024-12-01 11:00:00", "2024-12-01 11:45:00", 45, "DY", "2024-12-01 00:00:00", "2024-12-01 12:00:00"),
    ("XA-5-20241201-AAA-BBB", "XA", "AAA", "BBB", "2024-12-01 09:00:00", "2024-12-01 09:05:00", "2024-12-01 11:00:00", "2024-12-01 11:05:00", 5, "OT", "2024-12-01 00:00:00", None),
    ("XB-6", "XB", "BBB", "AAA", "2024-08-01 07:00:00", None, "2024-08-01 09:00:00", None, None, None, "2024-08-01 00:00:00", "2024-08-01 00:00:00"),
]

_HAND_COLUMNS = SNAPSHOT_COLUMNS[:12]


def hand_row(i: int) -> tuple:
    """Row ``i`` (1-based) of the hand fixture as a full snapshot tuple."""
    return snapshot(**dict(zip(_HAND_COLUMNS, HAND_ROWS[i - 1])))


def hand_flights(spark: SparkSession, numbers: list[int] | None = None) -> DataFrame:
    numbers = numbers or list(range(1, len(HAND_ROWS) + 1))
    return snapshots(spark, [hand_row(i) for i in numbers])


def hand_airports(spark: SparkSession, extra: list[tuple] = ()) -> DataFrame:
    rows = [("AAA", "Alpha", "Norland"), ("BBB", "Beta", "Sudland"), ("CCC", "Gamma", "Sudland"), *extra]
    return spark.createDataFrame(rows, AIRPORTS_SCHEMA)


def hand_airlines(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([("XA", "Xair"), ("XB", "Blue")], AIRLINES_SCHEMA)


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def as_multiset(rows) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=_key)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def assert_same_rows(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    expected = con.execute(sql).fetchall()
    columns = [d[0] for d in con.description]
    assert df.columns == columns
    assert as_multiset(df.collect()) == as_multiset(expected)
