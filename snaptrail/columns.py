"""Column lists and schemas of the snapshot log and its dimensions.

A snapshot log records the same entity many times as its state changes.  The
flight log is keyed by ``unique_identifier`` and versioned by ``updated_at``.
"""

from __future__ import annotations

from pyspark.sql import types as T

FLIGHT_KEY = "unique_identifier"
FLIGHT_VERSION = "updated_at"

# The fifteen snapshot columns, in table order.
SNAPSHOT_COLUMNS = [
    "unique_identifier",
    "airline_code",
    "departure_airport",
    "arrival_airport",
    "local_departure",
    "local_actual_departure",
    "local_arrival",
    "local_actual_arrival",
    "delay_mins",
    "arrival_status",
    "created_at",
    "updated_at",
    "status",
    "departure_delay",
    "arrival_delay",
]

TIME_COLUMNS = [
    "local_departure",
    "local_actual_departure",
    "local_arrival",
    "local_actual_arrival",
    "created_at",
    "updated_at",
]

INTEGER_COLUMNS = ["delay_mins", "departure_delay", "arrival_delay"]

# Arrival status codes: cancelled, delayed, early, no-show, on time.
STATUS_CODES = ["CX", "DY", "EY", "NS", "OT"]


def _snapshot_type(name: str) -> T.DataType:
    if name in TIME_COLUMNS:
        return T.TimestampNTZType()
    if name in INTEGER_COLUMNS:
        return T.IntegerType()
    return T.StringType()


SNAPSHOT_SCHEMA = T.StructType(
    [T.StructField(c, _snapshot_type(c), True) for c in SNAPSHOT_COLUMNS]
)

AIRPORTS_SCHEMA = T.StructType(
    [
        T.StructField("airport_code", T.StringType(), True),
        T.StructField("airport_name", T.StringType(), True),
        T.StructField("country", T.StringType(), True),
    ]
)

AIRLINES_SCHEMA = T.StructType(
    [
        T.StructField("airline_code", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
    ]
)

FEED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType(), True),
        T.StructField("ts", T.TimestampNTZType(), True),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("event_type", T.StringType(), True),
        T.StructField("value", T.DoubleType(), True),
        T.StructField("props", T.StringType(), True),
    ]
)
