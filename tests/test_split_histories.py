"""Large histories are cut by position: pieces stay even and results exact. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from snaptrail.operators.history import change_profile, version_gaps
from snaptrail.operators.neighbours import PIECE, split_history
from snaptrail.operators.profile import rows_with_n_versions

DAY = dt.datetime(2024, 1, 1)
# One key with an outlier date, many equal times, many NULL times and copies; and a key of ordinary size.
TIMES = [dt.datetime(1970, 1, 1), *[DAY] * 40, *[DAY + dt.timedelta(hours=i) for i in range(40)], *[None] * 40]
ROWS = [("hot", t, i) for i, t in enumerate(TIMES)] + [("hot", DAY, 5)] * 3 + [("cold", DAY, 1), ("cold", None, 2), (None, DAY, 3)]
SCHEMA = "key string, at timestamp_ntz, value int"


def test_pieces_are_even(spark):
    rows = split_history(spark.createDataFrame(ROWS, SCHEMA), "key", "at", hot_key_rows=50, rows_per_piece=12).rows
    sizes = [r["count"] for r in rows.where(F.col(PIECE) >= 0).groupBy(PIECE).count().collect()]
    assert sum(sizes) == len(TIMES) and len(sizes) > 6 and max(sizes) < 40


def test_results_do_not_depend_on_the_pieces(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)

    def results():
        gaps = version_gaps(df, "key", "at", keep=["key"]).collect()
        return sorted(map(repr, gaps)), sorted(map(tuple, change_profile(df, "key", "at", ["at", "value"]).collect()))

    whole = results()
    spark.conf.set("snaptrail.skew.hotKeyRows", "50")
    spark.conf.set("snaptrail.skew.rowsPerPiece", "12")
    try:
        assert results() == whole
    finally:
        spark.conf.unset("snaptrail.skew.hotKeyRows")
        spark.conf.unset("snaptrail.skew.rowsPerPiece")


def test_keys_with_n_rows_are_found_in_one_scan_without_a_join(spark):
    found = rows_with_n_versions(spark.createDataFrame(ROWS, SCHEMA), "key", 2)
    assert sorted(r["value"] for r in found.collect()) == [1, 2]
    text = found._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in text and text.count("WindowGroupLimit") >= 2
