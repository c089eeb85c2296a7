"""Typed CSV loads: exact round trips, and failures on files that do not fit. All rows are made up for the test."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import types as T

from snaptrail.columns import SNAPSHOT_SCHEMA
from snaptrail.sources.csv import file_splits, load_csv_tables, read_csv_table, write_csv_table
from snaptrail.sources.sinks import write_table
from tests.helpers import as_multiset, snapshot, snapshots

SMALL = T.StructType(
    [T.StructField("code", T.StringType()), T.StructField("n", T.IntegerType()), T.StructField("at", T.TimestampNTZType())]
)
ODD_TEXTS = ["", None, " ", "  both  ", "a,b", 'say "x"', '"', "\\", 'ends\\"', "two\nlines", "cr\r\nlf", "\r", "Otoño 機", "\\N", "null", "#x"]


def _file(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="snaptrail-csv-")
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return folder


def test_every_value_survives(spark):
    rows = [
        snapshot(unique_identifier=f"K{i}", airline_code=text, status=text, updated_at="2024-03-31 02:30:00.000123", delay_mins=i)
        for i, text in enumerate(ODD_TEXTS)
    ]
    rows += [rows[3], snapshot()]
    folder = tempfile.mkdtemp(prefix="snaptrail-csv-")
    write_csv_table(snapshots(spark, rows), f"{folder}/files/log")
    loaded = load_csv_tables(spark, f"{folder}/files", f"{folder}/tables", {"log": SNAPSHOT_SCHEMA})["log"]
    assert loaded.schema == SNAPSHOT_SCHEMA
    assert as_multiset(loaded.collect()) == as_multiset(rows)


def test_a_fitting_file_loads(spark):
    rows = read_csv_table(spark, _file('code,n,at\nA,1,2024-01-01 10:00:00\n"",,\n'), SMALL).collect()
    assert [(r.code, r.n, str(r["at"])) for r in rows] == [("A", 1, "2024-01-01 10:00:00"), ("", None, "None")]


@pytest.mark.parametrize(
    "text",
    [
        "code,m,at\nA,1,2024-01-01 10:00:00\n",
        "CODE,n,at\nA,1,2024-01-01 10:00:00\n",
        'code,n,at\n"A,1,2024-01-01 10:00:00\n',
        "n,code,at\n1,A,2024-01-01 10:00:00\n",
        "code,n\nA,1\n",
        "code,n,at,more\nA,1,2024-01-01 10:00:00,x\n",
        "code,n,at\nA,1.5,2024-01-01 10:00:00\n",
        "code,n,at\nA,1,2024-02-30 10:00:00\n",
        "code,n,at\nA,1\n",
        "code,n,at\nA,1,2024-01-01 10:00:00,x\n",
    ],
)
def test_a_file_that_does_not_fit_fails(spark, text):
    folder, name = os.path.split(_file(text))
    with pytest.raises(Exception):
        load_csv_tables(spark, folder, tempfile.mkdtemp(prefix="snaptrail-csv-"), {name: SMALL})


def test_one_file_is_read_by_many_tasks(spark):
    """Quoted text with line breaks lies across the borders of splits, and fills some of them."""
    texts = [*ODD_TEXTS, "many\n" * 400, 'a "quoted"\n\n,line'] * 20
    rows = [snapshot(unique_identifier=f"K{i}", airline_code=text, delay_mins=i) for i, text in enumerate(texts)]
    folder = tempfile.mkdtemp(prefix="snaptrail-csv-")
    write_csv_table(snapshots(spark, rows).coalesce(1), f"{folder}/log")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        loaded = read_csv_table(spark, f"{folder}/log", SNAPSHOT_SCHEMA)
        assert spark.read.text(f"{folder}/log").rdd.getNumPartitions() > 20
        assert as_multiset(loaded.collect()) == as_multiset(rows)
        stored = load_csv_tables(spark, folder, f"{folder}/tables", {"log": SNAPSHOT_SCHEMA})["log"]
        assert as_multiset(stored.collect()) == as_multiset(rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)


def test_files_without_broken_texts_are_read_once_after_their_quotes_are_counted(spark):
    path = _file('code,n,at\n"a ""b"", c",1,\n"",,\n\n')
    splits = write_table(spark, tempfile.mkdtemp(prefix="snaptrail-csv-"), file_splits(spark, path))
    loaded = read_csv_table(spark, path, SMALL, splits)
    assert [tuple(r) for r in loaded.collect()] == [('a "b", c', 1, None), ("", None, None)]
    plan = loaded._jdf.queryExecution().optimizedPlan().toString()
    assert plan.endswith("parquet\n") and plan.count(" text") == 1 and "Union" not in plan
