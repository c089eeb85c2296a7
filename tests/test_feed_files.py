"""Reading delivered files: every line keeps its exact number, however the files are split.

The file contents here are made up for the test.
"""

from __future__ import annotations

import os
import tempfile

from snaptrail.sources import feed
from snaptrail.sources.feed import accepted_rows, read_status_files


def _write(folder: str, name: str, data: bytes) -> str:
    path = os.path.join(folder, name)
    with open(path, "wb") as fh:
        fh.write(data)
    return path


def _expected(data: bytes) -> list[tuple[int, str]]:
    """Lines split on newline only; the reader drops a byte-order mark that starts the file."""
    pieces = data.decode("utf-8").removeprefix("\ufeff").split("\n")
    if pieces and pieces[-1] == "":
        pieces = pieces[:-1]
    return [(i + 1, line) for i, line in enumerate(pieces)]


def test_line_numbers_are_exact_across_file_splits(spark):
    folder = tempfile.mkdtemp(prefix="snaptrail-feed-")
    header = "unique_identifier,airline_code,departure_airport,arrival_airport,local_departure,local_actual_departure,local_arrival,local_actual_arrival,delay_mins,arrival_status,created_at,updated_at,status,departure_delay,arrival_delay"
    body = []
    for i in range(6000):
        if i % 97 == 0:
            body.append("")
        elif i % 89 == 0:
            body.append(header + "\r")
        else:
            body.append(f'XA-{i}-20240101-AAA-BBB,XA,AAA,BBB,,,,,{i % 50},"OT",,2024-01-01 00:00:00,,,\r')
    files = {
        "big.csv": ("﻿" + header + "\n" + "\n".join(body) + "\n").encode("utf-8"),
        "small.csv": b"x,y\n\nz",
        "blank_end.csv": b"a\n\n\n",
        "empty.csv": b"",
    }
    for name, data in files.items():
        _write(folder, name, data)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_status_files(spark, folder)
        got = {}
        for r in lines.collect():
            got.setdefault(os.path.basename(r["file_name"]), []).append((r["line_no"], r["line"]))
        splits = spark.read.text(folder).rdd.getNumPartitions()
        accepted = accepted_rows(lines).count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert splits > 10
    for name, data in files.items():
        assert sorted(got.get(name, [])) == _expected(data), name
    assert accepted == sum(1 for i in range(6000) if i % 97 and i % 89)
    assert len({(n, no) for n, v in got.items() for no, _ in v}) == sum(len(v) for v in got.values())


def test_quotes_in_any_number_and_place(spark):
    quoted = ",".join(['"x"'] * 200_000)
    good = '"XA-1-20240101-AAA-BBB",XA,AAA,"B,B",,,,,5,OT,,,landed,,'
    lines = [(1, "f", 1, quoted), (2, "f", 2, good), (3, "f", 3, 'a"b,c'), (4, "f", 4, '"')]
    table = spark.createDataFrame(lines, "line_id long, file_name string, line_no int, line string")
    rejected = {r["line_no"]: r["reason"] for r in feed.quarantined_lines(table).collect()}
    assert rejected == {1: "field_count", 3: "field_count", 4: "field_count"}
    accepted = feed.accepted_rows(table)
    assert [(r["unique_identifier"], r["arrival_airport"], r["delay_mins"]) for r in accepted.collect()] == [
        ("XA-1-20240101-AAA-BBB", "B,B", 5)
    ]
    # Each line is split once: at quotes, at the marks, and at plain commas.
    plan = accepted._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") <= 3
