"""Ingest delivered status files: accepted rows, quarantine and per-file counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snaptrail.sources.feed import accepted_rows, file_summary, quarantined_lines
from snaptrail.sources.sinks import VersionedTable


def ingest_status_files(lines: DataFrame) -> DataFrame:
    """Typed snapshot rows of the accepted lines, with file name and line number."""
    return accepted_rows(lines)


def quarantine_status_lines(lines: DataFrame) -> DataFrame:
    """Rejected lines with the first reason they fail."""
    return quarantined_lines(lines)


def feed_file_summary(lines: DataFrame) -> DataFrame:
    """Per delivered file: header, empty, accepted and rejected line counts."""
    return file_summary(lines)


def write_ingest(spark: SparkSession, folder_path: str, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Write accepted rows to ``<folder_path>/snapshots`` and rejects to ``<folder_path>/quarantine``.

    Both are pure functions of the lines, so a rerun over the same files
    writes the same content.  Returns both stored tables.
    """
    accepted = VersionedTable(spark, f"{folder_path}/snapshots").write(accepted_rows(lines))
    rejected = VersionedTable(spark, f"{folder_path}/quarantine").write(quarantined_lines(lines))
    return accepted, rejected
