"""Continuous ingestion of status CSV files as they land in a folder.

Spark's file source remembers in the query checkpoint which files it has
processed, so each file is ingested once, also across restarts.  Every
micro-batch's accepted rows and quarantined lines are written as that batch's
part of two append tables; a batch replayed after a failure finds its part
already finished and writes nothing.

Files are read in splits by Spark's text source and their lines numbered
exactly (:func:`snaptrail.sources.feed.number_lines`), so no file passes
through one task whole; a partition folder ``file_name=...`` above a file
names the delivered file it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snaptrail.sources.feed import SPLIT, accepted_rows, number_lines, quarantined_lines
from snaptrail.sources.sinks import VersionedTable


def status_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landed lines as (file_name, ``__split``, line), read in splits by Spark's text source.

    Lines are split on ``\\n`` only, as :func:`snaptrail.sources.feed.read_status_files`
    does; a partition folder ``file_name=...`` names the file, else its path does.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.schema("value string, file_name string").load(path)
    return raw.select(
        F.coalesce(F.col("file_name"), F.col("_metadata.file_path")).alias("file_name"),
        F.col("_metadata.file_block_start").alias(SPLIT),
        F.col("value").alias("line"),
    )


def start_ingest(
    spark: SparkSession,
    files: DataFrame,
    checkpoint: str,
    accepted_path: str,
    quarantine_path: str,
    trigger_once: bool = True,
) -> StreamingQuery:
    """Start ingesting a stream of lines into the accepted and quarantine append tables.

    ``files`` comes from :func:`status_file_stream`, or holds lines that already
    have their ``line_id`` and ``line_no``, which are then kept.
    """
    accepted = VersionedTable(spark, accepted_path)
    quarantine = VersionedTable(spark, quarantine_path)

    def process(batch: DataFrame, batch_id: int) -> None:
        lines = (number_lines(batch) if SPLIT in batch.columns else batch).persist()
        try:
            accepted.write(accepted_rows(lines), batch_id + 1)
            quarantine.write(quarantined_lines(lines), batch_id + 1)
        finally:
            lines.unpersist()

    writer = files.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()
