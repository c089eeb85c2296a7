"""Typed loads of well-formed CSV tables.

For files that may be malformed, use :mod:`snaptrail.sources.feed`, which
validates every line and quarantines rejects instead of failing.

An empty field is NULL and a quoted empty field is empty text.  Text may hold
commas, quotes (doubled), backslashes and line breaks.  A line break ends a row
only outside quotes, which a task that reads a file from its middle can't see.
So the quotes of every split of a file are counted first; the sum of the
earlier splits tells each split whether it begins inside quotes.  A large file
is thereby read by many tasks, and only splits in which text holds line breaks
are ever shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaptrail.operators.dimensions import small_enough_to_broadcast
from snaptrail.sources.sinks import write_table

# Spark's reader turns quoted empty fields into this text, so that they differ from NULL.
_EMPTY = "\x01empty\x02"

_FORMAT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines as they lie in the files, with their split, their order in it and their number of quotes."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("seq"),  # rises within a split, which one task reads in order
        F.col("value").alias("line"),
    )
    return lines.withColumn("quotes", F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit(""))))


def file_splits(spark: SparkSession, path: str) -> DataFrame:
    """One row for each split of the CSV files at ``path``: whether it begins inside quotes and how many of its lines break a text."""
    splits = _lines(spark, path).groupBy("file", "split").agg(
        F.sum("quotes").alias("sum"), F.count_if(F.col("quotes") % 2 == 1).alias("broken"), F.min("seq").alias("first")
    )
    in_file = Window.partitionBy("file").orderBy("split")
    so_far = F.sum("sum").over(in_file)
    closed = F.when(F.lead("split").over(in_file).isNotNull() | (so_far % 2 == 0), True).otherwise(
        F.raise_error(F.concat(F.lit("a quoted field never ends in "), F.col("file")))
    )
    return splits.select(
        "file", "split", "first", ((so_far - F.col("sum")) % 2).alias("opened"), "broken", closed.alias("closed")
    ).where("closed")


def _records(spark: SparkSession, path: str, stored_splits: DataFrame | None = None) -> DataFrame:
    """``file``, ``record`` and whether it is the file's first, for each CSV record; its line breaks are kept."""
    lines = _lines(spark, path)
    whole = (F.col("broken") == 0) & (F.col("opened") == 0)
    splits = file_splits(spark, path) if stored_splits is None else stored_splits
    every_line_is_a_record = stored_splits is not None and splits.where(~whole).isEmpty()
    if small_enough_to_broadcast(splits):
        splits = F.broadcast(splits)
    placed = lines.join(splits, ["file", "split"]).withColumn("is_first", (F.col("split") == 0) & (F.col("seq") == F.col("first")))

    plain = placed.where(whole).select("file", F.col("line").alias("record"), "is_first")
    if every_line_is_a_record:
        return plain

    in_split = Window.partitionBy("file", "split").orderBy("seq")
    before = F.coalesce(F.sum("quotes").over(in_split.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    place = F.struct("split", "seq")
    mixed = placed.where(~whole).withColumn("inside", (F.col("opened") + before) % 2 == 1)
    mixed = mixed.withColumn("start", F.last(F.when(~F.col("inside"), place), ignorenulls=True).over(in_split))
    single = ~F.col("inside") & (F.col("quotes") % 2 == 0)
    # A record that began in an earlier split is the last one that did.
    ends = mixed.groupBy("file", F.col("split").alias("at")).agg(F.max("start").alias("last"))
    earlier = Window.partitionBy("file").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(F.col("file").alias("of"), "at", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    parts = mixed.where(~single).join(carried, (F.col("file") == F.col("of")) & (F.col("split") == F.col("at")))
    parts = parts.groupBy("file", F.coalesce("start", "carried").alias("start")).agg(
        F.array_sort(F.collect_list(F.struct("split", "seq", "line"))).alias("lines"), F.max("is_first").alias("is_first")
    )
    joined = parts.select("file", F.array_join("lines.line", "\n").alias("record"), "is_first")
    return plain.unionByName(mixed.where(single).select("file", F.col("line").alias("record"), "is_first")).unionByName(joined)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType, splits: DataFrame | None = None) -> DataFrame:
    """Read CSV files into ``schema``; a header or value that does not fit it fails the read.

    The header must name the schema's columns exactly, in their order.  Every
    value is checked, whichever columns a query reads.  Times are
    ``yyyy-MM-dd HH:mm:ss`` with an optional fraction of six digits, on the
    local clock.  Empty lines are skipped.  ``splits`` are the ``file_splits``
    of ``path`` where they are stored already.
    """
    records = _records(spark, path, splits)
    names = [f.name.replace('"', '""') for f in schema.fields]
    headers = [",".join(names), ",".join(f'"{n}"' for n in names)]
    wrong = F.raise_error(F.concat(F.lit("unexpected header in "), F.col("file"), F.lit(": "), F.col("record")))
    is_row = F.when(~F.col("is_first"), F.col("record") != "").when(F.col("record").isin(headers), False).otherwise(wrong.cast("boolean"))
    options = _FORMAT | {
        "header": "false",
        "emptyValue": _EMPTY,
        "multiLine": "true",
        "mode": "FAILFAST",
        "maxCharsPerColumn": "-1",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    }
    columns = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in schema.fields)
    parsed = F.from_csv("record", columns, options)
    rows = records.where(is_row).select(F.inline(F.array(parsed)))  # a generator, so that no column goes unread
    texts = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return rows.withColumns({c: F.when(F.col(c) == _EMPTY, "").otherwise(F.col(c)) for c in texts})


def write_csv_table(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write ``df`` as CSV files with a header, in the format :func:`read_csv_table` reads."""
    (
        df.write.mode("errorifexists")
        .options(**_FORMAT)
        .option("emptyValue", '""')
        .option("maxRecordsPerFile", str(rows_per_file))
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .csv(path)
    )


def load_csv_tables(
    spark: SparkSession, folder: str, out: str, schemas: Mapping[str, T.StructType]
) -> dict[str, DataFrame]:
    """Load the CSV files in ``<folder>/<name>`` of each named schema into typed tables under ``out``.

    What is known of the files' splits is stored under ``<out>/_splits``, so that their quotes are counted once.
    """
    loaded = {}
    for name, schema in schemas.items():
        path = f"{folder}/{name}"
        splits = write_table(spark, f"{out}/_splits/{name}", file_splits(spark, path))
        loaded[name] = write_table(spark, f"{out}/{name}", read_csv_table(spark, path, schema, splits))
    return loaded
