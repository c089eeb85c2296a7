"""Parse delivered CSV status files, line by line, into typed snapshot rows.

Input is one row per raw line: ``line_id``, ``file_name``, ``line_no`` and
``line``.  Every step is a column expression, so parsing runs inside Spark's
generated code on whatever partitioning the lines arrive in; a huge file is
just many rows.

Rules:

* a trailing carriage return and a leading byte-order mark are dropped;
* empty lines are skipped, and so is any line equal to the header (the
  fifteen snapshot column names joined by commas), wherever it occurs;
* other lines are split at commas outside double quotes; each field is
  trimmed of spaces and loses one pair of enclosing double quotes, and an
  empty field is NULL;
* a line is accepted when it has exactly fifteen fields, every time field is
  empty or a real ``YYYY-MM-DD HH:MM:SS`` instant and every delay field is
  empty or an integer with optional sign.  Otherwise it is quarantined with
  the first failing reason: ``field_count``, ``bad_time`` or ``bad_integer``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaptrail.columns import INTEGER_COLUMNS, SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA, TIME_COLUMNS

HEADER = ",".join(SNAPSHOT_COLUMNS)
_CUT = "\n"  # never inside a line
_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
_INTEGER_SHAPE = r"^[+-]?\d+\z"
_BOM = "\ufeff"

KIND_EMPTY = "empty"
KIND_HEADER = "header"
KIND_DATA = "data"


def cleaned_line(line: Column) -> Column:
    """The line without a trailing carriage return and a leading byte-order mark."""
    no_cr = F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)
    return F.when(no_cr.startswith(_BOM), no_cr.substr(F.lit(2), F.length(no_cr))).otherwise(no_cr)


def _fields(text: Column) -> Column:
    """The text split at the commas that an even number of quotes follows.

    Works part by part between the quotes, so lines with any number of quotes are safe.
    """

    def cut(parts: Column) -> Column:
        def mark(part: Column, i: Column) -> Column:
            return F.when((F.size(parts) - i) % 2 == 1, F.translate(part, ",", _CUT)).otherwise(part)

        marked = F.transform(parts, mark)
        return F.split(F.array_join(marked, '"'), _CUT, -1)

    # The lambda binds the parts, so that they are split once and not again for each part.
    quoted = F.transform(F.array(F.split(text, '"', -1)), cut)[0]
    return F.when(text.contains('"'), quoted).otherwise(F.split(text, ",", -1))


def _unquote(trimmed: Column) -> Column:
    enclosed = (F.length(trimmed) >= 2) & trimmed.startswith('"') & trimmed.endswith('"')
    return F.when(enclosed, trimmed.substr(F.lit(2), F.length(trimmed) - 2)).otherwise(trimmed)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Lines with ``kind`` (empty, header, data), parsed ``__f`` fields and a rejection ``reason``."""
    text = cleaned_line(F.col("line"))
    kind = F.when(text == "", F.lit(KIND_EMPTY)).when(text == HEADER, F.lit(KIND_HEADER)).otherwise(F.lit(KIND_DATA))
    fields = F.when(kind == KIND_DATA, F.transform(_fields(text), lambda f: _unquote(F.trim(f))))
    # A generator keeps later filters and projections above it, so each line is parsed once.
    staged = lines.select("*", F.inline(F.array(F.struct(kind.alias("kind"), fields.alias("__f")))))
    n_fields = F.size("__f")

    def field(name: str) -> Column:
        return F.element_at(F.col("__f"), SNAPSHOT_COLUMNS.index(name) + 1)

    bad_time = None
    for c in TIME_COLUMNS:
        v = field(c)
        bad = (v != "") & ~(v.rlike(_TIME_SHAPE) & v.try_cast(T.TimestampNTZType()).isNotNull())
        bad_time = bad if bad_time is None else (bad_time | bad)
    bad_int = None
    for c in INTEGER_COLUMNS:
        v = field(c)
        bad = (v != "") & ~(v.rlike(_INTEGER_SHAPE) & v.try_cast(T.IntegerType()).isNotNull())
        bad_int = bad if bad_int is None else (bad_int | bad)
    reason = (
        F.when(F.col("kind") != KIND_DATA, F.lit(None).cast("string"))
        .when(n_fields != len(SNAPSHOT_COLUMNS), F.lit("field_count"))
        .when(bad_time, F.lit("bad_time"))
        .when(bad_int, F.lit("bad_integer"))
    )
    return staged.withColumn("reason", reason)


def _typed_fields(classified: DataFrame) -> list[Column]:
    out = []
    for f in SNAPSHOT_SCHEMA.fields:
        v = F.element_at(F.col("__f"), SNAPSHOT_COLUMNS.index(f.name) + 1)
        v = F.when(v != "", v)
        out.append(v.cast(f.dataType).alias(f.name) if f.dataType != T.StringType() else v.alias(f.name))
    return out


def accepted_rows(lines: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """Typed snapshot rows of accepted lines, with ``file_name`` and ``line_no``.

    ``classified``, here and below, are the ``classify_lines`` of ``lines`` where they are stored already.
    """
    c = classify_lines(lines) if classified is None else classified
    good = c.where((F.col("kind") == KIND_DATA) & F.col("reason").isNull())
    return good.select(*_typed_fields(good), "file_name", F.col("line_no").cast("int"))


def quarantined_lines(lines: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """Rejected lines as stored, with the first reason they fail."""
    c = classify_lines(lines) if classified is None else classified
    return c.where(F.col("reason").isNotNull()).select(
        "line_id", "file_name", F.col("line_no").cast("int"), "line", "reason"
    )


def file_summary(lines: DataFrame) -> DataFrame:
    """Per file: all lines, headers, empty lines, accepted and rejected lines."""
    c = classify_lines(lines)
    data = F.col("kind") == KIND_DATA
    return c.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_if(F.col("kind") == KIND_HEADER).cast("bigint").alias("headers"),
        F.count_if(F.col("kind") == KIND_EMPTY).cast("bigint").alias("empty_lines"),
        F.count_if(data & F.col("reason").isNull()).cast("bigint").alias("accepted"),
        F.count_if(F.col("reason").isNotNull()).cast("bigint").alias("rejected"),
    )


def read_status_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of delivered CSV files at ``path`` as (line_id, file_name, line_no, line).

    Files are read with Spark's text source, split on ``\\n`` only (a ``\\r``
    before it stays on the line for the parser to drop), so a large file is
    read by many tasks and still numbered exactly; see :func:`number_lines`.
    ``file_name`` is the file's path.  The reader drops a byte-order mark
    that starts a file, which the parser would drop anyway.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    return number_lines(
        raw.select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias(SPLIT),
            F.col("value").alias("line"),
        )
    )


# Column holding the first byte of the file split that read a line.
SPLIT = "__split"


def number_lines(lines: DataFrame) -> DataFrame:
    """Text-source rows (file_name, ``__split``, line) in read order to (line_id, file_name, line_no, line).

    The text source reads each file in splits, and a split is read whole by one
    task, in file order.  ``monotonically_increasing_id`` is taken as the first
    step, before any shuffle; it holds the partition in its upper bits and the
    record number within the partition in its lower bits, so a split's lines
    get consecutive ids.  A line's number within its split is then its id
    minus the split's smallest id, and the split's offset is the count of lines
    in the file's earlier splits.  Only one row per split is aggregated and
    joined back, so the lines themselves are never shuffled.
    """
    from pyspark.sql import Window

    from snaptrail.operators.dimensions import small_enough_to_broadcast

    seq = lines.withColumn("__seq", F.monotonically_increasing_id())
    splits = seq.groupBy("file_name", SPLIT).agg(
        F.count(F.lit(1)).alias("__n"), F.min("__seq").alias("__first")
    )
    earlier = Window.partitionBy("file_name").orderBy(SPLIT).rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        F.col("file_name").alias("__file"),
        F.col(SPLIT).alias("__at"),
        "__first",
        F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__offset"),
    )
    if small_enough_to_broadcast(splits):
        splits = F.broadcast(splits)
    on = (seq["file_name"] == splits["__file"]) & (seq[SPLIT] == splits["__at"])
    pos = (F.col("__offset") + F.col("__seq") - F.col("__first")).cast("int")
    return seq.join(splits, on, "inner").select(
        F.xxhash64("file_name", pos).alias("line_id"),
        "file_name",
        (pos + 1).alias("line_no"),
        "line",
    )
