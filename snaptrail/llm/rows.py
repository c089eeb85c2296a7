"""Helpers of the corpus operators: computations over Arrow batches of text, and the shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaptrail.sources.sinks import shared_dir

# Text handed to one call at most, so that memory doesn't follow the batch size.
CALL_BYTES = 4_000_000


def _parts(batch: pa.RecordBatch, texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of the batch with about ``CALL_BYTES`` of text each."""
    mean = max(1, texts.nbytes // max(1, len(texts)))
    step = max(1, CALL_BYTES // mean)
    for a in range(0, len(texts), step):
        yield a, min(step, len(texts) - a)


def with_results(
    df: DataFrame,
    text: str,
    compute: Callable[..., Sequence[pa.Array]],
    results: T.StructType,
    also: Sequence[str] = (),
    finish: Callable[[], None] | None = None,
) -> DataFrame:
    """One row per row of ``df``: its columns in struct ``row`` and ``compute``'s columns in struct ``found``.

    ``compute`` gets the Arrow arrays of column ``text`` and of the columns in
    ``also``, and returns one array per field of ``results``.  The two structs
    keep equal column names apart.  ``finish`` is called when a task ends.
    """
    schema = T.StructType([T.StructField("row", df.schema), T.StructField("found", results)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            for batch in batches:
                rows = batch.column(0)
                texts = rows.field(text)
                for a, n in _parts(batch, texts):
                    part = rows.slice(a, n)
                    given = [part.field(c) for c in (text, *also)]
                    found = pa.StructArray.from_arrays(list(compute(*given)), names=results.names)
                    yield pa.RecordBatch.from_arrays([part, found], names=["row", "found"])
        finally:
            if finish is not None:
                finish()
            pa.default_memory_pool().release_unused()  # the worker may idle while others need the memory

    return df.select(F.struct(*[df[f"`{c}`"] for c in df.columns]).alias("row")).mapInArrow(run, schema)


def use_shared_checkpoints(spark: SparkSession) -> None:
    """Let ``checkpoint()`` write to the shared folder that the session names, unless a folder is set already."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
