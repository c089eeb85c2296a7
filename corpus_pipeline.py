"""Prepare a text collection for training: filter, deduplicate, decontaminate and tokenize its documents.

``STAGES`` names the stages in order.  Each takes ``(spark, docs, folder)``,
works on all documents that the stage before kept, and returns those it keeps
with the columns of ``documents``; the last returns token ids.  ``folder``
holds the labels and the benchmark.  :func:`run` applies them all and writes
each stage's result to the shared checkpoint folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrail.llm.decontaminate import contaminated, mark_passages
from snaptrail.llm.importance import resample
from snaptrail.llm.jobs import GOOD
from snaptrail.llm.language import OTHER, identify
from snaptrail.llm.near_duplicates import near_duplicates
from snaptrail.llm.trie_bpe import encode_texts
from snaptrail.sources.sinks import output_root
from snaptrail.sources.tables import table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that resemble those labelled good and harmless."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    return resample(docs, labels, F.expr(GOOD)).select("row.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the languages known; those in others or without any letters go."""
    # Judged by row, as rows may share an id.
    keyed = docs.withColumn("__row", F.struct("doc_id", F.xxhash64(*docs.columns)))
    found = identify(keyed, doc_id="__row", declared="lang", host="source")
    unknown = found.where(F.coalesce("language", F.lit(OTHER)) == OTHER).select(F.col("doc_id").alias("__row"))
    return keyed.join(unknown, "__row", "left_anti").select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near-duplicates: that with the smallest id.

    Where ids are missing or repeated, a hash of the row stands for its id.
    """
    distinct = docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty()
    keyed = docs.withColumn("__id", F.col("doc_id") if distinct else F.xxhash64("doc_id", "text"))
    copies = near_duplicates(keyed, doc_id="__id").where("doc_id != class_id").select(F.col("doc_id").alias("__id"))
    kept = keyed.join(copies, "__id", "left_anti")
    return (kept if distinct else kept.dropDuplicates(["__id"])).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth repeats the benchmark."""
    marked = mark_passages(docs, spark.read.parquet(table_path(folder, "benchmark")))
    return marked.where(~contaminated(F.col("found.n_hit"), F.col("found.n_words"))).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and the token ids of every document as little-endian 32-bit integers."""
    encoded = encode_texts(docs.select("doc_id", "text"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return encoded.select("row.doc_id", (F.octet_length("found.ids") / 4).cast("long").alias("n_tokens"), "found.ids")


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_similar),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's result."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    out = f"{output_root(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
