"""The corpus operators applied to a folder of tables: each job takes ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrail.llm import decontaminate as dc
from snaptrail.llm import scaled_sketch as sk
from snaptrail.llm.backoff import backoff_scores
from snaptrail.llm.importance import resample
from snaptrail.llm.language import identify
from snaptrail.llm.near_duplicates import near_duplicates
from snaptrail.llm.packing import pack_tokens
from snaptrail.llm.page_difference import main_texts
from snaptrail.llm.phrases import mine_phrases, ranked
from snaptrail.llm.rows import use_shared_checkpoints
from snaptrail.llm.sequential_links import link_documents
from snaptrail.llm.trie_bpe import encode_texts
from snaptrail.llm.url_rules import ALLOW, BLOCK, judge_urls, url_parts
from snaptrail.sources.tables import table_path

# Hosts and path beginnings that the URL filter blocks or allows; the longest fitting rule wins.
URL_RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words and which benchmark items it repeats, and whether it is contaminated."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = dc.mark_passages(docs, _table(spark, folder, "benchmark")).select("row.doc_id", "found.*")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        dc.contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
        "items",
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its class of near-duplicates and the number of documents it is similar to."""
    return near_duplicates(_table(spark, folder, "documents"))


# Documents that the quality model takes for its target text.
GOOD = "quality = 1 and toxic = 0"


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that resemble those labelled good and harmless, with their log weights."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return resample(docs, _table(spark, folder, "labels"), F.expr(GOOD)).select("row.doc_id", "found.weight")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its language by text, declared language and source, with the probability."""
    return identify(_table(spark, folder, "documents"), declared="lang", host="source")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per page, the language of its main text, by text, declared markup language, address suffix and host."""
    use_shared_checkpoints(spark)
    declared = F.regexp_extract("html", r"""(?i)<html\b[^>]*?\slang\s*=\s*["']?([a-z]+)""", 1)
    pages = _table(spark, folder, "pages").select("page_id", "url", "html", F.nullif(F.lower(declared), F.lit("")).alias("declared"))
    host, _ = url_parts(F.col("row.url"))
    named = F.nullif(F.regexp_replace(host, r":\d*$", ""), F.lit(""))
    texts = main_texts(pages).select("row.page_id", "row.declared", named.alias("host"), "text").checkpoint()
    suffixed = texts.withColumn("suffix", F.substring_index("host", ".", -1))
    found = identify(suffixed, doc_id="page_id", declared="declared", suffix="suffix", host="host")
    return found.withColumnRenamed("doc_id", "page_id")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its score under the collection's own language model."""
    return backoff_scores(_table(spark, folder, "documents"))


def training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token ids, packed into rows of equal length."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_tokens(_table(spark, folder, "documents"), vocabulary)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page, its URL's host and path, the longest host and path rule that fits, and the verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    judged = judge_urls(_table(spark, folder, "pages").select("page_id", "url"), rules)
    return judged.select("row.page_id", "host", "path", "rule", "verdict")


def text_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and of the document with its second half exchanged for its successor's beginning.

    Compares both fingerprints, and the document's with its successor's, to
    show how far the sketches tell edited copies from unrelated texts.  Where
    both sketches are empty, as those of very short texts may be, equal texts
    count as alike and others as unlike.
    """
    docs = sk.with_next_text(_table(spark, folder, "documents"))
    n, half = F.length("text"), F.expr("length(text) div 2").cast("int")
    edited = docs.withColumn("n_chars", n.cast("long")).withColumn(
        "edited", F.concat(F.left("text", n - half), F.left("next_text", half))
    )
    own, changed, following = F.col("own"), F.col("changed"), F.col("following")
    sketches = edited.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        F.col("text").eqNullSafe(F.col("edited")).cast("double").alias("same_edited"),
        F.col("text").eqNullSafe(F.col("next_text")).cast("double").alias("same_next"),
        sk.sketch(F.col("text")).alias("own"),
        sk.sketch(F.col("edited")).alias("changed"),
        sk.sketch(F.col("next_text")).alias("following"),
    )
    return sketches.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        sk.spelled(own).alias("fingerprint"),
        sk.spelled(changed).alias("edited_fingerprint"),
        F.coalesce(sk.likeness(own, changed), "same_edited").alias("near_edited"),
        F.coalesce(sk.likeness(own, following), "same_next").alias("near_next"),
        sk.containment(own, changed).alias("kept_share"),
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the number and digest of its word-level BPE tokens and the digest of the decoded text."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), tokenizer)
    return encoded.select(
        "row.doc_id",
        (F.octet_length("found.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("found.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("found.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page, the article's text without the site's frame."""
    found = main_texts(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))


# Phrases listed for each language.
LISTED = 2000


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's strongest phrases of two and three words."""
    return ranked(mine_phrases(_table(spark, folder, "documents")), LISTED)


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the component of near-duplicates by four-word shingles that it belongs to, and whether it stays."""
    return link_documents(_table(spark, folder, "documents"))
