"""Language of documents by fusing text, declared language, address suffix and the host's habits.

Each kind of evidence gives a likelihood for every candidate language, and
Bayes' rule joins them.  The text's comes from a model of hashed letter
triples.  How far a declared language or an address suffix can be trusted is
counted over the whole collection, against the language that the text alone
suggests.  The prior is the host's own mixture of languages, smoothed towards
that of the host's parent domain, which is smoothed towards the collection's.
All counts are grouped sums over small rows, so frequent hosts need no care.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaptrail.llm.rows import use_shared_checkpoints, with_results
from snaptrail.llm.words import IS_WORD, LOWER, slices

LANGUAGES = ("de", "en", "es", "fr")
# Text that random letters explain better than any of the languages.
OTHER = "other"
# Documents with a declared language that the text model is fitted on, about; chosen by a hash of their text.
FITTED = 40_000
# Letter triples overlap, so each counts for a part of independent evidence, and long texts for no more than this.
TRIPLE_WEIGHT, MOST_TRIPLES = 0.3, 400
# Strength of the smoothing towards the parent domain's mixture, in documents.
SMOOTHING = 10.0
_CELLS = 1 << 16
_IMPOSSIBLE = -50.0


def _triples(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cell and text number of every three bytes of words, with word borders as blanks."""
    text = np.where(IS_WORD[data] & ~((data >= 48) & (data <= 57)), LOWER[data], 32).astype(np.uint32)
    if len(text) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    joined = (text[:-2] << 16) | (text[1:-1] << 8) | text[2:]
    cells = (joined * np.uint32(2654435761)) >> np.uint32(16)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = (text[1:-1] != 32) & (owner[:-2] == owner[2:])
    return cells[inside].astype(np.int64), owner[:-2][inside]


def fit_text_model(docs: DataFrame, text: str, declared: str, languages: Sequence[str] = LANGUAGES) -> np.ndarray:
    """Log probability of each cell of letter triples in each language, from a bounded sample of declared documents.

    The last row stands for any other language, in which all cells are equally likely.
    """
    known = docs.where(F.col(declared).isin(list(languages)) & F.col(text).isNotNull())
    parts = max(1, known.count() // FITTED)
    index = {language: k for k, language in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), _CELLS), dtype=np.int64)
        for batch in batches:
            own = np.array([index[x] for x in batch.column(1).to_pylist()], dtype=np.int64)
            for a, b, data, offsets in slices(batch.column(0)):
                cells, owner = _triples(data, offsets)
                np.add.at(total, (own[a:b][owner], cells), 1)
        rows, cells = np.nonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows), pa.array(cells), pa.array(total[rows, cells])], names=["language", "cell", "n"]
        )

    sample = known.where(F.pmod(F.xxhash64(text), F.lit(parts)) == 0).select(text, declared)
    counts = sample.mapInArrow(count, "language long, cell long, n long").groupBy("language", "cell").agg(F.sum("n").alias("n"))
    model = np.full((len(languages) + 1, _CELLS), 0.5)
    for r in counts.collect():  # at most one row for each language and cell
        model[r["language"], r["cell"]] += r["n"]
    logs = np.log(model / model.sum(axis=1, keepdims=True)).astype(np.float32)
    # Languages without a declared document can't be recognised; without any, no text can be told to be in another.
    seen = model.max(axis=1) > 0.5
    logs[-1 if not seen.any() else [*~seen[:-1], False]] = _IMPOSSIBLE
    return logs


def text_likelihoods(docs: DataFrame, model: np.ndarray, text: str = "text") -> DataFrame:
    """One row per document: its columns in ``row``, and in ``found`` the log likelihoods by language and the triples' number."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    fields = [T.StructField("logs", T.ArrayType(T.DoubleType())), T.StructField("triples", T.LongType())]

    def score(texts: pa.Array) -> list[pa.Array]:
        logs, number = np.zeros((len(texts), len(model))), np.zeros(len(texts), dtype=np.int64)
        for a, b, data, offsets in slices(texts):
            cells, owner = _triples(data, offsets)
            n = np.bincount(owner, minlength=b - a)
            number[a:b] = n
            for k, row in enumerate(shared.value):
                total = np.bincount(owner, row[cells], minlength=b - a)
                logs[a:b, k] = total / np.maximum(n, 1) * np.minimum(n, MOST_TRIPLES) * TRIPLE_WEIGHT
        flat = pa.array(logs.ravel())
        return [pa.FixedSizeListArray.from_arrays(flat, len(model)).cast(pa.list_(pa.float64())), pa.array(number)]

    return with_results(docs, text, score, T.StructType(fields))


def _counted(rows: DataFrame, by: Column, name: str, n: int) -> DataFrame:
    """Per value of ``by``, the number of documents of each text language, as an array."""
    each = F.array(*[F.count_if(F.col("text_language") == k).cast("double") for k in range(n)])
    return rows.where(by.isNotNull()).groupBy(by.alias(name)).agg(each.alias(f"{name}_counts"))


def _share(counts: Column, prior: Column) -> Column:
    """Counts smoothed towards a prior mixture."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x) + SMOOTHING
    return F.zip_with(counts, prior, lambda c, p: (c + SMOOTHING * p) / total)


def parent_domain(host: Column) -> Column:
    """The last two labels of a host."""
    return F.substring_index(host, ".", -2)


def identify(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    declared: str | None = None,
    suffix: str | None = None,
    host: str | None = None,
    languages: Sequence[str] = LANGUAGES,
) -> DataFrame:
    """``doc_id``, ``language``, ``probability`` and ``text_language`` of every document.

    ``declared``, ``suffix`` and ``host`` name columns with further evidence;
    absent columns and NULL values say nothing.  Text in none of the languages
    is ``other``.  A document without letters, or
    with NULL text, has no language: its columns are NULL.  Repeated rows are
    judged one by one.
    """
    use_shared_checkpoints(docs.sparkSession)
    languages = [*languages, OTHER]
    n = len(languages)
    evidence = {"declared": declared, "suffix": suffix, "host": host}
    plain = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.col(text).alias("text"),
        *[(F.col(c) if c else F.lit(None)).cast("string").alias(k) for k, c in evidence.items()],
    )
    likely = text_likelihoods(plain, fit_text_model(plain, "text", "declared", languages[:-1]))
    rows = likely.select(
        *[f"row.{c}" for c in ("doc_id", *evidence)],
        "found.logs",
        F.when(F.col("found.triples") > 0, F.array_position("found.logs", F.array_max("found.logs")) - 1).alias(
            "text_language"
        ),
    ).checkpoint()
    rows = rows.withColumn("domain", parent_domain(F.col("host")))
    told = rows.where("text_language is not null")
    total = told.agg(F.array(*[F.count_if(F.col("text_language") == k).cast("double") for k in range(n)])).first()[0]
    overall = F.array(*[F.lit((c + 1.0) / (sum(total) + n)) for c in total])

    joined = rows
    for name in ("host", "domain", "declared", "suffix"):
        joined = joined.join(_counted(told, F.col(name), name, n), name, "left")
    none = F.array(*[F.lit(0.0)] * n)
    prior = _share(F.coalesce("host_counts", none), _share(F.coalesce("domain_counts", none), overall))
    joined = joined.withColumn("logs", F.zip_with("logs", prior, lambda a, p: a + F.log(p)))
    for name in ("declared", "suffix"):
        # What a value says is the mixture of languages where it occurs, against the overall mixture.
        said = F.zip_with(_share(F.coalesce(f"{name}_counts", none), overall), overall, lambda a, p: F.log(a / p))
        joined = joined.withColumn("logs", F.zip_with("logs", said, lambda a, x: a + x))
    best = F.array_max("logs")
    names = F.array(*[F.lit(x) for x in languages])
    spread = F.aggregate(F.transform("logs", lambda x: F.exp(x - best)), F.lit(0.0), lambda a, x: a + x)
    has_text = F.col("text_language").isNotNull()
    return joined.select(
        "doc_id",
        F.when(has_text, F.get(names, F.array_position("logs", best).cast("int") - 1)).alias("language"),
        F.when(has_text, 1 / spread).alias("probability"),
        F.get(names, F.col("text_language").cast("int")).alias("text_language"),
    )
