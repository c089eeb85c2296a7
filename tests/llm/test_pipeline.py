"""All stages of the corpus pipeline on small tables with odd rows. All texts are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

GERMAN = "der die und nicht einen schon wieder haben werden sprache zwischen straße gegen deutlich wirklich".split()
ENGLISH = "the and which there would about their through people really something between language thought".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, words, n=120):
    choose = random.Random(seed)
    return " ".join(choose.choice(words) + choose.choice(["", "", ",", "."]) for _ in range(n))


def test_every_stage_keeps_clean_rows_and_drops_the_others(spark, tmp_path, out_dir):
    texts = {i: (prose(i, GERMAN if i % 2 else ENGLISH), "de" if i % 2 else "en") for i in range(1, 41)}
    item = prose(500, ENGLISH, 60)
    rows = [(i, t, lang, "site", len(t)) for i, (t, lang) in texts.items()]
    rows += [
        (100, texts[3][0] + " ende", "de", "site", 1),  # a near copy
        (101, item, "en", "site", 1),  # a benchmark passage
        (102, "Это предложение написано на русском языке и не на другом. " * 5, None, "site", 1),
        (103, "这是一段中文文字，不属于任何已知的语言。" * 8, None, "site", 1),
        (104, None, None, None, None),
        (105, "", "de", "site", 0),
        (7, texts[7][0], "de", "site", 1),  # a repeated row
        (8, "?! 12 34", "en", "site", 1),  # an id given again to a row without letters
        (None, prose(900, GERMAN), "de", "site", 1),
        (106, prose(901, ENGLISH, 20_000), "en", "site", 1),
    ]
    folder = str(tmp_path)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = spark.createDataFrame([(i, 1, 0) for i in texts] + [(None, 1, 0), (3, None, None)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("a", item), ("b", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    found = [r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()]
    kept = [*texts, None, 106]
    assert (set(found) - set(kept), set(kept) - set(found), len(found)) == (set(), set(), len(kept))


def test_an_empty_table_stays_empty(spark, tmp_path, out_dir):
    folder = str(tmp_path)
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
