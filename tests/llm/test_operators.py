"""Each corpus operator against a plain computation on small rows made up for the tests, odd rows included."""

from __future__ import annotations

import hashlib
import os
import pickle
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from snaptrail.llm import backoff, scaled_sketch
from snaptrail.llm.backoff import backoff_scores
from snaptrail.llm.components import connected_components
from snaptrail.llm.decontaminate import WindowSet, cut_passages, mark_passages
from snaptrail.llm.importance import kth_largest, resample
from snaptrail.llm.jobs import page_languages
from snaptrail.llm.language import identify
from snaptrail.llm.near_duplicates import _join_clusters, _neighbour_links, _sign, least_alike, near_duplicates
from snaptrail.llm.packing import PATTERN, best_fit, pack_tokens, read_ranks
from snaptrail.llm.page_difference import common_lines, main_texts, page_lines
from snaptrail.llm.rows import with_results
from snaptrail.llm.trie_bpe import WordEncoder, encode_texts
from snaptrail.llm.url_rules import judge_urls
from snaptrail.llm.words import find_words, text_bytes

# Extra columns carry names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, row string, found int, n_words string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
VOCABULARY = [f"{a}{b}" for a in ("sol", "mar", "ven", "tor", "lin", "é") for b in ("a", "eth", "in", "or", "ul")]


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def prose(seed, n):
    choose = random.Random(seed)
    return " ".join(choose.choice(VOCABULARY) + choose.choice(["", "", "", ",", "."]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 120)
    near = base.split()
    near[60] = "changed"
    return {
        0: base,
        1: " ".join(near),
        2: base,
        3: prose(2, 200),
        4: None,
        5: "",
        6: "One two",
        7: "one, TWO!",
        8: prose(3, 9000),
        9: "?! ...",
        12: prose(4, 80) + " " + " ".join(base.split()[10:40]),
        5000: "\x00 ﬁ ΟΣ <|endoftext|> \U0001f600",
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, "a", "x", 1, None) for i, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_of_a_path_a_star_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(1, 30)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (2, 1)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {i: 1 for i in range(1, 31)} | {100 + i: 100 for i in range(30)}


def test_near_duplicates_match_all_pairs(docs, texts, nothing):
    sets = {}
    for i, t in texts.items():
        w = words(t)
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else {t or ""}
    alike = {i: [j for j in sets if j != i and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])] for i in sets}
    found = {r["doc_id"]: r for r in near_duplicates(docs).collect()}
    assert {i: r["n_links"] for i, r in found.items()} == {i: len(x) for i, x in alike.items()}
    assert {i: r["class_id"] for i, r in found.items()} == {i: min([i, *alike[i]]) for i in alike}
    assert near_duplicates(nothing).count() == 0


def test_large_cluster_is_verified_across_blocks(spark):
    base = prose(5, 300).split()
    rows = [(i, " ".join(base[:i] + ["edit", str(i)] + base[i + 1 :])) for i in range(300)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["class_id"], r["n_links"]) for r in found} == {(0, 299)}


def test_crowd_that_shares_half_its_text_forms_no_cluster(spark):
    shared = prose(6, 200)
    rows = [(i, shared + " " + prose(100 + i, 100)) for i in range(3000)] + [(5000 + i, shared + " " + prose(100 + i, 100) + " end") for i in range(40)]
    signs = [np.frombuffer(x, np.uint8) for x in _sign(pa.array([t for _, t in rows]))[0].to_pylist()]
    label = [b"\0" + x[:16].tobytes() for x in signs]
    short = [np.concatenate([x[1 : 2 * 96 : 2], x[2 * 96 :]]).tobytes() for x in signs]
    order = sorted(range(len(rows)), key=label.__getitem__)
    batch = pa.RecordBatch.from_arrays(
        [pa.array([x[i] for i in order], t) for x, t in ((label, pa.binary()), (short, pa.binary()), ([i for i, _ in rows], pa.int64()))],
        names=["label", "sign", "node"],
    )
    joined = [(min(r.values()), max(r.values())) for out in _neighbour_links(1, least_alike())([batch]) for r in out.to_pylist()]
    assert all(b == a + 5000 for a, b in joined)
    found = {r["doc_id"]: r for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[i]["class_id"] == i % 5000 and found[i]["n_links"] == (i % 5000 < 40) for i in found)


def test_crowd_between_two_similar_texts_hides_no_link(spark, monkeypatch):
    """Made-up texts of which the search for neighbours found no pair: those that share a prefix still meet."""
    monkeypatch.setattr("snaptrail.llm.near_duplicates.SIGNATURE_BLOCK", 16)
    shared = prose(6, 200)
    own = {i: shared + " " + prose(100 + i, 100) for i in range(60)}
    rows = [*own.items()] + [(5000 + i, own[i] + " end") for i in range(30)]
    signs = spark.createDataFrame([*zip([i for i, _ in rows], _sign(pa.array([t for _, t in rows]))[0].to_pylist())], "node long, sign binary")
    none = spark.createDataFrame([], "node long, component long")
    found = {r["node"]: r["component"] for r in _join_clusters(signs, none, 4, least_alike()).collect()}
    assert found == {i + k: i for i in range(30) for k in (0, 5000)}


def test_marked_passages_match_a_plain_scan(spark, docs, texts, nothing):
    items = [(1, " ".join(texts[0].split()[5:30])), (2, "one two"), (3, None), (4, ""), (None, texts[3]), (10, "two one")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = {}
    for i, t in texts.items():
        own, hit, named = words(t), set(), set()
        for item, text in items:
            w = words(text)
            n = min(13, len(w))
            windows = {tuple(w[k : k + n]) for k in range(len(w) - n + 1)} if n else set()
            for k in range(len(own) - n + 1 if n else 0):
                if tuple(own[k : k + n]) in windows:
                    hit.update(range(k, k + n))
                    named |= {str(item)} if item is not None else set()
        expected[i] = (len(own), len(hit), sorted(named))
    for block_bytes in (10**9, 300):  # in one pass, and in several
        marked = mark_passages(docs, benchmark, block_bytes=block_bytes)
        rows = marked.select("row.doc_id", "found.n_words", "found.n_hit", "found.items").collect()
        assert {r[0]: (r[1], r[2], r[3]) for r in rows} == expected
    cut = {r["doc_id"]: r["text"] for r in cut_passages(mark_passages(docs, benchmark)).collect()}
    assert {i: len(words(t)) for i, t in cut.items()} == {i: e[0] - e[1] for i, e in expected.items()}
    assert mark_passages(nothing, benchmark).count() == 0
    assert mark_passages(docs, benchmark.limit(0)).where("found.n_hit > 0").count() == 0


def test_resampling_rejects_marked_documents(spark, nothing):
    rows = [(i, prose(i, 60) + (" vile" if i % 4 == 0 else "")) for i in range(400)] + [(None, None), (1000, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 4 != 0) for i in range(0, 200)] + [(None, True)], "doc_id long, fine boolean")
    kept = {r[0] for r in resample(docs, labels, F.col("fine")).select("row.doc_id").collect()}
    clean = {i for i in range(400) if i % 4}
    assert len(kept & clean) >= 0.98 * len(clean) and len(kept - clean - {None, 1000}) <= 2
    assert resample(docs, labels, F.col("fine"), k=50).count() == 50
    assert resample(docs, labels.limit(0), F.col("fine")).count() == len(rows)
    assert resample(nothing, labels, F.col("fine")).count() == 0


def test_resampling_rejects_repeated_words(spark):
    # Made-up junk: every word stands twice or more, but all words are ordinary ones.
    stutter = {i: " ".join(w for w in prose(i, 30).split() for _ in range(2 + i % 3)) for i in range(0, 400, 4)}
    rows = [(i, stutter.get(i) or prose(i, 60 + 5 * (i % 50))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i not in stutter) for i in range(200)], "doc_id long, fine boolean")
    kept = {r[0] for r in resample(docs, labels, F.col("fine")).select("row.doc_id").collect()}
    assert len(kept - set(stutter)) >= 0.98 * 300 and len(kept & set(stutter)) <= 2


def test_resampling_rejects_junk_without_labels(spark):
    # Made-up junk of two kinds, of which the labels know only the first.
    junk = {0: " vile" * 3, 1: " casino bonus" * 3}
    rows = [(i, prose(i, 60) + junk.get(i % 5, "")) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 5 != 0) for i in range(300) if i % 5 != 1], "doc_id long, fine boolean")
    kept = {r[0] for r in resample(docs, labels, F.col("fine")).select("row.doc_id").collect()}
    assert len({i for i in kept if i % 5 > 1}) >= 0.98 * 300 and len({i for i in kept if i % 5 < 2}) <= 2


def test_kth_largest_by_counting(spark):
    values = [random.Random(7).gauss(0, 9) for _ in range(500)] + [3.0] * 50
    table = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 40, 300, 550):
        cut = kth_largest(table, "v", k)
        assert sum(v >= cut for v in values) >= k > sum(v > cut + 1e-6 for v in values)


def test_urls_take_the_longest_rule(spark):
    rules = [("net", "/", "block"), ("a.net", "/x/", "allow"), ("a.net", "/x/y", "block"), ("com", "", "block"), (None, "/", "block")]
    urls = [None, "", "a.net/x/", "http://a.net", "http://A.net/x/1?y", "http://b.a.net/x/yz#q", "ftp://xa.net/x/", "x://net/",
            "http://com", "http://a-b.com/x", "http://com.org/", "http://a.net./", "http://netx/", "http://b.a.net/x/yz#q"]
    table = spark.createDataFrame([(u, "h") for u in urls], "url string, host string")
    got = judge_urls(table, spark.createDataFrame(rules, "host string, path string, verdict string"), groups=3)
    for r in got.collect():
        host, path = "", ""
        if r["row"]["url"] and "://" in r["row"]["url"]:
            host, path = re.match(r".*?://([^/?#]*)([^?#]*)", r["row"]["url"]).groups()
        fits = [x for x in rules if x[0] and ("." + host.lower()).endswith("." + x[0]) and path.startswith(x[1])]
        best = max(fits, key=lambda x: len(x[0] + x[1]), default=(None, None, "allow"))
        rule = best[0] and best[0] + best[1]
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == (host.lower(), path, rule, best[2])
    assert got.count() == len(urls)


def test_backoff_scores_match_plain_counts(docs, texts, nothing):
    split = {i: words(t) for i, t in texts.items()}
    single, pairs = {}, {}
    for own in split.values():
        for a, b in zip([None, *own], own):
            single[b] = single.get(b, 0) + 1
            pairs[a, b] = pairs.get((a, b), 0) + 1
    total = sum(single.values())
    for r in backoff_scores(docs).collect():
        own, score = split[r["doc_id"]], 0.0
        for a, b in zip([None, *own], own):
            known = a is not None and pairs[a, b] > 1
            score += np.log(pairs[a, b] / single[a] if known else (1 if a is None else 0.4) * single[b] / total)
        assert r["n_words"] == len(own) and r["log_score"] == pytest.approx(score, rel=1e-3, abs=1e-2)
    assert backoff_scores(nothing).count() == 0


def test_rare_words_are_counted_exactly(spark):
    # More different words than a table of fixed size keeps apart.
    rows = [(i, " ".join(f"{i}x{k}" for k in range(20_000))) for i in range(40)]
    found = [r["log_score"] for r in backoff_scores(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert found == pytest.approx([20_000 * np.log(1 / 800_000) + 19_999 * np.log(0.4)] * 40, rel=1e-9)


def test_a_frequent_pair_is_sent_once_per_slice(spark):
    docs = spark.createDataFrame([(i, "so it " * 5_000) for i in range(40)], "doc_id long, text string").coalesce(1)
    sent = docs.mapInArrow(backoff._sent(1), backoff._SENT).where("hashes is not null")
    assert sent.selectExpr("sum(octet_length(hashes))").first()[0] == 4 * backoff.HASH_BYTES * sent.count()
    scores = [r["log_score"] for r in backoff_scores(docs).collect()]
    assert scores == pytest.approx([np.log(1 / 2) + 4_999 * np.log(199_960 / 200_000)] * 40, rel=1e-9)


def test_pages_lose_frames_but_keep_articles(spark):
    page = "<html><head><title>t</title></head><body><div class='top-menu'>x</div><p>Site&nbsp;name</p>{}<p>Contact us</p></body>"
    held = "<article><h1>A  &amp; b</h1><p>Same<br>line<aside>see also</aside></article><footer>f</footer>"
    rows = [
        ("http://h/a/1", page.format("<p>first <b>own</b> line")), ("http://h/a/2", page.format("<p>second")),
        ("http://h/b", held), ("http://h/b", held), ("http://other/", page.format("")), (None, None), (None, "<p>a &lt; b"),
    ]
    found = main_texts(spark.createDataFrame([(*r, "t") for r in rows], "url string, html string, text string"), partitions=1)
    expected = ["first own line", "second", "A & b\nSame line", "A & b\nSame line", "Site name\nContact us", "", "a < b"]
    assert sorted((r["row"]["url"] or "", r["text"]) for r in found.collect()) == sorted((u or "", t) for (u, _), t in zip(rows, expected))
    assert len(common_lines(list("abcbdab"), list("bdcaba"))) == 4


def test_sketches_hold_the_lowest_hashes(docs, texts):
    rows = scaled_sketch.with_next_text(docs)
    order = sorted(texts, reverse=True)
    following = {i: texts[j] or "" for i, j in zip(order, order[1:] + order[:1])}
    assert {r["doc_id"]: r["next_text"] for r in rows.collect()} == following
    sketched = docs.select("doc_id", scaled_sketch.sketch(F.col("text")).alias("s"), scaled_sketch.sketch(F.col("text"), 1.0).alias("all"))
    found = {r["doc_id"]: r for r in sketched.collect()}
    for i, t in texts.items():
        w = words(t)
        assert len(found[i]["all"]) == (len({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))}) if w else 0)
        low = sorted(h for h in found[i]["all"] if h < 2**60)
        assert found[i]["s"] == low
    assert found[0]["s"] == found[2]["s"] != found[3]["s"]


def test_merged_sketches_estimate_the_union(spark):
    """Short texts, long ones and their unions follow one rule, so estimates stay near the exact shares."""
    long = prose(8, 4000)
    short = [" ".join(long.split()[k * 40 : k * 40 + 7]) for k in range(60)]
    rows = [(i, t, long, t + " . " + long) for i, t in enumerate([*short, "", "one two"])]
    a, b = scaled_sketch.sketch(F.col("a")), scaled_sketch.sketch(F.col("b"))
    found = spark.createDataFrame(rows, "i long, a string, b string, both string").select(
        "i", F.size(a).alias("size"), scaled_sketch.containment(a, b).alias("inside"), scaled_sketch.likeness(a, a).alias("self"),
        F.size(F.array_except(F.array_union(a, b), scaled_sketch.sketch(F.col("both")))).alias("lost"),
    ).collect()
    for r in found:
        assert r["lost"] == 0
        # An empty sketch says nothing; any other of a contained text is contained.
        assert (r["inside"], r["self"]) == ((None, None) if r["size"] == 0 else (1.0, 1.0))
    assert 0 < sum(r["size"] > 0 for r in found[:60]) < 60


def test_repeated_ids_count_as_copies(spark):
    base = prose(4, 100)
    near = base.rsplit(" ", 1)[0] + " changed"
    rows = [(1, base), (1, base), (2, near), (3, prose(9, 50)), (None, base), (4, "zz"), (4, "aa bb"), (4, "zz")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(tuple(r) for r in found if r["doc_id"] in (1, 2, 3)) == [(1, 1, 2), (1, 1, 2), (2, 1, 2), (3, 3, 0)]
    assert [tuple(r)[1:] for r in found if r["doc_id"] == 4] == [(4, 2)] * 3
    assert [tuple(r) for r in found if r["doc_id"] is None] == [(None, None, 0)]


def test_benchmark_windows_take_bounded_memory():
    """A window set stays near the size of its items' text, and finds repeated and odd items."""
    items = [(str(i), prose(i, 400)) for i in range(300)] + [("copy", prose(7, 400)), (None, None), ("short", "Ab, c")]
    windows = WindowSet(items, 13)
    assert len(pickle.dumps(windows)) < 12 * sum(len(t or "") for _, t in items) + 2 * len(windows.maybe) * (1 << 22)
    middle = find_words(*text_bytes(pa.array([" ".join(prose(7, 400).split()[50:80]) + " ab c"])))
    hit, found = np.zeros(len(middle.hash), dtype=bool), [set()]
    windows.scan(middle, hit, found)
    assert found == [{"7", "copy", "short"}] and hit.all()


def test_languages_of_pages(spark, tmp_path):
    """Invented pages: the declared language and the address decide only where the text is too short to."""
    german, english = "das Haus und der Garten mit ihnen und noch ein Wort", "the house and the garden with them and one more word"
    rows = [
        (i, f"https://{'a.de' if i % 2 else 'b.example.com'}:80/{i}", f"<html lang='{'de' if i % 2 else 'en'}-X'><p>{german if i % 2 else english}</p></html>")
        for i in range(40)
    ]
    rows += [(100, "https://b.example.com/x", f'<HTML class=x lang="en"><p>{german}</p>'), (101, None, None), (102, "c", f"<p>{english}</p>")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {r["page_id"]: r["language"] for r in page_languages(spark, str(tmp_path)).collect()}
    assert found == {i: "de" if i % 2 else "en" for i in range(40)} | {100: "de", 101: None, 102: "en"}


def test_language_from_text_and_other_evidence(spark, nothing):
    english, german = "the house and the garden with them", "das Haus und der Garten mit ihnen"
    rows = [(i, english if i % 2 else german, "en" if i % 2 else "de", "e.org" if i % 2 else "d.org") for i in range(60)]
    rows += [(100, english, "de", None), (101, None, "en", None), (102, "12 !", None, "e.org"), (103, german, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, host string")
    found = {r["doc_id"]: r["language"] for r in identify(table, declared="lang", host="host").collect()}
    assert found == {i: "en" if i % 2 else "de" for i in range(60)} | {100: "en", 101: None, 102: None, 103: "de"}
    assert identify(nothing, declared="lang").count() == 0


def test_packed_rows_hold_every_token_once(docs, texts, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    coder = tiktoken.Encoding("t", pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    segments = {}
    for r in pack_tokens(docs, path, row_tokens=256).collect():
        tokens, positions = np.frombuffer(r["tokens"], "<u2"), np.frombuffer(r["positions"], "<u2")
        assert len(tokens) == 256 and r["cu_seqlens"][-1] == r["n_tokens"]
        for a, b, i, part in zip(r["cu_seqlens"], r["cu_seqlens"][1:], r["doc_ids"], r["parts"]):
            assert positions[a:b].tolist() == list(range(b - a))
            segments[i, part] = tokens[a:b].tolist()
    for i, t in texts.items():
        own = [x for key in sorted(k for k in segments if k[0] == i) for x in segments[key]]
        assert own == [*coder.encode_ordinary(t or ""), 50256]
    assert pack_tokens(nothing, path).count() == 0


def test_best_fit_fills_the_tightest_row():
    assert best_fit([5, 5, 3, 3, 2, 2], 10) == [[0, 1], [2, 3, 4, 5]]
    lengths = [random.Random(3).randint(1, 64) for _ in range(1)] * 3 + list(range(1, 65))
    rows = best_fit(lengths, 64)
    assert sorted(i for r in rows for i in r) == list(range(len(lengths)))
    assert all(sum(lengths[i] for i in r) <= 64 for r in rows)


def test_tokens_equal_the_tokenizers_library(spark, docs, texts, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    reference = Tokenizer.from_file(path)
    choose = random.Random(9)
    made = {i: "".join(choose.choice("aeinrst' !é1") for _ in range(80)) for i in range(10_000, 10_300)}
    more = spark.createDataFrame(list(made.items()), "doc_id long, text string")
    rows = encode_texts(docs.select("doc_id", "text").union(more), path).select("row.doc_id", "found.*").collect()
    for r in rows:
        expected = reference.encode((texts | made)[r["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(r["ids"], "<u4").tolist() == expected
        digest = hashlib.sha256(reference.decode(expected, skip_special_tokens=False).encode()).hexdigest()
        assert hashlib.sha256(r["decoded"].encode()).hexdigest() == digest
    assert encode_texts(nothing, path).count() == 0


def test_kept_encodings_take_little_memory():
    """Words made up for the test; each has a text of its own when decoded, which isn't kept."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    choose = random.Random(10)
    chunks = {"".join(choose.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(10_000)}
    tracemalloc.start()
    encoder.encode([" ".join(sorted(chunks))])
    held = tracemalloc.get_traced_memory()[0]
    encoder.known = {}
    freed = held - tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert freed < 80 * len(chunks)


def test_large_texts_are_computed_in_small_parts(spark):
    large = spark.range(12).coalesce(1).select(F.repeat(F.lit("x"), 1_000_000).alias("text"))
    size = T.StructType([T.StructField("size", T.LongType())])
    rows = with_results(large, "text", lambda texts: [pa.array([texts.nbytes] * len(texts))], size).select("found.size").collect()
    assert len(rows) == 12 and max(r["size"] for r in rows) < 5_000_000


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<article><p class=ad>Buy now<p>Real text<p>More text</article>", "Real text\nMore text"),
        ("<article><ul><li class=share>Share<li>One<li>Two <b>bold</ul><p>End", "One\nTwo bold\nEnd"),
        ("<main><table><tr><td class=ads>x<td>Cell<tr><td>Next</table></main><p>after", "Cell\nNext\nafter"),
    ],
)
def test_elements_end_where_html_ends_them(html, text):
    assert "\n".join(line for line, _ in page_lines(html)) == text


def test_unclosed_elements_take_linear_time():
    assert len(page_lines("<article>" + "<p><i>text" * 50_000)) == 50_000


def test_copies_of_a_page_keep_its_text(spark):
    page = "<div>Menu</div><div>Imprint</div><div>{0} one</div><div>{0} two</div><div>{0} three</div>"
    rows = [(i, f"https://a.org/{name}", page.format(name)) for i, name in enumerate(["x", "x", "x", "y"])]
    found = main_texts(spark.createDataFrame(rows, "page_id long, url string, html string"), partitions=1)
    texts = {r["row"]["page_id"]: r["text"].split("\n") for r in found.collect()}
    assert all(t[-3:] == [f"{name} {n}" for n in ("one", "two", "three")] for t, name in zip((texts[i] for i in range(4)), "xxxy"))
    assert texts[3] == ["y one", "y two", "y three"]


def test_special_tokens_count_only_as_written(spark):
    texts = ["<|ENDOFTEXT|>", "<|endoftext|>", "a<|EndOfText|> b<|endoftext|>c"]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.no_padding()
    library.no_truncation()
    found = encode_texts(spark.createDataFrame([(t,) for t in texts], "text string"), path).collect()
    ids = {r["row"]["text"]: np.frombuffer(r["found"]["ids"], "<u4").tolist() for r in found}
    assert ids == {t: library.encode(t, add_special_tokens=False).ids for t in texts}
