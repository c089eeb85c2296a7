"""Phrase mining, document links and conversation repair against plain computations. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from snaptrail.llm import sequential_links
from snaptrail.llm.phrases import mine_phrases, ranked
from snaptrail.llm.sequential_links import least_matches, link_documents
from snaptrail.llm.turn_repair import conversation_digests, repair_conversations

SYLLABLES = ["sol", "MAR", "ven", "tör", "lin", "a"]
WHITE = " \t\n\x0b\f\r"


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def prose(seed, n, words=SYLLABLES):
    choose = random.Random(seed)
    return "".join(choose.choice(words) + choose.choice([" ", " ", " ", "\t", ", ", ".\n"]) for _ in range(n))


def plain_phrases(rows, least):
    f, n, out = Counter(), Counter(), defaultdict(list)
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    found = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    inside = {(p[0], *q) for p, a in found.items() if len(p) == 4 for q in (p[1:3], p[2:4]) if 100 * a >= 50 * f[(p[0], *q)]}
    for p, a in found.items():
        if p not in inside:
            cuts = [(f[p[: k + 1]], f[(p[0], *p[k + 1 :])]) for k in range(1, len(p) - 1)]
            score, _, (left, right) = min((1000000 * a * a // (x * y), k, (x, y)) for k, (x, y) in enumerate(cuts))
            out[p[0]].append((-score, -a, " ".join(p[1:]), left, right))
    return {
        (lang, i, p, -a, left, right, n[lang], -score)
        for lang, each in out.items()
        for i, (score, a, p, left, right) in enumerate(sorted(each, key=lambda x: (*x[:2], x[2].encode())), 1)
    }


@pytest.mark.parametrize("shards", [1, 2, 3])
def test_phrases_equal_a_plain_count(spark, shards):
    rows = [(prose(i, 40 + i), ("x", None, "und", "y")[i % 4]) for i in range(40)]
    rows += [(None, "x"), ("", "empty"), ("one", None), *[("twice told tale", "z")] * 7, (prose(7, 30_000), "long")]
    docs = spark.createDataFrame([(*r, 1, "n") for r in rows], "text string, lang string, key int, phrase string")
    found = ranked(mine_phrases(docs, least=5, shards=shards), 10_000)
    assert {tuple(r) for r in found.collect()} == plain_phrases(rows, 5)


def test_no_phrases_in_an_empty_table(spark):
    assert mine_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0


def plain_links(rows):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets.append({tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    return Counter((r[0], len(s), least[g], r[0] == least[g]) for r, s, g in zip(rows, sets, group))


@pytest.mark.parametrize("block", [2048, 8])
def test_links_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(sequential_links, "BLOCK", block)
    words = [f"{a}{b}" for a in SYLLABLES for b in SYLLABLES]
    base, rows = prose(1, 150, words), []
    for i in range(60):  # a crowd whose texts share half, some of them near copies
        own = prose(100 + i // 3, 60, words).split(" ")
        own[i % 3 * 7] = "changed"
        rows.append((1000 - i, base[: len(base) // 2] + " ".join(own)))
    rows += [(1, base), (2, base), (2, base), (3, base + "end"), (4, None), (5, ""), (6, " \n"), (7, "Two words"), (8, "two  WORDS")]
    rows += [(None, base), (None, "alone without an id"), (9, prose(5, 20_000, words)), (9, "another text of the same id")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, node string, n int")
    assert Counter(map(tuple, link_documents(docs).collect())) == plain_links(rows)


def test_no_links_in_an_empty_table(spark):
    assert link_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_pairs_are_given_up_later_the_smaller_the_miss_probability():
    assert all(a <= b for a, b in zip(least_matches(0.8, 1e-6), least_matches(0.8, 1e-2)))


def plain_repair(turns):
    """Faults, cost, edits and repaired turns by trying all edits turn by turn."""
    follows, name = {"": "u", "s": "u", "u": "a", "a": "u"}, {"u": "user", "a": "assistant"}
    seen, faults, best = set(), Counter(), {"": (0, "", ())}

    def insert(states):
        for _ in range(3):
            for s, (cost, edits, said) in list(states.items()):
                new = (cost + 5, edits + "I", (*said, (name[follows[s]], "")))
                states[follows[s]] = min(states.get(follows[s], new), new, key=lambda x: x[:2])
        return states

    for role, text in turns:
        bare = text.strip(WHITE)
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated"
        seen.add((role, text))
        faults[fault] += 1
        after = defaultdict(lambda: (10**9, "", ()))
        for s, (cost, edits, said) in insert(best).items():
            after[s] = min(after[s], (cost + 2, edits + "D", said), key=lambda x: x[:2])
            if fault in ("", "truncated"):
                cost += 5 * (fault == "truncated")
                if role[:1] in ("u", "a") and role[0] == follows[s] or role[:1] == "s" and not s:
                    after[role[0]] = min(after[role[0]], (cost, edits + "K", (*said, (role, text))), key=lambda x: x[:2])
                s = follows[s]
                after[s] = min(after[s], (cost + 1, edits + "R", (*said, (name[s], text))), key=lambda x: x[:2])
        best = dict(after)
    cost, edits, said = min((v for s, v in insert(best).items() if s in ("", "a")), key=lambda x: x[:2])
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, edits), said


def test_conversations_are_repaired_at_the_least_cost(spark, monkeypatch):
    monkeypatch.setattr("snaptrail.llm.turn_repair.PIECE_TURNS", 5)
    choose, talks = random.Random(3), {}
    for conv in range(80):
        n = 900 if conv == 7 else choose.randint(1, 12)
        texts = ["Yes.", "No!", "cut off", " \t", "Why?", *[f"Text {k}." for k in range(n)]]
        talks[conv] = [(choose.choice(["system", "user", "assistant", "user", "assistant", "", "tool"]), choose.choice(texts)) for _ in range(n)]
    rows = [(c, 2 * t, role, text, "x") for c, talk in talks.items() for t, (role, text) in enumerate(talk)]
    rows += [(None, None, None, None, "x"), (None, 1, "user", "Alone.", "x"), (500, 3, "user", "Same.", "x"), (500, 3, "user", "Same.", "x")]
    talks |= {None: [("", ""), ("user", "Alone.")], 500: [("user", "Same.")] * 2}
    choose.shuffle(rows)
    found = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, mark string"))
    expected = {conv: plain_repair(talk) for conv, talk in talks.items()}
    assert {r[0]: tuple(r)[2:] for r in found.conversations.collect()} == {c: e for c, (e, _) in expected.items()}
    said = defaultdict(list)
    for r in sorted(found.turns.collect(), key=lambda r: r["position"]):
        said[r["conv_id"]].append((r["role"], r["text"]))
    assert said == {c: [*s] for c, (_, s) in expected.items() if s}
    digests = {c: hashlib.sha256("\n".join(f"{a}:{b}" for a, b in s).encode()).hexdigest() for c, (_, s) in expected.items() if s}
    assert dict(map(tuple, conversation_digests(found.turns).collect())) == digests


def test_gaps_and_an_empty_table(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = spark.createDataFrame([(1, 2, "user", "A."), (1, 6, "assistant", "B."), (1, None, "system", "C."), (2, None, "user", "D.")], schema)
    assert {(r["conv_id"], r["gaps"]) for r in repair_conversations(rows).conversations.collect()} == {(1, 3), (2, 0)}
    nothing = repair_conversations(spark.createDataFrame([], schema))
    assert nothing.conversations.count() == nothing.turns.count() == conversation_digests(nothing.turns).count() == 0
