"""Byte-pair encoding and decoding of whole texts, sharing the work of common word prefixes.

The distinct words of many texts are visited in sorted order, which is a
depth-first walk of their prefix trie.  Along the walk each prefix keeps one
state: the last token of its encoding.  The encoding of a longer prefix ends in
the one token that starts at some earlier prefix and stays apart from that
prefix's last token, so every prefix is encoded once however many words share
it, and a word's tokens are read back along its states.

The vocabulary comes from a tokenizer file of the ``tokenizers`` library with
a BPE model, byte-level symbols and word ends.  It is read where the job is
planned and sent to the tasks, as its size doesn't depend on the texts.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from snaptrail.llm.rows import with_results

# Encodings that a task keeps for its next texts; beyond that it starts afresh.
KEPT = 300_000
# Texts that are cut into words at once.
AT_ONCE = 250

_WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_NOT_WHITE = regex.compile("[\x1c-\x1f]")  # str.split() takes these for white space, the tokenizer does not
_NEVER = 1 << 40
_SPECIAL = " "  # never inside a chunk

ENCODED = T.StructType([T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.StringType())])


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself, or the next free one from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(free)) for b in range(256)]


class WordEncoder:
    """Encodes words by a tokenizer file's vocabulary and merges."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        suffix = model["end_of_word_suffix"]
        self.names = {i: t for t, i in model["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = pattern.replace(r"\s", _WHITE_SPACE)
        self.merged: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}
        for rank, (a, b) in enumerate(model["merges"]):
            pair = (model["vocab"][a], model["vocab"][b])
            self.merged[pair] = rank
            self.made.setdefault(model["vocab"][a + b], (rank, *pair))
        # Token ids by text, with one blank for the end of a word, and the lengths of tokens by their last letters.
        self.ids = {t.removesuffix(suffix) + " " if t.endswith(suffix) else t: i for t, i in model["vocab"].items()}
        lengths: dict[str, set[int]] = {}
        for token in self.ids:
            lengths.setdefault(token[-3:], set()).add(len(token))
        self.lengths = {end: sorted(found, reverse=True) for end, found in lengths.items()}
        self.letters = _byte_letters()
        self._prepare()

    def _prepare(self) -> None:
        self.pieces = regex.compile(self.split)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.blank = regex.compile(f"[{_WHITE_SPACE}]+")
        self.table = {b: c for b, c in enumerate(self.letters)}
        self.apart: dict[tuple[int, int], bool] = {}
        self.whole: dict[int, bool] = {}
        self.words: dict[str, bytes] = {}
        self.known: dict[str, bytes] = {}

    def __getstate__(self) -> dict:
        kept = ("ids", "names", "special", "split", "merged", "made", "lengths", "letters")
        return {k: self.__dict__[k] for k in kept}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._prepare()

    def _stay_apart(self, a: int, b: int, inner: bool = False) -> bool:
        """Whether no merge crosses the border between tokens ``a`` and ``b``.

        Undoes the merges that made the two tokens, the latest first, and looks
        at each pair of neighbours across the border: they would have merged if
        their merge comes before both are used up.  Of equal merges the left one
        comes first.  ``inner`` leaves out the pair of the two whole tokens.
        """
        a_used = b_used = _NEVER
        while True:
            rank = self.merged.get((a, b))
            if rank is not None and rank < a_used and rank <= b_used and not inner:
                return False
            inner = False
            a_made, b_made = self.made.get(a), self.made.get(b)
            if a_made is None and b_made is None:
                return True
            if b_made is None or (a_made is not None and a_made[0] > b_made[0]):
                a_used, a = a_made[0], a_made[2]
            else:
                b_used, b = b_made[0], b_made[1]

    def _reachable(self, token: int) -> bool:
        """Whether the token's own text is encoded as this one token."""
        known = self.whole.get(token)
        if known is None:
            made = self.made.get(token)
            known = made is None or (
                self._reachable(made[1]) and self._reachable(made[2]) and self._stay_apart(*made[1:], inner=True)
            )
            self.whole[token] = known
        return known

    def _last(self, symbols: str, last: list[tuple[int, int]]) -> tuple[int, int]:
        """Last token of the symbols' encoding and where it starts; ``last`` has the states of all shorter prefixes."""
        ids, n = self.ids, len(symbols)
        for length in (*self.lengths.get(symbols[-3:], ()), 2, 1):
            start = n - length
            if start < 0:
                continue
            token = ids.get(symbols[start:])
            if token is None:
                continue
            if start == 0:
                if self._reachable(token):
                    return token, 0
                continue
            pair = (last[start][0], token)
            fits = self.apart.get(pair)
            if fits is None:
                fits = self.apart[pair] = self._reachable(token) and self._stay_apart(*pair)
            if fits:
                return token, start
        raise ValueError(f"the vocabulary has no token for the last symbol of {symbols!r}")

    def encode_words(self, words: Iterable[str]) -> None:
        """Add the token ids of distinct words to ``words``."""
        spelled = sorted(("".join([self.table[b] for b in w.encode()]), w) for w in words)
        before, last = "", [(-1, 0)]
        for word, original in spelled:
            same, most = 0, min(len(before), len(word) - 1)
            while same < most and before[same] == word[same]:
                same += 1
            del last[same + 1 :]
            for n in range(same + 1, len(word)):
                last.append(self._last(word[:n], last))
            token, at = self._last(word + " ", last)
            found = [token]
            while at:
                token, at = last[at]
                found.append(token)
            self.words[original] = np.array(found[::-1], "<u4").tobytes()
            before = word[:-1]

    def _chunks(self, text: str) -> list[str]:
        """The text between white space, and each special token's text with a mark that tells it from such text."""
        if self.cut is None or "<" not in text:
            text = _normal(text)
            return text.split() if _NOT_WHITE.search(text) is None else self.blank.split(text)
        out: list[str] = []
        for k, part in enumerate(self.cut.split(text)):
            out += [_SPECIAL + part] if k % 2 else self.blank.split(_normal(part))
        return out

    def forget(self) -> None:
        """Free the encodings kept; the encoder outlives the task that used it."""
        self.known, self.words, self.apart = {}, {}, {}

    def encode(self, texts: list[str | None]) -> list[tuple[bytes, str]]:
        """Per text its token ids as little-endian 32-bit integers, and the decoded text."""
        if len(self.known) > KEPT or len(self.words) > KEPT:
            self.forget()
        self.known |= {_SPECIAL + text: np.array([i], "<u4").tobytes() for text, i in self.special.items()}
        chunks = [self._chunks(t or "") for t in texts]
        new = {c: self.pieces.findall(c) for c in set().union(*chunks) if c not in self.known}
        self.encode_words({w for w in set().union(*new.values()) if w not in self.words})
        for chunk, words in new.items():
            self.known[chunk] = b"".join([self.words[w] for w in words])
        out = []
        for own in chunks:
            ids = b"".join([self.known[c] for c in own])
            out.append((ids, " ".join([self.names[i] for i in np.frombuffer(ids, "<u4").tolist()])))
        return out


def _normal(text: str) -> str:
    """Composed characters in lower case, each lowered without regard to its neighbours."""
    if text.isascii():
        return text.lower()
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def encode_texts(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """One row per document: its columns in ``row``, and in ``found`` the token ids and the decoded text.

    ``ids`` holds little-endian unsigned 32-bit integers; ``decoded`` is what
    the ids decode to with special tokens kept.  Special tokens written in a
    text get their ids; none are added.  NULL and empty texts have no tokens.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(WordEncoder(f.read()))

    def compute(texts: pa.Array) -> list[pa.Array]:
        ids, decoded = [], []
        for a in range(0, len(texts), AT_ONCE):
            for i, d in shared.value.encode(texts.slice(a, AT_ONCE).to_pylist()):
                ids.append(i)
                decoded.append(d)
        return [pa.array(ids, pa.binary()), pa.array(decoded, pa.string())]

    return with_results(docs, text, compute, ENCODED, finish=lambda: shared.value.forget())
