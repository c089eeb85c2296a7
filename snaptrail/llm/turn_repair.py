"""Repair of damaged conversations by a dynamic program over grammar-compressed turn sequences.

A sound conversation has an optional system turn and then user and assistant
in turns.  Each turn becomes one symbol, for its role's initial and its fault,
and each conversation a string of symbols.  Most strings are made of the same
pieces: Re-Pair replaces the most frequent pairs of neighbouring symbols, over
all conversations, by new symbols, again and again.

What a symbol does to a conversation is a min-plus matrix: for each state
before it (nothing yet, or the role of the last turn) and after it, the cheapest
edits.  The matrix of a new symbol is the product of its pair's, so it is
computed once, bottom-up, for all conversations that share the pair.  The edits
are ropes that refer to those of the pair.

A long conversation is sorted and read in pieces by many tasks.  Only its
symbols and edits come together, one letter for each turn.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaptrail.llm.rows import use_shared_checkpoints

WHITE = " \t\n\x0b\f\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
CUT_COST = 5
SOUND, CUT, BLANK, REPEATED = range(4)

# States: nothing yet, or the role of the last turn.  An edited turn gets the role that may follow.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_FOLLOWING = (_USER, _USER, _ASSISTANT, _USER)
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
_KEPT = {"s": {_START: _SYSTEM}, "u": {s: _USER for s in (_START, _SYSTEM, _ASSISTANT)}, "a": {_USER: _ASSISTANT}, "?": {}}
_LEGAL = {"su", "ua", "au"}

# Rounds of pair replacement, and the most pairs replaced in one.
ROUNDS, PAIRS = 10, 24
_FIRST_NEW = 0x4E00
# Turns of one conversation in one piece.
PIECE_TURNS = 10_000

Rope = str | tuple
Cheapest = tuple[int, Rope] | None


def symbol(initial: str, fault: int) -> str:
    return chr(65 + 4 * "sua?".index(initial if initial in ("s", "u", "a") else "?") + fault)


def _meaning(letter: str) -> tuple[str, int]:
    return "sua?"[(ord(letter) - 65) // 4], (ord(letter) - 65) % 4


def _letters(rope: Rope) -> Iterator[str]:
    waiting = [rope]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            yield from part
        else:
            waiting += reversed(part)


def _better(a: Cheapest, b: Cheapest) -> Cheapest:
    """The cheaper edits; of equally cheap ones those whose letters come first.

    Neither can be a beginning of the other: the rest would be insertions, which cost.
    """
    if a is None or b is None or a[0] != b[0]:
        return min((x for x in (a, b) if x is not None), key=lambda x: x[0], default=None)
    return next((a if x < y else b for x, y in zip(_letters(a[1]), _letters(b[1])) if x != y), a)


def _joined(a: Cheapest, b: Cheapest) -> Cheapest:
    if a is None or b is None:
        return None
    return a[0] + b[0], (a[1], b[1]) if a[1] and b[1] else a[1] or b[1]


def _times(row: list[Cheapest], matrix: list[list[Cheapest]]) -> list[Cheapest]:
    out: list[Cheapest] = [None] * 4
    for after in range(4):
        for between in range(4):
            out[after] = _better(out[after], _joined(row[between], matrix[between][after]))
    return out


def _insertions() -> list[list[Cheapest]]:
    out: list[list[Cheapest]] = [[None] * 4 for _ in range(4)]
    for state in range(4):
        at, cost, edits = state, 0, ""
        while out[state][at] is None:
            out[state][at] = (cost, edits)
            at, cost, edits = _FOLLOWING[at], cost + COSTS[INSERT], edits + INSERT
    return out


_INSERTED = _insertions()


@dataclass
class Effect:
    """What a symbol does: the matrix of cheapest edits, and the faults of its turns."""

    edits: list[list[Cheapest]]
    faults: tuple[int, int, int]
    illegal: int
    first: str
    last: str

    def then(self, other: Effect) -> Effect:
        return Effect(
            [_times(row, other.edits) for row in self.edits],
            tuple(a + b for a, b in zip(self.faults, other.faults)),
            self.illegal + other.illegal + (self.last + other.first not in _LEGAL),
            self.first,
            other.last,
        )


def _turn_effect(letter: str) -> Effect:
    initial, fault = _meaning(letter)
    edits: list[list[Cheapest]] = [[None] * 4 for _ in range(4)]
    extra = CUT_COST if fault == CUT else 0
    for state in range(4):
        edits[state][state] = (COSTS[DELETE], DELETE)
        if fault in (SOUND, CUT):
            after = _FOLLOWING[state]
            edits[state][after] = _better(edits[state][after], (COSTS[REROLE] + extra, REROLE))
            if state in _KEPT[initial]:
                after = _KEPT[initial][state]
                edits[state][after] = _better(edits[state][after], (COSTS[KEEP] + extra, KEEP))
    faults = tuple(int(fault == kind) for kind in (BLANK, REPEATED, CUT))
    return Effect([_times(row, edits) for row in _INSERTED], faults, 0, initial, initial)


class Grammar:
    """Pairs of symbols, each replaced by a new symbol, and the effects of all symbols."""

    def __init__(self) -> None:
        self.pairs: list[str] = []
        self.effects = {chr(65 + k): _turn_effect(chr(65 + k)) for k in range(16)}

    def add(self, pair: str) -> None:
        self.effects[chr(_FIRST_NEW + len(self.pairs))] = self.effects[pair[0]].then(self.effects[pair[1]])
        self.pairs.append(pair)

    def compress(self, symbols: str) -> str:
        for k, pair in enumerate(self.pairs):
            symbols = symbols.replace(pair, chr(_FIRST_NEW + k))
        return symbols

    def repair(self, symbols: str) -> tuple:
        """Blank, repeated, cut and illegal turns; and cost and letters of the cheapest edits to a sound conversation or none."""
        short = self.compress(symbols)
        row: list[Cheapest] = [(0, ""), None, None, None]
        faults, illegal, last = (0, 0, 0), 0, ""
        for letter in short:
            effect = self.effects[letter]
            row = _times(row, effect.edits)
            faults = tuple(a + b for a, b in zip(faults, effect.faults))
            illegal += effect.illegal + (bool(last) and last + effect.first not in _LEGAL)
            last = effect.last
        ends = [row[_START], *[_joined(row[s], _INSERTED[s][_ASSISTANT]) for s in (_SYSTEM, _USER, _ASSISTANT)]]
        best = None
        for end in ends:
            best = _better(best, end)
        return *faults, illegal, best[0], "".join(_letters(best[1]))


def learn_grammar(sequences: DataFrame, column: str = "symbols") -> Grammar:
    """Re-Pair over all sequences; pairs that share no symbol are replaced in one round."""
    grammar = Grammar()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for symbols, n in Counter(batch.column(0).to_pylist()).items():
                short = grammar.compress(symbols)
                for pair in zip(short, short[1:]):
                    found["".join(pair)] += n
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["pair", "n"])

    for _ in range(ROUNDS):
        pairs = sequences.select(column).mapInArrow(count, "pair string, n long").groupBy("pair").agg(F.sum("n").alias("n"))
        used: set[str] = set()
        for pair, _n in pairs.where("n > 1").orderBy(F.desc("n"), "pair").limit(PAIRS).collect():
            if used.isdisjoint(pair):
                used |= set(pair)
                grammar.add(pair)
        if not used:
            break
    return grammar


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted turns ``(conv, mark, initial, fault, copies)`` as pieces of one conversation each."""
    conv, marks, symbols, number = None, [], [], TaskContext.get().partitionId() << 32

    def piece() -> pa.RecordBatch:
        columns = [pa.array([conv], kind), pa.array([number]), pa.array(["".join(symbols)]), pa.array([marks], pa.list_(pa.int64()))]
        return pa.RecordBatch.from_arrays(columns, names=["conv", "piece", "symbols", "marks"])

    for batch in batches:
        kind = batch.column(0).type
        for own, mark, initial, fault, copies in zip(*[c.to_pylist() for c in batch.columns]):
            if symbols and (own != conv or len(symbols) >= PIECE_TURNS):
                yield piece()
                marks, symbols, number = [], [], number + 1
            conv = own
            if fault in (SOUND, CUT):  # others are never left
                marks.append(mark)
            again = symbol(initial, fault if fault == BLANK else REPEATED)
            symbols.append(symbol(initial, fault) + again * (copies - 1))
    if symbols:
        yield piece()


@dataclass
class Repaired:
    """``conversations`` with their faults and edits, and the ``turns`` that are left or inserted."""

    conversations: DataFrame
    turns: DataFrame


def repair_conversations(
    rows: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> Repaired:
    """Find the cheapest edits that make every conversation sound.

    A turn's first fault counts: ``blank`` without a character other than white
    space, ``duplicate`` if an earlier turn has its role and text, ``truncated``
    if its last such character is not ``.``, ``!`` or ``?``.  Keeping a turn
    costs 0, changing its role to user or assistant 1, deleting it 2, inserting
    an empty one 5, and each truncated turn that stays 5 more.  Blank and
    duplicate turns must go.

    ``conversations`` has ``conv_id``, ``gaps`` (turn numbers missing between the
    first and the last), the number of each fault, ``illegal`` (neighbours whose
    roles may not follow each other), ``cost`` and ``audit``, the edits' initials
    in order.  ``turns`` has ``conv_id``, ``position``, ``role`` and ``text``.

    Turns are ordered by number, NULL first, then by role and by a hash of the
    text.  NULL roles and texts count as empty.  Rows without a conversation id
    form one conversation.
    """
    use_shared_checkpoints(rows.sparkSession)
    said = rows.select(
        F.struct(F.col(conv_id).alias("conv_id")).alias("conv"),  # a struct, so that NULL ids meet in joins
        F.col(turn).alias("turn"),
        F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    ).withColumn("mark", F.xxhash64("role", "text"))
    end = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    fault = F.when(end == "", BLANK).when(end.isin(".", "!", "?"), SOUND).otherwise(CUT)
    turns = said.groupBy("conv", "turn", "role", "mark", fault.alias("fault")).agg(F.count(F.lit(1)).alias("copies")).checkpoint()

    place = F.struct(F.col("turn").isNotNull(), "turn")
    again = turns.groupBy("conv", "mark").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    judged = turns.join(again.select("conv", "mark", "first"), ["conv", "mark"], "left")
    repeated = F.col("first").isNotNull() & (place != F.col("first")) & (F.col("fault") != BLANK)
    order = ["conv", F.asc_nulls_first("turn"), "role", "mark"]
    narrow = judged.select(
        "conv", "turn", "role", "mark", F.when(repeated, REPEATED).otherwise(F.col("fault")).alias("fault"), "copies"
    )
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = narrow.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    conv_type = said.schema["conv"].dataType.simpleString()
    pieces = (
        ordered.select("conv", "mark", F.left("role", F.lit(1)).alias("initial"), "fault", "copies")
        .mapInArrow(_pieces, f"conv {conv_type}, piece long, symbols string, marks array<long>")
        .checkpoint()
    )

    parts = F.array_sort(F.collect_list(F.struct("piece", "symbols")))
    whole = pieces.groupBy("conv").agg(parts.alias("parts")).select("conv", "parts", F.concat_ws("", "parts.symbols").alias("symbols")).checkpoint()
    grammar = rows.sparkSession.sparkContext.broadcast(learn_grammar(whole))
    counts = "blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    edits = "array<struct<piece: long, edits: string, state: int, position: long>>"
    edited = whole.mapInArrow(_edit(grammar), f"conv {conv_type}, {counts}, pieces {edits}").checkpoint()

    numbers = turns.groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps")
    )
    conversations = numbers.join(edited, "conv").select(
        "conv.conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"
    )
    placed = edited.select("conv", F.inline("pieces")).join(pieces, ["conv", "piece"])
    left = placed.select("conv", "symbols", "marks", "edits", "state", "position").mapInArrow(
        _left_turns, f"conv {conv_type}, position long, new_role string, mark long"
    )
    texts = said.groupBy("conv", "mark").agg(F.first(F.struct("role", "text")).alias("said"))
    kept = left.where("mark is not null").join(texts, ["conv", "mark"])
    return Repaired(
        conversations,
        kept.select("conv.conv_id", "position", F.coalesce("new_role", "said.role").alias("role"), "said.text").unionByName(
            left.where("mark is null").select("conv.conv_id", "position", F.col("new_role").alias("role"), F.lit("").alias("text"))
        ),
    )


def _walk(symbols: str, edits: Iterator[str], state: int) -> Iterator[tuple[str, int, int]]:
    """Each edit up to the symbols' end with the index of its turn (-1 for an insertion) and the state after it."""
    for i, letter in enumerate(symbols):
        for edit in edits:
            if edit == KEEP:
                state = _KEPT[_meaning(letter)[0]][state]
            elif edit != DELETE:
                state = _FOLLOWING[state]
            yield edit, -1 if edit == INSERT else i, state
            if edit != INSERT:
                break


def _edit(grammar):
    """Faults and cheapest edits of each conversation, and the edits of each of its pieces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, out, pieces = {}, [], []
            for parts, symbols in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                if symbols not in known:
                    known[symbols] = grammar.value.repair(symbols)
                out.append(known[symbols])
                edits, state, position, own = iter(known[symbols][-1]), _START, 0, []
                for part in parts:
                    begin, done = (state, position), []
                    for edit, _, state in _walk(part["symbols"], edits, state):
                        done.append(edit)
                        position += edit != DELETE
                    own.append({"piece": part["piece"], "edits": "".join(done), "state": begin[0], "position": begin[1]})
                own[-1]["edits"] += "".join(edits)
                pieces.append(own)
            kind = pa.list_(pa.struct([("piece", pa.int64()), ("edits", pa.string()), ("state", pa.int32()), ("position", pa.int64())]))
            columns = [pa.array(c, pa.string() if k == 5 else pa.int64()) for k, c in enumerate(zip(*out))]
            names = ["conv", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "pieces"]
            if out:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns, pa.array(pieces, kind)], names=names)

    return run


def _left_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns of each piece that are kept, reroled or inserted."""
    for batch in batches:
        out, row = ([], [], [], []), 0
        for row, (symbols, marks, edits, state, position) in enumerate(zip(*[c.to_pylist() for c in batch.columns[1:]])):
            letters = iter(edits)
            steps = [*_walk(symbols, letters, state)]
            for edit in letters:  # insertions after the last turn
                steps.append((edit, -1, _FOLLOWING[steps[-1][2]]))
            able = (i for i, letter in enumerate(symbols) if _meaning(letter)[1] in (SOUND, CUT))
            owner = dict(zip(able, marks))
            for edit, i, after in steps:
                if edit == DELETE:
                    continue
                for column, value in zip(out, (row, position, None if edit == KEEP else _ROLES[after], None if i < 0 else owner[i])):
                    column.append(value)
                position += 1
        conv = batch.column(0).take(pa.array(out[0], pa.int64()))
        columns = [conv, pa.array(out[1], pa.int64()), pa.array(out[2], pa.string()), pa.array(out[3], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["conv", "position", "new_role", "mark"])


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and the SHA-256 of its turns in order, written ``role:text`` and joined by line breaks.

    A digest can only be computed in order, so one task reads all turns of a
    conversation; it holds no more than a batch of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, digest = None, None

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([conv], kind), pa.array([digest.hexdigest()])], names=["conv", "sha256"])

        for batch in batches:
            kind = batch.column(0).type
            for own, rows in groupby(zip(*[c.to_pylist() for c in batch.columns]), key=lambda r: r[0]):
                spoken = "\n".join([f"{role}:{text}" for _, role, text in rows]).encode()
                if digest is not None and own == conv:
                    digest.update(b"\n" + spoken)
                    continue
                if digest is not None:
                    yield done()
                conv, digest = own, hashlib.sha256(spoken)
        if digest is not None:
            yield done()

    conv = F.struct("conv_id").alias("conv")
    ordered = turns.select(conv, "position", "role", "text").repartition("conv").sortWithinPartitions("conv", "position")
    kind = f"struct<conv_id: {turns.schema['conv_id'].dataType.simpleString()}>"
    return ordered.select("conv", "role", "text").mapInArrow(run, f"conv {kind}, sha256 string").select("conv.conv_id", "sha256")
