"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A repaired conversation is an optional system turn followed by pairs of a user and an
assistant turn. The cheapest edits that lead there are found by dynamic programming over a
compressed form of the conversations: each turn becomes a symbol for its role and fault,
Re-Pair replaces frequent pairs of symbols by rules, and every rule gets one matrix with the
cheapest edits from each state of the pattern to each other state. The matrices are made once
for all conversations of a task that share a rule. Edits are kept as ropes: a rule's edits
point to those of its two halves.
"""

from __future__ import annotations

import hashlib
import heapq
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickprep.operators.components import saved

WHITE_SPACE = " \t\n\x0b\f\r"
REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1

# States of the pattern, by the last turn: nothing yet, system, user, assistant. A repaired
# conversation may end in the first and the last.
_START, _SYSTEM, _USER, _ASSISTANT = _STATES = range(4)
_NEXT = {_START: {"s": _SYSTEM, "u": _USER}, _SYSTEM: {"u": _USER}, _USER: {"a": _ASSISTANT}, _ASSISTANT: {"u": _USER}}
_LEGAL = {"su", "ua", "au"}

_PRIME = (1 << 89) - 1
_BASE = 0x1F3D5B79A1C3E5F7


class Rope(NamedTuple):
    """Text in two halves, or a single letter, with a hash that tells ropes apart."""

    size: int
    digest: int
    power: int
    left: Rope | str
    right: Rope | None

    def __add__(self, other: Rope) -> Rope:
        if not self.size or not other.size:
            return self if self.size else other
        return Rope(self.size + other.size, (self.digest * other.power + other.digest) % _PRIME, self.power * other.power % _PRIME, self, other)

    def __str__(self) -> str:
        letters, left = [], [self]
        while left:
            rope = left.pop()
            if rope.right is None:
                letters.append(rope.left)
            else:
                left += (rope.right, rope.left)
        return "".join(letters)


def _letter(letter: str) -> Rope:
    return Rope(len(letter), ord(letter) if letter else 0, _BASE if letter else 1, letter, None)


_NOTHING, _KEEP, _DELETE, _INSERT, _REROLE = map(_letter, ("", "K", "D", "I", "R"))


def precedes(a: Rope, b: Rope) -> bool:
    """Whether the text of ``a`` sorts before that of ``b``; equal parts are skipped by their hashes."""
    if not a.size or not b.size:
        return a.size < b.size
    left, right = [a], [b]
    while left and right:
        x, y = left.pop(), right.pop()
        if x[:2] == y[:2]:
            continue
        if x.right is None and y.right is None:
            return x.left < y.left
        if x.size >= y.size:
            left += (x.right, x.left)
            right.append(y)
        else:
            left.append(x)
            right += (y.right, y.left)
    return bool(right)


# From each state to each other: the cost and the edits, or None.
Matrix = list[list[tuple[int, Rope] | None]]


def _cheaper(a: tuple[int, Rope] | None, b: tuple[int, Rope]) -> bool:
    return a is None or b[0] < a[0] or (b[0] == a[0] and precedes(b[1], a[1]))


def _times(a: Matrix, b: Matrix) -> Matrix:
    """The cheapest way through ``a`` and then ``b``; the smallest text among equally cheap ones."""
    out: Matrix = []
    for row in a:
        best: list[tuple[int, Rope] | None] = [None] * len(_STATES)
        for first, onward in zip(row, b):
            if first is None:
                continue
            for state, second in enumerate(onward):
                if second is None or (best[state] is not None and first[0] + second[0] > best[state][0]):
                    continue
                way = first[0] + second[0], first[1] + second[1]
                if _cheaper(best[state], way):
                    best[state] = way
        out.append(best)
    return out


def _insertions() -> Matrix:
    """No edit, or one or two inserted turns."""
    none: Matrix = [[(0, _NOTHING) if p == q else None for q in _STATES] for p in _STATES]
    one: Matrix = [list(row) for row in none]
    for state in _STATES:
        for role, then in _NEXT[state].items():
            if role != "s":
                one[state][then] = INSERT, _INSERT
    return _times(one, one)


_INSERTIONS = _insertions()


def _turn(symbol: str) -> Matrix:
    """The edits of one turn, after any insertions. A symbol is a role's initial, upper case if cut off, or ``-`` if it must go."""
    role, extra = symbol.lower(), CUT_OFF * symbol.isupper()
    edits: Matrix = [[(DELETE, _DELETE) if p == q else None for q in _STATES] for p in _STATES]
    if symbol != "-":
        for state in _STATES:
            for initial, then in _NEXT[state].items():
                if initial == role:
                    edits[state][then] = extra, _KEEP
                elif initial != "s":
                    edits[state][then] = REROLE + extra, _REROLE
    return _times(_INSERTIONS, edits)


def re_pair(sequences: list[list[int]], fresh: int) -> tuple[list[list[int]], list[tuple[int, int]]]:
    """Replaces the most frequent pair of neighbours by a new symbol until none occurs twice.

    New symbols count up from ``fresh``. Returns the shorter sequences and the pair that each
    new symbol stands for.
    """
    symbols: list[int | None] = []
    for sequence in sequences:
        symbols += (*sequence, None)
    after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
    places: dict[tuple[int, int], set[int]] = defaultdict(set)
    for i in range(len(symbols) - 1):
        if symbols[i] is not None and symbols[i + 1] is not None:
            places[symbols[i], symbols[i + 1]].add(i)
    heap = [(-len(found), pair) for pair, found in places.items()]
    heapq.heapify(heap)
    rules = []
    while heap:
        count, pair = heapq.heappop(heap)
        found = places.get(pair, ())
        if len(found) != -count:
            if len(found) > 1:
                heapq.heappush(heap, (-len(found), pair))
            continue
        if len(found) < 2:
            continue
        rule, touched = fresh + len(rules), set()
        rules.append(pair)
        for i in sorted(places.pop(pair)):
            j = after[i]
            # In a run of equal symbols, an earlier replacement may have taken this one.
            if symbols[i] != pair[0] or j >= len(symbols) or symbols[j] != pair[1]:
                continue
            h, k = before[i], after[j]
            if h >= 0 and symbols[h] is not None:
                places[symbols[h], pair[0]].discard(h)
                places[symbols[h], rule].add(h)
                touched.add((symbols[h], rule))
            if symbols[k] is not None:
                places[pair[1], symbols[k]].discard(j)
                places[rule, symbols[k]].add(i)
                touched.add((rule, symbols[k]))
            symbols[i], symbols[j], after[i], before[k] = rule, None, k, i
        for new in touched:
            heapq.heappush(heap, (-len(places[new]), new))
    out, start = [], 0
    for sequence in sequences:
        i, short = start, []
        while i < start + len(sequence):
            short.append(symbols[i])
            i = after[i]
        out.append(short)
        start += len(sequence) + 1
    return out, rules


class Repairer:
    """Finds the cheapest edits of symbol texts; matrices of rules stay for later calls."""

    def __init__(self, remembered: int = 50_000) -> None:
        self.remembered = remembered
        self.turns = {symbol: _turn(symbol) for symbol in "suaoSUAO-"}
        self.made: dict[tuple, Matrix] = {}

    def repair(self, texts: list[str]) -> dict[str, tuple[int, str]]:
        """Cost and edits of each distinct text."""
        distinct = sorted(set(texts))
        known = list(self.turns)
        number = {symbol: i for i, symbol in enumerate(known)}
        short, rules = re_pair([[number[c] for c in text] for text in distinct], len(known))
        # A rule is known by its text's hash, so that the next batch finds its matrix again.
        names = [_letter(symbol) for symbol in known]
        matrices = [self.turns[symbol] for symbol in known]
        if len(self.made) > self.remembered:
            self.made.clear()
        for left, right in rules:
            names.append(names[left] + names[right])
            key = names[-1][:2]
            if key not in self.made:
                self.made[key] = _times(matrices[left], matrices[right])
            matrices.append(self.made[key])
        return {text: self._through([matrices[i] for i in symbols]) for text, symbols in zip(distinct, short)}

    def _through(self, matrices: list[Matrix]) -> tuple[int, str]:
        """Multiplies neighbours first, which keeps the ropes shallow."""
        while len(matrices) > 1:
            matrices = [_times(*matrices[i:i + 2]) if i + 1 < len(matrices) else matrices[i] for i in range(0, len(matrices), 2)]
        row = _times([*matrices, _INSERTIONS][0][:1], _INSERTIONS)[0]
        best = None
        for state in (_START, _ASSISTANT):
            if row[state] is not None and _cheaper(best, row[state]):
                best = row[state]
        return best[0], str(best[1])


class _Turn(NamedTuple):
    turn: int | None
    role: str
    text_key: bytes
    ending: str


def _diagnose(turns: list[_Turn]) -> tuple[dict[str, int], str]:
    """Counts of faults and the symbols of a conversation in order."""
    numbers = {t.turn for t in turns if t.turn is not None}
    counts = {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, "blank": 0, "duplicate": 0, "truncated": 0}
    seen, symbols = set(), []
    for t in turns:
        fault = "blank" if not t.ending else "duplicate" if (t.role, t.text_key) in seen else "truncated" if t.ending not in ".!?" else None
        seen.add((t.role, t.text_key))
        if fault:
            counts[fault] += 1
        initial = t.role[:1] if t.role[:1] in ("s", "u", "a") else "o"
        symbols.append("-" if fault in ("blank", "duplicate") else initial.upper() if fault else initial)
    counts["illegal"] = sum(a.role[:1] + b.role[:1] not in _LEGAL for a, b in zip(turns, turns[1:]))
    return counts, "".join(symbols)


def _follow(turns: list[_Turn], edits: str) -> list[tuple[str, str | None, bytes | None, str]]:
    """Role, former role, text and edit of each turn that the edits leave or add."""
    left, out, last = iter(turns), [], ""
    for edit in edits:
        turn = None if edit == "I" else next(left)
        if edit != "D":
            role = turn.role if edit == "K" else "assistant" if last == "u" else "user"
            last = role[:1]
            out.append((role, turn and turn.role, turn and turn.text_key, edit))
    return out


FAULT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_REPAIRED = T.ArrayType(T.StructType([T.StructField("role", T.StringType()), T.StructField("former", T.StringType()),
                                      T.StructField("text_key", T.BinaryType()), T.StructField("edit", T.StringType())]))


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    repairer = Repairer()
    for batch in batches:
        column = batch.column("turns")
        fields = [column.flatten().field(name).to_pylist() for name in _Turn._fields]
        rows, found = list(map(_Turn, *fields)), []
        start = 0
        for size in column.value_lengths().to_pylist():
            found.append((rows[start:start + size], *_diagnose(rows[start:start + size])))
            start += size
        repairs = repairer.repair([symbols for _, _, symbols in found])
        plans = [repairs[symbols] for _, _, symbols in found]
        kept = [_follow(turns, edits) for (turns, _, _), (_, edits) in zip(found, plans)]
        columns = {c: pa.array([counts[c] for _, counts, _ in found], pa.int64()) for c in FAULT_COLUMNS[:-1]}
        yield pa.RecordBatch.from_pydict({
            "conv_id": batch.column("conv_id"), **columns, "cost": pa.array([cost for cost, _ in plans], pa.int64()),
            "audit": pa.array([edits for _, edits in plans], pa.string()),
            "repaired": pa.array([[dict(zip(("role", "former", "text_key", "edit"), k)) for k in turns] for turns in kept],
                                 pa.list_(pa.struct([("role", pa.string()), ("former", pa.string()), ("text_key", pa.binary()), ("edit", pa.string())])))})


def _text_key(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults of every conversation of ``turns (conv_id, turn, role, text)``, and its cheapest repair.

    Turns follow each other by ``turn``, nulls first, and by role and a digest of the text
    where several have the same number. A turn is blank without a visible character,
    duplicate if role and text came before, and truncated unless it ends in ``.``, ``!`` or
    ``?``; the first of these counts. ``gaps`` are missing turn numbers, ``illegal`` the
    neighbours whose roles may not follow each other. ``audit`` lists the edits in order:
    Keep, Rerole, Delete and Insert. Null roles and texts are read as a space. The plan is
    stored in the shared folder. Texts stay out of it: a conversation's turns meet in one row
    as their roles and digests, some fifty bytes a turn.
    """
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    told = turns.select("conv_id", F.struct(F.col("turn").cast("long").alias("turn"), role.alias("role"), _text_key(text).alias("text_key"),
                                            F.right(F.rtrim(text, F.lit(WHITE_SPACE)), F.lit(1)).alias("ending")).alias("told"))
    together = told.groupBy("conv_id").agg(F.sort_array(F.collect_list("told")).alias("turns"))
    schema = T.StructType([turns.schema["conv_id"], *[T.StructField(c, T.LongType()) for c in FAULT_COLUMNS],
                           T.StructField("audit", T.StringType()), T.StructField("repaired", _REPAIRED)])
    return saved(together.mapInArrow(_plan, schema))


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id, turn, role, text, edit``, numbered from 0.

    At most one copy of a role and text stays in a conversation, which finds its text again
    by their digest. Inserted turns have an empty text. Other columns of ``turns`` are dropped.
    """
    planned = plans.select("conv_id", F.posexplode("repaired").alias("turn", "to")).select("conv_id", "turn", "to.*")
    text = F.coalesce("text", F.lit(" "))
    texts = (turns.select("conv_id", F.coalesce("role", F.lit(" ")).alias("former"), _text_key(text).alias("text_key"), text.alias("text"))
             .dropDuplicates(["conv_id", "former", "text_key"]))
    same = [planned[c].eqNullSafe(texts[c]) for c in ("conv_id", "former", "text_key")]
    return planned.join(texts, same, "left").select(
        planned["conv_id"], F.col("turn").cast("long").alias("turn"), "role", F.coalesce("text", F.lit("")).alias("text"), "edit")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest = None, None
    for batch in batches:
        done = []
        for conv_id, role, text in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "role", "text")]):
            if digest is None or conv_id != current:
                if digest is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = conv_id, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield _digests(done, batch)
    if digest is not None:
        yield _digests([(current, digest.hexdigest())], batch)


def _digests(done: list[tuple], like: pa.RecordBatch) -> pa.RecordBatch:
    ids, digests = zip(*done) if done else ((), ())
    return pa.RecordBatch.from_pydict({"conv_id": pa.array(ids, like.schema.field("conv_id").type), "repaired_sha256": pa.array(digests, pa.string())})


def digest_turns(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation written as lines of ``role:text``, in the order of ``turn``.

    A digest is taken in order, so one task reads a whole conversation, but holds no more of it
    than a batch of turns.
    """
    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn")
    return ordered.mapInArrow(_digest, T.StructType([turns.schema["conv_id"], T.StructField("repaired_sha256", T.StringType())]))
