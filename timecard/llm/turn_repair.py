"""Cheapest repairs of conversations with lost, repeated, blank, cut-off or misattributed turns.

A sound conversation is an optional system turn followed by pairs of a user's and an assistant's turn. What the rest of a
conversation costs depends only on whose turn came last, so it is a vector of four costs. Less its smallest member, such
a vector takes few values, and the tables below hold what every block of BLOCK turns does to each of them. A conversation
is priced block by block from its end, one look-up each. Only the vectors between blocks are kept; to list the edits, each
block's own are worked out again backward from the one behind it, which shows all cheapest edits at every turn.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3  # costs; CUT_OFF is for each cut-off turn that stays
NEVER = 1 << 20

# Whose turn came last, and whose comes next if one is inserted or given another role.
START, SYSTEM, USER, ASSISTANT = range(4)
THEN = [USER, USER, ASSISTANT, USER]
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
# First letters of roles, and the states after which each may stand.
INITIALS = "sua"
MAY_FOLLOW = [{START}, {START, SYSTEM, ASSISTANT}, {USER}, set()]
OTHER = 3

# Faults of a turn; only the first that applies counts.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
# Kinds of turns: no turn at all, one that must go, and four initials, sound or cut off.
NOTHING, GOES, FIRST_KIND = 0, 1, 2
KINDS = 10

WHITE_SPACE = "".join(map(chr, [0x20, *range(0x09, 0x0E)]))
LINE_SCHEMA = ("conv_id long, place long, role string, text string, gaps long, blank long, duplicate long, truncated long, "
               "illegal long, cost long")
RESULT_SCHEMA = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                 "audit string, repaired_sha256 string")
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

Costs = tuple[int, int, int, int]


def _kind(initial: int, fault: int) -> int:
    return GOES if fault in (BLANK, DUPLICATE) else FIRST_KIND + initial + (4 if fault == TRUNCATED else 0)


def _with_inserts(costs: list[int]) -> Costs:
    user, assistant = costs[USER], costs[ASSISTANT]
    costs[USER], costs[ASSISTANT] = min(user, INSERT + assistant), min(assistant, INSERT + user)
    return tuple(min(costs[s], INSERT + costs[THEN[s]]) for s in range(4))


END = _with_inserts([0, NEVER, NEVER, 0])


def _options(state: int, kind: int, after: Costs) -> Iterator[tuple[str, int, int]]:
    """Edits of one turn in ASCII order: letter, cost with all that follows, and the state they lead to."""
    yield "D", DELETE + after[state], state
    if kind >= FIRST_KIND:
        initial, extra = (kind - FIRST_KIND) % 4, CUT_OFF if kind >= FIRST_KIND + 4 else 0
        if state in MAY_FOLLOW[initial]:
            kept = (SYSTEM, USER, ASSISTANT)[initial]
            yield "K", extra + after[kept], kept
        yield "R", REROLE + extra + after[THEN[state]], THEN[state]


def _before(after: Costs, kind: int) -> Costs:
    """Costs from before a turn, given those from after it."""
    if kind == NOTHING:
        return after
    return _with_inserts([min(cost for _, cost, _ in _options(state, kind, after)) for state in range(4)])


@functools.cache
def block_tables() -> tuple[list[Costs], np.ndarray, np.ndarray]:
    """All cost vectors less their smallest member; for each and every block, the vector before it and what it adds.

    Blocks are numbers with one digit for each turn, the first turn's the highest.
    """
    numbers, vectors, steps = {}, [], []

    def number(costs: Costs) -> tuple[int, int]:
        least = min(costs)
        rest = tuple(c - least for c in costs)
        if rest not in numbers:
            numbers[rest] = len(vectors)
            vectors.append(rest)
        return numbers[rest], least

    number(END)
    while len(steps) < len(vectors):
        steps.append([number(_before(vectors[len(steps)], kind)) for kind in range(KINDS)])
    one = np.array(steps)
    before, added = np.arange(len(vectors))[:, None], np.zeros((len(vectors), 1), dtype=np.int64)
    for _ in range(BLOCK):  # put one more turn in front
        longer = one[before]
        before = longer[..., 0].swapaxes(1, 2).reshape(len(vectors), -1)
        added = (longer[..., 1] + added[..., None]).swapaxes(1, 2).reshape(len(vectors), -1)
    return vectors, before, added


@functools.lru_cache(1 << 16)
def _block_edits(behind: int, block: int, state: int) -> tuple[str, int]:
    """The cheapest edits of a block, the first in ASCII order among equals, and the state after them."""
    kinds = [block // KINDS ** n % KINDS for n in range(BLOCK)]  # last turn first
    costs = [block_tables()[0][behind]]
    for kind in kinds:
        costs.append(_before(costs[-1], kind))
    edits = ""
    for kind in reversed(kinds):
        here, after = costs.pop(), costs[-1]
        while kind != NOTHING:
            options = [*_options(state, kind, after), ("I", INSERT + here[THEN[state]], THEN[state])]
            letter, _, state = min(option for option in options if option[1] == here[state])
            edits += letter
            if letter != "I":
                break
    return edits, state


def cheapest_edits(kinds: bytes) -> tuple[int, str]:
    """Cost and letters (Delete, Insert, Keep, Rerole) of the cheapest repair; the first in ASCII order among equals."""
    vectors, before, added = block_tables()
    turns = np.frombuffer(bytes(-len(kinds) % BLOCK) + kinds, dtype=np.uint8).reshape(-1, BLOCK)
    blocks = (turns @ KINDS ** np.arange(BLOCK)[::-1]).tolist()
    vector, cost, behind = 0, 0, []
    for block in reversed(blocks):
        behind.append(vector)
        cost += int(added[vector, block])
        vector = int(before[vector, block])
    cost += vectors[vector][START]
    letters, state = [], START
    for block in blocks:
        edits, state = _block_edits(behind.pop(), block, state)
        letters.append(edits)
    return cost, "".join(letters) + "I" * (END[state] // INSERT)


@dataclass
class _Conversation:
    """What is known of a conversation while its turns pass by: one byte for each turn, and turn numbers."""

    conv_id: int | None
    turns: bytearray = field(default_factory=bytearray)
    first: int | None = None
    last: int | None = None
    numbers: int = 0

    def add(self, turn: int | None, role: str, fault: int) -> None:
        self.turns.append(INITIALS.find(role[0]) % 4 * 4 + fault if role else OTHER * 4 + fault)
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.numbers = turn, self.numbers + 1

    def line(self) -> list:
        """The line that goes before the turns: the edits as its text, and all counts."""
        codes = np.frombuffer(self.turns, dtype=np.uint8)
        initials, faults = codes // 4, np.bincount(codes % 4, minlength=4).tolist()
        pairs = initials[:-1] * 4 + initials[1:]
        legal = [INITIALS.index(a) * 4 + INITIALS.index(b) for a, b in ("su", "ua", "au")]
        cost, edits = cheapest_edits(self.turns.translate(_KIND_OF_TURN))
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return [self.conv_id, 0, None, edits, gaps, *faults[1:], int((~np.isin(pairs, legal)).sum()), cost]


_KIND_OF_TURN = bytes(_kind(code // 4 % 4, code % 4) for code in range(256))


def _lines(rows: list[list]) -> pa.RecordBatch:
    names = [column.split()[0] for column in LINE_SCHEMA.split(", ")]
    types = [pa.string() if name in ("role", "text") else pa.int64() for name in names]
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def _price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the turns of each conversation, and add a line with its edits and counts."""
    now = None
    for batch in batches:
        conv_ids, turns, roles, texts, faults = batch.columns
        places, done = [], []
        for conv_id, turn, role, fault in zip(*(c.to_pylist() for c in (conv_ids, turns, roles, faults))):
            if now is None or conv_id != now.conv_id:
                done += [now] if now else []
                now = _Conversation(conv_id)
            now.add(turn, role, fault)
            places.append(len(now.turns))
        none = pa.nulls(len(places), pa.int64())
        lines = _lines([conversation.line() for conversation in done])
        yield pa.RecordBatch.from_arrays([conv_ids, pa.array(places, pa.int64()), roles, texts, *[none] * len(COUNTS)],
                                         names=lines.schema.names)
        yield lines
    if now:
        yield _lines([now.line()])


class _Repair:
    """Applies a conversation's edits to its turns as they pass by, keeping only the digest of the result."""

    def __init__(self, conv_id: int | None, edits: str, counts: list[int]) -> None:
        self.conv_id, self.edits, self.counts = conv_id, edits, counts
        self.at, self.state, self.digest, self.before = 0, START, hashlib.sha256(), ""

    def _write(self, role: str, text: str) -> None:
        self.digest.update(f"{self.before}{role}:{text}".encode("utf-8", "surrogatepass"))
        self.before = "\n"

    def _write_next(self, text: str) -> None:
        self.state = THEN[self.state]
        self._write(ROLE_NAMES[self.state], text)

    def _insert(self) -> None:
        while self.edits[self.at:self.at + 1] == "I":
            self._write_next("")
            self.at += 1

    def turn(self, role: str, text: str) -> None:
        self._insert()
        edit = self.edits[self.at]
        self.at += 1
        if edit == "K":
            self.state = (SYSTEM, USER, ASSISTANT)[INITIALS.index(role[0])]
            self._write(role, text)
        elif edit == "R":
            self._write_next(text)

    def result(self) -> list:
        self._insert()
        return [self.conv_id, *self.counts, self.edits, self.digest.hexdigest()]


def _results(rows: list[list]) -> pa.RecordBatch:
    names = [column.split()[0] for column in RESULT_SCHEMA.split(", ")]
    types = [pa.string() if name in ("audit", "repaired_sha256") else pa.int64() for name in names]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply the edits in each conversation's first line to the turns that follow it."""
    now = None
    for batch in batches:
        done = []
        for conv_id, place, role, text, *counts in zip(*(c.to_pylist() for c in batch.columns)):
            if place == 0:
                done += [now.result()] if now else []
                now = _Repair(conv_id, text, counts)
            else:
                now.turn(role, text)
        if done:
            yield _results(done)
    if now:
        yield _results([now.result()])


def _with_faults(rows: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and fault; equal rows of a conversation but the first are duplicates."""
    alike = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    stripped = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    fault = (F.when(stripped == "", BLANK).when(F.col("copy") > 1, DUPLICATE)
             .when(~F.right(stripped, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(SOUND))
    filled = [F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("role", "text")]
    return (rows.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *filled).repartition("conv_id")
            .withColumn("copy", F.row_number().over(alike))
            .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", "copy")
            .select("conv_id", "turn", "role", "text", fault.cast("long").alias("fault")))


def repair_conversations(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Find the cheapest edits that make each conversation of `rows` (conv_id, turn, role, text) sound.

    Turns are taken by number, those without one first; equal numbers by role and text. A turn's first fault counts:
    blank, duplicate (role and text seen earlier in the conversation), truncated (does not end in `.`, `!` or `?`).
    Edits: Keep, Rerole to user or assistant (3), Delete (4, required for blank and duplicate turns), and Insert an empty
    user's or assistant's turn (3); each truncated turn that stays adds 3.

    Returns conv_id, gaps (missing turn numbers), blank, duplicate, truncated, illegal (neighbours whose roles may not
    follow each other), cost, audit (first letters of the edits, in order) and repaired_sha256 (of the repaired turns as
    `role:text`, joined by line ends). `conversations` (conv_id) lists ids to return even without turns: all counts are
    zero then. Rows without a conv_id form one conversation. Null roles and texts count as empty; a turn without a role
    cannot be kept as it is.

    A digest needs a conversation's turns in a row, so one task reads them; it holds one byte for each, never the texts.
    """
    priced = _with_faults(rows).mapInArrow(_price, LINE_SCHEMA)
    found = priced.sortWithinPartitions("conv_id", "place").mapInArrow(_apply, RESULT_SCHEMA)
    if conversations is None:
        return found
    ids = conversations.select(F.col("conv_id").cast("long").alias("listed")).distinct()
    return ids.join(found, F.col("listed").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("listed").alias("conv_id"), *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in COUNTS),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
