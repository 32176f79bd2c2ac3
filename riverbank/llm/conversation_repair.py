"""Repair chat transcripts so that they alternate: an optional system turn, then pairs of a
user and an assistant turn.

Every turn can stay, get the other speaker's role, or go, and empty turns can be put in.
The cheapest edits follow from how dear the rest of a conversation is, seen from each
place of the pattern: four costs, whose differences are bounded, so few such vectors exist.
Tables hold, for every vector and every block of four turns, the vector before the block.
Blocks are looked up from a conversation's last to its first, for all conversations of a
batch at once. Then they are expanded against that order, so that each turn takes, among equally cheap
edits, the one whose letter comes first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riverbank.session import checkpoint

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
BLOCK = 4
BLANKS = " \t\n\x0b\f\r"

# Places of the pattern: nothing yet, after the system turn, after a user turn, after an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = (_USER, _USER, _ASSISTANT, _USER)  # where a turn with the wanted role leads
_WANTED = "uuau"
_FOLLOW = {"s": {_START: _SYSTEM}, "u": {_START: _USER, _SYSTEM: _USER, _ASSISTANT: _USER}, "a": {_USER: _ASSISTANT}, "-": {}}
# Kinds of turns: no turn (fills a block), one that must go, and each role, whole and truncated.
_NO_TURN, _MUST_GO = 0, 1
_KINDS = [("", 0), ("!", 0), *[(role, cut) for cut in (0, TRUNCATED_COST) for role in _FOLLOW]]


def _after_inserts(costs: list[int]) -> tuple[int, ...]:
    for _ in range(3):
        costs = [min(c, INSERT_COST + costs[_NEXT[q]]) for q, c in enumerate(costs)]
    return tuple(costs)


def _choices(kind: int, place: int) -> list[tuple[str, int, int]]:
    """The edits of a turn: letter, cost and next place, by letter."""
    role, cut = _KINDS[kind]
    out = [(DELETE, DELETE_COST, place)]
    if kind != _MUST_GO:
        if place in _FOLLOW[role]:
            out.append((KEEP, cut, _FOLLOW[role][place]))
        out.append((REROLE, REROLE_COST + cut, _NEXT[place]))
    return out


class RepairTables:
    """``before[v, block]`` and ``cost[v, block]``: the cost vector before a block that vector
    ``v`` follows, and what was taken off to bring its least cost to zero. ``inserts``, ``letter`` and ``place``
    say for each vector, kind and place what happens until the turn is dealt with; ``leads`` does so
    for the place after whole blocks."""

    def __init__(self):
        end = _after_inserts([0, 99, 99, 0])
        vectors, steps, at = {end: 0}, [], 0
        while at < len(vectors):
            after, row = list(vectors)[at], []
            for kind in range(len(_KINDS)):
                costs = after if kind == _NO_TURN else _after_inserts(
                    [min(cost + after[to] for _, cost, to in _choices(kind, q)) for q in range(4)])
                least = min(costs)
                row.append((vectors.setdefault(tuple(c - least for c in costs), len(vectors)), least))
            steps.append(row)
            at += 1
        self.vectors = np.array(list(vectors))
        one, cost = np.array(steps).transpose(2, 0, 1)
        n, kinds = one.shape
        self.one = one
        self.inserts, self.letter, self.place = (np.zeros((n, kinds, 4), np.int64) for _ in range(3))
        for v in range(n):
            for kind in range(1, kinds):
                for q in range(4):
                    self.inserts[v, kind, q], self.letter[v, kind, q], self.place[v, kind, q] = self._until_next(v, kind, q, cost)
            self.place[v, _NO_TURN] = range(4)
        self.before, self.cost, self.leads = one, cost, self.place
        for _ in range(BLOCK - 1):  # put one more kind in front of each block
            leads = self.leads[:, None], self.place[self.before]
            size = self.before.shape[1]
            self.cost = (self.cost[:, None, :] + cost[self.before].transpose(0, 2, 1)).reshape(n, kinds * size)
            first = leads[1].transpose(0, 2, 1, 3)  # vector, kind in front, block, place
            self.leads = np.take_along_axis(np.broadcast_to(leads[0], first.shape), first, 3).reshape(n, kinds * size, 4)
            self.before = one[self.before].transpose(0, 2, 1).reshape(n, kinds * size)

    def _until_next(self, after: int, kind: int, place: int, cost: np.ndarray) -> tuple[int, int, int]:
        """Inserted turns, letter and next place of the cheapest edits, the first by letter."""
        follow, here = self.vectors[after], self.vectors[self.one[after, kind]] + cost[after, kind]
        inserted = 0
        while True:
            options = [(letter, to, paid + follow[to]) for letter, paid, to in _choices(kind, place)]
            options.append((INSERT, _NEXT[place], INSERT_COST + here[_NEXT[place]]))
            letter, to, _ = min(o for o in options if o[2] == here[place])
            if letter != INSERT:
                return inserted, ord(letter), to
            inserted, place = inserted + 1, to


@cache
def tables() -> RepairTables:
    """One set of tables per Python process."""
    return RepairTables()


def cheapest_edits(kinds: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Repair many conversations. ``begins``: where each one's turns begin in ``kinds`` (one more
    for the end). Returns each one's cost, the letters of all edits, where each one's
    letters begin, and the place of the pattern that each edit starts from."""
    own = tables()
    sizes = np.diff(begins)
    blocks = -(-sizes // BLOCK)
    first = np.append(0, np.cumsum(blocks))
    turn_at = np.arange(len(kinds)) + np.repeat(first[:-1] * BLOCK - begins[:-1], sizes)
    filled = np.zeros((first[-1], BLOCK), np.int64)
    filled.reshape(-1)[turn_at] = kinds
    codes = filled @ len(_KINDS) ** np.arange(BLOCK - 1, -1, -1)

    after = np.zeros(first[-1], np.int64)
    vector, cost = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    open_ = np.flatnonzero(blocks)
    order = open_[np.argsort(-blocks[open_], kind="stable")]
    left = np.searchsorted(-blocks[order], -np.arange(1, blocks.max(initial=0) + 1), side="right")  # conversations with so many blocks
    for back, many in enumerate(left.tolist(), 1):
        some = order[:many]
        block = first[some + 1] - back
        after[block] = vector[some]
        cost[some] += own.cost[vector[some], codes[block]]
        vector[some] = own.before[vector[some], codes[block]]
    cost += own.vectors[vector, _START]

    place, entry = np.zeros(len(sizes), np.int64), np.zeros(first[-1], np.int64)
    for ahead, many in enumerate(left.tolist()):
        some = order[:many]
        block = first[some] + ahead
        entry[block] = place[some]
        place[some] = own.leads[after[block], codes[block], place[some]]

    follows = np.zeros((first[-1], BLOCK), np.int64)
    for k in range(BLOCK - 1, -1, -1):
        follows[:, k] = after
        after = own.one[after, filled[:, k]]
    inserts, letters, places = (np.zeros((first[-1], BLOCK), np.int64) for _ in range(3))
    for k in range(BLOCK):
        at = follows[:, k], filled[:, k], entry
        inserts[:, k], letters[:, k], places[:, k] = own.inserts[at], own.letter[at], entry
        entry = own.place[at]
    inserts, letters, places = (x.reshape(-1)[turn_at] for x in (inserts, letters, places))

    closing = np.array([0, 2, 1, 0])[place]  # turns put in at the end
    inserts, letters, places = (np.insert(x, begins[1:], y) for x, y in ((inserts, closing), (letters, 0), (places, place)))
    begins = begins + np.arange(len(begins))
    until = np.cumsum(inserts + 1)
    out = np.full(until[-1] if len(until) else 0, ord(INSERT), np.int64)
    out[until - 1] = letters
    origin = np.repeat(places, inserts + 1)
    steps = np.arange(len(out)) - np.repeat(until - inserts - 1, inserts + 1)
    path = np.array([[0, 2, 3, 2], [1, 2, 3, 2], [2, 3, 2, 3], [3, 2, 3, 2]])  # places after 0 to 3 inserted turns
    origin = path[origin, steps]
    starts = np.append(0, until)[begins]
    real = out > 0
    return cost, out[real].astype(np.uint8), np.append(0, np.cumsum(real))[starts], origin[real]


_SUMMARY = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
            "edits array<struct<edit: string, role: string, number: int>>")


def _initials(codes: np.ndarray) -> pa.Array:
    return pa.array(codes.view("S1").astype("U1"))


def _summaries(turns: pa.Table) -> list[pa.Array]:
    """One row per conversation of ``turns``, which holds whole conversations in order."""
    number, turn, role, line, blank, cut = (turns.column(c).to_numpy() for c in ("number", "turn", "initial", "line", "blank", "cut"))
    begins = np.append(np.flatnonzero(number == 1), len(number))
    n = len(begins) - 1
    owner = np.repeat(np.arange(n), np.diff(begins))
    order = np.lexsort((number, line, owner))
    again = np.zeros(len(number), bool)
    again[order[1:]] = (line[order[1:]] == line[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
    again &= ~blank
    cut = cut & ~blank & ~again

    known = np.flatnonzero(~np.isnan(turn))
    new = known[np.append(True, (turn[known[1:]] != turn[known[:-1]]) | (owner[known[1:]] != owner[known[:-1]]))[:len(known)]]
    some, at = np.unique(owner[known], return_index=True)
    ends = np.append(at[1:], len(known))[:len(at)] - 1
    gaps = np.zeros(n, np.int64)
    gaps[some] = turn[known[ends]] - turn[known[at]] + 1 - np.bincount(owner[new], minlength=n)[some]

    s, u, a = (role == ord(c) for c in "sua")
    inner = np.flatnonzero(owner[1:] == owner[:-1]) + 1
    legal = ((s | a)[inner - 1] & u[inner]) | (u[inner - 1] & a[inner])
    kinds = np.where(blank | again, _MUST_GO, 2 + np.select([s, u, a], [0, 1, 2], 3) + len(_FOLLOW) * cut)
    cost, letters, starts, places = cheapest_edits(kinds, begins)
    dealt_with = np.append(0, np.cumsum(letters != ord(INSERT)))
    own = dealt_with[1:] - np.repeat(dealt_with[starts[:-1]], np.diff(starts))
    wanted = np.frombuffer(_WANTED.encode(), np.uint8)[places]
    edits = pa.StructArray.from_arrays([_initials(letters), _initials(wanted), pa.array(own.astype(np.int32))], ["edit", "role", "number"])
    counts = [np.bincount(owner[rows], minlength=n) for rows in (blank, again, cut, inner[~legal])]
    return [*[pa.array(x.astype(np.int64)) for x in (gaps, *counts, cost)], pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), edits)]


def _numbered(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """The turns in order, counted from 1 in each conversation, with marks of their faults."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in (role_col, text_col))
    rows = turns.select(F.col(id_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    trimmed = F.rtrim("text", F.lit(BLANKS))
    rows = rows.select("*", F.ascii("role").alias("initial"), F.xxhash64("role", "text").alias("line"),
                       (trimmed == "").alias("blank"), (~F.right(trimmed, F.lit(1)).isin(".", "!", "?")).alias("cut"))
    return rows.withColumn("number", F.row_number().over(Window.partitionBy("conv").orderBy(F.col("turn").asc_nulls_first(), "role", "line")))


def plan_repairs(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: its id, missing turn numbers (``gaps``), its faults (each turn counts
    for its first: blank, a repeat of an earlier turn, cut off before a sentence ends), neighbours that
    break the pattern (``illegal``), the ``cost`` of the cheapest repair and its ``edits`` in order:
    letter, the role wanted there, and which turn it deals with.

    A null role or text counts as one space, and turns without a number come first. Turns of one
    number go by role and text. Repeated rows are repeats of a turn. Other columns are left out.
    An empty table gives an empty one. A conversation's edits are one value,
    so one task reads its turns, but only some 40 bytes of each, never the texts."""
    rows = _numbered(turns, id_col, turn_col, role_col, text_col).select("conv", "number", "turn", "initial", "line", "blank", "cut")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def whole(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if turns_of := pa.Table.from_batches(parts) if parts else None:
                ids = turns_of.column("conv").filter(pa.compute.equal(turns_of.column("number"), 1)).combine_chunks()
                yield pa.RecordBatch.from_arrays([ids, *_summaries(turns_of)], names)

        open_: list[pa.RecordBatch] = []  # the rows since the last conversation began
        for batch in batches:
            begins = np.flatnonzero(batch.column("number").to_numpy() == 1)
            if len(begins):
                yield from whole([*open_, batch.slice(0, begins[-1])] if begins[-1] or open_ else [])
                open_, batch = [], batch.slice(begins[-1])
            open_.append(batch)
        yield from whole(open_)

    schema = rows.select("conv").schema
    for field in StructType.fromDDL(_SUMMARY):
        schema = schema.add(field)
    names = schema.names
    return rows.mapInArrow(run, schema).withColumnRenamed("conv", id_col)


def repair_conversations(turns: DataFrame, plan: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The repaired turns: conversation, ``place`` from 0, ``edit``, role and text. Turns put in have an empty text."""
    plan = plan_repairs(turns, id_col, turn_col, role_col, text_col) if plan is None else plan
    staying = plan.select(F.col(id_col).alias("id"), F.posexplode(F.filter("edits", lambda e: e["edit"] != DELETE)).alias("place", "e"))
    staying = staying.select("id", "place", "e.edit", F.when(F.col("e.role") == "u", "user").otherwise("assistant").alias("wanted"),
                             F.when(F.col("e.edit") != INSERT, F.col("e.number")).alias("at"))
    rows = _numbered(turns, id_col, turn_col, role_col, text_col).select("conv", "number", "role", "text")
    joined = staying.join(rows, F.col("id").eqNullSafe(F.col("conv")) & (F.col("at") == F.col("number")), "left")
    return joined.select(F.col("id").alias(id_col), "place", "edit", F.when(F.col("edit") == KEEP, F.col("role")).otherwise(F.col("wanted")).alias(role_col),
                         F.coalesce("text", F.lit("")).alias(text_col))


def _digests(lines: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``line`` values, in order of ``place`` and joined by line
    breaks. Lines stream through the hash, so a long conversation needs no more memory than a short one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, owner = None, None
        for batch in batches:
            ids, done = batch.column("id"), []
            for i, (place, line) in enumerate(zip(batch.column("place").to_pylist(), batch.column("line").to_pylist())):
                if place == 0:
                    if digest is not None:
                        done.append((owner, digest.hexdigest()))
                    digest, owner = hashlib.sha256(), ids[i]
                digest.update(line.encode() if place == 0 else b"\n" + line.encode())
            yield rows(done, ids.type)
        if digest is not None:
            yield rows([(owner, digest.hexdigest())], ids.type)

    def rows(done: list, kind: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([i.as_py() for i, _ in done], kind), pa.array([d for _, d in done], pa.string())], ["id", "digest"])

    return lines.repartition("id").sortWithinPartitions("id", "place").mapInArrow(run, lines.select("id").schema.add("digest", "string"))


def repair_report(turns: DataFrame, conversations: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """For each id in ``conversations``, what is wrong with its turns, the cost and letters of the
    cheapest repair, and a digest of the repaired conversation. An id without turns gets zeros."""
    plan = checkpoint(plan_repairs(turns, id_col))
    repaired = repair_conversations(turns, plan, id_col).select(F.col(id_col).alias("id"), "place", F.concat("role", F.lit(":"), "text").alias("line"))
    ids, digests = conversations.select(F.col(id_col).alias("own")).distinct(), _digests(repaired)
    joined = ids.join(plan, F.col("own").eqNullSafe(F.col(id_col)), "left").join(digests, F.col("own").eqNullSafe(F.col("id")), "left")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return joined.select(F.col("own").alias(id_col), *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts],
                         F.coalesce(F.array_join("edits.edit", ""), F.lit("")).alias("audit"),
                         F.coalesce("digest", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
