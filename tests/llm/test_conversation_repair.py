"""Conversation repair against a plain search for the cheapest edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from functools import cache

import numpy as np

from riverbank.llm import conversation_repair as cr

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def _plain(turns):
    """Cost and letters of the cheapest edits, by trying all. ``turns``: (must go, role initial, truncated)."""
    @cache
    def best(i, last, inserts):
        options = [(0, "")] if i == len(turns) and last in ("", "a") else []
        if inserts:
            cost, letters = best(i, NEXT[last], inserts - 1)
            options.append((cost + 2, "I" + letters))
        if i < len(turns):
            must_go, role, cut = turns[i]
            for letter, paid, to in [("D", 3, last), ("R", 2 + cut, NEXT[last]), ("K", cut, role)]:
                if letter == "D" or not must_go and (letter == "R" or role == NEXT[last] or role == "s" and last == ""):
                    cost, letters = best(i + 1, to, 3)
                    options.append((cost + paid, letter + letters))
        return min(options, default=(10**9, ""))

    return best(0, "", 3)


def test_edits_equal_plain_search():
    rng = random.Random(2)
    made = [[(rng.random() < 0.15, rng.choice("suuuaaax"), rng.random() < 0.3) for _ in range(rng.choice([0, 1, 2, 3, 4, 5, 9, 14]))] for _ in range(1500)]
    kinds = np.array([1 if go else 2 + "suax".index(role) + 4 * cut for turns in made for go, role, cut in turns])
    begins = np.append(0, np.cumsum([len(turns) for turns in made]))
    cost, letters, starts, _ = cr.cheapest_edits(kinds, begins)
    found = [(int(c), bytes(letters[a:b]).decode()) for c, a, b in zip(cost, starts, starts[1:])]
    assert found == [_plain(tuple(turns)) for turns in made]


TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),  # in order
    (2, 0, "user", "One?"), (2, 0, "user", "One?"), (2, 5, "assistant", "It is"),  # a repeat, a gap, a cut
    (3, None, "user", None), (3, 2, None, "Who?"), (3, 3, "assistant", " \n"),  # blanks and a turn without a role
    (None, 0, "user", "Alone."),
]
SCHEMA = "conv_id long, turn long, role string, text string"


def test_report_of_small_conversations(spark):
    turns = spark.createDataFrame([(*t, "own") for t in TURNS], SCHEMA + ", number string")
    ids = spark.createDataFrame([(1,), (2,), (3,), (None,), (4,), (4,)], "conv_id long")
    rows = {r.conv_id: tuple(r)[1:] for r in cr.repair_report(turns, ids).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert rows == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be brief.", "user:Hi!", "assistant:Hello.")),
        2: (4, 0, 1, 1, 1, 4, "KDK", digest("user:One?", "assistant:It is")),
        3: (0, 2, 0, 0, 2, 9, "DDD", digest("")),
        None: (0, 0, 0, 0, 0, 2, "KI", digest("user:Alone.", "assistant:")),
        4: (0, 0, 0, 0, 0, 0, "", digest("")),
    }
    assert cr.repair_report(turns.limit(0), ids.limit(0)).count() == 0


def test_long_conversation_crosses_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        turns = spark.range(5000).selectExpr("id % 3 div 2 AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat(id, '.') AS text")
        repaired = cr.repair_conversations(turns).orderBy("conv_id", "place").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for conv in (0, 1):
        roles = [r.role for r in repaired if r.conv_id == conv]
        assert roles == ["user", "assistant"] * (len(roles) // 2) and len(roles) > 1600
    assert {r.text for r in repaired} >= {f"{i}." for i in range(0, 5000, 7) if i % 3 == 2}
