"""Conversation repair against a search through all edits, on conversations made up here."""

import hashlib
import itertools
import random
import re

import pytest

from shelfwise.llm import turn_repair
from shelfwise.llm.turn_repair import CheapestEdits

GOOD = re.compile(r"(s?(ua)+)?")
EMPTY = hashlib.sha256(b"").hexdigest()


def all_repairs(turns):
    """Cheapest cost and letters, by trying every edit of every turn, with up to two inserts per gap."""
    gaps = [[(5 * n, "I" * n, text) for n in range(3) for text in map("".join, itertools.product("ua", repeat=n))]]
    steps = list(gaps)
    for initial, fault in turns:
        edits = [(2, "D", "")]
        if fault not in ("blank", "duplicate"):
            extra = 5 if fault else 0
            edits += [(extra, "K", initial or "?"), (1 + extra, "R", "u"), (1 + extra, "R", "a")]
        steps += [edits, gaps[0]]
    best = None
    for way in itertools.product(*steps):
        if GOOD.fullmatch("".join(text for _, _, text in way)):
            found = sum(cost for cost, _, _ in way), "".join(letters for _, letters, _ in way)
            best = min(best or found, found)
    return best


@pytest.mark.parametrize("room", [4, 64])
def test_cheapest_edits_equal_search_through_all(room):
    draw = random.Random(5)
    cases = [[(draw.choice(["s", "u", "a", "t", ""]), draw.choice([None, None, None, "blank", "truncated"]))
              for _ in range(size)] for size in (0, 1, 1, 2, 2, 2, 2, 3, 3, 3)]
    for case in cases:
        edits = CheapestEdits(room)
        settled = "".join(edits.add(*turn) for turn in case)
        cost, rest = edits.finish()
        assert (cost, settled + rest) == all_repairs(case), case


def test_long_conversations_settle_early_and_alike():
    draw = random.Random(6)
    turns = [(draw.choice("suaaut"), draw.choice([None] * 5 + ["blank", "truncated"])) for _ in range(3000)]
    results = []
    for room in (16, 20_000):
        edits = CheapestEdits(room)
        settled = "".join(edits.add(*turn) for turn in turns)
        cost, rest = edits.finish()
        results.append((cost, settled + rest))
        assert room > 16 or edits.room < 500
    assert results[0] == results[1]


def test_report_and_repaired_turns(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 3, "assistant", "Hello!"),
            (1, 3, "assistant", "Hello!"), (1, 4, "user", " \t"), (1, 5, "user", "Bye."), (1, 6, "tool", "Bye."),
            (2, None, None, None), (3, 7, "user", "cut off"), (3, 8, "assistant", "é" * 3_000_000 + "."),
            (None, 0, "user", "Q?"), (None, 1, "assistant", "A.")]
    table = spark.createDataFrame([(*row, "x", 1) for row in rows],
                                  "conv_id long, turn long, role string, text string, part string, cost int")
    ids = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,), (1,)], "conv_id long")
    got = {row.conv_id: row for row in turn_repair.report(table, ids).collect()}
    assert len(got) == 5
    counts = {key: tuple(row[name] for name in turn_repair.COUNTS) + (row.audit,) for key, row in got.items()}
    assert counts[1] == (1, 1, 1, 0, 2 + 1, 5, "KKKDDKR")
    assert counts[2] == (0, 1, 0, 0, 0, 2, "D")
    assert counts[3] == (0, 0, 0, 1, 0, 4, "DD")
    assert counts[4] == (0, 0, 0, 0, 0, 0, "") and got[4].repaired_sha256 == EMPTY == got[3].repaired_sha256
    assert counts[None] == (0, 0, 0, 0, 0, 0, "KK")
    text = "system:Be kind.\nuser:Hi.\nassistant:Hello!\nuser:Bye.\nassistant:Bye."
    assert got[1].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
    parts = turn_repair.repair(table).where("conv_id = 1").collect()
    assert [[turn.role for turn in part.turns] for part in parts] == [["system", "user", "assistant", "user", "assistant"]]
    assert turn_repair.repair(table.limit(0)).count() == 0


def test_long_conversation_leaves_in_parts(spark, monkeypatch):
    monkeypatch.setattr(turn_repair, "PART_CHARS", 5_000)
    rows = [(1, turn, "ua"[turn % 2], f"{turn}.") for turn in range(4000)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    parts = turn_repair.repair(table).orderBy("part").collect()
    assert len(parts) > 2 and [part.last for part in parts] == [False] * (len(parts) - 1) + [True]
    assert [turn.text for part in parts for turn in part.turns] == [row[3] for row in rows]
